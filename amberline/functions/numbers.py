"""Column expressions for missing values, rounding and percentages."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    floor,
    format_string,
    get,
    lit,
    nanvl,
    rint,
    size,
    try_divide,
    when,
)

from amberline.functions.columns import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(value).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < math.inf, value)


def indicator(condition: ColumnOrName) -> Column:
    """Return a bigint: 1 if the condition is true, 0 if it is false or null."""
    return as_column(condition).eqNullSafe(True).cast("bigint")


def round2(value: ColumnOrName) -> Column:
    """Round to two decimals as NumPy does: scale in binary floating point, then round half to even.

    ``F.round`` and ``F.bround`` use the decimal representation instead, so they round 1.015 to 1.02, not 1.01.
    """
    return rint(as_column(value) * 100) / 100


def micros_to_millis(micros: ColumnOrName) -> Column:
    """Convert microseconds to milliseconds, rounded to two decimals; null for non-finite input."""
    return round2(finite_or_null(micros) / 1000)


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if ``denominator`` is zero."""
    return try_divide(as_column(numerator) * 100.0, as_column(denominator))


def percent_label(rate: ColumnOrName) -> Column:
    """Round a percentage to two decimals and format it like ``5 %`` for integers or ``2.50 %`` otherwise."""
    # Adding zero normalises the -0.0 from a tiny negative rate to 0.0.
    rounded = round2(finite_or_null(rate)) + 0.0
    return when(rounded == rint(rounded), format_string("%.0f %%", rounded)).when(
        rounded.isNotNull(), format_string("%.2f %%", rounded)
    )


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate at a fractional ``position`` between the values at the adjacent integer positions."""
    lower = lower.cast("double")
    upper = upper.cast("double")
    return when(lower == upper, lower).otherwise(
        lower + (position - floor(position)) * (upper - lower)
    )


def percentile_of_sorted(values: ColumnOrName, percent: float) -> Column:
    """Return the linearly interpolated percentile of a sorted array; null if the array is empty."""
    position = (size(values) - 1) * (percent / 100)
    lower = get(values, floor(position).cast("int"))
    upper = get(values, ceil(position).cast("int"))
    return interpolate(lower, upper, position)
