"""Shared types and helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str

# Output name -> (aggregate function, input column). The function must support re-aggregation: applying it
# to its own partial results must give the same result, as with ``F.sum``, ``F.min`` and ``F.max``.
Measures = dict[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]]


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def select_measure_inputs(measures: Measures) -> list[Column]:
    """Return each measure's input column, aliased to the measure name."""
    return [as_column(source).alias(name) for name, (_, source) in measures.items()]


def merge_measures(measures: Measures) -> list[Column]:
    """Return aggregate expressions over columns already named after the measures."""
    return [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]
