"""Exact percentiles for groups of any size.

``F.percentile`` holds all of a group's distinct values in one task's memory. This module instead scans the input
once into bounded-size arrays (*packs*), and sorts a group in a single task only if its packs show it is small.
For hot keys, a histogram locates the narrow bins containing the target ranks, and only those values are ranked.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    isnotnull,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftright,
    signum,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from amberline.functions.columns import (
    ColumnOrName,
    Measures,
    as_column,
    select_measure_inputs,
    merge_measures,
)
from amberline.functions.numbers import interpolate, percentile_of_sorted
from amberline.operators.ordered import add_running_aggregates
from amberline.operators.skew import (
    hot_group_filter,
    skew_aware_join,
    may_have_hot_groups,
)
from amberline.sinks.scratch import materialize

# Histogram bins are 0.4% wide, so about 11,000 bins cover every positive bigint.
_BINS_PER_LOG_UNIT = 256

# Each pack contains values from at most 2 ** 20 consecutive input rows.
_LOG_ROWS_PER_PART = 20


def aggregate_percentiles_single_scan(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    percents: Sequence[int],
    measures: Measures,
) -> DataFrame:
    """Like ``aggregate_percentiles``, but scan ``df`` only once. Requires mergeable ``measures``."""
    inputs = df.select(
        *keys, as_column(value).alias("values"), *select_measure_inputs(measures)
    )
    aggregates = merge_measures(measures)
    if may_have_hot_groups(df):
        inputs = pack_values(inputs, keys, "values", *aggregates)
    return aggregate_percentiles(inputs, keys, "values", percents, *aggregates)


def aggregate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    percents: Sequence[int],
    *aggregates: Column,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` plus one double column per percentile, such as ``p50``.

    Percentiles are interpolated linearly at the zero-based position ``p * (n - 1)`` among the
    non-null values, and are null if a group has none. ``value`` is a numeric column, or an array
    column from ``pack_values``. ``sized_by`` is an optional upstream DataFrame that is cheaper to
    count for hot key detection. Its groups must be at least as large as those of ``df``, and it is
    grouped by whichever of ``keys`` it contains.
    """
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(
            f"Percentiles must lie between 0 and 100, not at {list(percents)}"
        )
    df = df.withColumn("_value", as_column(value))
    is_packed = isinstance(df.schema["_value"].dataType, ArrayType)
    sizing_df = df if sized_by is None else sized_by
    sizing_keys = [key for key in keys if key in sizing_df.columns]
    weight = size(value) if is_packed else None
    is_hot = (
        hot_group_filter(sizing_df, sizing_keys, weight)
        if may_have_hot_groups(df)
        else None
    )
    collected = collect_list(
        "_value" if is_hot is None else when(~is_hot, col("_value"))
    )
    sorted_values = sort_array(flatten(collected) if is_packed else collected)
    groups = _group_for_collect_list(df, keys).agg(
        *aggregates, sorted_values.alias("_sorted")
    )
    percentiles = {
        f"p{percent}": percentile_of_sorted("_sorted", percent) for percent in percents
    }
    if is_hot is not None:
        scalar_value = explode("_value") if is_packed else col("_value")
        hot_values = df.filter(is_hot).select(
            struct(*keys).alias("_group"), scalar_value.alias("_value")
        )
        hot_percentiles = materialize(
            _compute_hot_key_percentiles(
                hot_values.filter(isnotnull("_value")), percents
            )
        )
        groups = groups.withColumn("_group", struct(*keys)).join(
            hot_percentiles, "_group", "left"
        )
        percentiles = {
            name: coalesce(col("_hot")[name], fallback)
            for name, fallback in percentiles.items()
        }
    return groups.withColumns(percentiles).drop("_hash", "_sorted", "_group", "_hot")


def pack_values(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, *aggregates: Column
) -> DataFrame:
    """Materialize each group's non-null values as a ``values`` array, for rolling up into many coarser groups.

    Replicating one array to each coarser group is much cheaper than replicating its rows. Groups are
    split into parts by input position, so ``df`` should come from a file scan, whose row order is
    stable across task retries, and ``aggregates`` must be partial aggregates the caller can merge.
    """
    part_id = shiftright(monotonically_increasing_id(), _LOG_ROWS_PER_PART)
    with_part = df.withColumn("_part", part_id if may_have_hot_groups(df) else lit(0))
    packs = _group_for_collect_list(with_part, [*keys, "_part"]).agg(
        *aggregates, collect_list(value).alias("values")
    )
    return materialize(packs.drop("_hash", "_part"))


def input_partition_id() -> Column:
    """Return an aggregate for ``pack_values`` that records each pack's input ``part``, required by ``merge_packs``."""
    return col("_part").alias("part")


def merge_packs(
    packs: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge packs by coarser keys and materialize them.

    Only packs with the same ``input_partition_id`` are merged, which keeps their size bounded.
    """
    values = flatten(collect_list("values")).alias("values")
    return materialize(
        _group_for_collect_list(packs, [*keys, "part"])
        .agg(*aggregates, values)
        .drop("_hash", "part")
    )


def percentiles_to_millis(percents: Sequence[int]) -> list[Column]:
    """Convert percentile columns in microseconds to unrounded millisecond columns such as ``p50_ms``."""
    return [(col(f"p{percent}") / 1000).alias(f"p{percent}_ms") for percent in percents]


def _group_for_collect_list(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys``, prefixed with their hash to speed up sort-based aggregation.

    Spark sorts rows to build lists, which is fastest when keys differ in their leading bytes. IDs rarely do.
    """
    return df.groupBy(xxhash64(*keys).alias("_hash"), *keys)


def _compute_hot_key_percentiles(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute a ``_hot`` struct of percentiles per ``_group`` without collecting its values in one task."""
    value = col("_value")
    log_magnitude = log1p(F.abs(value.cast("double")))
    binned = df.withColumn(
        "bin", floor(signum(value) * log_magnitude * _BINS_PER_LOG_UNIT)
    )
    positions = {percent: (col("size") - 1) * (percent / 100) for percent in percents}

    def contains_rank(rank: Column) -> Column:
        return (col("below") <= rank) & (rank < col("below") + col("count"))

    group_window = Window.partitionBy("_group")
    bin_filters = [
        contains_rank(round_fn(position))
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]
    target_bins = (
        binned.groupBy("_group", "bin")
        .count()
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("bin")) - col("count")
        )
        .filter(reduce(or_, bin_filters))
        .drop("count")
    )
    candidates = materialize(
        skew_aware_join(binned, materialize(target_bins), ["_group", "bin"])
        .groupBy("_group", "bin", "size", "below", "_value")
        .count()
    )
    ranked = add_running_aggregates(
        candidates, ["_group", "bin"], ["_value"], {"in_bin": (F.sum, "count")}
    )
    ranked = ranked.withColumn("below", col("below") + coalesce("in_bin", lit(0)))

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(contains_rank(rank), value))

    percentiles = [
        interpolate(
            value_at_rank(floor(position)), value_at_rank(ceil(position)), position
        ).alias(f"p{percent}")
        for percent, position in positions.items()
    ]
    return (
        ranked.groupBy("_group", "size")
        .agg(struct(*percentiles).alias("_hot"))
        .drop("size")
    )
