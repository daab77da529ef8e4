"""Row numbering and running aggregates over groups of any size.

A window function processes each group in a single task. Here, large groups are range-partitioned into slices by
their sort order, each slice is processed independently, and only one summary row per slice is combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from amberline.functions.columns import (
    ColumnOrName,
    Measures,
    select_measure_inputs,
    merge_measures,
)
from amberline.operators.sizing import repartition_by_range
from amberline.operators.skew import hot_group_filter
from amberline.sinks.scratch import materialize


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based bigint row number, ordered by ``order_by`` within each group of non-null ``keys``."""
    sliced = _partition_into_slices(df, keys, order_by)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum("_rows").over(preceding_window), lit(0))
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.min("_position").alias("_first"))
        .select(*keys, "_slice", (preceding_count - col("_first") + 1).alias("_offset"))
    )
    row_number = col("_position") + col("_offset")
    return sliced.join(offsets, [*keys, "_slice"]).select(
        *df.columns, row_number.alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, with a 1-based int row number in ``output_col``."""
    # Below this threshold, Spark applies the per-group limit in each task before shuffling for the window.
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        numbered = add_row_number(df, keys, order_by, output_col)
    return numbered.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("int")
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Measures,
    sized_by: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Add each measure aggregated over the group's preceding rows, and ``<name>_total`` over the whole group.

    The running value is null for a group's first row. If ``keys`` is empty, all rows form one group.
    ``sized_by`` is an optional DataFrame that is cheaper to count and is used instead of ``df`` to detect
    skew. Its groups must be of similar or greater size when each row is weighted by ``weight``.
    """
    prepared = df.select("*", *select_measure_inputs(measures))
    if not keys:
        return _running_aggregates_by_slice(prepared, keys, order_by, measures)
    is_hot = hot_group_filter(df if sized_by is None else sized_by, keys, weight)
    if is_hot is None:
        return _running_aggregates_by_window(prepared, keys, order_by, measures)
    small_groups = _running_aggregates_by_window(
        prepared.filter(~is_hot), keys, order_by, measures
    )
    return small_groups.unionByName(
        _running_aggregates_by_slice(prepared.filter(is_hot), keys, order_by, measures)
    )


def _running_aggregates_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Measures,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, (aggregate, _) in measures.items():
        columns[name] = aggregate(name).over(preceding_window)
        columns[f"{name}_total"] = aggregate(name).over(full_window)
    return df.withColumns(columns)


def _running_aggregates_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Measures,
) -> DataFrame:
    """Compute running aggregates per slice, seeding each with a row that aggregates its group's preceding slices."""
    sliced = _partition_into_slices(df, keys, order_by)
    slice_totals = sliced.groupBy(*keys, "_slice").agg(*merge_measures(measures))
    seed_rows = _running_aggregates_by_window(slice_totals, keys, ["_slice"], measures)
    preceding_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns = {}
    for name, (aggregate, _) in measures.items():
        columns[name] = aggregate(name).over(preceding_window)
        columns[f"{name}_total"] = first(f"{name}_total").over(preceding_window)
    seeded = sliced.unionByName(seed_rows, allowMissingColumns=True)
    return (
        seeded.withColumns(columns)
        .filter(isnotnull("_position"))
        .drop("_slice", "_position")
    )


def _partition_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition rows into sorted, evenly sized slices, with consecutive ``_position`` values in each ``_slice``.

    The input partition id breaks ties, so even a very large run of equal rows is split. The result is
    materialized because Spark would choose different range boundaries each time it is recomputed.
    """
    with_source = df.withColumn("_source", spark_partition_id())
    partitioned = (
        repartition_by_range(with_source, *keys, *order_by, "_source")
        .sortWithinPartitions(*keys, *order_by)
        .drop("_source")
    )
    position_columns = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_columns))
