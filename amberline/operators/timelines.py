"""Rolling windows and gaps-and-islands over time series, with at most one day of a series per window partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    max_by,
    min_by,
    sequence,
    unix_micros,
    when,
)

from amberline.functions.columns import (
    ColumnOrName,
    Measures,
    as_column,
    select_measure_inputs,
    merge_measures,
)
from amberline.functions.times import DAY, micros_between, period_index, shift

# (previous state, next state, microseconds between the two rows) -> whether they belong to the same run.
ContinuationPredicate = Callable[[Column, Column, Column], Column]

_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


def with_lagged_values(
    points: DataFrame, keys: Sequence[str], lags: Mapping[str, tuple[ColumnOrName, int]]
) -> DataFrame:
    """For each name -> (column, microseconds) in ``lags``, add the column's value at exactly that lag from ``ts``.

    The value is null if the series has no point at that time. The last points of each day are replicated
    into the next day's partition, so lookbacks work across midnight.
    """
    max_lag = max(micros for _, micros in lags.values())
    source_day = period_index("ts", DAY)
    target_days = sequence(source_day, period_index(shift("ts", max_lag), DAY))
    replicated = points.withColumns(
        {"_micros": unix_micros("ts"), "_day": explode(target_days)}
    )
    window = Window.partitionBy(*keys, "_day").orderBy("_micros")
    lagged_cols = {
        name: F.max(column).over(window.rangeBetween(-micros, -micros))
        for name, (column, micros) in lags.items()
    }
    return (
        replicated.withColumns(lagged_cols)
        .filter(col("_day") == source_day)
        .drop("_day", "_micros")
    )


def with_rolling_aggregates(
    points: DataFrame, keys: Sequence[str], window_micros: int, measures: Measures
) -> DataFrame:
    """Add each measure, aggregated per series over the trailing window ``(ts - window_micros, ts]``.

    Spark recomputes a sliding frame for every row, which is quadratic on dense data. Splitting time into
    blocks of the window length makes each frame a suffix of one block plus a prefix of the next, both of
    which are running aggregates (van Herk, 1992).
    """
    block = period_index("ts", window_micros)
    replicated = points.select(
        "*",
        *select_measure_inputs(measures),
        explode(array(block, block + 1)).alias("_block"),
    )
    replicated = replicated.withColumns(
        {
            "_own": col("_block") == block,
            "_offset": unix_micros("ts") - block * window_micros,
        }
    )
    block_window = Window.partitionBy("_block", *keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("_offset")
    suffix_window = block_window.orderBy(desc("_offset"), desc("_own"))
    rolling_cols = {}
    for name, (agg_func, _) in measures.items():
        prefix_agg = agg_func(when(col("_own"), col(name))).over(prefix_window)
        suffix_agg = agg_func(when(~col("_own"), col(name))).over(suffix_window)
        rolling_cols[name] = _MERGE_FUNCTIONS[agg_func](prefix_agg, suffix_agg)
    return (
        replicated.withColumns(rolling_cols)
        .filter("_own")
        .drop("_block", "_own", "_offset")
    )


def collapse_runs(
    points: DataFrame,
    keys: Sequence[str],
    state: ColumnOrName,
    is_same_run: ContinuationPredicate,
    measures: Measures,
) -> DataFrame:
    """Return one row per maximal run of consecutive points in which every adjacent pair satisfies ``is_same_run``.

    ``ts`` must be unique within a group. The output has the keys, ``first_ts``, ``last_ts``,
    ``first_state``, ``last_state`` and the measures. Runs are first detected within each day. Only the
    first and last run of each day are then shuffled together, to merge runs that cross midnight.
    """
    single_point_runs = points.select(
        *keys,
        period_index("ts", DAY).alias("_day"),
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        as_column(state).alias("first_state"),
        as_column(state).alias("last_state"),
        *select_measure_inputs(measures),
    )
    run_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        min_by("first_state", "first_ts").alias("first_state"),
        max_by("last_state", "last_ts").alias("last_state"),
        *merge_measures(measures),
    ]

    def continues_previous_run(window: WindowSpec) -> Column:
        gap = micros_between(lag("last_ts").over(window), "first_ts")
        return is_same_run(lag("last_state").over(window), col("first_state"), gap)

    def assign_run_id(window: WindowSpec) -> Column:
        is_run_start = ~col("_joins").eqNullSafe(True)
        return count_if(is_run_start).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    day_window = Window.partitionBy(*keys, "_day").orderBy("first_ts")
    is_day_boundary = isnull(lag("first_ts").over(day_window)) | isnull(
        lead("first_ts").over(day_window)
    )
    daily_runs = (
        single_point_runs.withColumns(
            {"_joins": continues_previous_run(day_window), "_at_edge": is_day_boundary}
        )
        .withColumn("_run", assign_run_id(day_window))
        .groupBy(*keys, "_day", "_run")
        .agg(*run_aggs, bool_or("_at_edge").alias("_at_edge"))
        .withColumn("_alone", when(~col("_at_edge"), col("first_ts")))
    )
    boundary_window = Window.partitionBy(*keys, "_alone").orderBy("first_ts")
    return (
        daily_runs.withColumn(
            "_joins",
            (lag("_day").over(boundary_window) < col("_day"))
            & continues_previous_run(boundary_window),
        )
        .withColumn("_run", assign_run_id(boundary_window))
        .groupBy(*keys, "_alone", "_run")
        .agg(*run_aggs)
        .drop("_alone", "_run")
    )
