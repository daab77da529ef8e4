"""Group red minutes into episodes and measure their duration, request impact and recovery time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from amberline.functions.bands import latency_band_from_micros, is_red
from amberline.functions.columns import select_measure_inputs, merge_measures
from amberline.functions.times import (
    MINUTE,
    micros_between,
    period_index,
    period_start,
    shift,
)
from amberline.operators.points import get_valid_points
from amberline.operators.rollups import filter_attributable_requests, traffic_measures
from amberline.operators.skew import skew_aware_join, prefilter_by_keys
from amberline.operators.timelines import collapse_runs
from amberline.sinks.scratch import materialize
from amberline.sources.tables import read_table, read_tables

_EPISODE_KEY = ["entity_id", "started_at"]


def find_episodes(points: DataFrame) -> DataFrame:
    """Return each endpoint's maximal runs of red points exactly one minute apart, given one metric's valid points."""

    def continues_run(previous_red: Column, current_red: Column, gap: Column) -> Column:
        # Non-red points between episodes collapse into a single run, regardless of gaps.
        return (previous_red == current_red) & ((gap == MINUTE) | ~current_red)

    measures = {
        "red_minutes": (F.sum, lit(1)),
        "total_us": (F.sum, "value"),
        "peak_us": (F.max, "value"),
        "opening": (F.min, struct("ts", "api_name")),
    }
    runs = collapse_runs(
        points, ["entity_id"], is_red("value"), continues_run, measures
    )
    return runs.filter("first_state").select(
        "entity_id",
        col("first_ts").alias("started_at"),
        shift("last_ts", MINUTE).alias("ended_at"),
        "opening.api_name",
        "red_minutes",
        (col("total_us") / col("red_minutes") / 1000).alias("mean_ms"),
        (col("peak_us") / 1000).alias("peak_ms"),
    )


def with_episode_impact(
    episodes: DataFrame, requests: DataFrame, minutes_before: int = 30
) -> DataFrame:
    """Add the endpoint's request and error counts during each episode and in the lookback window before it.

    Each episode is exploded into the minutes that it and its lookback window overlap, then equi-joined to
    per-minute request totals. Individual requests are joined only for minutes that a window boundary splits.
    """
    keys = ["entity_id", "minute"]
    episodes = materialize(episodes)
    lookback_start = shift("started_at", -minutes_before * MINUTE)
    start = col("started_at")
    end = col("ended_at")
    minute_range = sequence(
        period_index(lookback_start, MINUTE), period_index(shift(end, -1), MINUTE)
    )
    episode_minutes = materialize(
        episodes.select(*_EPISODE_KEY, end, explode(minute_range).alias("minute"))
    )
    split_minutes = [
        when(bound != period_start(bound, MINUTE), period_index(bound, MINUTE))
        for bound in (lookback_start, start, end)
    ]
    is_split = col("minute").isin(split_minutes).eqNullSafe(True)

    measures = traffic_measures() | {
        "max_us": (F.max, "latency_us"),
        "ts": (F.min, "ts"),
    }
    request_rows = filter_attributable_requests(requests).withColumn(
        "minute", period_index("ts", MINUTE)
    )
    request_rows = request_rows.select(*keys, *select_measure_inputs(measures))
    minute_totals = (
        prefilter_by_keys(request_rows, episode_minutes.select(*keys))
        .groupBy(*keys)
        .agg(*merge_measures(measures))
    )
    matched = minute_totals.join(episode_minutes.filter(~is_split), keys)
    if not episode_minutes.filter(is_split).isEmpty():
        matched = matched.unionByName(
            skew_aware_join(request_rows, episode_minutes.filter(is_split), keys)
        )

    in_episode = col("ts") >= start
    impact = (
        matched.filter((col("ts") >= lookback_start) & (col("ts") < end))
        .groupBy(*_EPISODE_KEY)
        .agg(
            *(
                F.sum(when(in_episode, col(name))).alias(name)
                for name in ("requests", "errors")
            ),
            F.max(when(in_episode, col("max_us"))).alias("max_latency_us"),
            *(
                F.sum(when(~in_episode, col(name))).alias(f"{name}_before")
                for name in ("requests", "errors")
            ),
        )
    )
    count_columns = ["requests", "errors", "requests_before", "errors_before"]
    return episodes.join(impact, _EPISODE_KEY, "left").fillna(0, count_columns)


def red_episodes(spark: SparkSession, data_dir: str, metric: str = "avg") -> DataFrame:
    """Group consecutive red minutes into episodes per endpoint, with start time, duration and peak latency."""
    return find_episodes(
        get_valid_points(read_table(spark, data_dir, "minute_series"), metric)
    )


def red_episode_impact(
    spark: SparkSession, data_dir: str, metric: str = "avg", minutes_before: int = 30
) -> DataFrame:
    """Count logged requests and errors during each red episode and in the lookback window before it."""
    series, requests = read_tables(spark, data_dir, "minute_series", "requests")
    episodes = find_episodes(get_valid_points(series, metric)).select(
        *_EPISODE_KEY, "ended_at"
    )
    return with_episode_impact(episodes, requests, minutes_before)


def recovery_times(
    spark: SparkSession, data_dir: str, metric: str = "avg", max_gap_minutes: int = 5
) -> DataFrame:
    """Report how long each API's endpoints take to recover from red to green.

    Each series is split into runs after every green point and at gaps longer than ``max_gap_minutes``. A run
    with a red point is one outage, which starts at its first red point and is recovered if the run ends in green.
    """
    runs = collapse_runs(
        get_valid_points(read_table(spark, data_dir, "minute_series"), metric),
        ["entity_id"],
        latency_band_from_micros("value").eqNullSafe("green"),
        lambda previous_green, _, gap: ~previous_green
        & (gap <= max_gap_minutes * MINUTE),
        {"opening": (F.min, when(is_red("value"), struct("ts", "api_name")))},
    )
    recovery_minutes = when(
        col("last_state"), micros_between("opening.ts", "last_ts") / MINUTE
    )
    return (
        runs.filter(isnotnull("opening.api_name"))
        .groupBy("opening.api_name")
        .agg(
            count("*").alias("outages"),
            count(recovery_minutes).alias("recovered"),
            avg(recovery_minutes).alias("mean_minutes"),
            F.max(recovery_minutes).alias("max_minutes"),
        )
    )
