"""The current state of an append-only archive of fetched points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, log, max_by, when

from amberline.defaults import TIME_ZONE
from amberline.functions.numbers import finite_or_null, nan_to_null
from amberline.functions.times import local_day
from amberline.operators.selection import select_metric

POINT_KEY = ("metric", "entity_id", "ts")


def percentile_metrics(percents: Sequence[int]) -> list[str]:
    """Metric names like ``p50``."""
    return [f"p{percent}" for percent in percents]


def normalize_series(series: DataFrame) -> DataFrame:
    """The same rows with one way to say that a value is missing: null, never NaN."""
    return series.withColumn("value", nan_to_null("value"))


def deduplicate_fetches(
    series: DataFrame, extra_keys: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Each point once, with the name and value of its latest fetch, even if they are missing."""
    # With one aggregate per column, a caller that needs no names doesn't read or shuffle them.
    return series.groupBy(*POINT_KEY, *extra_keys).agg(
        max_by("api_name", "fetched_at").alias("api_name"),
        max_by(nan_to_null("value"), "fetched_at").alias("value"),
        F.max("fetched_at").alias("fetched_at"),
        *aggregates,
    )


def get_latest_points(series: DataFrame, *metrics: str) -> DataFrame:
    """Each point of the given metrics, or of all, as it was last fetched."""
    return deduplicate_fetches(select_metric(series, *metrics) if metrics else series)


def get_valid_points(series: DataFrame, *metrics: str) -> DataFrame:
    """The points whose last fetch gave a finite value. An older value never stands in for it."""
    return get_latest_points(series, *metrics).filter(
        isnotnull(finite_or_null("value"))
    )


def daily_traffic(series: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Per endpoint and local ``day``, ``traffic``: the sum of its usable count points."""
    days = get_valid_points(series, "count").groupBy(
        "entity_id", local_day("ts", tz).alias("day")
    )
    return days.agg(F.sum("value").alias("traffic"))


def daily_log_latency(series: DataFrame, metric: str, tz: str = TIME_ZONE) -> DataFrame:
    """Per endpoint and local ``day``, the mean logarithm ``level`` of its positive ``points`` in milliseconds."""
    return (
        get_valid_points(series, metric)
        .filter(col("value") > 0)
        .groupBy("entity_id", local_day("ts", tz).alias("day"))
        .agg(avg(log(col("value") / 1000)).alias("level"), count("*").alias("points"))
    )


def pivot_metrics(series: DataFrame, *metrics: str) -> DataFrame:
    """One row per endpoint and time with each metric's latest point, in a single shuffle.

    Column ``<metric>`` has the value if it is finite, and ``<metric>_name`` the point's name.
    """
    columns = []
    for metric in metrics:
        fetched_at = when(col("metric") == metric, col("fetched_at"))
        columns.append(max_by(finite_or_null("value"), fetched_at).alias(metric))
        columns.append(max_by("api_name", fetched_at).alias(f"{metric}_name"))
    return select_metric(series, *metrics).groupBy("entity_id", "ts").agg(*columns)
