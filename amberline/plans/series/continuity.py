"""Gap detection and gap-aware smoothing for the minute series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, isnotnull, isnull, lit, when

from amberline.functions.bands import is_red
from amberline.functions.numbers import finite_or_null, indicator
from amberline.functions.times import MINUTE, micros_between
from amberline.operators.ordered import add_running_aggregates
from amberline.operators.points import get_latest_points, get_valid_points
from amberline.operators.timelines import with_rolling_aggregates
from amberline.sources.tables import read_table

_SERIES_KEY = ["metric", "entity_id"]


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps between valid points in each minute series so they can be backfilled."""
    series = read_table(spark, data_dir, "minute_series")
    seen_at = when(isnotnull(finite_or_null("value")), col("ts"))
    points = get_latest_points(series).select(
        *_SERIES_KEY, "ts", seen_at.alias("seen_at")
    )
    points = add_running_aggregates(
        points,
        _SERIES_KEY,
        ["ts"],
        {"last_seen_at": (F.max, "seen_at")},
        sized_by=series,
    )
    missing_minutes = (
        floor(micros_between("last_seen_at", F.max("seen_at")) / MINUTE) - 1
    )
    return (
        points.filter(isnotnull("last_seen_at"))
        .filter(
            isnull("seen_at")
            | (micros_between("last_seen_at", "seen_at") >= 2 * MINUTE)
        )
        .groupBy(*_SERIES_KEY, "last_seen_at")
        .agg(
            F.max("seen_at").alias("next_seen_at"),
            missing_minutes.alias("missing_minutes"),
            count_if(isnull("seen_at")).alias("blank_points"),
        )
        .filter(isnotnull("next_seen_at"))
    )


def moving_minute_latency(
    spark: SparkSession, data_dir: str, minutes: int = 15
) -> DataFrame:
    """Compute mean latency, max latency and red point count over a trailing time window for each minute series."""
    measures = {
        "points": (F.sum, lit(1)),
        "total": (F.sum, "value"),
        "highest": (F.max, "value"),
        "red_points": (F.sum, indicator(is_red("value"))),
    }
    points = get_valid_points(read_table(spark, data_dir, "minute_series"))
    return with_rolling_aggregates(
        points, _SERIES_KEY, minutes * MINUTE, measures
    ).select(
        *_SERIES_KEY,
        "ts",
        "points",
        (col("total") / col("points") / 1000).alias("mean_ms"),
        (col("highest") / 1000).alias("max_ms"),
        "red_points",
    )
