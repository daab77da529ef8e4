"""Approximate latency percentiles, from a single scan of the request log or from stored sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    map_from_entries,
    percentile_approx,
    struct,
)

from amberline.defaults import DAILY_PERCENTILES, TIME_ZONE
from amberline.functions.times import week_start
from amberline.operators.percentiles import percentiles_to_millis
from amberline.operators.rollups import bucket_by_day, request_count
from amberline.operators.sketches import estimate_percentiles, latency_bucket
from amberline.sinks.scratch import scratch_dir
from amberline.sinks.table import Table
from amberline.sources.tables import read_table, read_tables


def daily_latency_summaries(requests: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Build a histogram per endpoint and local day: ``buckets``, a bounded map of latency bucket to request count."""
    return (
        bucket_by_day(requests.filter(col("latency_us") > 0), tz)
        .groupBy("entity_id", "day", latency_bucket("latency_us").alias("bucket"))
        .count()
        .groupBy("entity_id", "day")
        .agg(map_from_entries(collect_list(struct("bucket", "count"))).alias("buckets"))
    )


def weekly_zone_percentiles(
    summaries: DataFrame, zones: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles per zone and week from the daily summaries alone, within 1% relative error."""
    keys = ["zone_id", "week_start"]
    bucket_counts = (
        summaries.join(zones.distinct(), "entity_id")
        .select(
            "zone_id",
            week_start("day").alias("week_start"),
            explode("buckets").alias("bucket", "requests"),
        )
        .groupBy(*keys, "bucket")
        .agg(F.sum("requests").alias("requests"))
    )
    estimates = estimate_percentiles(
        bucket_counts, keys, percents, F.sum("requests").alias("requests")
    )
    return estimates.select(*keys, "requests", *percentiles_to_millis(percents))


def approx_daily_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000, tz: str = TIME_ZONE
) -> DataFrame:
    """Estimate daily p50, p70 and p90 per endpoint, with a rank error of at most ``1 / accuracy``."""
    fractions = [percent / 100 for percent in DAILY_PERCENTILES]
    estimates = percentile_approx("latency_us", fractions, accuracy)
    return (
        bucket_by_day(
            read_table(spark, data_dir, "requests").filter(isnotnull("latency_us")), tz
        )
        .groupBy("entity_id", "day")
        .agg(
            request_count().alias("requests"),
            *(
                estimates[index].alias(f"p{percent}_us")
                for index, percent in enumerate(DAILY_PERCENTILES)
            ),
        )
    )


def approx_range_percentiles_from_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Write compact daily latency summaries per endpoint, then estimate weekly zone percentiles from them."""
    requests, zones = read_tables(spark, data_dir, "requests", "zones")
    summary_table = Table(spark, output_dir or scratch_dir(spark, "latency-summaries"))
    summary_table.overwrite(daily_latency_summaries(requests, tz))
    return weekly_zone_percentiles(summary_table.read(), zones)
