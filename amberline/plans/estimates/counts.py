"""Distinct counts and heavy hitters from mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    unix_date,
)

from amberline.defaults import RED_MS, TIME_ZONE
from amberline.operators.rollups import bucket_by_day, request_count
from amberline.sources.tables import read_table, read_tables

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and use at most 16 KB.
_HLL_LG_CONFIG_K = 14

# A frequent-items sketch tracking this many endpoints has an error below 0.1% of the total count.
_MAX_TRACKED_ENDPOINTS = 4096


def approx_active_endpoints(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Estimate distinct endpoints and requests per zone and day, plus distinct endpoints over a rolling 7 days.

    Requests are sketched once per endpoint and day; the zone and 7-day rollups only merge sketches.
    """
    requests, zones = read_tables(spark, data_dir, "requests", "zones")
    daily_sketches = (
        bucket_by_day(requests, tz)
        .groupBy("entity_id", "day")
        .agg(hll_sketch_agg("request_id", _HLL_LG_CONFIG_K).alias("requests"))
        .join(zones.distinct(), "entity_id")
        .groupBy("zone_id", "day")
        .agg(
            hll_sketch_agg("entity_id", _HLL_LG_CONFIG_K).alias("endpoints"),
            hll_sketch_estimate(hll_union_agg("requests")).alias("requests_1d"),
        )
    )
    window_7d = (
        Window.partitionBy("zone_id").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "zone_id",
        "day",
        hll_sketch_estimate("endpoints").alias("endpoints_1d"),
        hll_sketch_estimate(hll_union_agg("endpoints").over(window_7d)).alias(
            "endpoints_7d"
        ),
        "requests_1d",
    )


def approx_slow_request_leaders(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.02,
    slow_ms: int = RED_MS,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Find the endpoints that account for at least ``min_share`` of a local day's slow requests.

    There are no false negatives. Endpoints up to 0.2 percentage points below ``min_share`` may also be returned.
    """
    cutoff = min_share - 0.001
    if cutoff < 0.001:
        raise ValueError("min_share must be at least 0.002, twice the sketch's error")
    top_k = call_function(
        "approx_top_k", "entity_id", lit(int(2 / cutoff)), lit(_MAX_TRACKED_ENDPOINTS)
    )
    slow_requests = read_table(spark, data_dir, "requests").filter(
        col("latency_us") > slow_ms * 1000
    )
    return (
        bucket_by_day(slow_requests, tz)
        .groupBy("day")
        .agg(top_k.alias("leaders"), request_count().alias("day_total"))
        .select(
            "day", inline("leaders").alias("entity_id", "slow_requests"), "day_total"
        )
        .filter(col("slow_requests") >= col("day_total") * cutoff)
    )
