"""Diagnostics for the band reports: how duplicates, thresholds and low-traffic minutes affect the counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from amberline.defaults import RED_MS, TIME_ZONE, YELLOW_MS
from amberline.functions.bands import (
    BANDS,
    LatencyThresholds,
    latency_band_from_micros,
    band_count_aggregates,
)
from amberline.functions.times import local_day
from amberline.operators.points import get_valid_points
from amberline.operators.rollups import (
    BUCKET_KEY,
    bucket_by_minute,
    latency_avg,
    request_count,
)
from amberline.operators.selection import named_entities
from amberline.sources.export_files import read_exports
from amberline.sources.exports import parse_minute_exports, filter_valid_records
from amberline.sources.tables import read_table, read_tables


def export_repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate records inflate the band reports' minute counts, per metric and API.

    ``counted`` is the total shown in the report. It is the sum of distinct ``minutes``, their duplicates
    (``repeats``), and ``unverifiable`` records that lack the endpoint or timestamp needed to deduplicate them.
    """
    records = filter_valid_records(
        parse_minute_exports(read_exports(spark, data_dir, "1m"))
    )
    has_dedup_key = isnotnull("entity_id") & isnotnull("ts")
    record_count = col("count")
    return (
        records.filter(isnotnull(latency_band_from_micros("value")))
        .groupBy("metric", "api_name", "entity_id", "ts")
        .count()
        .groupBy("metric", "api_name")
        .agg(
            F.sum(record_count).alias("counted"),
            count_if(has_dedup_key).alias("minutes"),
            F.sum(when(has_dedup_key, record_count - 1).otherwise(0)).alias("repeats"),
            F.sum(when(has_dedup_key, 0).otherwise(record_count)).alias("unverifiable"),
        )
    )


def band_threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    metric: str = "avg",
    factors: Sequence[float] = (0.5, 0.75, 1.0, 1.5, 2.0),
) -> DataFrame:
    """Count each API's minutes per band under stricter and looser thresholds, to preview a threshold change."""

    def count_bands_for_factor(factor: float) -> Column:
        yellow_ms = float(YELLOW_MS * factor)
        red_ms = float(RED_MS * factor)
        counts = band_count_aggregates(
            latency_band_from_micros("value", LatencyThresholds(yellow_ms, red_ms))
        )
        return struct(
            lit(yellow_ms).alias("yellow_ms"), lit(red_ms).alias("red_ms"), *counts
        )

    return (
        get_valid_points(read_table(spark, data_dir, "minute_series"), metric)
        .filter(isnotnull("api_name"))
        .groupBy("api_name")
        .agg(array(*map(count_bands_for_factor, factors)).alias("variants"))
        .select("api_name", inline("variants"))
    )


def traffic_weighted_bands(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Count the green, yellow and red minutes, and the requests made in them, per local day and API.

    The band reports weight every minute equally, whether it had one request or a million.
    """
    requests, entities = read_tables(spark, data_dir, "requests", "entities")
    aggregates = {
        f"{band}_{unit}": F.sum(when(col("band") == band, weight).otherwise(0))
        for unit, weight in {"minutes": lit(1), "requests": col("requests")}.items()
        for band in BANDS
    }
    return (
        bucket_by_minute(requests)
        .groupBy(*BUCKET_KEY)
        .agg(
            request_count().alias("requests"),
            latency_band_from_micros(latency_avg()).alias("band"),
        )
        .filter(isnotnull("band"))
        .groupBy("entity_id", local_day("ts", tz).alias("day"))
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .join(named_entities(entities), "entity_id")
        .groupBy("day", "api_name")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
