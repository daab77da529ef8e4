"""Audits of traffic that is silently excluded from the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from amberline.defaults import MAX_SERIES
from amberline.operators.ordered import top_n_per_group
from amberline.operators.rollups import error_count, request_count
from amberline.operators.selection import series_order
from amberline.sinks.scratch import materialize
from amberline.sources.tables import read_tables


def catalog_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag endpoints that are missing from the catalog or have no name, zone or traffic."""
    requests, entities, zones = read_tables(
        spark, data_dir, "requests", "entities", "zones"
    )
    traffic = (
        requests.filter(isnotnull("entity_id"))
        .groupBy("entity_id")
        .agg(
            count_distinct("request_id").alias("requests"),
            F.min("ts").alias("first_request_at"),
            F.max("ts").alias("last_request_at"),
        )
    )
    zone_counts = zones.groupBy("entity_id").agg(
        count_distinct("zone_id").alias("zone_count")
    )
    status = (
        when(isnull("listed"), "unlisted")
        .when(isnull("api_name"), "unnamed")
        .when(col("zone_count") == 0, "no_zone")
        .when(col("requests") == 0, "silent")
        .otherwise("ok")
    )
    return (
        traffic.join(zone_counts, "entity_id", "full")
        .join(entities.withColumn("listed", lit(True)), "entity_id", "full")
        .fillna(0, ["zone_count", "requests"])
        .select("entity_id", status.alias("status"), "zone_count", *traffic.columns[1:])
    )


def series_cap_loss(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = (10, 100, MAX_SERIES)
) -> DataFrame:
    """Count the series, requests and errors per zone that each cap on alphabetically sorted series would exclude."""
    requests, entities, zones = read_tables(
        spark, data_dir, "requests", "entities", "zones"
    )
    series = materialize(
        requests.groupBy("entity_id")
        .agg(request_count().alias("requests"), error_count().alias("errors"))
        .join(entities, "entity_id", "left")
        .join(zones.distinct(), "entity_id")
    )
    aggs = {
        "series": count("*"),
        "requests": F.sum("requests"),
        "errors": F.sum("errors"),
    }
    zone_totals = series.groupBy("zone_id").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    capped_totals = (
        top_n_per_group(series, ["zone_id"], series_order(), max(caps), "place")
        .withColumn("cap", explode(lit(sorted(set(caps)))))
        .filter(col("place") <= col("cap"))
        .groupBy("zone_id", "cap")
        .agg(
            *(agg.alias(f"kept_{name}") for name, agg in aggs.items()),
            max_by("entity_id", "place").alias("last_kept_entity"),
        )
    )
    return capped_totals.join(zone_totals, "zone_id").select(
        "zone_id",
        "cap",
        col("series").alias("series_total"),
        "requests",
        *((col(name) - col(f"kept_{name}")).alias(f"hidden_{name}") for name in aggs),
        "last_kept_entity",
    )
