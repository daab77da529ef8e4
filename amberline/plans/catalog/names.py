"""Track endpoint display names across renames and spelling variants."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    rtrim,
    struct,
    substring_index,
    trim,
    unix_micros,
    when,
)

from amberline.operators.components import summarize_components
from amberline.operators.ordered import add_running_aggregates
from amberline.operators.rollups import request_count
from amberline.operators.selection import named_entities
from amberline.operators.skew import skew_aware_join
from amberline.operators.timelines import collapse_runs
from amberline.sinks.scratch import materialize, scratch_dir
from amberline.sinks.table import Table
from amberline.sources.tables import read_table, read_tables


def canonical_route(api_name: Column) -> Column:
    """Strip the query string, surrounding spaces and trailing slashes, then lowercase and normalize to NFC."""

    # Use a UDF because Spark has no Unicode normalization function and its lower() depends on the JVM locale.
    @pandas_udf("string")
    def normalize_text(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: unicodedata.normalize("NFC", text.lower()), na_action="ignore"
        )

    return normalize_text(rtrim(trim(substring_index(api_name, "?", 1)), lit("/")))


def refresh_catalog(entities: DataFrame, series: DataFrame) -> DataFrame:
    """Return every endpoint in either input with its latest name, ``previous_name`` and upsert ``action``."""
    latest_first = struct((-unix_micros("fetched_at")).alias("age"), "api_name")
    latest_names = (
        series.groupBy("entity_id", "api_name")
        .agg(F.max("fetched_at").alias("fetched_at"))
        .groupBy("entity_id")
        .agg(
            F.min(when(isnotnull("api_name"), latest_first))["api_name"].alias(
                "seen_name"
            )
        )
    )
    existing = entities.select(
        "entity_id", col("api_name").alias("previous_name"), lit(True).alias("listed")
    )
    resolved_name = coalesce("seen_name", "previous_name")
    action = (
        when(isnull("listed"), "inserted")
        .when(resolved_name.eqNullSafe(col("previous_name")), "unchanged")
        .otherwise("renamed")
    )
    joined = existing.join(latest_names, "entity_id", "full")
    return joined.select(
        "entity_id",
        resolved_name.alias("api_name"),
        "previous_name",
        action.alias("action"),
    )


def entity_name_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest endpoint names from the series into the stored catalog.

    Every run upserts all of ``entities`` and both series tables. Endpoints no longer in those inputs are retained.
    """
    catalog = Table(spark, output_dir or scratch_dir(spark, "catalog"), partition_by=[])
    entities = read_table(spark, data_dir, "entities")
    if not catalog.exists:
        catalog.overwrite(entities)
    refreshed = materialize(
        refresh_catalog(entities, _read_all_series(spark, data_dir))
    )
    retired = catalog.read().join(refreshed, "entity_id", "left_anti")
    catalog.overwrite(refreshed.select(*entities.columns).unionByName(retired))
    return refreshed


def api_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find APIs that are split across report rows because several names normalize to the same route."""
    requests, entities = read_tables(spark, data_dir, "requests", "entities")
    traffic = requests.groupBy("entity_id").agg(request_count().alias("requests"))
    busiest_first = struct((-col("requests")).alias("quietness"), "api_name")
    return (
        named_entities(entities)
        .join(traffic, "entity_id", "left")
        .groupBy("api_name")
        .agg(
            count("*").alias("endpoints"),
            coalesce(F.sum("requests"), lit(0)).alias("requests"),
        )
        .withColumn("route", canonical_route(col("api_name")))
        .groupBy("route")
        .agg(
            count("*").alias("spellings"),
            F.sum("endpoints").alias("endpoints"),
            F.sum("requests").alias("requests"),
            F.min(busiest_first)["api_name"].alias("main_name"),
            (F.sum("requests") - F.max("requests")).alias("other_requests"),
        )
        .where(col("spellings") > 1)
    )


def api_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each endpoint's display names, with a validity period per version."""
    observations = (
        named_entities(_read_all_series(spark, data_dir))
        .select("entity_id", col("fetched_at").alias("ts"), "api_name")
        .distinct()
        .groupBy("entity_id", "ts")
        .agg(F.min("api_name").alias("api_name"))
    )
    periods = collapse_runs(
        observations,
        ["entity_id"],
        "api_name",
        lambda old, new, _: old == new,
        {"sightings": (F.sum, lit(1))},
    )
    running_aggs = {"later": (F.sum, lit(1)), "valid_to": (F.min, "first_ts")}
    return add_running_aggregates(
        materialize(periods), ["entity_id"], [desc("first_ts")], running_aggs
    ).select(
        "entity_id",
        (col("later_total") - coalesce("later", lit(0))).cast("int").alias("version"),
        col("first_state").alias("api_name"),
        col("first_ts").alias("valid_from"),
        "valid_to",
        "sightings",
    )


def api_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group endpoints into connected components by any name they ever shared, to track APIs across redeployments.

    Endpoints that share a name are each linked to one representative, so a common name like ``/health``
    adds one edge per endpoint rather than one per pair.
    """
    entities = read_table(spark, data_dir, "entities")
    entity_names = materialize(
        _read_all_series(spark, data_dir)
        .select(*entities.columns)
        .union(entities)
        .distinct()
    )
    representatives = (
        named_entities(entity_names)
        .groupBy("api_name")
        .agg(F.min("entity_id").alias("first_bearer"))
    )
    edges = skew_aware_join(entity_names, representatives, ["api_name"]).select(
        "entity_id", "first_bearer"
    )
    return summarize_components(
        entity_names,
        "entity_id",
        edges,
        {"group_endpoints": "entity_id", "group_names": "api_name"},
    )


def _read_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    minute_series, daily_series = read_tables(
        spark, data_dir, "minute_series", "daily_series"
    )
    return minute_series.unionByName(daily_series)
