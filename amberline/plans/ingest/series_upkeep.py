"""Maintenance jobs for the stored series: upserts, summary backfills and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from amberline.defaults import TIME_ZONE
from amberline.functions.bands import latency_band_from_micros, band_count_aggregates
from amberline.functions.times import local_day, local_hour_start
from amberline.operators.daily_summary import summarize_days
from amberline.operators.points import (
    get_latest_points,
    deduplicate_fetches,
    get_valid_points,
)
from amberline.operators.selection import filter_days, parse_local_time
from amberline.plans.ingest.loads import DAYS_PER_LOAD, pending_loads
from amberline.sinks.scratch import scratch_dir
from amberline.sinks.table import Progress, Table
from amberline.sources.tables import read_table


def upsert_points(
    table: Table,
    fetches: DataFrame,
    tz: str = TIME_ZONE,
    progress: Progress | None = None,
) -> None:
    """Upsert fetched points into the table of latest points. Batches may be replayed or arrive out of order."""
    updates = fetches.withColumns(
        {"first_fetched_at": col("fetched_at"), "day": local_day("ts", tz)}
    )
    first_fetched_at = F.min("first_fetched_at").alias("first_fetched_at")
    table.merge(
        updates, lambda df: deduplicate_fetches(df, ["day"], first_fetched_at), progress
    )


def minute_series_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
    days_per_load: int = DAYS_PER_LOAD,
) -> DataFrame:
    """Incrementally upsert minute points into a table, keeping the most recently fetched value of each."""
    table = Table(spark, output_dir or scratch_dir(spark, "minute-points"))
    series = read_table(spark, data_dir, "minute_series")
    for load in pending_loads(series, "fetched_at", table, days_per_load):
        upsert_points(table, load.rows, tz, load.progress)
    if not table.exists:
        upsert_points(table, series.limit(0), tz)
    return table.read().select(*series.columns, "first_fetched_at")


def daily_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
    days_per_pass: int = 16,
) -> DataFrame:
    """Rebuild the daily summary of the whole stored history; a restart skips the finished days.

    A day is recorded with its number of fetches, so one that has gained a late fetch is due again.
    """
    if days_per_pass < 1:
        raise ValueError("days_per_pass must be at least 1")
    table = Table(spark, output_dir or scratch_dir(spark, "daily-summary"))
    series = read_table(spark, data_dir, "daily_series")
    checkpoint = table.progress
    fetch_counts = dict.fromkeys(table.days, 0) | dict(
        series.groupBy(local_day("ts", tz)).count().collect()
    )
    pending_days = sorted(
        day
        for day, count in fetch_counts.items()
        if checkpoint.get(str(day)) != [count, tz]
    )
    while pending_days or not table.exists:
        batch_days, pending_days = (
            pending_days[:days_per_pass],
            pending_days[days_per_pass:],
        )
        summary = summarize_days(
            get_latest_points(filter_days(series, batch_days, tz)), tz
        )
        table.replace(
            summary,
            batch_days,
            {str(day): [fetch_counts[day], tz] for day in batch_days},
        )
    return table.read()


def minute_series_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_minutes_from: str = "2024-09-05T00:00:00",
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Compact the minute archive by downsampling older points to hourly rows, preserving their band counts."""
    is_before_cutoff = col("ts") < parse_local_time(keep_minutes_from, tz)
    compacted = (
        get_valid_points(read_table(spark, data_dir, "minute_series"))
        .groupBy(
            "metric",
            "entity_id",
            when(is_before_cutoff, local_hour_start("ts", tz))
            .otherwise(col("ts"))
            .alias("ts"),
            when(is_before_cutoff, "1h").otherwise("1m").alias("resolution"),
        )
        .agg(
            F.count("*").alias("points"),
            F.min("value").alias("min_value"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            *band_count_aggregates(latency_band_from_micros("value")),
        )
    )
    table = Table(spark, output_dir or scratch_dir(spark, "minute-archive"))
    table.overwrite(compacted.withColumn("day", local_day("ts", tz)))
    return table.read().drop("day")
