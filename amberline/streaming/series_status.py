"""Streaming views over the fetched minute series and metric exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, max_by, struct, when

from amberline.defaults import MINUTE_PERCENTILES, TIME_ZONE
from amberline.functions.bands import BANDS, latency_band_from_micros
from amberline.functions.numbers import finite_or_null, indicator
from amberline.functions.times import local_day
from amberline.operators.points import percentile_metrics
from amberline.operators.selection import select_metric
from amberline.sinks.scratch import materialize
from amberline.sinks.table import distinct_partitions
from amberline.sources.exports import parse_minute_exports, split_rejects
from amberline.streaming.live import (
    DAY_PARTITION_COLUMNS,
    RESULT_TABLE,
    MicroBatch,
    StreamingJob,
)
from amberline.streaming.replay import replay


def live_band_report(exports: DataFrame) -> StreamingJob:
    """Build a job that keeps a running count of minutes per metric, API and band across all minute exports.

    Invalid input is appended to the ``rejects`` table.
    """
    keys = ["metric", "api_name"]
    measures = {band: (F.sum, indicator(col("band") == band)) for band in BANDS}
    measures["last_fetched_at"] = (F.max, "fetched_at")

    def process_batch(batch: MicroBatch) -> None:
        valid_df, rejected_df = split_rejects(
            parse_minute_exports(batch.rows), *keys, "value", "fetched_at"
        )
        rejects_table = batch.table("rejects", [])
        if batch.is_new_to(rejects_table):
            rejects_table.append(rejected_df, batch.progress)
        banded_df = valid_df.withColumns(
            {"band": latency_band_from_micros("value"), "part": batch.key_part(*keys)}
        )
        batch.accumulate(
            RESULT_TABLE, banded_df.filter(isnotnull("band")), [*keys, "part"], measures
        )

    return StreamingJob(
        exports.filter(col("resolution") == "1m"), process_batch, [*keys, *measures]
    )


def live_latest_status(series: DataFrame) -> StreamingJob:
    """Build a job that upserts the latest finite reading of each series.

    Spark's state store holds one row per series, which is never evicted.
    """
    keys = ["metric", "entity_id"]
    latest_readings = (
        series.filter(isnotnull(finite_or_null("value")))
        .groupBy(*keys)
        .agg(F.max(struct("ts", "fetched_at", "api_name", "value")).alias("newest"))
        .select(
            *keys,
            "newest.api_name",
            "newest.ts",
            "newest.fetched_at",
            (col("newest.value") / 1000).alias("latency_ms"),
            latency_band_from_micros("newest.value").alias("band"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        # The state store only advances when the batch is computed, so materialize it even on replay.
        upsert_df = materialize(batch.rows.withColumn("part", batch.key_part(*keys)))
        status_table = batch.table(RESULT_TABLE, ["part"])
        if batch.is_new_to(status_table):
            affected_partitions = distinct_partitions(upsert_df, ["part"])
            if status_table.exists:
                upsert_df = upsert_df.unionByName(
                    status_table.read(affected_partitions).join(
                        upsert_df, keys, "left_anti"
                    )
                )
            status_table.replace(upsert_df, affected_partitions, batch.progress)

    return StreamingJob(
        latest_readings, process_batch, latest_readings.columns, output_mode="update"
    )


def live_aligned_percentiles(series: DataFrame, tz: str = TIME_ZONE) -> StreamingJob:
    """Build a job that pivots the most recently fetched p50, p75 and p95 into one row per endpoint and minute."""
    metrics = percentile_metrics(MINUTE_PERCENTILES)
    value_columns = [f"{metric}_ms" for metric in metrics]
    fetched_at_columns = [f"{metric}_fetched_at" for metric in metrics]
    pivot_exprs, latest_aggs = [], []
    for metric, value_col, fetched_at_col in zip(
        metrics, value_columns, fetched_at_columns
    ):
        pivot_exprs.append(
            when(col("metric") == metric, finite_or_null("value") / 1000).alias(
                value_col
            )
        )
        pivot_exprs.append(
            when(col("metric") == metric, col("fetched_at")).alias(fetched_at_col)
        )
        latest_aggs += [
            max_by(value_col, fetched_at_col).alias(value_col),
            F.max(fetched_at_col).alias(fetched_at_col),
        ]

    def merge_latest_values(df: DataFrame) -> DataFrame:
        feed_count = sum(
            isnotnull(fetched_at_col).cast("int")
            for fetched_at_col in fetched_at_columns
        )
        latest_df = df.groupBy("entity_id", "ts", *DAY_PARTITION_COLUMNS).agg(
            *latest_aggs
        )
        return latest_df.withColumns(
            {"feeds": feed_count, "last_fetched_at": greatest(*fetched_at_columns)}
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.merge(
            RESULT_TABLE,
            batch.rows.withColumn("part", batch.time_part("ts", tz)),
            merge_latest_values,
        )

    day = local_day("ts", tz).alias("day")
    updates = select_metric(series, *metrics).select(
        "entity_id", "ts", day, *pivot_exprs
    )
    output_columns = ["entity_id", "ts", *value_columns, "feeds", "last_fetched_at"]
    return StreamingJob(updates, process_batch, output_columns)


def stream_export_band_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the band reports incrementally as new minute exports arrive."""
    return replay(live_band_report, "metric_exports", spark, data_dir, output_dir)


def stream_latest_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest reading and band of each series. Late or duplicate points never overwrite a newer one."""
    return replay(live_latest_status, "minute_series", spark, data_dir, output_dir)


def stream_percentile_alignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Merge the independently arriving p50, p75 and p95 feeds into one row per endpoint and minute."""
    return replay(
        partial(live_aligned_percentiles, tz=tz),
        "minute_series",
        spark,
        data_dir,
        output_dir,
    )
