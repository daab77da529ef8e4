"""Streaming jobs for request deduplication and error burst detection."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, grouping, lit

from amberline.defaults import TIME_ZONE
from amberline.functions.columns import Measures, select_measure_inputs, merge_measures
from amberline.functions.numbers import indicator
from amberline.functions.times import (
    MINUTE,
    day_start,
    local_day,
    micros_between,
    period_index,
    shift,
)
from amberline.operators.rollups import filter_attributable_requests
from amberline.operators.selection import attach_names
from amberline.operators.sizing import fits_broadcast
from amberline.operators.skew import find_hot_keys, may_have_hot_groups
from amberline.sinks.scratch import materialize
from amberline.sinks.table import Table, distinct_days, distinct_partitions
from amberline.sources.tables import read_table
from amberline.streaming.live import RESULT_TABLE, MicroBatch, StreamingJob
from amberline.streaming.replay import replay


def live_distinct_requests(
    requests: DataFrame, entities: DataFrame, tz: str = TIME_ZONE
) -> StreamingJob:
    """Build a job that deduplicates requests, however far apart duplicates arrive, and adds their API names.

    Duplicates are identical rows, so they share a ``received_at`` and land in the same partition.
    Each batch is anti-joined against the request IDs in only those partitions.
    """
    is_catalog_small = fits_broadcast(entities)

    def process_batch(batch: MicroBatch) -> None:
        table = batch.table(RESULT_TABLE, ["arrival_day", "part"])
        if not batch.is_new_to(table):
            return
        partition_exprs = {
            "arrival_day": local_day("received_at", tz),
            "part": batch.time_part("received_at", tz),
        }
        incoming = batch.rows.withColumns(partition_exprs)
        partition_values, hot_keys = incoming, {}
        if not is_catalog_small and may_have_hot_groups(incoming):
            partition_values, hot_keys = _partitions_and_hot_endpoints(
                incoming, table.partition_by
            )
        new_requests = incoming.distinct()
        if table.exists:
            new_requests = new_requests.join(
                table.read(distinct_partitions(partition_values, table.partition_by)),
                "request_id",
                "left_anti",
            )
        enriched = attach_names(new_requests, entities, is_catalog_small, hot_keys)
        table.append(enriched.withColumn("day", local_day("ts", tz)), batch.progress)

    columns = [
        "request_id",
        "ts",
        "day",
        "entity_id",
        "api_name",
        "latency_us",
        "is_error",
        "received_at",
    ]
    return StreamingJob(requests, process_batch, columns)


def merge_bursts(intervals: DataFrame, gap_us: int) -> DataFrame:
    """Sessionize each endpoint's failure intervals, merging those at most ``gap_us`` microseconds apart.

    Intervals that start in the same time bucket of that length always belong to the same burst. Pre-aggregating
    them limits the window to a few hundred rows per endpoint and day, regardless of the failure rate.
    """
    agg_exprs = merge_measures(_burst_measures())
    window = Window.partitionBy("entity_id").orderBy("started_at")
    prev_ended_at = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("entity_id", period_index("started_at", gap_us))
        .agg(*agg_exprs)
        .withColumn("after_pause", micros_between(prev_ended_at, "started_at") > gap_us)
        .withColumn("burst", count_if("after_pause").over(window))
        .groupBy("entity_id", "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )


def live_error_bursts(
    requests: DataFrame, gap_minutes: int = 5, min_errors: int = 3, tz: str = TIME_ZONE
) -> StreamingJob:
    """Build a job that maintains each endpoint's error bursts.

    Bursts below ``min_errors`` are excluded from the result but kept in state, as late failures may extend them.
    """
    gap_us = gap_minutes * MINUTE

    def process_batch(batch: MicroBatch) -> None:
        partition_exprs = {
            "day": local_day("started_at", tz),
            "part": batch.key_part("entity_id"),
        }
        incoming = batch.rows.withColumns(partition_exprs)
        days = _affected_burst_days(batch.rows, batch.table("bursts"), gap_us, tz)
        affected_partitions = [
            {"day": str(day), **part}
            for part in distinct_partitions(incoming, ["part"])
            for day in days
        ]
        batch.merge(
            "bursts",
            incoming,
            lambda intervals: merge_bursts(intervals, gap_us).withColumns(
                partition_exprs
            ),
            affected_partitions,
        )
        batch.derive(
            RESULT_TABLE,
            "bursts",
            lambda bursts: bursts.filter(col("errors") >= min_errors),
        )

    failures = (
        filter_attributable_requests(requests)
        .filter("is_error")
        .select("entity_id", *select_measure_inputs(_burst_measures()))
    )
    return StreamingJob(failures, process_batch, failures.columns)


def stream_request_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Deduplicate an at-least-once request feed into an exactly-once table enriched with API names."""
    job_factory = partial(
        live_distinct_requests, entities=read_table(spark, data_dir, "entities"), tz=tz
    )
    return replay(job_factory, "requests", spark, data_dir, output_dir)


def stream_error_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = 5,
    min_errors: int = 3,
) -> DataFrame:
    """Group each endpoint's failures into bursts as they arrive, so that one outage raises one ticket."""
    job_factory = partial(
        live_error_bursts, gap_minutes=gap_minutes, min_errors=min_errors
    )
    return replay(job_factory, "requests", spark, data_dir, output_dir)


def _partitions_and_hot_endpoints(
    incoming: DataFrame, partition_cols: list[str]
) -> tuple[DataFrame, dict[int, int]]:
    """Compute a batch's partition values and hot endpoint keys in a single pass. Counts include duplicates."""
    grouped = incoming.groupingSets(
        [partition_cols, ["entity_id"]], *partition_cols, "entity_id"
    )
    counts = materialize(
        grouped.agg(
            count("*").alias("requests"), (grouping("entity_id") == 1).alias("is_place")
        )
    )
    return counts.filter("is_place"), find_hot_keys(
        counts.filter(~col("is_place")), ["entity_id"], col("requests")
    )


def _burst_measures() -> Measures:
    return {
        "started_at": (F.min, "ts"),
        "ended_at": (F.max, "ts"),
        "errors": (F.sum, indicator("is_error")),
        "max_latency_us": (F.max, "latency_us"),
    }


def _affected_burst_days(
    failures: DataFrame, bursts: Table, gap_us: int, tz: str
) -> list[date]:
    """Return the start days of all bursts that the new failures could start or extend, including long-running ones."""
    timestamps = failures.select(
        explode(array("started_at", shift("started_at", gap_us))).alias("ts")
    )
    days = distinct_days(timestamps.select(local_day("ts", tz).alias("day")))
    if not days or not bursts.exists:
        return days
    day_ranges = (
        bursts.read(day for day in bursts.days if day < days[-1] and day not in days)
        .filter(col("ended_at") >= shift(day_start(lit(days[0]), tz), -gap_us))
        .groupBy("day")
        .agg(local_day(shift(F.max("ended_at"), gap_us), tz))
    )
    return days + [
        first_day
        for first_day, last_day in day_ranges.collect()
        if any(first_day <= day <= last_day for day in days)
    ]
