"""Tables built from the raw request log."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)

from amberline.defaults import DAILY_PERCENTILES, TIME_ZONE
from amberline.functions.columns import select_measure_inputs, merge_measures
from amberline.functions.times import day_start, local_day, local_hour_start
from amberline.operators.percentiles import aggregate_percentiles, percentiles_to_millis
from amberline.operators.rollups import (
    filter_attributable_requests,
    bucket_by_day,
    bucket_by_minute,
    deduplicate_requests,
    error_count,
    latency_measures,
    request_count,
    traffic_measures,
    valid_latency,
)
from amberline.operators.selection import filter_days
from amberline.plans.ingest.loads import DAYS_PER_LOAD, pending_loads
from amberline.sinks.scratch import scratch_dir
from amberline.sinks.table import Table, distinct_days, write_partitioned
from amberline.sinks.versions import VersionedFolder
from amberline.sources.tables import read_table


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, adding ``extra_copies`` and an ``outcome`` of accepted or the rejection reason."""
    outcome = (
        when(isnull("ts"), "no_time")
        .when(isnull("entity_id"), "no_entity")
        .when(isnull(valid_latency()), "bad_latency")
        .otherwise("accepted")
    )
    deduplicated = requests.groupBy(*requests.columns).agg(
        (count("*") - 1).alias("extra_copies")
    )
    return deduplicated.withColumn("outcome", outcome)


def daily_endpoint_metrics(requests: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Compute metrics per endpoint and local day, deduplicating redelivered requests."""
    deduplicated = deduplicate_requests(
        filter_attributable_requests(requests),
        "entity_id",
        "ts",
        "latency_us",
        "is_error",
        "received_at",
    )
    keys = ["entity_id", "day"]
    return aggregate_percentiles(
        bucket_by_day(deduplicated, tz),
        keys,
        "latency_us",
        DAILY_PERCENTILES,
        request_count().alias("requests"),
        error_count().alias("errors"),
        count_if(local_day("received_at", tz) > col("day")).alias("late_requests"),
        F.max("received_at").alias("last_received_at"),
        sized_by=bucket_by_day(requests, tz),
    ).select(
        *keys,
        "requests",
        "errors",
        "late_requests",
        *percentiles_to_millis(DAILY_PERCENTILES),
        "last_received_at",
    )


def request_log_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Validate, deduplicate and partition the log by local day, quarantining invalid rows; return the audit ledger.

    A single write produces both ``target=accepted`` and ``target=quarantine``. The ledger is aggregated
    from those files and published in the same version, so all three are always consistent.
    """
    is_accepted = col("outcome") == "accepted"
    routed = validate_requests(read_table(spark, data_dir, "requests")).withColumns(
        {
            "target": when(is_accepted, "accepted").otherwise("quarantine"),
            "day": local_day("ts", tz),
        }
    )
    output = VersionedFolder(spark, output_dir or scratch_dir(spark, "requests"))
    with output.new_version() as staged:
        write_partitioned(routed, f"{staged.path}/requests", ["target", "day"])
        ledger = (
            spark.read.schema(routed.schema)
            .parquet(f"{staged.path}/requests")
            .groupBy(local_day("received_at", tz).alias("arrival_day"), "outcome")
            .agg(
                request_count().alias("requests"),
                F.sum("extra_copies").alias("extra_copies"),
                error_count().alias("errors"),
                count_distinct("day").alias("days_touched"),
            )
        )
        ledger.write.parquet(f"{staged.path}/ledger")
    return spark.read.schema(ledger.schema).parquet(f"{output.current().path}/ledger")


def daily_metrics_late_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
    days_per_load: int = DAYS_PER_LOAD,
) -> DataFrame:
    """Maintain daily endpoint metrics incrementally, correcting only the days affected by late-arriving requests.

    Exact percentiles can't be updated incrementally, so each affected day is recomputed from the log.
    """
    table = Table(spark, output_dir or scratch_dir(spark, "daily-metrics"))
    requests = read_table(spark, data_dir, "requests")
    for load in pending_loads(requests, "received_at", table, days_per_load):
        affected_days = distinct_days(bucket_by_day(load.rows, tz))
        table.replace(
            daily_endpoint_metrics(filter_days(load.known_rows, affected_days, tz), tz),
            affected_days,
            load.progress,
        )
    return table.read() if table.exists else daily_endpoint_metrics(requests, tz)


def multi_resolution_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Write minute, hour and day rollups of the log with matching totals.

    Hours are rolled up from minutes and days from hours, so the raw log is aggregated only once.
    """
    latency = valid_latency()
    min_max_measures = {"min_us": (F.min, latency), "max_us": (F.max, latency)}
    measures = traffic_measures() | latency_measures(latency) | min_max_measures

    def roll_up(df: DataFrame, bucket_start: Column, resolution: str) -> DataFrame:
        buckets = df.groupBy("entity_id", bucket_start.alias("ts")).agg(
            *merge_measures(measures)
        )
        return buckets.withColumn("resolution", lit(resolution))

    requests = bucket_by_minute(read_table(spark, data_dir, "requests"))
    minutes = roll_up(
        requests.select("entity_id", "ts", *select_measure_inputs(measures)),
        col("ts"),
        "1m",
    )
    hours = roll_up(minutes, local_hour_start("ts", tz), "1h")
    days = roll_up(hours, day_start(local_day("ts", tz), tz), "1d")
    rollups = reduce(DataFrame.unionByName, [minutes, hours, days]).select(
        "resolution",
        "entity_id",
        col("ts").alias("bucket_start"),
        "requests",
        "errors",
        "timed",
        "min_us",
        try_divide("total_us", "timed").alias("avg_us"),
        "max_us",
        local_day("ts", tz).alias("day"),
    )
    table = Table(
        spark, output_dir or scratch_dir(spark, "rollups"), ["resolution", "day"]
    )
    table.overwrite(rollups)
    return table.read().drop("day")
