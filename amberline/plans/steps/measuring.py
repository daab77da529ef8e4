"""Steps that bucket the request log by time and compute metrics per bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amberline.defaults import MINUTE_PERCENTILES, TIME_ZONE
from amberline.functions.times import day_start
from amberline.operators import rollups
from amberline.sources.tables import read_table


def bucket_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per endpoint and minute, omitting minutes with no requests."""
    minute_requests = rollups.bucket_by_minute(read_table(spark, data_dir, "requests"))
    return minute_requests.groupBy(*rollups.BUCKET_KEY).agg(
        rollups.request_count().alias("requests")
    )


def bucket_by_day(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """List each endpoint's active local days, with the day's start and its first and last request times."""
    return (
        rollups.bucket_by_day(read_table(spark, data_dir, "requests"), tz)
        .groupBy("entity_id", "day")
        .agg(
            F.min("ts").alias("first_request_at"), F.max("ts").alias("last_request_at")
        )
        .withColumn("ts", day_start("day", tz))
    )


def latency_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean latency in microseconds per endpoint and minute."""
    return rollups.minute_metrics(
        read_table(spark, data_dir, "requests")
    ).withColumnRenamed("avg", "avg_us")


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p75 and p95 latencies in microseconds per endpoint and minute."""
    metrics = rollups.minute_metrics(
        read_table(spark, data_dir, "requests"), MINUTE_PERCENTILES
    )
    return metrics.drop("avg").withColumnsRenamed(
        {f"p{p}": f"p{p}_us" for p in MINUTE_PERCENTILES}
    )


def request_count(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """Count requests per endpoint and local day."""
    daily_requests = rollups.bucket_by_day(read_table(spark, data_dir, "requests"), tz)
    return daily_requests.groupBy("entity_id", "day").agg(
        rollups.request_count().alias("requests")
    )


def server_error_rate(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Compute the percentage of requests with a server error, per endpoint and local day."""
    daily_requests = rollups.bucket_by_day(read_table(spark, data_dir, "requests"), tz)
    return daily_requests.groupBy("entity_id", "day").agg(
        rollups.server_error_rate().alias("error_rate")
    )
