"""Error budget tracking and data quality checks for the request log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    unix_date,
    when,
)

from amberline.defaults import RED_MS, TIME_ZONE
from amberline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    period_start,
)
from amberline.operators.percentiles import aggregate_percentiles
from amberline.operators.points import daily_traffic
from amberline.operators.rollups import (
    bucket_by_day,
    deduplicate_requests,
    request_count,
)
from amberline.operators.selection import named_entities
from amberline.sources.tables import read_table, read_tables


def error_budget_burn(
    spark: SparkSession,
    data_dir: str,
    budget_denominator: int = 100,
    slow_ms: int = RED_MS,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Compute each API's daily, trailing 7-day and cumulative error budget burn rate.

    The budget allows one failed or slow request per ``budget_denominator``; a burn rate of 1 consumes it exactly.
    """
    requests, entities = read_tables(spark, data_dir, "requests", "entities")
    is_bad = col("is_error") | (col("latency_us") > slow_ms * 1000)
    daily_counts = (
        bucket_by_day(requests, tz)
        .groupBy("entity_id", "day")
        .agg(request_count().alias("requests"), count_if(is_bad).alias("bad_requests"))
        .join(named_entities(entities), "entity_id")
        .groupBy("api_name", "day")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("bad_requests").alias("bad_requests"),
        )
    )
    api_window = Window.partitionBy("api_name").orderBy(unix_date("day"))

    def budget_consumed(window: WindowSpec) -> Column:
        return F.sum("bad_requests").over(window) * budget_denominator

    def burn_rate(window: WindowSpec) -> Column:
        return budget_consumed(window) / F.sum("requests").over(window)

    return daily_counts.withColumns(
        {
            "burn_1d": col("bad_requests") * budget_denominator / col("requests"),
            "burn_7d": burn_rate(api_window.rangeBetween(-6, 0)),
            "burn_to_date": burn_rate(api_window),
            "exhausted": budget_consumed(api_window)
            > F.sum("requests").over(api_window),
        }
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion delay statistics for distinct requests, to help choose a late-data cutoff."""
    delay = col("delay")
    arrivals = (
        read_table(spark, data_dir, "requests")
        .filter(isnotnull("ts"))
        .withColumns(
            {
                "hour_start": period_start("ts", HOUR),
                "delay": micros_between("ts", "received_at"),
            }
        )
    )
    hourly_stats = aggregate_percentiles(
        deduplicate_requests(arrivals, "hour_start", "delay"),
        ["hour_start"],
        delay,
        [50, 99],
        request_count().alias("requests"),
        count_if(delay < 0).alias("early"),
        count_if(delay > MINUTE).alias("over_1m"),
        count_if(delay > HOUR).alias("over_1h"),
        count_if(delay > DAY).alias("over_1d"),
        F.max(delay).alias("max"),
        sized_by=arrivals,
    )
    micros_cols = ["p50", "p99", "max"]
    return hourly_stats.withColumns(
        {f"{name}_s": col(name) / SECOND for name in micros_cols}
    ).drop(*micros_cols)


def log_export_reconciliation(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Reconcile the log's distinct request counts with the service's daily counts to find gaps in either."""
    requests, series = read_tables(spark, data_dir, "requests", "daily_series")
    join_keys = ["entity_id", "day"]
    log_counts = (
        bucket_by_day(requests, tz)
        .groupBy(*join_keys)
        .agg(count_distinct("request_id").alias("logged"))
    )
    series_counts = daily_traffic(series, tz).withColumnRenamed("traffic", "reported")
    logged = col("logged")
    reported = col("reported")
    status = (
        when(reported.isNull(), "log_only")
        .when(logged.isNull(), "series_only")
        .when(logged < reported, "log_lower")
        .when(logged > reported, "log_higher")
        .otherwise("equal")
    )
    joined = log_counts.join(series_counts, join_keys, "full")
    return joined.withColumns(
        {"status": status, "coverage": when(reported > 0, logged / reported)}
    )
