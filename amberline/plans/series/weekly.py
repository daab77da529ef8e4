"""Weekly rollups and week-over-week comparisons of the daily series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count_distinct,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    weekday,
    when,
)

from amberline.defaults import DAILY_PERCENTILES, TIME_ZONE
from amberline.functions.bands import latency_band_from_micros, band_severity
from amberline.functions.times import local_day, week_start
from amberline.operators.points import (
    percentile_metrics,
    pivot_metrics,
    get_valid_points,
)
from amberline.sources.tables import read_table


def weekly_traffic_summary(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Roll up daily request counts by API and week, with a traffic-weighted error rate."""
    count, rate = col("count"), col("error_rate")
    weekday_bit = F.pow(lit(2), weekday("day")).cast("int")
    return (
        pivot_metrics(
            read_table(spark, data_dir, "daily_series"), "count", "error_rate"
        )
        .filter((count >= 0) & isnotnull("count_name"))
        .withColumn("day", local_day("ts", tz))
        .groupBy(
            col("count_name").alias("api_name"), week_start("day").alias("week_start")
        )
        .agg(
            F.sum(count).try_cast("bigint").alias("total_request"),
            # Count days with a 7-bit mask; a second distinct count would make Spark duplicate every row (Expand).
            bit_count(bit_or(weekday_bit)).cast("bigint").alias("active_days"),
            count_distinct("entity_id").alias("endpoints"),
            try_divide(F.sum(count * rate), F.sum(when(rate.isNotNull(), count))).alias(
                "error_rate"
            ),
        )
    )


def week_over_week_latency(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Compare each endpoint's daily percentiles with a week earlier, and flag regressions to a worse band."""
    series = read_table(spark, data_dir, "daily_series")
    week_ago_window = (
        Window.partitionBy("metric", "entity_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-7, -7)
    )
    daily_latencies = (
        get_valid_points(series, *percentile_metrics(DAILY_PERCENTILES))
        .groupBy("metric", "entity_id", local_day("ts", tz).alias("day"))
        .agg(avg("value").alias("micros"))
        .withColumn("previous_micros", F.max("micros").over(week_ago_window))
    )
    latency_ms = col("micros") / 1000
    previous_ms = col("previous_micros") / 1000
    is_worse = band_severity(latency_band_from_micros("micros")) > band_severity(
        latency_band_from_micros("previous_micros")
    )
    return daily_latencies.select(
        "metric",
        "entity_id",
        "day",
        latency_ms.alias("latency_ms"),
        previous_ms.alias("previous_ms"),
        when(previous_ms > 0, latency_ms / previous_ms).alias("ratio"),
        is_worse.eqNullSafe(True).alias("worsened"),
    )
