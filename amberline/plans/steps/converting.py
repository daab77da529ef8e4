"""Steps that convert timestamps, units and rates to their report formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat, date_add, isnotnull, lit

from amberline.defaults import DAILY_PERCENTILES, TIME_ZONE
from amberline.functions import bands, numbers, times
from amberline.operators.points import POINT_KEY, get_latest_points, percentile_metrics
from amberline.operators.selection import select_metric
from amberline.sources.tables import read_table

_FETCH_KEY = (*POINT_KEY, "fetched_at")


def local_to_utc(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """Return the local time bounds of each stored daily series and the UTC bounds needed to refetch it."""

    def format_midnight(day: Column) -> Column:
        return concat(day.cast("string"), lit("T00:00:00"))

    bounds = (
        read_table(spark, data_dir, "daily_series")
        .groupBy("metric", "entity_id")
        .agg(
            format_midnight(times.local_day(F.min("ts"), tz)).alias("start_local"),
            format_midnight(date_add(times.local_day(F.max("ts"), tz), 1)).alias(
                "end_local"
            ),
        )
    )
    return bounds.withColumns(
        {
            "from_utc": times.format_utc(times.local_to_utc("start_local", tz)),
            "to_utc": times.format_utc(times.local_to_utc("end_local", tz)),
        }
    )


def local_day(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """Return the local reporting day of each fetched daily point."""
    return read_table(spark, data_dir, "daily_series").select(
        *_FETCH_KEY, times.local_day("ts", tz).alias("day")
    )


def micros_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fetched minute point to milliseconds, with the same rounding as the reports."""
    series = read_table(spark, data_dir, "minute_series")
    return series.select(
        *_FETCH_KEY, numbers.micros_to_millis("value").alias("latency_ms")
    )


def latency_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fetched minute point as green, yellow or red."""
    return micros_to_millis(spark, data_dir).withColumn(
        "band", bands.latency_band("latency_ms")
    )


def highlight_band(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Grade each API's daily percentiles by the daily summary's highlight and by the minute reports' band."""
    series = read_table(spark, data_dir, "daily_series")
    return (
        get_latest_points(series, *percentile_metrics(DAILY_PERCENTILES))
        .filter(isnotnull("api_name"))
        .groupBy(times.local_day("ts", tz).alias("day"), "api_name", "metric")
        .agg(avg(numbers.micros_to_millis("value")).alias("latency_ms"))
        .withColumn("highlight", bands.highlight_band("latency_ms"))
        .withColumn("band", bands.latency_band("latency_ms"))
    )


def percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each fetched error rate as the daily summary would."""
    rates = select_metric(read_table(spark, data_dir, "daily_series"), "error_rate")
    return rates.select(
        "entity_id",
        "ts",
        "fetched_at",
        numbers.percent_label("value").alias("error_rate"),
    )


def date_range_label(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Build the report title for each API's full stored date range; the end date is exclusive."""
    first_day = times.local_day(F.min("ts"), tz)
    last_day = times.local_day(F.max("ts"), tz)
    return (
        read_table(spark, data_dir, "daily_series")
        .filter(isnotnull("api_name"))
        .groupBy("api_name")
        .agg(
            times.date_range_label(first_day, date_add(last_day, 1)).alias("date_range")
        )
    )
