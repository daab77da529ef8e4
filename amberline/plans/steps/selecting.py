"""Steps that filter, enrich, sort and limit rows."""

from pyspark.sql import DataFrame, SparkSession

from amberline import defaults
from amberline.operators import points, selection
from amberline.sources.export_files import read_exports
from amberline.sources.exports import parse_exports, filter_valid_records
from amberline.sources.tables import read_table, read_tables

_POINT_COLUMNS = ("api_name", "entity_id", "ts", "value", "fetched_at")


def select_metric(
    spark: SparkSession, data_dir: str, metric: str = "error_rate"
) -> DataFrame:
    """Filter the daily series to one metric, keeping all fetches."""
    return points.normalize_series(
        selection.select_metric(read_table(spark, data_dir, "daily_series"), metric)
    )


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.DAILY_REPORT_START,
    end: str = defaults.DAILY_REPORT_END,
    tz: str = defaults.TIME_ZONE,
) -> DataFrame:
    """Filter the request log to a local time range."""
    time_range = selection.TimeRange(start, end, tz)
    return selection.filter_time_range(
        read_table(spark, data_dir, "requests"), time_range
    )


def filter_zone(
    spark: SparkSession, data_dir: str, zone: str | None = defaults.DEFAULT_ZONE
) -> DataFrame:
    """Filter the request log to the endpoints in one zone."""
    return selection.filter_zone(
        *read_tables(spark, data_dir, "requests", "zones"), zone
    )


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the endpoint's display name to each request, if the catalog has one."""
    return selection.attach_names(*read_tables(spark, data_dir, "requests", "entities"))


def normalize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid records from all exports into series rows, without writing anything."""
    records = filter_valid_records(parse_exports(read_exports(spark, data_dir)))
    return records.select("resolution", "metric", *_POINT_COLUMNS)


def select_series(
    spark: SparkSession,
    data_dir: str,
    metric: str = "p95",
    start: str = defaults.BAND_REPORT_START,
    end: str = defaults.BAND_REPORT_END,
    tz: str = defaults.TIME_ZONE,
    zone: str | None = defaults.DEFAULT_ZONE,
) -> DataFrame:
    """Filter the minute series by metric, zone and local time range, keeping all fetches."""
    time_range = selection.TimeRange(start, end, tz)
    series, zones = read_tables(spark, data_dir, "minute_series", "zones")
    in_range = selection.filter_time_range(
        selection.select_metric(series, metric), time_range
    )
    return points.normalize_series(selection.filter_zone(in_range, zones, zone))


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each metric's minute points in display order, for pagination."""
    series = points.normalize_series(read_table(spark, data_dir, "minute_series"))
    return selection.with_row_number(series).select("metric", "row_no", *_POINT_COLUMNS)


def limit_series(
    spark: SparkSession,
    data_dir: str,
    series_cap: int = defaults.MAX_SERIES,
    start: str | None = None,
    end: str | None = None,
    tz: str = defaults.TIME_ZONE,
    zone: str | None = None,
) -> DataFrame:
    """Keep all points of the first ``series_cap`` daily series per metric, ordered by display name.

    The optional local time range and zone filters are applied before the limit.
    """
    series = read_table(spark, data_dir, "daily_series")
    series = selection.filter_time_range(
        series, selection.optional_range(start, end, tz)
    )
    if zone is not None:
        series = selection.filter_zone(
            series, read_table(spark, data_dir, "zones"), zone
        )
    capped = selection.cap_series(points.normalize_series(series), series_cap)
    return capped.select("metric", "series_rank", *_POINT_COLUMNS)
