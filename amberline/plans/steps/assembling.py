"""Report assembly steps over the stored series, deduplicated to the latest fetch of each point."""

from pyspark.sql import DataFrame, SparkSession

from amberline.defaults import DAILY_PERCENTILES, MINUTE_PERCENTILES, TIME_ZONE
from amberline.operators import band_counts, daily_summary
from amberline.operators.points import get_latest_points, percentile_metrics
from amberline.sinks import reports
from amberline.sinks.scratch import scratch_dir
from amberline.sources.tables import read_table

_DAILY_LAYOUT = reports.daily_summary_layout(DAILY_PERCENTILES)


def count_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count minutes per metric, API and band."""
    return band_counts.count_bands(
        _read_minute_points(spark, data_dir), ["metric", "api_name"]
    )


def pivot_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot minute counts into green, yellow and red columns per metric and API."""
    return band_counts.pivot_bands(count_bands(spark, data_dir), ["metric", "api_name"])


def merge_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the p50, p75 and p95 band counts into one row per API."""
    points = _read_minute_points(
        spark, data_dir, *percentile_metrics(MINUTE_PERCENTILES)
    )
    return band_counts.merge_band_counts(
        band_counts.count_bands(points, ["metric", "api_name"])
    )


def write_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the average band report for the full minute series as CSV, and read it back."""
    counts = band_counts.count_bands(
        _read_minute_points(spark, data_dir, "avg"), ["api_name"]
    )
    output_dir = output_dir or scratch_dir(spark, "report")
    return reports.publish_report(
        band_counts.pivot_bands(counts), reports.AVERAGE_BAND_LAYOUT, output_dir
    ).rows()


def daily_percentile_mean(
    spark: SparkSession, data_dir: str, percent: int = 90, tz: str = TIME_ZONE
) -> DataFrame:
    """Average one daily percentile over each API's endpoints, in milliseconds."""
    return daily_summary.daily_percentile_mean(
        _read_daily_points(spark, data_dir), percent, tz
    )


def daily_request_total(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Sum the daily request counts of each API's endpoints."""
    return daily_summary.daily_request_total(_read_daily_points(spark, data_dir), tz)


def daily_error_rate_mean(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Average the daily error rates of each API's endpoints."""
    return daily_summary.daily_error_rate_mean(_read_daily_points(spark, data_dir), tz)


def merge_daily_percentiles(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Merge p50, p70 and p90 into one row per local day and API, even if a percentile is missing."""
    return _merged_percentiles(_read_daily_points(spark, data_dir), tz)


def attach_daily_traffic(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Add the error rate and the request total to each day and API that has percentiles."""
    points = _read_daily_points(spark, data_dir)
    return daily_summary.attach_daily_traffic(
        _merged_percentiles(points, tz),
        daily_summary.daily_error_rate_mean(points, tz),
        daily_summary.daily_request_total(points, tz),
    )


def sort_report(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """Give the daily summary of the whole history in reading order: by day, then by name."""
    return reports.sort_report(
        daily_summary.summarize_days(_read_daily_points(spark, data_dir), tz),
        _DAILY_LAYOUT,
    )


def project_report(
    spark: SparkSession, data_dir: str, tz: str = TIME_ZONE
) -> DataFrame:
    """Give the daily summary of the whole history under its display headers."""
    summary = daily_summary.summarize_days(_read_daily_points(spark, data_dir), tz)
    return reports.project_report(daily_summary.format_summary(summary), _DAILY_LAYOUT)


def _read_minute_points(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    return get_latest_points(read_table(spark, data_dir, "minute_series"), *metrics)


def _read_daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_points(read_table(spark, data_dir, "daily_series"))


def _merged_percentiles(points: DataFrame, tz: str) -> DataFrame:
    means = (
        daily_summary.daily_percentile_mean(points, percent, tz)
        for percent in DAILY_PERCENTILES
    )
    return daily_summary.merge_daily_percentiles(*means)
