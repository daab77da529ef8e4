"""Build reports from fetched metric exports.

Values are used as the metrics service returned them: records are not deduplicated, and the date range only
sets the title. Each report is published with its rejected fetches and lines. ``data_dir`` holds either the
exports table or saved responses in folders that identify their metric (see ``sources/export_files.py``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from amberline import defaults
from amberline.functions.bands import DEFAULT_THRESHOLDS, LatencyThresholds
from amberline.operators.band_counts import count_bands, merge_band_counts, pivot_bands
from amberline.operators.daily_summary import (
    format_summary,
    summarize_days,
    summary_metrics,
)
from amberline.operators.points import percentile_metrics
from amberline.operators.selection import TimeRange
from amberline.sinks.reports import (
    AVERAGE_BAND_LAYOUT,
    PublishedReport,
    daily_summary_layout,
    percentile_band_layout,
    publish_report,
)
from amberline.sinks.scratch import scratch_dir
from amberline.sources.export_files import read_exports
from amberline.sources.exports import (
    parse_exports,
    parse_minute_exports,
    select_exports,
    split_rejects,
)


def publish_average_bands(
    exports: DataFrame,
    output_dir: str,
    thresholds: LatencyThresholds = DEFAULT_THRESHOLDS,
) -> PublishedReport:
    """Publish the average band report from a DataFrame of exports."""
    records, rejects = split_rejects(
        parse_minute_exports(exports, ["avg"]), "api_name", "value"
    )
    report = pivot_bands(count_bands(records, ["api_name"], thresholds))
    return publish_report(report, AVERAGE_BAND_LAYOUT, output_dir, rejects=rejects)


def publish_percentile_bands(
    exports: DataFrame,
    time_range: TimeRange,
    output_dir: str,
    percents: Sequence[int] = defaults.MINUTE_PERCENTILES,
    thresholds: LatencyThresholds = DEFAULT_THRESHOLDS,
) -> PublishedReport:
    """Publish the percentile band report from a DataFrame of exports."""
    parsed = parse_minute_exports(exports, percentile_metrics(percents))
    records, rejects = split_rejects(parsed, "metric", "api_name", "value")
    report = merge_band_counts(
        count_bands(records, ["api_name", "metric"], thresholds), percents
    )
    layout = percentile_band_layout(percents)
    return publish_report(report, layout, output_dir, time_range.title, rejects)


def publish_daily_summary(
    exports: DataFrame,
    time_range: TimeRange,
    output_dir: str,
    percents: Sequence[int] = defaults.DAILY_PERCENTILES,
    thresholds: LatencyThresholds = DEFAULT_THRESHOLDS,
) -> PublishedReport:
    """Publish the daily summary of any DataFrame of exports."""
    daily_exports = select_exports(exports, "1d", summary_metrics(percents))
    parsed = parse_exports(daily_exports, ["api_name", "ts"], key=["api_name", "ts"])
    records, rejects = split_rejects(parsed, "metric", "api_name", "ts", "value")
    report = format_summary(summarize_days(records, time_range.tz, percents))
    layout = daily_summary_layout(percents, thresholds)
    return publish_report(report, layout, output_dir, time_range.title, rejects)


def average_band_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    yellow_ms: float = defaults.YELLOW_MS,
    red_ms: float = defaults.RED_MS,
) -> DataFrame:
    """Report the number of minutes each API's average latency was green, yellow and red."""
    exports = read_exports(spark, data_dir, "1m", ["avg"])
    output_dir = output_dir or scratch_dir(spark, "report")
    return publish_average_bands(
        exports, output_dir, LatencyThresholds(yellow_ms, red_ms)
    ).rows()


def percentile_band_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = defaults.BAND_REPORT_START,
    end: str = defaults.BAND_REPORT_END,
    percents: Sequence[int] = defaults.MINUTE_PERCENTILES,
    yellow_ms: float = defaults.YELLOW_MS,
    red_ms: float = defaults.RED_MS,
) -> DataFrame:
    """Report each API's minutes per band for p50, p75 and p95, side by side."""
    time_range = TimeRange(start, end)
    thresholds = LatencyThresholds(yellow_ms, red_ms)
    exports = read_exports(spark, data_dir, "1m", percentile_metrics(percents))
    output_dir = output_dir or scratch_dir(spark, "report")
    return _rows_with_title(
        publish_percentile_bands(exports, time_range, output_dir, percents, thresholds)
    )


def daily_summary_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = defaults.DAILY_REPORT_START,
    end: str = defaults.DAILY_REPORT_END,
    tz: str = defaults.TIME_ZONE,
    percents: Sequence[int] = defaults.DAILY_PERCENTILES,
    yellow_ms: float = defaults.YELLOW_MS,
    red_ms: float = defaults.RED_MS,
) -> DataFrame:
    """Report p50, p70, p90, error rate and request total per local day and API."""
    time_range = TimeRange(start, end, tz)
    thresholds = LatencyThresholds(yellow_ms, red_ms)
    exports = read_exports(spark, data_dir, "1d", summary_metrics(percents))
    output_dir = output_dir or scratch_dir(spark, "report")
    return _rows_with_title(
        publish_daily_summary(exports, time_range, output_dir, percents, thresholds)
    )


def _rows_with_title(report: PublishedReport) -> DataFrame:
    return report.rows().withColumn("date_range", lit(report.title))
