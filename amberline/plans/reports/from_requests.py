"""Build the three reports directly from the request log, bypassing the metrics service.

The log is aggregated per endpoint first. API names, and zones too large to broadcast, are joined to the
much smaller result, so the log is shuffled only once and high-traffic endpoints don't skew the joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from amberline import defaults
from amberline.functions.bands import DEFAULT_THRESHOLDS, LatencyThresholds
from amberline.operators.band_counts import count_bands, merge_band_counts, pivot_bands
from amberline.operators.daily_summary import (
    format_summary,
    summarize_days,
    summary_metrics,
)
from amberline.operators.points import percentile_metrics
from amberline.operators.rollups import unpivot_metrics, daily_metrics, minute_metrics
from amberline.operators.selection import (
    TimeRange,
    filter_time_range,
    named_entities,
    series_order,
    zone_members,
)
from amberline.operators.skew import prefilter_by_keys
from amberline.sinks.reports import (
    AVERAGE_BAND_LAYOUT,
    daily_summary_layout,
    percentile_band_layout,
    publish_report,
)
from amberline.sinks.scratch import materialize, scratch_dir
from amberline.sources.tables import read_tables

_TABLES = ("requests", "entities", "zones")


@dataclass(frozen=True)
class ReportScope:
    """Filters for a report. ``zone=None`` selects all endpoints, and ``series_cap=None`` keeps all series."""

    time_range: TimeRange
    zone: str | None = None
    series_cap: int | None = None

    def select(
        self, requests: DataFrame, entities: DataFrame, zones: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the requests to aggregate and the named endpoints to include in the report.

        The series cap keeps the first endpoints by name among those with requests in the time range. Unnamed
        endpoints would sort last and are never reported, so they can be dropped before applying the cap.
        """
        requests = filter_time_range(requests, self.time_range)
        endpoints = named_entities(entities)
        if self.zone is not None:
            members = zone_members(zones, self.zone)
            endpoints = endpoints.join(members, "entity_id", "left_semi")
            requests = prefilter_by_keys(requests, members)
        if self.series_cap is not None:
            active_endpoints = endpoints.join(
                requests.select("entity_id").distinct(), "entity_id"
            )
            endpoints = materialize(
                active_endpoints.orderBy(*series_order()).limit(max(self.series_cap, 0))
            )
            requests = prefilter_by_keys(requests, endpoints.select("entity_id"))
        return requests, endpoints


def average_bands(
    requests: DataFrame,
    entities: DataFrame,
    zones: DataFrame,
    scope: ReportScope,
    thresholds: LatencyThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count endpoint-minutes per API and mean latency band."""
    requests, endpoints = scope.select(
        requests.filter(isnotnull("latency_us")), entities, zones
    )
    counts = count_bands(
        minute_metrics(requests).withColumnRenamed("avg", "value"),
        ["entity_id"],
        thresholds,
    )
    return pivot_bands(counts.join(endpoints, "entity_id"))


def percentile_bands(
    requests: DataFrame,
    entities: DataFrame,
    zones: DataFrame,
    scope: ReportScope,
    percents: Sequence[int] = defaults.MINUTE_PERCENTILES,
    thresholds: LatencyThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count endpoint-minutes per API and band for each exact latency percentile."""
    requests, endpoints = scope.select(
        requests.filter(isnotnull("latency_us")), entities, zones
    )
    points = unpivot_metrics(
        minute_metrics(requests, percents), percentile_metrics(percents)
    )
    counts = count_bands(points, ["entity_id", "metric"], thresholds)
    return merge_band_counts(counts.join(endpoints, "entity_id"), percents)


def daily_summary(
    requests: DataFrame,
    entities: DataFrame,
    zones: DataFrame,
    scope: ReportScope,
    percents: Sequence[int] = defaults.DAILY_PERCENTILES,
) -> DataFrame:
    """Average the endpoints' percentiles and error rates, and sum their requests, per local day and API."""
    tz = scope.time_range.tz
    requests, endpoints = scope.select(requests, entities, zones)
    endpoint_metrics = daily_metrics(requests, tz, percents).join(
        endpoints, "entity_id"
    )
    return format_summary(
        summarize_days(
            unpivot_metrics(endpoint_metrics, summary_metrics(percents)), tz, percents
        )
    )


def average_band_report_from_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = defaults.BAND_REPORT_START,
    end: str = defaults.BAND_REPORT_END,
    tz: str = defaults.TIME_ZONE,
    zone: str | None = defaults.DEFAULT_ZONE,
    series_cap: int | None = None,
    yellow_ms: float = defaults.YELLOW_MS,
    red_ms: float = defaults.RED_MS,
) -> DataFrame:
    """Report each API's minutes per band of average latency, from the request log."""
    scope = ReportScope(TimeRange(start, end, tz), zone, series_cap)
    report = average_bands(
        *read_tables(spark, data_dir, *_TABLES),
        scope,
        LatencyThresholds(yellow_ms, red_ms)
    )
    return publish_report(
        report, AVERAGE_BAND_LAYOUT, output_dir or scratch_dir(spark, "report")
    ).rows()


def percentile_band_report_from_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = defaults.BAND_REPORT_START,
    end: str = defaults.BAND_REPORT_END,
    tz: str = defaults.TIME_ZONE,
    zone: str | None = defaults.DEFAULT_ZONE,
    series_cap: int | None = None,
    percents: Sequence[int] = defaults.MINUTE_PERCENTILES,
    yellow_ms: float = defaults.YELLOW_MS,
    red_ms: float = defaults.RED_MS,
) -> DataFrame:
    """Report each API's minutes per band of p50, p75 and p95, from the request log."""
    scope = ReportScope(TimeRange(start, end, tz), zone, series_cap)
    report = percentile_bands(
        *read_tables(spark, data_dir, *_TABLES),
        scope,
        percents,
        LatencyThresholds(yellow_ms, red_ms)
    )
    layout = percentile_band_layout(percents)
    output_dir = output_dir or scratch_dir(spark, "report")
    return publish_report(report, layout, output_dir, scope.time_range.title).rows()


def daily_summary_report_from_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = defaults.DAILY_REPORT_START,
    end: str = defaults.DAILY_REPORT_END,
    tz: str = defaults.TIME_ZONE,
    zone: str | None = defaults.DEFAULT_ZONE,
    series_cap: int | None = None,
    percents: Sequence[int] = defaults.DAILY_PERCENTILES,
    yellow_ms: float = defaults.YELLOW_MS,
    red_ms: float = defaults.RED_MS,
) -> DataFrame:
    """Report p50, p70, p90, error rate and request total per local day and API, from the request log."""
    scope = ReportScope(TimeRange(start, end, tz), zone, series_cap)
    report = daily_summary(*read_tables(spark, data_dir, *_TABLES), scope, percents)
    layout = daily_summary_layout(percents, LatencyThresholds(yellow_ms, red_ms))
    output_dir = output_dir or scratch_dir(spark, "report")
    return publish_report(report, layout, output_dir, scope.time_range.title).rows()
