"""Publish reports as CSV, along with their title, highlights and rejected records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from amberline.functions.bands import (
    BANDS,
    DEFAULT_THRESHOLDS,
    LatencyThresholds,
    highlight_band,
)
from amberline.sinks.csv_files import read_csv, write_csv
from amberline.sinks.versions import VersionedFolder


@dataclass(frozen=True)
class ReportLayout:
    """Display settings for a report: sort keys, column headers and the columns to highlight."""

    order: tuple[str, ...]
    headers: Mapping[str, str]
    highlighted: tuple[str, ...] = ()
    thresholds: LatencyThresholds = DEFAULT_THRESHOLDS


AVERAGE_BAND_LAYOUT = ReportLayout(
    ("api_name",), {name: name for name in ("api_name", *BANDS)}
)


def percentile_band_layout(percents: Sequence[int]) -> ReportLayout:
    """Build a layout with the headers ``api_name``, ``green 50``, ``yellow 50``, ``red 50`` and so on."""
    count_headers = {
        f"{band}_{percent}": f"{band} {percent}"
        for percent in percents
        for band in BANDS
    }
    return ReportLayout(("api_name",), {"api_name": "api_name", **count_headers})


def daily_summary_layout(
    percents: Sequence[int], thresholds: LatencyThresholds = DEFAULT_THRESHOLDS
) -> ReportLayout:
    """Build a layout with one row per day and API and highlighted percentile columns."""
    percentile_headers = {
        f"percentile_{percent}": f"Percentile {percent}" for percent in percents
    }
    headers = {
        "day": "Timestamp",
        "api_name": "API Name",
        **percentile_headers,
        "error_rate": "Error Rate",
        "total_request": "Total Request",
    }
    return ReportLayout(
        ("day", "api_name"), headers, tuple(percentile_headers), thresholds
    )


def sort_report(report: DataFrame, layout: ReportLayout) -> DataFrame:
    """Sort the report by the layout's sort keys. Strings sort by code point."""
    return report.orderBy(*layout.order)


def project_report(report: DataFrame, layout: ReportLayout) -> DataFrame:
    """Select the report's columns in display order, aliased to their display headers."""
    return report.select(
        *(col(name).alias(header) for name, header in layout.headers.items())
    )


class PublishedReport:
    """Reader for the latest published report in an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        version = VersionedFolder(spark, output_dir).current()
        self._spark = spark
        self._manifest = version.manifest
        self.path = version.path
        self.title: str | None = version.manifest["title"]

    def rows(self) -> DataFrame:
        """Read the report with its original column names instead of the display headers."""
        return self.part("report").toDF(*self._manifest["columns"])

    def part(self, name: str) -> DataFrame:
        """Read the ``report``, ``highlights`` or ``rejects`` dataset as written."""
        schema = StructType.fromJson(self._manifest["schemas"][name])
        return read_csv(self._spark, f"{self.path}/{name}", schema)


def publish_report(
    report: DataFrame,
    layout: ReportLayout,
    output_dir: str,
    title: str | None = None,
    rejects: DataFrame | None = None,
) -> PublishedReport:
    """Write the report with any highlights and rejects, then commit them atomically as the current version."""
    spark = report.sparkSession
    with VersionedFolder(spark, output_dir).new_version() as staged:
        staged.manifest.update(title=title, columns=list(layout.headers), schemas={})

        def write_part(name: str, df: DataFrame) -> None:
            write_csv(df, f"{staged.path}/{name}")
            staged.manifest["schemas"][name] = df.schema.jsonValue()

        display_df = project_report(sort_report(report, layout), layout)
        write_part("report", display_df)
        if layout.highlighted:
            written_df = read_csv(spark, f"{staged.path}/report", display_df.schema)
            write_part("highlights", _highlight_bands(written_df, layout))
        if rejects is not None:
            write_part("rejects", rejects)
    return PublishedReport(spark, output_dir)


def _highlight_bands(df: DataFrame, layout: ReportLayout) -> DataFrame:
    keys = [layout.headers[name] for name in layout.order]
    highlight_cols = [layout.headers[name] for name in layout.highlighted]
    return df.select(
        *keys,
        *(
            highlight_band(header, layout.thresholds).alias(header)
            for header in highlight_cols
        ),
    )
