"""Detect changes that late-arriving data has made to published daily summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    date_add,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.numbers import finite_or_null, micros_to_millis
from amberline.functions.times import local_day
from amberline.operators.daily_summary import summary_metrics
from amberline.operators.points import POINT_KEY
from amberline.operators.selection import select_metric
from amberline.sinks.reports import ReportLayout, publish_report
from amberline.sinks.scratch import scratch_dir
from amberline.sources.tables import read_table

# Absolute tolerance within which two values are considered equal.
_TOLERANCE = 0.00001

_CELL_KEY = ("day", "api_name", "metric")
_LAYOUT = ReportLayout(
    _CELL_KEY,
    {name: name for name in (*_CELL_KEY, "change", "published_value", "current_value")},
)


def find_restated_cells(
    series: DataFrame, tz: str = TIME_ZONE, days_until_published: int = 1
) -> DataFrame:
    """Return the cells that differ between the published and current summaries, computing both in one scan."""
    is_on_time = local_day("fetched_at", tz) <= date_add("day", days_until_published)
    fetch_times = {
        "published": when(is_on_time, col("fetched_at")),
        "current": col("fetched_at"),
    }
    is_count = col("metric") == "count"
    is_percentile = col("metric").startswith("p")
    display_value = (
        when(is_percentile, micros_to_millis("value"))
        .otherwise(finite_or_null("value"))
        .alias("value")
    )
    latest_per_version = [
        max_by(
            struct(lit(name).alias("edition"), "api_name", display_value), fetched_at
        )
        for name, fetched_at in fetch_times.items()
    ]

    def cell_aggregates(version: str) -> list[Column]:
        is_in_version = col("edition") == version
        value = when(is_in_version, col("value"))
        total = F.sum(when(is_in_version, coalesce("value", lit(0.0))))
        cell_value = when(is_count, total - total % 1).otherwise(avg(value))
        return [
            bool_or(is_in_version).alias(f"is_{version}"),
            cell_value.alias(f"{version}_value"),
        ]

    published = col("published_value")
    current = col("current_value")
    is_changed = (published.isNull() != current.isNull()) | (
        F.abs(published - current) > _TOLERANCE
    )
    change_type = (
        when(~col("is_published"), "added")
        .when(~col("is_current"), "removed")
        .when(is_changed, "changed")
    )
    return (
        select_metric(series, *summary_metrics())
        .withColumn("day", local_day("ts", tz))
        .groupBy(*POINT_KEY, "day")
        .agg(array(*latest_per_version).alias("editions"))
        .select("day", "metric", inline("editions"))
        .filter(isnotnull("api_name"))
        .groupBy(*_CELL_KEY)
        .agg(*cell_aggregates("published"), *cell_aggregates("current"))
        .withColumn("change", change_type)
        .filter(isnotnull("change"))
        .select(*_LAYOUT.headers)
    )


def daily_summary_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tz: str = TIME_ZONE,
    days_until_published: int = 1,
) -> DataFrame:
    """List the cells of published daily summaries that later fetches added, removed or changed.

    A day's published summary covers the data fetched by the end of the local day ``days_until_published`` days later.
    """
    restated_cells = find_restated_cells(
        read_table(spark, data_dir, "daily_series"), tz, days_until_published
    )
    return publish_report(
        restated_cells, _LAYOUT, output_dir or scratch_dir(spark, "restatements")
    ).rows()
