"""Aggregate daily per-endpoint points into one summary row per local day and API.

Endpoints that share a name are combined with an unweighted average, so a summary percentile is a mean of
percentiles, not the percentile of the API's pooled requests.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, isnotnull, lit, when

from amberline.defaults import DAILY_PERCENTILES, TIME_ZONE
from amberline.functions.numbers import finite_or_null, micros_to_millis, percent_label
from amberline.functions.times import local_day
from amberline.operators.points import percentile_metrics
from amberline.operators.selection import select_metric

SUMMARY_KEY = ["day", "api_name"]


def summary_metrics(percents: Sequence[int] = DAILY_PERCENTILES) -> list[str]:
    """The metrics that a daily summary is made of."""
    return [*percentile_metrics(percents), "count", "error_rate"]


def summarize_days(
    points: DataFrame, tz: str = TIME_ZONE, percents: Sequence[int] = DAILY_PERCENTILES
) -> DataFrame:
    """Build the full summary in one scan and one shuffle from a table containing points for all metrics.

    A day and API gets a row only if it has a percentile point, even one with a null value.
    """
    has_percentile = bool_or(col("metric").isin(percentile_metrics(percents)))
    summary = _group_by_day_and_api(points, tz, *summary_metrics(percents)).agg(
        *map(_percentile_mean, percents),
        _error_rate_mean(),
        _request_total(),
        has_percentile.alias("has_percentile"),
    )
    return summary.filter("has_percentile").drop("has_percentile")


def format_summary(summary: DataFrame) -> DataFrame:
    """Format the summary's day and error rate as strings for the report."""
    return summary.withColumns(
        {"day": col("day").cast("string"), "error_rate": percent_label("error_rate")}
    )


def daily_percentile_mean(
    points: DataFrame, percent: int, tz: str = TIME_ZONE
) -> DataFrame:
    """Compute the daily mean of one percentile in milliseconds, rounding before averaging and not after."""
    return _group_by_day_and_api(points, tz, f"p{percent}").agg(
        _percentile_mean(percent)
    )


def daily_request_total(points: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Compute ``total_request``, the daily sum of counts, which is zero if all counts are missing."""
    return _group_by_day_and_api(points, tz, "count").agg(_request_total())


def daily_error_rate_mean(points: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Compute ``error_rate``, the unrounded daily mean of the endpoints' error rates."""
    return _group_by_day_and_api(points, tz, "error_rate").agg(_error_rate_mean())


def merge_daily_percentiles(*percentiles: DataFrame) -> DataFrame:
    """Combine separately aggregated percentiles with a full outer join on day and API."""
    return reduce(
        lambda left, right: left.join(right, SUMMARY_KEY, "full"), percentiles
    )


def attach_daily_traffic(
    percentiles: DataFrame, error_rates: DataFrame, totals: DataFrame
) -> DataFrame:
    """Left join error rates and request totals onto percentile rows, dropping traffic that has no percentiles."""
    return percentiles.join(error_rates, SUMMARY_KEY, "left").join(
        totals, SUMMARY_KEY, "left"
    )


def _group_by_day_and_api(points: DataFrame, tz: str, *metrics: str) -> GroupedData:
    api_points = select_metric(points, *metrics).filter(isnotnull("api_name"))
    return api_points.withColumn("day", local_day("ts", tz)).groupBy(*SUMMARY_KEY)


def _value_for_metric(metric: str, value: Column) -> Column:
    return when(col("metric") == metric, value)


def _percentile_mean(percent: int) -> Column:
    return avg(_value_for_metric(f"p{percent}", micros_to_millis("value"))).alias(
        f"percentile_{percent}"
    )


def _error_rate_mean() -> Column:
    return avg(_value_for_metric("error_rate", finite_or_null("value"))).alias(
        "error_rate"
    )


def _request_total() -> Column:
    request_count = _value_for_metric(
        "count", coalesce(finite_or_null("value"), lit(0.0))
    )
    return F.sum(request_count).try_cast("bigint").alias("total_request")
