"""Filter rows by metric, time range, zone and series cap, and join endpoint names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, isnotnull, lit, struct

from amberline.defaults import MAX_SERIES, TIME_ZONE
from amberline.functions.times import day_start, local_day
from amberline.operators.ordered import top_n_per_group, add_row_number
from amberline.operators.skew import skew_aware_join
from amberline.sinks.scratch import materialize


def parse_local_time(text: str, tz: str = TIME_ZONE) -> datetime:
    """Parse a local ``yyyy-MM-ddTHH:mm:ss`` time to UTC. Times in a DST gap or overlap resolve to standard time."""
    local_time = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    if local_time.isoformat() != text:
        raise ValueError(f"Time {text!r} is not written like 2024-09-08T00:00:00")
    try:
        zone_info = ZoneInfo(tz)
    except (ZoneInfoNotFoundError, OSError) as error:
        raise ValueError(f"Unknown time zone {tz!r}") from error
    return max(
        local_time.replace(tzinfo=zone_info, fold=fold).astimezone(timezone.utc)
        for fold in (0, 1)
    )


@dataclass(frozen=True)
class TimeRange:
    """A half-open range ``[start, end)`` in local wall-clock time. Invalid bounds raise ValueError."""

    start: str
    end: str
    tz: str = TIME_ZONE

    def __post_init__(self) -> None:
        start, end = self.instants
        if start >= end:
            raise ValueError(f"The range from {self.start} to {self.end} is empty")

    @property
    def instants(self) -> tuple[datetime, datetime]:
        return parse_local_time(self.start, self.tz), parse_local_time(
            self.end, self.tz
        )

    @property
    def title(self) -> str:
        start_date, end_date = (
            datetime.fromisoformat(bound).date() for bound in (self.start, self.end)
        )
        return f"Date Range: {start_date} - {end_date}"


def select_metric(series: DataFrame, *metrics: str) -> DataFrame:
    """Keep rows for the given metrics."""
    return series.filter(col("metric").isin(*metrics))


def optional_range(
    start: str | None, end: str | None, tz: str = TIME_ZONE
) -> TimeRange | None:
    """Return the range between two bounds, or None if neither is given."""
    if (start is None) != (end is None):
        raise ValueError("Give both start and end, or neither")
    return None if start is None else TimeRange(start, end, tz)


def filter_time_range(df: DataFrame, time_range: TimeRange | None) -> DataFrame:
    """Keep rows whose ``ts`` is in the range, if one is given. Literal bounds allow predicate pushdown."""
    if time_range is None:
        return df
    start, end = time_range.instants
    return df.filter((col("ts") >= start) & (col("ts") < end))


def filter_days(df: DataFrame, days: Sequence[date], tz: str = TIME_ZONE) -> DataFrame:
    """Keep rows whose ``ts`` falls on one of the local days, adding ``ts`` bounds for predicate pushdown."""
    if not days:
        return df.filter(lit(False))
    start, end = (
        day_start(lit(day), tz) for day in (min(days), max(days) + timedelta(days=1))
    )
    return df.filter(
        (col("ts") >= start) & (col("ts") < end) & local_day("ts", tz).isin(list(days))
    )


def zone_members(zones: DataFrame, zone: str) -> DataFrame:
    """Return the ``entity_id`` of each membership row for a zone."""
    return zones.filter(col("zone_id") == zone).select("entity_id")


def filter_zone(df: DataFrame, zones: DataFrame, zone: str | None) -> DataFrame:
    """Keep rows for a zone's endpoints, or all rows if ``zone`` is None. Repeated memberships don't duplicate rows."""
    if zone is None:
        return df
    return skew_aware_join(
        df, zone_members(zones, zone), ["entity_id"], "left_semi"
    ).select(*df.columns)


def named_entities(entities: DataFrame) -> DataFrame:
    """Return the endpoints that have a display name."""
    return entities.filter(isnotnull("api_name"))


def attach_names(
    df: DataFrame,
    entities: DataFrame,
    is_small: bool | None = None,
    hottest: Mapping[int, int] | None = None,
) -> DataFrame:
    """Left join ``api_name`` from the catalog, leaving it null for unmatched endpoints.

    ``is_small`` and ``hottest`` are passed to ``skew_aware_join``.
    """
    joined = skew_aware_join(
        df, entities, ["entity_id"], "left", is_small=is_small, hottest=hottest
    )
    return joined.select(*df.columns, "api_name")


def join_api_names(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Inner join ``api_name`` from the catalog, dropping rows for unmatched or unnamed endpoints."""
    return skew_aware_join(df, named_entities(entities), ["entity_id"])


def series_order() -> list[Column]:
    """Return the sort keys for displaying series: name in code point order with nulls last, then endpoint."""
    return [asc_nulls_last("api_name"), asc("entity_id")]


def with_row_number(series: DataFrame) -> DataFrame:
    """Add ``row_no``, the row number within each metric in display order."""
    return add_row_number(
        series, ["metric"], [*series_order(), "ts", "fetched_at"], "row_no"
    )


def cap_series(series: DataFrame, cap: int = MAX_SERIES) -> DataFrame:
    """Keep all rows of each metric's first ``cap`` series in display order, and add ``series_rank``.

    A series is identified by name and endpoint, so a renamed endpoint counts as two series.
    """
    distinct_series = series.select("metric", "api_name", "entity_id").distinct()
    # A struct join key is null-safe, so series with a null name still match their rank.
    join_key = struct("metric", "api_name", "entity_id").alias("_series")
    top_series = top_n_per_group(
        distinct_series, ["metric"], series_order(), cap, "series_rank"
    ).select(join_key, "series_rank")
    return skew_aware_join(
        series.select("*", join_key), materialize(top_series), ["_series"]
    ).drop("_series")


def limit_endpoints(df: DataFrame, entities: DataFrame, cap: int | None) -> DataFrame:
    """Keep rows for the first ``cap`` endpoints of ``df`` in display order, or all rows if ``cap`` is None."""
    if cap is None:
        return df
    endpoints = df.select("entity_id").distinct().join(entities, "entity_id", "left")
    top_endpoints = top_n_per_group(endpoints, [], series_order(), cap, "place").select(
        "entity_id"
    )
    return skew_aware_join(df, materialize(top_endpoints), ["entity_id"], "left_semi")
