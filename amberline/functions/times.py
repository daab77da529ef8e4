"""Column expressions for timestamps, local dates and wall-clock strings.

All calculations use epoch offsets, because Spark's calendar functions interpret timestamps in
the session time zone and would give different results across clusters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.columns import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TimeZone = str | Column


def shift(ts: ColumnOrName, micros: int | Column) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(ts) + micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def period_index(ts: ColumnOrName, period_micros: int) -> Column:
    """Return the number of complete periods since the epoch. ``period_micros`` must be a multiple of one second."""
    return floor(unix_seconds(ts) / (period_micros // SECOND))


def period_start(ts: ColumnOrName, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its UTC-aligned period of ``period_micros`` microseconds."""
    return timestamp_micros(period_index(ts, period_micros) * period_micros)


def utc_day(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def local_day(ts: ColumnOrName, tz: TimeZone = TIME_ZONE) -> Column:
    """Return the calendar date of a timestamp in ``tz``."""
    return utc_day(from_utc_timestamp(ts, tz))


def local_hour(ts: ColumnOrName, tz: TimeZone = TIME_ZONE) -> Column:
    """Return the hour of day (0 to 23) of a timestamp in ``tz``."""
    return pmod(period_index(from_utc_timestamp(ts, tz), HOUR), lit(24)).cast("int")


def local_hour_start(ts: ColumnOrName, tz: TimeZone = TIME_ZONE) -> Column:
    """Truncate a timestamp to the start of its local hour in ``tz``."""
    return shift(ts, -pmod(unix_micros(from_utc_timestamp(ts, tz)), lit(HOUR)))


def day_start(day: ColumnOrName, tz: TimeZone = TIME_ZONE) -> Column:
    """Return the timestamp at which a calendar date begins in ``tz``."""
    return to_utc_timestamp(timestamp_micros(unix_date(day) * DAY), tz)


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(day, weekday(day))


def parse_utc(text: ColumnOrName, separator: str = " ") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC; null unless the format matches exactly and the timestamp is valid."""
    text = as_column(text)
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d\z"
    return when(text.rlike(pattern), concat(text, lit("Z")).try_cast("timestamp"))


def local_to_utc(local_text: ColumnOrName, tz: TimeZone = TIME_ZONE) -> Column:
    """Convert a ``yyyy-MM-ddTHH:mm:ss`` local time in ``tz`` to a UTC timestamp; null for invalid input.

    Times in a DST gap or overlap are interpreted as standard time. Spark already does this for
    gaps, but resolves overlaps to the earlier, daylight-saving occurrence.
    """
    local_ts = parse_utc(local_text, "T")
    default_utc = to_utc_timestamp(local_ts, tz)
    next_day_offset_utc = shift(to_utc_timestamp(shift(local_ts, DAY), tz), -DAY)
    matches_local_time = from_utc_timestamp(next_day_offset_utc, tz) == local_ts
    return when(matches_local_time, next_day_offset_utc).otherwise(default_utc)


def format_utc(ts: ColumnOrName) -> Column:
    """An instant printed like ``2024-09-07T17:00:00Z``."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("Z"))


def date_range_label(start: ColumnOrName, end: ColumnOrName) -> Column:
    """A title like ``Date Range: 2024-08-26 - 2024-09-11``, from two dates or wall-clock texts."""
    start, end = (
        substring_index(as_column(bound).cast("string"), "T", 1)
        for bound in (start, end)
    )
    return concat(lit("Date Range: "), start, lit(" - "), end)
