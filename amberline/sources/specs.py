"""Report specs, each defining a local time range, a time zone, a zone and a series cap."""

from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    str_to_map,
    try_element_at,
    when,
)

from amberline.defaults import TIME_ZONE
from amberline.functions.times import date_range_label, local_to_utc, parse_utc
from amberline.operators.selection import TimeRange
from amberline.sources.tables import COLUMNS

# IANA names missing from the JVM's zone list, mapped to equivalent zone IDs.
_TIMEZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def validate_specs(specs: DataFrame, default_tz: str = TIME_ZONE) -> DataFrame:
    """Validate each spec, adding a ``status``, UTC ``start`` and ``end`` bounds, and a ``date_range`` title.

    The status is ``bad_time``, ``bad_tz``, ``empty_range`` or ``ok``; the first two have null bounds
    and title. Time zones are validated before conversion because an unknown one would fail the Spark job.
    """
    tz_lookup = str_to_map(
        lit(",".join(map(":".join, _supported_timezones(specs.sparkSession).items())))
    )
    with_tz = specs.withColumn(
        "tz", try_element_at(tz_lookup, coalesce("tz", lit(default_tz)))
    )
    has_bad_time = isnull(parse_utc("start_local", "T")) | isnull(
        parse_utc("end_local", "T")
    )
    validated = with_tz.withColumn(
        "flaw", when(has_bad_time, "bad_time").when(isnull("tz"), "bad_tz")
    )
    is_convertible = isnull("flaw")
    with_bounds = validated.withColumns(
        {
            "start": when(is_convertible, local_to_utc("start_local", col("tz"))),
            "end": when(is_convertible, local_to_utc("end_local", col("tz"))),
            "date_range": when(
                is_convertible, date_range_label("start_local", "end_local")
            ),
        }
    )
    status = coalesce(
        "flaw", when(col("start") < col("end"), "ok").otherwise("empty_range")
    )
    return with_bounds.select(
        "spec_id",
        status.alias("status"),
        "start",
        "end",
        "tz",
        "zone_id",
        "series_cap",
        "date_range",
    )


def invalid_specs(specs: DataFrame) -> DataFrame:
    """Return the ``spec_id`` and ``reason`` of each spec that failed ``validate_specs``."""
    return specs.filter(col("status") != "ok").select(
        "spec_id", col("status").alias("reason")
    )


def single_spec(
    spark: SparkSession, time_range: TimeRange, zone: str | None, series_cap: int | None
) -> DataFrame:
    """Create a single-row specs DataFrame with ``spec_id`` 0."""
    values = 0, time_range.start, time_range.end, time_range.tz, zone, series_cap
    fields = zip(COLUMNS["report_specs"].items(), values)
    return spark.range(1).select(
        *(lit(value).cast(dtype).alias(name) for (name, dtype), value in fields)
    )


def _supported_timezones(spark: SparkSession) -> dict[str, str]:
    """Map each IANA time zone name the cluster supports to the zone ID used for conversion."""
    jvm = spark.sparkContext._jvm
    jvm_zone_ids = jvm.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    return {
        name: name for name in sorted(available_timezones().intersection(jvm_zone_ids))
    } | _TIMEZONE_ALIASES
