"""Classify latency into green, yellow and red bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, count_if, lit, when

from amberline.defaults import RED_MS, YELLOW_MS
from amberline.functions.columns import ColumnOrName, as_column
from amberline.functions.numbers import micros_to_millis, nan_to_null

# Ordered by increasing severity.
BANDS = ("green", "yellow", "red")


@dataclass(frozen=True)
class LatencyThresholds:
    """Green/yellow and yellow/red latency thresholds, in milliseconds."""

    yellow_ms: float = YELLOW_MS
    red_ms: float = RED_MS

    def __post_init__(self) -> None:
        if not self.yellow_ms < self.red_ms:
            raise ValueError(
                f"Yellow ({self.yellow_ms} ms) must begin below red ({self.red_ms} ms)"
            )


DEFAULT_THRESHOLDS = LatencyThresholds()


def latency_band(
    millis: ColumnOrName, thresholds: LatencyThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return the latency band used by the minute reports, or null for a value exactly on a threshold."""
    millis = nan_to_null(millis)
    yellow = thresholds.yellow_ms
    red = thresholds.red_ms
    return (
        when(millis < yellow, "green")
        .when(millis > red, "red")
        .when((millis > yellow) & (millis < red), "yellow")
    )


def latency_band_from_micros(
    micros: ColumnOrName, thresholds: LatencyThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return the band for a latency in microseconds, after rounding to 0.01 ms."""
    return latency_band(micros_to_millis(micros), thresholds)


def is_red(micros: ColumnOrName) -> Column:
    """Return whether a latency in microseconds is in the red band; never null."""
    return latency_band_from_micros(micros).eqNullSafe("red")


def highlight_band(
    millis: ColumnOrName, thresholds: LatencyThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """The colour of a daily summary cell: green 0 to 999, yellow 1000 to 1999, red above 1999.

    Unlike ``latency_band``, this grades the thresholds themselves, but neither negatives nor 999.5.
    """
    millis = nan_to_null(millis)
    yellow = thresholds.yellow_ms
    red = thresholds.red_ms
    return (
        when(millis.between(0, yellow - 1), "green")
        .when(millis.between(yellow, red - 1), "yellow")
        .when(millis > red - 1, "red")
    )


def band_severity(band: ColumnOrName) -> Column:
    """Return 1 for green, 2 for yellow, 3 for red, or null for a null band."""
    return array_position(lit(list(BANDS)), as_column(band))


def band_count_aggregates(band: ColumnOrName) -> list[Column]:
    """Return aggregate expressions ``green``, ``yellow`` and ``red`` that count the rows in each band."""
    return [count_if(as_column(band) == name).alias(name) for name in BANDS]
