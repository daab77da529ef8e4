"""Count minutes by latency band and pivot the counts into report columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from amberline.defaults import MINUTE_PERCENTILES
from amberline.functions.bands import (
    BANDS,
    DEFAULT_THRESHOLDS,
    LatencyThresholds,
    latency_band_from_micros,
)
from amberline.operators.points import percentile_metrics
from amberline.operators.selection import select_metric


def count_bands(
    points: DataFrame,
    keys: Sequence[str],
    thresholds: LatencyThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count ``minutes`` per group and latency ``band`` of ``value``, dropping points with a null key or band."""
    banded = points.select(
        *keys, latency_band_from_micros("value", thresholds).alias("band")
    )
    return banded.dropna().groupBy(*keys, "band").agg(count("*").alias("minutes"))


def pivot_bands(counts: DataFrame, keys: Sequence[str] = ("api_name",)) -> DataFrame:
    """Pivot band counts into ``green``, ``yellow`` and ``red`` totals, with zero for missing bands."""
    return counts.groupBy(*keys).agg(
        *(F.sum(_minutes_in_band(band)).alias(band) for band in BANDS)
    )


def merge_band_counts(
    counts: DataFrame, percents: Sequence[int] = MINUTE_PERCENTILES
) -> DataFrame:
    """Pivot the band counts of several percentile metrics into one row per API, with columns such as ``green_50``.

    An API with no banded minutes for a percentile gets nulls, not zeros, in those three columns. This matches
    a full outer join of the per-percentile reports, but needs only a single aggregation.
    """
    metrics = percentile_metrics(percents)
    columns = [
        F.sum(when(col("metric") == metric, _minutes_in_band(band))).alias(
            f"{band}_{percent}"
        )
        for percent, metric in zip(percents, metrics)
        for band in BANDS
    ]
    return select_metric(counts, *metrics).groupBy("api_name").agg(*columns)


def _minutes_in_band(band: str) -> Column:
    return when(col("band") == band, col("minutes")).otherwise(0)
