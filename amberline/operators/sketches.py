"""Latency histograms with a relative error bound that can be merged by summing bucket counts.

Follows Masson, Rim and Lee, "DDSketch" (VLDB 2019). Buckets grow geometrically, so fewer than 2,200
cover every positive bigint, and any estimated percentile is within 1% of the true value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, lit, log, when

from amberline.functions.columns import ColumnOrName, as_column

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def latency_bucket(latency_us: ColumnOrName) -> Column:
    """Return the bucket index for a positive latency, or null otherwise."""
    latency_us = as_column(latency_us)
    return when(
        latency_us > 0,
        ceil(log(latency_us) / math.log(_BUCKET_GROWTH_FACTOR)).cast("int"),
    )


def estimate_percentiles(
    buckets: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    *aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` and approximate percentiles such as ``p50`` per group.

    Each percentile estimates the ``ceil(p * n)``-th smallest latency (nearest rank). ``buckets`` has one
    row per group and ``bucket``, with its count in ``requests``. Null buckets are excluded from the ranking.
    """
    bucket_count = when(isnotnull("bucket"), col("requests"))
    window = Window.partitionBy(*keys)
    cumulative = buckets.withColumns(
        {
            "_reached": F.sum(bucket_count).over(window.orderBy("bucket")),
            "_all": F.sum(bucket_count).over(window),
        }
    )

    def estimate_percentile(percent: int) -> Column:
        bucket = F.min(
            when(col("_reached") * 100 >= col("_all") * percent, col("bucket"))
        )
        return (F.pow(lit(_BUCKET_GROWTH_FACTOR), bucket) * (1 - RELATIVE_ERROR)).alias(
            f"p{percent}"
        )

    return cumulative.groupBy(*keys).agg(
        *aggregates, *map(estimate_percentile, percents)
    )
