"""Change point detection for endpoint latency, using binary segmentation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, exp, get, inline, sort_array, struct

from amberline.defaults import TIME_ZONE
from amberline.functions.kernels import apply_arrow_kernel
from amberline.operators.points import daily_log_latency
from amberline.sources.tables import read_table

# Splits whose gains are within this tolerance are treated as tied, and the earliest is chosen.
_TIE_TOLERANCE = 1e-9

_SHIFT_TYPE = pa.struct(
    [("index", pa.int32()), ("before", pa.float64()), ("after", pa.float64())]
)


def find_change_points(
    levels: np.ndarray, min_length: int, min_gain: float
) -> list[int]:
    """Return the sorted indices at which a split reduces the sum of squared errors by more than ``min_gain``."""
    change_points, segments = [], [(0, len(levels))]
    while segments:
        start, end = segments.pop()
        length = end - start
        left_sizes = np.arange(min_length, length - min_length + 1)
        if not left_sizes.size:
            continue
        cusum = np.cumsum(levels[start:end] - levels[start:end].mean())[left_sizes - 1]
        gains = cusum**2 * length / (left_sizes * (length - left_sizes))
        best_idx = np.argmax(gains >= gains.max() - _TIE_TOLERANCE)
        if gains[best_idx] > min_gain:
            change_points.append(start + int(left_sizes[best_idx]))
            segments += [(start, change_points[-1]), (change_points[-1], end)]
    return sorted(change_points)


def latency_change_points(
    spark: SparkSession,
    data_dir: str,
    metric: str = "p50",
    min_days: int = 3,
    min_gain: float = 0.5,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Detect the days on which a sustained shift in an endpoint's latency began, such as after a release."""

    def detect_shifts(histories: pa.Array) -> pa.Array:
        results = []
        for levels in histories.to_numpy(zero_copy_only=False):
            change_points = find_change_points(levels, min_days, min_gain)
            means = (
                [segment.mean() for segment in np.split(levels, change_points)]
                if change_points
                else []
            )
            results.append(list(zip(change_points, means, means[1:])))
        return pa.array(results, pa.list_(_SHIFT_TYPE))

    histories = (
        daily_log_latency(read_table(spark, data_dir, "daily_series"), metric, tz)
        .groupBy("entity_id")
        .agg(sort_array(collect_list(struct("day", "level"))).alias("days"))
    )
    shifts = apply_arrow_kernel(
        detect_shifts,
        "array<struct<index: int, before: double, after: double>>",
        "days.level",
    )
    return (
        histories.withColumn("shifts", shifts)
        .select("entity_id", "days", inline("shifts"))
        .select(
            "entity_id",
            get("days", "index")["day"].alias("day"),
            exp("before").alias("before_ms"),
            exp("after").alias("after_ms"),
        )
    )
