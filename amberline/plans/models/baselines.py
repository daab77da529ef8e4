"""Latency baselines for setting per-endpoint thresholds."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from amberline.defaults import BAND_REPORT_START, TIME_ZONE
from amberline.functions.kernels import apply_arrow_kernel
from amberline.functions.numbers import percentile_of_sorted
from amberline.functions.times import local_hour
from amberline.operators.rollups import minute_metrics, filter_valid_latency
from amberline.operators.selection import parse_local_time
from amberline.operators.skew import hot_group_filter, skew_aware_join
from amberline.sinks.scratch import materialize
from amberline.sources.tables import read_table

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

_ALL_HOURS = -1
_CLIPPED_STATS_TYPES = {
    "requests": "bigint",
    "passes": "int",
    "kept": "bigint",
    "mean": "double",
    "stddev": "double",
}


def clip_outliers(
    latencies: DataFrame, sigmas: float = 3.5, max_passes: int = 10
) -> DataFrame:
    """Compute latency statistics per endpoint after iterative sigma clipping.

    Each pass permanently removes values more than ``sigmas`` standard deviations from the mean of the
    remaining values. Non-skewed endpoints run all passes after a single shuffle. Hot endpoints, which
    are too large for one task, stay distributed and use one aggregation per pass.
    """
    if sigmas <= 1:
        raise ValueError("sigmas must be above 1, or a pass could remove every latency")
    is_hot = hot_group_filter(latencies, ["entity_id"])
    if is_hot is None:
        return _clip_in_tasks(latencies, sigmas, max_passes)
    non_skewed_stats = _clip_in_tasks(latencies.filter(~is_hot), sigmas, max_passes)
    return non_skewed_stats.unionByName(
        _clip_by_aggregation(materialize(latencies.filter(is_hot)), sigmas, max_passes)
    )


def clipped_latency_baseline(
    spark: SparkSession, data_dir: str, sigmas: float = 3.5, max_passes: int = 10
) -> DataFrame:
    """Estimate each endpoint's baseline latency mean and standard deviation using iterative sigma clipping."""
    latencies = filter_valid_latency(read_table(spark, data_dir, "requests")).select(
        "entity_id", "latency_us"
    )
    return clip_outliers(
        latencies.filter(isnotnull("entity_id")), sigmas, max_passes
    ).select(
        "entity_id",
        "requests",
        "kept",
        col("passes").alias("rounds"),
        (col("mean") / 1000).alias("mean_ms"),
        (col("stddev") / 1000).alias("stddev_ms"),
    )


def seasonal_latency_anomalies(
    spark: SparkSession,
    data_dir: str,
    train_until: str = BAND_REPORT_START,
    min_minutes: int = 10,
    threshold: float = 3.5,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Score each minute after the training period against the endpoint's baseline for that local hour.

    An hour with too few training minutes falls back to the endpoint's all-hours baseline. Medians are
    computed over per-minute means, so even the busiest endpoint has at most 1,440 values per day.
    """
    requests = filter_valid_latency(read_table(spark, data_dir, "requests"))
    is_training = col("ts") < parse_local_time(train_until, tz).replace(second=0)

    def aggregate_minutes(df: DataFrame) -> DataFrame:
        return minute_metrics(df).withColumns(
            {"mean_ms": col("avg") / 1000, "hour": local_hour("ts", tz)}
        )

    deviations = sort_array(
        transform("means", lambda mean: F.abs(mean - col("expected_ms")))
    )
    baseline = struct(
        "expected_ms", percentile_of_sorted("deviations", 50).alias("spread_ms")
    )
    profiles = (
        aggregate_minutes(requests.filter(is_training))
        .withColumn("hour", explode(array("hour", lit(_ALL_HOURS))))
        .groupBy("entity_id", "hour")
        .agg(sort_array(collect_list("mean_ms")).alias("means"))
        .filter(size("means") >= min_minutes)
        .withColumn("expected_ms", percentile_of_sorted("means", 50))
        .withColumn("deviations", deviations)
        .groupBy("entity_id")
        .agg(map_from_entries(collect_list(struct("hour", baseline))).alias("by_hour"))
    )
    matched_baseline = coalesce(
        *(try_element_at("by_hour", hour) for hour in (col("hour"), lit(_ALL_HOURS)))
    )
    return (
        aggregate_minutes(requests.filter(~is_training))
        .join(profiles, "entity_id")
        .withColumn("usual", matched_baseline)
        .select("entity_id", col("ts").alias("minute_start"), "mean_ms", "usual.*")
        .withColumn(
            "score",
            try_divide(
                col("mean_ms") - col("expected_ms"), col("spread_ms") * _MAD_TO_SIGMA
            ),
        )
        .withColumn("anomaly", (col("score") > threshold).eqNullSafe(True))
    )


def _clip_in_tasks(latencies: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    def sigma_clip(latency_lists: pa.Array) -> pa.Array:
        row_idx = latency_lists.value_parent_indices().to_numpy()
        latency = latency_lists.flatten().to_numpy()
        request_counts = np.bincount(row_idx)
        passes = np.zeros(len(latency_lists), np.int32)
        for pass_number in range(1, max_passes + 2):
            inlier_counts = np.bincount(row_idx)
            mean = np.bincount(row_idx, latency) / inlier_counts
            abs_deviation = np.abs(latency - mean[row_idx])
            stddev = np.sqrt(np.bincount(row_idx, abs_deviation**2) / inlier_counts)
            is_outlier = abs_deviation > sigmas * stddev[row_idx]
            if pass_number > max_passes or not is_outlier.any():
                break
            passes[row_idx[is_outlier]] = pass_number
            row_idx = row_idx[~is_outlier]
            latency = latency[~is_outlier]
        return pa.StructArray.from_arrays(
            [request_counts, passes, inlier_counts, mean, stddev],
            list(_CLIPPED_STATS_TYPES),
        )

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _CLIPPED_STATS_TYPES.items()
    )
    grouped = latencies.groupBy("entity_id").agg(
        collect_list("latency_us").alias("latencies")
    )
    clipped = grouped.withColumn(
        "clipped", apply_arrow_kernel(sigma_clip, f"struct<{fields}>", "latencies")
    )
    return clipped.select("entity_id", "clipped.*")


def _clip_by_aggregation(
    latencies: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Sigma-clip with one aggregation per pass. Inliers always form an interval, so only its bounds carry over."""
    latency = col("latency_us")
    lower, upper = (
        col("mean") + col("stddev") * z_score for z_score in (-sigmas, sigmas)
    )
    has_outliers = (col("min") < lower) | (col("max") > upper)
    remaining = latencies.withColumn("requests", lit(None).cast("bigint"))
    final_stats = []
    for pass_number in range(max_passes + 1):
        stats = materialize(
            remaining.groupBy("entity_id").agg(
                coalesce(F.max("requests"), count("*")).alias("requests"),
                lit(pass_number).alias("passes"),
                count("*").alias("kept"),
                avg(latency).alias("mean"),
                stddev_pop(latency).alias("stddev"),
                F.min(latency).alias("min"),
                F.max(latency).alias("max"),
            )
        )
        needs_another_pass = has_outliers & (col("passes") < max_passes)
        final_stats.append(stats.filter(~needs_another_pass).drop("min", "max"))
        intervals = stats.filter(needs_another_pass).select(
            "entity_id",
            "requests",
            greatest("min", lower).alias("from"),
            least("max", upper).alias("to"),
        )
        if intervals.isEmpty():
            break
        remaining = skew_aware_join(latencies, intervals, ["entity_id"]).filter(
            latency.between(col("from"), col("to"))
        )
    return reduce(DataFrame.unionByName, final_stats)
