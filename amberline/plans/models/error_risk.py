"""Per-API ridge-penalized logistic regression of server errors on log latency, fitted from a single scan.

The likelihood depends on the outcomes only through two sums, and otherwise on a smooth function of log
latency. Requests are therefore aggregated into bins 0.2% wide, each represented by two points that preserve
its count, mean and variance. This changes the fit by about 1e-9 and reduces even the busiest API to a few
thousand rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    exp,
    floor,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from amberline.functions.kernels import apply_arrow_kernel, flatten_structs
from amberline.operators.rollups import error_count, request_count
from amberline.operators.selection import join_api_names
from amberline.sources.tables import read_tables

_BINS_PER_LOG_UNIT = 512
# A fit converges when its step is below the first tolerance, or its gradient per request is below the second.
_CONVERGENCE_TOLERANCE = 1e-11
_ROUNDING_TOLERANCE = 1e-13
# Iteration limit, far above what any fit needs; reaching it raises an error.
_MAX_STEPS = 10_000


def fit_logistic(bins: pa.Array) -> pa.Array:
    """Fit ``[intercept, slope]`` to each row's bins using Newton's method, vectorized across rows."""
    row_idx, mean, stddev, requests, errors, error_sum = flatten_structs(bins)
    observed = np.stack(
        [np.bincount(row_idx, errors), np.bincount(row_idx, error_sum)], axis=1
    )
    request_counts = np.bincount(row_idx, requests)
    error_rate = (observed[:, 0] + 0.5) / (request_counts + 1)
    coefs = np.stack(
        [np.log(error_rate / (1 - error_rate)), np.zeros(len(error_rate))], axis=1
    )
    row_idx = np.repeat(row_idx, 2)
    weight = np.repeat(requests / 2, 2)
    x = np.stack([mean - stddev, mean + stddev], axis=1).ravel()
    row_offsets = np.flatnonzero(np.diff(row_idx, prepend=-1))

    def compute_moments(weights: np.ndarray, num_moments: int) -> np.ndarray:
        return np.stack(
            [
                np.add.reduceat(weights * x**power, row_offsets)
                for power in range(num_moments)
            ],
            axis=1,
        )

    for _ in range(_MAX_STEPS):
        probability = np.exp(
            -np.logaddexp(0, -(coefs[row_idx, 0] + coefs[row_idx, 1] * x))
        )
        gradient = observed - compute_moments(weight * probability, 2) - coefs
        hessian = compute_moments(weight * probability * (1 - probability), 3)[
            :, [[0, 1], [1, 2]]
        ] + np.eye(2)
        step = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        # Damp the step based on the largest log-odds change it would cause, so that it always improves the fit.
        max_logit_change = (
            np.maximum.reduceat(
                np.abs(step[row_idx, 0] + step[row_idx, 1] * x), row_offsets
            )
            + _CONVERGENCE_TOLERANCE
        )
        coefs += step * (np.log1p(max_logit_change) / max_logit_change)[:, None]
        if (
            (np.abs(step).max(axis=1) < _CONVERGENCE_TOLERANCE)
            | (np.abs(gradient).max(axis=1) < _ROUNDING_TOLERANCE * request_counts)
        ).all():
            return pa.array(list(coefs), pa.list_(pa.float64()))
    raise ArithmeticError(f"A logistic fit did not converge in {_MAX_STEPS} steps")


def error_latency_model(
    spark: SparkSession, data_dir: str, min_requests: int = 50
) -> DataFrame:
    """Model each API's server error probability as a function of latency, and report it at 1 s and 2 s."""
    requests, entities = read_tables(spark, data_dir, "requests", "entities")
    valid_requests = requests.filter((col("latency_us") > 0) & isnotnull("is_error"))
    log_latency = log(col("latency_us") / 1e6)
    bin_aggregates = {
        "mean": avg(log_latency),
        "spread": stddev_pop(log_latency),
        "requests": request_count(),
        "errors": error_count(),
        "error_sum": F.sum(when(col("is_error"), log_latency).otherwise(0.0)),
    }
    api_models = (
        join_api_names(valid_requests, entities)
        .groupBy("api_name", floor(log_latency * _BINS_PER_LOG_UNIT).alias("bin"))
        .agg(*(aggregate.alias(name) for name, aggregate in bin_aggregates.items()))
        .groupBy("api_name")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            collect_list(struct(*bin_aggregates)).alias("bins"),
        )
        .filter(col("requests") >= min_requests)
        .withColumn("fit", apply_arrow_kernel(fit_logistic, "array<double>", "bins"))
    )
    intercept = col("fit")[0]
    slope = col("fit")[1]

    def predict_risk(seconds: int) -> Column:
        return (1 / (1 + exp(-(intercept + slope * math.log(seconds))))).alias(
            f"risk_at_{seconds}s"
        )

    odds_ratio = F.pow(lit(2.0), slope).alias("odds_per_doubling")
    return api_models.select(
        "api_name", "requests", "errors", predict_risk(1), predict_risk(2), odds_ratio
    )
