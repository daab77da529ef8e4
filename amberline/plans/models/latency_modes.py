"""Model each endpoint's latency as a mixture of log-normal modes, fitted by expectation-maximization (EM).

Spark aggregates the request log into a histogram of at most 440 bins per endpoint, and EM runs on those bins.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    exp,
    floor,
    isnotnull,
    log,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
)

from amberline.functions.bands import latency_band
from amberline.functions.kernels import apply_arrow_kernel, flatten_structs
from amberline.operators.rollups import request_count
from amberline.operators.sizing import repartition_across_cores
from amberline.sources.tables import read_table

_BIN_WIDTH = 0.1

# EM stops when an iteration improves the log-likelihood per request by less than this. The variance floor
# bounds the likelihood from above, so every fit converges.
_CONVERGENCE_TOLERANCE = 1e-5

# Uniform background density that absorbs outliers, such as a request that hung for an hour, so that they
# don't distort the modes.
_BACKGROUND_DENSITY = 1e-5

# Minimum separation (in standard deviations) and request count for modes to be considered distinct.
_MIN_SEPARATION = 2.0
_MIN_MODE_REQUESTS = 5

_MODE_TYPE = pa.struct(
    [("share", pa.float64()), ("mean", pa.float64()), ("variance", pa.float64())]
)


class _Histograms(NamedTuple):
    """Concatenated histogram bins of multiple endpoints, sorted in ascending order within each endpoint."""

    row: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    requests: np.ndarray


def fit_mixtures(bins: pa.Array, max_modes: int, min_requests: int) -> pa.Array:
    """Return each row's modes, fastest first, from the lowest-BIC mixture whose modes are distinct."""
    histograms = _Histograms(*flatten_structs(bins))
    sample_sizes = np.bincount(histograms.row, histograms.requests)
    best_modes = [[]] * len(sample_sizes)
    best_bic = np.full(len(sample_sizes), np.inf)
    for num_modes in range(1, max_modes + 1):
        for initial_means in _initial_means(histograms, sample_sizes, num_modes):
            modes, log_likelihood = _run_em(histograms, sample_sizes, initial_means)
            bic = (3 * num_modes - 1) * np.log(sample_sizes) - 2 * log_likelihood
            is_eligible = (num_modes == 1) | (
                (sample_sizes >= min_requests)
                & _are_modes_distinct(modes, sample_sizes)
            )
            for row in np.flatnonzero((bic < best_bic) & is_eligible):
                best_modes[row], best_bic[row] = list(map(tuple, modes[row])), bic[row]
    return pa.array(best_modes, pa.list_(_MODE_TYPE))


def latency_mode_mixture(
    spark: SparkSession, data_dir: str, max_modes: int = 4, min_requests: int = 30
) -> DataFrame:
    """Fit each endpoint's latency modes, such as cache hits, normal calls and timeouts, and their shares.

    Modes are numbered from fastest to slowest. About two thirds of a mode's requests lie within a factor of
    ``spread`` of its ``median_ms``. Only requests with a positive latency are used; an endpoint with fewer
    than ``min_requests`` of them gets a single mode.
    """

    def fit(batch: pa.Array) -> pa.Array:
        return fit_mixtures(batch, max_modes, min_requests)

    log_latency = log(col("latency_us") / 1000)
    bins = (
        read_table(spark, data_dir, "requests")
        .filter(isnotnull("entity_id") & (col("latency_us") > 0))
        .groupBy("entity_id", floor(log_latency / _BIN_WIDTH))
        .agg(
            struct(
                avg(log_latency),
                var_pop(log_latency),
                request_count().alias("requests"),
            ).alias("bin")
        )
    )
    histograms = (
        repartition_across_cores(bins, "entity_id")
        .groupBy("entity_id")
        .agg(
            F.sum("bin.requests").alias("requests"),
            sort_array(collect_list("bin")).alias("bins"),
        )
    )
    modes = apply_arrow_kernel(
        fit, "array<struct<share: double, mean: double, variance: double>>", "bins"
    )
    return (
        histograms.withColumn("modes", modes)
        .select("*", posexplode("modes").alias("index", "fitted"))
        .select(
            "entity_id",
            (col("index") + 1).alias("mode"),
            size("modes").alias("modes"),
            "requests",
            "fitted.share",
            exp("fitted.mean").alias("median_ms"),
            exp(sqrt("fitted.variance")).alias("spread"),
            latency_band(exp("fitted.mean")).alias("band"),
        )
    )


def _initial_means(
    histograms: _Histograms, sample_sizes: np.ndarray, num_modes: int
) -> list[np.ndarray]:
    """Return EM initializations: evenly spaced quantiles for large modes, and evenly spaced values for rare ones."""
    cumulative_requests = np.cumsum(histograms.requests)

    def quantiles(fractions: np.ndarray) -> np.ndarray:
        ranks = (np.cumsum(sample_sizes) - sample_sizes)[:, None] + np.ceil(
            sample_sizes[:, None] * fractions
        )
        return histograms.mean[np.searchsorted(cumulative_requests, ranks)]

    by_rank = quantiles((np.arange(num_modes) + 0.5) / num_modes)
    by_value = np.linspace(*quantiles(np.array([0.005, 0.995])).T, num_modes, axis=1)
    return [by_rank, by_value] if num_modes > 1 else [by_rank]


def _run_em(
    histograms: _Histograms, sample_sizes: np.ndarray, initial_means: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each row's modes as (share, mean, variance), sorted by mean, and its log-likelihood."""
    share = np.full(initial_means.shape, 1 / initial_means.shape[1])
    mean = initial_means.copy()
    variance = np.full(initial_means.shape, 0.25)
    log_likelihood = np.full(len(sample_sizes), -np.inf)
    while True:
        row, bin_mean, bin_variance, requests = histograms
        row_starts = np.flatnonzero(np.diff(row, prepend=-1))
        active_rows = row[row_starts]
        deviation = bin_mean[:, None] - mean[row]
        squared_deviation = deviation**2 + bin_variance[:, None]
        density = (share / np.sqrt(2 * np.pi * variance))[row] * np.exp(
            -squared_deviation / (2 * variance[row])
        )
        total_density = density.sum(axis=1) + _BACKGROUND_DENSITY
        soft_counts = density * (requests / total_density)[:, None]

        mode_counts = np.add.reduceat(soft_counts, row_starts) + np.finfo(float).eps
        mean_shift = np.add.reduceat(soft_counts * deviation, row_starts) / mode_counts
        share[active_rows] = mode_counts / mode_counts.sum(axis=1, keepdims=True)
        mean[active_rows] += mean_shift
        variance[active_rows] = np.maximum(
            np.add.reduceat(soft_counts * squared_deviation, row_starts) / mode_counts
            - mean_shift**2,
            _BIN_WIDTH**2 / 4,
        )

        prev_log_likelihood = log_likelihood.copy()
        log_likelihood[active_rows] = np.add.reduceat(
            requests * np.log(total_density), row_starts
        )
        is_improving = (
            log_likelihood - prev_log_likelihood > _CONVERGENCE_TOLERANCE * sample_sizes
        )[row]
        if not is_improving.any():
            break
        histograms = _Histograms(*(values[is_improving] for values in histograms))
    order = np.argsort(mean, axis=1)[:, :, None]
    return (
        np.take_along_axis(np.stack([share, mean, variance], axis=2), order, axis=1),
        log_likelihood,
    )


def _are_modes_distinct(modes: np.ndarray, sample_sizes: np.ndarray) -> np.ndarray:
    share, mean, variance = np.moveaxis(modes, 2, 0)
    is_separated = np.diff(mean, axis=1) >= _MIN_SEPARATION * np.sqrt(
        (variance[:, 1:] + variance[:, :-1]) / 2
    )
    return is_separated.all(axis=1) & (
        share * sample_sizes[:, None] >= _MIN_MODE_REQUESTS
    ).all(axis=1)
