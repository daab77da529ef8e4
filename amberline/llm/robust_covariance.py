"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame operations.

The estimate is the mean and covariance of the fixed-size subset of a group with the smallest covariance determinant.
It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic initializations, the
classical estimate and a ball around the medians, and then reweighted. Every covariance is regularized with a fixed
diagonal (Boudt et al., 2020), so that a near-constant feature does not make it singular.

Each step is a single aggregation over all points, grouped into narrow distance bins. This reduces a group of any size
to a bounded number of rows before ranking, and neither points nor estimates are ever collected to the driver.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    struct,
    transform,
    when,
)

from amberline.llm.tasks import store
from amberline.operators.skew import skew_aware_join

# Points are quantized to multiples of this step, so their sums are exact regardless of summation order.
_GRID_STEP = 2.0**-10
# Squared distances within about 1% are treated as ties, and are weighted fractionally at the subset boundary.
_BINS_PER_LOG_UNIT = 100
# A fit has converged when a step reduces its log-determinant by less than this.
_TOLERANCE = 1e-3
_REWEIGHTING_QUANTILE = 0.975


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given the ``center`` and ``precision`` columns."""
    offsets = [f"(point[{i}] - center[{i}])" for i in range(dimensions)]
    pairs = combinations_with_replacement(range(dimensions), 2)
    terms = (
        expr(f"{1 + (i != j)} * precision[{i}][{j}] * {offsets[i]} * {offsets[j]}")
        for i, j in pairs
    )
    return reduce(add, terms)


def fit_mcd(
    points: DataFrame, min_stddevs: Sequence[float], support_fraction: float = 0.75
) -> DataFrame:
    """Fit a robust ``center`` and ``precision`` (inverse covariance) to the ``point`` arrays of each non-null ``group``.

    ``min_stddevs`` holds one positive standard deviation per dimension, whose square is added to the covariance diagonal.
    ``support_fraction`` is the fraction of each group that must be inliers. Iteration continues until every group has
    converged, which is guaranteed because each step lowers a determinant that the regularization bounds from below.
    """
    if not 0.5 <= support_fraction < 1 or min(min_stddevs) <= 0:
        raise ValueError(
            "support must be at least 0.5 and below 1, and spreads must be positive"
        )
    n_dims = len(min_stddevs)
    quantized = array(
        *(rint(col("point")[i] / _GRID_STEP) * _GRID_STEP for i in range(n_dims))
    )
    points = points.select("group", quantized.alias("point"))
    moments = _moment_aggregates(n_dims)
    distance = squared_mahalanobis_distance(n_dims)
    estimate = _estimate_from_moments(
        min_stddevs, _consistency_factor(support_fraction, n_dims)
    )

    classical = (
        points.groupBy("group")
        .agg(*moments.values())
        .select("group", lit(0).alias("start"), estimate)
    )
    initial_fits = classical.unionByName(
        _initial_median_estimate(points, min_stddevs).withColumn("start", lit(1))
    )
    active = store(
        initial_fits.select(
            "group",
            "start",
            "fit.center",
            "fit.precision",
            lit(math.inf).alias("log_det"),
        )
    )
    converged = []
    while True:
        bin_id = floor(log1p(distance) * _BINS_PER_LOG_UNIT).alias("ring")
        bins = (
            skew_aware_join(points, active, ["group"])
            .groupBy("group", "start", "log_det", bin_id)
            .agg(*moments.values())
        )
        subsets = _aggregate_support_moments(
            bins, list(moments), support_fraction
        ).select("group", "start", "log_det", estimate)
        is_improving = (col("log_det") - col("fit.log_det") > _TOLERANCE).alias(
            "is_moving"
        )
        fits = store(subsets.select("group", "start", "fit.*", is_improving))
        converged.append(fits.filter(~col("is_moving")))
        active = fits.filter("is_moving")
        if active.isEmpty():
            break

    min_det_fit = F.min(struct("log_det", "start", "center", "precision")).alias("fit")
    best_fits = store(
        reduce(DataFrame.union, converged)
        .groupBy("group")
        .agg(min_det_fit)
        .select("group", "fit.*")
    )
    inliers = skew_aware_join(points, best_fits, ["group"]).filter(
        distance <= chi_square_quantile(_REWEIGHTING_QUANTILE, n_dims)
    )
    estimate = _estimate_from_moments(
        min_stddevs, _consistency_factor(_REWEIGHTING_QUANTILE, n_dims)
    )
    reweighted = (
        inliers.groupBy("group").agg(*moments.values()).select("group", estimate)
    )
    return store(reweighted.select("group", "fit.center", "fit.precision"))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the quantile of the chi-square distribution with ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 10.0 * dof + 50
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    shapes = (dof / 2 + n for n in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the factor that scales the covariance of the central ``fraction`` of normal data to the full covariance."""
    return fraction / _chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


def _moment_aggregates(dimensions: int) -> dict[str, Column]:
    """Build the sums ``m_i_j`` of coordinate products. Coordinates are one-based; coordinate 0 is the constant 1."""
    terms = ["1D", *(f"point[{i}]" for i in range(dimensions))]
    pairs = combinations_with_replacement(range(dimensions + 1), 2)
    return {
        f"m_{i}_{j}": expr(f"sum({terms[i]} * {terms[j]}) AS m_{i}_{j}")
        for i, j in pairs
    }


def _aggregate_support_moments(
    bins: DataFrame, moment_cols: Sequence[str], support_fraction: float
) -> DataFrame:
    """Aggregate the moments of the nearest ``support_fraction`` of points for each fit."""
    fit_keys = ["group", "start", "log_det"]
    n_closer = F.sum("m_0_0").over(Window.partitionBy(*fit_keys).orderBy("ring")) - col(
        "m_0_0"
    )
    n_support = ceil(
        support_fraction * F.sum("m_0_0").over(Window.partitionBy(*fit_keys))
    )
    weighted = bins.withColumn(
        "share", least((n_support - n_closer) / col("m_0_0"), lit(1.0))
    ).filter("share > 0")
    return weighted.groupBy(*fit_keys).agg(
        *(expr(f"sum(share * {name}) AS {name}") for name in moment_cols)
    )


def _estimate_from_moments(min_stddevs: Sequence[float], scale: float) -> Column:
    """Build the ``fit`` struct of ``center``, ``precision`` and ``log_det`` from a row of moments."""
    axes = range(1, len(min_stddevs) + 1)

    def covariance(i: int, j: int) -> Column:
        scatter = (
            expr(f"(m_{min(i, j)}_{max(i, j)} - m_0_{i} * m_0_{j} / m_0_0) / m_0_0")
            * scale
        )
        return scatter + min_stddevs[i - 1] ** 2 if i == j else scatter

    def eliminate(fit: Column, k: Column) -> Column:
        """Apply one step of in-place Gauss-Jordan inversion. The determinant is the product of the pivots."""
        matrix = fit["precision"]
        pivot = matrix[k][k]

        def update_entry(i: Column, j: Column) -> Column:
            scaled = when(j == k, 1.0).otherwise(matrix[k][j]) / pivot
            return when(i == k, scaled).otherwise(
                when(j == k, 0.0).otherwise(matrix[i][j]) - matrix[i][k] * scaled
            )

        rows = transform(
            indices, lambda i: transform(indices, lambda j: update_entry(i, j))
        )
        return fit.withField("precision", rows).withField(
            "log_det", fit["log_det"] + log(pivot)
        )

    indices = lit(list(range(len(min_stddevs))))
    initial_value = struct(
        array(*(expr(f"m_0_{i} / m_0_0") for i in axes)).alias("center"),
        array(*(array(*(covariance(i, j) for j in axes)) for i in axes)).alias(
            "precision"
        ),
        lit(0.0).alias("log_det"),
    )
    return aggregate(indices, initial_value, eliminate).alias("fit")


def _initial_median_estimate(
    points: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Build an initial ``fit`` per group, centered on the coordinate-wise medians and scaled by ``min_stddevs``."""
    values = points.select("group", posexplode("point").alias("axis", "value"))
    value_counts = values.groupBy("group", "axis", "value").count().repartition("group")
    axis_window = Window.partitionBy("group", "axis")
    is_upper_half = 2 * F.sum("count").over(axis_window.orderBy("value")) >= F.sum(
        "count"
    ).over(axis_window)
    upper_half = value_counts.withColumn("is_upper", is_upper_half).filter("is_upper")
    axes = range(len(min_stddevs))
    center = array(*(F.min(when(col("axis") == i, col("value"))) for i in axes))
    precision = lit([[(i == j) / min_stddevs[i] ** 2 for j in axes] for i in axes])
    fit = struct(
        center.alias("center"), precision.alias("precision"), lit(0.0).alias("log_det")
    )
    return upper_half.groupBy("group").agg(fit.alias("fit"))
