"""Two-way fixed effects model that decomposes log latency into endpoint and day effects by least squares.

Given the day effects, each endpoint effect is a weighted mean. Substituting that mean leaves one linear
equation per day, regardless of the number of endpoints. The system is solved by conjugate gradients with
one pass over the endpoints per iteration, so the full day-by-day matrix is never built. Only a narrow band
is built, as a preconditioner; if every endpoint's history fits within the band, one iteration is enough.
"""

from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    exp,
    explode,
    sort_array,
    struct,
    transform,
)

from amberline.defaults import TIME_ZONE
from amberline.operators.points import daily_log_latency
from amberline.sinks.scratch import materialize
from amberline.sinks.table import distinct_days
from amberline.sources.tables import read_table

_BAND_DAYS = 64
_TOLERANCE = 1e-12
# A pivot this small relative to its diagonal entry is numerically zero: the last day of a connected component.
_SINGULARITY_TOLERANCE = 1e-9

# Takes endpoint index, day index, point count and level arrays, sorted by endpoint and day; yields (positions, terms).
TermGenerator = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray],
    Iterator[tuple[np.ndarray, np.ndarray]],
]


def fit_effects(observations: DataFrame) -> DataFrame:
    """Add ``endpoint_effect`` and ``day_effect`` to rows of ``entity_id``, ``day``, ``level`` and ``points``."""
    observations = materialize(observations)
    days = distinct_days(observations)
    history = sort_array(collect_list(struct("day", "points", "level"))).alias("days")
    histories = materialize(
        observations.groupBy("entity_id")
        .agg(history)
        .filter(F.size("days") > 1)
        .select("days")
    )
    effects = pa.table(
        {
            "day": pa.array(days, pa.date32()),
            "day_effect": _solve_day_effects(histories, days),
        }
    )
    endpoint_window = Window.partitionBy("entity_id")
    weighted_residual_sum = F.sum(
        (col("level") - col("day_effect")) * col("points")
    ).over(endpoint_window)
    with_day_effects = observations.join(
        broadcast(observations.sparkSession.createDataFrame(effects)), "day"
    )
    return with_day_effects.withColumn(
        "endpoint_effect", weighted_residual_sum / F.sum("points").over(endpoint_window)
    )


def latency_day_effects(
    spark: SparkSession, data_dir: str, metric: str = "p90", tz: str = TIME_ZONE
) -> DataFrame:
    """Separate system-wide slow days from consistently slow endpoints, allowing the set of endpoints to vary by day."""
    return fit_effects(
        daily_log_latency(read_table(spark, data_dir, "daily_series"), metric, tz)
    ).select(
        "entity_id",
        "day",
        exp("endpoint_effect").alias("endpoint_ms"),
        exp("day_effect").alias("day_factor"),
        exp(col("level") - col("endpoint_effect") - col("day_effect")).alias(
            "excess_factor"
        ),
    )


def _solve_day_effects(histories: DataFrame, days: list[date]) -> np.ndarray:
    """Return the minimum-norm solution, which sums to zero over each connected component of days."""
    size, width = len(days), _BAND_DAYS + 1

    def sum_deviations(effects: np.ndarray | None) -> np.ndarray:
        """Sum, per day, the weighted deviations of ``effects`` (or the levels, if None) from their endpoint means."""

        def generate_deviation_terms(endpoint_idx, day_idx, weights, levels):
            values = levels if effects is None else effects[day_idx]
            means = np.bincount(endpoint_idx, weights * values) / np.bincount(
                endpoint_idx, weights
            )
            yield day_idx, weights * (values - means[endpoint_idx])

        return _sum_terms(histories, days, generate_deviation_terms, size)

    def generate_band_terms(endpoint_idx, day_idx, weights, _):
        shares = weights / np.bincount(endpoint_idx, weights)[endpoint_idx]
        yield day_idx * width, weights * (1 - shares)
        for lag in range(1, min(width, len(day_idx))):
            gap = day_idx[lag:] - day_idx[:-lag]
            pairs = np.flatnonzero(
                (endpoint_idx[lag:] == endpoint_idx[:-lag]) & (gap < width)
            )
            yield day_idx[pairs] * width + gap[pairs], -weights[pairs] * shares[
                pairs + lag
            ]

    components = _connected_day_components(histories, days)

    def demean(values: np.ndarray) -> np.ndarray:
        return (
            values
            - (
                np.bincount(components, values, size)
                / np.bincount(components, minlength=size).clip(1)
            )[components]
        )

    band = _sum_terms(histories, days, generate_band_terms, size * width).reshape(
        size, width
    )
    tolerance = _TOLERANCE * np.linalg.norm(band[:, 0])
    precondition = _make_banded_solver(band)
    effects, direction, rho, residual = (
        np.zeros(size),
        np.zeros(size),
        1.0,
        demean(sum_deviations(None)),
    )
    # In exact arithmetic, conjugate gradients would converge in at most one iteration per day.
    for _ in range(10 * size + 1):
        if np.linalg.norm(residual) <= tolerance:
            return effects
        preconditioned = demean(precondition(residual))
        direction = preconditioned + residual @ preconditioned / rho * direction
        rho = residual @ preconditioned
        matvec = sum_deviations(direction)
        step_size = rho / (direction @ matvec)
        effects, residual = effects + step_size * direction, demean(
            residual - step_size * matvec
        )
    raise ArithmeticError("The day effects did not converge")


def _sum_terms(
    histories: DataFrame, days: list[date], generate_terms: TermGenerator, size: int
) -> np.ndarray:
    """Sum the generated terms by position across all endpoints."""
    dates = np.array(days, "datetime64[D]")

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            day, points, level = (
                field.to_numpy(False) for field in batch["days"].flatten().flatten()
            )
            endpoint_idx = batch["days"].value_parent_indices().to_numpy()
            for positions, values in generate_terms(
                endpoint_idx, np.searchsorted(dates, day), points, level
            ):
                np.add.at(sums, positions, values)
        nonzero_positions = np.flatnonzero(sums)
        yield pa.record_batch(
            {"position": nonzero_positions, "term": sums[nonzero_positions]}
        )

    partial_sums = histories.mapInArrow(sum_partition, "position bigint, term double")
    positions, values = (
        partial_sums.groupBy("position").agg(F.sum("term")).toArrow().columns
    )
    return np.bincount(positions.to_numpy(), values.to_numpy(), size).astype(float)


def _connected_day_components(histories: DataFrame, days: list[date]) -> np.ndarray:
    """Label each day with the index of the first day connected to it through shared endpoints, using union-find."""
    day_to_index = {day: index for index, day in enumerate(days)}
    parents = list(range(len(days)))

    def find_root(index: int) -> int:
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    history = col("days")
    edges = transform(
        F.slice(history, 2, F.size(history)),
        lambda x, i: array(x["day"], history[i]["day"]),
    )
    for (edge,) in histories.select(explode(edges)).distinct().toLocalIterator():
        min_root, max_root = sorted(find_root(day_to_index[day]) for day in edge)
        parents[max_root] = min_root
    return np.array([find_root(index) for index in range(len(days))], np.int64)


def _make_banded_solver(band: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Factor a positive semi-definite matrix, given as ``band[row, column - row]``, and return a solver for it."""
    size, width = band.shape
    factors = np.vstack([band, np.zeros((width, width))])
    inverse_pivots = np.zeros(size)
    rows, columns = np.triu_indices(width - 1)
    for day in range(size):
        if factors[day, 0] > _SINGULARITY_TOLERANCE * band[day, 0]:
            inverse_pivots[day] = 1 / factors[day, 0]
        off_diagonal = factors[day, 1:]
        factors[day + 1 + rows, columns - rows] -= (
            off_diagonal[rows] * off_diagonal[columns] * inverse_pivots[day]
        )
        off_diagonal *= inverse_pivots[day]

    def solve(rhs: np.ndarray) -> np.ndarray:
        values = np.append(rhs, np.zeros(width))
        for day in range(size):
            values[day + 1 : day + width] -= values[day] * factors[day, 1:]
        for day in reversed(range(size)):
            values[day] = (
                values[day] * inverse_pivots[day]
                - factors[day, 1:] @ values[day + 1 : day + width]
            )
        return values[:size]

    return solve
