"""Helpers for running this subpackage's Python code on executors and materializing large intermediate results."""

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from contextvars import copy_context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from amberline.sinks.scratch import materialize, short_lived_steps

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: several off-heap copies of each are held while it is transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def pickle_by_value(kernel: Callable) -> Callable:
    """Register this subpackage for pickling by value, so executors can run ``kernel`` without having it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return kernel


def store(rows: DataFrame, **write_options: str) -> DataFrame:
    """Write rows to a shared scratch table and have Spark clean up the upstream shuffle files immediately."""
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        for name, value in _MATERIALIZE_CONF.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize(rows, **write_options)


def materialize_and_clean_up(
    spark: SparkSession, steps: Callable[[], DataFrame], **write_options: str
) -> DataFrame:
    """Materialize the result of ``steps``, then delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with short_lived_steps(spark):
        return outer_context.run(store, steps(), **write_options)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the non-null ``column`` holds at most ``max_bytes`` per chunk, excluding the last row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        chunk_ids = (np.cumsum(lengths) - lengths) // max_bytes
        bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and its offset within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )
