"""Helpers for running NumPy kernels on arrays that Spark has already reduced to a bounded size."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from amberline.functions.columns import ColumnOrName


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *columns: ColumnOrName
) -> Column:
    """Apply ``kernel`` to columns as a vectorised Arrow UDF.

    The kernel is pickled by value, so executors don't need this package installed.
    """
    for module_name in (kernel.__module__, __name__):
        cloudpickle.register_pickle_by_value(sys.modules[module_name])
    # Marked nondeterministic only to prevent filters on the result from re-evaluating the kernel.
    return arrow_udf(kernel, result_type).asNondeterministic()(*columns)


def flatten_structs(list_array: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten an array-of-structs column into each element's parent row index, followed by one array per field."""
    fields = (
        field.to_numpy(zero_copy_only=False) for field in list_array.flatten().flatten()
    )
    return list_array.value_parent_indices().to_numpy(), *fields
