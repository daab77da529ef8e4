"""Choose partition counts and join strategies based on data size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length

from amberline.functions.columns import ColumnOrName

# Spark's default input split size.
FULL_SPLIT_BYTES = 128 << 20

_ROW_OVERHEAD_BYTES = 32

# Files within the broadcast threshold are allowed to decompress to this multiple of the threshold.
_MAX_EXPANSION_FACTOR = 4

# Inputs below this fraction of the broadcast threshold are too small to justify a job to measure them.
_TINY_INPUT_FRACTION = 1 / 16


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's input files."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def max_partition_bytes(spark: SparkSession) -> int:
    """How much input one task is to read: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def small_file_bytes(spark: SparkSession) -> int:
    """Return the size up to which Spark won't split a file, since opening it costs as much as reading it."""
    return min(
        spark._jsparkSession.sessionState().conf().filesOpenCostInBytes(),
        max_partition_bytes(spark),
    )


def is_large(rows: DataFrame, splits_per_core: float = 1) -> bool:
    """Check whether the input has at least ``splits_per_core`` full splits per core."""
    return (
        input_bytes(rows)
        >= splits_per_core
        * FULL_SPLIT_BYTES
        * rows.sparkSession.sparkContext.defaultParallelism
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition into at least one partition per core.

    Spark would otherwise run a small input in only a few tasks, however expensive it is to process.
    """
    spark = rows.sparkSession
    min_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) if is_large(rows) else 1
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, min_partitions), *keys
    )


def repartition_by_range(
    rows: DataFrame, *order: ColumnOrName, splits_per_core: float = 1
) -> DataFrame:
    """Range partition by ``order``, using one partition per core unless the input is large enough for more."""
    if is_large(rows, splits_per_core):
        return rows.repartitionByRange(*order)
    return rows.repartitionByRange(
        rows.sparkSession.sparkContext.defaultParallelism, *order
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether rows are within ``spark.sql.autoBroadcastJoinThreshold``.

    Unless their files are tiny, they are measured: a filter or an aggregate may have left little of a large table,
    and small files of repetitive rows may unpack to far more than the threshold.
    """
    threshold = _broadcast_threshold(rows)
    if threshold < 0:
        return False
    estimate = estimated_bytes(rows)
    if estimate <= threshold * _TINY_INPUT_FRACTION:
        return True
    row_text = concat_ws("", *(col(name).cast("string") for name in rows.columns))
    measured_bytes = (
        rows.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return measured_bytes <= (
        threshold * _MAX_EXPANSION_FACTOR if estimate <= threshold else threshold
    )


def prevent_oversized_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would broadcast an oversized DataFrame based on its compressed file size."""
    threshold = _broadcast_threshold(rows)
    return (
        rows.hint("merge")
        if threshold >= 0 and estimated_bytes(rows) <= threshold
        else rows
    )


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
