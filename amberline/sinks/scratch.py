"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from amberline.sinks.files import Folder

_RUN_FOLDER = f"amberline-{uuid.uuid4().hex}"
_run_folder_lock = threading.Lock()
_steps_folder_var: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="amberline-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage. Its contents are deleted on application exit."""
    run_folder = Folder(spark, f"{checkpoint_root(spark)}/{_RUN_FOLDER}")
    with _run_folder_lock:
        if not run_folder.exists():
            run_folder.make_until_exit()
    return run_folder.path(f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, **write_options: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, and also gives downstream joins accurate size statistics and
    enables column pruning in downstream scans.
    """
    spark = rows.sparkSession
    scoped_dir = _steps_folder_var.get()
    path = (
        f"{scoped_dir}/{uuid.uuid4().hex}" if scoped_dir else scratch_dir(spark, "step")
    )
    rows.write.options(**write_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the context on exit, so a long-running stream doesn't exhaust storage."""
    with Folder(spark, scratch_dir(spark, "steps")).made_for_block() as path:
        token = _steps_folder_var.set(path)
        try:
            yield
        finally:
            _steps_folder_var.reset(token)
