"""Versioned Parquet tables that commit data and job progress atomically."""

from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from amberline.operators.sizing import is_large, repartition_across_cores
from amberline.sinks.files import Folder
from amberline.sinks.versions import VersionedFolder

Progress = Mapping[str, Any]
# Each partition spec is a day, or a mapping from some of the partition columns to their values.
Partitions = Iterable[date | Mapping[str, Any]]

# Below this fraction of a split per core, file creation overhead dominates the write time.
_SMALL_WRITE_FRACTION = 1 / 64


class Table:
    """A versioned table that supports partition-level updates and resuming jobs after a restart.

    Each version stores only the partitions produced by its write. Its manifest lists all current
    partition directories, so unchanged partitions are not rewritten. ``progress`` holds any state the job
    needs after a restart. It is committed atomically with the data, so the two are always consistent.

    Old versions are retained by default. With ``keep_versions=N``, this instance deletes the versions it
    created once none of its last N writes references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = ("day",),
        keep_versions: int | None = None,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._recently_needed: deque[set[str]] = deque(maxlen=keep_versions or 0)
        self.partition_by = list(partition_by)

    @property
    def version(self) -> str | None:
        """The name of the current version, or None if nothing has been committed."""
        latest = self._folder.latest()
        return latest.name if latest else None

    @property
    def exists(self) -> bool:
        return self.version is not None

    @property
    def progress(self) -> Progress:
        return self._manifest()["progress"]

    @property
    def days(self) -> list[date]:
        """The sorted ``day`` partition values that contain data."""
        return sorted(
            {
                date.fromisoformat(_parse_partition_values(folder)["day"])
                for folder in self._manifest()["folders"]
            }
        )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of all partitions, or only the given ones. Later writes don't affect the result."""
        manifest = self._folder.current().manifest
        folders = (
            manifest["folders"]
            if partitions is None
            else _filter_partition_folders(partitions, manifest["folders"])
        )
        schema = StructType.fromJson(manifest["schema"])
        reader = self._spark.read.schema(schema).option("basePath", self._folder.uri)
        return reader.parquet(*map(self._folder.path, folders)).select(*schema.names)

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        self._publish(rows, self._manifest()["folders"], progress)

    def overwrite(self, rows: DataFrame, progress: Progress | None = None) -> None:
        self._publish(rows, [], progress)

    def replace(
        self, rows: DataFrame, partitions: Partitions, progress: Progress | None = None
    ) -> None:
        """Drop the given partitions and append ``rows`` in a single atomic commit."""
        folders = self._manifest()["folders"]
        self._publish(
            rows,
            sorted(set(folders) - set(_filter_partition_folders(partitions, folders))),
            progress,
        )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
        partitions: Partitions | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of their rows and ``changes``."""
        affected = (
            distinct_partitions(changes, self.partition_by)
            if partitions is None
            else list(partitions)
        )
        rows = (
            self.read(affected).unionByName(changes, allowMissingColumns=True)
            if self.exists
            else changes
        )
        self.replace(combine(rows), affected, progress)

    def roll_back(self, version: str | None) -> None:
        """Restore an earlier version, or empty the table if ``version`` is None.

        A job that writes several tables records their versions in the last one, so it can undo an interrupted run.
        """
        if self.version != version:
            empty_manifest = {**self._manifest(), "folders": [], "progress": {}}
            with self._folder.new_version() as staged:
                staged.manifest.update(
                    self._folder.manifest_of(version) if version else empty_manifest
                )

    def superseded(self) -> list[str]:
        """Return the paths of older versions that are no longer referenced, for use by a retention policy."""
        current = self._folder.current()
        referenced = _referenced_versions(current.manifest["folders"])
        older_versions = [
            name for name in self._folder.version_names() if name < current.name
        ]
        return [
            self._folder.path(name) for name in older_versions if name not in referenced
        ]

    def _manifest(self) -> dict[str, Any]:
        latest = self._folder.latest()
        return latest.manifest if latest else {"folders": [], "progress": {}}

    def _publish(
        self, rows: DataFrame, retained_folders: list[str], progress: Progress | None
    ) -> None:
        with self._folder.new_version() as staged:
            write_partitioned(rows, staged.path, self.partition_by)
            staging_folder = Folder(self._spark, staged.path)
            partition_paths = [""]
            for column in self.partition_by:
                partition_paths = [
                    f"{parent}{child}/"
                    for parent in partition_paths
                    for child in staging_folder.children(parent)
                    if child.startswith(f"{column}=")
                ]
            staged.manifest.update(
                schema=rows.schema.jsonValue(),
                folders=retained_folders
                + [f"{staged.name}/{path}" for path in partition_paths],
                progress={**self.progress, **(progress or {})},
            )
        if self._recently_needed.maxlen:
            self._recently_needed.append(
                {staged.name, *_referenced_versions(retained_folders)}
            )
            self._folder.discard_own_versions(set().union(*self._recently_needed))


def write_partitioned(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet with few files per partition, while splitting very large partitions across tasks."""
    if partition_by:
        is_large_write = is_large(rows, _SMALL_WRITE_FRACTION)
        rows = (
            rows.hint("rebalance", *partition_by)
            if is_large_write
            else repartition_across_cores(rows, *partition_by)
        )
    rows.write.partitionBy(*partition_by).parquet(path)


def distinct_days(rows: DataFrame) -> list[date]:
    """Return the sorted distinct values of the ``day`` column. Dates have low cardinality, so collecting is safe."""
    return sorted(row.day for row in rows.select("day").distinct().collect())


def distinct_partitions(
    rows: DataFrame, columns: Sequence[str]
) -> list[dict[str, str]]:
    """Collect the distinct partition values as strings. The columns must hold dates or small numbers."""
    return [
        dict(zip(columns, map(str, row)))
        for row in rows.select(*columns).distinct().collect()
    ]


def _parse_partition_values(folder: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in folder.split("/") if segment)


def _referenced_versions(folders: Iterable[str]) -> set[str]:
    return {folder.split("/")[0] for folder in folders}


def _filter_partition_folders(
    partitions: Partitions, folders: Iterable[str]
) -> list[str]:
    specs = [
        partition if isinstance(partition, Mapping) else {"day": partition}
        for partition in partitions
    ]
    requested = {(tuple(spec), tuple(map(str, spec.values()))) for spec in specs}
    column_sets = {columns for columns, _ in requested}
    return [
        folder
        for folder in folders
        if any(
            (columns, tuple(map(_parse_partition_values(folder).get, columns)))
            in requested
            for columns in column_sets
        )
    ]
