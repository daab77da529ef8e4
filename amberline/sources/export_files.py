"""File-based metric exports: saved responses of any size, plain or gzipped, in arbitrarily nested directories.

Resolution and metric are inferred from paths like ``resolution=1m/metric=p95`` or just ``1m/p95``. Spark's readers keep
the full file listing on the driver and launch a task per few dozen files, which is too slow for a million small files.
Instead, tasks list the directories into a table and read small files through Arrow. Large files use Spark's reader,
which splits them across tasks, as do all files on storage that Arrow can't access.
"""

import gzip
import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode_outer,
    format_string,
    ifnull,
    isnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    struct,
    timestamp_millis,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from amberline.operators.sizing import (
    repartition_across_cores,
    small_file_bytes,
    max_partition_bytes,
)
from amberline.operators.skew import skew_aware_join
from amberline.sinks.files import Folder
from amberline.sinks.scratch import materialize
from amberline.sources.exports import select_exports, with_header_layout
from amberline.sources.file_tasks import (
    BLOCK_SCHEMA,
    ENTRY_SCHEMA,
    judge_file,
    list_folders,
    read_files,
)
from amberline.sources.tables import COLUMNS, has_table, read_table

# Estimates for partitioning small files: the cost of opening a file, in bytes, and the gzip compression ratio.
_FILE_OPEN_COST_BYTES = 8 << 10
_GZIP_RATIO = 10


def list_export_files(
    spark: SparkSession,
    location: str,
    resolution: str | None = None,
    metric: str | None = None,
) -> DataFrame:
    """Return one row per file with its ``path``, ``size``, ``resolution`` and ``metric``.

    The ``resolution`` and ``metric`` arguments are defaults for when the path doesn't specify them. ``export_id`` is
    a hash of the path and ``fetched_at`` is the modification time. ``problem`` gives the reason a file can't be read:
    ``not_csv`` (by extension), ``hidden`` (Spark ignores a leading dot or underscore) or ``no_metric``. Only input
    tables and hidden non-CSV files, such as ``_SUCCESS``, are excluded.
    """
    folder = Folder(spark, location)
    if not folder.exists():
        raise ValueError(f"There is no folder {folder.uri}")
    judge = partial(
        judge_file,
        posixpath.basename(folder.uri),
        {"resolution": resolution, "metric": metric},
        COLUMNS,
    )
    if _is_arrow_accessible(folder):
        files = _list_files_distributed(spark, folder, judge)
    else:
        entries = [
            metadata | file._asdict()
            for file in folder.walk()
            if (metadata := judge(file.name))
        ]
        files = materialize(
            spark.createDataFrame(pa.Table.from_pylist(entries, ENTRY_SCHEMA))
        )
    path = concat(lit(folder.path("")), "name")
    derived_cols = {
        "path": path,
        "export_id": xxhash64(path),
        "fetched_at": timestamp_millis("modified"),
    }
    return files.withColumns(derived_cols).drop("modified")


def read_export_lines(files: DataFrame, location: str) -> DataFrame:
    """Read only the given files, as listed by ``list_export_files``, into the input format of ``parse_exports``.

    The result has one row per non-empty data line, plus one ``is_header`` row per file, even if the file is
    empty or unreadable. Every row includes its file's metadata columns and header layout.
    """
    folder = Folder(files.sparkSession, location)
    if not _is_arrow_accessible(folder):
        return _read_in_splits(files, folder)
    is_large = isnull("problem") & (col("size") > small_file_bytes(files.sparkSession))
    lines = _read_whole_files(files.where(~is_large), folder)
    large_files = files.where(is_large)
    return (
        lines
        if large_files.isEmpty()
        else lines.unionByName(_read_in_splits(large_files, folder))
    )


def read_export_files(
    spark: SparkSession, path: str, metric: str, resolution: str
) -> DataFrame:
    """Read the downloaded files for one metric into a format that any export job accepts."""
    return read_export_lines(list_export_files(spark, path, resolution, metric), path)


def read_exports(
    spark: SparkSession,
    location: str,
    resolution: str | None = None,
    metrics: Sequence[str] = (),
) -> DataFrame:
    """Read the ``metric_exports`` table, falling back to export files, optionally filtered by resolution and metric.

    Files whose path doesn't specify a resolution default to the requested one.
    """
    if has_table(spark, location, "metric_exports"):
        return select_exports(
            read_table(spark, location, "metric_exports"), resolution, metrics
        )
    files = list_export_files(spark, location, resolution)
    if files.isEmpty():
        raise ValueError(
            f"{location} holds neither the table metric_exports nor saved exports"
        )
    return read_export_lines(select_exports(files, resolution, metrics), location)


def export_folder() -> Column:
    """Build the Hive-style partition path for an export's resolution and metric."""
    escaped = (
        replace(url_encode(column), lit("+"), lit("%20"))
        for column in ("resolution", "metric")
    )
    return format_string("resolution=%s/metric=%s", *escaped)


def save_bodies(exports: DataFrame, name: Column, location: str) -> None:
    """Write each response body verbatim to the relative path ``name``, gzipped if it ends in ``.gz``.

    Spark's writers choose their own file names, so tasks write through Arrow. Each file is renamed into
    place only once it is complete and is never overwritten, which makes task retries idempotent.
    """
    folder = Folder(exports.sparkSession, location)
    folder.make()
    uri = _arrow_uri(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.partial"
        for batch in batches:
            for name, body in zip(batch["name"], batch["body"]):
                path = f"{root}/{name}"
                if not fs.get_file_info(path).is_file:
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(
                            gzip.compress(body.as_buffer())
                            if path.endswith(".gz")
                            else body.as_buffer()
                        )
                    fs.create_dir(posixpath.dirname(path))
                    fs.move(temp_path, path)
            yield batch.select(["name"])

    bodies = exports.select(name.alias("name"), ifnull("body", lit("")).alias("body"))
    bodies.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def _arrow_uri(folder: Folder) -> str:
    return quote(re.sub(r"^s3[an]:", "s3:", folder.uri), safe="/:@")


def _is_arrow_accessible(folder: Folder) -> bool:
    """Check whether Arrow, which doesn't share Spark's file systems or credentials, can access the directory."""
    try:
        fs, root = FileSystem.from_uri(_arrow_uri(folder))
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError, ValueError):
        return False


def _list_files_distributed(
    spark: SparkSession, folder: Folder, judge: Callable[[str], dict | None]
) -> DataFrame:
    """List all files breadth-first, materializing each level and distributing its directories across tasks."""
    list_level = partial(list_folders, _arrow_uri(folder), judge)
    is_folder = isnull("size")
    folders = spark.range(1, numPartitions=1).select(lit("").alias("name"))
    files_by_level = []
    while True:
        entries = materialize(
            folders.mapInArrow(list_level, from_arrow_schema(ENTRY_SCHEMA))
        )
        files_by_level.append(entries.where(~is_folder))
        if entries.where(is_folder).isEmpty():
            return reduce(DataFrame.union, files_by_level)
        folders = repartition_across_cores(entries.where(is_folder).select("name"))


def _read_whole_files(files: DataFrame, folder: Folder) -> DataFrame:
    """Read the lines of small files. Each file is read by a single task, so attaching its header needs no join."""
    spark = files.sparkSession
    text_bytes = col("size") * when(
        lower("name").endswith(".gz"), _GZIP_RATIO
    ).otherwise(1)
    total_bytes = (
        files.where(isnull("problem"))
        .agg(F.sum(text_bytes + _FILE_OPEN_COST_BYTES))
        .first()[0]
        or 0
    )
    cores = spark.sparkContext.defaultParallelism
    partitioned = files.repartition(
        cores * max(1, math.ceil(total_bytes / max_partition_bytes(spark) / cores)),
        "name",
    )
    schema = StructType([*files.schema, *from_arrow_schema(BLOCK_SCHEMA)])
    blocks = partitioned.mapInArrow(partial(read_files, _arrow_uri(folder)), schema)
    blocks_with_layout = with_header_layout(blocks, col("first").cast("string")).drop(
        "name", "first"
    )
    lines = blocks_with_layout.withColumn("text", explode_outer("texts")).drop("texts")
    return lines.withColumn("text", col("text").cast("string"))


def _read_in_splits(files: DataFrame, folder: Folder) -> DataFrame:
    """Read files of any size in splits with Spark's reader, then join each line to its file's header."""
    base_uri = posixpath.dirname(folder.uri) if folder.is_file() else folder.uri
    file_path = concat(lit(posixpath.join(base_uri, "")), "name")
    # Collecting the paths is fine, since Spark's reader keeps its file listing on the driver anyway.
    readable_paths = (
        files.where(isnull("problem")).select(file_path).toArrow()[0].to_pylist()
    )
    lines = materialize(_read_numbered_lines(files.sparkSession, readable_paths))
    first_lines = lines.groupBy("file").agg(
        F.min(struct("place", "text")).alias("first"), count("*").alias("lines")
    )
    joined = files.withColumn("file", xxhash64(file_path)).join(
        first_lines, "file", "left"
    )
    headers = materialize(
        with_header_layout(joined, col("first.text")).withColumn(
            "has_data", col("lines") > 1
        )
    )
    common_cols = [
        name
        for name in headers.columns
        if name not in ("file", "name", "first", "lines")
    ]
    data_lines = skew_aware_join(lines, headers, ["file"]).where(
        col("place") != col("first.place")
    )
    return data_lines.select(*common_cols, "text", lit(False).alias("is_header")).union(
        headers.select(*common_cols, "first.text", lit(True))
    )


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read non-empty lines as ``file`` (path hash), ``place`` (sort key within the file) and ``text``."""
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    lines = reader.text(
        [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths], lineSep="\n"
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    line = col("value")
    position = struct(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
    )
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    non_empty_lines = lines.where(~line.isin("", "\r"))
    return non_empty_lines.select(
        xxhash64(path).alias("file"), position.alias("place"), text.alias("text")
    )
