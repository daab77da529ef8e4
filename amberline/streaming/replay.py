"""Replay a stored table through a streaming job to backfill its result."""

import math
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from amberline.sinks.files import Folder
from amberline.sinks.scratch import scratch_dir
from amberline.sinks.versions import VersionedFolder
from amberline.sources.tables import read_table, table_path, table_schema
from amberline.streaming.live import StreamingJob

MIN_BATCHES = 3

# Cap the batch size, both as a fraction of the table and in bytes, to limit the work lost on a restart.
MAX_BATCH_SHARE = 0.4
MAX_BATCH_BYTES = 1 << 40

_FILE_PATH_COLUMN = "_metadata.file_path"


def replay(
    job_factory: Callable[[DataFrame], StreamingJob],
    name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    """Stream the input table ``name`` through a job in several batches, and return the final result.

    Files are streamed in place, and later runs pick up any number of new files. Spark never splits a file across
    batches, so files that exceed the batch size on the first run are copied into smaller chunks and read from there.
    A stream can't retract rows, so a ``ValueError`` is raised if a file's rows have changed since an earlier run.
    """
    output_dir = output_dir or scratch_dir(spark, "stream")
    table = read_table(spark, data_dir, name)
    source = Folder(spark, table_path(data_dir, name))
    feed = VersionedFolder(spark, f"{output_dir}/feed")
    _register_files(table, source, feed)
    manifest = feed.current().manifest

    def read_stream(folder: Folder, excluded_urls: list[str]) -> DataFrame:
        parent, basename = posixpath.split(folder.uri)
        # The file source accepts a folder or a glob pattern, but not a single file.
        pattern = f"{parent}/{{{basename}}}" if folder.is_file() else folder.uri
        reader = spark.readStream.schema(table_schema(name)).option(
            "maxBytesPerTrigger", _max_batch_bytes(folder)
        )
        stream = reader.option("maxFileAge", "100000d").parquet(pattern)
        return stream.filter(~col(_FILE_PATH_COLUMN).isin(excluded_urls)).select(
            *table.columns
        )

    chunks_folder = Folder(spark, feed.path(manifest["pieces"]))
    return job_factory(
        read_stream(source, manifest["copied"]).union(read_stream(chunks_folder, []))
    ).catch_up(output_dir)


def _max_batch_bytes(folder: Folder) -> int:
    return min(
        math.floor(sum(file.size for file in folder.walk()) * MAX_BATCH_SHARE) + 1,
        MAX_BATCH_BYTES,
    )


def _register_files(table: DataFrame, source: Folder, feed: VersionedFolder) -> None:
    """Record each new file's size, modification time and row checksum, and verify rewritten files are unchanged."""
    manifest = feed.current().manifest if feed.latest() else {"files": {}}
    known_files = manifest["files"]
    current_files = {
        file.url: [file.size, file.modified]
        for file in source.walk()
        if not file.name.startswith((".", "_"))
    }
    changed_urls = [
        url
        for url, stat in current_files.items()
        if known_files.get(url, [])[:2] != stat
    ]
    if known_files and not changed_urls:
        return
    row_hashes = table.select(
        col(_FILE_PATH_COLUMN).alias("url"),
        xxhash64("*").cast("decimal(20, 0)").alias("hash"),
    )
    checksums_df = (
        row_hashes.filter(col("url").isin(changed_urls))
        .groupBy("url")
        .agg(count("*"), F.sum("hash").cast("string"))
    )
    checksums = dict.fromkeys(changed_urls, [0, None]) | {
        url: checksum for url, *checksum in checksums_df.collect()
    }
    for url in known_files.keys() & checksums.keys():
        if known_files[url][2:] != checksums[url]:
            raise ValueError(
                f"The rows of {url} have changed since it was streamed; use a new output folder"
            )

    with feed.new_version() as version:
        version.manifest.update(
            manifest,
            files=known_files
            | {url: current_files[url] + checksums[url] for url in changed_urls},
        )
        if "pieces" not in manifest:
            max_bytes = _max_batch_bytes(source)
            oversized_urls = [
                url for url, (size, _) in current_files.items() if size > max_bytes
            ]
            rows_per_chunk = math.ceil(
                sum(checksums[url][0] for url in oversized_urls) / MIN_BATCHES
            )
            table.filter(col(_FILE_PATH_COLUMN).isin(oversized_urls)).write.option(
                "maxRecordsPerFile", rows_per_chunk
            ).parquet(version.path)
            version.manifest.update(pieces=version.name, copied=oversized_urls)
