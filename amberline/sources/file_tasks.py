"""Executor-side functions for listing folders of saved responses and reading small files."""

import codecs
import gzip
import io
import posixpath
import re
import sys
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A folder listing entry. Only the name is set for subfolders.
ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "resolution": pa.string(),
        "metric": pa.string(),
        "problem": pa.string(),
    }
)

# A block of lines from one file. Lines are binary because a corrupt file may not be valid UTF-8.
BLOCK_SCHEMA = pa.schema(
    {
        "first": pa.binary(),
        "has_data": pa.bool_(),
        "is_header": pa.bool_(),
        "texts": pa.list_(pa.binary()),
    }
)

_CSV_EXTENSIONS = (".csv", ".csv.gz")
_BARE_FOLDER_PATTERNS = {"resolution": "1m|1d", "metric": r"avg|p\d+|count|error_rate"}
_BLOCK_BYTES = 256 << 10
_BATCH_BYTES = 4 << 20


def judge_file(
    top: str, defaults: Mapping[str, str | None], tables: Collection[str], name: str
) -> dict | None:
    """Return the ``resolution``, ``metric`` and ``problem`` of a file under the folder ``top``, or None to skip it."""
    segments = name.split("/")
    is_csv = name.lower().endswith(_CSV_EXTENSIONS)
    is_hidden = any(segment.startswith((".", "_")) for segment in segments)
    if not is_csv and (is_hidden or segments[0].removesuffix(".parquet") in tables):
        return None
    metadata = {**defaults, **_infer_from_folders([top, *segments[:-1]])}
    problems = {
        "not_csv": not is_csv,
        "hidden": is_hidden,
        "no_metric": metadata["metric"] is None,
    }
    return dict(
        metadata,
        problem=next((reason for reason, applies in problems.items() if applies), None),
    )


def list_folders(
    uri: str, judge: Callable[[str], dict | None], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List folders (relative to ``uri``) non-recursively, with one ``ENTRY_SCHEMA`` row per file or subfolder."""
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for folder in batch["name"].to_pylist():
            entries = []
            for info in fs.get_file_info(FileSelector(posixpath.join(root, folder))):
                name = posixpath.join(folder, info.base_name)
                if info.type == FileType.Directory:
                    entries.append({"name": name})
                elif metadata := judge(name):
                    entries.append(
                        dict(
                            metadata,
                            name=name,
                            size=info.size or 0,
                            modified=info.mtime_ns // 10**6,
                        )
                    )
            yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)


def read_files(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the listed files into one row per block: the file's input columns followed by ``BLOCK_SCHEMA``.

    Files that already have a ``problem`` are not opened.
    """
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        row_indices, blocks, buffered_bytes = [], [], 0
        for row_index, file in enumerate(batch.select(["name", "problem"]).to_pylist()):
            chunks = (
                iter(())
                if file["problem"]
                else _read_lines(fs, posixpath.join(root, file["name"]))
            )
            for block in _iter_line_blocks(chunks):
                row_indices.append(row_index)
                blocks.append(block)
                buffered_bytes += sum(map(len, block["texts"]))
                if buffered_bytes >= _BATCH_BYTES:
                    yield _build_block_batch(batch.take(row_indices), blocks)
                    row_indices, blocks, buffered_bytes = [], [], 0
        if row_indices:
            yield _build_block_batch(batch.take(row_indices), blocks)


def _infer_from_folders(folders: Sequence[str]) -> dict[str, str]:
    """Infer the resolution and metric from folder names. The innermost folder takes precedence."""
    return {
        key: unquote(match[2] or match[1])
        for name in folders
        for key, bare_pattern in _BARE_FOLDER_PATTERNS.items()
        if (match := re.fullmatch(f"{key}=(.*)|({bare_pattern})", name))
    }


def _read_lines(fs: FileSystem, path: str) -> Iterator[list[bytes]]:
    """Yield a small file's non-empty lines in bounded chunks, regardless of its decompressed size."""
    with fs.open_input_file(path) as file:
        buffer = io.BytesIO(file.read())
    with gzip.open(buffer) if path.lower().endswith(".gz") else buffer as stream:
        bom = codecs.BOM_UTF8
        while chunk := stream.read(_BLOCK_BYTES) + stream.readline():
            yield [
                text
                for line in chunk.removeprefix(bom).split(b"\n")
                if (text := line.removesuffix(b"\r"))
            ]
            bom = b""


def _iter_line_blocks(chunks: Iterator[list[bytes]]) -> Iterator[dict]:
    """Yield a file's data blocks followed by one header block, which has no lines if the file is empty."""
    header, has_data = None, False
    for lines in chunks:
        if lines and header is None:
            header = lines.pop(0)
        if lines:
            has_data = True
            yield {
                "first": header,
                "has_data": True,
                "is_header": False,
                "texts": lines,
            }
    yield {
        "first": header,
        "has_data": has_data,
        "is_header": True,
        "texts": [header] if header else [],
    }


def _build_block_batch(files: pa.RecordBatch, blocks: list[dict]) -> pa.RecordBatch:
    columns = files.columns + pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA).columns
    return pa.record_batch(columns, names=files.schema.names + BLOCK_SCHEMA.names)
