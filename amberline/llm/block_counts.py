"""Compute corpus-wide key frequencies for each block of documents.

With roughly one key per token, shuffling one row per key would move many times the corpus size. Instead, each block
pre-aggregates its keys and sends them sorted and compressed, as one request row per key range. A task aggregates one
range and returns each block's totals in request order, so responses can omit the keys. Each key is sent at most once
per block, regardless of its frequency.

To avoid many small rows, each sender addresses at most ``FAN_OUT`` ranges. Larger inputs use tree aggregation: each
intermediate relay merges several blocks' requests for a wide range, sends its own requests to the narrower ranges, and
distributes the totals back to those blocks. Total work is therefore O(n log n) in the corpus size.

Keys are uniformly distributed 64-bit hashes. A block is one row of a materialised table, identified by ``block``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from amberline.llm.tasks import (
    split_batches_by_size,
    pickle_by_value,
    store,
    materialize_and_clean_up,
)

# Per-task memory targets: bytes of text per block, and keys per range.
BLOCK_BYTES = 4 << 20
RANGE_KEYS = 1 << 19
FAN_OUT = 2048

_REQUEST_SCHEMA = "block long, range long, steps binary, counts binary"
_RESPONSE_SCHEMA = "block long, range long, totals binary, counted long"

# Packed rows are large and already compressed. By default, Parquet would buffer 100 of them per page.
_PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

Block = dict[str, Any]
ColumnBatch = dict[str, Sequence]


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes first because high-order bytes vary little."""
    values = np.ascontiguousarray(values, "<u8")
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([byte_width]) + zstandard.compress(
        values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes(), 1
    )


def unpack(packed: bytes, dtype: str = "<i8") -> np.ndarray:
    """Decompress integers encoded by ``compress_ints``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        values[:, byte_index] = plane
    return values.view(dtype).ravel()


def materialize_blocks(
    rows: DataFrame, encode: Callable[[pa.RecordBatch], Block], schema: str
) -> DataFrame:
    """Encode and materialise consecutive rows as blocks of about ``BLOCK_BYTES`` of ``text``, which must be non-null."""
    arrow_schema = _ddl_to_arrow_schema(schema)
    block_bytes = BLOCK_BYTES

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", block_bytes):
            yield pa.RecordBatch.from_pylist([encode(batch)], arrow_schema)

    blocks = rows.mapInArrow(pickle_by_value(encode_batches), schema)
    return store(
        blocks.withColumn("block", monotonically_increasing_id()),
        **_PACKED_WRITE_OPTIONS,
    )


def count_keys(
    blocks: DataFrame,
    count_block: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    max_keys: int,
) -> DataFrame:
    """Sum key counts across all blocks, for use with ``map_blocks_with_counts``.

    ``count_block`` returns a block's sorted distinct keys and their counts. ``max_keys`` is an upper bound on the
    total number of keys returned across all blocks.
    """
    n_ranges = max_keys // RANGE_KEYS + 1
    tree_depth = max(1, math.ceil(math.log(n_ranges, FAN_OUT)))
    fan_out = math.ceil(n_ranges ** (1 / tree_depth))
    requests = _map_blocks(
        blocks,
        lambda block: [
            _build_count_requests(block["block"], *count_block(block), fan_out)
        ],
        _REQUEST_SCHEMA,
    )
    return _resolve_count_requests(requests, fan_out, fan_out, n_ranges)


def count_distinct_keys(counts: DataFrame) -> int:
    """Return the number of keys with a positive total in a ``count_keys`` result."""
    return counts.agg(F.sum("counted")).first()[0] or 0


def map_blocks_with_counts(
    blocks: DataFrame,
    counts: Sequence[DataFrame],
    kernel: Callable[[Block, list[np.ndarray]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each block and its corpus-wide totals: one array per entry of ``counts``, in key order."""
    totals_cols = [f"totals_{i}" for i in range(len(counts))]
    for name, responses in zip(totals_cols, counts):
        sorted_totals = sort_array(collect_list(struct("range", "totals")))["totals"]
        blocks = blocks.join(
            responses.repartition("block")
            .groupBy("block")
            .agg(sorted_totals.alias(name)),
            "block",
            "left",
        )

    def apply_kernel(block: Block) -> Iterable[ColumnBatch]:
        empty = np.zeros(0, np.int64)
        return kernel(
            block,
            [
                np.concatenate([empty, *map(unpack, block[name] or [])])
                for name in totals_cols
            ],
        )

    return _map_blocks(blocks, apply_kernel, schema)


def _resolve_count_requests(
    questions: DataFrame, current_ranges: int, fan_out: int, target_ranges: int
) -> DataFrame:
    """Compute and materialise the responses to count requests partitioned into ``current_ranges`` key ranges.

    Recurses through relays until there are at least ``target_ranges`` ranges, so that each fits in one task.
    """
    if current_ranges >= target_ranges:
        return store(
            questions.groupBy("range").applyInArrow(
                pickle_by_value(_aggregate_requests), _RESPONSE_SCHEMA
            ),
            **_PACKED_WRITE_OPTIONS,
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_requests(requests)
        return pa.table(
            _build_count_requests(
                requests["relay"][0].as_py(), keys, counts, current_ranges * fan_out
            )
        )

    def resolve_via_relays() -> DataFrame:
        relays_per_range = math.ceil(target_ranges / current_ranges)
        relay_id = col("range") * relays_per_range + pmod(
            xxhash64("block"), relays_per_range
        )
        requests = store(
            questions.withColumn("relay", relay_id), **_PACKED_WRITE_OPTIONS
        )
        forwarded_requests = requests.groupBy("relay").applyInArrow(
            pickle_by_value(forward_requests), _REQUEST_SCHEMA
        )
        responses = _resolve_count_requests(
            forwarded_requests, current_ranges * fan_out, fan_out, target_ranges
        )
        return (
            requests.groupBy("relay")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(pickle_by_value(_distribute_totals), _RESPONSE_SCHEMA)
        )

    return materialize_and_clean_up(
        questions.sparkSession, resolve_via_relays, **_PACKED_WRITE_OPTIONS
    )


def _build_count_requests(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> ColumnBatch:
    range_ids, starts = np.unique((keys >> 32) * n_ranges >> 32, return_index=True)
    range_slices = [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(keys)])
    ]
    return {
        "block": [sender_id] * len(range_slices),
        "range": range_ids.astype(np.int64),
        "steps": [
            compress_ints(np.diff(keys[range_slice], prepend=np.uint64(0)))
            for range_slice in range_slices
        ],
        "counts": [compress_ints(counts[range_slice]) for range_slice in range_slices],
    }


def _merge_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys across all requests, their summed counts, and each request's indices into those keys."""
    request_keys = [
        np.cumsum(unpack(deltas, "<u8")) for deltas in questions["steps"].to_pylist()
    ]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(
        counts,
        key_indices,
        np.concatenate([unpack(packed) for packed in questions["counts"].to_pylist()]),
    )
    return (
        keys,
        counts,
        np.split(
            key_indices,
            np.cumsum([len(chunk) for chunk in request_keys[:-1]], dtype=np.int64),
        ),
    )


def _aggregate_requests(questions: pa.Table) -> pa.Table:
    _, totals, key_indices = _merge_requests(questions)
    return _build_responses(questions, totals, key_indices, np.count_nonzero(totals))


def _distribute_totals(questions: pa.Table, answers: pa.Table) -> pa.Table:
    totals = np.concatenate(
        [unpack(packed) for packed in answers.sort_by("range")["totals"].to_pylist()]
    )
    return _build_responses(
        questions,
        totals,
        _merge_requests(questions)[2],
        sum(answers["counted"].to_pylist()),
    )


def _build_responses(
    questions: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    n_distinct: int,
) -> pa.Table:
    """Build one response per request. The first also holds the number of keys with a positive total."""
    responses = questions.select(["block", "range"]).append_column(
        "totals", [[compress_ints(totals[indices]) for indices in key_indices]]
    )
    return responses.append_column(
        "counted", [[n_distinct] + [0] * (len(key_indices) - 1)]
    )


def _map_blocks(
    blocks: DataFrame, kernel: Callable[[Block], Iterable[ColumnBatch]], schema: str
) -> DataFrame:
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                for columns in kernel(batch.slice(row_index, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return blocks.mapInArrow(pickle_by_value(process_batches), schema)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
