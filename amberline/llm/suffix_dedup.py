"""Find and remove byte strings that repeat anywhere in a corpus, using suffix arrays of bounded size.

A *window* is any ``min_length`` consecutive bytes of a document. Its *anchor* is the minimum hash of its shorter
substrings (a minimizer), so equal windows have equal anchors. Adjacent windows with the same anchor form a *segment*,
which is shorter than two windows.

1. Anchors are counted across the corpus. A segment whose anchor occurs once contains no repeat and is dropped.
2. Segments are deduplicated and partitioned by anchor. A hot anchor with many distinct segments,
   such as one inside boilerplate shared by every page, is split by keying each of its windows separately.
3. Each task builds an enhanced suffix array of its segments and scans the interval tree for maximal repeats.
4. The repeats are joined back to all occurrences of their segments.

Hashes only select candidates for comparison; repeats are verified byte by byte. A repeat longer than a segment
is found as a chain of overlapping pieces, which ``find_repeat_groups`` merges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnotnull,
    length,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from amberline.functions.kernels import apply_arrow_kernel
from amberline.llm.block_counts import (
    Block,
    ColumnBatch,
    count_keys,
    map_blocks_with_counts,
    compress_ints,
    materialize_blocks,
    unpack,
)
from amberline.llm.documents import (
    index_range,
    document_key,
    null_to_empty,
    temp_column_name,
    join_results,
)
from amberline.llm.suffix_array import find_maximal_intervals, build_suffix_array
from amberline.llm.tasks import pickle_by_value, spread, store, materialize_and_clean_up
from amberline.operators.skew import hot_group_filter, skew_aware_join

MIN_LENGTH = 100

# Target segment bytes per suffix array, and the number of windows or segments processed per batch.
ARRAY_BYTES = 1 << 19
_BATCH_SIZE = 1 << 15

# Overlapping segments store their text about four times; a stronger codec than the default removes that redundancy.
_SEGMENT_CODEC = "zstd"

_POSITION_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_SCHEMA = """doc_ids array<long>, ids array<long>, contents array<long>, lengths array<long>, text binary,
    gaps binary, sizes binary, anchor_offsets binary, n_segments long"""
_SEGMENTS_SCHEMA = (
    "anchor long, segment binary, doc_id long, id long, content long, start long"
)
_MEMBERS_SCHEMA = "anchor long, digest long, offset long, length long, first_id long, first_content long, first_start long"
_REMOVAL_RESULT_SCHEMA = (
    "struct<kept: binary, spans: array<struct<start: long, end: long>>>"
)


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove all but the first occurrence of every repeat, i.e. every byte of a window that also occurs earlier.

    Occurrences are ordered by document id, nulls last, then by offset. Every row is returned, with ``n_bytes``
    (the original size), ``removed_spans`` (maximal byte ranges, end-exclusive) and ``kept_bytes``.
    ``text`` is replaced by the remaining text, with U+FFFD for any partially removed character.

    Null text is treated as empty and stays null; long texts are not truncated. Rows with the same id and text count
    as one document and get the same result. Other columns pass through, unless they share a result column's name.
    """
    duplicates = find_repeat_pieces(docs, min_length, nested=False).filter(
        ~col("is_first")
    )
    span = struct("start", (col("start") + col("length")).alias("end"))
    spans = (
        duplicates.repartition("id", "content")
        .groupBy("id", "content")
        .agg(collect_list(span).alias("spans"))
    )
    match_col = temp_column_name()
    removal_col = temp_column_name()
    annotated = join_results(
        docs,
        store(spans.select(struct("id", "content").alias("key"), "spans")),
        match_col,
    )
    data = null_to_empty().cast("binary")
    annotated = annotated.withColumn(
        removal_col,
        apply_arrow_kernel(
            pickle_by_value(_remove_spans),
            _REMOVAL_RESULT_SCHEMA,
            data,
            sort_array(col(match_col)["spans"]),
        ),
    )
    result_columns = {
        "n_bytes": octet_length(null_to_empty()).cast("long"),
        "removed_spans": col(removal_col)["spans"],
        "kept_bytes": col(removal_col)["kept"],
        "text": when(
            isnotnull("text"), make_valid_utf8(col(removal_col)["kept"].cast("string"))
        ),
    }
    return annotated.withColumns(result_columns).drop(match_col, removal_col)


def find_repeat_pieces(docs: DataFrame, min_length: int, nested: bool) -> DataFrame:
    """Return each occurrence of each repeat that is maximal within segments: its ``length``, location and ``is_first``.

    A location is a ``doc_id``, the document key (``id`` and ``content``) and a ``start``. The ``first_*`` columns locate
    the repeat's first occurrence. Unless ``nested`` is set, occurrences that would remove no extra bytes are omitted.
    """
    if not 8 <= min_length <= _BATCH_SIZE:
        raise ValueError(f"min_length must be between 8 and {_BATCH_SIZE} bytes")
    occurrences = materialize_and_clean_up(
        docs.sparkSession,
        partial(_find_candidate_segments, docs, min_length),
        compression=_SEGMENT_CODEC,
    )
    segments = _deduplicate_segments(occurrences)
    is_hot = hot_group_filter(segments, ["anchor"], weight=length("segment"))
    if is_hot is not None:
        windows = _explode_windows(occurrences.filter(is_hot), min_length)
        occurrences = occurrences.filter(~is_hot).unionByName(windows)
        segments = segments.filter(~is_hot).unionByName(
            _deduplicate_segments(windows).filter("is_repeated")
        )

    n_arrays = (
        segments.agg(F.sum(length("segment"))).first()[0] or 0
    ) // ARRAY_BYTES + 1
    bucketed = segments.withColumns(
        {"digest": xxhash64("segment"), "array": pmod(xxhash64("anchor"), n_arrays)}
    )
    members = store(
        bucketed.groupBy("array").applyInArrow(
            pickle_by_value(_make_repeat_finder(min_length, nested)), _MEMBERS_SCHEMA
        )
    )
    joined = skew_aware_join(
        occurrences.withColumn("digest", xxhash64("segment")),
        members,
        ["anchor", "digest"],
    )
    start = col("start") + col("offset")
    is_first = array("id", "content", start) == array(
        "first_id", "first_content", "first_start"
    )
    return joined.withColumns({"start": start, "is_first": is_first})


def _find_candidate_segments(docs: DataFrame, min_length: int) -> DataFrame:
    """Return every occurrence of each segment whose anchor occurs more than once."""
    rows = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        null_to_empty().cast("binary"),
    )
    blocks = materialize_blocks(
        rows.toDF("doc_id", "key", "text"),
        partial(_encode_block, min_length),
        _BLOCK_SCHEMA,
    )
    anchor_counts = count_keys(
        blocks,
        partial(_count_anchors, min_length),
        blocks.agg(F.sum("n_segments")).first()[0] or 0,
    )
    return map_blocks_with_counts(
        blocks,
        [anchor_counts],
        partial(_extract_shared_segments, min_length),
        _SEGMENTS_SCHEMA,
    )


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its first location and whether it occurs elsewhere."""
    location = struct("id", "content", "start")
    grouped = occurrences.groupBy("anchor", "segment").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    is_repeated = (col("first") != col("last")).alias("is_repeated")
    return store(
        grouped.select("anchor", "segment", "first.*", is_repeated),
        compression=_SEGMENT_CODEC,
    )


def _explode_windows(occurrences: DataFrame, min_length: int) -> DataFrame:
    """Explode segments into one segment per window, rehashing each anchor with all of the window's bytes."""
    exploded = occurrences.withColumn(
        "shift", explode(index_range(length("segment") - min_length + 1))
    )
    window = substring("segment", col("shift") + 1, min_length)
    columns = {
        "anchor": xxhash64("anchor", window),
        "segment": window,
        "start": col("start") + col("shift"),
    }
    return exploded.withColumns(columns).drop("shift")


def _anchor_length(min_length: int) -> int:
    """Return about a third of the window length: long enough to make chance matches rare, short enough for few segments."""
    return 8 * max(1, min_length // 24)


def _hash_anchors(
    data: bytes, min_length: int, positions: slice | np.ndarray
) -> np.ndarray:
    """Hash the anchor-length substring at each of the given positions."""
    anchor_length = _anchor_length(min_length)
    if len(data) < anchor_length:
        return np.zeros(0, np.uint64)
    hashes = np.uint64(anchor_length)
    for offset in range(0, anchor_length, 8):
        hashes = (
            hashes
            ^ np.ndarray(len(data) - anchor_length + 1, "<u8", data, offset, (1,))[
                positions
            ]
        ) * _HASH_MULTIPLIER
    return hashes


def _find_anchor_positions(data: bytes, min_length: int) -> np.ndarray:
    """Return the anchor position of the window starting at each byte, choosing the leftmost on ties."""
    n_candidates = min_length - _anchor_length(min_length) + 1
    anchor_positions = np.full(len(data), -1, np.int32)
    for start in range(0, len(data) - min_length + 1, _BATCH_SIZE):
        hashes = _hash_anchors(
            data, min_length, slice(start, start + _BATCH_SIZE + n_candidates - 1)
        )
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchor_positions[start : start + len(minima)] = (
            minima & ((1 << _POSITION_BITS) - 1)
        ) + start
    return anchor_positions


def _encode_block(min_length: int, rows: pa.RecordBatch) -> Block:
    texts = rows["text"].to_pylist()
    data = b"".join(texts)
    lengths = [len(text) for text in texts]
    anchor_positions = _find_anchor_positions(data, min_length)
    for end in np.cumsum(lengths).tolist():
        anchor_positions[max(0, end - min_length + 1) : end] = -1
    boundaries = np.flatnonzero(np.diff(anchor_positions, prepend=np.int32(-1)))
    is_segment = anchor_positions[boundaries[:-1]] >= 0
    starts = boundaries[:-1][is_segment]
    return {
        "doc_ids": rows["doc_id"].to_pylist(),
        "ids": rows["key"].field("id").to_pylist(),
        "contents": rows["key"].field("content").to_pylist(),
        "lengths": lengths,
        "text": zstandard.compress(data, 1),
        "gaps": compress_ints(np.diff(starts, prepend=0)),
        "sizes": compress_ints(np.diff(boundaries)[is_segment] + min_length - 1),
        "anchor_offsets": compress_ints(anchor_positions[starts] - starts),
        "n_segments": len(starts),
    }


def _decode_block(
    min_length: int, block: Block
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a block's text, along with the start offset and anchor of each segment."""
    data = zstandard.decompress(block["text"])
    starts = np.cumsum(unpack(block["gaps"]))
    min_hashes = _hash_anchors(
        data, min_length, starts + unpack(block["anchor_offsets"])
    )
    # Rehash to avoid skew: anchors are chosen for their small hashes and would otherwise all be counted by one task.
    return data, starts, (min_hashes ^ min_hashes >> 32) * _HASH_MULTIPLIER


def _count_anchors(min_length: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_decode_block(min_length, block)[2], return_counts=True)


def _extract_shared_segments(
    min_length: int, block: Block, totals: list[np.ndarray]
) -> Iterator[ColumnBatch]:
    data, starts, anchors = _decode_block(min_length, block)
    ends = starts + unpack(block["sizes"])
    doc_ends = np.cumsum(block["lengths"])
    shared_indices = np.flatnonzero(
        totals[0][np.unique(anchors, return_inverse=True)[1]] > 1
    )
    for batch in np.split(
        shared_indices, range(_BATCH_SIZE, len(shared_indices), _BATCH_SIZE)
    ):
        doc_indices = np.searchsorted(doc_ends, starts[batch], side="right")
        yield {
            "anchor": anchors[batch].view(np.int64),
            "segment": [
                data[start:end]
                for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
            ],
            "doc_id": pa.array(block["doc_ids"], pa.int64()).take(doc_indices),
            "id": np.array(block["ids"])[doc_indices],
            "content": np.array(block["contents"])[doc_indices],
            "start": starts[batch] - (doc_ends - block["lengths"])[doc_indices],
        }


def _make_repeat_finder(min_length: int, nested: bool):
    def find_repeats(segments: pa.Table) -> pa.Table:
        """Return each occurrence of each maximal repeat in these distinct segments, with the repeat's first location."""
        segments = segments.sort_by(
            [(name, "ascending") for name in ("id", "content", "start")]
        )
        texts = segments["segment"].to_pylist()
        is_repeated = segments["is_repeated"].to_numpy()
        sizes = np.fromiter(map(len, texts), np.int64)
        # Windows are numbered in corpus order. If a segment is the only one with its anchor, its windows match no others.
        _, anchor_indices, anchor_counts = np.unique(
            segments["anchor"].to_numpy(), return_inverse=True, return_counts=True
        )
        segment_ids, offsets = spread(
            np.where(anchor_counts[anchor_indices] > 1, sizes - min_length + 1, 1)
        )
        # Add one extra suffix per repeated segment to represent all of its other occurrences.
        repeated_ids = np.flatnonzero(is_repeated)
        suffix_array = build_suffix_array(
            texts,
            np.append(segment_ids, repeated_ids),
            np.append(offsets, np.zeros_like(repeated_ids)),
        )

        lengths, starts, ends = (
            np.array(list(find_maximal_intervals(suffix_array, min_length)), np.int64)
            .reshape(-1, 3)
            .T
        )
        repeat_ids, ranks = spread(ends - starts)
        windows = suffix_array.suffixes[starts[repeat_ids] + ranks]
        first_windows = np.minimum.reduceat(windows, np.flatnonzero(ranks == 0))[
            repeat_ids
        ]
        keep_mask = windows < len(segment_ids)
        windows = windows[keep_mask]
        first_windows = first_windows[keep_mask]
        lengths = lengths[repeat_ids][keep_mask]
        if not nested:
            span_starts = (np.cumsum(sizes) - sizes)[segment_ids[windows]] + offsets[
                windows
            ]
            keep_mask = (lengths == sizes[segment_ids[windows]]) & is_repeated[
                segment_ids[windows]
            ]
            keep_mask[
                _filter_outermost_spans(
                    np.flatnonzero(windows != first_windows),
                    span_starts,
                    span_starts + lengths,
                )
            ] = True
            windows = windows[keep_mask]
            first_windows = first_windows[keep_mask]
            lengths = lengths[keep_mask]
        return pa.table(
            {
                "anchor": segments["anchor"].take(segment_ids[windows]),
                "digest": segments["digest"].take(segment_ids[windows]),
                "offset": offsets[windows],
                "length": lengths,
                "first_id": segments["id"].take(segment_ids[first_windows]),
                "first_content": segments["content"].take(segment_ids[first_windows]),
                "first_start": segments["start"].to_numpy()[segment_ids[first_windows]]
                + offsets[first_windows],
            }
        )

    return find_repeats


def _filter_outermost_spans(
    spans: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Filter the span indices in ``spans`` to those not contained in another of these spans."""
    spans = spans[np.lexsort((-ends[spans], starts[spans]))]
    return spans[np.diff(np.maximum.accumulate(ends[spans]), prepend=0) > 0]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed, plus the merged spans. Input spans must be sorted and may overlap."""
    results = []
    for text, text_spans in zip(texts, spans):
        text, merged_spans = text.as_py(), []
        if text_spans.is_valid:
            starts = text_spans.values.field("start").to_numpy()
            ends = np.maximum.accumulate(text_spans.values.field("end").to_numpy())
            has_gap = starts[1:] > ends[:-1]
            starts, ends = (
                starts[np.append(True, has_gap)].tolist(),
                ends[np.append(has_gap, True)].tolist(),
            )
            text = b"".join(
                text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
            )
            merged_spans = list(zip(starts, ends))
        results.append((text, merged_spans))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"kept": pa.binary(), "spans": pa.list_(span_type)})
    )
