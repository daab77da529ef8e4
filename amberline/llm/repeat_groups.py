"""Find the maximal repeats in a corpus and all their occurrences.

Suffix arrays find a long repeat as overlapping pieces (``suffix_dedup``). Pieces whose occurrences have the same
relative offsets are merged into chains, and each chain is extended while the surrounding bytes match across all its
occurrences. This gives every start offset of a maximal repeat, but not every length, since a subset of the occurrences
may match for longer. The suffixes at these offsets are therefore sorted, and a longest-common-prefix (LCP) scan
enumerates all the repeats.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    greatest,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from amberline.functions.kernels import apply_arrow_kernel
from amberline.llm.documents import document_key, null_to_empty
from amberline.llm.suffix_dedup import MIN_LENGTH, find_repeat_pieces
from amberline.llm.tasks import pickle_by_value, store
from amberline.operators.skew import skew_aware_join

# Initial number of bytes compared on each side, and the growth factor applied when a repeat extends further.
_INITIAL_CONTEXT_BYTES = 64
_CONTEXT_GROWTH_FACTOR = 8

_SIDES = ("before", "after")
_FIRST_OCCURRENCE_COLUMNS = ("first_id", "first_content", "first_start")

# Sentinel for the preceding byte when a suffix starts a text or its occurrences are preceded by different bytes.
_NO_BYTE = -1


def find_repeat_groups(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return one row per maximal repeat occurrence: ``repeat_id``, ``length``, ``doc_id``, ``start`` and ``is_first``.

    A maximal repeat is a repeated string of at least ``min_length`` bytes that cannot be extended on either side without
    losing an occurrence. Near duplicates produce one per pair of edits, so the output can be far larger than the input.

    Offsets are zero-based, and offsets and lengths are in UTF-8 bytes. Edge cases are handled as in ``remove_repeats``.
    """
    chains = store(
        _chain_overlapping_pieces(find_repeat_pieces(docs, min_length, nested=True))
    )
    extended = skew_aware_join(
        chains, _compute_common_context_lengths(chains, docs), ["chain"]
    )
    start = col("start") - col("before")
    end = col("start") + col("length") + col("after")
    suffixes = store(
        _extract_suffixes(
            extended.select("key", start.alias("start"), end.alias("end")),
            docs,
            min_length,
        )
    )
    repeats = skew_aware_join(
        suffixes.drop("tail"),
        store(_find_maximal_repeats(suffixes, min_length)),
        ["digest"],
    )
    repeat_id = concat_ws(
        ":", "first_id", F.hex("first_content"), "first_start", "length"
    ).alias("repeat_id")
    is_first = (
        array("id", "content", "start") == array(*_FIRST_OCCURRENCE_COLUMNS)
    ).alias("is_first")
    return (
        repeats.select(repeat_id, "length", "doc_id", "start", is_first, "content")
        .distinct()
        .drop("content")
    )


def _extract_suffixes(spans: DataFrame, docs: DataFrame, min_length: int) -> DataFrame:
    """For each repeated span's ``start``, return the byte ``before`` it and the suffix (``tail``) a repeat may cover.

    A repeat can continue from one span into the next only if the two spans together leave no substring of
    ``min_length`` bytes uncovered.
    """

    def slice_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, row in enumerate(batch.to_pylist()):
                text, span_groups, max_end = row["text"], [], 0
                for span in row["spans"]:
                    if span["start"] > max_end - min_length + 1:
                        span_groups.append([])
                    span_groups[-1].append(span)
                    max_end = max(max_end, span["end"])
                doc_cols = {
                    name: batch[name].slice(row_idx, 1)
                    for name in ("doc_id", "id", "content")
                }
                for span_group in span_groups:
                    end = max(span["end"] for span in span_group)
                    for start in {span["start"] for span in span_group}:
                        prev_byte = text[start - 1] if start else _NO_BYTE
                        yield pa.record_batch(
                            doc_cols
                            | {
                                "start": [start],
                                "before": [prev_byte],
                                "tail": [text[start:end]],
                            }
                        )

    texts = docs.select(
        col("doc_id").cast("long"), document_key(), null_to_empty().cast("binary")
    )
    spans_by_doc = spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    joined = skew_aware_join(
        texts.toDF("doc_id", "key", "text"), store(spans_by_doc), ["key"]
    )
    schema = "doc_id long, id long, content long, start long, before long, tail binary"
    suffixes = joined.select("doc_id", "key.*", "text", "spans").mapInArrow(
        pickle_by_value(slice_suffixes), schema
    )
    return suffixes.withColumn("digest", sha2("tail", 256))


def _find_maximal_repeats(suffixes: DataFrame, min_length: int) -> DataFrame:
    """For each suffix ``digest``, return the ``length`` and first occurrence of every maximal repeat it starts with."""

    def scan_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, rows in _iter_shared_prefixes(
            (row for batch in batches for row in batch.to_pylist()), min_length
        ):
            prev_bytes = {row["before"] for row in rows}
            if (len(rows) > 1 or rows[0]["is_repeated"]) and (
                len(prev_bytes) > 1 or _NO_BYTE in prev_bytes
            ):
                first = min(tuple(row["first"].values()) for row in rows)
                columns = {
                    name: [value] * len(rows)
                    for name, value in zip(
                        ("length", *_FIRST_OCCURRENCE_COLUMNS), (length, *first)
                    )
                }
                yield pa.record_batch(
                    {"digest": [row["digest"] for row in rows]} | columns
                )

    location = struct("id", "content", "start")
    unique_suffixes = suffixes.groupBy("digest", "tail").agg(
        F.min(location).alias("first"),
        (F.min(location) != F.max(location)).alias("is_repeated"),
        when(F.min("before") == F.max("before"), F.min("before"))
        .otherwise(_NO_BYTE)
        .alias("before"),
    )
    sorted_suffixes = unique_suffixes.repartition(
        substring("tail", 1, min_length)
    ).sortWithinPartitions("tail")
    schema = "digest string, length long, first_id long, first_content long, first_start long"
    return sorted_suffixes.mapInArrow(pickle_by_value(scan_suffixes), schema)


def _iter_shared_prefixes(
    rows: Iterable[dict], min_length: int
) -> Iterator[tuple[int, list[dict]]]:
    """Yield the length and matching rows of each prefix at which the sorted, distinct suffixes end or branch."""
    buffer, stack, prev_suffix = [], [], b""
    for row in rows:
        suffix = row.pop("tail")
        lcp = len(commonprefix([prev_suffix, suffix]))
        start_idx = len(buffer)
        while stack and stack[-1][0] > lcp:
            length, start_idx = stack.pop()
            yield length, buffer[start_idx:]
        if lcp < min_length:
            buffer = []
        elif not stack or stack[-1][0] < lcp:
            stack.append((lcp, start_idx))
        stack.append((len(suffix), len(buffer)))
        buffer.append(row)
        prev_suffix = suffix
    for length, start_idx in stack:
        yield length, buffer[start_idx:]


def _chain_overlapping_pieces(repeat_pieces: DataFrame) -> DataFrame:
    """Merge overlapping pieces into chains and return the occurrences of each ``chain``.

    Pieces are merged only if their occurrences have the same offsets relative to the first occurrence.
    """
    doc_keys = ["first_id", "first_content"]
    piece_keys = ["first_id", "first_content", "first_start", "length"]
    occurrences = store(
        repeat_pieces.select(
            *piece_keys,
            struct("id", "content").alias("key"),
            "doc_id",
            "start",
            "is_first"
        )
    )
    offset_hash = xxhash64("key", col("start") - col("first_start")).cast(
        "decimal(20, 0)"
    )
    pieces = occurrences.groupBy(*piece_keys).agg(F.sum(offset_hash).alias("layout"))
    window = Window.partitionBy(*doc_keys, "layout").orderBy("first_start")
    end = col("first_start") + col("length")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = pieces.withColumn(
        "is_head", coalesce(col("first_start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("number", count_if("is_head").over(window))
    chain_length = F.max(end).over(
        Window.partitionBy(*doc_keys, "layout", "number")
    ) - col("first_start")
    heads = store(
        numbered.withColumn("whole", chain_length)
        .filter("is_head")
        .select(*piece_keys, "whole")
    )
    chain_cols = {"chain": concat_ws(":", *piece_keys), "length": col("whole")}
    return (
        skew_aware_join(occurrences, heads, piece_keys)
        .withColumns(chain_cols)
        .drop("whole")
    )


def _compute_common_context_lengths(chains: DataFrame, docs: DataFrame) -> DataFrame:
    """Count the bytes ``before`` and ``after`` each ``chain`` that match across all its occurrences.

    The common prefix of a set of strings equals that of its minimum and maximum, so a chain's contexts never need to
    be collected in one task.
    """
    texts = docs.select(
        document_key().alias("key"), null_to_empty().cast("binary").alias("text")
    )
    lcp_aggs = [
        _common_prefix_length(F.min(side), F.max(side)).alias(side) for side in _SIDES
    ]
    context_bytes = _INITIAL_CONTEXT_BYTES
    results = []
    while True:
        doc_spans = chains.groupBy("key").agg(
            collect_list(struct("chain", "start", "length")).alias("places")
        )
        contexts = _extract_contexts(
            skew_aware_join(texts, store(doc_spans), ["key"]).select("text", "places"),
            context_bytes,
        )
        match_lengths = store(contexts.groupBy("chain").agg(*lcp_aggs))
        needs_more_context = greatest(*_SIDES) == context_bytes
        results.append(match_lengths.filter(~needs_more_context))
        if match_lengths.filter(needs_more_context).isEmpty():
            return reduce(DataFrame.union, results)
        chains = store(
            skew_aware_join(
                chains,
                match_lengths.filter(needs_more_context).select("chain"),
                ["chain"],
            )
        )
        context_bytes *= _CONTEXT_GROWTH_FACTOR


def _extract_contexts(documents: DataFrame, context_bytes: int) -> DataFrame:
    """Extract up to ``context_bytes`` of ``text`` on each side of every span in ``places``, with ``before`` reversed."""

    def slice_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, occurrences in zip(batch["text"], batch["places"]):
                text, (chains, starts, lengths) = (
                    text.as_py(),
                    occurrences.values.flatten(),
                )
                spans = list(zip(starts.to_pylist(), lengths.to_pylist()))
                before = [
                    text[max(0, start - context_bytes) : start][::-1]
                    for start, _ in spans
                ]
                after = [
                    text[start + length : start + length + context_bytes]
                    for start, length in spans
                ]
                yield pa.record_batch(
                    {"chain": chains, "before": before, "after": after}
                )

    return documents.mapInArrow(
        pickle_by_value(slice_contexts), "chain string, before binary, after binary"
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    def compute_lengths(left_array: pa.Array, right_array: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(commonprefix(pair))
                for pair in zip(left_array.to_pylist(), right_array.to_pylist())
            ],
            pa.int64(),
        )

    return apply_arrow_kernel(pickle_by_value(compute_lengths), "long", left, right)
