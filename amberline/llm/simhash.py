"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) and covering LSH (Pagh, 2016).

Fingerprints are bucketed under several bit masks, built so that any two fingerprints within the Hamming radius
match under at least one mask. There are no false negatives, and every candidate is verified by its exact distance.

Exact duplicates share a fingerprint and are searched once. Each bucket emits only a spanning forest of its edges.
Oversized buckets are split recursively with covering masks over their remaining bits, which preserves the guarantee.
"""

import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit, size

from amberline.functions.kernels import apply_arrow_kernel
from amberline.llm.documents import (
    document_key,
    deduplicate_documents,
    null_to_empty,
    temp_column_name,
    exclude_documents,
)
from amberline.llm.tasks import pickle_by_value, store
from amberline.operators.components import label_components
from amberline.operators.skew import skew_aware_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Maximum number of fingerprints that one task compares pairwise.
BUCKET_SIZE = 2048

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's 64-bit SimHash: a bit is set if it is set in the XXH64 of over half of its shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count every time. A text with
    fewer than ``shingle_words`` words forms a single shingle. A null text, or one without words, has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return apply_arrow_kernel(
        pickle_by_value(compute_fingerprints),
        "long",
        null_to_empty(text).cast("binary"),
    )


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build signed 64-bit masks such that, for any ``radius`` free bits, at least one mask excludes them all.

    Every mask includes ``fixed_bits``; all other bits are free. Each free bit is assigned a binary vector of length
    ``radius + 1``, and each non-zero vector defines a mask of the bits whose dot product with it is odd. For any
    ``radius`` vectors, some non-zero vector is orthogonal to all of them.
    """
    vectors = list(range(1, 2 << radius))
    random.Random(_SEED).shuffle(vectors)
    # Assign the unit vectors first so that every mask gains a bit even when few bits are free.
    vectors.sort(key=lambda vector: vector.bit_count() > 1)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    labels = {
        -(1 << 63) if bit == 63 else 1 << bit: vectors[i % len(vectors)]
        for i, bit in enumerate(free_bits)
    }
    masks = (
        sum(bit for bit, label in labels.items() if (label & vector).bit_count() % 2)
        for vector in vectors
    )
    return sorted({fixed_bits | mask for mask in masks})


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct values of ``fingerprint``.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance < BUCKET_SIZE.bit_length():
        raise ValueError(
            f"max_distance must be between 0 and {BUCKET_SIZE.bit_length() - 1}"
        )
    bucket_keys, edge_dfs = ["mask", "bits"], []
    masks = lit(build_covering_masks(max_distance)).cast("array<long>")
    members = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    while True:
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        hot_buckets = store(
            members.groupBy(*bucket_keys)
            .count()
            .filter(col("count") > BUCKET_SIZE)
            .select(*bucket_keys)
        )
        # Safe to collect: the number of masks depends only on the radius.
        parent_masks = [
            mask for (mask,) in hot_buckets.select("mask").distinct().collect()
        ]
        small_bucket_members = (
            skew_aware_join(members, hot_buckets, bucket_keys, "left_anti")
            if parent_masks
            else members
        )
        buckets = (
            small_bucket_members.repartition(*bucket_keys)
            .groupBy(*bucket_keys)
            .agg(collect_list("fingerprint").alias("prints"))
        )
        candidates = buckets.filter(size("prints") > 1).select("prints")
        edge_dfs.append(
            candidates.mapInArrow(
                pickle_by_value(partial(_find_spanning_edges, max_distance)),
                "a long, b long",
            )
        )
        if not parent_masks:
            return reduce(DataFrame.union, edge_dfs)
        mask_pairs = [
            (parent, mask)
            for parent in parent_masks
            for mask in build_covering_masks(max_distance, parent)
        ]
        child_masks = fingerprints.sparkSession.createDataFrame(
            pa.table(list(zip(*mask_pairs)), ["mask", "finer"])
        )
        hot_members = store(
            skew_aware_join(members, hot_buckets, bucket_keys).select(
                "fingerprint", "mask"
            )
        )
        members = skew_aware_join(hot_members, child_masks, ["mask"]).select(
            "fingerprint", col("finer").alias("mask")
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` (a row count) for each input row.

    A group is a connected component of fingerprints at most ``max_distance`` bits apart. Its id is its smallest
    ``doc_id``, null only if all are null. Null and empty texts have fingerprint 0 and are linked like any
    other; long texts are not truncated. Duplicate rows belong to the same group. Other columns are ignored.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then by the other columns.
    """
    duplicates = _assign_groups(docs, shingle_words, max_distance).filter(
        col("key") != col("first_key")
    )
    key_col = temp_column_name()
    distinct_docs = deduplicate_documents(docs, document_key(), key_col)
    return exclude_documents(
        distinct_docs, store(duplicates.select("key")), col(key_col)
    ).drop(key_col)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = store(docs.select("doc_id", document_key().alias("key"), simhash))
    fingerprints = store(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"),
            F.min("key").alias("key"),
            count("*").alias("n"),
        )
    )
    labelled = store(
        label_components(
            fingerprints, "fingerprint", link_fingerprints(fingerprints, max_distance)
        )
    )
    aggregates = (
        F.min("id").alias("component_id"),
        F.min("key").alias("first_key"),
        F.sum("n").alias("group_size"),
    )
    groups = store(labelled.groupBy("group_id").agg(*aggregates))
    fingerprint_groups = store(
        skew_aware_join(
            labelled.select("fingerprint", "group_id"), groups, ["group_id"]
        )
    )
    return skew_aware_join(hashed_docs, fingerprint_groups, ["fingerprint"])


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the first fingerprint of its connected component within the bucket."""
    for batch in batches:
        fingerprints = batch["prints"].flatten().to_numpy()
        bucket_sizes = batch["prints"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        indices = np.arange(len(fingerprints))
        roots, left = indices.copy(), indices
        for offset in range(1, bucket_sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            roots = _union_sets(roots, matches, matches + offset)
        is_linked = roots != indices
        yield pa.record_batch(
            {"a": fingerprints[roots[is_linked]], "b": fingerprints[is_linked]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. Both ``roots`` and the result map each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[is_disjoint]], roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
