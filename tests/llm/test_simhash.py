"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from amberline.llm import queries, simhash
from amberline.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.building import collect_rows, make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_and_check_passthrough,
    prose,
    collect_records,
    read_sample_rows,
)

MASK_64 = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_component_labels(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def is_near_duplicate(a: int, b: int) -> bool:
    return ((a ^ b) & MASK_64).bit_count() <= 4


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_mask in (0, build_covering_masks(4)[0]):
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        uncovered = np.fromiter(map(sum, combinations(free_bits, radius)), np.uint64)
        for mask in build_covering_masks(radius, fixed_mask):
            assert mask & fixed_mask == fixed_mask != mask
            uncovered = uncovered[uncovered & np.uint64(mask & MASK_64) > 0]
        assert len(uncovered) == 0


@pytest.mark.parametrize("bucket_size", [2048, 64])
def test_connected_components_match_all_pairs_comparison(
    spark, monkeypatch, bucket_size
):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket_size)
    rng = random.Random(5)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    chain = [0]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], rng.choice((4, 4, 5))))
    dense_cluster = [flip_random_bits(MASK_64, rng.randint(2, 5)) for _ in range(500)]
    fingerprints = sorted({value - (1 << 63) for value in chain + dense_cluster})
    edges = collect_rows(
        link_fingerprints(
            make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
        )
    )
    brute_force_edges = [
        pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)
    ]
    assert expected_component_labels(fingerprints, edges) == expected_component_labels(
        fingerprints, brute_force_edges
    )


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    group_ids = expected_component_labels(
        fingerprints,
        (
            ids
            for ids in combinations(fingerprints, 2)
            if is_near_duplicate(*map(fingerprints.get, ids))
        ),
    )
    assert len(set(group_ids.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(
        collect_rows(queries.simhash_groups(spark, sample_dir).drop("group_size")),
        expected,
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    long_text = prose(0, 70_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ONE"),
        (None, "nameless"),
        (9, long_text),
        (9, long_text),
        (8, long_text + " more"),
    ]
    groups = [
        (0, 3),
        (0, 3),
        (0, 3),
        (3, 2),
        (4, 1),
        (5, 1),
        (3, 2),
        (None, 1),
        (8, 3),
        (8, 3),
        (8, 3),
    ]
    actual = collect_rows(find_near_duplicate_groups(documents(spark, rows)))
    expected = [
        (doc_id, reference_simhash(text), *group)
        for (doc_id, text), group in zip(rows, groups)
    ]
    assert_same_rows(
        [(doc_id, value & MASK_64, *group) for doc_id, value, *group in actual],
        expected,
    )


@pytest.mark.usefixtures("as_if_huge")
def test_keeps_one_row_per_group(spark):
    text = prose(1, 50)
    rows = [
        (None, text),
        (4, text, "fr"),
        (4, text, "de"),
        (5, text.upper()),
        (None, "alone"),
        (6, None),
        (7, ""),
    ]
    deduped_rows = collect_and_check_passthrough(
        drop_near_duplicates(documents(spark, rows))
    )
    expected = [(4, text, "de"), (None, "alone", None), (6, None, None)]
    assert_same_rows(
        [(row["doc_id"], row["text"], row["lang"]) for row in deduped_rows], expected
    )


def test_empty_input(spark):
    assert collect_records(find_near_duplicate_groups(documents(spark, []))) == []
