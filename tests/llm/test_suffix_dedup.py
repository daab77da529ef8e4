"""Test suffix-array deduplication against brute-force reference implementations."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from amberline.llm import block_counts, queries, suffix_dedup
from amberline.llm.repeat_groups import find_repeat_groups
from amberline.llm.suffix_array import find_maximal_intervals, build_suffix_array
from amberline.llm.suffix_dedup import remove_repeats
from amberline.llm.tasks import spread
from amberline.operators.skew import HOT_GROUP_ROWS_SETTING
from tests import building
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_and_check_passthrough,
    prose,
    collect_records,
    read_sample_rows,
)


def remove_repeats_reference(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return the kept bytes and removed spans for each text, in input order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
                list(zip(boundaries[::2], boundaries[1::2])),
            )
        )
    return results


def find_maximal_repeats(
    texts: list[str | None], length: int
) -> list[tuple[int, list[tuple[int, int]]]]:
    """Return the length and positions of each repeat with two occurrences whose adjacent bytes differ on both sides."""
    data = [(text or "").encode() for text in texts]
    windows = defaultdict(list)
    repeats = []
    for doc_id, text in enumerate(data):
        for start in range(len(text) - length + 1):
            windows[text[start : start + length]].append((doc_id, start))
    for positions in windows.values():
        substrings = {
            commonprefix([data[doc_a][start_a:], data[doc_b][start_b:]])
            for (doc_a, start_a), (doc_b, start_b) in combinations(positions, 2)
            if not start_a
            or not start_b
            or data[doc_a][start_a - 1] != data[doc_b][start_b - 1]
        }
        repeats += [
            (
                len(substring),
                [
                    (n, pos)
                    for n, pos in positions
                    if data[n].startswith(substring, pos)
                ],
            )
            for substring in substrings
        ]
    return sorted(repeats)


def make_near_duplicates() -> list[str]:
    base = prose("near", 400)
    return [base, *(f"{base[:pos]}#{base[pos + 1 :]}" for pos in range(150, 1950, 150))]


def make_overlapping_texts() -> list[str | None]:
    rng = random.Random(1)
    base = prose("base", 150)
    line = prose("line", 12)
    edits = [
        base[:pos] + "é" + base[pos + 1 :] for pos in rng.sample(range(len(base)), 12)
    ]
    embedded = [
        f"{prose(n, 25)} {line} {base[200:330] * (n % 2)}{prose(-n, 25)}"
        for n in range(1, 30)
    ]
    periodic = [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 400,
        "\x00" * 130,
        "\x00" * 101 + "x",
        "€" * 70,
    ]
    halves = [prose("split", 30)[:60], prose("split", 30)[60:], prose("split", 30)]
    return [
        *EDGE_CASE_TEXTS,
        base,
        *edits,
        base,
        *embedded,
        *periodic,
        *halves,
        prose("long", 20_000) + base[:400],
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=14).map(bytes),
        min_size=1,
        max_size=4,
    )
)
def test_stack_scan_finds_all_occurrences_of_maximal_repeats(texts):
    positions = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 2, len(text) + 1):
                positions[text[start:end]].add((doc_id, start))
    symbols = [bytes([byte]) for byte in b"\x00ab\xff"]
    expected = {
        (len(substring), frozenset(occurrences))
        for substring, occurrences in positions.items()
        if len(occurrences) > 1
        and all(
            len(positions.get(extended, ())) < len(occurrences)
            for s in symbols
            for extended in (s + substring, substring + s)
        )
    }
    doc_ids, offsets = spread(np.array([len(text) for text in texts]))
    suffix_array = build_suffix_array(texts, doc_ids, offsets)
    sorted_suffixes = list(
        zip(
            doc_ids[suffix_array.suffixes].tolist(),
            offsets[suffix_array.suffixes].tolist(),
        )
    )
    actual = [
        (length, frozenset(sorted_suffixes[start:end]))
        for length, start, end in find_maximal_intervals(suffix_array, 2)
    ]
    assert set(actual) == expected and len(actual) == len(expected)


@pytest.mark.parametrize(
    ("length", "crowd"), [(100, "1000000"), (100, "400"), (17, "150")]
)
def test_removes_exactly_the_bytes_of_previously_seen_windows(
    spark, monkeypatch, length, crowd
):
    monkeypatch.setattr(block_counts, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(block_counts, "RANGE_KEYS", 2000)
    monkeypatch.setattr(suffix_dedup, "ARRAY_BYTES", 5000)
    texts = make_overlapping_texts()
    with building.settings(spark, {HOT_GROUP_ROWS_SETTING: crowd}):
        rows = collect_and_check_passthrough(
            remove_repeats(
                documents(spark, reversed(list(enumerate(texts, -5)))), length
            )
        )
    rows.sort(key=lambda row: row["doc_id"])
    actual = [
        (row["kept_bytes"], [tuple(span.values()) for span in row["removed_spans"]])
        for row in rows
    ]
    assert actual == remove_repeats_reference(texts, length)
    assert [row["text"] for row in rows[: len(EDGE_CASE_TEXTS)]] == EDGE_CASE_TEXTS


def test_groups_are_maximal_list_every_occurrence_and_cover_removed_bytes(spark):
    texts = make_overlapping_texts()[:-1]
    data = [(text or "").encode() for text in texts]
    groups = defaultdict(list)
    removed_masks = [np.zeros(len(text), bool) for text in data]
    for row in collect_records(find_repeat_groups(documents(spark, enumerate(texts)))):
        groups[row["repeat_id"], row["length"]].append(
            (row["doc_id"], row["start"], row["is_first"])
        )
        removed_masks[row["doc_id"]][
            row["start"] : row["start"] + row["length"]
        ] |= not row["is_first"]
    for (_, length), members in groups.items():
        doc_id, start, _ = min(members)
        substring = data[doc_id][start : start + length]
        occurrences = [
            (n, pos)
            for n, text in enumerate(data)
            for pos in range(len(text))
            if text.startswith(substring, pos)
        ]
        assert length >= 100 and len(members) > 1
        for offset in (-1, length):
            assert (
                len(
                    {
                        (
                            data[n][pos + offset]
                            if 0 <= pos + offset < len(data[n])
                            else (n, pos)
                        )
                        for n, pos in occurrences
                    }
                )
                > 1
            )
        assert sorted(members) == [
            (*occurrence, occurrence == occurrences[0]) for occurrence in occurrences
        ]
    remaining_bytes = [
        np.frombuffer(text, np.uint8)[~mask].tobytes()
        for text, mask in zip(data, removed_masks)
    ]
    assert remaining_bytes == [
        kept_bytes for kept_bytes, _ in remove_repeats_reference(texts, 100)
    ]


def test_lists_all_maximal_repeats_including_in_near_duplicates(spark):
    texts = [*make_near_duplicates(), *make_overlapping_texts()[:-1]]
    groups = defaultdict(list)
    for row in collect_records(
        find_repeat_groups(documents(spark, [*enumerate(texts), (1, texts[1])]))
    ):
        groups[row["repeat_id"], row["length"]].append((row["doc_id"], row["start"]))
    assert sorted(
        (length, sorted(positions)) for (_, length), positions in groups.items()
    ) == find_maximal_repeats(texts, 100)


def test_long_passage_forms_one_group_with_all_occurrences(spark):
    passage = prose("passage", 500)
    texts = [f"A{passage}X", f"AB{passage}Y{passage}", f"ABC{passage}X"]
    actual = collect_rows(
        find_repeat_groups(documents(spark, enumerate(texts))).drop("repeat_id")
    )
    size = len(passage)
    expected = [
        (size, 0, 1, True),
        (size, 1, 2, False),
        (size, 1, size + 3, False),
        (size, 2, 3, False),
    ]
    assert sorted(actual) == [
        *expected,
        (size + 1, 0, 1, True),
        (size + 1, 2, 3, False),
    ]


def test_anchors_are_evenly_distributed_across_counting_tasks(spark, monkeypatch):
    monkeypatch.setattr(block_counts, "RANGE_KEYS", 1000)
    counts_per_range = []

    def spy_count_keys(*args):
        counts_df = block_counts.count_keys(*args)
        counts_per_range.extend(
            count
            for _, count in collect_rows(counts_df.groupBy("range").sum("counted"))
        )
        return counts_df

    monkeypatch.setattr(suffix_dedup, "count_keys", spy_count_keys)
    remove_repeats(documents(spark, [(1, prose(1, 50_000))]))
    assert len(counts_per_range) > 5 and max(counts_per_range) < 1200


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(spark):
    text = prose(1, 60)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (9, "é" + text[1:]),
        (9, None),
        (10, "ĩ" + text[1:]),
    ]
    result = collect_rows(
        remove_repeats(documents(spark, rows)).select("doc_id", "text")
    )
    assert sorted(result, key=str) == [
        (10, "\ufffd"),
        (7, text),
        (7, text),
        (9, "é"),
        (9, None),
        (None, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(remove_repeats(documents(spark, [])))
        == collect_records(find_repeat_groups(documents(spark, [])))
        == []
    )


def test_repeated_bytes_query_matches_reference_counts_and_hashes(spark, samples):
    data_dir = str(samples / "sf0.001")
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in zip(
            docs, remove_repeats_reference([text for _, text in docs], 100)
        )
    ]
    assert sorted(collect_rows(queries.repeated_bytes(spark, data_dir))) == expected
