"""Test content-defined chunking and line deduplication against brute-force references."""

import random
from itertools import accumulate, product

import pytest
import xxhash
from pyspark.sql.functions import col

from amberline.llm import queries
from amberline.llm.line_dedup import (
    split_into_chunks,
    remove_repeated_chunks,
    drop_repeated_chunks,
)
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_and_check_passthrough,
    prose,
    collect_records,
    read_sample_rows,
)


def chunks_of(text: str, window_size: int = 2, min_lines: int = 2) -> list[list[str]]:
    lines = text.split("\n")
    nonblank_indices = [i for i, line in enumerate(lines) if line.encode().split()]
    line_hashes = [
        xxhash.xxh64_intdigest(lines[i].encode(), 42) for i in nonblank_indices
    ]
    rolling_hashes = []
    for i in range(len(nonblank_indices)):
        rolling_hash = 0
        for line_hash in line_hashes[max(0, i - window_size + 1) : i + 1]:
            rolling_hash = (rolling_hash << 1 | rolling_hash >> 63) % 2**64 ^ line_hash
        rolling_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    boundaries = [
        nonblank_indices[end]
        for end in range(min_lines, len(nonblank_indices) - min_lines + 1)
        if min(rolling_hashes[end - min_lines : end - 1])
        > rolling_hashes[end - 1]
        <= min(rolling_hashes[end : end + min_lines - 1])
    ]
    return [
        lines[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def brute_force_repeated_lines(
    texts: list[str], min_lines: int = 2
) -> list[list[bool]]:
    """Flag the lines of each text that belong to a previously seen run of lines, without chunking or hashing."""
    seen, results = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().split()]
        bounds = [0, *nonblank_indices[1:], len(lines)]
        for start in range(len(nonblank_indices) - min_lines + 1):
            run = tuple(
                lines[
                    nonblank_indices[start] : nonblank_indices[start + min_lines - 1]
                    + 1
                ]
            )
            if run in seen:
                duplicate_indices.update(
                    range(bounds[start], bounds[start + min_lines])
                )
            seen.add(run)
        results.append([i in duplicate_indices for i in range(len(lines))])
    return results


def left_of(text: str, gone: list[bool]) -> str:
    return "\n".join(
        line for line, is_removed in zip(text.split("\n"), gone) if not is_removed
    )


def dedup_lines_reference(docs: list[tuple[int, str | None]]) -> list[tuple]:
    docs, results = sorted(docs), []
    for (doc_id, text), is_removed in zip(
        docs, brute_force_repeated_lines([text or "" for _, text in docs])
    ):
        chunk_starts = {0, *accumulate(map(len, chunks_of(text or "")[:-1]))}
        chunk_starts |= {
            i for i in range(1, len(is_removed)) if is_removed[i] != is_removed[i - 1]
        }
        deduped_text = None if text is None else left_of(text, is_removed)
        results.append(
            (
                doc_id,
                deduped_text,
                len(chunk_starts),
                sum(is_removed[start] for start in chunk_starts),
                sum(is_removed),
            )
        )
    return results


@pytest.mark.parametrize(("rolling", "least"), [(1, 2), (2, 2), (3, 4)])
def test_chunks_cover_text_and_are_shift_resistant(spark, rolling, least):
    passage = prose("passage", 300, 3)
    texts = [prose(shift, 3 * shift, 3) + "\n" + passage for shift in range(1, 7)]
    chunked_df = documents(spark, enumerate(texts)).select(
        "doc_id", split_into_chunks(col("text"), rolling, least)
    )
    actual = [chunks for _, chunks in sorted(collect_rows(chunked_df))]
    assert actual == [chunks_of(text, rolling, least) for text in texts]
    assert min(len(chunk) for chunks in actual for chunk in chunks) >= least
    common_chunks = set.intersection(
        *({tuple(chunk) for chunk in chunks} for chunks in actual)
    )
    assert sum(map(len, common_chunks)) > 80


@pytest.mark.usefixtures("as_if_huge")
def test_removes_repeated_chunks_but_keeps_single_repeated_lines(spark):
    rng = random.Random(8)
    line_pool = ["", " ", "menu", "Menu", "menu\r", "about us", "é"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(12))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 200_000, 2) + "\n" + prose(1, 400, 2),
    ]
    rows = collect_and_check_passthrough(
        remove_repeated_chunks(documents(spark, reversed(list(enumerate(texts)))))
    )
    columns = "doc_id", "text", "n_chunks", "n_removed_chunks", "n_removed_lines"
    assert_same_rows(
        [[row[column] for column in columns] for row in rows],
        dedup_lines_reference(list(enumerate(texts))),
    )


def test_drops_duplicate_documents_but_keeps_identical_rows_and_empty_texts(spark):
    text = prose(2, 60, 5)
    rows = [(None, text), (3, text), (3, text), (4, text), (5, None), (6, "")]
    deduped_rows = collect_and_check_passthrough(
        drop_repeated_chunks(documents(spark, rows))
    )
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduped_rows],
        [(3, text), (3, text), (5, None), (6, "")],
    )


def test_fully_removes_duplicate_with_blank_lines_between_paragraphs(spark):
    layouts = product(range(2, 12), ["\n\n", "\n\n\n", "\r\n \t\r\n"], ["", "\n\n"])
    texts = [
        padding + prose(seed, 20 * n_paragraphs, 20).replace("\n", separator) + padding
        for seed, (n_paragraphs, separator, padding) in enumerate(layouts)
    ]
    docs = documents(spark, enumerate(texts * 2))
    actual = sorted(collect_rows(remove_repeated_chunks(docs).select("doc_id", "text")))
    assert actual == list(enumerate(texts + [""] * len(texts)))
    assert sorted(
        collect_rows(drop_repeated_chunks(docs).select("doc_id", "text"))
    ) == list(enumerate(texts))


@pytest.mark.parametrize(("gap", "least"), [("\n", 2), ("\n\n", 2), ("\n", 3)])
def test_fully_removes_short_repeated_passages_in_any_context(spark, gap, least):
    texts, expected = [], []
    for n_lines, n_before, n_after in product(range(2, 7), range(4), range(4)):
        before = prose(f"before {len(texts)}", 8 * n_before, 8)
        after = prose(f"after {len(texts)}", 8 * n_after, 8)
        passage = prose(n_lines, 26 * n_lines, 26)
        is_retained = n_lines < least or n_before == n_after == 0
        texts.append(
            "\n".join(filter(None, [before, passage, after])).replace("\n", gap)
        )
        remaining_text = (before and before + "\n") + after
        expected.append(
            texts[-1]
            if is_retained
            else remaining_text.replace("\n", gap).removesuffix("\n")
        )
    deduped_df = remove_repeated_chunks(
        documents(spark, enumerate(texts)), min_lines=least
    )
    actual = [
        text for _, text in sorted(collect_rows(deduped_df.select("doc_id", "text")))
    ]
    assert (
        actual
        == expected
        == list(map(left_of, texts, brute_force_repeated_lines(texts, least)))
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = dedup_lines_reference(
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows(sample_dir, "documents")
        ]
    )
    assert any(row[3] for row in expected)
    assert (
        sorted(collect_rows(queries.deduplicated_lines(spark, sample_dir))) == expected
    )


def test_empty_input(spark):
    assert collect_records(remove_repeated_chunks(documents(spark, []))) == []
