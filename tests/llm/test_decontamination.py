"""Test benchmark decontamination with hand-written cases and reference SQL. The benchmark items are synthetic."""

import pytest

from amberline.llm import cross_checks, decontamination, queries
from amberline.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    measure_contamination,
)
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_matches_statement,
    documents,
    collect_and_check_passthrough,
    prose,
    collect_records,
    table,
)

QUESTION = [f"q{index}" for index in range(15)]
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, "Öl, and_vinegar?"),
    (9, "Öl and vinegar"),
    (2, "q1 Q2"),
    (None, "orphan"),
]
BENCHMARK_ITEMS += [(3, None), (4, " ?! ")]

CASES = [
    ((1, None), (0, [], [], False)),
    ((2, ""), (0, [], [], False)),
    ((3, "x " + "-".join(QUESTION).upper()), (16, list(range(1, 16)), [2, 10], True)),
    ((4, " ".join(QUESTION[3:])), (12, [], [], False)),
    ((5, "öl and vinegar"), (3, [], [], False)),
    ((6, "x " * 57 + "Öl AND vinegar"), (60, [57, 58, 59], [9], True)),
    ((6, "x " * 58 + "Öl AND vinegar"), (61, [58, 59, 60], [9], False)),
    ((None, "(orphan) kept"), (2, [0], [], True)),
    ((None, "(orphan) kept"), (2, [0], [], True)),
    ((7, prose(0, 60_000) + " q1 q2"), (60_002, [60_000, 60_001], [2], False)),
]


@pytest.fixture
def tables(spark):
    return documents(spark, [row for row, _ in CASES]), table(
        spark, "benchmark", BENCHMARK_ITEMS
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 400])
def test_reports_matched_positions_items_and_contamination_flag(
    tables, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    expected = [
        (doc_id, word_count, len(positions), positions, *rest)
        for (doc_id, _), (word_count, positions, *rest) in CASES
    ]
    assert_same_rows(collect_rows(measure_contamination(*tables)), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_drops_only_contaminated_documents(tables):
    actual = [
        (row["doc_id"], row["text"])
        for row in collect_and_check_passthrough(drop_contaminated(*tables))
    ]
    assert_same_rows(
        actual, [row for row, (*_, contaminated) in CASES if not contaminated]
    )


def test_removes_only_matched_words(tables):
    expected_texts = [
        None,
        "",
        "x ",
        " ".join(QUESTION[3:]),
        "öl and vinegar",
        "x " * 57,
        "x " * 58,
        "(kept",
        "(kept",
    ]
    actual_texts = [
        row["text"]
        for row in collect_and_check_passthrough(remove_benchmark_passages(*tables))
    ]
    assert sorted(actual_texts, key=str) == sorted(
        [*expected_texts, prose(0, 60_000) + " "], key=str
    )


def test_handles_empty_tables(spark, tables):
    docs, benchmark = tables
    assert collect_records(measure_contamination(documents(spark, []), benchmark)) == []
    assert drop_contaminated(docs, table(spark, "benchmark", [])).count() == len(CASES)


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert 0 < overlap_df.filter("contaminated").count() < 100
    assert_matches_statement(overlap_df, cross_checks.BENCHMARK_OVERLAP_SQL, sample_dir)
