"""Test that each pipeline stage handles the synthetic documents injected for it and leaves clean ones unchanged."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from amberline.llm.tables import TABLE_SCHEMAS
from amberline.llm.tasks import store
from tests.building import make_arrow_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_and_check_passthrough,
    prose,
    collect_records,
)

QUESTION = prose("question", 40)
FOOTER = prose("footer", 60, 5)


@pytest.fixture
def corpus_dir(tmp_path) -> str:
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["benchmark"], [(1, QUESTION)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["documents"], []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_its_injected_documents(spark, corpus_dir):
    texts = {n: prose(n, 100 + 20 * n, 15) for n in range(40)}
    texts |= {
        40: f"{prose(40, 99, 9)}\n{FOOTER}",
        41: f"{prose(41, 99, 9)}\n{FOOTER}",
        42: prose(42, 3000),
    }
    injected_by_stage = {
        "quality_rules": {
            50: None,
            51: "buy now " * 50,
            52: prose(52, 90).replace(" ", "### "),
        },
        "line_dedup": {53: texts[3]},
        "simhash_near_dedup": {54: texts[42].upper() + " more"},
        "benchmark_decontamination": {55: f"{prose(55, 200)} {QUESTION}"},
        "source_mixing": {},
    }
    input_texts = texts | {
        doc_id: text
        for cases in injected_by_stage.values()
        for doc_id, text in cases.items()
    }
    docs = documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in input_texts.items()]
    )
    assert [name for name, _ in corpus_pipeline.STAGES] == list(injected_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = store(stage(spark, docs, corpus_dir))
        rows = collect_and_check_passthrough(docs)
        assert {
            row["doc_id"] for row in rows
        } == input_texts.keys() - injected_by_stage[name].keys()
        assert docs.columns[: len(input_columns)] == input_columns and (
            docs.columns == input_columns or name == "source_mixing"
        )
        if name == "source_mixing":
            total_words = len(" ".join(input_texts.values()).split())
            assert sum(row["n_words"] for row in rows) == pytest.approx(
                1.5 * total_words, rel=0.01
            )
        else:
            changed_ids = {
                row["doc_id"]
                for row in rows
                if row["text"] != input_texts[row["doc_id"]]
            }
            assert changed_ids == ({41} if name == "line_dedup" else set())
        assert name == "quality_rules" or all(
            row["n_chars"] == len(row["text"]) for row in rows
        )
        input_texts = {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("quality_rules", 2),
        ("line_dedup", 14),
        ("simhash_near_dedup", 5),
        ("benchmark_decontamination", 14),
    ],
)
def test_stage_handles_duplicate_rows_nulls_and_edge_case_texts(
    spark, corpus_dir, name, count
):
    docs = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, prose(1, 30_000, 10)] * 2]
    )
    assert (
        len(
            collect_and_check_passthrough(
                dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
            )
        )
        == count
    )


def test_empty_corpus_produces_empty_mix(spark, corpus_dir):
    assert collect_records(corpus_pipeline.run(spark, corpus_dir)) == []
