"""Test chat formatting with hand-written cases, round trips and reference SQL. All conversations here are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from amberline.llm import chat_format, cross_checks, queries
from amberline.llm.chat_format import (
    ChatTemplate,
    build_training_examples,
    extract_trained_text,
)
from amberline.llm.tables import read_corpus_table
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    prose,
    collect_records,
    table,
    with_conflicting_columns,
)


def conversations(spark, rows):
    return with_conflicting_columns(table(spark, "conversations", rows))


def test_builds_one_example_per_reply_with_all_prior_turns(spark):
    rows = [
        (1, 3, "assistant", "Two"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "\U0001f600"),
        (1, 2, "user", "?"),
    ]
    first_text = (
        "<|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>\U0001f600<|end|>"
    )
    second_text = (
        first_text + "<|turn|>user<|text|>?<|end|><|turn|>assistant<|text|>Two<|end|>"
    )
    examples = sorted(
        collect_rows(
            build_training_examples(
                conversations(spark, [*rows, (2, 0, "user", "unanswered")])
            )
        )
    )
    assert examples == [
        (1, 2, first_text, 54, 55, False),
        (1, 4, second_text, 115, 118, True),
    ]
    assert [text[start:end] for _, _, text, start, end, _ in examples] == [
        "\U0001f600",
        "Two",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("$(", "$)", "^.*", ())]
)
def test_text_round_trips_without_injecting_control_tokens(spark, template):
    rng = random.Random(2)
    fragments = [
        *(part for c in template.controls for part in (c, c[0], c[1:])),
        "\\",
        "\\\\",
        "\n",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS[1:], prose(0, 100_000), "<" + "\\" * 50_000 + "s>"]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate((text, "assistant"))
    ]
    examples = build_training_examples(conversations(spark, rows), template)
    parsed_df = examples.select(
        "conv_id",
        "text",
        template.read_turns(col("text")),
        extract_trained_text(template),
    )
    actual = sorted(collect_rows(parsed_df))
    assert len(actual) == len(texts)
    for text, (_, formatted, turns, trained_text) in zip(texts, actual):
        assert (turns, trained_text) == (
            [{"role": text, "text": text}, {"role": "assistant", "text": text}],
            text,
        )
        assert [formatted.count(control) for control in template.controls] == [
            2,
            2,
            2,
        ] + [0] * len(template.reserved)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, None, None),
    ]
    rows += [(None, 1, "assistant", "ok")] * 2 + [(5, 0, "system", "only")]
    audit_df = queries.audit_chat_examples(conversations(spark, rows)).drop(
        "formatted_chars"
    )

    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = "\n\nuser\na\nuser\nb\nassistant\nok\nassistant\nok\nuser\nlast\n"
    expected = [
        (None, 6, sha256_hex(transcript), 4, sha256_hex("okok"), 3),
        (5, 1, sha256_hex("system\nonly\n"), 0, sha256_hex(""), 1),
    ]
    assert_same_rows(collect_rows(audit_df), expected)


def test_splitting_long_conversation_across_partitions_preserves_examples(
    spark, monkeypatch
):
    rows = [
        (size, turn, ("user", "assistant")[turn % 2], f"t{turn}")
        for size in (6, 8, 41)
        for turn in range(size)
    ]
    expected = collect_rows(build_training_examples(conversations(spark, rows)))
    monkeypatch.setattr(chat_format, "EXAMPLES_PER_TASK", 3)
    repartitioned_df = build_training_examples(conversations(spark, rows))
    assert len(expected) == 27
    assert_same_rows(collect_rows(repartitioned_df), expected)
    assert (
        repartitioned_df.filter("conv_id = 41")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("reserved", ["<", "<|end", "<a<", "[\\x]"])
def test_rejects_ambiguous_template(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))


def test_empty_input_returns_no_examples(spark):
    assert collect_records(build_training_examples(conversations(spark, []))) == []


def test_audit_matches_reference_sql(spark, sample_dir):
    turns = read_corpus_table(spark, sample_dir, "conversations")
    assert_matches_statement(
        queries.audit_chat_examples(turns),
        cross_checks.CONVERSATION_DIGESTS_SQL,
        sample_dir,
    )
    assert (
        queries.chat_examples(spark, sample_dir).count()
        == turns.filter("role = 'assistant'").count()
    )
