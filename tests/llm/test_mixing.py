"""Test source mixing targets, block apportionment and block packing against sequential references."""

import math
from collections import Counter, defaultdict

import pytest

from amberline.llm import queries
from amberline.llm.mixing import weights_by_name, plan_mix, round_robin_weights
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    collect_and_check_passthrough,
    prose,
    collect_records,
    read_sample_rows,
)


def expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped
    return capped


def edge_case_rows() -> list[tuple]:
    sources = ["big"] * 6 + ["Small", "été", None, None]
    rows = [
        (n, f" {prose(n, 5 + n % 37, 8)}\n", "en", sources[n % 10]) for n in range(120)
    ]
    rows.append((120, "tiny", None, "\U0001f600"))
    return [
        *rows,
        rows[0],
        (None, prose(0, 900), None, "big"),
        (1, None, None, "void"),
        (2, "", None, None),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_blocks_are_apportioned_by_sainte_lague_and_fully_packed(spark):
    rows, sizes = edge_case_rows(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    docs = documents(spark, rows)
    mix = plan_mix(
        docs, round_robin_weights([5, 2, 1]), 1.5, 2, block_words=16, shard_blocks=50
    )
    targets = expected_targets(
        sizes,
        {"Small": 5, "big": 2, "void": 1, "été": 5, "\U0001f600": 2, None: 1},
        1.5,
        2,
    )

    block_caps = {
        source: math.ceil(2 * sizes[source] / 16)
        for source in ("Small", "été", None, "\U0001f600")
    }
    assert all(targets[source] == 2 * sizes[source] for source in block_caps)
    target_blocks = block_caps | {"big": targets["big"] / 16}
    allocated_blocks = Counter()
    block_sources = []
    for _ in range(round(sum(target_blocks.values()))):
        eligible = [
            source
            for source in [*sorted(filter(None, target_blocks)), None]
            if allocated_blocks[source] != block_caps.get(source)
        ]
        block_sources.append(
            max(
                eligible,
                key=lambda source: target_blocks[source]
                / (2 * allocated_blocks[source] + 1),
            )
        )
        allocated_blocks[block_sources[-1]] += 1
    allocated_words = {
        source: min(16 * n_blocks, 2 * sizes[source])
        for source, n_blocks in allocated_blocks.items()
    }
    assert allocated_words["\U0001f600"] == 2
    quotas = Counter(
        (block_id // 50, source) for block_id, source in enumerate(block_sources)
    )
    assert_same_rows(
        collect_rows(mix.quotas()), [(*key, blocks) for key, blocks in quotas.items()]
    )

    texts = {row[0]: row[1] for row in rows if row[1]}
    blocks = defaultdict(list)
    use_counts = Counter()
    for segment in sorted(
        collect_and_check_passthrough(mix.texts(docs)),
        key=lambda segment: segment["position"],
    ):
        offsets = range(
            segment["first_word"], segment["first_word"] + segment["n_words"]
        )
        words = texts[segment["doc_id"]].split()
        assert segment["text"].split() == words[offsets.start : offsets.stop]
        assert segment["text"] == texts[segment["doc_id"]] or len(offsets) < len(words)
        assert (segment["source"], segment["position"]) == (
            block_sources[segment["block"]],
            len(blocks[segment["block"]]),
        )
        blocks[segment["block"]] += offsets
        use_counts.update((segment["doc_id"], offset) for offset in offsets)
    partial_block_sizes = {
        block_sources[block_id]: len(block)
        for block_id, block in blocks.items()
        if len(block) != 16
    }
    assert len(blocks) == len(block_sources) and partial_block_sizes == {
        source: n % 16 for source, n in allocated_words.items() if n % 16
    }
    assert max(count for (doc_id, _), count in use_counts.items() if doc_id != 0) == 2
    assert len(use_counts) == sum(len(text.split()) for text in texts.values())

    usage = collect_records(mix.usage())
    sampled_words = Counter()
    for row in usage:
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert len(usage) == len(rows) and +sampled_words == allocated_words


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def sample_segments(docs, seed):
        mix = plan_mix(
            docs, weights_by_name({"big": 3, None: 1}), 0.3, block_words=10, seed=seed
        )
        return sorted(
            collect_rows(
                mix.pieces.select("block", "position", "doc_id", "first_word", "source")
            )
        )

    baseline = sample_segments(documents(spark, edge_case_rows()), 1)
    assert {source for *_, source in baseline} == {"big", None}
    assert (
        sample_segments(documents(spark, reversed(edge_case_rows())).repartition(5), 1)
        == baseline
    )
    assert sample_segments(documents(spark, edge_case_rows()), 2) != baseline


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_from_empty_or_blank_input(spark, rows):
    usage = collect_records(queries.plan_standard_mix(documents(spark, rows)).usage())
    assert [(row["target"], row["taken"]) for row in usage] == [(0, 0)] * len(rows)


def test_query_samples_each_source_within_tolerance_of_target(spark, sample_dir):
    sizes, sampled_words = Counter(), Counter()
    for doc in read_sample_rows(sample_dir, "documents"):
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = expected_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    for row in collect_records(queries.source_mix(spark, sample_dir)):
        assert (
            row["target"] == pytest.approx(targets[row["source"]])
            and row["taken"] <= 2 * row["size"]
        )
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, rel=0.01)
