"""Test the interpolated n-gram model against a Counter-based reference and on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from amberline.llm import block_counts, queries
from amberline.llm.block_counts import compress_ints, unpack
from amberline.llm.language_model import fit_mixture_weights, score_documents
from tests.building import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_records


def ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


class NgramCounts:
    def __init__(self, texts):
        self.ngrams = Counter(
            ngram for text in texts for token in ngrams(text) for ngram in token
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.ngrams.elements())
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)

    def estimate(self, ngram: tuple) -> tuple[int, float]:
        context_count = self.contexts[ngram[:-1]]
        return (
            context_count if len(ngram) > 1 else min(context_count, 1)
        ).bit_length(), self.ngrams[ngram] / max(context_count, 1)


def generate_chained_texts(count: int) -> list[str]:
    rng, texts = random.Random(3), []
    for _ in range(count):
        words = [rng.randrange(30)]
        for _ in range(rng.randrange(40)):
            words.append(
                words[-1] * 7 % 31
                if rng.random() < 0.6
                else int(rng.paretovariate(0.5))
            )
        texts.append(" ".join(f"{rng.choice('wW')}{word}" for word in words))
    return texts


@pytest.mark.parametrize("fan_out", [block_counts.FAN_OUT, 2])
def test_weights_and_scores_match_reference(spark, monkeypatch, fan_out):
    monkeypatch.setattr(block_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(block_counts, "BLOCK_BYTES", 800)
    monkeypatch.setattr(block_counts, "RANGE_KEYS", 6000)
    rows = [
        *enumerate([*generate_chained_texts(60), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
        (None, "w1 w7"),
        (1, "w2"),
        (1, "w2"),
    ]
    rows.append((500, "w1 w7 new " * 10_000))
    scored = score_documents(documents(spark, rows), col("doc_id") % 5 == 0, folds=1)

    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 5]
    counts = NgramCounts(train_texts)
    leave_one_out_estimates = []
    for i, text in enumerate(train_texts):
        leave_one_out_counts = NgramCounts(train_texts[:i] + train_texts[i + 1 :])
        leave_one_out_estimates += [
            [leave_one_out_counts.estimate(ngram) for ngram in token]
            for token in ngrams(text)
        ]
    lower_order_prob = 1 / (counts.vocabulary + 1)
    for fitted_weights, (buckets, estimates) in zip(
        scored.weights, np.transpose(leave_one_out_estimates, (1, 2, 0))
    ):
        buckets = buckets.astype(int)
        assert fitted_weights == pytest.approx(
            fit_mixture_weights(buckets, estimates / lower_order_prob, buckets > 0),
            abs=0.01,
        )
        lower_order_prob = (
            fitted_weights[buckets] * estimates
            + (1 - fitted_weights[buckets]) * lower_order_prob
        )

    expected, train_tokens = [], counts.contexts[()]
    for doc_id, text in rows:
        score, unigram_counts = 0.0, [counts.ngrams[token[0]] for token in ngrams(text)]
        for token in ngrams(text):
            prob = 1 / (counts.vocabulary + 1)
            for weights, (bucket, estimate) in zip(
                scored.weights, map(counts.estimate, token)
            ):
                prob = weights[bucket] * estimate + (1 - weights[bucket]) * prob
            score += math.log10(prob)
        base_score = sum(
            math.log10((count + 0.1) / (train_tokens + 0.1 * (counts.vocabulary + 1)))
            for count in unigram_counts
        )
        expected.append(
            (
                doc_id,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                train_tokens,
                base_score,
                score,
            )
        )
    actual_df = scored.scores.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    assert_same_rows(collect_rows(actual_df), expected)


def test_expectation_maximisation_finds_maximum_likelihood_weight():
    ratios = np.array([0.0, 0.5, 3.0, 40.0])
    counts = np.array([3000, 2000, 4000, 1000])
    grid = np.linspace(0.001, 0.999, 999)
    mle_weight = grid[
        np.argmax(np.log(np.outer(grid, ratios) + 1 - grid[:, None]) @ counts)
    ]
    weights = fit_mixture_weights(np.full(4, 5), ratios, counts)
    assert weights[0] == 0 and weights[1:] == pytest.approx(mle_weight, abs=0.002)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    held_out = scores[scores.held_out]
    assert held_out.base_score.sum() < held_out.score.sum() < 0


@pytest.mark.parametrize("rows", [[], [(1, "never seen"), (2, None)]])
def test_scores_are_zero_without_training_data(spark, rows):
    scores = collect_records(
        score_documents(documents(spark, rows), lit(True), order=2).scores
    )
    assert [(row["score"], row["base_score"], row["n_known"]) for row in scores] == [
        (0, 0, 0)
    ] * len(rows)


@pytest.mark.parametrize("values", [[], [0], [255, 256, 0], [2**64 - 1, 1]])
def test_compressed_integers_round_trip(values):
    assert unpack(compress_ints(np.array(values, np.uint64)), "<u8").tolist() == values
