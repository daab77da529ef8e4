"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower-order model::

    P[n](w | h) = weight * count(h w) / count(h) + (1 - weight) * P[n-1](w | shorter h)

``P[0]`` is uniform over the vocabulary plus one unknown token. The weight depends on the order and on the bucket
of ``count(h)``, so frequent contexts get more weight than rare ones. Weights are fitted from the lowest order up by
expectation-maximisation (EM). The held-out counts for EM come from leave-one-out estimates on one fold of the
training documents: each document is subtracted from the counts and predicted from the rest.

N-grams are counted over the whole corpus, without pruning, and keyed by 64-bit hashes. The counts stay
distributed: only a few totals and a histogram of bounded size are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log2, pmod, rint, xxhash64

from amberline.llm.block_counts import (
    Block,
    ColumnBatch,
    count_keys,
    count_distinct_keys,
    map_blocks_with_counts,
    compress_ints,
    materialize_blocks,
    unpack,
)
from amberline.llm.documents import document_key, null_to_empty
from amberline.llm.tasks import store

# A context's bucket is the bit length of its count; bucket 0 holds unseen contexts.
_NUM_BUCKETS = 65
# Probability ratios are quantized to this many steps per doubling before fitting the weights.
_RATIO_STEPS = 64
_TOLERANCE = 1e-9

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = b""
_START_HASH = np.uint64(0)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_SCHEMA = """doc_ids array<long>, trains array<boolean>, tunes array<boolean>, lengths array<long>,
    vocabulary binary, tokens binary, n_tokens long, train_tokens long, train_docs long"""
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class _TrainingStats:
    """Token count, document count and vocabulary size of the training set."""

    tokens: int
    docs: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and the per-bucket interpolation weights for each order, starting with unigrams."""

    scores: DataFrame
    weights: list[np.ndarray]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    folds: int = 10,
    base_smoothing: float = 0.1,
) -> ScoredCorpus:
    """Train on the rows where ``held_out`` is false or null, and score all rows.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end-of-text token is appended. One of the
    ``folds`` folds of the training documents is used to tune the weights. The scores have one row per input row:

    - ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    - ``score``, the log10 probability of the text, and ``perplexity``;
    - ``base_score``, the log10 probability under a unigram baseline with additive smoothing of ``base_smoothing``.

    Null or empty text yields only the end token, and long text is not truncated. Every row is counted, including
    duplicates and rows with a null id. If there are no training rows, all scores are 0. Other columns are ignored.
    """
    if order < 1 or folds < 1:
        raise ValueError("order and folds must be at least 1")
    is_train = ~coalesce(held_out, lit(False))
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        null_to_empty().cast("binary").alias("text"),
        is_train.alias("trains"),
        (is_train & (pmod(xxhash64(document_key()), lit(folds)) == 0)).alias("tunes"),
    )
    blocks = materialize_blocks(rows, _tokenize_block, _BLOCK_SCHEMA)
    sums = blocks.groupBy().sum("n_tokens", "train_tokens", "train_docs").first()
    n_tokens, train_tokens, train_docs = (total or 0 for total in sums)
    counts = [
        count_keys(blocks, partial(_count_ngrams, n), n_tokens)
        for n in range(1, order + 1)
    ]
    training = _TrainingStats(train_tokens, train_docs, count_distinct_keys(counts[0]))

    schema = ", ".join(f"bucket_{n} int, estimate_{n} float" for n in range(order))
    estimates = store(
        map_blocks_with_counts(
            blocks, counts, partial(_compute_leave_one_out_estimates, training), schema
        )
    )
    weights = _learn_weights(estimates, order, training)

    scores = store(
        map_blocks_with_counts(
            blocks,
            counts,
            partial(_score_block, training, weights, base_smoothing),
            _SCORES_SCHEMA,
        )
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    extra_cols = {
        "train_tokens": lit(train_tokens).cast("long"),
        "perplexity": perplexity,
    }
    return ScoredCorpus(scores.withColumns(extra_cols), weights)


def fit_mixture_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by EM from a histogram of held-out tokens by bucket and ratio.

    A ratio is this order's estimate divided by the lower-order probability. One pseudocount per component keeps the
    weights strictly between 0 and 1. Weights for empty buckets are interpolated from their neighbours.
    """
    weights = np.full(_NUM_BUCKETS, 0.5)
    token_counts = np.bincount(buckets, counts, _NUM_BUCKETS)
    while True:
        weighted_ratios = weights[buckets] * ratios
        expected = np.bincount(
            buckets,
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _NUM_BUCKETS,
        )
        weights, prev_weights = (expected + 1) / (token_counts + 2), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    nonempty_buckets = np.flatnonzero(token_counts)
    if len(nonempty_buckets):
        weights = np.interp(
            np.arange(_NUM_BUCKETS), nonempty_buckets, weights[nonempty_buckets]
        )
    weights[0] = 0.0
    return weights


def _learn_weights(
    estimates: DataFrame, order: int, training: _TrainingStats
) -> list[np.ndarray]:
    weights = []
    lower_order_prob = lit(1 / (training.vocabulary + 1))
    for n in range(order):
        bucket = col(f"bucket_{n}")
        estimate = col(f"estimate_{n}")
        ratio = F.pow(
            2.0, rint(log2(estimate / lower_order_prob) * _RATIO_STEPS) / _RATIO_STEPS
        )
        histogram = (
            estimates.filter(bucket > 0)
            .groupBy(bucket, coalesce(ratio, lit(0.0)).alias("ratio"))
            .count()
        )
        histogram_table = histogram.toArrow().sort_by(
            [(f"bucket_{n}", "ascending"), ("ratio", "ascending")]
        )
        weights.append(
            fit_mixture_weights(
                *(column.to_numpy() for column in histogram_table.columns)
            )
        )
        weight = lit(weights[-1])[bucket]
        lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return weights


def _tokenize_block(rows: pa.RecordBatch) -> Block:
    tokens, lengths = [], []
    for text in rows["text"].to_pylist():
        words = text.lower().split()
        tokens += words
        tokens.append(_END_TOKEN)
        lengths.append(len(words) + 1)
    encoded = pa.array(tokens, pa.large_binary()).dictionary_encode()
    is_train = rows["trains"].to_pylist()
    return {
        "doc_ids": rows["doc_id"].to_pylist(),
        "trains": is_train,
        "tunes": rows["tunes"].to_pylist(),
        "lengths": lengths,
        "vocabulary": compress_ints(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
            )
        ),
        "tokens": compress_ints(encoded.indices.to_numpy()),
        "n_tokens": len(tokens),
        "train_tokens": int(np.dot(lengths, is_train)),
        "train_docs": sum(is_train),
    }


def _combine_hashes(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    mixed = (context + np.uint64(1)) * _HASH_MULTIPLIER
    return ((mixed ^ (mixed >> 32)) + token) * _HASH_MULTIPLIER


def _lag_values(
    values: np.ndarray, lengths: np.ndarray, fill_value: int | np.uint64
) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at the start of a document."""
    shifted = np.roll(values, 1)
    shifted[np.cumsum(lengths) - lengths] = fill_value
    return shifted


def _hash_ngrams(block: Block, order: int) -> list[np.ndarray]:
    """Return, for each order, the hash of the n-gram ending at each token."""
    ngrams = [unpack(block["vocabulary"], "<u8")[unpack(block["tokens"])]]
    while len(ngrams) < order:
        ngrams.append(
            _combine_hashes(
                _lag_values(ngrams[-1], np.array(block["lengths"]), _START_HASH),
                ngrams[0],
            )
        )
    return ngrams


def _count_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(_hash_ngrams(block, order)[-1], return_inverse=True)
    return keys, np.bincount(
        inverse[np.repeat(block["trains"], block["lengths"])], minlength=len(keys)
    )


def _compute_ml_estimates(
    counts: list[np.ndarray],
    lengths: np.ndarray,
    n_tokens: int | np.ndarray,
    n_docs: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each order, the context bucket and maximum-likelihood estimate of each token.

    Every word has a successor, so a context's count equals that of the (n-1)-gram ending at the previous token.
    """
    yield np.full(len(counts[0]), n_docs > 0, np.int32), counts[0] / np.maximum(
        n_tokens, 1
    )
    for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
        context_counts = _lag_values(lower_order_counts, lengths, n_docs)
        yield np.frexp(context_counts)[1], ngram_counts / np.maximum(context_counts, 1)


def _compute_leave_one_out_estimates(
    training: _TrainingStats, block: Block, totals: list[np.ndarray]
) -> Iterator[ColumnBatch]:
    """Yield estimates for each token in the tuning fold, excluding its own document from the training counts."""
    tuning_mask = np.repeat(block["tunes"], block["lengths"])
    lengths = np.array(block["lengths"])[block["tunes"]]
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    counts = []
    for ngrams, total in zip(_hash_ngrams(block, len(totals)), totals):
        keys = np.sort(ngrams)
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        _, inverse, in_doc_counts = np.unique(
            _combine_hashes(doc_indices, ngrams[tuning_mask]),
            return_inverse=True,
            return_counts=True,
        )
        counts.append(
            total[np.searchsorted(keys, ngrams[tuning_mask])] - in_doc_counts[inverse]
        )
    n_other_tokens = training.tokens - np.repeat(lengths, lengths)
    columns = {}
    for n, (bucket, estimate) in enumerate(
        _compute_ml_estimates(counts, lengths, n_other_tokens, training.docs - 1)
    ):
        columns |= {f"bucket_{n}": bucket, f"estimate_{n}": estimate.astype(np.float32)}
    yield columns


def _score_block(
    training: _TrainingStats,
    weights: list[np.ndarray],
    smoothing: float,
    block: Block,
    totals: list[np.ndarray],
) -> Iterator[ColumnBatch]:
    lengths = np.array(block["lengths"])
    doc_offsets = np.cumsum(lengths) - lengths
    ngrams = _hash_ngrams(block, len(totals))
    counts = [
        total[np.unique(keys, return_inverse=True)[1]]
        for keys, total in zip(ngrams, totals)
    ]
    probability = 1 / (training.vocabulary + 1)
    for bucket_weights, (bucket, estimate) in zip(
        weights, _compute_ml_estimates(counts, lengths, training.tokens, training.docs)
    ):
        weight = bucket_weights[bucket]
        probability = weight * estimate + (1 - weight) * probability
    base_probability = (counts[0] + smoothing) / (
        training.tokens + smoothing * (training.vocabulary + 1)
    )
    yield {
        "doc_id": block["doc_ids"],
        "held_out": np.logical_not(block["trains"]),
        "n_tokens": lengths,
        "n_known": np.add.reduceat(counts[0] > 0, doc_offsets, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(base_probability), doc_offsets),
        "score": np.add.reduceat(np.log10(probability), doc_offsets),
    }
