"""Gradient-boosted oblivious trees with logistic loss.

All nodes at one level of an oblivious tree share the same split, so a tree can be evaluated on a whole batch with a
few vectorized comparisons. This lets pages be parsed, scored and decoded in one task, without shuffling their nodes.
"""

from typing import NamedTuple

import numpy as np

_MAX_BINS = 32
_L2_PENALTY = 3.0
# Fraction of features sampled per level, and of rows sampled to choose each tree's splits.
_FEATURE_SAMPLE_RATE = 0.5
_ROW_SAMPLE_RATE = 0.1


class BoostedTrees(NamedTuple):
    """A tree ensemble, storing each tree's split feature and threshold per level, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of each sample in a matrix of shape ``(n_features, n_samples)``."""
        scores = np.zeros(matrix.shape[1])
        for features, thresholds, leaf_values in zip(*self):
            scores += leaf_values.take(
                _compute_leaf_indices(matrix, features, thresholds)
            )
        return scores


def fit_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 200,
    depth: int = 6,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting. Splits are chosen on a sample weighted towards rows with large gradients."""
    rng = np.random.default_rng(seed)
    bin_edges = [_compute_bin_thresholds(values) for values in matrix]
    bins = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, matrix)],
        np.uint8,
    )
    scores, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-scores))
        gradients, hessians = labels - probs, probs * (1 - probs)
        sample_probs = np.minimum(
            1, _ROW_SAMPLE_RATE * np.abs(gradients) / np.abs(gradients).mean()
        )
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        splits = _find_best_splits(
            bins[:, rows],
            gradients[rows] / sample_probs[rows],
            hessians[rows] / sample_probs[rows],
            depth,
            rng,
        )
        features = [feature for feature, _ in splits]
        thresholds = [
            bin_edges[feature][min(split_bin, len(bin_edges[feature]) - 1)]
            for feature, split_bin in splits
        ]
        leaf_indices = _compute_leaf_indices(matrix, features, thresholds)
        grad_sum, hess_sum = (
            np.bincount(leaf_indices, weights, 1 << depth)
            for weights in (gradients, hessians)
        )
        leaf_values = learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        scores += leaf_values[leaf_indices]
        trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return ascending bin thresholds: the distinct values for a low-cardinality feature, otherwise quantiles."""
    distinct = np.unique(values)
    if len(distinct) < _MAX_BINS:
        return distinct
    return np.unique(
        np.quantile(values, np.arange(1, _MAX_BINS) / _MAX_BINS, method="lower")
    )


def _find_best_splits(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> list[tuple[int, int]]:
    """Return, for each level, the feature and the bin to split after that give the highest gain across all leaves."""
    leaf_indices = np.zeros(bins.shape[1], np.int64)
    splits = []
    for level in range(depth):
        candidates = rng.permutation(len(bins))[
            : max(1, int(_FEATURE_SAMPLE_RATE * len(bins)))
        ]
        histograms = np.empty((2, len(candidates), _MAX_BINS << level))
        for candidate_idx, feature in enumerate(candidates):
            histogram_indices = leaf_indices * _MAX_BINS + bins[feature]
            histograms[:, candidate_idx] = [
                np.bincount(histogram_indices, weights, _MAX_BINS << level)
                for weights in (gradients, hessians)
            ]
        left_sums = histograms.reshape(2, len(candidates), -1, _MAX_BINS).cumsum(axis=3)
        gains = sum(
            grad_sum**2 / (hess_sum + _L2_PENALTY)
            for grad_sum, hess_sum in (left_sums, left_sums[..., -1:] - left_sums)
        ).sum(axis=1)
        candidate_idx, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        splits.append((candidates[candidate_idx], split_bin))
        leaf_indices = 2 * leaf_indices + (bins[candidates[candidate_idx]] > split_bin)
    return splits


def _compute_leaf_indices(
    matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(matrix.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_indices += leaf_indices + (matrix[feature] > threshold)
    return leaf_indices
