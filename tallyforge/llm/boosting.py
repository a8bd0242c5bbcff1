"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete binary trees, one per row; node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold, which is infinite for unsplit
    nodes.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, traversing all trees for all samples level by level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


class BoostingConfig(NamedTuple):
    """Hyperparameters for ensemble size, tree depth, binning and regularization."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    l2: float = 1.0
    min_leaf_rows: int = 5


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest by minimizing logistic loss with one Newton step per tree.

    With no training samples, the model always predicts 0.5.
    """
    n_trees = config.trees if len(samples) else 0
    n_leaves = 1 << config.depth
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((n_trees, n_leaves - 1), np.int64),
        thresholds=np.zeros((n_trees, n_leaves - 1)),
        leaves=np.zeros((n_trees, n_leaves)),
    )
    if not n_trees:
        return forest
    bin_edges = np.array(
        [_compute_bin_edges(column, config.bins) for column in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), forest.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(n_trees):
        predicted = _sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in (1 << level for level in range(config.depth)):
            features, split_bins = _find_best_splits(
                binned, nodes, n_nodes, residuals, hessians, config
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], sample_indices] > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, n_leaves) for values in (residuals, hessians)
        )
        forest.leaves[tree] = (
            config.learning_rate * residual_sums / (hessian_sums + config.l2)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, each midway between a quantile and the next distinct value."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""
    n_bins = config.bins
    bin_indices = binned + nodes * n_bins

    def build_cumulative_histograms(values: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for indices in bin_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_node(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + config.l2)

    left = np.array(
        [build_cumulative_histograms(values) for values in (residuals, hessians, None)]
    )
    parent = left[..., -1:]
    right = parent - left
    is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(
        is_valid, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
