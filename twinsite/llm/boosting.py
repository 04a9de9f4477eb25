"""Gradient-boosted trees with isotonic calibration, for a dense feature matrix of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_THRESHOLDS_PER_FEATURE = 31
# Added to each leaf's Hessian sum so that leaves with few samples do not get large values.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array, whose leaf values sum to log odds.

    The children of node ``n`` are ``2n + 1`` and, for a value above the node's threshold, ``2n + 2``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        node_ids = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return self.leaves[tree_ids, node_ids - num_splits].sum(1)


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing map from margins to probabilities: linear between knots and constant outside their range."""

    margins: np.ndarray
    chances: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return (
            np.interp(margins, self.margins, self.chances)
            if len(self.margins)
            else np.zeros(len(margins))
        )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit 0/1 labels by Newton boosting on the logistic loss. Trees are grown level-wise from histograms.

    Each tree uses a random half of the features, so the model does not rely on a single predictive feature.
    """
    rng = np.random.default_rng(0)
    num_features = samples.shape[1]
    num_splits = 2**depth - 1
    bin_edges = np.array([_candidate_thresholds(column) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ],
        axis=1,
    )
    model = BoostedTrees(
        np.zeros((trees, num_splits), np.intp),
        np.zeros((trees, num_splits)),
        np.zeros((trees, num_splits + 1)),
    )
    margins = np.zeros(len(samples))
    sample_ids = np.arange(len(samples))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves, strict=True
    ):
        probs = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_subset = rng.permutation(num_features)[: max(depth, num_features // 2)]
        feature_bins = bins[:, feature_subset] + np.arange(len(feature_subset)) * (
            _THRESHOLDS_PER_FEATURE + 1
        )
        node_ids = np.zeros(len(samples), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            subset_index, split_bin = _find_best_splits(
                feature_bins, node_ids, num_nodes, residuals, hessians
            )
            feature = feature_subset[subset_index]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            features[level], thresholds[level] = feature, bin_edges[feature, split_bin]
            node_ids = 2 * node_ids + (
                bins[sample_ids, feature[node_ids]] > split_bin[node_ids]
            )
        residual_sum, hessian_sum = (
            np.bincount(node_ids, values, len(leaves))
            for values in (residuals, hessians)
        )
        leaves[:] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += leaves[node_ids]
    return model


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> IsotonicCurve:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    Equal margins share a pool, and each pool's minimum and maximum margins become knots.
    """
    unique_margins, inverse_indices = np.unique(margins, return_inverse=True)
    totals = (
        np.bincount(inverse_indices, values) for values in (weights * labels, weights)
    )
    pools: list[tuple[float, float, float, float]] = []
    for max_margin, pos_weight, weight in zip(unique_margins, *totals, strict=True):
        min_margin = max_margin
        while pools and pools[-1][2] * weight >= pos_weight * pools[-1][3]:
            min_margin, _, prev_pos_weight, prev_weight = pools.pop()
            pos_weight = pos_weight + prev_pos_weight
            weight = weight + prev_weight
        pools.append((min_margin, max_margin, pos_weight, weight))
    pool_stats = np.array(pools).reshape(-1, 4)
    return IsotonicCurve(
        pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
    )


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return evenly sampled midpoints between a feature's distinct values, padded with infinity (no split)."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) > _THRESHOLDS_PER_FEATURE:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _THRESHOLDS_PER_FEATURE).astype(np.intp)
        ]
    return np.pad(
        midpoints,
        (0, _THRESHOLDS_PER_FEATURE + 1 - len(midpoints)),
        constant_values=np.inf,
    )


def _find_best_splits(
    feature_bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and split bin with the highest gain for each node in a level."""
    num_features = feature_bins.shape[1]
    bins_per_node = num_features * (_THRESHOLDS_PER_FEATURE + 1)
    flat_bins = (feature_bins + node_ids[:, None] * bins_per_node).ravel()
    left_residual, left_hessian = (
        np.bincount(
            flat_bins, np.repeat(values, num_features), num_nodes * bins_per_node
        )
        .reshape(num_nodes, num_features, -1)
        .cumsum(2)
        for values in (residuals, hessians)
    )
    right_gain = (left_residual[..., -1:] - left_residual) ** 2 / (
        left_hessian[..., -1:] - left_hessian + _L2_PENALTY
    )
    return np.divmod(
        (left_residual**2 / (left_hessian + _L2_PENALTY) + right_gain)
        .reshape(num_nodes, -1)
        .argmax(1),
        _THRESHOLDS_PER_FEATURE + 1,
    )
