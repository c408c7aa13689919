"""Gradient-boosted trees for binary classification, with monotonic constraints.

All trees share the same flat node arrays, so traversal is vectorized across both rows and trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NUM_BINS = 64
L2_REGULARIZATION = 1.0
MIN_LEAF_ROWS = 2
MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble that routes a row to ``children[node, 1]`` if its feature exceeds the node's threshold.

    Leaves point to themselves, so every row is at a leaf after ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            is_above = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, is_above.view(np.int8)]
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    num_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit an ensemble with Newton boosting on the logistic loss. With no training rows, it always predicts 0.5.

    ``directions`` sets each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        features, np.asarray(directions), learning_rate, np.full(len(labels), prior)
    )
    roots = []
    for _ in range(num_trees):
        predicted = _sigmoid(builder.margins)
        grad_stats = np.stack(
            (labels - predicted, predicted * (1 - predicted), np.ones(len(labels)))
        )
        roots.append(
            builder.grow(np.arange(len(labels)), grad_stats, depth, -np.inf, np.inf)
        )
    feature, threshold, children, value = map(np.array, zip(*builder.nodes))
    return Forest(feature, threshold, children, value, np.array(roots), depth, prior)


class _TreeBuilder:
    """Grows trees on binned features and keeps the training rows' margins up to date."""

    def __init__(
        self,
        features: np.ndarray,
        directions: np.ndarray,
        learning_rate: float,
        margins: np.ndarray,
    ) -> None:
        self.margins = margins
        self.nodes: list[tuple[int, float, tuple[int, int], float]] = []
        self._directions = directions
        self._learning_rate = learning_rate
        self._features = features
        self._bins = np.stack(
            [
                np.searchsorted(_compute_bin_edges(column), column)
                for column in features.T
            ]
        )

    def grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        """Add a subtree with leaf values bounded by ``low`` and ``high``, and return its root index.

        ``grad_stats`` holds each training row's residual, its Hessian and a constant 1 for counting rows.
        """
        split = self._best_split(rows, grad_stats, low, high) if depth else None
        if split is None:
            value = self._learning_rate * float(
                _compute_leaf_value_and_gain(
                    grad_stats[:, rows].sum(axis=1), low, high
                )[0]
            )
            self.margins[rows] += value
            self.nodes.append((0, np.inf, (len(self.nodes), len(self.nodes)), value))
            return len(self.nodes) - 1

        feature, split_bin, mid = split
        is_left = self._bins[feature, rows] <= split_bin
        values = self._features[rows, feature]
        threshold = (values[is_left].max() + values[~is_left].min()) / 2
        # Enforce a monotonic constraint by bounding the leaf values of both subtrees at the midpoint.
        child_bounds = {
            0: [(low, high)] * 2,
            1: [(low, mid), (mid, high)],
            -1: [(mid, high), (low, mid)],
        }
        branches = zip(
            (rows[is_left], rows[~is_left]), child_bounds[self._directions[feature]]
        )
        left, right = (
            self.grow(child_rows, grad_stats, depth - 1, *bounds)
            for child_rows, bounds in branches
        )
        self.nodes.append((feature, threshold, (left, right), 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, low: float, high: float
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None if none qualifies."""
        bins = self._bins[:, rows]
        histograms = [
            [np.bincount(bin_ids, weights, 2 * NUM_BINS) for bin_ids in bins]
            for weights in grad_stats[:, rows]
        ]
        left = np.cumsum(histograms, axis=2)
        total = left[:, :, -1:]
        right = total - left
        (left_value, left_gain), (right_value, right_gain) = (
            _compute_leaf_value_and_gain(left, low, high),
            _compute_leaf_value_and_gain(right, low, high),
        )
        is_valid = np.minimum(left[2], right[2]) >= MIN_LEAF_ROWS
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gain = np.where(
            is_valid,
            left_gain + right_gain - _compute_leaf_value_and_gain(total, low, high)[1],
            0.0,
        )
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] < MIN_GAIN:
            return None
        return int(best[0]), int(best[1]), (left_value[best] + right_value[best]) / 2


def _compute_leaf_value_and_gain(
    sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within the bounds and the resulting loss reduction."""
    residual = sums[0]
    hessian = sums[1] + L2_REGULARIZATION
    value = np.clip(residual / hessian, low, high)
    return value, value * (residual - hessian * value / 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Combine quantile edges for dense regions with equal-width edges that cover gaps between clusters."""
    if not len(column):
        return column
    steps = np.arange(1, NUM_BINS) / NUM_BINS
    return np.union1d(np.quantile(column, steps), column.min() + np.ptp(column) * steps)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
