"""Gradient-boosted decision trees for binary classification, with monotonic constraints."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

N_BINS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `damping` is the L2 term added to a leaf's Hessian sum, which shrinks small leaves towards zero."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    damping: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0


class Forest(NamedTuple):
    """A tree ensemble stored as flat node arrays. A row goes `right` if its `feature` is above `threshold`.

    Leaves point to themselves, so all rows can traverse all trees at once in a fixed number of steps.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = np.where(goes_right, self.right[nodes], self.left[nodes])
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit the ensemble by minimising logistic loss. With no training rows, every prediction is 0.5.

    `constraints` holds each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, labels, constraints, prior, settings)
    roots = [builder.add_tree() for _ in range(settings.n_trees)]
    return Forest(
        prior, settings.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate split thresholds between adjacent distinct values: half at quantiles, half in the widest gaps."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    split_idx = np.arange(len(gaps))
    if len(gaps) >= N_BINS:
        quantile_idx = np.linspace(0, len(gaps) - 1, N_BINS // 2).astype(int)
        split_idx = np.union1d(
            quantile_idx, np.argsort(-gaps, kind="stable")[: N_BINS // 2 - 1]
        )
    return distinct[split_idx] + gaps[split_idx] / 2


class _TreeBuilder:
    """Builds trees and appends them to `nodes` as (feature, threshold, left, right, value) tuples."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        prior: float,
        settings: BoostingParams,
    ):
        self.nodes: list[tuple] = []
        self._labels = labels
        self._trends = constraints
        self._settings = settings
        self._thresholds = [_thresholds(values) for values in features.T]
        self._bins = np.column_stack(
            list(map(np.searchsorted, self._thresholds, features.T))
        )
        self._margin = np.full(len(labels), prior)

    def add_tree(self) -> int:
        probability = _sigmoid(self._margin)
        row_stats = np.stack(
            [
                self._labels - probability,
                probability * (1 - probability),
                np.ones(len(probability)),
            ]
        )
        return self._grow(
            np.arange(len(probability)),
            row_stats,
            self._settings.depth,
            (-np.inf, np.inf),
        )

    def _grow(
        self,
        rows: np.ndarray,
        row_stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> int:
        """Grow a subtree from each row's residual, Hessian and count, keeping leaf values within `bounds`."""
        split = self._best_split(rows, row_stats, bounds) if depth else None
        if split is None:
            leaf_value = (
                self._settings.learning_rate
                * self._leaf(row_stats.sum(axis=1), bounds)[0]
            )
            self._margin[rows] += leaf_value
            self.nodes.append((0, np.inf, len(self.nodes), len(self.nodes), leaf_value))
        else:
            feature, split_bin, midpoint = split
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                self._trends[feature]
            ]
            goes_right = self._bins[rows, feature] > split_bin
            left = self._grow(
                rows[~goes_right], row_stats[:, ~goes_right], depth - 1, child_bounds[0]
            )
            right = self._grow(
                rows[goes_right], row_stats[:, goes_right], depth - 1, child_bounds[1]
            )
            self.nodes.append(
                (feature, self._thresholds[feature][split_bin], left, right, 0.0)
            )
        return len(self.nodes) - 1

    def _leaf(
        self, stat_sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value for the summed row statistics, and the resulting loss reduction."""
        residual = stat_sums[0]
        hessian = stat_sums[1] + self._settings.damping
        value = np.clip(residual / hessian, *bounds)
        return value, residual * value - hessian * value**2 / 2

    def _best_split(
        self, rows: np.ndarray, row_stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None if no gain exceeds `min_gain`."""
        n_features = len(self._trends)
        flat_bins = (self._bins[rows] + np.arange(n_features) * N_BINS).ravel()
        histograms = [
            np.bincount(flat_bins, np.repeat(stat, n_features), n_features * N_BINS)
            for stat in row_stats
        ]
        left = np.reshape(histograms, (3, n_features, N_BINS)).cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = self._leaf(
            left, bounds
        ), self._leaf(right, bounds)
        is_valid = np.minimum(left[2], right[2]) >= max(self._settings.min_leaf_rows, 1)
        is_valid &= self._trends[:, None] * (right_value - left_value) >= 0
        gain = np.where(
            is_valid,
            left_gain + right_gain - self._leaf(row_stats.sum(axis=1), bounds)[1],
            -np.inf,
        )
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > self._settings.min_gain
            else None
        )
