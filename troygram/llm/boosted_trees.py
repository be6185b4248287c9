"""Gradient-boosted decision trees with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row. Node ``i`` has the children ``2i + 1``, ``2i + 2``.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return logistic(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Histogram-based gradient boosting trainer using Newton steps on the logistic loss."""

    n_trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 2
    ridge: float = 1.0

    def fit(
        self, samples: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> TreeEnsemble:
        """Fit an ensemble with per-feature constraints: 1 is non-decreasing, -1 non-increasing."""
        ensemble = TreeEnsemble(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            np.zeros((self.n_trees, 2**self.depth - 1), np.int64),
            np.full((self.n_trees, 2**self.depth - 1), np.inf),
            np.zeros((self.n_trees, 2**self.depth)),
        )
        if not len(samples):
            return ensemble
        quantiles = np.linspace(0, 1, _NUM_BINS + 1)[1:-1]
        bins = np.column_stack([_bin_values(column, quantiles) for column in samples.T])
        margins = np.full(len(samples), ensemble.bias)
        for features, thresholds, leaves in zip(
            ensemble.features, ensemble.thresholds, ensemble.leaves
        ):
            probs = logistic(margins)
            stats = np.stack(
                [labels - probs, probs * (1 - probs), np.ones(len(samples))]
            )
            # Each node holds its sample indices and the value bounds that enforce monotonicity.
            nodes = [(np.arange(len(samples)), -np.inf, np.inf)]
            for node in range(len(features)):
                indices, low, high = nodes[node]
                split = self._best_split(
                    bins[indices], stats[:, indices], constraints, low, high
                )
                if split is None:
                    nodes += [nodes[node], (indices[:0], low, high)]
                    continue
                feature, right_mask, midpoint = split
                left = indices[~right_mask]
                right = indices[right_mask]
                features[node] = feature
                thresholds[node] = (
                    samples[left, feature].max() + samples[right, feature].min()
                ) / 2
                bounds = [(low, high)] * 2
                if constraints[feature]:
                    bounds = [(low, midpoint), (midpoint, high)][
                        :: constraints[feature]
                    ]
                nodes += [(left, *bounds[0]), (right, *bounds[1])]
            for leaf, (indices, low, high) in enumerate(nodes[len(features) :]):
                step, _ = self._newton_step(stats[:, indices].sum(axis=1), low, high)
                leaves[leaf] = self.learning_rate * step
                margins[indices] += leaves[leaf]
        return ensemble

    def _best_split(
        self,
        bins: np.ndarray,
        stats: np.ndarray,
        constraints: Sequence[int],
        low: float,
        high: float,
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best split, or None if no valid split reduces the loss.

        A split is the feature index, the right-child mask and the midpoint of the child values.
        """
        n_features = len(constraints)
        flat_bins = (bins + np.arange(n_features) * 2 * _NUM_BINS).ravel()
        histograms = [
            np.bincount(
                flat_bins, np.repeat(values, n_features), n_features * 2 * _NUM_BINS
            )
            for values in stats
        ]
        left = np.reshape(histograms, (len(stats), n_features, -1)).cumsum(axis=2)
        total = left[:, :, -1:]
        left_step, left_gain = self._newton_step(left, low, high)
        right_step, right_gain = self._newton_step(total - left, low, high)
        gain = left_gain + right_gain - self._newton_step(total, low, high)[1]
        gain[np.minimum(left[2], total[2] - left[2]) < self.min_leaf_rows] = 0
        gain[np.asarray(constraints)[:, None] * (right_step - left_step) < 0] = 0
        best = feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] <= 1e-9:
            return None
        return (
            feature,
            bins[:, feature] > split_bin,
            (left_step[best] + right_step[best]) / 2,
        )

    def _newton_step(
        self, stats: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, ...]:
        """Return the Newton step clipped to the bounds, and the resulting loss reduction."""
        residual = stats[0]
        hessian = stats[1] + self.ridge
        step = np.clip(residual / hessian, low, high)
        return step, step * (residual - hessian * step / 2)


def _bin_values(values: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Bin values using quantile edges for dense regions and equal-width edges for sparse ones."""
    edges = np.union1d(
        np.quantile(values, quantiles), values.min() + quantiles * np.ptp(values)
    )
    return np.searchsorted(edges, values)


def logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
