"""Gradient-boosted trees for binary classification, with probability calibration.

The trees are oblivious: all nodes at a level share the same split. Each tree reduces to a few
comparisons and a leaf lookup table, so evaluation can be vectorized with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crosstab_metrics.llm.arrays import sigmoid

_MAX_SPLITS = 31
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's per-level split features and thresholds, and leaf values."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on log loss, using histogram-based split finding."""
        bin_edges = [_candidate_splits(column) for column in samples.T]
        binned = [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T)
        ]
        features = np.zeros((trees, depth), int)
        thresholds = np.zeros((trees, depth), samples.dtype)
        leaves = np.zeros((trees, 2**depth))
        margins = np.zeros(len(samples))
        for tree in range(trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_ids = np.zeros(len(samples), int)
            for level in range(depth):
                gains = np.array(
                    [
                        _split_gains(leaf_ids, 2**level, bins, residuals, hessians)
                        for bins in binned
                    ]
                )
                feature, split = np.unravel_index(gains.argmax(), gains.shape)
                features[tree, level], thresholds[tree, level] = (
                    feature,
                    bin_edges[feature][split],
                )
                leaf_ids += (binned[feature] > split) << level
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids, values, 2**depth)
                for values in (residuals, hessians)
            )
            leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + _LEAF_PENALTY)
            )
            margins += leaves[tree][leaf_ids]
        return cls(features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each sample."""
        bits = 1 << np.arange(self.features.shape[1])
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            margins += leaves[(samples[:, features] > thresholds) @ bits]
        return margins


@dataclass(frozen=True)
class Calibration:
    """Platt scaling (1999): a logistic mapping from margins to probabilities."""

    slope: float
    shift: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit on held-out samples. Label smoothing keeps the slope finite."""
        num_pos, num_neg = labels.sum(), (~labels).sum()
        targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
        design = np.stack([margins, np.ones_like(margins)])
        coefficients = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(coefficients @ design)
            hessian = (design * probs * (1 - probs)) @ design.T + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(hessian, design @ (targets - probs))
        return cls(*coefficients.tolist())

    def chances(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.shift)


def threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest decision threshold, starting at 0.5, that achieves ``min_precision``.

    If none does, return infinity so that nothing is selected.
    """
    for threshold in np.arange(50, 100) / 100:
        selected = labels[probs >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _candidate_splits(column: np.ndarray) -> np.ndarray:
    """Return a feature's ascending split thresholds, padded with infinity to a fixed length."""
    values = np.unique(column)
    if len(values) > _MAX_SPLITS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _MAX_SPLITS), method="lower")
        )
    return np.pad(values, (0, _MAX_SPLITS - len(values)), constant_values=np.inf)


def _split_gains(
    leaf_ids: np.ndarray,
    num_leaves: int,
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return the score of each candidate split of one feature, summed over all leaves."""
    num_bins = _MAX_SPLITS + 1
    flat_indices = leaf_ids * num_bins + bins
    residual_sums, hessian_sums = (
        np.bincount(flat_indices, values, num_leaves * num_bins)
        .reshape(num_leaves, num_bins)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    left_scores = residual_sums**2 / (hessian_sums + _LEAF_PENALTY)
    right_scores = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + _LEAF_PENALTY
    )
    return (left_scores + right_scores).sum(axis=0)[:-1]
