"""Lightweight gradient-boosted trees and Platt scaling, for training on a bounded sample and scoring inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Features are non-negative integers below this limit, so each value has its own histogram bin.
FEATURE_VALUES = 64

_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """A complete binary tree stored by level. Samples go right when their feature exceeds the node's threshold."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_trees(
    X: np.ndarray,
    y: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit boosted trees that minimize logistic loss using Newton steps (Friedman, 2001; Chen and Guestrin, 2016)."""
    ensemble, margins = [], np.zeros(len(X))
    for _ in range(trees):
        probs = sigmoid(margins)
        neg_grad, hess = y - probs, probs * (1 - probs)
        levels, nodes = [], np.zeros(len(X), np.int64)
        for level in range(depth):
            levels.append(_find_best_splits(X, nodes, 2**level, neg_grad, hess))
            nodes = _route_to_children(X, nodes, *levels[-1])
        leaves = (
            learning_rate
            * np.bincount(nodes, neg_grad, 2**depth)
            / (np.bincount(nodes, hess, 2**depth) + _L2_PENALTY)
        )
        ensemble.append(Tree(levels, leaves))
        margins += leaves[nodes]
    return ensemble


def predict_margins(ensemble: list[Tree], X: np.ndarray) -> np.ndarray:
    """Return the uncalibrated log odds for each sample."""
    margins = np.zeros(len(X))
    for tree in ensemble:
        nodes = np.zeros(len(X), np.int64)
        for level in tree.levels:
            nodes = _route_to_children(X, nodes, *level)
        margins += tree.leaves[nodes]
    return margins


def fit_calibration(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    n_positives = y.sum()
    targets = np.where(
        y, (n_positives + 1) / (n_positives + 2), 1 / (len(y) - n_positives + 2)
    )
    X = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(X @ coefficients)
        hess = (X.T * probs * (1 - probs)) @ X + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hess, X.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _route_to_children(
    X: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (X[np.arange(len(X)), features[nodes]] > thresholds[nodes])


def _find_best_splits(
    X: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    neg_grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    shape = (n_nodes, X.shape[1], FEATURE_VALUES)
    bins = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * FEATURE_VALUES + X
    ).ravel()

    def sum_by_child(values: np.ndarray) -> np.ndarray:
        left = (
            np.bincount(bins, np.repeat(values, shape[1]), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
        )
        return np.array([left, left[:, :, -1:] - left])

    gains = (sum_by_child(neg_grad) ** 2 / (sum_by_child(hess) + _L2_PENALTY)).sum(
        axis=0
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), FEATURE_VALUES)
