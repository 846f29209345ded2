"""Gradient-boosted trees, trained on a bounded sample and applied to the corpus as a single SQL expression.

Each tree takes a Newton step on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016).
"""

from typing import NamedTuple

import numpy as np

_NUM_TREES = 40
_MAX_DEPTH = 4
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """A tree node that branches to ``low`` if the feature is at most the threshold. Leaves are plain floats."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


class BoostedTrees(NamedTuple):
    """A tree ensemble whose leaf values sum to the predicted log-odds."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Train on a feature matrix with one row per example, and binary (0/1) labels."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(_NUM_TREES):
            predicted = 1 / (1 + np.exp(-margins))
            trees.append(
                _grow_tree(
                    features,
                    labels - predicted,
                    predicted * (1 - predicted),
                    _MAX_DEPTH,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the log-odds from the named feature array."""
        return " + ".join(_tree_to_sql(tree, features_col) for tree in self.trees)


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain, best_split = _MIN_GAIN, None
    for feature, values in enumerate(features.T if depth else ()):
        unique_values, ranks = np.unique(values, return_inverse=True)
        low_residuals, low_hessians = (
            np.cumsum(np.bincount(ranks, stats))[:-1] for stats in (residuals, hessians)
        )
        gains = _leaf_score(low_residuals, low_hessians) + _leaf_score(
            residual_sum - low_residuals, hessian_sum - low_hessians
        )
        if (
            gain := gains.max(initial=0) - _leaf_score(residual_sum, hessian_sum)
        ) > best_gain:
            best_gain = gain
            best_split = (feature, float(unique_values[gains.argmax() :][:2].mean()))
    if best_split is None:
        return float(_LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    branches = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *branches)


def _leaf_score(residual_sum, hessian_sum):
    return residual_sum**2 / (hessian_sum + _L2_PENALTY)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    is_low = f"{features_col}[{tree.feature}] <= {tree.threshold!r}D"
    return f"IF({is_low}, {_tree_to_sql(tree.low, features_col)}, {_tree_to_sql(tree.high, features_col)})"
