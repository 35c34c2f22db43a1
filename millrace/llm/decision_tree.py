"""A small classification tree (CART, Breiman et al. 1984) that Spark evaluates as an expression."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """An internal node: rows with ``feature <= threshold`` go to ``low``, the rest to ``high``."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


type Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree with greedy entropy splits. Leaves predict the majority label, or True on ties."""
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or (labels == majority).all():
        return majority
    impurity, threshold, name = min(
        (*_find_best_threshold(values, labels, min_leaf), name)
        for name, values in features.items()
    )
    if impurity == np.inf:
        return majority

    def fit_subtree(mask: np.ndarray) -> Tree:
        subset = {feature: values[mask] for feature, values in features.items()}
        return fit_tree(subset, labels[mask], max_depth - 1, min_leaf)

    low = fit_subtree(features[name] <= threshold)
    high = fit_subtree(features[name] > threshold)
    return low if low == high else Split(name, threshold, low, high)


def classify(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as an expression over the feature columns."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, classify(tree.low, features)).otherwise(
        classify(tree.high, features)
    )


def _find_best_threshold(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    values = values[order]
    n_true = np.cumsum(labels[order])
    n_low = np.flatnonzero(np.diff(values)) + 1
    n_low = n_low[(n_low >= min_leaf) & (n_low <= len(values) - min_leaf)]
    if not len(n_low):
        return np.inf, 0.0
    n_true_low = n_true[n_low - 1]
    n_true_high = n_true[-1] - n_true[n_low - 1]
    impurity = _entropy(n_true_low, n_low) + _entropy(n_true_high, len(values) - n_low)
    split_index = n_low[impurity.argmin()]
    return float(impurity.min()), float(
        values[split_index - 1 : split_index + 1].mean()
    )


def _entropy(n_true: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    """Return each group's label entropy, weighted by its row count."""
    return sum(n * np.log(n_rows / np.maximum(n, 1)) for n in (n_true, n_rows - n_true))
