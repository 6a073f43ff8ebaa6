"""Gradient-boosted trees that are fitted on a bounded sample and evaluated as a native column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_LEAF_PENALTY = 1.0
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class Split:
    """A decision node that routes to ``low`` if the feature value is at most ``limit``, otherwise to ``high``."""

    feature: int
    limit: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    def score_leaf(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + _LEAF_PENALTY)

    gradient_sum = gradients.sum()
    hessian_sum = hessians.sum()
    best_score = score_leaf(gradient_sum, hessian_sum) + _MIN_GAIN
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        left_sums = [
            np.cumsum(np.bincount(bins, weights))[:-1]
            for weights in (gradients, hessians)
        ]
        scores = score_leaf(*left_sums) + score_leaf(
            gradient_sum - left_sums[0], hessian_sum - left_sums[1]
        )
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            best_split = (feature, float(values[scores.argmax() :][:2].mean()))
    if best_split is None:
        return float(-rate * gradient_sum / (hessian_sum + _LEAF_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], gradients[mask], hessians[mask], depth - 1, rate)
            for mask in (is_left, ~is_left)
        )
    )


def fit_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int, rate: float
) -> list[Tree]:
    """Fit ``count`` trees whose outputs sum to log odds. Each takes a Newton step on the ensemble's logistic loss."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probabilities = sigmoid(margins)
        trees.append(
            _grow_tree(
                features,
                probabilities - labels,
                probabilities * (1 - probabilities),
                depth,
                rate,
            )
        )
        margins += predict_margins(trees[-1:], features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the margin (sum of tree outputs) for each row of features."""

    def evaluate_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.limit,
            evaluate_tree(tree.low),
            evaluate_tree(tree.high),
        )

    return sum(map(evaluate_tree, trees), np.zeros(len(features)))


def margin_column(trees: Sequence[Tree], features: Column) -> Column:
    """Build an expression for the margin (sum of tree outputs) from an array column of features."""

    def build_expr(tree: Tree) -> Column:
        if not isinstance(tree, Split):
            return lit(tree)
        return when(
            features[tree.feature] <= tree.limit, build_expr(tree.low)
        ).otherwise(build_expr(tree.high))

    return sum(map(build_expr, trees), lit(0.0))


def fit_calibration(
    holdout_margins: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling, returning the slope and intercept that map holdout margins to calibrated log odds."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([holdout_margins, np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - targets)
        )
    return float(coefficients[0]), float(coefficients[1])


def select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, fn_cost: float
) -> float:
    """Select the lowest-cost threshold, where a false positive costs 1 and a false negative costs ``fn_cost``.

    Ties are broken by distance to the optimal threshold for perfectly calibrated probabilities.
    """
    bayes_threshold = 1 / (1 + fn_cost)

    def compute_cost(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        return (predictions & ~labels).sum() + fn_cost * (
            labels & ~predictions
        ).sum(), abs(threshold - bayes_threshold)

    return min(
        [bayes_threshold, *(step / 20 for step in range(1, 20))], key=compute_cost
    )
