"""A small binary decision tree that runs in Python workers without a JVM round trip."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A tree node: either a leaf that predicts `verdict`, or a split on one feature at a threshold."""

    verdict: bool = False
    feature: int | None = None
    threshold: float = 0.0
    at_most: "DecisionTree | None" = None
    above: "DecisionTree | None" = None

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, depth: int, smallest_leaf: int
    ) -> "DecisionTree":
        """Fit a tree by minimizing Gini impurity. Tied splits use the first feature, and tied leaves predict True."""
        leaf = cls(bool(2 * labels.sum() >= len(labels)))
        if depth == 0 or labels.all() or not labels.any():
            return leaf
        impurity, threshold, feature = min(
            (
                (*_find_best_threshold(values, labels, smallest_leaf), index)
                for index, values in enumerate(features.T)
            ),
            key=lambda split: split[0],
        )
        if np.isinf(impurity):
            return leaf
        left_mask = features[:, feature] <= threshold
        left, right = (
            cls.fit(features[mask], labels[mask], depth - 1, smallest_leaf)
            for mask in (left_mask, ~left_mask)
        )
        return (
            left
            if left == right
            else cls(leaf.verdict, feature, threshold, left, right)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the label of each row."""
        predictions = np.full(len(features), self.verdict)
        if self.feature is not None and len(features):
            left_mask = features[:, self.feature] <= self.threshold
            predictions[left_mask], predictions[~left_mask] = self.at_most.predict(
                features[left_mask]
            ), self.above.predict(features[~left_mask])
        return predictions

    def describe(self, feature_names: Sequence[str], indent: str = "") -> str:
        """Format the decision rules as indented text."""
        if self.feature is None:
            return f"{indent}{self.verdict}\n"
        left, right = (
            child.describe(feature_names, indent + "  ")
            for child in (self.at_most, self.above)
        )
        return f"{indent}if {feature_names[self.feature]} <= {self.threshold:.3g}\n{left}{indent}else\n{right}"


def _find_best_threshold(
    values: np.ndarray, labels: np.ndarray, smallest_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values)
    values = values[order]
    cumulative_positives = np.cumsum(labels[order])
    left_counts = np.arange(1, len(values))
    left_positives = cumulative_positives[:-1]
    right_counts = len(values) - left_counts
    right_positives = cumulative_positives[-1] - left_positives
    impurity = left_positives * (1 - left_positives / left_counts) + right_positives * (
        1 - right_positives / right_counts
    )
    impurity[
        (values[1:] == values[:-1])
        | (np.minimum(left_counts, right_counts) < smallest_leaf)
    ] = np.inf
    best_index = impurity.argmin()
    return float(impurity[best_index]), float(
        values[best_index : best_index + 2].mean()
    )
