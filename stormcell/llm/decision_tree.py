"""A pruned binary decision tree, trained on a small table using Gini impurity and applied to arrays on executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prune a subtree unless it eliminates at least this many training errors per split on average.
ERRORS_PER_SPLIT = 4


@dataclass(frozen=True)
class DecisionTree:
    """A leaf that predicts ``label``, or a split that routes rows with ``feature`` at most ``limit`` to ``low``."""

    label: bool
    feature: int = 0
    limit: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_rows: int
    ) -> DecisionTree:
        majority_label = bool(2 * labels.sum() > len(labels))
        if max_depth == 0 or labels.all() or not labels.any():
            return cls(majority_label)
        splits = [
            (*_find_best_split(column, labels, min_leaf_rows), feature)
            for feature, column in enumerate(rows.T)
        ]
        impurity, threshold, feature = min(splits)
        if impurity == np.inf:
            return cls(majority_label)
        is_low = rows[:, feature] <= threshold
        low, high = (
            cls.fit(rows[mask], labels[mask], max_depth - 1, min_leaf_rows)
            for mask in (is_low, ~is_low)
        )
        subtree = cls(majority_label, feature, threshold, low, high)
        error_reduction = (labels != majority_label).sum() - (
            labels != subtree.predict(rows)
        ).sum()
        return (
            subtree
            if error_reduction >= ERRORS_PER_SPLIT * subtree.n_tests
            else cls(majority_label)
        )

    @property
    def n_tests(self) -> int:
        return 0 if self.low is None else 1 + self.low.n_tests + self.high.n_tests

    def predict(self, rows: np.ndarray) -> np.ndarray:
        labels = np.full(len(rows), self.label)
        if self.low is not None and len(rows):
            is_low = rows[:, self.feature] <= self.limit
            labels[is_low], labels[~is_low] = self.low.predict(
                rows[is_low]
            ), self.high.predict(rows[~is_low])
        return labels


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_rows: int
) -> tuple[float, float]:
    """Return the impurity and threshold of the best split. The impurity is infinite if no split is valid."""
    order = np.argsort(values)
    values, n_low, positives_low = (
        values[order],
        np.arange(1, len(values)),
        np.cumsum(labels[order])[:-1],
    )
    n_high = len(values) - n_low
    positives_high = labels.sum() - positives_low
    impurity = positives_low * (1 - positives_low / n_low) + positives_high * (
        1 - positives_high / n_high
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(n_low, n_high) < min_leaf_rows)
    ] = np.inf
    best_index = impurity.argmin()
    return (
        float(impurity[best_index]),
        float(values[best_index] + values[best_index + 1]) / 2,
    )
