"""A binary decision tree, fitted to a small table and applied by Spark as one CASE expression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node that routes rows with ``feature`` <= ``threshold`` to ``low`` and the rest to ``high``."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    values: np.ndarray,
    labels: np.ndarray,
    features: Sequence[str],
    max_depth: int,
    leaf_cost: int,
) -> Tree:
    """Fit a tree greedily by Gini impurity, keeping only splits that save over ``leaf_cost`` errors per added leaf.

    Ties between splits go to the first feature, and a tied or empty leaf predicts True.
    """

    def build_subtree(rows: np.ndarray, depth: int) -> tuple[Tree, int]:
        positives = int(labels[rows].sum())
        leaf = 2 * positives >= len(rows)
        errors = min(positives, len(rows) - positives)
        if (
            depth < max_depth
            and errors > leaf_cost
            and (best_split := _find_best_split(values[rows], labels[rows]))
        ):
            column, threshold = best_split
            is_low = values[rows, column] <= threshold
            (low, low_cost), (high, high_cost) = build_subtree(
                rows[is_low], depth + 1
            ), build_subtree(rows[~is_low], depth + 1)
            if low_cost + high_cost < errors + leaf_cost:
                return (
                    Split(features[column], threshold, low, high),
                    low_cost + high_cost,
                )
        return leaf, errors + leaf_cost

    return build_subtree(np.arange(len(labels)), 0)[0]


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[int, float] | None:
    """Return the column and threshold that minimise Gini impurity, or None if all rows have identical features."""
    order = np.argsort(values, axis=0).T
    sorted_values = np.take_along_axis(values.T, order, axis=1)
    low_positives = np.cumsum(labels[order], axis=1)[:, :-1]
    low_count = np.arange(1, len(labels))
    high_positives = labels.sum() - low_positives
    high_count = len(labels) - low_count
    impurity = (
        low_positives * (low_count - low_positives) / low_count
        + high_positives * (high_count - high_positives) / high_count
    )
    is_valid_split = sorted_values[:, :-1] < sorted_values[:, 1:]
    if not is_valid_split.any():
        return None
    column, split_index = np.unravel_index(
        np.where(is_valid_split, impurity, np.inf).argmin(), impurity.shape
    )
    return column, float(sorted_values[column, split_index : split_index + 2].mean())


def decision_sql(tree: Tree, struct_name: str) -> str:
    """Compile the tree to a Spark SQL boolean expression over the fields of ``struct_name``."""
    if isinstance(tree, bool):
        return str(tree)
    low_sql = decision_sql(tree.low, struct_name)
    high_sql = decision_sql(tree.high, struct_name)
    return f"CASE WHEN {struct_name}.{tree.feature} <= {tree.threshold!r}D THEN {low_sql} ELSE {high_sql} END"
