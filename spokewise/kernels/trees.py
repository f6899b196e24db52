"""Least-squares gradient boosting (Friedman, 2001) for one bounded batch of rows with a few discrete features."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np

MIN_GAIN = 1e-9


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Training stops early after ``patience`` trees with no drop in validation error."""

    max_trees: int
    max_depth: int
    learning_rate: float
    patience: int
    min_leaf_rows: int = 1


class Tree(NamedTuple):
    """A regression tree as parallel arrays indexed by node. ``left`` is 0 at a leaf; the right child is ``left + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray


def predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    rows = np.arange(len(features))
    node = np.zeros(len(features), dtype=np.int64)
    while (left := tree.left[node]).any():
        goes_right = features[rows, tree.feature[node]] > tree.threshold[node]
        node = np.where(left > 0, left + goes_right, node)
    return tree.value[node]


def fit_boosted_trees(
    features: np.ndarray, target: np.ndarray, is_val: np.ndarray, params: BoostingParams
) -> list[Tree]:
    """Choose the tree count by early stopping on the validation rows, then refit the additive ensemble on all rows.

    If ``is_val`` selects all rows or none, early stopping uses all rows for both training and validation.
    """
    train_mask = is_val if is_val.all() else ~is_val
    val_mask = is_val if is_val.any() else ~is_val
    val_residual = target[val_mask]
    val_features = features[val_mask]
    best_n_trees, best_error = 0, np.inf
    for n_trees, tree in enumerate(
        _grow_trees(features[train_mask], target[train_mask], params), start=1
    ):
        val_residual -= predict_tree(tree, val_features)
        if (error := np.square(val_residual).sum()) < best_error:
            best_n_trees, best_error = n_trees, error
        if n_trees >= min(params.max_trees, best_n_trees + params.patience):
            break
    return list(islice(_grow_trees(features, target, params), best_n_trees))


def _grow_trees(
    features: np.ndarray, target: np.ndarray, params: BoostingParams
) -> Iterator[Tree]:
    """Yield trees indefinitely, each fitted to the current residuals. The first also includes the target mean."""
    grower = _TreeGrower(features, params)
    offset = target.mean()
    residual = target - offset
    while True:
        tree, predictions = grower.grow(residual)
        yield tree._replace(value=tree.value + offset)
        residual, offset = residual - predictions, 0.0


class _TreeGrower:
    """Level-wise tree builder that uses one histogram bin (slot) per distinct feature value."""

    def __init__(self, features: np.ndarray, params: BoostingParams):
        values, codes = zip(
            *(np.unique(column, return_inverse=True) for column in features.T)
        )
        cardinalities = [len(distinct) for distinct in values]
        self.plan = params
        self.slots = np.array(codes) + np.cumsum([0, *cardinalities[:-1]])[:, None]
        self.slot_feature = np.repeat(np.arange(len(cardinalities)), cardinalities)
        self.slot_value = np.concatenate(values)

    def grow(self, residual: np.ndarray) -> tuple[Tree, np.ndarray]:
        """Fit one tree to the residuals and return it with its prediction for each training row."""
        rows = np.arange(len(residual))
        bins = self.slots
        predictions = np.empty(len(residual))
        node = np.zeros(len(rows), dtype=np.int64)
        levels = []
        n_nodes = 0
        while len(rows):
            count = np.bincount(node)
            total = np.bincount(node, residual)
            split_bin = np.zeros(len(count), dtype=np.int64)
            gain = np.zeros(len(count))
            if len(levels) < self.plan.max_depth:
                split_bin, gain = self._best_splits(
                    bins, node, residual, count[:, None], total[:, None]
                )
            should_split = gain > MIN_GAIN
            value = self.plan.learning_rate * total / count
            first_child = 2 * (np.cumsum(should_split) - 1)
            n_nodes += len(count)
            feature = self.slot_feature[split_bin]
            left = (n_nodes + first_child) * should_split
            levels.append(
                (feature, self.slot_value[split_bin], left, value, gain * should_split)
            )
            if not should_split.all():
                predictions[rows] = value[node]
                active_idx = np.flatnonzero(should_split[node])
                rows = rows[active_idx]
                node = node[active_idx]
                residual = residual[active_idx]
                bins = bins.take(active_idx, axis=1)
            node = first_child[node] + (
                bins[feature[node], np.arange(len(rows))] > split_bin[node]
            )
        return Tree(*map(np.concatenate, zip(*levels))), predictions

    def _best_splits(
        self,
        bins: np.ndarray,
        node: np.ndarray,
        residual: np.ndarray,
        count: np.ndarray,
        total: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split bin (the last bin sent left) and the resulting reduction in squared error."""
        n_bins = len(self.slot_value)
        hist_idx = (bins + node * n_bins).ravel()
        hist_size = len(count) * n_bins
        bin_counts = np.bincount(hist_idx, minlength=hist_size).reshape(-1, n_bins)
        bin_totals = np.bincount(
            hist_idx, np.tile(residual, len(bins)), hist_size
        ).reshape(-1, n_bins)
        # Each preceding feature adds the node's full count and total to the cumulative sums, so subtract them.
        left_count = bin_counts.cumsum(axis=1) - self.slot_feature * count
        left_total = bin_totals.cumsum(axis=1) - self.slot_feature * total
        right_count = count - left_count
        gain = (
            (left_total - left_count * (total / count)) ** 2
            * count
            / (left_count * right_count).clip(1)
        )
        gain *= np.minimum(left_count, right_count) >= self.plan.min_leaf_rows
        return gain.argmax(axis=1), gain.max(axis=1)
