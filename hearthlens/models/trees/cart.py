"""Single classification trees, split by Gini impurity and pruned by depth or by cost-complexity.

A tree is grown once per fold, and each hyperparameter candidate is evaluated as a pruning of that tree.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hearthlens.functions.expressions import is_in
from hearthlens.models.dataset import FINAL_FOLD, ROW_COLUMNS, training_mask
from hearthlens.models.trees.bins import BinnedData
from hearthlens.models.trees.growth import Growth, grow_trees
from hearthlens.models.trees.nodes import GrowthRule, Trees
from hearthlens.operators.arrays import (
    Batch,
    packed,
    to_matrix,
    to_vector,
    with_array_column,
)
from hearthlens.workspace import create_small_df

MIN_NODE_ROWS = 20
MIN_LEAF_ROWS = 7


@dataclass(frozen=True)
class ClassificationTrees:
    """One tree per held-out fold. A pruning is represented by a *leaf mask* of the nodes to treat as leaves."""

    data: BinnedData
    folds: Sequence[int]
    trees: Trees

    def _inner_levels(self) -> list[np.ndarray]:
        depths = np.where(self.trees.is_leaf, -1, self.trees.depth)
        return [np.flatnonzero(depths == depth) for depth in range(depths.max() + 1)]

    def cut_at_depth(self, max_depth: int) -> np.ndarray:
        """Return the leaf mask that truncates the trees at ``max_depth``."""
        return self.trees.is_leaf | (self.trees.depth >= max_depth)

    def prune(self, complexity: float) -> np.ndarray:
        """Return the leaf mask of the smallest subtrees that minimise errors + complexity * leaves * root errors."""
        trees, leaf_mask = self.trees, self.trees.is_leaf
        errors = trees.errors
        num_leaves = np.ones(len(leaf_mask))
        leaf_penalty = complexity * errors[trees.tree]
        for nodes in reversed(self._inner_levels()):
            left = trees.left[nodes]
            split_errors = errors[left] + errors[left + 1]
            split_leaves = num_leaves[left] + num_leaves[left + 1]
            leaf_mask[nodes] = errors[nodes] - split_errors <= leaf_penalty[nodes] * (
                split_leaves - 1
            )
            errors[nodes] = np.where(leaf_mask[nodes], errors[nodes], split_errors)
            num_leaves[nodes] = np.where(leaf_mask[nodes], 1, split_leaves)
        return leaf_mask

    def _acting_leaf(self, leaf_mask: np.ndarray) -> np.ndarray:
        """Map each node to its highest ancestor in ``leaf_mask``, or to itself if there is none."""
        leaf_of = np.arange(len(leaf_mask))
        for nodes in self._inner_levels():
            pruned = nodes[leaf_mask[leaf_of[nodes]]]
            leaf_of[self.trees.left[pruned]] = leaf_of[self.trees.left[pruned] + 1] = (
                leaf_of[pruned]
            )
        return leaf_of

    def final_leaves(self, leaf_mask: np.ndarray) -> np.ndarray:
        """Return the leaves, after pruning, of the final tree trained on all labelled rows."""
        is_final_leaf = self.trees.is_leaf & (
            self.trees.tree == self.folds.index(FINAL_FOLD)
        )
        return np.unique(self._acting_leaf(leaf_mask)[is_final_leaf])

    def score(self, masks: Sequence[np.ndarray]) -> DataFrame:
        """Return out-of-fold ``scores``: the positive rate of each row's leaf under every leaf mask."""
        trees, folds = self.trees, list(self.folds)
        rates = (trees.sums.imag / np.maximum(trees.sums.real, 1))[
            np.column_stack(list(map(self._acting_leaf, masks)))
        ]

        def score_batch(batch: Batch) -> np.ndarray:
            roots = (to_vector(batch, "fold")[:, None] == folds).argmax(axis=1)
            return rates[
                trees.leaves(
                    to_matrix(batch, "codes"), np.arange(batch.num_rows), roots
                )
            ]

        return with_array_column(
            self.data.rows.where(is_in("fold", folds)),
            ROW_COLUMNS,
            "scores",
            score_batch,
        )

    def segments(self, leaf_mask: np.ndarray) -> DataFrame:
        """Describe the pruned final tree as readable segments: ``leaf``, ``rule``, ``rows`` and ``positives``."""
        sums = self.trees.sums
        rules = self.trees.rules(
            self.folds.index(FINAL_FOLD), self.data.bins, leaf_mask
        )
        rows = [
            (leaf, rule, int(sums[node].real), int(sums[node].imag))
            for leaf, (node, rule) in enumerate(rules, 1)
        ]
        return create_small_df(
            self.data.rows.sparkSession,
            rows,
            "leaf int, rule string, rows bigint, positives bigint",
        )


def grow_classification_trees(
    data: BinnedData, folds: Sequence[int], max_depth: int, complexity: float = 0.0
) -> ClassificationTrees:
    """Grow one tree per held-out fold, skipping splits that cannot survive pruning at ``complexity`` or higher.

    A split cannot remove more errors than its node has, so each level has fewer than ``1 / complexity`` nodes worth
    splitting. That, or the depth limit, bounds the size of a tree regardless of the row count.
    """

    def iter_fold_values(batch: Batch) -> Iterator[np.ndarray]:
        for held_out in folds:
            yield training_mask(to_vector(batch, "fold"), held_out) * (
                1 + 1j * to_vector(batch, "label")
            )

    rule = GrowthRule(
        max_depth=np.full(len(folds), max_depth),
        min_child_weight=np.full(len(folds), MIN_LEAF_ROWS),
        min_gain=np.zeros(len(folds)),
        min_node_weight=MIN_NODE_ROWS,
        error_share=complexity,
    )
    with packed(data.labelled) as packed_rows:
        growth = Growth(
            packed_rows,
            iter_fold_values,
            data.bins.widths,
            rule,
            data.bins.design.categories,
        )
        return ClassificationTrees(
            data, folds, grow_trees(growth, np.zeros(len(folds), np.uint64))
        )
