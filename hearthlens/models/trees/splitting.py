"""Histogram-based split finding for several boosted trees at once, on a bounded sample of rows.

Each splittable node has one histogram over the bins of all candidate predictors. Only the lower-weight child's
histogram is built from rows; its sibling's is derived by subtraction from the parent. The sums are exact, so the
subtraction loses no precision.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from hearthlens.models.trees.nodes import GrowthRule, Splits, Trees
from hearthlens.operators.arrays import gather

# Approximate upper bound on the histogram bins processed at once. Wider levels are recursively halved.
BINS_AT_ONCE = 2**18


class Draws(NamedTuple):
    """Sampled (tree, row) pairs, each with its current node, its index in the sample, and its weight + target * i."""

    node: np.ndarray
    row: np.ndarray
    value: np.ndarray

    def where(self, mask: np.ndarray) -> "Draws":
        """Filter the draws by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Draws(*(gather(column, indices) for column in self))


@dataclass(frozen=True)
class SplitSearch:
    """Split finder over row-major (``codes``) and column-major (``columns``) bins, for the predictors in ``tried``."""

    codes: np.ndarray
    columns: np.ndarray
    widths: np.ndarray
    tried: np.ndarray
    rule: GrowthRule

    @cached_property
    def _starts(self) -> np.ndarray:
        """The histogram offset of each candidate predictor's bins, followed by the total bin count."""
        return np.append(0, np.cumsum(self.widths[self.tried]))

    def _histograms(self, draws: Draws, num_nodes: int) -> np.ndarray:
        """Build one histogram per node. The nodes in ``draws`` must be numbered from 0."""
        sums = np.zeros(num_nodes * self._starts[-1], complex)
        node_offsets = draws.node * self._starts[-1]
        for predictor, start in zip(self.tried.tolist(), self._starts.tolist()):
            np.add.at(
                sums[start:],
                node_offsets + gather(self.columns[predictor], draws.row),
                draws.value,
            )
        return sums.reshape(num_nodes, -1)

    def _best_splits(
        self, trees: Trees, nodes: np.ndarray, histograms: np.ndarray
    ) -> Splits:
        """Find each node's best valid split, if it has one. Ties go to the first predictor and lowest bin."""
        rule, totals = self.rule, trees.sums[nodes, None]
        left = histograms.copy()
        left[:, self._starts[1:-1]] -= totals
        right = totals - np.cumsum(left, axis=1, out=left)
        min_weight = np.maximum(rule.min_child_weight[trees.tree[nodes], None], 1e-300)
        with np.errstate(invalid="ignore"):
            scores = np.where(
                np.minimum(left.real, right.real) >= min_weight,
                rule.score(left) + rule.score(right),
                -1,
            )
        best_bin = scores.argmax(axis=1)
        valid = np.flatnonzero(scores[np.arange(len(nodes)), best_bin] >= 0)
        # Place the threshold halfway to the next non-empty bin.
        next_bin = (
            (histograms.real > 0) & (np.arange(histograms.shape[1]) > best_bin[:, None])
        ).argmax(axis=1)
        best_bin, candidate_idx = (
            best_bin[valid],
            np.searchsorted(self._starts, best_bin[valid], side="right") - 1,
        )
        thresholds = (best_bin + next_bin[valid] - 1) // 2 - self._starts[candidate_idx]
        return Splits(
            nodes[valid], self.tried[candidate_idx], thresholds, left[valid, best_bin]
        )

    def _grow_below(
        self, trees: Trees, nodes: np.ndarray, histograms: np.ndarray, draws: Draws
    ) -> None:
        while nodes.size:
            if histograms.size > BINS_AT_ONCE and len(nodes) > 1:
                for chunk, chunk_hists in zip(
                    np.array_split(nodes, 2), np.array_split(histograms, 2)
                ):
                    self._grow_below(
                        trees,
                        chunk,
                        chunk_hists,
                        draws.where(np.isin(draws.node, chunk, kind="table")),
                    )
                return
            children = trees.split(
                self._best_splits(trees, nodes, histograms), self.rule
            )
            can_grow = trees.may_split(children, self.rule).reshape(-1, 2).any(axis=1)
            if not can_grow.any():
                return
            parents = np.flatnonzero(trees.left[nodes] != nodes)[can_grow]
            left = children[::2][can_grow]
            left_is_larger = trees.sums.real[left] > trees.sums.real[left + 1]
            smaller, larger = left + left_is_larger, left + ~left_is_larger

            draws = draws._replace(
                node=trees.step(self.codes, draws.row * len(self.widths), draws.node)
            )
            node_to_hist = np.full(len(trees.left), -1)
            node_to_hist[smaller] = np.arange(len(smaller))
            hist_idx = gather(node_to_hist, draws.node)
            small_hists = self._histograms(
                draws._replace(node=hist_idx).where(hist_idx >= 0), len(smaller)
            )
            keep_small, keep_large = (
                trees.may_split(side, self.rule) for side in (smaller, larger)
            )
            nodes = np.concatenate([smaller[keep_small], larger[keep_large]])
            histograms = np.concatenate(
                [
                    small_hists[keep_small],
                    histograms[parents[keep_large]] - small_hists[keep_large],
                ]
            )

    def grow(self, draws: Draws) -> Trees:
        """Grow one tree per entry of the growth rule. Each draw's initial node is its tree index."""
        histograms = self._histograms(draws, num_trees := len(self.rule.max_depth))
        trees = Trees.of_roots(
            np.zeros(num_trees, np.uint64), histograms[:, : self._starts[1]].sum(axis=1)
        )
        roots = np.flatnonzero(trees.may_split(np.arange(num_trees), self.rule))
        self._grow_below(trees, roots, histograms[roots], draws)
        return trees
