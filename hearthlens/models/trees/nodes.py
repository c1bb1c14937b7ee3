"""Flat array representation of trees, and the constraints on their growth.

All tree models here share one split criterion. Each row has a *weight* and a *target*, and a split's gain is the
increase in ``target^2 / (weight + l2)``, summed over the nodes. With row counts and labels that is half the decrease
in Gini impurity; with Hessians and gradients it is the gain of Newton boosting. The pair is stored as one
complex number, weight + target * i, so that a single addition accumulates both.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from hearthlens.models.trees.bins import Bins
from hearthlens.models.trees.draws import sample_predictors, splitmix64
from hearthlens.operators.arrays import gather

# A gain below this is floating-point noise.
MIN_GAIN = 1e-9

_LEAF_THRESHOLD = np.iinfo(np.int16).max


def _misclassification_counts(sums: np.ndarray) -> np.ndarray:
    return np.minimum(sums.imag, sums.real - sums.imag)


class Splits(NamedTuple):
    """The best split for each of a set of nodes. ``threshold`` and ``subsets`` are encoded as in ``Nodes``."""

    node: np.ndarray
    predictor: np.ndarray
    threshold: np.ndarray
    left_sum: np.ndarray
    subsets: np.ndarray | None = None


@dataclass(frozen=True)
class GrowthRule:
    """Constraints on when a node may split. The arrays have one entry per tree."""

    max_depth: np.ndarray
    min_child_weight: np.ndarray
    min_gain: np.ndarray
    l2: float = 0.0
    min_node_weight: float = 0.0
    error_share: float | None = None
    """Classification only: a node with at most this fraction of its root's errors stays a leaf."""
    tried: np.ndarray | None = None
    """The number of candidate predictors sampled at each node of a tree. Defaults to all predictors."""

    def score(self, sums: np.ndarray) -> np.ndarray:
        """Return the per-node objective whose increase is a split's gain."""
        return sums.imag * sums.imag / (sums.real + self.l2)


@dataclass
class Nodes:
    """Node arrays for tree traversal. A right child is stored at ``left + 1``, and a leaf is its own left child.

    Bins up to and including ``threshold`` go left. A negative threshold ``~i`` means that row ``i`` of ``subsets`` is
    the mask of bins that go left.
    """

    predictor: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    subsets: np.ndarray | None = field(default=None, kw_only=True)

    @property
    def is_leaf(self) -> np.ndarray:
        """A mask of the nodes that have no children."""
        return self.left == np.arange(len(self.left))

    def step(
        self, codes: np.ndarray, offsets: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Route rows one level down. ``offsets`` are their start positions in the flattened ``codes``."""
        code = gather(codes, offsets + gather(self.predictor, nodes))
        threshold = gather(self.threshold, nodes)
        goes_right = code > threshold
        if self.subsets is not None:
            goes_right[threshold < 0] = ~self.subsets[
                ~threshold[threshold < 0], code[threshold < 0]
            ]
        return gather(self.left, nodes) + goes_right

    def leaves(
        self, codes: np.ndarray, rows: np.ndarray, nodes: np.ndarray | int
    ) -> np.ndarray:
        """Return the leaves that the given rows of ``codes`` reach, starting from the given nodes."""
        leaf_ids = np.broadcast_to(nodes, rows.shape).astype(np.intp)
        active, offsets, nodes = np.arange(len(rows)), rows * codes.shape[1], leaf_ids
        while num_remaining := np.count_nonzero(
            is_internal := gather(self.left, nodes) != nodes
        ):
            # Stepping from a leaf is a no-op, so defer filtering out finished rows until it saves more than it costs.
            if num_remaining < 0.7 * len(nodes):
                leaf_ids[active], remaining = nodes, np.flatnonzero(is_internal)
                active, offsets, nodes = (
                    gather(array, remaining) for array in (active, offsets, nodes)
                )
            nodes = self.step(codes, offsets, self.step(codes, offsets, nodes))
        leaf_ids[active] = nodes
        return leaf_ids

    def rules(
        self, root: int, bins: Bins, is_leaf: np.ndarray
    ) -> Iterator[tuple[int, str]]:
        """Yield each leaf under ``root``, from left to right, with the SQL predicate that selects its rows."""
        stack, bin_counts = [(root, [])], bins.widths
        while stack:
            node, conditions = stack.pop()
            if is_leaf[node]:
                yield node, " AND ".join(conditions) or "TRUE"
                continue
            predictor = self.predictor[node]
            threshold = self.threshold[node]
            left = int(self.left[node])
            num_bins = bin_counts[predictor]
            goes_left = (
                self.subsets[~threshold, :num_bins]
                if threshold < 0
                else np.arange(num_bins) <= threshold
            )
            stack.append(
                (left + 1, [*conditions, bins.condition(predictor, ~goes_left)])
            )
            stack.append((left, [*conditions, bins.condition(predictor, goes_left)]))


@dataclass
class Trees(Nodes):
    """A batch of trees being grown, stored with all roots first and then the remaining nodes level by level."""

    gain: np.ndarray
    tree: np.ndarray
    depth: np.ndarray
    key: np.ndarray
    sums: np.ndarray

    @classmethod
    def _of_leaves(
        cls, tree: np.ndarray, depth: np.ndarray, key: np.ndarray, sums: np.ndarray
    ) -> "Trees":
        count = len(sums)
        thresholds = np.full(count, _LEAF_THRESHOLD, np.int32)
        return cls(
            np.zeros(count, np.intp),
            thresholds,
            np.arange(count),
            np.zeros(count),
            tree,
            depth,
            key,
            sums,
        )

    @classmethod
    def of_roots(cls, key: np.ndarray, sums: np.ndarray) -> "Trees":
        """Create one root-only tree per key."""
        return cls._of_leaves(
            np.arange(len(sums)), np.zeros(len(sums), np.intp), key, sums
        )

    @property
    def errors(self) -> np.ndarray:
        """Classification only: the number of minority-class rows in each node."""
        return _misclassification_counts(self.sums)

    def _arrays(self) -> dict[str, np.ndarray]:
        return {
            name: values for name, values in vars(self).items() if name != "subsets"
        }

    def may_split(self, nodes: np.ndarray, rule: GrowthRule) -> np.ndarray:
        """Return a mask of the given nodes that are eligible for splitting."""
        tree = self.tree[nodes]
        weight = self.sums.real[nodes]
        allowed = (self.depth[nodes] < rule.max_depth[tree]) & (weight > 0)
        allowed &= weight >= np.maximum(
            2 * rule.min_child_weight[tree], rule.min_node_weight
        )
        if rule.error_share is not None:
            allowed &= _misclassification_counts(
                self.sums[nodes]
            ) > rule.error_share * _misclassification_counts(self.sums[tree])
        return allowed

    def candidates(
        self, nodes: np.ndarray, rule: GrowthRule, num_predictors: int
    ) -> np.ndarray:
        """Return each node's candidate predictors in sampling order, up to the largest sample size of any tree."""
        if rule.tried is None:
            return np.broadcast_to(
                np.arange(num_predictors), (len(nodes), num_predictors)
            )
        return sample_predictors(self.key[nodes], num_predictors, rule.tried.max())

    def split(self, splits: Splits, rule: GrowthRule) -> np.ndarray:
        """Apply the splits that exceed the minimum gain, and return the new nodes as interleaved left/right pairs."""
        child_sums = np.column_stack(
            [splits.left_sum, self.sums[splits.node] - splits.left_sum]
        )
        gain = rule.score(child_sums).sum(axis=1) - rule.score(self.sums[splits.node])
        accepted = np.flatnonzero(
            gain > rule.min_gain[self.tree[splits.node]] + MIN_GAIN
        )
        nodes = splits.node[accepted]
        first_child = len(self.left)
        self.predictor[nodes], self.threshold[nodes] = (
            splits.predictor[accepted],
            splits.threshold[accepted],
        )
        self.left[nodes], self.gain[nodes] = (
            first_child + 2 * np.arange(len(nodes)),
            gain[accepted],
        )
        if splits.subsets is not None:
            existing_subsets = (
                splits.subsets[:0] if self.subsets is None else self.subsets
            )
            self.threshold[nodes] -= len(existing_subsets) * (self.threshold[nodes] < 0)
            self.subsets = np.concatenate([existing_subsets, splits.subsets])

        parents = np.repeat(nodes, 2)
        key = (
            self.key[parents]
            if rule.tried is None
            else splitmix64(self.key[parents], np.arange(len(parents)) % 2)
        )
        children = Trees._of_leaves(
            self.tree[parents],
            self.depth[parents] + 1,
            key,
            child_sums[accepted].ravel(),
        )
        children.left += first_child
        for name, values in children._arrays().items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))
        return children.left
