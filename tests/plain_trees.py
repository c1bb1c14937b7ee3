"""Reference gradient boosting and random forest implementations that process trees, nodes and splits sequentially.

They share only the random sampling functions with the library.
"""

from typing import NamedTuple

import numpy as np

from hearthlens.models.trees.bins import BinnedData
from hearthlens.models.trees.draws import (
    bootstrap_counts,
    sample_predictors,
    splitmix64,
    tree_keys,
    uniform,
)


class Table(NamedTuple):
    """Binned rows sorted by id."""

    codes: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, data: BinnedData) -> "Table":
        rows = data.rows.toPandas().sort_values("id")
        return cls(
            np.stack(rows.codes),
            rows.label.fillna(0).to_numpy(),
            rows.fold.to_numpy(),
            rows.key.to_numpy(),
        )


def find_best_split(codes, weight, target, row_mask, predictors, min_child_weight, l2):
    """Return the gain, predictor and threshold of the best split of the masked rows, or ``None`` if none is valid."""

    def score(mask):
        return target[mask].sum() ** 2 / (weight[mask].sum() + l2)

    candidates = []
    for predictor in predictors:
        values = np.unique(codes[row_mask, predictor])
        for value, next_value in zip(values, values[1:]):
            left = row_mask & (codes[:, predictor] <= value)
            right = row_mask & (codes[:, predictor] > value)
            if min(weight[left].sum(), weight[right].sum()) >= min_child_weight:
                candidates.append(
                    (
                        score(left) + score(right),
                        predictor,
                        (value + next_value - 1) // 2,
                    )
                )
    best = max(candidates, key=lambda split: split[0], default=None)
    return best and (best[0] - score(row_mask), *best[1:])


def sample_round_rows(table, method, round_number):
    """Return a mask of the rows used to choose a boosting round's splits.

    Every ``method.stretch`` rounds, the sampling window advances by its own width, wrapping around the key space.
    """
    keys = table.key[table.fold > 0].tolist()
    max_rows = method.max_training_rows
    start = (round_number - 1) // method.stretch * (
        2**64 * max_rows // len(keys)
    ) - 2**63
    return np.isin(
        table.key, sorted(keys, key=lambda key: (key - start) % 2**64)[:max_rows]
    )


class WarmStart(NamedTuple):
    """The number of completed boosting rounds and each row's log-odds after those rounds."""

    rounds: int
    margin: np.ndarray


def fit_booster(
    table, params, method, held_out_fold, num_rounds, seed, warm_start=None
):
    """Fit a gradient boosting model and return each row's predicted probability after each round."""
    codes, label, fold, key = table
    is_train = (fold > 0) & (fold != held_out_fold)
    prior = np.log((label[is_train].sum() + 0.5) / ((1 - label[is_train]).sum() + 0.5))
    warm_start = warm_start or WarmStart(0, np.full(len(codes), prior))
    margin = warm_start.margin.copy()

    def grow_leaves(node_mask, depth):
        split = depth < params.max_depth and find_best_split(
            codes,
            weight,
            residual,
            node_mask & in_subsample & in_round_sample,
            predictors,
            params.min_child_weight,
            method.newton,
        )
        if not split or split[0] <= params.gamma + 1e-9:
            return [node_mask]
        goes_left = codes[:, split[1]] <= split[2]
        return grow_leaves(node_mask & goes_left, depth + 1) + grow_leaves(
            node_mask & ~goes_left, depth + 1
        )

    history = []
    for round_number in range(warm_start.rounds + 1, num_rounds + 1):
        tree_key = tree_keys(seed, round_number)
        num_predictors = max(1, int(method.column_share * codes.shape[1]))
        in_subsample, in_round_sample = is_train & (
            uniform(key, tree_key) < params.subsample
        ), sample_round_rows(table, method, round_number)
        predictors = sorted(
            sample_predictors(tree_key, codes.shape[1], num_predictors)[0]
        )
        # Round to 20 fractional bits so that sums are exact and equally good splits tie.
        p = np.round(2**20 / (1 + np.exp(-margin))) / 2**20
        residual, hessian = label - p, np.round(2**20 * p * (1 - p)) / 2**20
        weight = hessian if method.newton else np.ones(len(p))
        for leaf_mask in grow_leaves(np.ones(len(p), bool), 0):
            leaf_value = residual[leaf_mask & in_subsample].sum() / (
                hessian[leaf_mask & in_subsample].sum() + method.newton
            )
            margin[leaf_mask] += params.learning_rate * leaf_value
        history.append(1 / (1 + np.exp(-margin)))
    return np.array(history)


def compute_out_of_fold_scores(
    table, params, method, folds, num_rounds, seed, warm_start=None
):
    """Return each labelled row's out-of-fold predicted probability after each boosting round."""
    scores = sum(
        fit_booster(table, params, method, fold, num_rounds, seed, warm_start)
        * (table.fold == fold)
        for fold in folds
    )
    return scores[:, table.fold > 0]


class ForestResult(NamedTuple):
    """Votes and in-bag flags indexed by tree and row, plus the total split gain per predictor."""

    votes: np.ndarray
    sampled: np.ndarray
    gains: np.ndarray

    @property
    def out_of_bag(self):
        with np.errstate(invalid="ignore"):
            return (self.votes * ~self.sampled).sum(axis=0) / (~self.sampled).sum(
                axis=0
            )


def fit_forest(table, mtry, held_out_fold, num_trees, seed):
    codes, label, fold, key = table
    forest = ForestResult(
        np.zeros((num_trees, len(codes))),
        np.zeros((num_trees, len(codes)), bool),
        np.zeros(codes.shape[1]),
    )

    def grow_node(tree, counts, node_mask, node_key):
        predictors = sample_predictors(node_key, codes.shape[1], mtry)[0]
        split = find_best_split(
            codes, counts, counts * label, node_mask & (counts > 0), predictors, 1, 0
        )
        if not split or split[0] <= 1e-9:
            forest.votes[tree, node_mask] = (
                2 * counts[node_mask] @ label[node_mask] > counts[node_mask].sum()
            )
            return
        forest.gains[split[1]] += split[0]
        for side, side_mask in enumerate(
            [codes[:, split[1]] <= split[2], codes[:, split[1]] > split[2]]
        ):
            grow_node(tree, counts, node_mask & side_mask, splitmix64(node_key, side))

    for tree in range(num_trees):
        counts = (
            bootstrap_counts(key, tree_keys(seed, tree))
            * ((fold > 0) & (fold != held_out_fold))
            * 1.0
        )
        forest.sampled[tree] = counts > 0
        grow_node(tree, counts, np.ones(len(codes), bool), tree_keys(seed, tree))
    return forest
