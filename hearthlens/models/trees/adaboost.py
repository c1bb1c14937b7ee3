"""AdaBoost.M1 over shallow classification trees, using sample weights instead of resampling."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthlens.functions.expressions import literal, sql_literals
from hearthlens.models.trees.bins import BinnedData
from hearthlens.models.trees.growth import Growth, grow_trees
from hearthlens.models.trees.nodes import GrowthRule, Trees
from hearthlens.operators.arrays import Batch, to_matrix, to_vector, with_array_column
from hearthlens.workspace import materialize

# Replacements for the error rates 0 and 0.5, which would give an infinite and a zero vote weight respectively.
_ERROR_REPLACEMENTS = {0.0: 0.001, 0.5: 0.499}


class BoostingRound(NamedTuple):
    """A fitted tree, its weighted error rate and its vote weight in the ensemble."""

    tree: Trees
    error: float
    vote: float

    def classify(self, batch: Batch) -> np.ndarray:
        """Predict the weighted majority class of each row's leaf, breaking ties in favour of the positive class."""
        leaf_sums = self.tree.sums[
            self.tree.leaves(to_matrix(batch, "codes"), np.arange(batch.num_rows), 0)
        ]
        return (2 * leaf_sums.imag >= leaf_sums.real).astype(np.int32)


def fit_adaboost(data: BinnedData, rounds: int, max_depth: int) -> list[BoostingRound]:
    """Fit AdaBoost on all labelled rows. Each round multiplies the weights of misclassified rows by ``exp(vote)``.

    Duplicate rows always have the same weight, so they are aggregated into counts up front. Weights are recomputed
    from the previous rounds rather than stored.
    """
    fitted_rounds = []

    def compute_weighted_targets(batch: Batch) -> Iterator[np.ndarray]:
        labels = to_vector(batch, "label")
        log_weights = sum(
            previous.vote * (previous.classify(batch) != labels)
            for previous in fitted_rounds
        )
        yield to_vector(batch, "count") * np.exp(log_weights) * (1 + 1j * labels)

    counts_df = materialize(data.labelled.groupBy("codes", "label").count())
    rule = GrowthRule(
        np.array([max_depth]), np.full(1, 0.5), np.zeros(1), error_share=0.0
    )
    growth = Growth(
        counts_df,
        compute_weighted_targets,
        data.bins.widths,
        rule,
        data.bins.design.categories,
    )
    for _ in range(rounds):
        tree = grow_trees(growth, np.zeros(1, np.uint64))
        error = float(tree.errors[tree.is_leaf].sum() / max(tree.sums[0].real, 1))
        adjusted_error = _ERROR_REPLACEMENTS.get(round(error, 12), error)
        fitted_rounds.append(
            BoostingRound(
                tree, error, math.log((1 - adjusted_error) / adjusted_error) / 2
            )
        )
    return fitted_rounds


def score_by_round(df: DataFrame, rounds: Sequence[BoostingRound]) -> DataFrame:
    """Return one row per input row and ``round``, with that round's ``round_class``, ``error`` and ``vote``.

    ``df`` must have a ``codes`` column. ``margin`` is the cumulative sum of the votes, with votes for the negative
    class counted as negative.
    """
    vote_exprs = [
        f"(2 * classes[{index}] - 1) * {literal(boosting_round.vote)}"
        for index, boosting_round in enumerate(rounds)
    ]
    stack_args = ", ".join(
        f"{index + 1}, classes[{index}], {sql_literals([boosting_round.error, boosting_round.vote])}, {' + '.join(vote_exprs[: index + 1])}"
        for index, boosting_round in enumerate(rounds)
    )
    classified_df = with_array_column(
        df,
        df.columns,
        "classes",
        lambda batch: np.column_stack(
            [boosting_round.classify(batch) for boosting_round in rounds]
        ),
        "int",
    )
    stack_expr = f"stack({len(rounds)}, {stack_args}) AS (round, round_class, error, vote, margin)"
    return classified_df.selectExpr(*df.columns, stack_expr)
