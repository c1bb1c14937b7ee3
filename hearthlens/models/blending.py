"""Blend the predicted probabilities of several models using the weighted mean that minimises squared error."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthlens.functions.expressions import as_columns, literal
from hearthlens.models.quadratic import minimise_on_simplex
from hearthlens.operators.arrays import Batch, sum_batches, to_matrix, to_vector
from hearthlens.operators.runs import list_runs, scores_by_run
from hearthlens.workspace import materialize, create_small_df

_WEIGHTS_SCHEMA = "run_id bigint, scored bigint, rows bigint, weight double, run_brier double, blend_brier double"


class Blend(NamedTuple):
    """The result of blending several runs.

    ``weights`` holds each run's weight, its Brier score and the blend's Brier score.
    ``scores`` holds each row's ``id``, ``label`` and ``blend``.
    """

    weights: DataFrame
    scores: DataFrame


def fit_blend(scores_df: DataFrame) -> Blend:
    """Blend rows of ``id``, ``run_id``, ``label`` and ``score`` using non-negative weights that sum to 1.

    Duplicate rows count once, and ids with conflicting labels are dropped. A missing score is imputed with the mean of
    the other runs' scores for that id. The weights are solved from the Gram matrix of the errors, computed in one pass.
    """
    runs = list_runs(scores_df)
    agg_exprs = {
        "label": "min(label)",
        "agrees": "min(label) = max(label)",
        "scores": scores_by_run(runs),
    }
    grouped_df = scores_df.groupBy("id").agg(*as_columns(agg_exprs)).where("agrees")
    mean_expr = "aggregate(array_compact(scores), 0D, (total, own) -> total + own) / size(array_compact(scores)) AS mean"
    run_scores_df = materialize(
        grouped_df.selectExpr("id", "label", "scores", mean_expr)
    )

    def accumulate_error_stats(batch: Batch, acc: np.ndarray) -> None:
        scores = to_matrix(batch, "scores")
        means = to_vector(batch, "mean")
        labels = to_vector(batch, "label")
        errors = np.where(np.isnan(scores), means[:, None], scores) - labels[:, None]
        acc += np.vstack(
            [
                np.full(len(runs), len(batch)),
                np.isfinite(scores).sum(axis=0),
                errors.T @ errors,
            ]
        )

    (row_counts,), (scored_counts,), error_gram = np.split(
        sum_batches(
            run_scores_df.drop("id"), (len(runs) + 2, len(runs)), accumulate_error_stats
        ),
        [1, 2],
    )
    scored_runs = np.flatnonzero(scored_counts)
    brier_matrix = (
        error_gram[np.ix_(scored_runs, scored_runs)] / row_counts[scored_runs]
    )
    weights = minimise_on_simplex(brier_matrix) if scored_runs.size else np.empty(0)
    weight_rows = [
        (
            runs[run],
            int(scored_counts[run]),
            int(row_counts[run]),
            weight,
            run_brier,
            float(weights @ brier_matrix @ weights),
        )
        for run, weight, run_brier in zip(
            scored_runs, weights.tolist(), np.diag(brier_matrix).tolist()
        )
    ]
    weighted_exprs = (
        f"{literal(weight)} * nvl(scores[{run}], mean)"
        for run, weight in zip(scored_runs, weights.tolist())
        if weight
    )
    blended_df = run_scores_df.selectExpr(
        "id", "label", f"least({' + '.join(weighted_exprs) or '0D'}, 1D) AS blend"
    )
    return Blend(
        create_small_df(scores_df.sparkSession, weight_rows, _WEIGHTS_SCHEMA),
        blended_df,
    )
