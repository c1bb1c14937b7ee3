"""Tests for comparing and blending model runs, checked against brute-force results on synthetic scores."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from hearthlens.models.blending import fit_blend
from hearthlens.models.quadratic import minimise_on_simplex
from hearthlens.operators.runs import compare_aucs
from hearthlens.plans import evaluation
from hearthlens.settings import MAX_RUNS
from hearthlens.workspace import create_small_df
from tests.builders import configured

SCORES_SCHEMA = "id string, run_id bigint, label int, score double"


@pytest.fixture(scope="module")
def rows():
    """Return scores for runs over different ids: two high-precision, one rounded, one constant and two single-row.

    Some rows are duplicated, and one of the single-row runs has a conflicting label.
    """
    rng = np.random.default_rng(0)
    labels = (rng.random(150) < 0.3).astype(int)
    noisy_scores = [
        (0.3 * labels + 0.7 * rng.random(150)).round(digits) for digits in (9, 9, 1)
    ]
    records = [
        (f"h{i}", run_id, int(labels[i]), float(scores[i]))
        for run_id, scores in zip(
            (-1, 4, 7, 2**40), [*noisy_scores, np.full(150, 0.25)]
        )
        for i in np.flatnonzero(rng.random(150) < 0.8)
    ]
    return (
        records
        + records[::9]
        + [
            (records[0][0], 5, 1 - records[0][2], 0.5),
            (*records[1][:1], 6, records[1][2], 0.5),
        ]
    )


def test_aucs_and_standard_errors_match_pairwise_reference_on_shared_rows(spark, rows):
    wide = pd.DataFrame(set(rows)).pivot(index=[0, 2], columns=1, values=3)
    actual = {
        row[:2]: row[2:]
        for row in compare_aucs(create_small_df(spark, rows, SCORES_SCHEMA)).collect()
    }
    shared_scores = {
        pair: wide[list(pair)].dropna() for pair in combinations(wide.columns, 2)
    }
    assert set(actual) == {
        pair for pair, scores in shared_scores.items() if len(scores)
    }
    for pair, stats in actual.items():
        positives, negatives = (
            shared_scores[pair][
                shared_scores[pair].index.get_level_values(2) == label
            ].to_numpy()
            for label in (1, 0)
        )
        assert stats[:2] == (len(positives), len(negatives))
        if not (len(positives) and len(negatives)):
            assert stats[2:] == (None,) * 5
            continue
        concordance = (np.sign(positives[:, None] - negatives) + 1) / 2
        diffs = concordance[..., 0] - concordance[..., 1]
        std_error = np.sqrt(
            sum(
                diffs.mean(axis=axis).var(ddof=1) / diffs.shape[1 - axis]
                for axis in (0, 1)
            )
        )
        confidence_interval = (
            diffs.mean() - 1.96 * std_error,
            diffs.mean() + 1.96 * std_error,
        )
        assert stats[2:] == pytest.approx(
            (*concordance.mean(axis=(0, 1)), std_error, *confidence_interval)
        )


@pytest.mark.parametrize("seed", range(20))
def test_simplex_weights_satisfy_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    errors = rng.normal(size=(rng.integers(1, 30), 12)) + rng.normal(size=12)
    errors[:, 1], errors[:, 2] = errors[:, 0], (errors[:, 0] + errors[:, 3]) / 2
    weights = minimise_on_simplex(gram_matrix := errors.T @ errors / len(errors))
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert weights @ gram_matrix @ weights - (gram_matrix @ weights).min() < 1e-8


def assert_best_blend(weights, blended_scores, rows):
    scores = pd.DataFrame(set(rows), columns=["id", "run_id", "label", "score"])
    scores = scores[scores.groupby("id").label.transform("nunique") == 1]
    wide = scores.pivot(index="id", columns="run_id", values="score")
    labels = scores.groupby("id").label.first()
    imputed = wide.T.fillna(wide.mean(axis=1)).T
    weights = weights.set_index("run_id")
    errors = imputed.sub(labels, axis=0)
    expected_blend = imputed @ weights.weight
    assert weights.scored.to_dict() == wide.count().to_dict() and set(
        weights.iloc[:, 1]
    ) == {len(wide)}
    assert weights.weight.min() >= 0 and weights.weight.sum() == pytest.approx(1)
    np.testing.assert_allclose(weights.run_brier, (errors**2).mean()[weights.index])
    np.testing.assert_allclose(
        weights.blend_brier, ((expected_blend - labels) ** 2).mean()
    )
    assert (
        errors.mul(expected_blend - labels, axis=0).mean().min()
        > weights.blend_brier.max() - 1e-8
    )
    np.testing.assert_allclose(blended_scores.sort_values("id").blend, expected_blend)


def test_blend_imputes_missing_scores_drops_conflicting_labels_and_is_optimal(
    spark, rows
):
    blend = fit_blend(create_small_df(spark, rows, SCORES_SCHEMA))
    assert_best_blend(
        weights := blend.weights.toPandas(), blend.scores.toPandas(), rows
    )
    assert 5 not in set(weights.run_id)


def test_blend_job_writes_a_score_per_household(spark, awkward_dir, tmp_path):
    scores = pd.read_parquet(f"{awkward_dir}/holdout_scores.parquet").query(
        "pobre in (0, 1) and 0 <= score <= 1"
    )
    weights = evaluation.blend_model_runs(spark, awkward_dir, str(tmp_path)).toPandas()
    saved_scores = pd.read_parquet(tmp_path / "blend/households")
    assert (
        list(saved_scores) == ["id", "pobre", "blend"]
        and weights.columns[2] == "households"
    )
    assert_best_blend(
        weights,
        saved_scores,
        scores[["id", "run_id", "pobre", "score"]].itertuples(index=False),
    )


def test_empty_input_returns_no_rows_and_exceeding_max_runs_raises(spark, rows):
    empty_df = create_small_df(spark, [], SCORES_SCHEMA)
    assert [df.count() for df in (compare_aucs(empty_df), *fit_blend(empty_df))] == [
        0,
        0,
        0,
    ]
    with configured(spark, MAX_RUNS, 3), pytest.raises(ValueError, match=MAX_RUNS.name):
        compare_aucs(create_small_df(spark, rows, SCORES_SCHEMA))
