"""The modelling jobs with their full settings, judged by held-out accuracy and by what they write."""

import inspect
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hearthlens.models.validation import METRICS
from hearthlens.plans import (
    exploration,
    linear_models,
    matrices,
    model_choice,
)
from hearthlens.plans.matrices_sql import COMPLETE_CASES, MODEL_INPUT
from hearthlens.plans.model_data import PREDICTOR_SETS, PredictorSet
from tests.builders import compute_f1, pairwise_auc
from tests.compare import read_csv_lines, run_sql
from tests.exact import cross_validate_elastic_net

pytestmark = pytest.mark.slow

COEFFICIENT_HEADERS = {"coefficients": "term,coefficient,converged"}
MEAN_METRIC_HEADERS = {"mean_fold_metrics": ",".join(METRICS)}
THRESHOLD_HEADERS = {
    "threshold_sweep": "step,threshold,tp,fp,fn,precision,recall,f1",
    "closest_to_corner": "cut,sensitivity,specificity,distance",
}
SEGMENT_HEADERS = {"segments": "leaf,rule,households,poor,poverty_rate,prediction"}
BOOSTED_TREE_HEADERS = {
    "leaf_rules": "round,leaf,rule,value",
    "model/trees": "round,predictor,threshold,left,value",
}
HELD_OUT_HEADERS = {"held_out": "id,fold,pobre,probability"}
PREDICTION_HEADERS = {"predictions": "id,pobre"}
BOOSTING_HEADERS = BOOSTED_TREE_HEADERS | {
    "candidates": "rounds,gamma,auc",
    "predictions": "id,Pobre",
}
FOREST_HEADERS = {
    "out_of_bag_metrics": f"mtry,is_best,n,tp,fp,fn,tn,{','.join(METRICS[3:])},oob_error",
    "out_of_bag_confusion": "mtry,predicted,actual,n,share_of_actual",
    "model/crowns": "wave,tree,predictor,threshold,left,value",
    "model/subtrees": "lot,tree,low,high,predictor,threshold,left,value",
    "predictions": "id,Pobre",
}


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def run(spark, medium_dir, outputs):
    """Runs each job once, into a folder with its name."""

    @cache
    def result_of(job):
        writes = "output_dir" in inspect.signature(job).parameters
        return job(
            spark, medium_dir, *[str(outputs / job.__name__)] * writes
        ).toPandas()

    return result_of


@pytest.fixture(scope="module")
def set_sizes(medium_dir):
    return run_sql(COMPLETE_CASES, medium_dir).to_pandas().set_index("predictor_set")


@pytest.fixture(scope="module")
def households(medium_dir):
    return run_sql(MODEL_INPUT, medium_dir).to_pandas()


def _get_best_result(results):
    (best,) = results[results.is_best].itertuples()
    return best


@pytest.mark.parametrize(
    "job, predictor_set, least_auc",
    [
        (linear_models.logistic_predictions, "S13", 0.85),
        (linear_models.elastic_net_predictions, "S16", 0.85),
        (linear_models.smote_elastic_net_predictions, "S16", 0.85),
    ],
)
def test_prediction_job(
    run, outputs, set_sizes, households, job, predictor_set, least_auc
):
    result = run(job).rename(columns={"vote_share": "probability"})
    test = result[result.split == "test"]
    held_out = result[result.split != "test"]
    assert result.probability.between(0, 1).all()
    assert len(held_out) == set_sizes.training_rows[predictor_set]
    assert sorted(test.id) == sorted(households.id[households.split == "test"])
    assert least_auc < pairwise_auc(held_out.pobre, held_out.probability) < 0.95
    _, *lines = read_csv_lines(*outputs.glob(f"{job.__name__}/*/predictions"))
    assert sorted(lines) == sorted(test.id + "," + test.prediction.astype(str))
    if "cut" in result:
        f1 = [
            compute_f1(held_out.pobre, held_out.probability >= step / 99)
            for step in range(100)
        ]
        assert set(result.cut) == {np.argmax(f1) / 99}
    if "alpha" in result:
        assert held_out.probability.mean() > held_out.pobre.mean() + 0.05


@pytest.mark.parametrize(
    "job, least_auc",
    [
        (linear_models.linear_discriminant_cv, 0.85),
        (linear_models.quadratic_discriminant_cv, 0.7),
    ],
)
def test_discriminants_use_the_shared_folds(spark, medium_dir, run, job, least_auc):
    result = run(job)
    assert len(
        result.merge(matrices.stratified_folds(spark, medium_dir).toPandas())
    ) == len(result)
    assert pairwise_auc(result.pobre, result.probability) > least_auc


@pytest.mark.parametrize(
    "job, candidates, metric, least",
    [
        (linear_models.elastic_net_grid_search, 140, "f1", 0.55),
        (linear_models.logistic_feature_elimination, 6, "f1", 0.35),
        (model_choice.tune_custom_model, 50, "f1", 0.45),
        (model_choice.select_best_model, 5, "f1", 0.55),
    ],
)
def test_search_marks_its_best_candidate(run, job, candidates, metric, least):
    results = run(job)
    assert len(results) == candidates
    assert (
        least
        < getattr(_get_best_result(results), metric)
        == results[metric].max()
        < 0.95
    )
    if "leaves" in results:
        assert results.leaves.is_monotonic_increasing


def test_logistic_comparison_covers_each_sets_training_rows(
    spark, medium_dir, set_sizes
):
    results = (
        linear_models.logistic_model_comparison(spark, medium_dir)
        .toPandas()
        .set_index("predictor_set")
    )
    assert (
        results.training_rows.to_dict()
        == set_sizes.training_rows[["ALL", "S13", "S16"]].to_dict()
    )
    assert (results.auc > 0.85).all()
    for name in results.index:
        expected = cross_validate_elastic_net(
            spark, medium_dir, PREDICTOR_SETS[name], 0, 0
        )[["auc", "accuracy", "f1"]]
        assert results.loc[name, expected.index].tolist() == pytest.approx(
            expected.tolist(), abs=0.015
        )


@pytest.mark.parametrize(
    "job, chosen",
    [
        (linear_models.elastic_net_grid_search, PREDICTOR_SETS["S16"]),
        (model_choice.tune_custom_model, PredictorSet(model_choice.CUSTOM_PREDICTORS)),
    ],
)
def test_both_ends_of_a_grid_validate_like_independent_fits(
    spark, medium_dir, run, job, chosen
):
    for _, row in run(job).iloc[[0, -1]].iterrows():
        expected = cross_validate_elastic_net(
            spark, medium_dir, chosen, row["alpha"], row["lambda"]
        ).filter(row.index)
        assert row[expected.index].tolist() == pytest.approx(
            expected.tolist(), abs=0.01
        )


def test_families_validate_like_independent_fits_or_rank_well(spark, medium_dir, run):
    families = run(model_choice.select_best_model).set_index("family")
    expected = cross_validate_elastic_net(
        spark, medium_dir, PREDICTOR_SETS["S16"], 0.45, 1e-4
    )
    assert families.loc["elastic_net", expected.index].tolist() == pytest.approx(
        expected.tolist(), abs=0.015
    )
    ensembles = families.loc[["forest", "boosting"]]
    assert (
        ensembles.auc.between(0.8, 0.96)
        & (ensembles.pr_auc > 0.5)
        & (ensembles.log_loss < 0.8)
    ).all()


@pytest.mark.parametrize(
    "options", [{"predictors": ["income"]}, {"metric": "luck"}, {"alphas": []}]
)
def test_custom_tuning_checks_its_arguments_before_reading(spark, options):
    with pytest.raises(ValueError):
        model_choice.tune_custom_model(spark, "no such folder", **options)


def test_smote_keeps_the_real_rows_and_balances_the_classes(
    spark, medium_dir, set_sizes
):
    rows = matrices.smote_balance(spark, medium_dir).toPandas()
    assert (rows.copy_no == 0).sum() == set_sizes.training_rows["S16"]
    assert rows.pobre.mean() == 0.5


def test_sketched_area_quantiles_are_within_their_rank_error(spark, medium_dir):
    households = pd.read_parquet(f"{medium_dir}/train_households.parquet").fillna(
        {"dominio": "?"}
    )
    rows = exploration.approx_area_quantiles(spark, medium_dir).fillna("?").collect()
    assert {row.dominio for row in rows} == set(households.dominio)
    for row in rows:
        values = households.loc[
            households.dominio == row.dominio, row.variable
        ].dropna()
        assert row.n == len(values)
        assert (values < row.estimate).sum() <= (row.percent / 100 + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (row.percent / 100 - 0.001) * row.n - 1
