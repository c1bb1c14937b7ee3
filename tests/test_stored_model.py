"""Tests for scoring from persisted models and features without access to their source tables."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hearthlens.operators import levels
from hearthlens.plans import (
    bayes_models,
    matrices,
    matrices_sql,
    preparation,
    reports,
    rollups,
    stored_model,
)
from hearthlens.plans.linear_models import elastic_net_predictions
from hearthlens.plans.model_data import prepare_model_data
from hearthlens.settings import FEATURE_DIR, MAX_LEVELS, OUTPUT_DIR
from hearthlens.sources.schemas import PERSONS
from tests.builders import configured
from tests.compare import assert_matches_sql, assert_same_rows, read_csv_lines


@pytest.fixture(scope="module")
def model_dir(spark, small_dir, tmp_path_factory):
    stored_model.store_elastic_net(
        spark, small_dir, model_path := str(tmp_path_factory.mktemp("model"))
    )
    return model_path


@pytest.fixture
def unlabelled_dir(small_dir, tmp_path):
    return str(
        shutil.copytree(
            small_dir, tmp_path / "data", ignore=shutil.ignore_patterns("train_*")
        )
    )


def test_stored_model_scores_match_freshly_fitted_model(
    spark, small_dir, unlabelled_dir, model_dir, tmp_path
):
    scored = stored_model.score_with_stored_model(
        spark, unlabelled_dir, str(tmp_path), model_dir
    ).toPandas()
    expected = (
        elastic_net_predictions(spark, small_dir)
        .where("split = 'test'")
        .toPandas()
        .sort_values("id")
    )
    actual = scored[scored.delivery == "test"].sort_values("id")
    np.testing.assert_allclose(
        actual[["probability", "cut"]], expected[["probability", "cut"]], atol=1e-7
    )
    assert (scored.prediction == (scored.probability >= scored.cut)).all()
    for delivery in ("test", "csv"):
        header, *lines = read_csv_lines(tmp_path / "scored_deliveries" / delivery)
        assert (header, len(lines)) == (
            "id,pobre",
            (scored.delivery == delivery).sum(),
        ) and lines
    assert (
        "status"
        in pq.read_table(tmp_path / "delivered_households/quarantine").column_names
    )


def test_missing_model_raises_before_writing_output(spark, unlabelled_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        stored_model.score_with_stored_model(
            spark, unlabelled_dir, str(tmp_path / "out"), str(tmp_path / "none")
        )
    assert not (tmp_path / "out").exists()


def test_rescoring_changes_only_revised_households(
    spark, unlabelled_dir, model_dir, tmp_path
):
    result = stored_model.rescore_after_revisions(
        spark, unlabelled_dir, str(tmp_path), model_dir
    ).toPandas()
    score_changed = result.probability_before != result.probability_after
    assert score_changed.any() and result.revised[score_changed].all()
    assert (result.probability_after.isna() == (result.status == "removed")).all()
    assert (
        len(read_csv_lines(tmp_path / "rescored/changes"))
        == 1 + (result.prediction_before != result.prediction_after).sum()
    )
    header, *lines = read_csv_lines(tmp_path / "rescored/predictions")
    assert (header, len(lines)) == ("id,pobre", (result.status != "removed").sum())
    assert result[["members_before", "members_after"]].notna().all(axis=None)


def test_models_can_read_feature_store_instead_of_source_tables(
    spark, awkward_dir, tmp_path
):
    preparation.prepare_test_features(spark, awkward_dir, str(tmp_path))
    expected = matrices.design_matrix(spark, awkward_dir).toArrow()
    with configured(spark, FEATURE_DIR, tmp_path):
        assert_same_rows(
            matrices.design_matrix(spark, "no such folder").toArrow(), expected
        )
        with configured(spark, MAX_LEVELS, 5), pytest.raises(
            ValueError, match=MAX_LEVELS.name
        ):
            prepare_model_data(spark, "no such folder", ["S16"])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (matrices.standardize_features, matrices_sql.STANDARDIZED_FEATURES),
        (matrices.design_matrix, matrices_sql.DESIGN_MATRIX),
        (matrices.ordinal_matrix, matrices_sql.ORDINAL_MATRIX),
    ],
    ids=["scaled", "design", "ordinal"],
)
def test_matrix_jobs_are_not_limited_by_max_levels(
    spark, awkward_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(levels, "MAX_LISTED_LEVELS", 5)
    with configured(spark, MAX_LEVELS, 5):
        assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


def test_naive_bayes_writes_one_prediction_file_per_predictor_set(
    spark, small_dir, tmp_path
):
    rows = bayes_models.naive_bayes_predictions(
        spark, small_dir, str(tmp_path)
    ).collect()
    for name in ("S13", "S12"):
        header, *lines = read_csv_lines(
            tmp_path / "naive_bayes" / f"predictions_{name}"
        )
        assert header == "id,Pobre" and lines
        assert sorted(lines) == sorted(
            f"{row.id},{row.prediction}" for row in rows if row.predictor_set == name
        )


def test_rerun_with_default_output_dir_overwrites_previous_output(
    spark, small_dir, tmp_path
):
    with configured(spark, OUTPUT_DIR, tmp_path):
        counts = [reports.job_type_report(spark, small_dir).count() for _ in range(2)]
    (report_dir,) = tmp_path.glob("*/*")
    assert [len(read_csv_lines(report_dir)) - 1] * 2 == counts


def test_job_raises_on_missing_column(spark, small_dir, tmp_path):
    households = pq.read_table(f"{small_dir}/train_households.parquet").drop(["p5140"])
    pq.write_table(households, tmp_path / "train_households.parquet")
    with pytest.raises(ValueError, match="train_households lacks the columns p5140"):
        rollups.housing_cost_clean(spark, str(tmp_path))


def test_rescoring_persists_only_required_columns(
    spark, unlabelled_dir, model_dir, tmp_path, monkeypatch
):
    def rescore():
        return stored_model.rescore_after_revisions(
            spark, unlabelled_dir, str(tmp_path), model_dir
        ).toPandas()

    written_dfs = []
    original_replace = stored_model.VersionedTable.replace
    monkeypatch.setattr(
        stored_model.VersionedTable,
        "replace",
        lambda self, df: written_dfs.append(df) or original_replace(self, df),
    )
    pruned_result = rescore().set_index("id").sort_index()
    assert len(written_dfs) == 2 and not any(
        "oficio" in df.columns for df in written_dfs
    )
    monkeypatch.setattr(stored_model, "MEMBER_COLUMNS", PERSONS)
    pd.testing.assert_frame_equal(
        pruned_result, rescore().set_index("id").sort_index(), rtol=1e-12, atol=1e-12
    )
