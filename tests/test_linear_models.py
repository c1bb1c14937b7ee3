"""Tests for feature elimination, and for discriminant analysis and validation metrics against NumPy references."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector

from hearthlens.models import validation
from hearthlens.models.discriminant import (
    linear_discriminant_scores,
    quadratic_discriminant_scores,
)
from hearthlens.models.selection import recursive_feature_elimination
from hearthlens.operators import arrays
from hearthlens.operators.columns import with_expressions
from hearthlens.workspace import create_small_df
from tests.builders import SyntheticSample, collect_score_matrix
from tests.exact import compute_metrics

NUM_INDEPENDENT_TERMS = 5


@pytest.fixture(scope="module")
def sample(spark):
    return SyntheticSample(spark)


def _to_mllib_df(spark, sample, held_out_fold, num_terms):
    train_mask = sample.fitted(held_out_fold)
    rows = zip(
        sample.label[train_mask].tolist(), sample.terms[train_mask, :num_terms].tolist()
    )
    df = create_small_df(spark, rows, "label int, terms array<double>").coalesce(1)
    return df.withColumn("features", array_to_vector("terms"))


def test_rfe_ranks_redundant_terms_last_and_fits_only_selected_terms(sample):
    ranking, models = recursive_feature_elimination(sample.data, [2, 4])
    assert set(ranking[:2]) == {"amount", "ratio"}
    assert ranking[-2:] == ["constant", "twice"]
    for coefficients in models.coefficients.values():
        assert np.count_nonzero(coefficients[:, 1:], axis=1).tolist() == [2, 4]


def _gaussian_posteriors(sample, terms, covariance_fn):
    posterior = np.empty(len(terms))
    for fold in sample.data.all_folds:
        train_mask = sample.fitted(fold)
        scaled = (terms - terms[train_mask].mean(axis=0)) / terms[train_mask].std(
            axis=0, ddof=1
        )
        rows_by_class = [
            scaled[train_mask & (sample.label == label)] for label in (0, 1)
        ]
        densities = []
        for rows, covariance in zip(rows_by_class, covariance_fn(rows_by_class)):
            centered = scaled[sample.fold == fold] - rows.mean(axis=0)
            mahalanobis_sq = np.einsum(
                "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
            )
            densities.append(
                len(rows)
                * np.exp(-mahalanobis_sq / 2)
                / np.sqrt(np.linalg.det(covariance))
            )
        posterior[sample.fold == fold] = densities[1] / sum(densities)
    return posterior


def test_linear_discriminant_ignores_constant_and_collinear_terms(sample, monkeypatch):
    def compute_pooled_covariances(classes):
        return [
            sum((len(rows) - 1) * np.cov(rows.T) for rows in classes)
            / (sum(map(len, classes)) - 2)
        ] * 2

    monkeypatch.setattr(arrays, "FAN_IN", 2)
    expected = _gaussian_posteriors(
        sample, sample.terms[:, :NUM_INDEPENDENT_TERMS], compute_pooled_covariances
    )
    np.testing.assert_allclose(
        collect_score_matrix(linear_discriminant_scores(sample.data))[:, 0],
        expected,
        atol=1e-8,
    )


def test_quadratic_discriminant_applies_ridge_to_standardized_terms(sample):
    terms = np.delete(sample.terms, sample.design.term_names.index("constant"), axis=1)
    expected = _gaussian_posteriors(
        sample, terms, lambda classes: [np.cov(c.T) + 0.01 * np.eye(6) for c in classes]
    )
    np.testing.assert_allclose(
        collect_score_matrix(quadratic_discriminant_scores(sample.data))[:, 0],
        expected,
        atol=1e-8,
    )


def test_quadratic_discriminant_returns_nan_when_a_class_is_missing(sample):
    data = replace(sample.data, rows=sample.data.rows.where("label = 0"))
    assert np.isnan(collect_score_matrix(quadratic_discriminant_scores(data))).all()


@pytest.mark.parametrize("slice_rows", [40, 10_000])
def test_fold_metrics_match_pairwise_reference_for_any_slice_size(
    sample, monkeypatch, slice_rows
):
    monkeypatch.setattr(validation, "SLICE_ROWS", slice_rows)
    scores_df = with_expressions(
        sample.data.rows, {"scores": "array(1 / (1 + x[0] / 2e5), x[1] / 3, 0.7D)"}
    )
    score_matrix = collect_score_matrix(scores_df)
    fold_metrics = validation.compute_fold_metrics(scores_df).collect()
    assert len(fold_metrics) == 9
    for row in fold_metrics:
        labels = sample.label[sample.fold == row.fold]
        scores = score_matrix[sample.fold == row.fold, row.candidate]
        assert row.n == len(labels)
        expected = compute_metrics(labels, scores)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_best_candidate_ranks_nulls_last_and_breaks_ties():
    assert validation.best_candidate([None, 0.0, 0.0]) == 1
    assert (
        validation.best_candidate([0.3, 0.3, None], tie_break=lambda index: -index) == 1
    )
    assert validation.best_candidate([None, None]) == 0


def test_small_score_batches_are_coalesced_when_packed():
    rng = np.random.default_rng(0)
    columns = {
        "fold": np.ones(100, np.int32),
        "label": np.arange(100, dtype=np.int32) % 2,
    }
    batches = [
        pa.record_batch(
            columns | {"scores": arrays.to_list_array(rng.random((100, 3)))}
        )
        for _ in range(50)
    ]
    packed_counts = pa.Table.from_batches(
        validation._pack_score_counts(iter(batches), np.full((1, 3), 0.5))
    )
    assert (
        len(packed_counts) == 3 * 2 * 2
        and sum(packed_counts["rows"].to_pylist()) == 3 * 100 * 50
    )
