"""Test whitening against a dense eigendecomposition on synthetic vectors."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthlens.llm import bidiagonal, queries
from hearthlens.llm.bidiagonal import Bidiagonalisation, truncated_svd
from hearthlens.llm.whitening import Whitening, fit_whitening
from tests.llm.corpora import create_embeddings_df


def make_matrix_with_spectrum(singular_values, num_rows=200, dimensions=60):
    rng = np.random.default_rng(len(singular_values))
    left, right = (
        np.linalg.qr(rng.normal(size=(size, len(singular_values))))[0]
        for size in (num_rows, dimensions)
    )
    return left * singular_values @ right.T


@pytest.fixture
def passes(monkeypatch):
    """Patch ``sum_batches`` to run over a list of matrices instead of a DataFrame, and record each pass."""
    recorded_passes = []

    def fake_sum_batches(blocks, shape, add):
        recorded_passes.append(sums := np.zeros(shape))
        for block in blocks:
            add(block, sums)
        return sums

    monkeypatch.setattr(bidiagonal, "sum_batches", fake_sum_batches)
    return recorded_passes


@pytest.mark.parametrize(
    ("values", "most_passes"),
    [
        (0.7 ** np.arange(60), 15),
        (np.linspace(1, 0.9, 60), 60),
        ([9, 9, 9, 5, *np.linspace(2, 1, 56)], 60),
        (np.ones(60), 60),
        ([1, 1e-3, 1e-5, 1e-7, 1e-8], 60),
        ([3, 2], 60),
    ],
    ids=["falling", "flat", "repeated", "all equal", "ill-conditioned", "rank two"],
)
def test_singular_values_and_vectors_are_exact(passes, values, most_passes):
    matrix = make_matrix_with_spectrum(np.array(values, float))
    svd = truncated_svd(
        np.array_split(matrix, 3), np.asarray, 60, np.linalg.norm(matrix), 4, seed=0
    )
    np.testing.assert_allclose(svd.values, [*values, 0, 0][:4], rtol=1e-12, atol=1e-13)
    np.testing.assert_allclose(svd.vectors @ svd.vectors.T, np.eye(4), atol=1e-13)
    np.testing.assert_allclose(
        matrix.T @ matrix @ svd.vectors.T, svd.values**2 * svd.vectors.T, atol=1e-10
    )
    assert len(passes) <= most_passes


def test_iterations_keep_bases_orthonormal_and_projection_bidiagonal():
    matrix = make_matrix_with_spectrum(0.8 ** np.arange(60))
    solver = Bidiagonalisation(60, np.linalg.norm(matrix), np.random.default_rng(0))
    for _ in range(40):
        solver.advance(solver.products(matrix))
    bidiagonal_matrix = np.diag(solver.alphas) + np.diag(solver.betas[:-1], 1)
    right_basis = solver.right[:-1]
    np.testing.assert_allclose(right_basis @ right_basis.T, np.eye(40), atol=1e-14)
    np.testing.assert_allclose(
        solver.pulled @ right_basis.T, bidiagonal_matrix, atol=1e-14
    )
    np.testing.assert_allclose(
        right_basis @ matrix.T @ matrix @ right_basis.T,
        bidiagonal_matrix.T @ bidiagonal_matrix,
        atol=1e-14,
    )


@pytest.mark.parametrize("rows", [0, 40])
def test_loaded_model_matches_fitted_model_on_new_vectors(spark, tmp_path, rows):
    vectors = list(enumerate(np.random.default_rng(0).normal(size=(50, 3)).tolist()))
    model = fit_whitening(create_embeddings_df(spark, vectors[:rows]), 2)
    new_df = create_embeddings_df(spark, vectors[40:])
    model.save(spark, str(tmp_path))
    whitened = sorted(Whitening.load(spark, str(tmp_path)).transform(new_df).collect())
    assert whitened == sorted(model.transform(new_df).collect()) and len(
        whitened[0].whitened
    ) == min(rows, 2)


@pytest.mark.parametrize(("scale", "offset"), [(1, 1e6), (1e200, 0)])
def test_whitened_rows_have_identity_covariance_at_extreme_offset_or_scale(
    spark, scale, offset
):
    matrix = make_matrix_with_spectrum(0.5 ** np.arange(10), dimensions=10) + offset
    df = create_embeddings_df(spark, enumerate((scale * matrix).tolist()))
    model = fit_whitening(df, 3)
    whitened = np.array([row.whitened for row in model.transform(df).collect()])
    variances = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1]
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        model.deviations, scale * np.sqrt(variances[:3]), rtol=1e-9
    )
    np.testing.assert_allclose(
        model.explained, variances[:3] / variances.sum(), rtol=1e-9
    )
    assert (
        model.identity_error(df)
        < 1e-9
        < 0.01
        < model.identity_error(df.where("vec_id < 20"))
    )


def assert_matches_reference_whitening(result_df, rows):
    quantised_rows = [
        (vec_id, tuple(math.floor(256 * entry) for entry in vector))
        for vec_id, vector in sorted(rows)
    ]
    distinct_vectors = np.array(sorted({x for _, x in quantised_rows}))
    all_vectors = np.array([x for _, x in quantised_rows])
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    variances, eigenvectors, num_components = (
        variances[::-1],
        eigenvectors[:, ::-1],
        min(4, len(variances)),
    )
    actual = result_df.toPandas().sort_values(["component", "vec_id"])
    assert actual.vec_id.tolist() == [
        vec_id for vec_id, _ in quantised_rows
    ] * num_components and set(actual.n) == {len(distinct_vectors)}
    assert (
        actual.deviation.tolist()
        == np.square(len(distinct_vectors) * all_vectors - distinct_vectors.sum(axis=0))
        .sum(axis=1)
        .tolist()
        * num_components
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-10
    for i, (component, group) in enumerate(actual.groupby("component")):
        expected = (
            (all_vectors - distinct_vectors.mean(axis=0))
            @ eigenvectors[:, i]
            / np.sqrt(variances[i])
        )
        assert component == i + 1
        np.testing.assert_allclose(
            group.whitened * np.sign(group.whitened @ expected), expected, atol=1e-8
        )
        np.testing.assert_allclose(
            group.explained, variances[i] / variances.sum(), rtol=1e-10
        )


def test_edge_case_rows(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(30, 3)).tolist()))
    rows += [(40, rows[0][1]), (41, [0.0, 0.0, 0.0]), rows[5], (42, [-1e-9, 0.5, 0.25])]
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
    ]
    df = create_embeddings_df(
        spark, [*rows, (43, [2.0]), (44, []), *enumerate(invalid_vectors, 50)]
    )
    assert_matches_reference_whitening(
        queries.whiten_on_grid(df), [*rows, (43, [2, 0, 0]), (44, [0, 0, 0])]
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[0.0, 0.0]], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[step, 2.0 * step, 0.3] for step in (0.1, 0.2, 0.7)], 1),
    ],
    ids=["empty", "zero", "all equal", "on a line"],
)
def test_zero_variance_components_are_dropped(spark, vectors, components):
    df = create_embeddings_df(spark, [(None, vector) for vector in vectors])
    whitened = fit_whitening(df, 4).transform(df).collect()
    assert [len(row.whitened) for row in whitened] == [components] * len(vectors)
    if not components:
        assert queries.whiten_on_grid(df).collect() == []


def test_deviation_is_null_on_int64_overflow(spark):
    rows = queries.whiten_on_grid(
        create_embeddings_df(spark, [(1, [1e12]), (2, [-1e12])])
    ).collect()
    assert [row.deviation for row in rows] == [None, None]
    assert sorted(row.whitened for row in rows) == pytest.approx([-1, 1])


def test_query_matches_reference(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet")
    result_df = queries.whitened_embeddings(spark, medium_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,"
        "identity_error:double>"
    )
    assert_matches_reference_whitening(
        result_df, zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())
    )
