"""Test the statistical properties of binary codes, and near-duplicate detection against brute-force cosine similarity."""

import math
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace

import numpy as np
import pytest

from hearthlens.llm import cells, embedding_duplicates
from hearthlens.llm.binary_codes import encode, error_bounds, estimate_cosines
from hearthlens.llm.cells import RESIDENT, VISITOR, Cells, Tiles
from hearthlens.llm.embedding_duplicates import embedding_duplicate_components
from hearthlens.workspace import create_small_df
from tests.builders import get_shuffle_file_sizes
from tests.llm.corpora import find_connected_components, add_conflicting_columns


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosines(rng, vectors, cosines):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def table(spark, rows):
    return add_conflicting_columns(
        create_small_df(
            spark, rows, "vec_id long, embedding array<double>"
        ).repartition(3)
    )


def brute_force_adjacency(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_cosine_estimates_are_unbiased_and_std_matches_error_bound():
    pair = np.array([[1, 0, 0], [0.9, math.sqrt(1 - 0.81), 0]])
    codes = [encode(pair, seed) for seed in range(1500)]
    errors = np.array(
        [
            estimate_cosines(pair_codes[:1], pair_codes[1:]).item() - 0.9
            for pair_codes in codes
        ]
    )
    z_scores = errors / np.array(
        [error_bounds(pair_codes[:1], 0.9, 1).item() for pair_codes in codes]
    )
    assert abs(errors.mean()) < 0.004
    assert z_scores.std() == pytest.approx(1, abs=0.07)


def test_points_probe_nearest_centroid_combinations(monkeypatch):
    monkeypatch.setattr(cells, "MAX_CENTRES", 6)
    points = encode(np.random.default_rng(0).normal(size=(300, 20)), 0)["query"]
    index = replace(Cells.fit(points, 200, seed=0), probes=17)
    first, second, third = (points @ centroids.T for centroids in index.codebooks)
    similarities = (
        third[:, :, None, None] + second[:, None, :, None] + first[:, None, None, :]
    ).reshape(300, -1)
    assert np.array_equal(
        index.visited(points), np.argsort(-similarities, kind="stable")[:, :17]
    )


def test_indexed_and_probing_points_share_one_bounded_tile_iff_in_same_cell():
    assigned_cells = np.repeat([0, 1], [500, 7])
    probed_cells = np.repeat([0, 1, 2], [900, 40, 5])
    tiles = Tiles(np.array([[500, 7, 0], [900, 40, 5]]), (50, 200))
    membership = []
    for side, cell_ids in [(RESIDENT, assigned_cells), (VISITOR, probed_cells)]:
        membership.append(np.zeros((len(cell_ids), tiles.count), int))
        np.add.at(membership[-1], tiles.of(side, cell_ids, np.arange(len(cell_ids))), 1)
    assert np.array_equal(
        membership[0] @ membership[1].T, assigned_cells[:, None] == probed_cells
    )
    assert (
        membership[0].sum(axis=0).max() < 75 and membership[1].sum(axis=0).max() < 250
    )


@pytest.mark.parametrize(
    ("tile_rows", "centres"),
    [(1024, 2048), (32, 2048), (32, 16)],
    ids=["few", "many", "pairs"],
)
def test_high_recall_and_no_false_positives_near_threshold(
    spark, monkeypatch, tile_rows, centres
):
    monkeypatch.setattr(cells, "MAX_CENTRES", centres)
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(1500, 64)))
    vectors = np.concatenate(
        [
            base_vectors,
            make_vectors_at_cosines(rng, base_vectors, rng.uniform(0.895, 0.905, 1500)),
        ]
    )
    result_df = embedding_duplicate_components(
        table(spark, enumerate(vectors.tolist())), tile_rows=tile_rows
    )
    degrees = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (degrees <= expected).all()
    assert degrees.sum() >= 0.99 * expected.sum() > 1000


def test_skewed_buckets_are_tiled_without_missing_or_duplicate_edges(spark):
    rng = np.random.default_rng(1)
    centroid = l2_normalize(rng.normal(size=(1, 40)))
    chain = [l2_normalize(rng.normal(size=(1, 40)))]
    for _ in range(20):
        chain.append(make_vectors_at_cosines(rng, chain[-1], np.array([0.93])))
    cluster = make_vectors_at_cosines(
        rng, centroid.repeat(150, axis=0), rng.uniform(0.88, 1, 150)
    )
    vectors = rng.permutation(
        np.concatenate(
            [cluster, centroid.repeat(60, axis=0), *chain, rng.normal(size=(100, 40))]
        )
    )
    adjacency = brute_force_adjacency(vectors)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = embedding_duplicate_components(
        table(spark, enumerate(vectors.tolist())), recall=1 - 1e-7, tile_rows=40
    )
    assert sorted(result_df.collect()) == [
        (n, adjacency[n].sum(), root, root == n) for n, root in roots.items()
    ]


def test_error_bounds_determine_which_pairs_are_rescored(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(400, 64)))
    df = table(
        spark,
        enumerate(
            np.concatenate(
                [
                    base_vectors,
                    make_vectors_at_cosines(rng, base_vectors, np.full(400, 0.9001)),
                ]
            ).tolist()
        ),
    )
    # With no error margin, an unbiased estimator misses about half of the pairs at the threshold.
    assert (
        160
        < embedding_duplicate_components(df, confidence=0).where("NOT kept").count()
        < 240
    )


def test_total_shuffle_size_is_small_multiple_of_input_size(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "short_lived_shuffles", nullcontext)
    vectors = np.random.default_rng(3).normal(size=(8000, 64)).astype(np.float32)
    df = create_small_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    existing_files = get_shuffle_file_sizes(spark)
    assert (
        embedding_duplicate_components(df, tile_rows=256).where("kept").count() == 8000
    )
    assert (
        0
        < sum(
            size
            for path, size in get_shuffle_file_sizes(spark).items()
            if path not in existing_files
        )
        < 4.5 * vectors.nbytes
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [math.inf, 1],
    ]
    valid_rows = [
        (10, [1, 2]),
        (10, [1, 2]),
        (11, [1e200, 2e200]),
        (12, [1e-200, 2e-200]),
        (13, [1, 2, 0]),
        (14, [-1, -2]),
    ]
    actual = embedding_duplicate_components(
        table(spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1, 2])])
    ).collect()
    singletons = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), 13, 14]]
    assert Counter(actual) == Counter(
        [*singletons, *((n, 3, 10, n == 10) for n in (10, 10, 11, 12))]
    )


def test_empty_input(spark):
    assert embedding_duplicate_components(table(spark, [])).collect() == []
