"""Test nearest-neighbour search against brute-force search on synthetic vectors."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthlens.llm import queries
from hearthlens.llm.dimension_scan import DimensionScan, distance_fraction_quantile
from hearthlens.llm.inverted_lists import InvertedLists, fit_centroids, nearest_centroid
from hearthlens.llm.vector_search import (
    IndexSettings,
    VectorIndex,
    build_index,
    nearest_neighbours,
)
from hearthlens.llm.vectors import l2_normalise
from tests.llm.corpora import create_embeddings_df

EXACT_SEARCH_OPTIONS = {"settings": IndexSettings(significance=0), "probes": 10**6}


def brute_force_search(vectors, query_ids, k):
    """Return the exact top-k ``(query_id, rank, vec_id, score)`` rows, given a mapping of id to vector."""
    ids, rows = np.array(sorted(vectors)), []
    matrix = np.array([vectors[vec_id] for vec_id in ids], float)
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [(query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)]
    return sorted(rows)


def search(spark, vectors, k, step=1, **options):
    df = create_embeddings_df(
        spark, [(vec_id, list(vector)) for vec_id, vector in vectors.items()]
    )
    result_df = nearest_neighbours(df.where(f"vec_id % {step} = 0"), df, k, **options)
    return sorted(map(tuple, result_df.collect()))


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(rng, num_rows, dimensions=48):
    return rng.normal(size=(30, dimensions))[
        rng.integers(30, size=num_rows)
    ] + 0.4 * rng.normal(size=(num_rows, dimensions))


@pytest.mark.parametrize("shape", ["unstructured", "clustered", "unequal lengths"])
def test_recall_is_high_and_scores_are_exact(spark, shape):
    rng = np.random.default_rng(0)
    matrix = (
        make_clustered_vectors(rng, 3000)
        if shape == "clustered"
        else rng.normal(size=(3000, 48))
    )
    vectors = dict(
        enumerate(
            matrix
            * (rng.lognormal(size=(3000, 1)) if shape == "unequal lengths" else 1)
        )
    )
    actual = search(spark, vectors, 10, step=6)
    expected = brute_force_search(vectors, range(0, 3000, 6), 10)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.93
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == (vectors[query_id] * vectors[vec_id]).sum()
        for query_id, _, vec_id, score in actual
    )


@pytest.mark.parametrize("tile_numbers", [2**22, 600])
def test_exhaustive_search_matches_brute_force_with_many_duplicates(
    spark, tile_numbers
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 20))
    matrix[::3], matrix[1:300:3] = matrix[0], matrix[1] + 1e-7 * rng.normal(
        size=(100, 20)
    )
    vectors = dict(enumerate(matrix))
    settings = IndexSettings(
        significance=0, block_dimensions=8, tile_numbers=tile_numbers
    )
    assert search(
        spark, vectors, 5, 7, settings=settings, probes=10**6
    ) == brute_force_search(vectors, range(0, 600, 7), 5)


def test_clustered_vectors_need_few_probes(spark):
    df = create_embeddings_df(
        spark,
        enumerate(make_clustered_vectors(np.random.default_rng(2), 3000).tolist()),
    )
    df = df.selectExpr("vec_id", "embedding AS vector")
    index = VectorIndex.build(df, 10, IndexSettings(max_fit_rows=1000))
    recalls = index.recall_by_probes(df.where("vec_id < 100").toArrow())
    assert (
        index.lists.sizes.sum() == 3000
        and recalls[-1] == 1
        and recalls[len(recalls) // 10] > 0.96
    )


def test_loaded_index_matches_brute_force_on_new_queries(spark, tmp_path):
    matrix = np.random.default_rng(7).normal(size=(320, 12))
    settings = IndexSettings(significance=0, seed=3)
    rows = list(enumerate(matrix.tolist()))
    indexed = dict(enumerate(matrix[:300]))
    build_index(create_embeddings_df(spark, rows[:300]), 4, settings=settings).save(
        str(tmp_path)
    )
    index = VectorIndex.load(spark, str(tmp_path))
    actual = sorted(
        map(
            tuple,
            index.neighbours(
                create_embeddings_df(spark, rows[300:]), probes=10**6
            ).collect(),
        )
    )
    assert actual == [
        row
        for query_id, vector in rows[300:]
        for row in brute_force_search(indexed | {query_id: vector}, [query_id], 4)
    ]
    assert index.settings == settings


def test_extended_index_matches_brute_force_and_can_overwrite_its_source_path(
    spark, tmp_path
):
    rng = np.random.default_rng(8)
    initial_vectors = dict(
        enumerate(rng.integers(-99, 99, size=(150, 6)).astype(float).tolist())
    )
    new_vectors = dict(
        enumerate(rng.normal(5, size=(100, 7)).tolist(), 200)
    ) | dict.fromkeys(range(-9, 0), initial_vectors[3] + [0.0])
    build_index(
        create_embeddings_df(spark, initial_vectors.items(), "float"),
        4,
        settings=EXACT_SEARCH_OPTIONS["settings"],
    ).save(str(tmp_path))
    incoming_df = create_embeddings_df(
        spark,
        [
            *new_vectors.items(),
            (200, new_vectors[200]),
            (5, [1e6]),
            (None, [1.0]),
            (400, None),
            (401, []),
        ],
    )
    VectorIndex.load(spark, str(tmp_path)).extended(incoming_df).extended(
        incoming_df.limit(0)
    ).save(str(tmp_path))
    vectors = {
        vec_id: vector + [0.0] for vec_id, vector in initial_vectors.items()
    } | new_vectors
    result_df = VectorIndex.load(spark, str(tmp_path)).neighbours(
        create_embeddings_df(spark, vectors.items()), probes=10**6
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        vectors, vectors, 4
    )


def test_loaded_index_pushes_down_probed_list_filter(spark, tmp_path, capsys):
    df = create_embeddings_df(
        spark, enumerate(make_clustered_vectors(np.random.default_rng(9), 600).tolist())
    )
    build_index(df, 3).save(str(tmp_path))
    VectorIndex.load(spark, str(tmp_path)).neighbours(
        df.where("vec_id = 0"), probes=6
    ).explain("formatted")
    assert "PushedFilters: [In(list, " in capsys.readouterr().out
    assert (np.diff(pq.read_table(tmp_path / "rows")["list"]) >= 0).all()


def test_single_probe_returns_k_neighbours_per_query(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(200, 8))))
    assert len(search(spark, vectors, 30, probes=1)) == 200 * 30


def test_scan_prunes_distant_candidates_early_and_keeps_true_neighbours():
    rng = np.random.default_rng(4)
    scan = DimensionScan.draw(256, 32, 0.01, seed=0)
    matrix = make_clustered_vectors(rng, 2000, 256)
    candidates = scan.prepare(np.arange(2000), matrix)
    scores = matrix[:200] @ matrix.T
    thresholds = np.sort(scores)[:, -20]
    first_block_pairs = DimensionScan(scan.rotation, scan.limits[:1]).survivors(
        candidates.take(slice(200)), thresholds, candidates
    )
    assert len(first_block_pairs[0]) < 0.05 * scores.size
    query_idx, candidate_idx = scan.survivors(
        candidates.take(slice(200)), thresholds, candidates
    )
    assert (
        scores[query_idx, candidate_idx] >= thresholds[query_idx]
    ).sum() >= 0.99 * 200 * 20 and len(query_idx) < 1.1 * 200 * 20


@pytest.mark.parametrize(("seen", "dimensions"), [(1, 2), (16, 64), (48, 64), (63, 64)])
def test_quantile_exceedance_rate_matches_significance_level(seen, dimensions):
    unit_vectors = l2_normalise(
        np.random.default_rng(5).normal(size=(100_000, dimensions))
    )
    exceeds_quantile = np.square(unit_vectors[:, :seen]).sum(
        axis=1
    ) > distance_fraction_quantile(seen, dimensions, 0.02)
    assert exceeds_quantile.mean() == pytest.approx(0.02, abs=0.002)


def test_skewed_list_is_split_across_shards():
    rng = np.random.default_rng(6)
    unit_vectors = l2_normalise(rng.normal(size=(9000, 8)))
    unit_vectors[:3000] = unit_vectors[0]
    centroids = fit_centroids(unit_vectors, 40, seed=0)
    lists = InvertedLists(
        centroids,
        np.bincount(nearest_centroid(unit_vectors, centroids), minlength=40),
        shard_rows=400,
    )
    shard_ids = lists.place(
        list_ids := nearest_centroid(unit_vectors, centroids), np.arange(9000)
    )
    first_shard, num_shards = lists.shards_of(list_ids)
    assert (
        np.bincount(shard_ids).max() < 900
        and ((first_shard <= shard_ids) & (shard_ids < first_shard + num_shards)).all()
    )


def test_edge_case_rows(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [-2.0, 0.0],
        4: [1e150, 1e150],
        5: [1e-200, 0.0],
        -6: [0.0, 3.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *(valid_vectors | {3: [-2.0]}).items(),
        (2, valid_vectors[2]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = create_embeddings_df(spark, rows)
    for options in ({}, EXACT_SEARCH_OPTIONS):
        actual = nearest_neighbours(df, df, 20, **options).collect()
        assert sorted(map(tuple, actual)) == brute_force_search(
            valid_vectors, valid_vectors, 20
        )


def test_empty_and_single_row_tables(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(*inputs, 3).collect() == []


def test_query_meets_recall_threshold(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    actual = queries.nearest_embeddings(spark, medium_dir)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = actual.collect()
    expected = brute_force_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.93
