"""Tests that streaming jobs match the batch result regardless of arrival order, restarts and replays."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthlens.streaming import (
    household_figures,
    monitors,
    results_sql,
    scoring,
    tables,
)
from hearthlens.streaming.tables import KeyedTable
from hearthlens.workspace import create_small_df
from tests.compare import assert_matches_sql

STREAM_CASES = [
    (monitors.stream_numeric_profile, "test_persons", results_sql.PERSON_PROFILE),
    (monitors.stream_confusion_matrix, "holdout_scores", results_sql.CONFUSION_MATRIX),
    (
        household_figures.stream_household_rollup,
        "train_persons",
        results_sql.HOUSEHOLD_ROLLUP,
    ),
    (
        household_figures.stream_revised_rollups,
        "person_revisions",
        results_sql.REVISED_ROLLUPS,
    ),
    (scoring.stream_score_households, "test_households", results_sql.HOUSEHOLD_SCORES),
]


def _setup_incremental_source(awkward_dir, tmp_path, table_name):
    """Copy the survey, replacing one table with an empty directory.

    Return the new data directory and a function that writes any of three random chunks of that table to it.
    """
    data_dir = shutil.copytree(
        awkward_dir,
        tmp_path / "data",
        ignore=shutil.ignore_patterns(f"{table_name}.parquet"),
    )
    (data_dir / f"{table_name}.parquet").mkdir()
    source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    chunks = np.array_split(
        np.random.default_rng(3).permutation(source_table.num_rows), 3
    )

    def write_chunks(*chunk_ids):
        for chunk_id in chunk_ids:
            pq.write_table(
                source_table.take(chunks[chunk_id]),
                data_dir / f"{table_name}.parquet/{chunk_id}.parquet",
            )

    return str(data_dir), write_chunks


@pytest.mark.parametrize(
    "job, name, sql", STREAM_CASES, ids=[job.__name__ for job, *_ in STREAM_CASES]
)
def test_out_of_order_input_matches_batch_result_across_restart(
    spark, awkward_dir, tmp_path, job, name, sql
):
    data_dir, write_chunks = _setup_incremental_source(awkward_dir, tmp_path, name)
    for chunk_ids in ([0], [1, 2]):
        write_chunks(*chunk_ids)
        assert_matches_sql(
            job(spark, data_dir, str(tmp_path / "out"), files_per_batch=1),
            sql,
            data_dir,
        )


def test_batch_replay_is_idempotent_after_post_write_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data_dir, write_chunks = _setup_incremental_source(
        awkward_dir, tmp_path, "person_revisions"
    )
    write_chunks(0, 1, 2)
    monkeypatch.setattr(tables, "VERSIONS_PER_SNAPSHOT", 2)
    original_update = KeyedTable.update

    def update_then_fail(table, version, *args, **kwargs):
        keys = original_update(table, version, *args, **kwargs)
        assert version != 2, "a made-up crash"
        return keys

    def run_stream():
        return household_figures.stream_revised_rollups(
            spark, data_dir, str(tmp_path / "out"), files_per_batch=1
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="a made-up crash"
    ):
        patch.setattr(KeyedTable, "update", update_then_fail)
        run_stream()
    assert_matches_sql(run_stream(), results_sql.REVISED_ROLLUPS, data_dir)


def test_deleted_keys_stay_deleted_across_snapshots_until_reinserted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), "id string, n int", ["id"])
    steps = [
        ({"a": 1, "b": 1, "c": 1}, {"a": 1, "b": 1, "c": 1}),
        ({"a": None, "b": 2}, {"b": 2, "c": 1}),
        ({"b": None}, {"c": 1}),
        ({"a": 5}, {"a": 5, "c": 1}),
    ]
    for version, (changes, expected) in enumerate(steps):
        table.update(
            version,
            create_small_df(spark, changes.items(), table.schema),
            removed="n IS NULL",
        )
        assert sorted(table.current().collect()) == sorted(expected.items())
