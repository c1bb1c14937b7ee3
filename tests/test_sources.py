"""Tests for file readers and writers. All test data is synthetic."""

import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from hearthlens.sources.sinks import write_predictions, write_report
from hearthlens.sources.tables import read_csv, read_survey
from hearthlens.workspace import fingerprint_paths, create_small_df
from tests.compare import assert_same_rows, read_csv_lines


def test_read_survey_returns_same_rows_from_csv_and_parquet(spark, small_dir, tmp_path):
    for name in ("train_households", "train_persons"):
        pyarrow.csv.write_csv(
            pq.read_table(f"{small_dir}/{name}.parquet"), tmp_path / f"{name}.csv"
        )
    for csv_df, parquet_df in zip(
        *(
            read_survey(spark, data_dir, "train")
            for data_dir in (str(tmp_path), small_dir)
        )
    ):
        assert_same_rows(csv_df.toArrow(), parquet_df.toArrow())


def test_report_round_trips_with_inferred_schema(spark, tmp_path):
    report_df = create_small_df(
        spark, [('b, "c"', None), ("a", 1.5)], "name string, value double"
    )
    write_report(report_df, str(tmp_path), ["name"], {"value": "Value"})
    assert read_csv_lines(tmp_path) == ["name,Value", "a,1.5", '"b, ""c""",NA']
    assert_same_rows(
        read_csv(spark, str(tmp_path)).toDF(*report_df.columns).toArrow(),
        report_df.toArrow(),
    )


def test_write_report_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_report(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    fingerprints = []
    for name, text in (("a", "1"), ("a", "12"), ("b", "1")):
        (tmp_path / name).write_text(text)
        fingerprints.append(fingerprint_paths(spark, [str(tmp_path)]))
    assert len(set(fingerprints)) == 3
    assert fingerprint_paths(spark, [str(tmp_path)]) == fingerprints[-1]


def test_write_predictions_supports_quote_all(spark, tmp_path):
    predictions_df = create_small_df(spark, [("007", 1)], "id string, prediction int")
    write_predictions(predictions_df, str(tmp_path), "Pobre", quote_all=True)
    assert read_csv_lines(tmp_path) == ['"id","Pobre"', '"007","1"']
