"""Test the end-to-end workflow's outputs, input validation and resumption after an interruption."""

import shutil

import pyarrow.parquet as pq
import pytest
from hearthlens.plans import preparation, workflow
from hearthlens.plans.linear_models import elastic_net_predictions
from hearthlens.plans.workflow_sql import STORED_ROW_COUNTS
from tests.compare import assert_matches_sql, read_csv_lines


class SimulatedInterruption(Exception):
    """Raised to simulate an interrupted workflow run."""


def _interrupt(*_):
    raise SimulatedInterruption


def test_missing_column_fails_before_writing_output(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    pq.write_table(
        pq.read_table(data_dir / "test_persons.parquet").drop(["p6210"]),
        data_dir / "test_persons.parquet",
    )
    with pytest.raises(ValueError, match="test_persons lacks the columns p6210"):
        workflow.survey_to_predictions(spark, str(data_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_interrupted_run_resumes_from_persisted_feature_tables(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_workflow(**options):
        return workflow.survey_to_predictions(
            spark, awkward_dir, str(tmp_path), **options
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(workflow, "predict_with_elastic_net", _interrupt)
        run_workflow()
    monkeypatch.setattr(preparation, "household_features", _interrupt)
    assert_matches_sql(run_workflow(), STORED_ROW_COUNTS, awkward_dir)

    monkeypatch.setattr(workflow, "predict_with_elastic_net", _interrupt)
    assert_matches_sql(run_workflow(), STORED_ROW_COUNTS, awkward_dir)
    with pytest.raises(SimulatedInterruption):
        run_workflow(seed=1)

    assert (
        read_csv_lines(tmp_path / "numeric_profile/test")[0]
        == "Variable,Min,Mean,Max,NA_count,NA_percent"
    )
    assert (
        read_csv_lines(tmp_path / "job_types")[0]
        == "age_group,P6430,count,total,porcentaje"
    )
    expected_rows = (
        elastic_net_predictions(spark, awkward_dir).where("split = 'test'").collect()
    )
    header, *written_lines = read_csv_lines(tmp_path / "elastic_net/tuned_predictions")
    assert (header, sorted(written_lines)) == (
        "id,pobre",
        sorted(f"{row.id},{row.tuned_prediction}" for row in expected_rows),
    )
