"""Tests that random forests avoid materializing unnecessary intermediate data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from hearthlens.models.trees.bins import bin_rows
from hearthlens.models.trees.splitting import Draws
from hearthlens.operators.arrays import to_list_array
from hearthlens.plans.ensemble_reports import forest_error_curve
from tests.builders import SyntheticSample


@pytest.fixture(scope="module")
def binned(spark):
    return bin_rows(SyntheticSample(spark, rows=1500, copies=900).data, max_bins=8)


def test_error_curve_does_not_checkpoint_a_row_per_household_and_forest_size(
    spark, small_dir, monkeypatch
):
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[-1],
    )
    curve = forest_error_curve(spark, small_dir, sizes=[10, 20, 30]).collect()
    assert len(curve) == 3 and checkpointed_dfs[-1].count() <= max(
        row.households for row in curve
    )
