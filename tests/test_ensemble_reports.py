"""Tests for the ensemble error curve and permutation importance reports, run with their full settings."""

import numpy as np
import pytest

from hearthlens.models.trees.bins import bin_rows
from hearthlens.plans.ensemble_reports import (
    FOREST_SIZES,
    ensemble_permutation_importance,
    forest_error_curve,
)
from hearthlens.plans.model_data import PREDICTOR_SETS
from tests.builders import SyntheticSample


@pytest.fixture(scope="module")
def binned(spark):
    """Return a binned sample in which a third of the rows have identical predictor values."""
    return bin_rows(SyntheticSample(spark, rows=600, copies=200).data, max_bins=32)


@pytest.mark.slow
def test_oob_error_decreases_then_plateaus(spark, medium_dir):
    curve = (
        forest_error_curve(spark, medium_dir).toPandas().set_index("trees").sort_index()
    )
    assert (
        tuple(curve.index) == FOREST_SIZES and curve.households.is_monotonic_increasing
    )
    assert curve.households[1] / curve.households[500] == pytest.approx(
        1 / np.e, abs=0.03
    )
    assert (
        curve.oob_error[1]
        > curve.oob_error[500]
        == pytest.approx(curve.oob_error[300], abs=0.01)
    )
    assert curve.auc[1] < curve.auc[25] < curve.auc[500]


@pytest.mark.slow
def test_permutation_importance_ranks_housing_cost_above_head_age(spark, medium_dir):
    result = ensemble_permutation_importance(spark, medium_dir).toPandas()
    for model in ("forest", "boosting"):
        ranking = (
            result[result.model == model].sort_values("position").set_index("variable")
        )
        assert (
            sorted(ranking.index) == sorted(PREDICTOR_SETS["S7"].predictors)
            and ranking.importance.is_monotonic_decreasing
        )
        assert (
            ranking.auc.between(0.75, 0.96).all()
            and (ranking.importance == ranking.auc - ranking.scrambled_auc).all()
        )
        assert ranking.importance.costo_vivienda > ranking.importance.edad_jefe
