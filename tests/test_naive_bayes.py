"""Tests for naive Bayes, using synthetic rows with hand-computed likelihoods."""

import math

import pytest

from hearthlens.models.dataset import Dataset
from hearthlens.models.naive_bayes import compute_class_statistics, log_odds_expression
from hearthlens.operators.encoding import Design
from hearthlens.workspace import create_small_df

_ = None
DESIGN = Design.of(["kind", "amount", "rarely_known"], {"kind": ["a", "b"]})
LABELLED_ROWS = [
    (1, [1.0, 2.0, 7.0]),
    (1, [1.0, 2.0, _]),
    (0, [1.0, 1.0, 1.0]),
    (0, [2.0, 2.0, 2.0]),
    (0, [_, 3.0, 3.0]),
]


def _predict_log_odds(spark, x, labelled=LABELLED_ROWS, smoothing=0.0):
    records = [(label, 1, values) for label, values in labelled] + [(_, 0, x)]
    data = Dataset(
        create_small_df(spark, records, "label int, fold int, x array<double>"),
        DESIGN,
        folds=1,
    )
    log_odds_expr = log_odds_expression(
        compute_class_statistics(data), DESIGN, data.folds, smoothing
    )
    return data.rows.where("fold = 0").selectExpr(log_odds_expr).first()[0]


@pytest.mark.parametrize(
    "x, smoothing, likelihood_ratio",
    [
        pytest.param(
            [_, _, 7.0], 0, 1, id="missing and rarely known predictors are skipped"
        ),
        pytest.param([1.0, _, _], 0, 1 / 0.5, id="shares are of the known values"),
        pytest.param([2.0, _, _], 0, 0.001 / 0.5, id="a share of zero is floored"),
        pytest.param([2.0, _, _], 1, 0.25 / 0.5, id="smoothing replaces the floor"),
        pytest.param([_, 2.0, _], 0, 1 / 0.001, id="a deviation of zero is floored"),
    ],
)
def test_log_odds(spark, x, smoothing, likelihood_ratio):
    assert _predict_log_odds(spark, x, smoothing=smoothing) == pytest.approx(
        math.log(2 / 3 * likelihood_ratio)
    )


def test_log_odds_is_null_when_a_class_is_missing(spark):
    assert _predict_log_odds(spark, [1.0, 2.0, 3.0], labelled=LABELLED_ROWS[2:]) is None
