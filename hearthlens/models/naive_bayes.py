"""Naive Bayes over categories and numbers together. Missing predictors are skipped, in fitting and scoring.

The model is one aggregate table, and scoring is a SQL expression, so it also runs on streams.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from hearthlens.functions.expressions import as_columns, is_in, sql_literals
from hearthlens.models.dataset import Dataset
from hearthlens.operators.encoding import Design
from hearthlens.workspace import collect_bounded

# Replaces a probability or standard deviation of zero.
PROBABILITY_FLOOR = 0.001

# One predictor's statistics over one fit's training set: a list of aggregate rows for each class.
_StatsByClass = Sequence[Sequence[Row]]


def compute_class_statistics(data: Dataset) -> DataFrame:
    """Aggregate by fold, class and predictor: the count ``n`` per level position if categorical, or moments if numeric.

    An extra constant predictor is appended to count the rows in each class.
    """
    agg_exprs = {
        "n": "count(*)",
        "mean": "avg(value)",
        "variance": "var_pop(value)",
        "low": "min(value)",
        "high": "max(value)",
    }
    return (
        data.labelled.selectExpr(
            "fold", "label", "posexplode(concat(x, array(1D))) AS (predictor, value)"
        )
        .where("value IS NOT NULL")
        .selectExpr(
            "*",
            f"IF({is_in('predictor', data.design.categories)}, int(value), NULL) AS position",
        )
        .groupBy("fold", "label", "predictor", "position")
        .agg(*as_columns(agg_exprs))
    )


def _row_count(cells: Sequence[Row]) -> int:
    return sum(cell.n for cell in cells)


def _has_enough_rows(class_stats: _StatsByClass) -> bool:
    return min(map(_row_count, class_stats)) >= 2


def _level_likelihoods(
    cells: Sequence[Row], num_levels: int, smoothing: float
) -> np.ndarray:
    smoothed_counts = (
        np.bincount(
            [cell.position for cell in cells],
            [cell.n for cell in cells],
            num_levels + 1,
        )
        + smoothing
    )
    return np.where(
        smoothed_counts > 0,
        smoothed_counts / (_row_count(cells) + num_levels * smoothing),
        PROBABILITY_FLOOR,
    )


def _level_log_ratios(
    class_stats: _StatsByClass, num_levels: int, smoothing: float
) -> list[float]:
    """Return the log-likelihood ratio at each level position, where position 0 represents an unknown level."""
    if not _has_enough_rows(class_stats):
        return [0.0] * (num_levels + 1)
    negative, positive = (
        _level_likelihoods(cells, num_levels, smoothing) for cells in class_stats
    )
    return np.log(positive / negative).tolist()


def _gaussian_params(cells: Sequence[Row]) -> list[float]:
    """Return the mean and sample standard deviation of a class, merged from its per-fold statistics."""
    if min(cell.low for cell in cells) == max(cell.high for cell in cells):
        return [cells[0].low, PROBABILITY_FLOOR]
    mean = math.fsum(cell.n * cell.mean for cell in cells) / _row_count(cells)
    sum_of_squares = math.fsum(
        cell.n * (cell.variance + (cell.mean - mean) ** 2) for cell in cells
    )
    return [mean, math.sqrt(sum_of_squares / (_row_count(cells) - 1))]


def _gaussian_params_by_class(class_stats: _StatsByClass) -> list[float]:
    """Return each class's mean and standard deviation, or identical values that cancel out if there are too few rows."""
    return (
        _gaussian_params(class_stats[0]) + _gaussian_params(class_stats[1])
        if _has_enough_rows(class_stats)
        else [0.0, 1.0, 0.0, 1.0]
    )


def _prior_log_odds(class_stats: _StatsByClass) -> list[float | None]:
    negatives, positives = map(_row_count, class_stats)
    return [math.log(positives / negatives) if positives and negatives else None]


def log_odds_expression(
    stats_df: DataFrame, design: Design, folds: int, smoothing: float = 0.0
) -> str:
    """Build a SQL expression over ``x`` and ``fold`` for the log-odds of the positive class.

    The expression is null if a class has no rows. ``smoothing`` is added to the count of every level.
    """
    cells_per_class = len(design.predictors) + 1 + sum(map(len, design.levels.values()))
    cells = defaultdict(list)
    for cell in collect_bounded(
        stats_df, 2 * folds * cells_per_class, "naive Bayes statistics"
    ):
        cells[cell.predictor, cell.label].append(cell)

    def get_training_stats(predictor: int) -> list[_StatsByClass]:
        return [
            [
                [cell for cell in cells[predictor, label] if cell.fold != held_out_fold]
                for label in (0, 1)
            ]
            for held_out_fold in range(folds + 1)
        ]

    def build_fold_lookup(
        params_by_fold: Sequence[Sequence[float | None]], index: str | int
    ) -> str:
        values = sql_literals(
            value for fold_params in params_by_fold for value in fold_params
        )
        return f"double(array({values})[fold * {len(params_by_fold[0])} + {index}])"

    term_exprs = [
        build_fold_lookup(
            [
                _prior_log_odds(class_stats)
                for class_stats in get_training_stats(len(design.predictors))
            ],
            0,
        )
    ]
    for index, name in enumerate(design.predictors):
        if name in design.levels:
            log_ratios = [
                _level_log_ratios(class_stats, len(design.levels[name]), smoothing)
                for class_stats in get_training_stats(index)
            ]
            term_expr = build_fold_lookup(log_ratios, f"int(x[{index}])")
        else:
            gaussian_params = [
                _gaussian_params_by_class(class_stats)
                for class_stats in get_training_stats(index)
            ]
            mean0, sd0, mean1, sd1 = (
                build_fold_lookup(gaussian_params, param_index)
                for param_index in range(4)
            )
            squared_z_diff = f"pow((x[{index}] - {mean0}) / {sd0}, 2) - pow((x[{index}] - {mean1}) / {sd1}, 2)"
            term_expr = f"ln({sd0} / {sd1}) + ({squared_z_diff}) / 2"
        term_exprs.append(f"coalesce({term_expr}, 0)")
    return " + ".join(term_exprs)
