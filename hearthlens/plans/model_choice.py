"""Cross-validated model selection across model families or over custom predictors and hyperparameter grids."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from hearthlens.functions.expressions import as_columns, is_in
from hearthlens.functions.scores import classify, exact_mean
from hearthlens.models.dataset import FINAL_FOLD, ROW_COLUMNS, Dataset
from hearthlens.models.logistic import LogisticSetting, fit_logistic
from hearthlens.models.trees.bins import DEFAULT_BINS, BinnedData, bin_rows
from hearthlens.models.trees.boosting import MAX_TRAINING_ROWS, Boosting
from hearthlens.models.trees.forest import Forests, ForestSetting
from hearthlens.models.validation import (
    METRICS,
    best_by_metric,
    compare_candidates,
    compute_fold_metrics,
)
from hearthlens.operators.columns import union_tables
from hearthlens.plans.bayes_models import naive_bayes_scores
from hearthlens.plans.boosted_models import REGULARISED, regularised_method
from hearthlens.plans.linear_models import CHOSEN_ELASTIC_NET
from hearthlens.plans.model_data import (
    DEFAULT_SEED,
    PREDICTORS,
    PredictorSet,
    build_prediction_dataset,
)
from hearthlens.plans.outputs import JobOutputs
from hearthlens.workspace import run_concurrently, materialize, create_small_df

# Default predictors and hyperparameter grid for ``tune_custom_model``.
CUSTOM_PREDICTORS = tuple(
    "costo_vivienda hacinamiento tasa_dependencia prop_informal clase educ_jefe regimen_subsidiado num_ocupados".split()
)
CUSTOM_ALPHAS = (0.0, 0.25, 0.5, 0.75, 1.0)
CUSTOM_PENALTIES = tuple(10 ** (-6 + 4 * step / 9) for step in range(10))

FOREST_MTRY = 4

_COMMON_METRICS = (
    "auc",
    "pr_auc",
    "log_loss",
    "accuracy",
    "kappa",
    "precision",
    "recall",
)
_FAMILY_METRICS = (*_COMMON_METRICS, "f1")
_CANDIDATE_METRICS = (
    *_COMMON_METRICS,
    "specificity",
    "npv",
    "detection_rate",
    "balanced_accuracy",
    "f1",
)

# Takes the folds to hold out and returns their rows with a ``scores`` column.
FamilyScorer = Callable[[Sequence[int]], DataFrame]


def _test_predictions(scores: DataFrame) -> DataFrame:
    return scores.selectExpr(
        "id", f"nvl({classify('scores[0]', 0.5)}, 0) AS prediction"
    )


def _build_family_scorers(
    data: Dataset, binned: BinnedData, trees: int, seed: int, max_training_rows: int
) -> dict[str, FamilyScorer]:
    def score_logistic(setting: LogisticSetting, folds: Sequence[int]) -> DataFrame:
        return fit_logistic(data, [setting], folds).score(data.rows)

    def score_naive_bayes(folds: Sequence[int]) -> DataFrame:
        scored_df = naive_bayes_scores(data).where(is_in("fold", folds))
        return scored_df.selectExpr(
            *ROW_COLUMNS, "array(1 / (1 + exp(-log_odds))) AS scores"
        )

    def score_forest(folds: Sequence[int]) -> DataFrame:
        filtered_data = replace(
            binned,
            rows=binned.rows.where(f"fold != {FINAL_FOLD} OR {is_in('fold', folds)}"),
        )
        votes_df = Forests(
            filtered_data,
            [ForestSetting(FOREST_MTRY, fold) for fold in folds],
            trees,
            seed,
        ).held_out()
        return votes_df.where(is_in("fold", folds)).select(*ROW_COLUMNS, "scores")

    def score_boosting(folds: Sequence[int]) -> DataFrame:
        booster = Boosting(
            binned, [REGULARISED], folds, seed, regularised_method(max_training_rows)
        )
        held_out = booster.grow_to([trees])
        if FINAL_FOLD not in folds:
            return held_out
        scored_df = booster.final_model().score(
            binned.rows.where(f"fold = {FINAL_FOLD}")
        )
        return scored_df.selectExpr(*ROW_COLUMNS, "array(score) AS scores")

    return {
        "boosting": score_boosting,
        "elastic_net": partial(score_logistic, CHOSEN_ELASTIC_NET),
        "forest": score_forest,
        "logistic": partial(score_logistic, LogisticSetting()),
        "naive_bayes": score_naive_bayes,
    }


def select_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: int = 500,
    max_bins: int = DEFAULT_BINS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Cross-validate five model families on the same S16 rows and folds, and write the predictions of the best by F1.

    The forest and boosting models use ``trees`` trees and discretize numeric features into at most ``max_bins`` bins.
    Boosting uses at most ``max_training_rows`` households to find splits.
    """
    data = build_prediction_dataset(spark, data_dir, "S16", seed)
    scorers = _build_family_scorers(
        data, bin_rows(data, max_bins), trees, seed, max_training_rows
    )

    def cross_validate(scorer: FamilyScorer) -> tuple[DataFrame, DataFrame]:
        scores = materialize(scorer(list(data.validation_folds)))
        return scores, materialize(compute_fold_metrics(scores).drop("candidate"))

    cv_results = run_concurrently(
        spark, *(partial(cross_validate, scorer) for scorer in scorers.values())
    )
    held_out, fold_metrics = (
        union_tables(dict(zip(scorers, tables)), "family")
        for tables in zip(*cv_results)
    )
    mean_metrics = fold_metrics.groupBy("family").agg(
        *as_columns({name: exact_mean(name) for name in _FAMILY_METRICS})
    )
    metrics_by_family = dict.fromkeys(scorers, [None] * len(_FAMILY_METRICS)) | {
        name: values for name, *values in mean_metrics.collect()
    }
    best_family = list(metrics_by_family)[
        best_by_metric(
            {"f1": [values[-1] for values in metrics_by_family.values()]}, "f1"
        )
    ]
    with JobOutputs(spark, data_dir, output_dir, "best_model") as outputs:
        probabilities = held_out.selectExpr(
            "family", "id", "fold", "label AS pobre", "scores[0] AS probability"
        )
        outputs.table("held_out", probabilities)
        outputs.report(
            "fold_metrics",
            fold_metrics.select("family", "fold", *METRICS),
            ["family", "fold"],
        )
        outputs.predictions(
            "predictions",
            _test_predictions(scorers[best_family]([FINAL_FOLD])),
            "pobre",
        )
    training_rows = data.labelled.count()
    rows = [
        (name, training_rows, *values, name == best_family)
        for name, values in metrics_by_family.items()
    ]
    metrics_schema = ", ".join(f"{name} double" for name in _FAMILY_METRICS)
    return create_small_df(
        spark,
        rows,
        f"family string, training_rows bigint, {metrics_schema}, is_best boolean",
    )


def tune_custom_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictors: Sequence[str] = CUSTOM_PREDICTORS,
    alphas: Sequence[float] = CUSTOM_ALPHAS,
    penalties: Sequence[float] = CUSTOM_PENALTIES,
    metric: str = "f1",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune an elastic net on the given predictors and grid, write test predictions, and return metrics per candidate.

    The best candidate maximizes ``metric``, or minimizes it in the case of ``log_loss``.
    """
    if unknown := [name for name in predictors if name not in PREDICTORS]:
        raise ValueError(f"Unknown predictors: {', '.join(unknown)}.")
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric}. Choose from {', '.join(METRICS)}.")
    grid = [
        LogisticSetting(float(alpha), float(penalty))
        for alpha, penalty in sorted(product(alphas, penalties))
    ]
    if not (
        predictors
        and grid
        and all(0 <= setting.alpha <= 1 and setting.penalty >= 0 for setting in grid)
    ):
        raise ValueError(
            "Give at least one predictor, one alpha from 0 to 1 and one penalty of 0 or more."
        )

    data = build_prediction_dataset(
        spark, data_dir, PredictorSet(tuple(dict.fromkeys(predictors))), seed
    )
    scores = materialize(
        fit_logistic(data, grid, data.validation_folds).score(data.rows)
    )
    mean_metrics = compare_candidates(scores, len(grid))
    best_index = best_by_metric(mean_metrics, metric)
    final_model = fit_logistic(data, [grid[best_index]], [FINAL_FOLD])
    with JobOutputs(spark, data_dir, output_dir, "custom_model") as outputs:
        outputs.table(
            "held_out",
            scores.selectExpr(
                "id", "fold", "label AS pobre", f"scores[{best_index}] AS probability"
            ),
        )
        outputs.report("coefficients", final_model.effects(spark))
        outputs.predictions(
            "predictions", _test_predictions(final_model.score(data.rows)), "pobre"
        )
    training_rows = scores.count()
    rows = [
        (
            index + 1,
            alpha,
            penalty,
            training_rows,
            *(mean_metrics[name][index] for name in _CANDIDATE_METRICS),
            index == best_index,
        )
        for index, (alpha, penalty, _) in enumerate(grid)
    ]
    metrics_schema = ", ".join(f"{name} double" for name in _CANDIDATE_METRICS)
    schema = f"candidate int, alpha double, lambda double, training_rows bigint, {metrics_schema}, is_best boolean"
    return create_small_df(spark, rows, schema)
