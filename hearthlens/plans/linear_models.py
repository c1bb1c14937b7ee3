"""Validation, tuning and prediction jobs for logistic regression, elastic net and discriminant analysis."""

from collections.abc import Callable
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from hearthlens.functions.expressions import literal, to_select_exprs
from hearthlens.functions.scores import classify
from hearthlens.models.dataset import FINAL_FOLD, ROW_COLUMNS, Dataset
from hearthlens.models.discriminant import (
    linear_discriminant_scores,
    quadratic_discriminant_scores,
)
from hearthlens.models.logistic import LogisticSetting, fit_logistic
from hearthlens.models.neighbours.smote import rebalanced
from hearthlens.models.selection import recursive_feature_elimination
from hearthlens.models.validation import (
    best_candidate,
    compare_candidates,
    compute_mean_metrics,
)
from hearthlens.operators.curves import closest_to_corner
from hearthlens.operators.encoding import Design
from hearthlens.operators.thresholds import best_by_f1, sweep_thresholds
from hearthlens.plans.model_data import (
    DEFAULT_SEED,
    format_split_results,
    build_prediction_dataset,
    prepare_model_data,
    stratified_strategy,
    build_validation_dataset,
)
from hearthlens.plans.outputs import JobOutputs
from hearthlens.workspace import run_concurrently, materialize, create_small_df

ELASTIC_NET = "elastic_net"
TUNED_PREDICTIONS = "tuned_predictions"

# Elastic net hyperparameters used for predictions, followed by the search grids.
CHOSEN_ELASTIC_NET = LogisticSetting(alpha=0.45, penalty=1e-4)
GRID_ALPHAS = tuple(0.25 + 0.05 * step for step in range(7))
GRID_PENALTIES = tuple(10 ** (-6 + 2 * step / 19) for step in range(20))
REBALANCED_GRID = tuple(
    LogisticSetting(*pair) for pair in product((0.1, 0.55, 1.0), (5e-4, 5e-3, 5e-2))
)
ELIMINATION_SIZES = (5, 10, 15, 20, 25, 30)
ELIMINATION_FOLDS = 10

_IS_TEST = "split = 'test'"


def select_candidate_score(scores: DataFrame, candidate: int = 0) -> DataFrame:
    """Select one candidate's score as the ``score`` column, replacing NaN with null."""
    return scores.selectExpr(*ROW_COLUMNS, f"nanvl(scores[{candidate}], NULL) AS score")


def tune_threshold(scores: DataFrame, outputs: JobOutputs) -> float:
    """Return the threshold that maximizes held-out F1, or 0.5 if F1 is undefined.

    Also reports the threshold sweep and the threshold closest to the top-left corner of the ROC curve.
    """
    held_out = scores.where(f"fold != {FINAL_FOLD}")

    def find_best_threshold() -> float:
        sweep_df = materialize(sweep_thresholds(held_out, []))
        outputs.report("threshold_sweep", sweep_df, ["step"])
        best_row = best_by_f1(sweep_df, []).first()
        return best_row.threshold if best_row else 0.5

    threshold, roc_corner_df = run_concurrently(
        scores.sparkSession,
        find_best_threshold,
        lambda: closest_to_corner(held_out, []),
    )
    outputs.report("closest_to_corner", roc_corner_df)
    return threshold


def logistic_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate unregularized logistic regression on S13, refit it, and write test predictions."""
    data = build_prediction_dataset(spark, data_dir, "S13", seed)
    models = fit_logistic(data)
    scores = materialize(models.score(data.rows))
    result = format_split_results(
        select_candidate_score(scores),
        "score AS probability",
        f"{classify('score', 0.5)} AS prediction",
    )
    with JobOutputs(spark, data_dir, output_dir, "logistic") as outputs:
        outputs.report(
            "mean_fold_metrics", compute_mean_metrics(scores).drop("candidate")
        )
        outputs.report("coefficients", models.effects(spark))
        outputs.predictions("predictions", result.where(_IS_TEST), "pobre")
    return result


def predict_with_elastic_net(data: Dataset, outputs: JobOutputs) -> DataFrame:
    """Fit the chosen elastic net and write predictions at 0.5 and at a threshold tuned on the held-out scores."""
    spark = data.rows.sparkSession
    models = fit_logistic(data, [CHOSEN_ELASTIC_NET])
    scores = materialize(select_candidate_score(models.score(data.rows)))
    with outputs:
        threshold = literal(tune_threshold(scores, outputs))
        columns = {
            "probability": "score",
            "prediction": classify("score", 0.5),
            "cut": threshold,
            "tuned_prediction": classify("score", threshold, inclusive=True),
        }
        result = format_split_results(scores, *to_select_exprs(columns))
        outputs.report("coefficients", models.effects(spark))
        outputs.predictions("predictions", result.where(_IS_TEST), "pobre")
        outputs.predictions(
            TUNED_PREDICTIONS, result.where(_IS_TEST), "pobre", "tuned_prediction"
        )
    return result


def elastic_net_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score held-out and test rows with the chosen S16 elastic net, classifying at 0.5 and at a tuned threshold."""
    data = build_prediction_dataset(spark, data_dir, "S16", seed)
    return predict_with_elastic_net(
        data, JobOutputs(spark, data_dir, output_dir, ELASTIC_NET)
    )


def smote_elastic_net_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune an elastic net and its threshold on S16, applying SMOTE within each fit, and write predictions."""
    balanced_data = rebalanced(
        build_prediction_dataset(spark, data_dir, "S16", seed), seed
    )
    models = fit_logistic(balanced_data, REBALANCED_GRID)
    all_scores = materialize(models.score(balanced_data.rows))
    f1_scores = compare_candidates(all_scores, len(REBALANCED_GRID))["f1"]
    best_index = best_candidate(f1_scores)
    scores = select_candidate_score(all_scores, best_index)
    with JobOutputs(spark, data_dir, output_dir, "smote_elastic_net") as outputs:
        threshold = literal(tune_threshold(scores, outputs))
        columns = {
            "alpha": literal(REBALANCED_GRID[best_index].alpha),
            "lambda": literal(REBALANCED_GRID[best_index].penalty),
            "probability": "score",
            "cut": threshold,
            "prediction": classify("score", threshold, inclusive=True),
        }
        result = format_split_results(scores, *to_select_exprs(columns))
        candidates = [
            (setting.alpha, setting.penalty, f1)
            for setting, f1 in zip(REBALANCED_GRID, f1_scores)
        ]
        outputs.report(
            "candidates",
            create_small_df(
                spark, candidates, "alpha double, lambda double, f1 double"
            ),
        )
        outputs.report("coefficients", models.effects(spark, best_index))
        outputs.predictions("predictions", result.where(_IS_TEST), "pobre")
    return result


def logistic_model_comparison(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare cross-validated metrics of unregularized logistic regression on predictor sets ALL, S13 and S16."""
    predictor_sets = ("ALL", "S13", "S16")
    metrics = ("auc", "accuracy", "kappa", "precision", "recall", "f1")
    model_data = prepare_model_data(
        spark, data_dir, predictor_sets, stratified_strategy(seed)
    )

    def cross_validate(predictor_set: str) -> tuple:
        data = model_data.dataset(predictor_set)
        mean_metrics = compare_candidates(
            fit_logistic(data, folds=data.validation_folds).score(data.rows), 1
        )
        return (
            predictor_set,
            data.rows.count(),
            *(mean_metrics[metric][0] for metric in metrics),
        )

    rows = run_concurrently(
        spark, *(partial(cross_validate, name) for name in predictor_sets)
    )
    schema = "predictor_set string, training_rows bigint, " + ", ".join(
        f"{metric} double" for metric in metrics
    )
    return create_small_df(spark, rows, schema)


def elastic_net_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid-search 140 elastic net settings on S16 by cross-validated F1, refit the best, and write its coefficients."""
    grid_indices = list(product(range(len(GRID_ALPHAS)), range(len(GRID_PENALTIES))))
    grid = [LogisticSetting(GRID_ALPHAS[i], GRID_PENALTIES[j]) for i, j in grid_indices]
    data = build_validation_dataset(spark, data_dir, "S16", seed)
    mean_metrics = compare_candidates(
        fit_logistic(data, grid, data.validation_folds).score(data.rows), len(grid)
    )
    best_index = best_candidate(
        mean_metrics["f1"], lambda index: (-grid[index].penalty, grid[index].alpha)
    )
    with JobOutputs(spark, data_dir, output_dir, "elastic_net_search") as outputs:
        outputs.report(
            "coefficients",
            fit_logistic(data, [grid[best_index]], [FINAL_FOLD]).effects(spark),
        )
    rows = [
        (
            *grid_indices[index],
            alpha,
            penalty,
            *(mean_metrics[name][index] for name in ("auc", "accuracy", "f1")),
            index == best_index,
        )
        for index, (alpha, penalty, _) in enumerate(grid)
    ]
    settings_schema = "alpha_step int, lambda_step int, alpha double, lambda double"
    return create_small_df(
        spark,
        rows,
        f"{settings_schema}, auc double, accuracy double, f1 double, is_best boolean",
    )


def logistic_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select logistic regression terms by recursive feature elimination and write the refitted coefficients."""
    data = prepare_model_data(
        spark, data_dir, ["ALL"], stratified_strategy(seed, ELIMINATION_FOLDS)
    ).dataset("ALL")
    data = data.with_design(
        Design.of(data.design.predictors, data.design.levels, all_levels_of=["clase"])
    )
    ranked_terms, models = recursive_feature_elimination(data, ELIMINATION_SIZES)
    f1_scores = compare_candidates(models.score(data.rows), len(ELIMINATION_SIZES))[
        "f1"
    ]
    best_index = best_candidate(f1_scores)
    with JobOutputs(spark, data_dir, output_dir, "logistic_elimination") as outputs:
        outputs.report(
            "coefficients", models.effects(spark, best_index).where("coefficient != 0")
        )
    rows = [
        (size, f1_scores[index], "|".join(ranked_terms[:size]), index == best_index)
        for index, size in enumerate(ELIMINATION_SIZES)
    ]
    return create_small_df(
        spark, rows, "size int, f1 double, terms string, is_best boolean"
    )


def _validate_discriminant(
    data: Dataset, score_fn: Callable[[Dataset], DataFrame], outputs: JobOutputs
) -> DataFrame:
    scores = materialize(score_fn(data))
    with outputs:
        outputs.report(
            "mean_fold_metrics", compute_mean_metrics(scores).drop("candidate")
        )
    columns = {
        "pobre": "label",
        "probability": "score",
        "prediction": classify("score", 0.5),
    }
    return select_candidate_score(scores).selectExpr(
        "id", "fold", *to_select_exprs(columns)
    )


def linear_discriminant_cv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return held-out linear discriminant analysis predictions on ALL2 and report the mean fold metrics."""
    data = build_validation_dataset(spark, data_dir, "ALL2", seed)
    return _validate_discriminant(
        data, linear_discriminant_scores, JobOutputs(spark, data_dir, output_dir, "lda")
    )


def quadratic_discriminant_cv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return held-out quadratic discriminant analysis predictions on ALL2 and report the mean fold metrics."""
    data = build_validation_dataset(spark, data_dir, "ALL2", seed)
    return _validate_discriminant(
        data,
        quadratic_discriminant_scores,
        JobOutputs(spark, data_dir, output_dir, "qda"),
    )
