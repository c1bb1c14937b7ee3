"""Naive Bayes poverty models. Both training and scoring support households with missing predictors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthlens.functions.expressions import as_columns, nullable_flag
from hearthlens.functions.scores import F1
from hearthlens.models.dataset import FINAL_FOLD, ROW_COLUMNS, Dataset
from hearthlens.models.naive_bayes import compute_class_statistics, log_odds_expression
from hearthlens.operators.columns import with_expressions, union_tables
from hearthlens.plans.model_data import BLOCK_STRATEGY, ModelData, prepare_model_data
from hearthlens.plans.outputs import JobOutputs
from hearthlens.sources.tables import read_survey
from hearthlens.workspace import run_concurrently, materialize

BAYES_PREDICTOR_SETS = ("S13", "S12")


def classify_by_log_odds(encoded_df: DataFrame, log_odds_expr: str) -> DataFrame:
    """Score encoded rows with their ``log_odds`` of poverty and a ``prediction`` of poor when ``log_odds >= 0``."""
    scored_df = encoded_df.selectExpr(*ROW_COLUMNS, f"{log_odds_expr} AS log_odds")
    return with_expressions(scored_df, {"prediction": nullable_flag("log_odds >= 0")})


def naive_bayes_scores(data: Dataset) -> DataFrame:
    """Return out-of-fold predictions, scoring each row with the model trained without its fold."""
    return classify_by_log_odds(
        data.rows,
        log_odds_expression(compute_class_statistics(data), data.design, data.folds),
    )


def _score_both_sets(spark: SparkSession, model_data: ModelData) -> DataFrame:
    score_dfs = run_concurrently(
        spark,
        *(
            partial(naive_bayes_scores, model_data.all_rows(name))
            for name in BAYES_PREDICTOR_SETS
        ),
    )
    return union_tables(dict(zip(BAYES_PREDICTOR_SETS, score_dfs)), "predictor_set")


def naive_bayes_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test households using predictor sets S13 and S12, and write one prediction file per set."""
    model_data = prepare_model_data(
        spark,
        data_dir,
        BAYES_PREDICTOR_SETS,
        unlabelled=read_survey(spark, data_dir, "test"),
    )
    scores_df = _score_both_sets(spark, model_data).where(f"fold = {FINAL_FOLD}")
    predictions_df = materialize(
        scores_df.select("predictor_set", "id", "log_odds", "prediction")
    )
    with JobOutputs(spark, data_dir, output_dir, "naive_bayes") as outputs:
        for name in BAYES_PREDICTOR_SETS:
            outputs.predictions(
                f"predictions_{name}",
                predictions_df.where(f"predictor_set = '{name}'"),
                "Pobre",
            )
    return predictions_df


def naive_bayes_fold_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' F1 on each of ten unshuffled folds, and the mean F1, which is null if any fold's F1 is."""
    count_exprs = {
        "n": "count(*)",
        "tp": "count_if(label = 1 AND prediction = 1)",
        "fp": "count_if(label = 0 AND prediction = 1)",
        "fn": "count_if(label = 1 AND prediction = 0)",
    }
    scores_df = _score_both_sets(
        spark, prepare_model_data(spark, data_dir, BAYES_PREDICTOR_SETS, BLOCK_STRATEGY)
    )
    fold_metrics_df = with_expressions(
        scores_df.groupBy("predictor_set", "fold").agg(*as_columns(count_exprs)),
        {"f1": F1},
    )
    window = "OVER (PARTITION BY predictor_set)"
    return with_expressions(
        fold_metrics_df,
        {
            "mean_f1": f"IF(bool_or(f1 IS NULL) {window}, NULL, bround(avg(f1) {window}, 4))"
        },
    )
