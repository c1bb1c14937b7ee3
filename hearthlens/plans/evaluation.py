"""Evaluate model runs from their stored validation scores. The positive class is "poor"."""

from pyspark.sql import DataFrame, SparkSession

from hearthlens.functions.expressions import as_columns, to_select_exprs
from hearthlens.functions.scores import F1, TOTAL_ROWS, classify, exact_mean
from hearthlens.models.blending import fit_blend
from hearthlens.operators import curves, metrics, runs, thresholds
from hearthlens.operators.joins import prepare_lookup_table
from hearthlens.plans.outputs import JobOutputs
from hearthlens.sources.schemas import LABEL
from hearthlens.sources.tables import read_table

RUN_KEYS = ["run_id"]
RUN_FOLD_KEYS = ["run_id", "fold"]


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(
        read_table(spark, data_dir, "holdout_scores"), LABEL, "score"
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and classification metrics per run and fold at a threshold of 0.5."""
    return metrics.with_class_metrics(
        metrics.confusion_counts(_read_valid_scores(spark, data_dir), RUN_FOLD_KEYS)
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean negative log-likelihood per run and fold."""
    return metrics.mean_log_loss(_read_valid_scores(spark, data_dir), RUN_FOLD_KEYS)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed poverty rate across ten score bins."""
    return metrics.calibration_bins(
        _read_valid_scores(spark, data_dir), RUN_KEYS
    ).withColumnRenamed("positive_rate", "poverty_rate")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's sensitivity and specificity at every possible threshold."""
    return curves.roc_points(_read_valid_scores(spark, data_dir), RUN_KEYS).select(
        *RUN_KEYS, "step", "cut", "sensitivity", "specificity"
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a downsampled ROC curve per run for plotting. Its AUC is within 0.002 of the exact value."""
    return curves.sketch_roc(_read_valid_scores(spark, data_dir), RUN_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's ROC curve."""
    summary_df = metrics.ranking_summary(_read_valid_scores(spark, data_dir), RUN_KEYS)
    return summary_df.selectExpr(
        *RUN_KEYS, "tp + fn AS positives", "fp + tn AS negatives", "auc"
    )


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under each run's precision-recall curve."""
    return curves.precision_recall_area(_read_valid_scores(spark, data_dir), RUN_KEYS)


def closest_topleft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's threshold whose ROC point is closest to the top-left corner (perfect classification)."""
    return curves.closest_to_corner(_read_valid_scores(spark, data_dir), RUN_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and F1 at 100 evenly spaced thresholds."""
    return thresholds.sweep_thresholds(_read_valid_scores(spark, data_dir), RUN_KEYS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sweep threshold with the highest F1 for each run."""
    best_df = thresholds.best_by_f1(threshold_sweep(spark, data_dir), RUN_KEYS)
    return best_df.select(*RUN_KEYS, "step", "threshold", "precision", "recall", "f1")


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored score using three rules: above 0.5, above 0.3, and at or above its run's tuned threshold."""
    thresholds_df = best_f1_threshold(spark, data_dir).select(*RUN_KEYS, "threshold")
    prediction_exprs = {
        "above_half": classify("score", 0.5),
        "above_three_tenths": classify("score", 0.3),
        "threshold": "threshold",
        "tuned": classify("score", "threshold", inclusive=True),
    }
    scores_df = read_table(spark, data_dir, "holdout_scores")
    return scores_df.join(
        prepare_lookup_table(thresholds_df), RUN_KEYS, "left"
    ).selectExpr("id", *RUN_KEYS, *to_select_exprs(prediction_exprs))


def rank_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs within each model family by mean F1 across folds."""
    agg_exprs = {"folds": f"count({F1})", "mean": exact_mean(F1)}
    mean_f1_df = (
        metrics.confusion_counts(_read_valid_scores(spark, data_dir), RUN_FOLD_KEYS)
        .groupBy(*RUN_KEYS)
        .agg(*as_columns(agg_exprs))
    )
    rank_expr = "row_number() OVER (PARTITION BY model_family ORDER BY mean DESC NULLS LAST, grid_pos, run_id)"
    output_exprs = {
        "folds": "int(coalesce(folds, 0))",
        "mean_f1": "bround(mean, 4)",
        "family_rank": rank_expr,
    }
    runs_df = read_table(spark, data_dir, "model_runs")
    return runs_df.join(mean_f1_df, RUN_KEYS, "left").selectExpr(
        *RUN_KEYS, "model_family", *to_select_exprs(output_exprs)
    )


def metrics_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, F1, and observed and predicted poverty rates per run and geographic area."""
    group_keys = [*RUN_KEYS, "dominio"]
    metric_exprs = {
        "n": TOTAL_ROWS,
        "poverty_rate": f"(tp + fn) / {TOTAL_ROWS}",
        "predicted_rate": f"(tp + fp) / {TOTAL_ROWS}",
        "f1": F1,
    }
    return metrics.ranking_summary(
        _read_valid_scores(spark, data_dir), group_keys
    ).selectExpr(*group_keys, *to_select_exprs(metric_exprs), "auc")


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs by AUC on their shared households, with a 95% confidence interval for the difference."""
    return runs.compare_aucs(_read_valid_scores(spark, data_dir))


def blend_model_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit weights that blend all runs into one probability, write each household's score, and return the weights."""
    blend = fit_blend(_read_valid_scores(spark, data_dir))
    with JobOutputs(spark, data_dir, output_dir, "blend") as outputs:
        outputs.table("households", blend.scores.withColumnRenamed("label", LABEL))
    return blend.weights.withColumnRenamed("rows", "households")
