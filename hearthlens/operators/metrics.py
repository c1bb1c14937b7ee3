"""Evaluation metrics for binary classifiers.

Operators take rows with a ``label`` (1 is positive) and a ``score``, and the grouping columns ``group_cols``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthlens.functions.expressions import as_columns, to_select_exprs
from hearthlens.functions.scores import CLASS_METRICS, ROW_LOG_LOSS, TOTAL_ROWS
from hearthlens.operators.columns import with_expressions
from hearthlens.operators.ordering import SLICE_COLUMN, window_clause, slice_by_range

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
CLASS_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}


def filter_valid_scores(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score in [0, 1], renaming those columns to ``label`` and ``score``."""
    valid_df = df.where(
        f"{label_col} IN (0, 1) AND {score_col} >= 0 AND {score_col} <= 1"
    )
    return valid_df.withColumnsRenamed({label_col: "label", score_col: "score"})


def confusion_counts(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, treating scores above ``threshold`` as positive."""
    count_exprs = {
        "tp": f"count_if(label = 1 AND score > {threshold})",
        "fp": f"count_if(label = 0 AND score > {threshold})",
        "fn": f"count_if(label = 1 AND score <= {threshold})",
        "tn": f"count_if(label = 0 AND score <= {threshold})",
    }
    return scores.groupBy(*group_cols).agg(*as_columns(count_exprs))


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to four rows per group: ``predicted``, ``actual``, ``n`` and ``share_of_actual``."""
    stack_expr = (
        "stack(4, 1, 1, tp, 1, 0, fp, 0, 1, fn, 0, 0, tn) AS (predicted, actual, n)"
    )
    share_expr = "try_divide(n, IF(actual = 1, tp + fn, fp + tn)) AS share_of_actual"
    return counts.selectExpr(*group_cols, *CONFUSION_CELLS, stack_expr).selectExpr(
        *group_cols, "predicted", "actual", "n", share_expr
    )


def with_class_metrics(counts: DataFrame) -> DataFrame:
    """Add the row count ``n`` and the standard classification metrics to confusion counts."""
    passthrough_cols = [name for name in counts.columns if name not in CONFUSION_CELLS]
    return counts.selectExpr(
        *passthrough_cols,
        f"{TOTAL_ROWS} AS n",
        *CONFUSION_CELLS,
        *to_select_exprs(CLASS_METRICS),
    )


def mean_log_loss(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count ``n`` and the mean negative log-likelihood ``log_loss`` per group."""
    return scores.groupBy(*group_cols).agg(
        *as_columns({"n": "count(*)", "log_loss": f"avg({ROW_LOG_LOSS})"})
    )


def calibration_bins(
    scores: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute ``n``, ``mean_score`` and ``positive_rate`` per group and right-closed score ``bin``.

    Empty bins are included. Every row also has its group's ``brier`` score and ``calibration_error``,
    the mean absolute difference between ``mean_score`` and ``positive_rate``, weighted by ``n``.
    """
    bin_expr = " + ".join(
        ["1", *(f"int(score > {edge / num_bins!r}D)" for edge in range(1, num_bins))]
    )
    sum_exprs = {
        "n": "count(*)",
        "expected": "sum(score)",
        "observed": "sum(label)",
        "error": "sum(pow(score - label, 2))",
    }
    non_empty_bins = (
        with_expressions(scores, {"own": bin_expr})
        .groupBy(*group_cols, "own")
        .agg(*as_columns(sum_exprs))
    )
    grouped_bins = non_empty_bins.selectExpr(
        "*", f"explode(sequence(1, {num_bins})) AS bin"
    ).groupBy(*group_cols, "bin")
    metric_exprs = {
        "mean_score": "try_divide(expected, n)",
        "positive_rate": "try_divide(observed, n)",
        "calibration_error": f"sum(abs(expected - observed)) {window_clause(group_cols)} / sum(n) {window_clause(group_cols)}",
        "brier": f"sum(error) {window_clause(group_cols)} / sum(n) {window_clause(group_cols)}",
    }
    bin_totals = grouped_bins.agg(
        *as_columns({name: f"sum(IF(own = bin, {name}, 0))" for name in sum_exprs})
    )
    return bin_totals.selectExpr(
        *group_cols, "bin", "n", *to_select_exprs(metric_exprs)
    )


def score_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score."""
    return scores.groupBy(*group_cols, "score").agg(*as_columns(CLASS_COUNTS))


def merge_score_ranges(
    range_summaries: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Merge summaries of disjoint score ranges, in ascending order of ``order_col``, into one row per group.

    A summary holds the confusion counts and ``pairs``, the number of (positive, negative) pairs in which the
    positive scores higher, with ties counted as half. Every positive outranks all negatives in lower ranges.
    The columns in ``also`` are summed.
    """
    cumulative_df = with_expressions(
        range_summaries,
        {
            "_lower": f"sum(fp + tn) {window_clause(group_cols, [order_col])} - (fp + tn)"
        },
    )
    sum_exprs = {name: f"sum({name})" for name in (*CONFUSION_CELLS, *also)}
    sum_exprs["pairs"] = "sum(pairs + double(tp + fn) * _lower)"
    merged_df = cumulative_df.groupBy(*group_cols).agg(*as_columns(sum_exprs))
    return with_expressions(
        merged_df, {"auc": "try_divide(pairs, double(tp + fn) * (fp + tn))"}
    )


def ranking_summary(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute the exact ``auc`` and the confusion counts per group.

    Per-score counts are aggregated by slice and then by group, so no single task sorts an entire group.
    """
    score_summaries = slice_by_range(
        score_counts(scores, group_cols), group_cols, ["score"]
    ).selectExpr(
        *group_cols,
        SLICE_COLUMN,
        "score",
        f"IF(score > {threshold}, positives, 0) AS tp",
        f"IF(score > {threshold}, negatives, 0) AS fp",
        f"IF(score > {threshold}, 0, positives) AS fn",
        f"IF(score > {threshold}, 0, negatives) AS tn",
        "double(positives) * negatives / 2 AS pairs",
    )
    return merge_score_ranges(
        merge_score_ranges(score_summaries, [*group_cols, SLICE_COLUMN], "score"),
        group_cols,
        SLICE_COLUMN,
    ).drop("pairs")
