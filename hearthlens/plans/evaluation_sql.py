"""DuckDB reference queries used by the tests to validate the ``evaluation`` jobs."""

VALID_SCORES_CTE = "WITH usable AS (SELECT * FROM holdout_scores WHERE pobre IN (0, 1) AND score BETWEEN 0 AND 1)"
_F1 = "2 * nullif(tp, 0) / (2 * tp + fp + fn)"


def _cells(predicted_positive: str) -> str:
    return f"""count(*) FILTER (pobre = 1 AND {predicted_positive}) AS tp,
               count(*) FILTER (pobre = 0 AND {predicted_positive}) AS fp,
               count(*) FILTER (pobre = 1 AND NOT {predicted_positive}) AS fn,
               count(*) FILTER (pobre = 0 AND NOT {predicted_positive}) AS tn"""


def _rank_auc_sql(group_keys: str) -> str:
    """Build a subquery that computes ROC AUC per group from the sum of the positive rows' mid-ranks."""
    return f"""(
    SELECT {group_keys}, count(*) AS n, sum(pobre)::BIGINT AS positives, n - positives AS negatives, {_cells("score > 0.5")},
           (sum(pobre * place) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS place FROM usable
          WINDOW by_score AS (PARTITION BY {group_keys} ORDER BY score))
    GROUP BY {group_keys})"""


_ROC_POINTS_CTE = f"""{VALID_SCORES_CTE},
ties AS (
    SELECT run_id, score, sum(pobre) AS poor, sum(1 - pobre) AS others FROM usable GROUP BY ALL
    UNION ALL SELECT DISTINCT run_id, '-inf'::DOUBLE, 0, 0 FROM usable),
points AS (
    SELECT run_id, row_number() OVER upward - 1 AS step,
           if(step = 0, score, (score + coalesce(lead(score) OVER upward, 'inf')) / 2) AS cut,
           sum(poor) OVER upward AS fn, sum(others) OVER upward AS tn,
           sum(poor) OVER whole AS positives, sum(others) OVER whole AS negatives,
           (positives - fn) / nullif(positives, 0) AS sensitivity, tn / nullif(negatives, 0) AS specificity
    FROM ties WINDOW whole AS (PARTITION BY run_id), upward AS (PARTITION BY run_id ORDER BY score))"""

CLASS_METRICS = f"""{VALID_SCORES_CTE},
cells AS (
    SELECT run_id, fold, count(*) AS n, {_cells("score > 0.5")},
           ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance
    FROM usable GROUP BY 1, 2)
SELECT * EXCLUDE (chance), tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       tn / nullif(tn + fp, 0) AS specificity, tn / nullif(tn + fn, 0) AS npv, (tp + tn) / n AS accuracy,
       tp / n AS detection_rate, (recall + specificity) / 2 AS balanced_accuracy, {_F1} AS f1,
       (accuracy - chance) / nullif(1 - chance, 0) AS kappa
FROM cells"""

LOG_LOSS = f"""{VALID_SCORES_CTE}
SELECT run_id, fold, count(*) AS n,
       avg(-ln(least(greatest(if(pobre = 1, score, 1 - score), 1e-15), 1 - 1e-15))) AS log_loss
FROM usable GROUP BY ALL"""

ROC_CURVE = (
    f"{_ROC_POINTS_CTE} SELECT run_id, step, cut, sensitivity, specificity FROM points"
)

ROC_AUC = f"{VALID_SCORES_CTE} SELECT run_id, positives, negatives, auc FROM {_rank_auc_sql('run_id')}"

PR_AUC = f"""{VALID_SCORES_CTE},
points AS (
    SELECT run_id, score, sum(sum(pobre)) OVER downward AS tp, tp / sum(count(*)) OVER downward AS hit_rate,
           tp / nullif(sum(sum(pobre)) OVER (PARTITION BY run_id), 0) AS recall
    FROM usable GROUP BY 1, 2 WINDOW downward AS (PARTITION BY run_id ORDER BY score DESC)),
strips AS (
    SELECT run_id, recall, (recall - lag(recall) OVER downward) * (hit_rate + lag(hit_rate) OVER downward) / 2 AS area
    FROM points WINDOW downward AS (PARTITION BY run_id ORDER BY score DESC))
SELECT run_id, count(*) AS points, CASE WHEN count(recall) > 0 THEN coalesce(sum(area), 0) END AS pr_auc
FROM strips GROUP BY 1"""

CLOSEST_TOPLEFT = f"""{_ROC_POINTS_CTE}
SELECT run_id, cut, sensitivity, specificity, (1 - sensitivity) ** 2 + (1 - specificity) ** 2 AS distance
FROM (SELECT *, fn * negatives AS misses, (negatives - tn) * positives AS alarms FROM points)
WHERE positives > 0 AND negatives > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY misses * misses + alarms * alarms, step) = 1"""

THRESHOLD_SWEEP = f"""{VALID_SCORES_CTE},
cells AS (
    SELECT run_id, step::INT AS step, step / 99 AS threshold, {_cells("score >= step / 99")}
    FROM usable, range(100) steps(step) GROUP BY run_id, steps.step)
SELECT * EXCLUDE (tn), tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall, {_F1} AS f1
FROM cells"""

BEST_F1_THRESHOLD = f"""
SELECT run_id, step, threshold, "precision", recall, f1 FROM ({THRESHOLD_SWEEP}) WHERE tp > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, step) = 1"""

APPLIED_THRESHOLDS = f"""
SELECT id, run_id, (chance > 0.5)::INT AS above_half, (chance > 0.3)::INT AS above_three_tenths, threshold,
       (chance >= threshold)::INT AS tuned
FROM (SELECT *, CASE WHEN score BETWEEN 0 AND 1 THEN score END AS chance FROM holdout_scores)
LEFT JOIN ({BEST_F1_THRESHOLD}) USING (run_id)"""

RANKED_MODEL_RUNS = f"""
SELECT run_id, model_family, count(f1)::INT AS folds, round_even(avg(f1)::DECIMAL(18, 14), 4)::DOUBLE AS mean_f1,
       row_number() OVER (PARTITION BY model_family ORDER BY round(avg(f1), 13) DESC, grid_pos, run_id)::INT
           AS family_rank
FROM model_runs LEFT JOIN ({CLASS_METRICS}) USING (run_id) GROUP BY run_id, model_family, grid_pos"""

METRICS_BY_AREA = f"""{VALID_SCORES_CTE}
SELECT run_id, dominio, n, positives / n AS poverty_rate, (tp + fp) / n AS predicted_rate, {_F1} AS f1, auc
FROM {_rank_auc_sql("run_id, dominio")}"""


def _placement_sql(score_col: str) -> str:
    """Build the SQL expression for a row's DeLong placement value.

    A row's overall mid-rank minus its within-class mid-rank is the number of opposite-class rows ranked below it.
    """
    pair_window, class_window = (
        f"(PARTITION BY run_a, run_b{extra_key} ORDER BY {score_col})"
        for extra_key in ("", ", pobre")
    )
    opposite_below = f"(rank() OVER {pair_window} + count(*) OVER {pair_window} - rank() OVER {class_window} - count(*) OVER {class_window}) / 2"
    opposite_total = "count(*) OVER (PARTITION BY run_a, run_b) - count(*) OVER (PARTITION BY run_a, run_b, pobre)"
    return (
        f"1 - pobre + (2 * pobre - 1) * {opposite_below} / nullif({opposite_total}, 0)"
    )


PAIRED_AREAS = f"""{VALID_SCORES_CTE},
once AS (SELECT DISTINCT id, run_id, pobre, score FROM usable),
shared AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, pobre, a.score AS score_a, b.score AS score_b
    FROM once a JOIN once b USING (id, pobre) WHERE a.run_id < b.run_id),
placed AS (SELECT run_a, run_b, pobre, {_placement_sql("score_a")} AS a, {_placement_sql("score_b")} AS b FROM shared)
SELECT run_a, run_b, count(*) FILTER (pobre = 1) AS positives, count(*) FILTER (pobre = 0) AS negatives,
       avg(a) FILTER (pobre = 1) AS auc_a, avg(b) FILTER (pobre = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (pobre = 1) / positives + var_samp(a - b) FILTER (pobre = 0) / negatives)
           AS std_error,
       auc_a - auc_b - 1.96 * std_error AS low, auc_a - auc_b + 1.96 * std_error AS high
FROM placed GROUP BY run_a, run_b"""
