"""DuckDB reference queries that the tests use to verify the ``bayes_models`` jobs."""

from hearthlens.plans.features_sql import BOTH_SPLITS_CTES, TRAIN_CTES, unpivot_sql
from hearthlens.plans.matrices_sql import (
    ORDERED_FOLDS,
    categorical_predictors,
    numeric_predictors,
)


def bayes_scores_sql(
    predictor_set: str,
    scoring_table: str,
    training_table: str = "(SELECT *, 1 AS fold FROM train_input)",
) -> str:
    """Build a subquery that classifies each ``scoring_table`` row, training on other folds of ``training_table``."""
    numeric_columns = numeric_predictors(predictor_set)
    categorical_columns = categorical_predictors(predictor_set)
    return f"""(
    WITH scored AS (FROM {scoring_table}),
    fitting AS (
        SELECT f.* REPLACE (s.fold AS fold)
        FROM {training_table} f JOIN (SELECT DISTINCT fold FROM scored) s ON f.fold <> s.fold),
    priors AS (SELECT fold, ln(nullif(sum(pobre), 0) / nullif(sum(1 - pobre), 0)) AS prior FROM fitting GROUP BY 1),
    normals AS (
        SELECT fold, variable, pobre, avg(value) AS mean, if(max(value) > min(value), stddev_samp(value), 0.001) AS sd
        FROM {unpivot_sql("fitting", numeric_columns, "DOUBLE", "fold, pobre,")} GROUP BY 1, 2, 3
        HAVING count(value) > 1 QUALIFY count(*) OVER (PARTITION BY fold, variable) = 2),
    tallies AS (
        SELECT *, count(*) AS n FROM {unpivot_sql("fitting", categorical_columns, "TEXT", "fold, pobre,")}
        WHERE value IS NOT NULL GROUP BY ALL),
    answered AS (
        SELECT fold, variable, pobre, sum(n) AS total FROM tallies GROUP BY 1, 2, 3
        HAVING total > 1 QUALIFY count(*) OVER (PARTITION BY fold, variable) = 2),
    likelihoods AS (
        SELECT id, pobre, -ln(sd) - ((value - mean) / sd) ** 2 / 2 AS logarithm
        FROM {unpivot_sql("scored", numeric_columns, "DOUBLE", "id, fold,")} JOIN normals USING (fold, variable)
        UNION ALL
        SELECT id, pobre, ln(coalesce(n / total, 0.001))
        FROM {unpivot_sql("scored", categorical_columns, "TEXT", "id, fold,")} JOIN answered USING (fold, variable)
        LEFT JOIN tallies USING (fold, variable, pobre, value) WHERE value IS NOT NULL),
    evidence AS (SELECT id, sum((2 * pobre - 1) * logarithm) AS ratio FROM likelihoods GROUP BY 1)
    SELECT '{predictor_set}' AS predictor_set, id, fold, pobre, prior + coalesce(ratio, 0) AS log_odds,
           (log_odds >= 0)::INT AS prediction
    FROM scored LEFT JOIN priors USING (fold) LEFT JOIN evidence USING (id))"""


_TEST_SUBQUERY = "(SELECT *, 0 AS fold FROM test_input)"

NAIVE_BAYES_PREDICTIONS = f"""WITH {BOTH_SPLITS_CTES}
SELECT predictor_set, id, log_odds, prediction
FROM ({bayes_scores_sql("S13", _TEST_SUBQUERY)} UNION ALL {bayes_scores_sql("S12", _TEST_SUBQUERY)})"""

NAIVE_BAYES_FOLD_F1 = f"""WITH {TRAIN_CTES},
blocks AS (SELECT train_input.*, block_fold AS fold FROM train_input JOIN ({ORDERED_FOLDS}) USING (id)),
cells AS (
    SELECT predictor_set, fold, count(*) AS n, count(*) FILTER (pobre = 1 AND prediction = 1) AS tp,
           count(*) FILTER (pobre = 0 AND prediction = 1) AS fp, count(*) FILTER (pobre = 1 AND prediction = 0) AS fn,
           2 * nullif(tp, 0) / (2 * tp + fp + fn) AS f1
    FROM ({bayes_scores_sql("S13", "blocks", "blocks")} UNION ALL {bayes_scores_sql("S12", "blocks", "blocks")}) GROUP BY 1, 2)
SELECT *, CASE WHEN min(tp) OVER sets > 0 THEN round((avg(f1) OVER sets), 4) END AS mean_f1
FROM cells WINDOW sets AS (PARTITION BY predictor_set)"""
