"""DuckDB reference queries that the tests use to verify the final output of the streaming jobs."""

from hearthlens.plans.bayes_models_sql import bayes_scores_sql
from hearthlens.plans.deliveries_sql import REVISED_PERSONS
from hearthlens.plans.evaluation_sql import VALID_SCORES_CTE
from hearthlens.plans.features_sql import TRAIN_CTES, aligned_cte, unpivot_sql
from hearthlens.sources.schemas import PERSONS

PERSON_PROFILE = f"""
SELECT variable, count(*) AS n, n - count(*) FILTER (NOT isnan(value)) AS na_count, 100 * na_count / n AS na_percent,
       min(value) FILTER (NOT isnan(value)) AS min, avg(value) FILTER (NOT isnan(value)) AS mean,
       max(value) FILTER (NOT isnan(value)) AS max
FROM {unpivot_sql("test_persons", [name for name, dtype in PERSONS.items() if dtype != "string"], "DOUBLE")} GROUP BY 1"""

CONFUSION_MATRIX = f"""{VALID_SCORES_CTE}
SELECT run_id, predicted, actual, count(*) FILTER (pobre = actual AND (score > 0.5)::INT = predicted) AS n,
       n / nullif(count(*) FILTER (pobre = actual), 0) AS share_of_actual
FROM usable, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(predicted, actual) GROUP BY 1, 2, 3"""

HOUSEHOLD_ROLLUP = """
SELECT id, count(*) AS members, count(*) FILTER (p6050 = 1) AS heads, coalesce(sum(oc), 0)::BIGINT AS num_ocupados,
       count(*) FILTER (p6430 IN (4, 8)) AS num_informal, median(p6210::DOUBLE) AS median_education,
       (count(*) FILTER (p6585s1 = 1 OR p6585s2 = 1 OR p6585s3 = 1 OR p6585s4 = 1) > 0)::INT AS recibe_subsidios
FROM (SELECT DISTINCT * FROM train_persons) GROUP BY id"""

REVISED_ROLLUPS = f"""
SELECT id, count(*) AS members, coalesce(sum(oc), 0)::BIGINT AS num_ocupados,
       (coalesce(sum(ina), 0) + coalesce(sum(des), 0) + count(*) FILTER (pet = 0))::BIGINT AS num_dependientes,
       max(p6210) AS max_educ_hogar
FROM ({REVISED_PERSONS}) GROUP BY id"""

HOUSEHOLD_SCORES = f"""WITH {TRAIN_CTES}, {aligned_cte("test", limits_of="train")}
SELECT id, log_odds, prediction FROM {bayes_scores_sql("S13", "(SELECT *, 0 AS fold FROM test_input)")}"""
