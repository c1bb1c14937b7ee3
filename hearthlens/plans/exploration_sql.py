"""DuckDB reference queries used by the tests to validate the ``exploration`` jobs."""

from hearthlens.plans.features import NUMERIC_FEATURES
from hearthlens.plans.features_sql import (
    AGE_BAND,
    BOTH_SPLITS_CTES,
    HOUSING_COST,
    LEARNED_CATEGORY_COLUMNS,
    TRAIN_CTES,
    round_half_even_sql,
    joined_cte,
    unpivot_sql,
)
from hearthlens.plans.reports_sql import NUMERIC_COLUMNS

_JOINED_CTE = f"WITH {joined_cte('train')}, {joined_cte('test')}"
_QUARTILES = """quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
                quantile_cont(value, 0.75) AS q75"""
_AUDITED_FEATURES = [
    "raw_cost",
    "tasa_dependencia",
    "prop_informal",
    "median_education",
    "max_educ_hogar",
    "vulnerabilidad",
]
_BEFORE_IMPUTATION_CTE = f"""WITH {TRAIN_CTES},
unfilled AS (SELECT * REPLACE (raw_dependency AS tasa_dependencia, raw_informal AS prop_informal) FROM train_derived),
audited AS {unpivot_sql("unfilled", _AUDITED_FEATURES, "DOUBLE")}"""

FIRST_JOINED_ROWS = f"""{_JOINED_CTE}
SELECT row_number() OVER (ORDER BY id, orden)::INT AS position, id, orden, dominio, nper, p6040, p6050, pobre
FROM train_joined QUALIFY position <= 6"""

NUMERIC_PAIRS = f"{_JOINED_CTE} SELECT * FROM {unpivot_sql('test_joined', NUMERIC_COLUMNS, 'DOUBLE', 'id, orden,')}"

ANSWER_FREQUENCIES = f"""{_JOINED_CTE}
SELECT variable, value, count(*) AS n FROM {unpivot_sql("train_joined", [*NUMERIC_COLUMNS, "pobre"], "DOUBLE")}
WHERE variable LIKE 'p%' GROUP BY ALL"""

HEALTH_COVER_BY_AGE = f"""{_JOINED_CTE}
SELECT p6090, p6100, {AGE_BAND} AS age_group, count(*) AS n,
       (sum(n) OVER (PARTITION BY p6090, p6100))::BIGINT AS total, n / total AS porcentaje
FROM train_joined GROUP BY 1, 2, 3"""

MISSING_JOB_TYPE_BY_AGE = f"""{_JOINED_CTE},
bands AS (
    SELECT {AGE_BAND} AS age_group, count(*) - count(p6430) AS na_count, (sum(na_count) OVER ())::BIGINT AS total_na
    FROM train_joined GROUP BY 1)
SELECT *, {round_half_even_sql("100 * na_count", "total_na")} AS porcentaje FROM bands"""

EDUCATION_BY_EMPLOYMENT = """
SELECT p6210, oc,
    CASE p6210 WHEN 1 THEN 'None' WHEN 2 THEN 'Preschool' WHEN 3 THEN 'Primary' WHEN 4 THEN 'Secondary'
        WHEN 5 THEN 'High School' WHEN 6 THEN 'Higher/University' WHEN 9 THEN 'Unknown/Not Reported' END AS education,
    CASE WHEN oc = 1 THEN 'Occupied' WHEN oc = 0 THEN '' WHEN oc IS NULL THEN 'Not Occupied' END AS employment_status,
    count(*) AS n, 100 * n / sum(n) OVER () AS "percent"
FROM train_persons GROUP BY 1, 2"""

HOUSING_ANSWERS_BY_TENURE = f"""{_JOINED_CTE}
SELECT p5090, count(p5100) AS pays_amortization, count(p5140) AS pays_rent, count(p5130) AS pays_imputed_rent,
       count(*) AS total_people
FROM train_joined GROUP BY 1"""

MORTGAGE_VS_IMPUTED_RENT = f"""{_JOINED_CTE}
SELECT CASE WHEN p5100 > p5130 THEN 'Amortización' WHEN p5100 <= p5130 THEN 'Imputed Rent' END AS mayor_gasto,
       count(*) AS n
FROM train_joined WHERE p5090 = 2 GROUP BY 1"""

HOUSING_COST_BOX_STATS = f"""{_JOINED_CTE},
costs AS (
    SELECT 'train' AS split, {HOUSING_COST} AS value FROM train_joined UNION ALL SELECT 'test', {HOUSING_COST} FROM test_joined
    UNION ALL VALUES ('train', NULL), ('test', NULL)),
boxes AS (
    SELECT split, count(value) AS n, quantile_cont(value, 0.01) AS q01, {_QUARTILES}, quantile_cont(value, 0.99) AS q99
    FROM costs GROUP BY 1),
fenced AS (
    SELECT *, value BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM costs JOIN boxes USING (split))
SELECT split, n, q01, q25, median, q75, q99, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY ALL"""

LOW_HOUSING_COST_COUNTS = f"""WITH {BOTH_SPLITS_CTES}
SELECT split, clipped < 100 AS is_low, count(*) AS n
FROM (SELECT 'train' AS split, clipped FROM train_clipped UNION ALL SELECT 'test', clipped FROM test_clipped)
GROUP BY ALL"""

DERIVED_VALUE_AUDIT = f"""{_BEFORE_IMPUTATION_CTE}
SELECT variable AS feature, count(*) - count(value) AS missing, min(value) AS min, avg(value) AS mean, {_QUARTILES},
       quantile_cont(value, 0.95) AS q95, max(value) AS max
FROM audited GROUP BY 1"""

FEATURE_HISTOGRAMS = f"""{_BEFORE_IMPUTATION_CTE},
ranges AS (
    SELECT variable AS feature, min(value) AS low, if(max(value) > low, ceil(log2(count(*))) + 1, 1)::INT AS bins,
           (max(value) - low) / bins AS width
    FROM audited WHERE value IS NOT NULL AND variable NOT IN ('raw_cost', 'tasa_dependencia') GROUP BY 1),
edges AS (
    SELECT *, low + (bin - 1) * width AS lower_edge, low + bin * width AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin FROM ranges))
SELECT feature, bin, lower_edge, upper_edge, count(value) AS n
FROM edges LEFT JOIN audited
  ON variable = feature AND (value > lower_edge + 1e-7 * width OR bin = 1) AND value <= upper_edge + 1e-7 * width
GROUP BY ALL"""

NUMERIC_FEATURE_SUMMARY = f"""WITH {BOTH_SPLITS_CTES}
SELECT split, variable AS feature, count(*) - count(value) AS missing, count(value) / count(*) AS complete_rate,
       avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min, {_QUARTILES}, max(value) AS max
FROM {unpivot_sql("both_tables", list(NUMERIC_FEATURES), "DOUBLE", "split,")} GROUP BY 1, 2"""

CATEGORY_FEATURE_SUMMARY = f"""WITH {BOTH_SPLITS_CTES},
counts AS (
    SELECT *, count(*) AS n FROM {unpivot_sql("both_tables", [*LEARNED_CATEGORY_COLUMNS, "id", "edad_jefe", "pobre"], "TEXT", "split,")}
    WHERE split = 'train' OR variable <> 'pobre' GROUP BY ALL)
SELECT split, variable AS feature, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing,
       1 - missing / sum(n) AS complete_rate, count(value) AS n_unique,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_level,
       max(n) FILTER (value IS NOT NULL) AS top_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length
FROM counts GROUP BY 1, 2"""

CLASS_BALANCE = f"""{_JOINED_CTE}
SELECT CASE pobre WHEN 1 THEN 'Pobre' WHEN 0 THEN 'No_pobre' END AS label, count(*) AS n, n / sum(n) OVER () AS share
FROM train_joined WHERE p6050 = 1 GROUP BY 1"""

RURAL_TENURE_COUNTS = f"WITH {BOTH_SPLITS_CTES} SELECT split, rural, count(*) AS n FROM both_tables GROUP BY ALL"

POVERTY_CROSSTABS = f"""WITH {TRAIN_CTES}
SELECT variable AS feature, label, value AS level, count(*) FILTER (pobre = code) AS n,
       n / nullif(sum(n) OVER (PARTITION BY variable, label), 0) AS proportion
FROM {unpivot_sql("train_heads", ["vulnerabilidad", "informal", "max_educ_hogar"], "TEXT", "pobre,")},
     (VALUES ('1', 'Pobre'), ('0', 'No_pobre')) labels(code, label)
WHERE value IS NOT NULL GROUP BY variable, label, value"""

POVERTY_BY_HEAD_AGE = f"""WITH {TRAIN_CTES}
SELECT edad_jefe, count(*) AS households, count(*) FILTER (pobre IN ('0', '1')) AS labelled,
       count(*) FILTER (pobre = '1') / nullif(labelled, 0) AS poverty_rate,
       avg(hacinamiento) AS mean_hacinamiento, avg(tasa_dependencia) AS mean_tasa_dependencia
FROM train_heads GROUP BY 1"""

AREA_POVERTY_PROFILE = f"""{_JOINED_CTE}
SELECT dominio, count(DISTINCT id) AS households, count(*) AS people,
       count(*) FILTER (pobre = 1) / nullif(count(*) FILTER (pobre IN (0, 1)), 0) AS poverty_rate,
       median({HOUSING_COST}) AS median_cost,
       CASE WHEN poverty_rate IS NOT NULL THEN rank() OVER (ORDER BY poverty_rate DESC)::INT END AS poverty_rank
FROM train_joined GROUP BY 1"""
