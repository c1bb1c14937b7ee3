"""DuckDB reference queries used by the tests to verify the ``matrices`` jobs."""

from hearthlens.plans.features import NUMERIC_FEATURES
from hearthlens.plans.features_sql import BOTH_SPLITS_CTES, TRAIN_CTES, unpivot_sql
from hearthlens.plans.model_data import PREDICTOR_SETS


def numeric_predictors(predictor_set: str) -> list[str]:
    """Return the numeric predictors in a predictor set."""
    return [
        name
        for name in PREDICTOR_SETS[predictor_set].predictors
        if name in NUMERIC_FEATURES
    ]


def categorical_predictors(predictor_set: str) -> list[str]:
    """Return the categorical predictors in a predictor set."""
    return [
        name
        for name in PREDICTOR_SETS[predictor_set].predictors
        if name not in NUMERIC_FEATURES
    ]


def _complete_case_condition(predictor_set: str) -> str:
    return " AND ".join(
        f"{name} IS NOT NULL" for name in PREDICTOR_SETS[predictor_set].predictors
    )


def _complete_case_counts_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS predictor_set, {len(PREDICTOR_SETS[name].predictors)} AS predictors, count(*) AS eligible_rows,
           count(*) FILTER ({_complete_case_condition(name)}) AS training_rows,
           count(*) FILTER ({_complete_case_condition(name)} AND pobre = 1) AS poor_rows
    FROM train_input WHERE '{name}' <> 'S16' OR dominio <> 'BOGOTA'"""


def _level_position_sql(name: str) -> str:
    lookup = f"(SELECT position FROM levels WHERE feature = '{name}' AND level = {{}})"
    return f"""coalesce({lookup.format(name)}, {lookup.format("'0'")}, 0)::DOUBLE AS {name}"""


def _standardize_sql(name: str) -> str:
    stddev_sql = f"(SELECT CASE WHEN max({name}) > min({name}) THEN stddev_samp({name}) ELSE 1 END FROM fitted)"
    return f"({name} - (SELECT avg({name}) FROM fitted)) / {stddev_sql} AS {name}"


MODEL_INPUT = f"""WITH {BOTH_SPLITS_CTES}
SELECT * EXCLUDE (orden, npersug, li, lp, fex_c, fex_dpto),
       CASE pobre WHEN 1 THEN 'Pobre' WHEN 0 THEN 'No_pobre' END AS label
FROM both_inputs"""

COMPLETE_CASES = f"WITH {TRAIN_CTES} " + " UNION ALL ".join(
    map(_complete_case_counts_sql, ["S13", "S16", "S7", "S12", "X7", "ALL", "ALL2"])
)

DESIGN_MATRIX = f"""WITH {BOTH_SPLITS_CTES}, complete AS (SELECT * FROM both_inputs WHERE {_complete_case_condition("S16")})
SELECT split, id, '(intercept)' AS term, 1::DOUBLE AS value FROM complete
UNION ALL SELECT * FROM {unpivot_sql("complete", numeric_predictors("S16"), "DOUBLE", "split, id,")} WHERE value <> 0
UNION ALL SELECT split, id, feature || '=' || level, 1
          FROM {unpivot_sql("complete", categorical_predictors("S16"), "TEXT", "split, id,")}
          JOIN levels ON variable = feature AND value = level AND position > 1"""

ORDINAL_MATRIX = f"""WITH {TRAIN_CTES}
SELECT id, pobre, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in numeric_predictors("ALL2"))},
       {", ".join(map(_level_position_sql, categorical_predictors("ALL2")))}
FROM train_input"""

STANDARDIZED_FEATURES = f"""WITH {BOTH_SPLITS_CTES},
fitted AS (SELECT * FROM train_input WHERE dominio <> 'BOGOTA' AND {_complete_case_condition("S16")})
SELECT split, id, {", ".join(map(_standardize_sql, numeric_predictors("S16")))} FROM both_inputs"""

ORDERED_FOLDS = """
SELECT id, row_number() OVER (ORDER BY id) AS position, ((position - 1) % 3 + 1)::INT AS round_robin_fold,
       greatest(1, ceil((position - 1) * 10 / nullif(count(*) OVER () - 1, 0)))::INT AS block_fold
FROM train_households WHERE pobre IN (0, 1)"""
