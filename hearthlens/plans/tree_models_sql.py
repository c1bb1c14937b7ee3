"""DuckDB reference query used to test the only ``tree_models`` job that can be expressed in SQL."""

from hearthlens.plans.features_sql import TRAIN_CTES


def _build_boosting_round_sql(round_number: int) -> str:
    return f"""
    classes_{round_number} AS (
        SELECT *, (sum(weight * pobre) OVER same >= sum(weight * (1 - pobre)) OVER same)::INT AS round_class
        FROM weights_{round_number} WINDOW same AS (PARTITION BY vulnerabilidad)),
    tree_{round_number} AS (
        SELECT *, {round_number} AS round, sum(weight * (round_class <> pobre)::INT) OVER () / sum(weight) OVER () AS error,
               ln(1 / CASE error WHEN 0 THEN 0.001 WHEN 0.5 THEN 0.499 ELSE error END - 1) / 2 AS vote,
               earlier + (2 * round_class - 1) * vote AS margin
        FROM classes_{round_number}),
    weights_{round_number + 1} AS (
        SELECT vulnerabilidad, pobre, n, weight * if(round_class <> pobre, exp(vote), 1) AS weight, margin AS earlier
        FROM tree_{round_number})"""


ADABOOST_ROUNDS = f"""WITH {TRAIN_CTES},
weights_1 AS (
    SELECT vulnerabilidad, pobre, count(*) AS n, n::DOUBLE AS weight, 0 AS earlier FROM train_input GROUP BY 1, 2),
{_build_boosting_round_sql(1)}, {_build_boosting_round_sql(2)}
SELECT round, vulnerabilidad, sum(n)::BIGINT AS households, round_class, error, vote, margin,
       (margin > 0)::INT AS prediction
FROM (FROM tree_1 UNION ALL FROM tree_2) GROUP BY ALL"""
