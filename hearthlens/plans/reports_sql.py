"""DuckDB reference queries used to test the ``reports`` jobs."""

from hearthlens.plans.features_sql import (
    AGE_BAND,
    round_half_even_sql,
    joined_cte,
    unpivot_sql,
)
from hearthlens.sources.schemas import HOUSEHOLDS, PERSONS

NUMERIC_COLUMNS = [
    name for name, data_type in (HOUSEHOLDS | PERSONS).items() if data_type != "string"
]

NUMERIC_PROFILE = f"""WITH {joined_cte("train")}, {joined_cte("test")}
SELECT split, variable, round_even(min(value)::DECIMAL(30, 10), 2)::DOUBLE AS min,
       round_even(avg(value)::DECIMAL(30, 10), 2)::DOUBLE AS mean,
       round_even(max(value)::DECIMAL(30, 10), 2)::DOUBLE AS max,
       count(*) - count(value) AS na_count, {round_half_even_sql("100 * na_count", "count(*)")} AS na_percent
FROM ({unpivot_sql("train_joined", [*NUMERIC_COLUMNS, "pobre"], "DOUBLE", "'train' AS split,")}
      UNION ALL {unpivot_sql("test_joined", NUMERIC_COLUMNS, "DOUBLE", "'test' AS split,")})
GROUP BY split, variable"""

JOB_TYPES = f"""WITH {joined_cte("train")},
cells AS (
    SELECT {AGE_BAND} AS age_group, p6430, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
    FROM train_joined WHERE p6430 IS NOT NULL GROUP BY 1, 2)
SELECT *, {round_half_even_sql("100 * n", "total")} AS porcentaje FROM cells"""

MISSING_JOB_TYPES = f"""WITH {joined_cte("test")},
cells AS (
    SELECT {AGE_BAND} AS age_group, p6430, count(*) - count(p6430) AS n, (sum(n) OVER ())::BIGINT AS total
    FROM test_joined GROUP BY 1, 2)
SELECT *, {round_half_even_sql("n", "total")} AS porcentaje FROM cells"""
