"""DuckDB reference queries used to test the ``quality`` jobs."""

from hearthlens.plans.features_sql import HOUSEHOLD_JOIN_CONDITION, unpivot_sql
from hearthlens.sources.schemas import ANSWER_COLUMNS, TABLES


def _build_issues_sql(split: str) -> str:
    return f"""(
    WITH sizes AS (
        SELECT h.id, nper, count(DISTINCT orden) AS members, count(DISTINCT orden) FILTER (p6050 = 1) AS heads
        FROM {split}_households h LEFT JOIN {split}_persons p ON {HOUSEHOLD_JOIN_CONDITION} GROUP BY ALL)
    SELECT '{split}' AS split, * FROM (
        SELECT id, 'no_members' AS issue, members AS n FROM sizes WHERE members = 0
        UNION ALL SELECT id, 'no_head', members FROM sizes WHERE members > 0 AND heads = 0
        UNION ALL SELECT id, 'several_heads', heads FROM sizes WHERE heads > 1
        UNION ALL SELECT id, 'nper_mismatch', members FROM sizes WHERE members > 0 AND nper <> members
        UNION ALL SELECT id, if(id IN (SELECT id FROM sizes), 'key_mismatch', 'unknown_household'), count(*)
                  FROM {split}_persons p ANTI JOIN {split}_households h ON {HOUSEHOLD_JOIN_CONDITION} GROUP BY id
        UNION ALL SELECT id, 'repeated_person', count(*) - count(DISTINCT orden) AS extra
                  FROM {split}_persons GROUP BY id HAVING extra > 0))"""


def _codes(table: str) -> str:
    int_columns = [
        name for name, data_type in TABLES[table].items() if data_type == "int"
    ]
    return unpivot_sql(table, int_columns, "INT", f"'{table}' AS table_name, id,")


INTEGRITY_ISSUES = f"{_build_issues_sql('train')} UNION ALL {_build_issues_sql('test')}"

CODEBOOK_VIOLATIONS = f"""
SELECT table_name, variable AS question, value AS code, count(*) AS n, count(DISTINCT id) AS households,
       min(id) AS first_id
FROM ({" UNION ALL ".join(map(_codes, ["train_households", "train_persons", "test_households", "test_persons"]))})
ANTI JOIN codebook ON variable = question AND value = code
WHERE value IS NOT NULL AND variable IN (SELECT question FROM codebook) GROUP BY ALL"""

TRAIN_TEST_SHIFT = f"""
WITH shares AS (
    SELECT variable, value, count(*) FILTER (is_train) AS train_rows,
           train_rows / nullif((SELECT count(*) FROM train_persons), 0) AS train,
           count(*) FILTER (NOT is_train) / nullif((SELECT count(*) FROM test_persons), 0) AS test
    FROM ({unpivot_sql("train_persons", list(ANSWER_COLUMNS), "INT", "true AS is_train,")}
          UNION ALL {unpivot_sql("test_persons", list(ANSWER_COLUMNS), "INT", "false AS is_train,")})
    GROUP BY 1, 2)
SELECT variable, sum(train * (value IS NULL)::INT) AS train_missing, sum(test * (value IS NULL)::INT) AS test_missing,
       sum(abs(train - test)) / 2 AS distance, count(value) FILTER (train_rows = 0) AS unseen_values
FROM shares GROUP BY 1"""
