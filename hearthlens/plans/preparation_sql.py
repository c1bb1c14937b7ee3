"""DuckDB reference queries used to test the ``preparation`` jobs."""

from hearthlens.plans.features_sql import (
    BOTH_SPLITS_CTES,
    LEARNED_CATEGORY_COLUMNS,
    TRAIN_CTES,
    unpivot_sql,
)

TRAIN_FEATURES = f"WITH {TRAIN_CTES} SELECT * EXCLUDE (orden) FROM train_heads"

TEST_FEATURES = (
    f"WITH {BOTH_SPLITS_CTES} SELECT * EXCLUDE (orden, pobre) FROM test_aligned"
)

CATEGORY_LEVELS = f"WITH {TRAIN_CTES} SELECT feature, level, position, n FROM levels"

UNSEEN_LEVELS = f"""WITH {BOTH_SPLITS_CTES}
SELECT variable AS feature, value AS level, count(*) AS n, count(DISTINCT id) AS households
FROM {unpivot_sql("test_heads", LEARNED_CATEGORY_COLUMNS, "TEXT", "id,")} ANTI JOIN levels ON variable = feature AND value = level
WHERE value IS NOT NULL GROUP BY ALL"""
