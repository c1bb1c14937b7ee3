"""DuckDB reference query used to test the ``workflow`` job."""

from hearthlens.plans import preparation_sql, reports_sql

STORED_ROW_COUNTS = f"""
SELECT 'numeric_profile_report' AS job, count(*) AS row_count FROM ({reports_sql.NUMERIC_PROFILE})
UNION ALL SELECT 'job_type_report', count(*) FROM ({reports_sql.JOB_TYPES})
UNION ALL SELECT 'missing_job_type_report', count(*) FROM ({reports_sql.MISSING_JOB_TYPES})
UNION ALL SELECT 'prepare_train_features', count(*) FROM ({preparation_sql.TRAIN_FEATURES})
UNION ALL SELECT 'prepare_test_features', count(*) FROM ({preparation_sql.TEST_FEATURES})
UNION ALL SELECT 'category_levels', count(*) FROM ({preparation_sql.CATEGORY_LEVELS})
UNION ALL SELECT 'elastic_net_predictions', count(DISTINCT id) FROM ({preparation_sql.TEST_FEATURES})"""
