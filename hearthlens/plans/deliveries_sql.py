"""DuckDB reference queries that the tests use to verify the ``deliveries`` jobs."""

from hearthlens.plans.bayes_models_sql import bayes_scores_sql
from hearthlens.plans.features_sql import TRAIN_CTES, aligned_cte
from hearthlens.sources.schemas import HOUSEHOLDS, PERSONS, Schema

_CSV_FIELD_PATTERN = r'([ \t]*"(?:[^"]|"")*"[ \t]*|[^,"]*),'
_IS_DOUBLE = r"""coalesce(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                          AND isfinite(try_cast(field AS DOUBLE)), false)"""
_IS_INT = r"regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS INT) IS NOT NULL"


def _fields(table: str, schema: Schema) -> str:
    """Build a subquery that parses each well-formed CSV data line into one row per field."""
    return f"""(
    SELECT line_id, position::INT AS position, column_name, kind, trim(raw, ' ' || chr(9)) AS bare,
           nullif(nullif(if(bare LIKE '"%', replace(bare[2:-2], '""', '"'), bare), ''), 'NA') AS field
    FROM (SELECT line_id, unnest(parts) AS raw, generate_subscripts(parts, 1) AS position,
                 unnest({list(schema)}) AS column_name, unnest({list(schema.values())}) AS kind
          FROM (SELECT line_id, regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1) AS parts FROM {table}
                WHERE line_no <> 1 AND regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})*'))
          WHERE len(parts) = {len(schema)}))"""


def _ingest_sql(table: str, schema: Schema, keys: int) -> str:
    select_list = ", ".join(
        f"if(status = 'ok', try_cast(max(field) FILTER (column_name = '{name}') AS {data_type}), NULL) AS {name}"
        for name, data_type in schema.items()
    )
    return f"""
    SELECT line_id,
        CASE WHEN count(position) = 0 THEN 'bad_shape'
             WHEN count(field) FILTER (kind = 'int' AND NOT ({_IS_INT}) OR kind = 'double' AND NOT {_IS_DOUBLE}) > 0
                 THEN 'bad_number'
             WHEN count(field) FILTER (position <= {keys}) < {keys} THEN 'no_key' ELSE 'ok' END AS status,
        {select_list}
    FROM {table} LEFT JOIN {_fields(table, schema)} USING (line_id)
    WHERE line_no <> 1 AND line_text <> '' GROUP BY line_id"""


def _infer_schema_sql(table: str, schema: Schema) -> str:
    return f"""
    SELECT '{table}' AS table_name, position, column_name, count(*) - count(field) AS missing,
           count(*) FILTER ({_IS_DOUBLE} AND NOT regexp_matches(field, '^0[0-9]')) AS numbers,
           count(field) - numbers AS texts,
           CASE WHEN texts > 0 THEN 'string' WHEN numbers > 0 THEN 'double' END AS inferred_type
    FROM (FROM {_fields(table, schema)}
          QUALIFY count(*) FILTER (position = 1 AND field = 'id') OVER (PARTITION BY line_id) = 0)
    GROUP BY position, column_name"""


HOUSEHOLD_LINES = _ingest_sql("household_csv", HOUSEHOLDS, keys=1)

PERSON_LINES = _ingest_sql("person_csv", PERSONS, keys=2)

INFERRED_SCHEMA = f"{_infer_schema_sql('household_csv', HOUSEHOLDS)} UNION ALL {_infer_schema_sql('person_csv', PERSONS)}"

DELIVERY_SCORES = f"""WITH {TRAIN_CTES},
delivered_households AS (
    FROM ({HOUSEHOLD_LINES}) WHERE status = 'ok' QUALIFY line_id = min(line_id) OVER (PARTITION BY id)),
delivered_persons AS (
    FROM ({PERSON_LINES}) WHERE status = 'ok' QUALIFY line_id = min(line_id) OVER (PARTITION BY id, orden)),
{aligned_cte("delivered")}
SELECT id, log_odds, prediction FROM {bayes_scores_sql("S13", "(SELECT *, 0 AS fold FROM delivered_input)")}"""

REVISED_PERSONS = """
SELECT * EXCLUDE (revision_id, change_kind, revised_at, received_at)
FROM (FROM person_revisions
      QUALIFY row_number() OVER (PARTITION BY id, orden ORDER BY revised_at DESC, revision_id DESC) = 1)
WHERE change_kind <> 'delete'
UNION ALL BY NAME
SELECT DISTINCT * FROM test_persons ANTI JOIN person_revisions USING (id, orden)"""
