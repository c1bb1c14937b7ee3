"""Data quality checks to run on the survey tables before relying on downstream features or models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from hearthlens.functions.expressions import as_columns, is_in
from hearthlens.functions.members import IS_HEAD
from hearthlens.operators.columns import (
    with_expressions,
    find_columns,
    nan_to_null,
    union_tables,
)
from hearthlens.operators.joins import broadcast_if_small
from hearthlens.operators.levels import find_unknown_values
from hearthlens.operators.profiling import column_cardinalities, level_frequencies
from hearthlens.sources.schemas import ANSWER_COLUMNS, HOUSEHOLD_KEYS
from hearthlens.sources.tables import SPLITS, Survey, read_survey, read_table
from hearthlens.workspace import (
    run_concurrently,
    create_small_df,
    ensure_min_partitions,
)

_SURVEY_TABLES = (
    "train_households",
    "train_persons",
    "test_households",
    "test_persons",
)

# Issue name -> (condition, count to report), evaluated per household id.
_INTEGRITY_CHECKS = {
    "no_members": ("known AND members = 0", "0L"),
    "no_head": ("members > 0 AND heads = 0", "members"),
    "several_heads": ("heads > 1", "heads"),
    "nper_mismatch": ("members > 0 AND nper != members", "members"),
    "unknown_household": ("NOT known", "unmatched_rows"),
    "key_mismatch": ("known AND unmatched_rows > 0", "unmatched_rows"),
    "repeated_person": ("repeats > 0", "repeats"),
}


def integrity_issues(survey: Survey) -> DataFrame:
    """Find integrity issues that the join or the head filter would hide, one row per household ``id`` and ``issue``."""
    persons = survey.persons.groupBy(*HOUSEHOLD_KEYS, "orden").agg(
        *as_columns({"copies": "count(*)", "is_head": f"bool_or({IS_HEAD})"})
    )
    join_key_aggregates = {
        "matched": "count(is_household) > 0",
        "nper": "max(nper)",
        "members": "count(copies)",
        "heads": "count_if(is_head)",
        "rows": "coalesce(sum(copies), 0)",
    }
    id_aggregates = {
        "known": "bool_or(matched)",
        "nper": "max(nper)",
        "members": "sum(IF(matched, members, 0))",
        "heads": "sum(IF(matched, heads, 0))",
        "unmatched_rows": "sum(IF(matched, 0, rows))",
        "repeats": "sum(rows - members)",
    }
    stack_args = ", ".join(
        f"'{issue}', IF({condition}, {count}, NULL)"
        for issue, (condition, count) in _INTEGRITY_CHECKS.items()
    )
    return (
        survey.households.selectExpr(*HOUSEHOLD_KEYS, "nper", "true AS is_household")
        .unionByName(persons, allowMissingColumns=True)
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(*as_columns(join_key_aggregates))
        .groupBy("id")
        .agg(*as_columns(id_aggregates))
        .selectExpr(
            "id", f"stack({len(_INTEGRITY_CHECKS)}, {stack_args}) AS (issue, n)"
        )
        .where("n IS NOT NULL")
    )


def survey_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report households and persons in either split that feature preparation would silently drop or duplicate."""
    return union_tables(
        {
            split: integrity_issues(read_survey(spark, data_dir, split))
            for split in SPLITS
        },
        "split",
    )


def codebook_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer codes that the codebook does not allow, each with an example household id."""
    codebook = read_table(spark, data_dir, "codebook")
    allowed_codes = broadcast_if_small(
        codebook.selectExpr("question AS variable", "code AS value")
    )
    tables = {name: read_table(spark, data_dir, name) for name in _SURVEY_TABLES}
    int_columns = {
        name: find_columns(table, kind=IntegerType) for name, table in tables.items()
    }
    candidate_columns = sorted(
        {column for columns in int_columns.values() for column in columns}
    )
    questions = (
        codebook.where(is_in("question", candidate_columns))
        .select("question")
        .distinct()
    )
    codebook_columns = {question for (question,) in questions.collect()}
    violations = {
        name: find_unknown_values(
            table,
            allowed_codes,
            [column for column in int_columns[name] if column in codebook_columns],
            "id",
            "int",
        )
        for name, table in tables.items()
    }
    return union_tables(violations, "table_name").selectExpr(
        "table_name",
        "variable AS question",
        "value AS code",
        "n",
        "keys AS households",
        "first_key AS first_id",
    )


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test drift per question: missing rates, total variation ``distance`` and unseen value count."""
    persons = {
        split: read_table(spark, data_dir, f"{split}_persons") for split in SPLITS
    }
    row_counts = dict(
        zip(
            SPLITS,
            run_concurrently(spark, *(table.count for table in persons.values())),
        )
    )
    frequencies = {
        split: level_frequencies(table, ANSWER_COLUMNS, kind="int")
        for split, table in persons.items()
    }
    counts = union_tables(frequencies, "split")
    # Zero-count placeholder rows keep every question in the output, even if both tables are empty.
    questions = create_small_df(
        spark, [(column,) for column in ANSWER_COLUMNS], "variable string"
    )
    count_exprs = {split: f"sum(IF(split = '{split}', n, 0))" for split in SPLITS}
    share_exprs = {
        f"{split}_share": f"try_divide({split}, {row_count})"
        for split, row_count in row_counts.items()
    }
    drift_metrics = {
        "train_missing": "sum(train_share * int(value IS NULL))",
        "test_missing": "sum(test_share * int(value IS NULL))",
        "distance": "sum(abs(train_share - test_share)) / 2",
        "unseen_values": "count_if(value IS NOT NULL AND train = 0)",
    }
    value_counts = (
        counts.unionByName(questions, allowMissingColumns=True)
        .groupBy("variable", "value")
        .agg(*as_columns(count_exprs))
    )
    return (
        with_expressions(value_counts, share_exprs)
        .groupBy("variable")
        .agg(*as_columns(drift_metrics))
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each person column, to distinguish categorical from continuous columns."""
    return column_cardinalities(
        nan_to_null(ensure_min_partitions(read_table(spark, data_dir, "train_persons")))
    )
