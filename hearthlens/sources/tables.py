"""Readers for the survey tables. Each table is a file or directory named ``<name>.parquet`` or ``<name>.csv``."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthlens.operators.columns import nan_to_null, select_like
from hearthlens.sources.schemas import (
    FREE_TEXT_COLUMNS,
    HOUSEHOLDS,
    LABEL,
    PERSONS,
    TABLES,
    Schema,
    to_ddl,
)
from hearthlens.workspace import run_concurrently, path_exists

SPLITS = ("train", "test")

# Training table columns that no feature depends on.
_OPTIONAL_COLUMNS = frozenset({"ingreso_hogar", "ingreso_persona", *FREE_TEXT_COLUMNS})

CSV_OPTIONS = {"header": True, "nullValue": "NA", "escape": '"'}


class Survey(NamedTuple):
    """The households (one row per ``id``) and persons of a survey. A person may have no matching household."""

    households: DataFrame
    persons: DataFrame


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read well-formed CSV with a header, treating empty values and ``NA`` as null. Infer the schema if none is given.

    A malformed line fails the job. Use ``sources.csv_lines`` for input that may contain malformed lines.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        emptyValue="NA",
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(
        path, schema=to_ddl(schema), multiLine=not FREE_TEXT_COLUMNS.isdisjoint(schema)
    )


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's Parquet path, or its CSV path if only the CSV exists."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    return (
        csv_path
        if path_exists(spark, csv_path) and not path_exists(spark, parquet_path)
        else parquet_path
    )


def _resolve_stored_schema(spark: SparkSession, path: str, name: str) -> Schema:
    """Return the declared schema without any optional columns that the stored table lacks.

    Raise ``ValueError`` if a required column is missing, since it would otherwise be read as all nulls.
    """
    stored_df = (
        spark.read.options(**CSV_OPTIONS).csv(path)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    stored_columns = {column.strip().lower() for column in stored_df.columns}
    if missing_columns := [
        column
        for column in TABLES[name]
        if column not in stored_columns | _OPTIONAL_COLUMNS
    ]:
        raise ValueError(
            f"Table {name} lacks the columns {', '.join(missing_columns)}."
        )
    return {
        column: dtype
        for column, dtype in TABLES[name].items()
        if column in stored_columns
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, failing if a required column is missing."""
    path = resolve_table_path(spark, data_dir, name)
    schema = _resolve_stored_schema(spark, path, name)
    return (
        read_csv(spark, path, schema)
        if path.endswith(".csv")
        else spark.read.schema(to_ddl(schema)).parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table's Parquet files as a stream, failing if the existing files lack a required column."""
    path = f"{data_dir}/{name}.parquet"
    if (
        path_exists(spark, path)
        and spark.read.schema(to_ddl(TABLES[name])).parquet(path).inputFiles()
    ):
        _resolve_stored_schema(spark, path, name)
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob; using a glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_survey(spark: SparkSession, data_dir: str, split: str) -> Survey:
    """Read a split, keeping only the label and the columns available at scoring time."""
    readers = (
        partial(read_table, spark, data_dir, f"{split}_{table}")
        for table in Survey._fields
    )
    households, persons = run_concurrently(spark, *readers)
    return Survey(
        nan_to_null(select_like(households, HOUSEHOLDS, extra=[LABEL])),
        nan_to_null(select_like(persons, PERSONS)),
    )
