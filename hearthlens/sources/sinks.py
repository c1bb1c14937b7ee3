"""Writers for tables, reports and prediction files. A rerun overwrites only its own previous output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hearthlens.sources.tables import CSV_OPTIONS
from hearthlens.workspace import has_non_spark_files


def _create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    if has_non_spark_files(df.sparkSession, path, partition_by):
        raise FileExistsError(f"{path} holds files that Spark did not write.")
    return df.write.mode("overwrite")


def _write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    writer = _create_overwrite_writer(df, path).options(**CSV_OPTIONS)
    writer.csv(
        path,
        quoteAll=quote_all,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return the stored copy."""
    _create_overwrite_writer(df, path, partition_by).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(
    df: DataFrame,
    path: str,
    order: Sequence[str] = (),
    headers: Mapping[str, str] | None = None,
) -> None:
    """Write an aggregated table as human-readable CSV, sorted by ``order`` (default: the first column).

    Nulls are written as ``NA``. Spark coalesces the partitions of a small sort, so a short report is a single file.
    """
    sorted_df = df.orderBy(*(order or df.columns[:1]))
    _write_csv(sorted_df.withColumnsRenamed(dict(headers or {})), path)


def write_predictions(
    df: DataFrame,
    path: str,
    header: str,
    prediction: str = "prediction",
    quote_all: bool = False,
) -> None:
    """Write ``id`` and the predicted class as CSV, using ``header`` as the name of the class column."""
    _write_csv(df.selectExpr("id", f"int({prediction}) AS `{header}`"), path, quote_all)


def count_csv_rows(spark: SparkSession, path: str) -> int:
    """Count the data rows in a CSV report or prediction file."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).count()
