"""Persistence for multi-table models. A single-row ``summary`` table, written last, is the commit marker."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from hearthlens.sources.sinks import write_table
from hearthlens.workspace import is_committed


@contextmanager
def storing_model(folder: str, summary: DataFrame) -> Iterator[None]:
    """Wrap a model's table writes and commit ``summary`` on success, so a mix of old and new tables cannot be loaded."""
    if is_committed(summary.sparkSession, f"{folder}/summary"):
        write_table(summary.limit(0), f"{folder}/summary")
    yield
    write_table(summary, f"{folder}/summary")


def read_summary(spark: SparkSession, folder: str) -> Row:
    """Return a stored model's summary row. Raise ``FileNotFoundError`` if the model is missing or incomplete."""
    summary = (
        spark.read.parquet(f"{folder}/summary").first()
        if is_committed(spark, f"{folder}/summary")
        else None
    )
    if summary is None:
        raise FileNotFoundError(f"There is no stored model in {folder}.")
    return summary
