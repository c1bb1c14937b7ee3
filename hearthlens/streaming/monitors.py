"""Small streaming aggregates for monitoring data quality and model performance."""

from pyspark.sql import DataFrame, SparkSession

from hearthlens.operators.columns import nan_to_null, numeric_columns
from hearthlens.operators.metrics import (
    confusion_counts,
    confusion_matrix,
    filter_valid_scores,
)
from hearthlens.operators.profiling import numeric_profile
from hearthlens.sources.schemas import LABEL
from hearthlens.sources.tables import stream_table
from hearthlens.streaming.tables import FILES_PER_BATCH, write_versioned_summary
from hearthlens.workspace import resolve_output_dir


def stream_numeric_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the range, mean and missing rate of each numeric column over the stream of test persons."""
    persons = nan_to_null(
        stream_table(spark, data_dir, "test_persons", files_per_batch)
    )
    profile = numeric_profile(persons, numeric_columns(persons))
    return write_versioned_summary(
        profile, resolve_output_dir(spark, data_dir, output_dir, "person_profile")
    )


def stream_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a confusion matrix for each model run over the stream of validation scores."""
    scores = filter_valid_scores(
        stream_table(spark, data_dir, "holdout_scores", files_per_batch), LABEL, "score"
    )
    matrix = confusion_matrix(confusion_counts(scores, ["run_id"]), ["run_id"])
    return write_versioned_summary(
        matrix, resolve_output_dir(spark, data_dir, output_dir, "confusion_matrix")
    )
