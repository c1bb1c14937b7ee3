"""Streaming household classification using naive Bayes with predictor set S13."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthlens.functions.expressions import as_columns
from hearthlens.models.naive_bayes import compute_class_statistics, log_odds_expression
from hearthlens.operators.columns import nan_to_null
from hearthlens.operators.encoding import Design
from hearthlens.operators.joins import null_safe_join
from hearthlens.plans.bayes_models import classify_by_log_odds
from hearthlens.plans.features import (
    CleaningStatistics,
    member_aggregates,
    with_cleaned_features,
    with_raw_features,
)
from hearthlens.plans.model_data import (
    PREDICTOR_SETS,
    encode_unlabelled,
    align_to_training_levels,
    prepare_model_data,
)
from hearthlens.sources.schemas import HOUSEHOLD_KEYS, to_ddl
from hearthlens.sources.sinks import write_table
from hearthlens.sources.tables import read_survey, stream_table
from hearthlens.streaming.tables import (
    FILES_PER_BATCH,
    HouseholdLookup,
    run_available_now,
)
from hearthlens.workspace import (
    list_committed_dirs,
    run_concurrently,
    is_committed,
    resolve_output_dir,
    create_small_df,
)

_PREDICTOR_SET = "S13"


class StoredModel(NamedTuple):
    """The artifacts fitted on the training survey that are needed for scoring."""

    design: Design
    cleaning: CleaningStatistics
    log_odds: str


def load_or_train_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> StoredModel:
    """Load the model from ``model_dir``, first fitting it on the training survey and saving it if none exists."""
    statistics_path = f"{model_dir}/class_statistics"
    preprocessing_path = f"{model_dir}/preparation"
    if not is_committed(spark, preprocessing_path):
        data = prepare_model_data(spark, data_dir, [_PREDICTOR_SET])
        write_table(
            compute_class_statistics(data.all_rows(_PREDICTOR_SET)), statistics_path
        )
        schema = to_ddl(
            dict.fromkeys(CleaningStatistics._fields, "double")
            | {"levels": "map<string, array<string>>"}
        )
        write_table(
            create_small_df(spark, [(*data.statistics, data.levels)], schema),
            preprocessing_path,
        )
    *cleaning_stats, levels = spark.read.parquet(preprocessing_path).first()
    design = Design.of(PREDICTOR_SETS[_PREDICTOR_SET].predictors, levels)
    log_odds = log_odds_expression(spark.read.parquet(statistics_path), design, folds=1)
    return StoredModel(design, CleaningStatistics(*cleaning_stats), log_odds)


def stream_score_households(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Classify streamed test households that have a head in the persons table, and append the predictions.

    Quantiles are not available for a stream, so housing costs are cleaned using the training quantiles. Each
    prediction is therefore independent of the other households in the stream.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "household_scores")

    def aggregate_members() -> DataFrame:
        persons = read_survey(spark, data_dir, "test").persons
        aggregates = persons.groupBy(*HOUSEHOLD_KEYS).agg(
            *as_columns(member_aggregates(persons))
        )
        return aggregates.where("heads > 0")

    household_stream = nan_to_null(
        stream_table(spark, data_dir, "test_households", files_per_batch)
    )
    model, member_lookup = run_concurrently(
        spark,
        lambda: load_or_train_model(spark, data_dir, f"{job_dir}/model"),
        lambda: HouseholdLookup.of(
            spark, f"{job_dir}/member_figures", aggregate_members
        ),
    )

    def classify(households: DataFrame, aggregates: DataFrame) -> DataFrame:
        raw_features = with_raw_features(
            null_safe_join(households, aggregates, HOUSEHOLD_KEYS)
        )
        features = align_to_training_levels(
            with_cleaned_features(raw_features, model.cleaning), model.design.levels
        )
        return classify_by_log_odds(
            encode_unlabelled(features, model.design), model.log_odds
        ).drop("label", "fold")

    def write_predictions(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            classify(batch_df, member_lookup.rows_of(batch_df)),
            f"{job_dir}/predictions/{batch_id}",
        )

    run_available_now(
        household_stream.writeStream.foreachBatch(write_predictions), job_dir
    )
    if batch_ids := list_committed_dirs(spark, f"{job_dir}/predictions"):
        return spark.read.parquet(
            *(f"{job_dir}/predictions/{batch_id}" for batch_id in batch_ids)
        )
    return create_small_df(
        spark,
        [],
        to_ddl(dict(classify(household_stream, member_lookup.all_rows()).dtypes)),
    )
