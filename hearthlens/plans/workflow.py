"""The whole project in one resumable run: reports, feature tables, a tuned model and its prediction files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthlens.plans import reports
from hearthlens.plans.linear_models import (
    ELASTIC_NET,
    TUNED_PREDICTIONS,
    predict_with_elastic_net,
)
from hearthlens.plans.model_data import (
    DEFAULT_SEED,
    TEST_SPLIT,
    prepare_model_data,
    stratified_strategy,
)
from hearthlens.plans.outputs import JobOutputs
from hearthlens.plans.preparation import prepare_test_features
from hearthlens.sources.feature_store import (
    TEST_FEATURES,
    TRAIN_FEATURES,
    load_features,
)
from hearthlens.sources.sinks import count_csv_rows, write_table
from hearthlens.sources.tables import SPLITS, read_table, resolve_table_path
from hearthlens.workspace import (
    run_concurrently,
    fingerprint_paths,
    is_committed,
    resolve_output_dir,
    create_small_df,
)

_INPUT_TABLES = ("train_households", "train_persons", "test_households", "test_persons")


def _run_stage(
    spark: SparkSession, marker: str, inputs: str, stage: Callable[[], object]
) -> None:
    """Run a stage unless its marker says that it was finished with these very inputs."""

    def mark(finished_with: str | None) -> None:
        write_table(create_small_df(spark, [(finished_with,)], "inputs string"), marker)

    if is_committed(spark, marker):
        if spark.read.parquet(marker).first().inputs == inputs:
            return
        mark(None)
    stage()
    mark(inputs)


def survey_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Go from the raw survey to reports, feature tables and elastic-net predictions; return what each job stored.

    A second run into the same folder skips every stage that finished, unless its input or seed has changed.
    Nothing is written if a table lacks a needed column.
    """
    for table in _INPUT_TABLES:
        read_table(spark, data_dir, table)
    folder = output_dir or resolve_output_dir(spark, data_dir, None, "survey")
    inputs = fingerprint_paths(
        spark, [resolve_table_path(spark, data_dir, table) for table in _INPUT_TABLES]
    )

    def run(job: Callable[[SparkSession, str, str], DataFrame]) -> None:
        _run_stage(
            spark,
            f"{folder}/_stages/{job.__name__}",
            inputs,
            lambda: job(spark, data_dir, folder),
        )

    def report(
        job: Callable[[SparkSession, str, str], DataFrame], *paths: str
    ) -> dict[str, int]:
        run(job)
        return {
            job.__name__: sum(
                count_csv_rows(spark, f"{folder}/{path}") for path in paths
            )
        }

    def prepare_and_model() -> dict[str, int]:
        run(prepare_test_features)
        train, test = (
            load_features(spark, f"{folder}/{name}")
            for name in (TRAIN_FEATURES, TEST_FEATURES)
        )

        def model() -> None:
            data = prepare_model_data(
                spark,
                data_dir,
                ["S16"],
                stratified_strategy(seed),
                TEST_SPLIT,
                feature_dir=folder,
            )
            predict_with_elastic_net(
                data.dataset("S16"), JobOutputs(spark, data_dir, folder, ELASTIC_NET)
            )

        _run_stage(
            spark,
            f"{folder}/_stages/elastic_net_predictions",
            f"{inputs}; seed {seed}",
            model,
        )
        return {
            "prepare_train_features": train.features.count(),
            "prepare_test_features": test.features.count(),
            "category_levels": train.levels.count(),
            "elastic_net_predictions": count_csv_rows(
                spark, f"{folder}/{ELASTIC_NET}/{TUNED_PREDICTIONS}"
            ),
        }

    stored = run_concurrently(
        spark,
        lambda: report(
            reports.numeric_profile_report,
            *(f"{reports.NUMERIC_PROFILE}/{split}" for split in SPLITS),
        ),
        lambda: report(reports.job_type_report, reports.JOB_TYPES),
        lambda: report(reports.missing_job_type_report, reports.MISSING_JOB_TYPES),
        prepare_and_model,
    )
    return create_small_df(
        spark,
        (row for counts in stored for row in counts.items()),
        "job string, row_count bigint",
    )
