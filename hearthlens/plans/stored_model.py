"""Jobs that train and persist the elastic net, then use the stored model to score new deliveries and revisions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.functions.expressions import literal, to_select_exprs
from hearthlens.functions.scores import classify
from hearthlens.models.logistic import MODEL_SCHEMA, LogisticModels, fit_logistic
from hearthlens.operators.columns import nan_to_null, union_tables
from hearthlens.operators.joins import aggregate_members
from hearthlens.plans.deliveries import accepted_delivery, merge_person_revisions
from hearthlens.plans.features import (
    MEMBER_COLUMNS,
    CleaningStatistics,
    household_features,
)
from hearthlens.plans.linear_models import (
    CHOSEN_ELASTIC_NET,
    select_candidate_score,
    tune_threshold,
)
from hearthlens.plans.model_data import (
    DEFAULT_SEED,
    align_to_training_levels,
    build_validation_dataset,
)
from hearthlens.plans.outputs import JobOutputs
from hearthlens.sources.schemas import HOUSEHOLD_KEYS
from hearthlens.sources.tables import Survey, read_survey, read_table
from hearthlens.workspace import (
    VersionedTable,
    run_concurrently,
    is_committed,
    materialize,
    resolve_output_dir,
    short_lived_shuffles,
    create_small_df,
)

STORED_MODEL = "stored_model"


@dataclass(frozen=True)
class PovertyModel:
    """A fitted model (coefficients, scaling and category levels) and its inclusive probability threshold for poverty."""

    fit: LogisticModels
    cut: float

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PovertyModel":
        """Load the model from ``model_dir``, the output directory of ``store_elastic_net``."""
        path = f"{model_dir}/{STORED_MODEL}/model"
        if not is_committed(spark, path):
            raise FileNotFoundError(f"There is no stored model in {model_dir}.")
        row = spark.read.parquet(path).first()
        return cls(LogisticModels.from_row(row), row.cut)

    def classify(
        self, survey: Survey, statistics: CleaningStatistics | None = None
    ) -> DataFrame:
        """Score every household that has a head, returning ``id``, ``complete``, ``probability`` and ``prediction``.

        The survey is cleaned using its own quantiles unless ``statistics`` is given.
        """
        design = self.fit.basis.design
        households = household_features(
            survey, ["id", *design.predictors], statistics
        ).first_heads
        feature_vectors = align_to_training_levels(
            households, design.levels
        ).selectExpr(
            "id",
            "0 AS fold",
            f"{design.vector} AS x",
            "forall(x, value -> value IS NOT NULL) AS complete",
        )
        columns = {
            "probability": "scores[0]",
            "prediction": classify("scores[0]", literal(self.cut), inclusive=True),
        }
        return materialize(
            self.fit.score(feature_vectors, ["id", "complete"]).selectExpr(
                "id", "complete", *to_select_exprs(columns)
            )
        )


def store_elastic_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the chosen elastic net on S16, tune its threshold on held-out scores, and save both, overwriting any previous model."""
    dataset = build_validation_dataset(spark, data_dir, "S16", seed)
    models = fit_logistic(dataset, [CHOSEN_ELASTIC_NET])
    with JobOutputs(spark, data_dir, output_dir, STORED_MODEL) as outputs:
        threshold = tune_threshold(
            materialize(select_candidate_score(models.score(dataset.rows))), outputs
        )
        outputs.table(
            "model",
            create_small_df(
                spark, [(*models.as_row(), threshold)], f"{MODEL_SCHEMA}, cut double"
            ),
        )
    return models.effects(spark)


def _load_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str | None,
    seed: int,
) -> PovertyModel:
    if model_dir is None:
        store_elastic_net(spark, data_dir, output_dir, seed)
    return PovertyModel.load(spark, model_dir or output_dir)


def score_with_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify the test tables and the CSV delivery with a stored model, and write a prediction file for each.

    ``model_dir`` is the output directory of ``store_elastic_net``. If given, no training table is read; otherwise the
    model is trained and stored first. Nothing is written if the model or a required column is missing.
    """
    output_dir = output_dir or resolve_output_dir(
        spark, data_dir, None, "stored_scoring"
    )
    test = read_survey(spark, data_dir, "test")
    for table_name in ("household_csv", "person_csv"):
        read_table(spark, data_dir, table_name)
    model = _load_model(spark, data_dir, output_dir, model_dir, seed)
    test_predictions, csv_predictions = run_concurrently(
        spark,
        lambda: model.classify(test),
        lambda: model.classify(accepted_delivery(spark, data_dir, output_dir)),
    )
    predictions_by_delivery = {"test": test_predictions, "csv": csv_predictions}
    with JobOutputs(spark, data_dir, output_dir, "scored_deliveries") as outputs:
        for name, predictions in predictions_by_delivery.items():
            outputs.predictions(name, predictions, "pobre")
    return union_tables(predictions_by_delivery, "delivery").selectExpr(
        "delivery",
        "id",
        "complete",
        "probability",
        f"{literal(model.cut)} AS cut",
        "prediction",
    )


def rescore_after_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score the test households before and after applying person revisions, and report changed predictions.

    Both versions are cleaned using the quantiles of the original tables, so only a household's own revisions
    affect its probability. See ``score_with_stored_model`` for ``model_dir``.
    """
    output_dir = output_dir or resolve_output_dir(spark, data_dir, None, "rescoring")
    test = read_survey(spark, data_dir, "test")
    unused_columns = [
        name for name in test.persons.columns if name not in MEMBER_COLUMNS
    ]
    revised_persons = nan_to_null(
        merge_person_revisions(spark, data_dir, unused_columns)
    )
    model, statistics = run_concurrently(
        spark,
        lambda: _load_model(spark, data_dir, output_dir, model_dir, seed),
        lambda: household_features(
            test, ["costo_vivienda", "tasa_dependencia"]
        ).statistics,
    )

    def score_version(persons: DataFrame, suffix: str) -> DataFrame:
        # Materialize the person rows: computing them requires a shuffle, and several steps each read a few columns.
        with short_lived_shuffles(spark):
            persons = VersionedTable().replace(persons)
        member_counts = aggregate_members(
            test.households, persons, HOUSEHOLD_KEYS
        ).select("id", "members")
        scored = member_counts.join(
            model.classify(test._replace(persons=persons), statistics), "id", "left"
        )
        return scored.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in scored.columns[1:]}
        )

    before, after = run_concurrently(
        spark,
        lambda: score_version(test.persons.distinct().drop(*unused_columns), "before"),
        lambda: score_version(revised_persons, "after"),
    )
    revised_ids = (
        read_table(spark, data_dir, "person_revisions")
        .select("id")
        .distinct()
        .withColumn("revised", F.lit(True))
    )
    status_expr = "IF(probability_before IS NULL, 'added', IF(probability_after IS NULL, 'removed', 'kept'))"
    comparison = before.join(after, "id").where(
        "probability_before IS NOT NULL OR probability_after IS NOT NULL"
    )
    result = materialize(
        comparison.join(revised_ids, "id", "left").selectExpr(
            "id",
            f"{status_expr} AS status",
            "nvl(revised, false) AS revised",
            *(
                f"{column}_{suffix}"
                for column in ("members", "probability")
                for suffix in ("before", "after")
            ),
            f"{literal(model.cut)} AS cut",
            "prediction_before",
            "prediction_after",
        )
    )
    with JobOutputs(spark, data_dir, output_dir, "rescored") as outputs:
        outputs.report(
            "changes",
            result.where("prediction_before IS DISTINCT FROM prediction_after"),
        )
        outputs.predictions(
            "predictions",
            result.where("status != 'removed'"),
            "pobre",
            "prediction_after",
        )
    return result
