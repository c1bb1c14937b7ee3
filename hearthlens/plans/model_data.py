"""Input preparation, predictor sets and fold strategies shared by all poverty models."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthlens.functions.households import IS_LABELLED
from hearthlens.models.dataset import FINAL_FOLD, Dataset
from hearthlens.operators.columns import with_expressions, is_complete
from hearthlens.operators.encoding import Design
from hearthlens.operators.folds import assign_ordered_folds, assign_stratified_folds
from hearthlens.operators.levels import (
    Levels,
    values_to_levels,
    nullify_unknown_levels,
    learn_levels,
    collect_levels,
)
from hearthlens.plans.features import (
    CATEGORIES,
    FEATURE_COLUMNS,
    CleaningStatistics,
    household_features,
)
from hearthlens.settings import FEATURE_DIR
from hearthlens.sources.feature_store import (
    TEST_FEATURES,
    TRAIN_FEATURES,
    load_features,
)
from hearthlens.sources.schemas import LABEL
from hearthlens.sources.tables import Survey, read_survey, read_table
from hearthlens.workspace import (
    run_concurrently,
    materialize,
    repartition_and_materialize,
)

DEFAULT_SEED = 1231
STRATIFIED_FOLDS = 5
ROUND_ROBIN_FOLDS = 3
BLOCK_FOLDS = 10

# Sentinel passed in place of a survey to score the test tables in the data directory.
TEST_SPLIT = "test"


class PredictorSet(NamedTuple):
    """Predictor names and a SQL predicate selecting the labelled households eligible for training."""

    predictors: tuple[str, ...]
    eligible: str = "true"

    @property
    def trains_on(self) -> str:
        """SQL predicate matching eligible rows with no null predictors."""
        return f"{self.eligible} AND {is_complete(self.predictors)}"


_NON_PREDICTOR_COLUMNS = (
    "id",
    "dominio",
    "npersug",
    "li",
    "lp",
    "fex_c",
    "fex_dpto",
    LABEL,
)
PREDICTORS = tuple(
    name for name in FEATURE_COLUMNS if name not in _NON_PREDICTOR_COLUMNS
)

# Named predictor sets used by the models.
_S13 = tuple("""
    median_education costo_vivienda recibe_subsidios num_cuartos num_ocupados vulnerabilidad regimen_subsidiado
    hacinamiento num_dependientes nper recibe_remesas tipo_posesion int_subempleo
    """.split())
_S7 = tuple(
    "tasa_dependencia nper median_education hacinamiento costo_vivienda vulnerabilidad edad_jefe".split()
)
_X7_NAMES = "tasa_dependencia vulnerabilidad_laboral median_education hacinamiento vulnerabilidad rural recibe_subsidios"
PREDICTOR_SETS = {
    "S13": PredictorSet(_S13),
    "S16": PredictorSet(
        (*_S13, "clase", "ing_nomonet", "tasa_dependencia"),
        eligible="dominio != 'BOGOTA'",
    ),
    "S7": PredictorSet(_S7),
    "S12": PredictorSet(
        (
            *_S7,
            *"recibe_subsidios num_dependientes recibe_remesas num_dormitorios informal".split(),
        )
    ),
    "X7": PredictorSet(tuple(_X7_NAMES.split())),
    "ALL": PredictorSet(PREDICTORS),
    "ALL2": PredictorSet(tuple(name for name in PREDICTORS if name != "clase")),
    "HEALTH": PredictorSet(("vulnerabilidad",)),
}


def _resolve_predictor_set(predictor_set: str | PredictorSet) -> PredictorSet:
    return (
        PREDICTOR_SETS[predictor_set]
        if isinstance(predictor_set, str)
        else predictor_set
    )


# Impute an unknown activity as "other". Worker counts unseen in training are assumed to be very large.
_TRAIN_FILL_VALUES = {"actividad_jefe": "6"}
_TEST_FILL_VALUES = _TRAIN_FILL_VALUES | {"num_ocupados": "mas_de_8"}


def read_labelled_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``id`` and label of every labelled training household."""
    return (
        read_table(spark, data_dir, "train_households")
        .where(IS_LABELLED)
        .select("id", LABEL)
    )


class FoldStrategy(NamedTuple):
    """A fold count and a function that maps labelled households to their ``id`` and ``fold``."""

    folds: int
    assign: Callable[[DataFrame], DataFrame]


def stratified_strategy(seed: int, num_folds: int = STRATIFIED_FOLDS) -> FoldStrategy:
    """Return a strategy that assigns random folds stratified by label."""
    return FoldStrategy(
        num_folds,
        lambda households: assign_stratified_folds(
            households, "id", LABEL, num_folds, seed
        ),
    )


def assign_folds_by_id(households: DataFrame) -> DataFrame:
    """Return each household's position in id order, its round-robin fold and its contiguous block fold."""
    return assign_ordered_folds(
        households.select("id"), "id", ROUND_ROBIN_FOLDS, BLOCK_FOLDS
    )


ROUND_ROBIN_STRATEGY = FoldStrategy(
    ROUND_ROBIN_FOLDS,
    lambda df: assign_folds_by_id(df).withColumnRenamed("round_robin_fold", "fold"),
)
BLOCK_STRATEGY = FoldStrategy(
    BLOCK_FOLDS,
    lambda df: assign_folds_by_id(df).withColumnRenamed("block_fold", "fold"),
)


def _fill_nulls(features: DataFrame, fill_values: dict[str, str]) -> DataFrame:
    return features.fillna(
        {name: level for name, level in fill_values.items() if name in features.columns}
    )


def prepare_train_input(features: DataFrame) -> DataFrame:
    """Filter a one-row-per-household feature table to labelled rows and apply constant imputation."""
    return _fill_nulls(
        with_expressions(features, {LABEL: f"int({LABEL})"}).where(IS_LABELLED),
        _TRAIN_FILL_VALUES,
    )


def prepare_scoring_input(features: DataFrame) -> DataFrame:
    """Apply constant imputation to unlabelled features that are already aligned to the training levels."""
    return _fill_nulls(features, _TEST_FILL_VALUES)


def align_to_training_levels(households: DataFrame, levels: Levels) -> DataFrame:
    """Map raw categorical values to the training levels, then apply ``prepare_scoring_input``."""
    return prepare_scoring_input(
        nullify_unknown_levels(values_to_levels(households, CATEGORIES), levels)
    )


def encode_unlabelled(df: DataFrame, design: Design, *extra_exprs: str) -> DataFrame:
    """Encode unlabelled rows in the ``Dataset`` schema, appending any extra select expressions."""
    return df.selectExpr(
        "id",
        "int(NULL) AS label",
        f"{FINAL_FOLD} AS fold",
        f"{design.vector} AS x",
        *extra_exprs,
    )


@dataclass(frozen=True)
class ModelData:
    """Household-level model input: ``train`` rows with a label and ``fold``, and optional ``test`` rows to score."""

    train: DataFrame
    test: DataFrame | None
    levels: Levels
    folds: int
    statistics: CleaningStatistics | None = None
    level_table: DataFrame | None = None

    def on_levels(self, levels: Levels) -> "ModelData":
        """Return a copy aligned to the categorical levels of a previously fitted model. Unseen values become null."""
        test_df = (
            None
            if self.test is None
            else prepare_scoring_input(nullify_unknown_levels(self.test, levels))
        )
        return replace(
            self,
            train=nullify_unknown_levels(self.train, levels),
            test=test_df,
            levels=levels,
        )

    def design(self, predictor_set: str | PredictorSet) -> Design:
        """Return the design matrix terms for a predictor set."""
        return Design.of(_resolve_predictor_set(predictor_set).predictors, self.levels)

    def all_rows(self, predictor_set: str | PredictorSet) -> Dataset:
        """Encode all rows without filtering, for models that support missing values."""
        design = self.design(predictor_set)
        encoded_df = self.train.selectExpr(
            "id", f"{LABEL} AS label", "fold", f"{design.vector} AS x"
        )
        encoded_df = (
            encoded_df
            if self.test is None
            else encoded_df.union(encode_unlabelled(self.test, design))
        )
        return Dataset(encoded_df, design, self.folds)

    def dataset(self, predictor_set: str | PredictorSet) -> Dataset:
        """Encode the predictor set's training rows and all test rows, and materialize them for iterative fitting."""
        data = replace(
            self,
            train=self.train.where(_resolve_predictor_set(predictor_set).trains_on),
        ).all_rows(predictor_set)
        return replace(data, rows=repartition_and_materialize(data.rows, "id"))


def prepare_model_data(
    spark: SparkSession,
    data_dir: str,
    predictor_sets: Sequence[str | PredictorSet],
    fold_strategy: FoldStrategy | None = None,
    unlabelled: Survey | Literal["test"] | None = None,
    feature_dir: str | None = None,
    with_levels: bool = True,
) -> ModelData:
    """Compute only the features the predictor sets need, for the training survey and an optional survey to score.

    Without ``fold_strategy``, all training rows are assigned to fold 1. If ``feature_dir`` or
    ``spark.hearthlens.featureDir`` is set, training and test features are loaded from that feature store instead.
    Pass ``with_levels=False`` to skip collecting the categorical levels to the driver, which avoids the cardinality
    limit. Test rows then keep their unseen values until the caller aligns them with ``level_table``.
    """
    predictors = list(
        dict.fromkeys(
            name
            for key in predictor_sets
            for name in _resolve_predictor_set(key).predictors
        )
    )
    categories = [category for category in CATEGORIES if category.name in predictors]
    columns = ["id", "dominio", LABEL, *predictors]
    level_columns = [category.name for category in categories if with_levels]
    store_dir = feature_dir or FEATURE_DIR.of(spark)

    def load_training_tables() -> (
        tuple[DataFrame, DataFrame | None, CleaningStatistics]
    ):
        if store_dir:
            stored = load_features(spark, f"{store_dir}/{TRAIN_FEATURES}")
            return (
                stored.one_per_household(),
                stored.levels,
                CleaningStatistics(*stored.statistics.first()),
            )
        features = household_features(read_survey(spark, data_dir, "train"), columns)
        levels_df = learn_levels(features.head_rows, categories) if categories else None
        return (
            values_to_levels(features.first_heads, categories),
            levels_df,
            features.statistics,
        )

    def load_training_data() -> (
        tuple[DataFrame, DataFrame | None, Levels, CleaningStatistics]
    ):
        features_df, levels_df, statistics = load_training_tables()
        return (
            features_df,
            levels_df,
            collect_levels(levels_df, level_columns) if level_columns else {},
            statistics,
        )

    def load_scoring_data() -> DataFrame:
        if store_dir and unlabelled == TEST_SPLIT:
            return load_features(
                spark, f"{store_dir}/{TEST_FEATURES}"
            ).one_per_household()
        survey = (
            read_survey(spark, data_dir, TEST_SPLIT)
            if unlabelled == TEST_SPLIT
            else unlabelled
        )
        return values_to_levels(
            household_features(survey, columns).first_heads, categories
        )

    (train_df, level_table, levels, statistics), scoring_df, folds_df = (
        run_concurrently(
            spark,
            load_training_data,
            lambda: unlabelled and load_scoring_data(),
            lambda: fold_strategy
            and materialize(
                fold_strategy.assign(read_labelled_households(spark, data_dir)).select(
                    "id", "fold"
                )
            ),
        )
    )
    return ModelData(
        train=(
            prepare_train_input(train_df).join(folds_df, "id")
            if fold_strategy
            else with_expressions(prepare_train_input(train_df), {"fold": "1"})
        ),
        test=(
            prepare_scoring_input(nullify_unknown_levels(scoring_df, levels))
            if unlabelled
            else None
        ),
        levels=levels,
        folds=fold_strategy.folds if fold_strategy else 1,
        statistics=statistics,
        level_table=level_table,
    )


def build_validation_dataset(
    spark: SparkSession, data_dir: str, predictor_set: str | PredictorSet, seed: int
) -> Dataset:
    """Build a dataset of the predictor set's training rows in five stratified folds."""
    return prepare_model_data(
        spark, data_dir, [predictor_set], stratified_strategy(seed)
    ).dataset(predictor_set)


def build_prediction_dataset(
    spark: SparkSession, data_dir: str, predictor_set: str | PredictorSet, seed: int
) -> Dataset:
    """Build a dataset of the predictor set's training rows in five stratified folds, plus the test households."""
    return prepare_model_data(
        spark, data_dir, [predictor_set], stratified_strategy(seed), TEST_SPLIT
    ).dataset(predictor_set)


def format_split_results(
    scores: DataFrame, *columns: str, labelled_split: str = "heldout"
) -> DataFrame:
    """Format scored rows as a job result with ``split``, ``id``, the true label and the given expressions."""
    return scores.selectExpr(
        f"IF(fold = {FINAL_FOLD}, 'test', '{labelled_split}') AS split",
        "id",
        f"label AS {LABEL}",
        *columns,
    )
