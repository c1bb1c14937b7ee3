"""Jobs that build and store the household feature tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthlens.operators.joins import prepare_lookup_table
from hearthlens.operators.levels import (
    align_levels,
    values_to_levels,
    learn_levels,
    find_unknown_values,
)
from hearthlens.plans.features import (
    CATEGORIES,
    LEARNED_CATEGORIES,
    HouseholdFeatures,
    household_features,
)
from hearthlens.sources.feature_store import (
    TEST_FEATURES,
    TRAIN_FEATURES,
    FeatureTable,
    load_features,
    save_features,
)
from hearthlens.sources.tables import read_survey
from hearthlens.workspace import run_concurrently, resolve_output_dir, create_small_df


def build_split_features(
    spark: SparkSession, data_dir: str, split: str
) -> HouseholdFeatures:
    """Build the features for one split, cleaned using that split's quantiles."""
    return household_features(read_survey(spark, data_dir, split))


def both_splits(spark: SparkSession, data_dir: str) -> list[HouseholdFeatures]:
    """Build the train and test features concurrently."""
    return run_concurrently(
        spark,
        lambda: build_split_features(spark, data_dir, "train"),
        lambda: build_split_features(spark, data_dir, "test"),
    )


def build_feature_table(
    split_features: HouseholdFeatures, train_levels: DataFrame | None = None
) -> FeatureTable:
    """Encode categorical features as levels. If ``train_levels`` is given, align to it and set unseen values to null."""
    chosen_heads = split_features.first_heads.where("heads > 1").drop("heads")
    features = values_to_levels(split_features.head_rows, CATEGORIES)
    chosen_heads = values_to_levels(chosen_heads, CATEGORIES)
    schema = ", ".join(f"{name} double" for name in split_features.statistics._fields)
    statistics = create_small_df(
        features.sparkSession, [split_features.statistics], schema
    )
    if train_levels is None:
        return FeatureTable(
            features,
            learn_levels(split_features.head_rows, CATEGORIES),
            chosen_heads,
            statistics,
        )
    features, chosen_heads = align_levels(
        [features, chosen_heads], train_levels, LEARNED_CATEGORIES
    )
    return FeatureTable(features, train_levels, chosen_heads, statistics)


def prepare_train_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the labelled feature table, one row per household head, and store it with its category levels."""
    table = build_feature_table(build_split_features(spark, data_dir, "train"))
    return save_features(
        table, resolve_output_dir(spark, data_dir, output_dir, TRAIN_FEATURES)
    ).features


def prepare_test_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_store: str | None = None,
) -> DataFrame:
    """Build and store the unlabelled feature table, aligned to the training levels in ``train_store``.

    If ``train_store`` is not given, the training table is also built and stored.
    """
    output_dir = output_dir or resolve_output_dir(spark, data_dir, None, "both_splits")

    def load_or_build_train_table() -> FeatureTable:
        if train_store:
            return load_features(spark, train_store)
        table = build_feature_table(build_split_features(spark, data_dir, "train"))
        return save_features(
            table, resolve_output_dir(spark, data_dir, output_dir, TRAIN_FEATURES)
        )

    train, test = run_concurrently(
        spark,
        load_or_build_train_table,
        lambda: build_split_features(spark, data_dir, "test"),
    )
    table = build_feature_table(test, train.levels)
    return save_features(
        table, resolve_output_dir(spark, data_dir, output_dir, TEST_FEATURES)
    ).features


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered levels of each categorical training feature, with a row count per level."""
    return learn_levels(
        build_split_features(spark, data_dir, "train").head_rows, CATEGORIES
    )


def unseen_level_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical test values that are set to null because they do not occur in the training data."""
    train, test = both_splits(spark, data_dir)
    train_levels = prepare_lookup_table(
        learn_levels(train.head_rows, CATEGORIES).selectExpr(
            "feature AS variable", "level AS value"
        )
    )
    unseen_levels = find_unknown_values(
        values_to_levels(test.head_rows, CATEGORIES),
        train_levels,
        LEARNED_CATEGORIES,
        "id",
        "string",
    )
    return unseen_levels.selectExpr(
        "variable AS feature", "value AS level", "n", "keys AS households"
    )
