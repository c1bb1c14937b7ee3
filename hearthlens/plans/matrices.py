"""Jobs that expose intermediate model inputs as tables: rows, encodings, folds and oversampled data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.functions.expressions import to_select_exprs
from hearthlens.functions.households import POVERTY_LABEL_EXPR
from hearthlens.models.dataset import FINAL_FOLD, Dataset
from hearthlens.models.neighbours.smote import synthetic_rows
from hearthlens.operators.columns import is_complete, union_tables
from hearthlens.operators.encoding import (
    Design,
    encode_indicator_terms,
    encode_ordinal_from_table,
    encode_sparse_terms,
    standardize,
)
from hearthlens.operators.levels import align_levels, values_to_levels, learn_levels
from hearthlens.plans.features import (
    CATEGORIES,
    LEARNED_CATEGORIES,
    NUMERIC_FEATURES,
    household_features,
)
from hearthlens.plans.model_data import (
    DEFAULT_SEED,
    PREDICTOR_SETS,
    PREDICTORS,
    TEST_SPLIT,
    assign_folds_by_id,
    read_labelled_households,
    prepare_model_data,
    prepare_scoring_input,
    stratified_strategy,
    prepare_train_input,
)
from hearthlens.plans.preparation import both_splits, build_split_features
from hearthlens.sources.tables import read_survey
from hearthlens.workspace import materialize, repartition_and_materialize

COMPARED_SETS = ("S13", "S16", "S7", "S12", "X7", "ALL", "ALL2")

_S16 = PREDICTOR_SETS["S16"]
_S16_NUMERIC = tuple(name for name in _S16.predictors if name in NUMERIC_FEATURES)
_S16_CATEGORICAL = tuple(
    name for name in _S16.predictors if name not in NUMERIC_FEATURES
)


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the input shared by all models: one row per household, from its first head, with constant imputation."""
    train, test = both_splits(spark, data_dir)
    levels = learn_levels(train.head_rows, CATEGORIES)
    (aligned_test_df,) = align_levels(
        [values_to_levels(test.first_heads, CATEGORIES)], levels, LEARNED_CATEGORIES
    )
    splits = {
        "train": prepare_train_input(values_to_levels(train.first_heads, CATEGORIES)),
        "test": prepare_scoring_input(aligned_test_df),
    }
    columns = [
        "split",
        "id",
        "dominio",
        "pobre",
        f"{POVERTY_LABEL_EXPR} AS label",
        *PREDICTORS,
    ]
    return union_tables(splits, "split").selectExpr(*columns)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible households for each predictor set, and how many of them have no null predictors."""

    def build_counts_expr(name: str) -> str:
        predictor_set = PREDICTOR_SETS[name]
        fields = {
            "predictor_set": f"'{name}'",
            "predictors": str(len(predictor_set.predictors)),
            "eligible_rows": f"count_if({predictor_set.eligible})",
            "training_rows": f"count_if({predictor_set.trains_on})",
            "poor_rows": f"count_if({predictor_set.trains_on} AND pobre = 1)",
        }
        return f"struct({', '.join(to_select_exprs(fields))})"

    train_df = prepare_train_input(
        values_to_levels(
            build_split_features(spark, data_dir, "train").first_heads, CATEGORIES
        )
    )
    return train_df.agg(
        F.expr(f"array({', '.join(map(build_counts_expr, COMPARED_SETS))}) AS sets")
    ).selectExpr("inline(sets)")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse S16 design matrix for complete cases, using the same encoding for both splits."""
    data = prepare_model_data(
        spark, data_dir, ["S16"], unlabelled=TEST_SPLIT, with_levels=False
    )
    levels = materialize(data.level_table)
    keys = ["split", "id"]
    (test_df,) = align_levels([data.test], levels, _S16_CATEGORICAL)
    complete_df = union_tables(
        {"train": data.train, "test": prepare_scoring_input(test_df)}, "split"
    ).where(is_complete(_S16.predictors))
    numeric_terms_df = encode_sparse_terms(
        complete_df, Design.of(_S16_NUMERIC, {}), keys
    )
    return numeric_terms_df.union(
        encode_indicator_terms(complete_df, _S16_CATEGORICAL, levels, keys)
    )


def ordinal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training households as a numeric matrix without nulls, using ordinal encoding for categories."""
    data = prepare_model_data(spark, data_dir, ["ALL2"], with_levels=False)
    predictors = PREDICTOR_SETS["ALL2"].predictors
    categories = [name for name in predictors if name not in NUMERIC_FEATURES]
    return encode_ordinal_from_table(
        data.train, predictors, categories, data.level_table, keep=["id", "pobre"]
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric S16 predictors of both splits using statistics from the S16 training rows only."""
    data = prepare_model_data(
        spark, data_dir, ["S16"], unlabelled=TEST_SPLIT, with_levels=False
    )
    numeric_df = union_tables({"train": data.train, "test": data.test}, "split").select(
        "split", "id", *_S16_NUMERIC
    )
    return standardize(numeric_df, data.train.where(_S16.trains_on), _S16_NUMERIC)


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign the labelled households to five stratified folds."""
    return stratified_strategy(seed).assign(read_labelled_households(spark, data_dir))


def ordered_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled households, ordered by id, to three round-robin folds and ten contiguous blocks."""
    return assign_folds_by_id(read_labelled_households(spark, data_dir))


def smote_balance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the numeric predictors of the S16 training rows, oversampled with SMOTE to balance the classes."""
    design = Design.of(_S16_NUMERIC, {})
    features = household_features(
        read_survey(spark, data_dir, "train"),
        ["id", "dominio", "pobre", *_S16.predictors],
    )
    train_df = prepare_train_input(features.first_heads).where(_S16.trains_on)
    original_df = repartition_and_materialize(
        train_df.selectExpr(
            "id", "pobre AS label", "1 AS fold", f"{design.vector} AS x"
        ),
        "id",
    )
    synthetic_df = synthetic_rows(
        Dataset(original_df, design, folds=1), [FINAL_FOLD], seed
    )
    feature_exprs = {name: f"x[{index}]" for index, name in enumerate(_S16_NUMERIC)}
    return original_df.unionByName(synthetic_df, allowMissingColumns=True).selectExpr(
        "id",
        "coalesce(copy_no, 0) AS copy_no",
        "label AS pobre",
        "neighbour_id",
        "gap",
        *to_select_exprs(feature_exprs),
    )
