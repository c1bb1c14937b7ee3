"""Tree ensemble diagnostics: out-of-bag error by forest size, and permutation feature importance."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthlens.functions.expressions import sql_literals
from hearthlens.functions.scores import F1
from hearthlens.models.dataset import FINAL_FOLD
from hearthlens.models.trees.bins import DEFAULT_BINS, bin_rows
from hearthlens.models.trees.boosting import MAX_TRAINING_ROWS, Boosting
from hearthlens.models.trees.forest import Forests, ForestSetting
from hearthlens.models.trees.scrambling import scrambled_areas
from hearthlens.operators.metrics import ranking_summary
from hearthlens.plans.boosted_models import REGULARISED, regularised_method
from hearthlens.plans.model_data import (
    DEFAULT_SEED,
    prepare_model_data,
    build_validation_dataset,
)
from hearthlens.plans.stored_ensembles import ENSEMBLE_TREES, FOREST, Ensemble
from hearthlens.workspace import (
    run_concurrently,
    materialize,
    new_scratch_path,
    create_small_df,
)

FOREST_SIZES = (1, 5, 10, 25, 50, 100, 200, 300, 400, 500)

# The stratified fold held out for permutation importance. The ensembles are trained on the remaining folds.
PERMUTATION_FOLD = 1


def forest_error_curve(
    spark: SparkSession,
    data_dir: str,
    predictor_set: str = "S7",
    sizes: Sequence[int] = FOREST_SIZES,
    mtry: int = FOREST.mtry,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute a random forest's out-of-bag error by number of trees, to help choose the forest size.

    A single forest is trained, and each size ``n`` in the ascending ``sizes`` is evaluated on its first ``n`` trees.
    ``households`` counts the rows that are out-of-bag for at least one of those trees. Sizes with none are omitted.
    """
    binned_data = bin_rows(
        prepare_model_data(spark, data_dir, [predictor_set]).dataset(predictor_set),
        max_bins,
    )
    oob_df = Forests(binned_data, [ForestSetting(mtry)], max(sizes), seed).out_of_bag(
        sizes
    )
    scores_df = oob_df.selectExpr("label", "posexplode(scores) AS (size, score)").where(
        "score IS NOT NULL"
    )
    return ranking_summary(scores_df, ["size"]).selectExpr(
        f"int(array({sql_literals(sizes)})[size]) AS trees",
        "tp + fp + fn + tn AS households",
        "(fp + fn) / (tp + fp + fn + tn) AS oob_error",
        f"{F1} AS f1",
        "auc",
    )


def ensemble_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    predictor_set: str = "S7",
    trees: int = ENSEMBLE_TREES,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_BINS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Rank predictors by permutation importance (drop in holdout AUC) for a random forest and for boosted trees.

    Both models are trained on four of the five stratified folds and evaluated on the fifth. ``importance`` is ``auc``
    minus ``scrambled_auc``, and is near zero or negative for predictors the model does not need. Ties are broken by
    name. The metrics are null if the holdout fold is missing a class.
    """
    data = build_validation_dataset(spark, data_dir, predictor_set, seed)
    train_data = bin_rows(
        replace(data, rows=data.rows.where(f"fold != {PERMUTATION_FOLD}")), max_bins
    )
    holdout_df = materialize(
        train_data.bins.apply(data.rows.where(f"fold = {PERMUTATION_FOLD}"))
    )

    def fit_forest() -> Ensemble:
        return Forests(train_data, [FOREST], trees, seed).store(
            new_scratch_path(spark, "forest")
        )

    def fit_boosted_trees() -> Ensemble:
        booster = Boosting(
            train_data,
            [REGULARISED],
            [FINAL_FOLD],
            seed,
            regularised_method(max_training_rows),
        )
        booster.grow_to([trees])
        return booster.final_model()

    def compute_importances(model_name: str) -> list[tuple]:
        baseline_auc, permuted_aucs = scrambled_areas(
            fitters[model_name]().score, holdout_df, train_data.bins, seed
        )
        importances = {
            name: None if auc is None else baseline_auc - auc
            for name, auc in permuted_aucs.items()
        }
        ranked_names = sorted(
            importances, key=lambda name: (-(importances[name] or 0), name)
        )
        return [
            (
                model_name,
                name,
                baseline_auc,
                permuted_aucs[name],
                importances[name],
                rank,
            )
            for rank, name in enumerate(ranked_names, 1)
        ]

    fitters = {"forest": fit_forest, "boosting": fit_boosted_trees}
    rows = [
        row
        for model_rows in run_concurrently(
            spark, *(partial(compute_importances, model_name) for model_name in fitters)
        )
        for row in model_rows
    ]
    schema = "model string, variable string, auc double, scrambled_auc double, importance double, position int"
    return create_small_df(spark, rows, schema)
