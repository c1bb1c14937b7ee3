"""Poverty analysis jobs: correlations, coefficients, prediction explanations and regional poverty rates."""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.functions.expressions import as_columns, literal, to_select_exprs
from hearthlens.functions.scores import F1
from hearthlens.models.dataset import FINAL_FOLD, class_sizes
from hearthlens.models.logistic import fit_logistic, regression_table
from hearthlens.models.moments import correlation_matrix
from hearthlens.models.transfer import score_leave_one_group_out
from hearthlens.operators.columns import union_tables
from hearthlens.operators.joins import null_safe_join
from hearthlens.operators.metrics import ranking_summary
from hearthlens.plans.linear_models import CHOSEN_ELASTIC_NET, elastic_net_predictions
from hearthlens.plans.model_data import DEFAULT_SEED, TEST_SPLIT, prepare_model_data
from hearthlens.plans.outputs import JobOutputs
from hearthlens.sources.schemas import LABEL
from hearthlens.sources.tables import read_table
from hearthlens.workspace import resolve_output_dir, create_small_df

# Correlations within this tolerance of 0 are treated as floating-point error.
_CORRELATION_TOLERANCE = 1e-9


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the S13 logistic regression table, with each term's effect on the odds of poverty and standard error."""
    return regression_table(prepare_model_data(spark, data_dir, ["S13"]).dataset("S13"))


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the non-constant encoded terms, including the label."""
    data = prepare_model_data(spark, data_dir, ["ALL"]).dataset("ALL")
    row_count, matrix = correlation_matrix(data)
    matrix[np.abs(matrix) <= _CORRELATION_TOLERANCE] = 0
    terms = sorted(
        (name, index)
        for index, name in enumerate([*data.design.term_names, LABEL])
        if matrix[index, index]
    )
    rows = [
        (term_a, term_b, row_count, float(matrix[i, j]))
        for (term_a, i), (term_b, j) in combinations(terms, 2)
    ]
    return create_small_df(
        spark, rows, "term_a string, term_b string, n bigint, correlation double"
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test household's elastic net log-odds into per-predictor contributions.

    ``base`` is the mean log-odds of the training rows, and ``position`` ranks contributions by descending magnitude.
    Households with a null predictor are excluded. The result is empty if the training rows are missing a class.
    """
    data = prepare_model_data(spark, data_dir, ["S16"], unlabelled=TEST_SPLIT).dataset(
        "S16"
    )
    base_log_odds, contributions = fit_logistic(
        data, [CHOSEN_ELASTIC_NET], [FINAL_FOLD]
    ).contributions()
    has_both_classes = all(class_sizes(data.labelled, [FINAL_FOLD])[FINAL_FOLD])
    test_df = data.rows.where(
        f"{has_both_classes} AND fold = {FINAL_FOLD} AND size(array_compact(x)) = size(x)"
    )
    structs = (
        f"struct(-abs({expr}) AS size, {literal(name)} AS name, {expr} AS part)"
        for name, expr in contributions.items()
    )
    totals = {
        "base": literal(base_log_odds),
        "log_odds": " + ".join([literal(base_log_odds), *contributions.values()]),
    }
    ranked_df = test_df.selectExpr(
        "id",
        *to_select_exprs(totals),
        f"sort_array(array({', '.join(structs)})) AS parts",
    )
    columns = {
        "predictor": "col.name",
        "contribution": "col.part",
        "position": "pos + 1",
    }
    return ranked_df.selectExpr("*", "posexplode(parts)").selectExpr(
        "id", *to_select_exprs(columns), *totals
    )


def validate_unseen_provinces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate how well the elastic net generalizes using leave-one-province-out cross-validation.

    A province has no predictions if its training set is missing a class. Writes all held-out probabilities.
    """
    data = prepare_model_data(spark, data_dir, ["S16"]).dataset("S16")
    provinces = read_table(spark, data_dir, "train_households").select("id", "depto")
    scores = score_leave_one_group_out(data, provinces, "depto", CHOSEN_ELASTIC_NET)
    with JobOutputs(spark, data_dir, output_dir, "unseen_provinces") as outputs:
        outputs.table(
            "held_out",
            scores.selectExpr(
                "id", "depto", f"label AS {LABEL}", "score AS probability"
            ),
        )
    agg_exprs = {
        "households": "count(*)",
        "observed_rate": "avg(label)",
        "expected_rate": "avg(score)",
    }
    metrics_df = ranking_summary(
        scores.where("score IS NOT NULL"), ["depto"]
    ).selectExpr("depto", "auc", f"{F1} AS f1")
    return null_safe_join(
        scores.groupBy("depto").agg(*as_columns(agg_exprs)),
        metrics_df,
        ["depto"],
        "left",
    )


def weighted_poverty_rates(predictions: DataFrame, households: DataFrame) -> DataFrame:
    """Compute population-weighted observed, expected and predicted poverty rates per ``split``, overall and by area.

    Each household has weight ``fex_c * nper``, or 0 unless both values are finite and positive.
    """
    weight_expr = (
        "IF(fex_c > 0 AND fex_c < double('inf') AND nper > 0, fex_c * nper, 0D)"
    )
    rate_columns = {
        "observed_rate": LABEL,
        "expected_rate": "probability",
        "predicted_rate": "tuned_prediction",
    }
    agg_exprs = {
        "scope": "IF(grouping(dominio) = 1, 'all', 'area')",
        "households": "count(*)",
        "people": "sum(weight)",
    }
    agg_exprs |= {
        name: f"try_divide(sum(weight * {column}), sum(weight))"
        for name, column in rate_columns.items()
    }
    weighted_df = predictions.join(households, ["split", "id"]).withColumn(
        "weight", F.expr(weight_expr)
    )
    rates_df = weighted_df.groupingSets(
        [["split", "dominio"], ["split"]], "split", "dominio"
    ).agg(*as_columns(agg_exprs))
    return rates_df.select(
        "split", "scope", "dominio", "households", "people", *rate_columns
    )


def estimate_area_poverty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate survey-weighted poverty rates by area from elastic net predictions, alongside the observed rates."""
    output_dir = output_dir or resolve_output_dir(spark, data_dir, None, "area_poverty")
    households_by_split = {
        split: read_table(spark, data_dir, table).select(
            "id", "dominio", "fex_c", "nper"
        )
        for split, table in (
            ("heldout", "train_households"),
            ("test", "test_households"),
        )
    }
    predictions = elastic_net_predictions(spark, data_dir, output_dir, seed)
    return weighted_poverty_rates(
        predictions, union_tables(households_by_split, "split")
    )
