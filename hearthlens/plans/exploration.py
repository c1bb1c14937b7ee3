"""Descriptive statistics for the survey. The survey weights (expansion factors) are not applied."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearthlens.functions import households as household
from hearthlens.functions.expressions import (
    as_columns,
    nullable_if,
    group_total,
    sql_literals,
    to_select_exprs,
    winsorize,
)
from hearthlens.functions.members import (
    AGE_GROUP,
    EDUCATION,
    EMPLOYMENT_STATUS,
    IS_HEAD,
    MEMBER_FLAGS,
)
from hearthlens.operators import profiling
from hearthlens.operators.columns import (
    with_expressions,
    find_columns,
    numeric_columns,
    union_tables,
    unpivot,
)
from hearthlens.operators.joins import (
    count_joined_rows,
    join_members,
    null_safe_join,
    median_aggregate,
    aggregate_members,
)
from hearthlens.operators.ordering import top_n_rows
from hearthlens.operators.quantiles import exact_quantiles, grouped_quantiles
from hearthlens.plans.features import (
    COST_QUANTILES,
    NUMERIC_FEATURES,
    household_features,
)
from hearthlens.plans.preparation import both_splits, build_feature_table
from hearthlens.plans.rollups import joined_members, build_household_rollup
from hearthlens.sources.schemas import HOUSEHOLD_KEYS
from hearthlens.sources.tables import SPLITS, read_survey, read_table
from hearthlens.workspace import run_concurrently, materialize

PREVIEW_ROWS = 6
MIN_VALID_AMOUNT = 100
AREA_AMOUNTS = ("p5100", "p5130", "p5140", "fex_c", "fex_dpto")
AREA_PERCENTS = (1, 25, 50, 75, 95, 99)
AREA_QUANTILE_ACCURACY = 10_000


def count_persons(
    spark: SparkSession, data_dir: str, group_cols: Sequence[str], split: str = "train"
) -> DataFrame:
    """Count joined rows as ``n``, grouped by ``group_cols``, which may include the derived ``age_group``."""
    households, persons = read_survey(spark, data_dir, split)
    return count_joined_rows(
        households,
        with_expressions(persons, {"age_group": AGE_GROUP}),
        HOUSEHOLD_KEYS,
        group_cols,
    )


def _household_head_rows(
    spark: SparkSession, data_dir: str, columns: Sequence[str], split: str = "train"
) -> DataFrame:
    return household_features(read_survey(spark, data_dir, split), columns).head_rows


def summarise_both_splits(
    spark: SparkSession, summary_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Summarise the train and test splits concurrently and union the results."""
    summaries = run_concurrently(
        spark, *(partial(summary_fn, split) for split in SPLITS)
    )
    return union_tables(dict(zip(SPLITS, summaries)), "split")


def first_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the joined data, filtering to candidate households before the join."""
    households, persons = read_survey(spark, data_dir, "train")
    id_rows = households.orderBy("id").limit(PREVIEW_ROWS).select("id").collect()
    id_filter = F.col("id").isin([row.id for row in id_rows])
    joined = join_members(
        households.where(id_filter), persons.where(id_filter), HOUSEHOLD_KEYS
    )
    preview = joined.select("id", "orden", "dominio", "nper", "p6040", "p6050", "pobre")
    return top_n_rows(preview, ["id", "orden"], PREVIEW_ROWS)


def unpivot_numeric(
    spark: SparkSession, data_dir: str, split: str = "test"
) -> DataFrame:
    """Unpivot the numeric columns of the joined data into ``variable`` and ``value`` pairs, keeping nulls."""
    joined = joined_members(spark, data_dir, split)
    return unpivot(joined, numeric_columns(joined), keep=["id", "orden"])


def answer_frequencies(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Count joined rows per survey question and answer, including nulls."""
    joined = joined_members(spark, data_dir, split)
    return profiling.level_frequencies(joined, find_columns(joined, prefix="p"))


def health_cover_by_age(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Compute the age distribution within each combination of health cover and scheme."""
    counts = count_persons(spark, data_dir, ["p6090", "p6100", "age_group"], split)
    totals = with_expressions(
        counts, {"total": "sum(n) OVER (PARTITION BY p6090, p6100)"}
    )
    return with_expressions(totals, {"porcentaje": "n / total"})


def missing_job_type_by_age(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Compute each age band's percentage of all rows with a null job type."""
    counts = count_persons(spark, data_dir, ["age_group", "p6430"], split)
    null_counts = counts.groupBy("age_group").agg(
        F.expr("sum(IF(p6430 IS NULL, n, 0)) AS na_count")
    )
    totals = profiling.with_total(null_counts, "na_count", "total_na")
    return with_expressions(
        totals, {"porcentaje": "bround(try_divide(100 * na_count, total_na), 2)"}
    )


def education_by_employment(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Compute the percentage of all persons at each education level and employment status."""
    counts = (
        read_table(spark, data_dir, f"{split}_persons")
        .groupBy("p6210", "oc")
        .agg(F.expr("count(*) AS n"))
    )
    label_exprs = {"education": EDUCATION, "employment_status": EMPLOYMENT_STATUS}
    totals = profiling.with_total(counts, "n", "total")
    return totals.selectExpr(
        "p6210", "oc", *to_select_exprs(label_exprs), "n", "100 * n / total AS percent"
    )


def housing_answers_by_tenure(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Count the people in households that report each type of housing cost, grouped by tenure."""
    cost_cols = {
        "pays_amortization": "p5100",
        "pays_rent": "p5140",
        "pays_imputed_rent": "p5130",
    }
    agg_exprs = {
        name: f"sum(IF({cost_col} IS NULL, 0, joined_rows))"
        for name, cost_col in cost_cols.items()
    }
    agg_exprs["total_people"] = "sum(joined_rows)"
    return (
        build_household_rollup(spark, data_dir, split)
        .groupBy("p5090")
        .agg(*as_columns(agg_exprs))
    )


def mortgage_vs_imputed_rent(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Count the people in mortgaged homes, grouped by whether the mortgage payment exceeds the imputed rent."""
    larger_cost_expr = nullable_if("p5100 > p5130", "'Amortización'", "'Imputed Rent'")
    households, persons = read_survey(spark, data_dir, split)
    mortgaged = aggregate_members(
        households.where("p5090 = 2"), persons, HOUSEHOLD_KEYS
    )
    return mortgaged.groupBy(F.expr(f"{larger_cost_expr} AS mayor_gasto")).agg(
        F.expr("sum(joined_rows) AS n")
    )


def _raw_costs(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    households = build_household_rollup(spark, data_dir, split)
    return materialize(
        households.selectExpr(f"{household.RAW_HOUSING_COST} AS cost", "joined_rows")
    )


def housing_cost_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics and winsorization bounds of the raw housing cost over each split's joined rows."""
    return summarise_both_splits(
        spark,
        lambda split: profiling.box_stats(
            _raw_costs(spark, data_dir, split), "cost", weight="joined_rows"
        ),
    )


def low_housing_cost_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each split's joined rows by whether the winsorized housing cost is below ``MIN_VALID_AMOUNT``.

    This shows whether the "not known" sentinel codes remain after winsorization and will be imputed with the median.
    """

    def count_split(split: str) -> DataFrame:
        costs = _raw_costs(spark, data_dir, split)
        lower_bound, _, upper_bound = exact_quantiles(
            costs, {"cost": COST_QUANTILES}, weight="joined_rows"
        )["cost"]
        is_low = F.expr(
            f"{winsorize('cost', lower_bound, upper_bound)} < {MIN_VALID_AMOUNT} AS is_low"
        )
        return costs.groupBy(is_low).agg(F.expr("sum(joined_rows) AS n"))

    return summarise_both_splits(spark, count_split)


def _values_before_imputation(
    spark: SparkSession, data_dir: str, split: str, features: Sequence[str]
) -> DataFrame:
    survey = read_survey(spark, data_dir, split)
    agg_exprs = {
        "median_education": median_aggregate(survey.persons, "p6210"),
        **household.WORK_COUNTS,
        **household.EDUCATION_AND_HEALTH,
    }
    derived_exprs = {
        "raw_cost": household.RAW_HOUSING_COST,
        "tasa_dependencia": household.RAW_DEPENDENCY,
        "prop_informal": household.RAW_INFORMAL_SHARE,
    }
    return materialize(
        with_expressions(
            aggregate_members(*survey, HOUSEHOLD_KEYS, agg_exprs), derived_exprs
        ).select(*features, "joined_rows")
    )


def derived_value_audit(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Profile the null counts and quantiles of derived features to help choose an imputation strategy."""
    features = [
        "raw_cost",
        "tasa_dependencia",
        "prop_informal",
        "median_education",
        "max_educ_hogar",
        "vulnerabilidad",
    ]
    raw_features = _values_before_imputation(spark, data_dir, split, features)
    quantiles = profiling.QUARTILES | {"q95": 0.95}
    summary = profiling.quantile_summary(
        raw_features, features, quantiles, weight="joined_rows"
    )
    return summary.selectExpr(
        "variable AS feature", "missing", "min", "mean", *quantiles, "max"
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Build histograms of household education, health vulnerability and informal-work share over joined rows."""
    features = ["median_education", "max_educ_hogar", "vulnerabilidad", "prop_informal"]
    raw_features = _values_before_imputation(spark, data_dir, split, features)
    return profiling.equal_width_histograms(
        raw_features, features, "joined_rows"
    ).withColumnRenamed("variable", "feature")


def numeric_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each split's numeric features: completeness, mean, standard deviation, range and quartiles."""

    def summarise_split(split: str) -> DataFrame:
        numeric_features = materialize(
            _household_head_rows(spark, data_dir, NUMERIC_FEATURES, split)
        )
        return profiling.quantile_summary(
            numeric_features, NUMERIC_FEATURES
        ).selectExpr(
            "variable AS feature",
            "missing",
            "complete_rate",
            "mean",
            "sd",
            "min",
            *profiling.QUARTILES,
            "max",
        )

    return summarise_both_splits(spark, summarise_split)


def category_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of both feature tables: completeness, cardinality, mode and string lengths."""
    prepared_train, prepared_test = both_splits(spark, data_dir)
    train = build_feature_table(prepared_train)
    tables = {
        "train": train.features,
        "test": build_feature_table(prepared_test, train.levels).features,
    }
    summaries = {
        split: profiling.category_summary(table, find_columns(table, kind=StringType))
        for split, table in tables.items()
    }
    return union_tables(summaries, "split").withColumnRenamed("variable", "feature")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of poor, non-poor and unlabelled rows in the training feature table."""
    households_with_head = build_household_rollup(
        spark, data_dir, "train", household.HEAD_TOTALS
    ).where("heads > 0")
    counts = households_with_head.groupBy(
        F.expr(f"{household.POVERTY_LABEL_EXPR} AS label")
    ).agg(F.expr("sum(heads) AS n"))
    return profiling.with_total(counts, "n", "total").selectExpr(
        "label", "n", "n / total AS share"
    )


def rural_tenure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each split's household heads by the ``rural`` flag (subsidised rural non-owner); null means unknown."""

    def count_split(split: str) -> DataFrame:
        households, persons = read_survey(spark, data_dir, split)
        head_counts = persons.where(IS_HEAD).groupBy(*HOUSEHOLD_KEYS, "p6100").count()
        flagged = with_expressions(
            null_safe_join(households, head_counts, HOUSEHOLD_KEYS),
            {"rural": MEMBER_FLAGS["rural"]},
        )
        return flagged.groupBy("rural").agg(F.expr("sum(count) AS n"))

    return summarise_both_splits(spark, count_split)


def poverty_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate poverty by health vulnerability, informal work and highest education, with row proportions."""
    features = ["vulnerabilidad", "informal", "max_educ_hogar"]
    head_rows = with_expressions(
        _household_head_rows(spark, data_dir, ["pobre", *features]),
        {"label": household.POVERTY_LABEL_EXPR},
    )
    crosstabs = profiling.crosstabs(
        head_rows, "label", list(household.POVERTY_LABELS.values()), features
    )
    return crosstabs.withColumnsRenamed({"variable": "feature", "value": "level"})


def poverty_by_head_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate poverty rate, overcrowding and dependency ratio by the household head's age band."""
    agg_exprs = {
        "households": "count(*)",
        "labelled": f"count_if({household.IS_LABELLED})",
        "poverty_rate": f"avg(IF({household.IS_LABELLED}, pobre, NULL))",
        "mean_hacinamiento": "avg(hacinamiento)",
        "mean_tasa_dependencia": "avg(tasa_dependencia)",
    }
    head_rows = _household_head_rows(
        spark, data_dir, ["edad_jefe", "pobre", "hacinamiento", "tasa_dependencia"]
    )
    return head_rows.groupBy("edad_jefe").agg(*as_columns(agg_exprs))


def area_poverty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by the share of people in poor households and add each area's exact median housing cost."""
    columns = (
        "dominio",
        "pobre",
        "joined_rows",
        f"{household.RAW_HOUSING_COST} AS cost",
    )
    households = materialize(
        build_household_rollup(spark, data_dir, "train").selectExpr(*columns)
    )
    poor_total, labelled_total = (
        group_total(f"IF({condition}, joined_rows, 0)")
        for condition in ("pobre = 1", household.IS_LABELLED)
    )
    agg_exprs = {
        "households": "count(*)",
        "people": "sum(joined_rows)",
        "poverty_rate": f"try_divide({poor_total}, {labelled_total})",
    }

    def rank_areas() -> DataFrame:
        areas = materialize(households.groupBy("dominio").agg(*as_columns(agg_exprs)))
        rank_expr = "IF(poverty_rate IS NULL, NULL, rank() OVER (ORDER BY poverty_rate DESC NULLS LAST))"
        return with_expressions(areas, {"poverty_rank": rank_expr})

    areas, medians = run_concurrently(
        spark,
        rank_areas,
        lambda: grouped_quantiles(
            households, ["dominio"], "cost", {"median_cost": 0.5}, weight="joined_rows"
        ),
    )
    return null_safe_join(areas, medians, ["dominio"], "left").select(
        "dominio", *agg_exprs, "median_cost", "poverty_rank"
    )


def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of housing costs and survey weights per area in a single pass."""
    amounts = unpivot(
        read_survey(spark, data_dir, "train").households, AREA_AMOUNTS, keep=["dominio"]
    )
    probabilities = sql_literals(percent / 100 for percent in AREA_PERCENTS)
    agg_exprs = {
        "n": "count(*)",
        "estimates": f"percentile_approx(value, array({probabilities}), {AREA_QUANTILE_ACCURACY})",
    }
    explode_expr = f"explode(map_from_arrays(array({sql_literals(AREA_PERCENTS)}), estimates)) AS (percent, estimate)"
    return (
        amounts.where("value IS NOT NULL")
        .groupBy("dominio", "variable")
        .agg(*as_columns(agg_exprs))
        .selectExpr("*", explode_expr)
        .select("dominio", "variable", "percent", "n", "estimate")
    )
