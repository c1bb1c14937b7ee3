"""Individual feature preparation steps, each exposed as a standalone table for either split."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hearthlens.functions import households as household
from hearthlens.functions.expressions import impute, to_select_exprs
from hearthlens.functions.members import (
    AGE_GROUP,
    IS_HEAD,
    LABOUR_INDICATORS,
    MEMBER_FLAGS,
)
from hearthlens.operators.joins import join_members, median_aggregate, aggregate_members
from hearthlens.operators.quantiles import exact_quantiles
from hearthlens.plans.features import (
    COST_QUANTILES,
    HIGH_DEPENDENCY_QUANTILE,
    clean_cost_expression,
)
from hearthlens.sources.schemas import HOUSEHOLD_KEYS
from hearthlens.sources.tables import read_survey
from hearthlens.workspace import materialize


def build_household_rollup(
    spark: SparkSession,
    data_dir: str,
    split: str,
    aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return a split's households with member aggregates and the ``joined_rows`` weight column."""
    return aggregate_members(
        *read_survey(spark, data_dir, split), HOUSEHOLD_KEYS, aggregates
    )


def joined_members(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Left join households to persons, giving one row per person and one row per household with no persons."""
    return join_members(*read_survey(spark, data_dir, split), HOUSEHOLD_KEYS)


def member_flags(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Return each person's age band and flags for subsidised health, informal work, precariously employed head and rural tenure."""
    flags = {"age_group": AGE_GROUP, **MEMBER_FLAGS}
    return joined_members(spark, data_dir, split).selectExpr(
        "id", "orden", *to_select_exprs(flags)
    )


def labour_vulnerability(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Return five labour vulnerability indicators per head, and their sum across the household's heads."""
    households, persons = read_survey(spark, data_dir, split)
    heads = persons.where(IS_HEAD)
    household_totals = aggregate_members(
        households, heads, HOUSEHOLD_KEYS, household.HEAD_TOTALS
    )
    heads_with_totals = join_members(household_totals, heads, HOUSEHOLD_KEYS, "inner")
    return heads_with_totals.selectExpr(
        "id", "orden", *to_select_exprs(LABOUR_INDICATORS), "vulnerabilidad_laboral"
    )


def housing_cost_clean(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Return each household's raw and cleaned housing cost, and its persons per bedroom."""
    derived_columns = {
        "raw_cost": household.RAW_HOUSING_COST,
        "hacinamiento": household.OVERCROWDING,
    }
    costs = materialize(
        build_household_rollup(spark, data_dir, split).selectExpr(
            "id", "joined_rows", *to_select_exprs(derived_columns)
        )
    )
    cost_quantiles = exact_quantiles(
        costs, {"raw_cost": COST_QUANTILES}, weight="joined_rows"
    )["raw_cost"]
    return costs.selectExpr(
        "id",
        "raw_cost",
        f"{clean_cost_expression(*cost_quantiles)} AS costo_vivienda",
        "hacinamiento",
    )


def household_dependency(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Return each household's workers, dependants and dependency ratio, ``imputed`` with an upper quantile if nobody works."""
    base_columns = ("id", "num_ocupados", "num_dependientes")
    households = build_household_rollup(spark, data_dir, split, household.WORK_COUNTS)
    ratios = materialize(
        households.selectExpr(
            *base_columns, "joined_rows", f"{household.RAW_DEPENDENCY} AS ratio"
        )
    )
    (upper_quantile,) = exact_quantiles(
        ratios, {"ratio": [HIGH_DEPENDENCY_QUANTILE]}, weight="joined_rows"
    )["ratio"]
    return ratios.selectExpr(
        *base_columns,
        f"{impute('ratio', upper_quantile)} AS tasa_dependencia",
        "ratio IS NULL AS imputed",
    )


def household_education_health(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Return each household's median and highest education, and whether no member has contributory health cover."""
    survey = read_survey(spark, data_dir, split)
    aggregates = {
        "median_education": median_aggregate(survey.persons, "p6210"),
        **household.EDUCATION_AND_HEALTH,
    }
    return aggregate_members(*survey, HOUSEHOLD_KEYS, aggregates).select(
        "id", *aggregates
    )


def household_member_flags(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Flag whether any member has bonuses, subsidies, pay in kind, remittances, long-term unemployment or a second job."""
    return build_household_rollup(
        spark, data_dir, split, household.ANY_MEMBER_FLAGS
    ).select("id", *household.ANY_MEMBER_FLAGS)


def household_work_shares(
    spark: SparkSession, data_dir: str, split: str = "train"
) -> DataFrame:
    """Return each household's shares of informal and underemployed workers."""
    households = build_household_rollup(spark, data_dir, split, household.WORK_COUNTS)
    return households.selectExpr(
        "id", "num_ocupados", "num_informal", *to_select_exprs(household.WORK_SHARES)
    )
