"""Build household-level features from a survey's household and person tables."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.functions import households as household
from hearthlens.functions.expressions import impute, replace_sentinels, winsorize
from hearthlens.functions.members import (
    AGE_BANDS,
    HEAD_INPUT_COLUMNS,
    HEAD_FEATURES,
    IS_HEAD,
)
from hearthlens.operators.columns import with_expressions, select_like, select_existing
from hearthlens.operators.joins import (
    is_broadcastable,
    join_members,
    null_safe_join,
    median_aggregate,
    aggregate_members,
)
from hearthlens.operators.levels import Category
from hearthlens.operators.quantiles import exact_quantiles
from hearthlens.sources.schemas import HOUSEHOLD_KEYS, HOUSEHOLDS, PERSONS
from hearthlens.sources.tables import Survey
from hearthlens.workspace import run_concurrently, materialize

# Feature table columns, in output order. Unlabelled tables omit the pobre label.
FEATURE_COLUMNS = tuple("""
    id clase dominio num_cuartos num_dormitorios tipo_posesion nper npersug li lp fex_c depto fex_dpto pobre
    sexo_jefe edad_jefe educ_jefe actividad_jefe regimen_subsidiado informal hacinamiento costo_vivienda
    num_ocupados num_dependientes tasa_dependencia median_education max_educ_hogar vulnerabilidad
    num_informal prop_informal recibe_primas recibe_subsidios ing_nomonet recibe_remesas des_duradero
    empleo_precario_jefe segunda_informal int_subempleo rural condicion_laboral_fragil bajo_nivel_educativo
    ocupacion_informal no_cotiza_pension subempleado vulnerabilidad_laboral
    """.split())
NUMERIC_FEATURES = tuple("""
    li lp fex_c fex_dpto hacinamiento costo_vivienda tasa_dependencia median_education prop_informal
    int_subempleo rural vulnerabilidad_laboral
    """.split())

# Rare values are merged into one level. These are explicit lists, not thresholds: unlisted values keep their own level.
_LARGE_HOUSEHOLD_LEVELS = {"mas_de_16": (17, 18, 19, 20, 21, 22, 28)}
_MERGED_LEVELS = {
    "num_cuartos": {"mas_de_10": (11, 12, 13, 14, 15, 16, 18, 43, 98)},
    "num_dormitorios": {"mas_de_8": (9, 15)},
    "nper": _LARGE_HOUSEHOLD_LEVELS,
    "npersug": _LARGE_HOUSEHOLD_LEVELS,
    "num_ocupados": {"mas_de_8": (9, 10, 11, 14)},
    "num_dependientes": {"mas_de_8": (9, 10, 11, 12)},
}
CATEGORIES = tuple(
    Category(
        name,
        numeric=name not in ("dominio", "depto", "edad_jefe"),
        merged=_MERGED_LEVELS.get(name, {}),
        declared=AGE_BANDS if name == "edad_jefe" else (),
    )
    for name in FEATURE_COLUMNS
    if name not in ("id", *NUMERIC_FEATURES)
)

# Categorical features whose levels are learned from the training data, so new data may contain unseen values.
LEARNED_CATEGORIES = tuple(
    c.name for c in CATEGORIES if not c.declared and c.name != "pobre"
)

# Winsorizing at the outer quantiles does not change the median, so all three can be computed in one pass.
COST_QUANTILES = (0.01, 0.5, 0.99)
HIGH_DEPENDENCY_QUANTILE = 0.95

_HOUSEHOLD_FEATURES = {
    "num_cuartos": "p5000",
    "num_dormitorios": "p5010",
    "tipo_posesion": "p5090",
    "hacinamiento": household.OVERCROWDING,
    "raw_cost": household.RAW_HOUSING_COST,
    "raw_dependency": household.RAW_DEPENDENCY,
    **household.WORK_SHARES,
}

_MEMBER_AGGREGATES = {
    **household.WORK_COUNTS,
    **household.EDUCATION_AND_HEALTH,
    **household.ANY_MEMBER_FLAGS,
    **household.HEAD_TOTALS,
    **household.FIRST_HEAD_AGGS,
}

# Person columns required to compute the features.
_REFERENCED_IDENTIFIERS = {
    *HOUSEHOLDS,
    *re.findall(r"\w+", " ".join(_MEMBER_AGGREGATES.values())),
}
MEMBER_COLUMNS = tuple(name for name in PERSONS if name in _REFERENCED_IDENTIFIERS)


class CleaningStatistics(NamedTuple):
    """Quantiles for winsorization and imputation. They are computed over persons, so larger households weigh more."""

    cost_floor: float | None
    cost_median: float | None
    cost_ceiling: float | None
    high_dependency: float | None


class HouseholdFeatures(NamedTuple):
    """A survey's features, with categorical columns still holding their raw values."""

    head_rows: DataFrame
    """One row per head record. Households with no head are excluded; multiple or duplicate heads each get a row."""
    first_heads: DataFrame
    """One row per household, based on its first head, with the number of head records in ``heads``."""
    statistics: CleaningStatistics


def clean_cost_expression(
    lower_bound: float | None, median: float | None, upper_bound: float | None
) -> str:
    """Build an expression that winsorizes ``raw_cost``, then replaces remaining sentinel codes with the median."""
    return replace_sentinels(
        winsorize("raw_cost", lower_bound, upper_bound),
        household.UNKNOWN_AMOUNT_CODES,
        median,
    )


def member_aggregates(persons: DataFrame) -> dict[str, str]:
    """Return the aggregate expressions over household members that the features require."""
    return {
        "median_education": median_aggregate(persons, "p6210"),
        **_MEMBER_AGGREGATES,
    }


def with_raw_features(household_rollup: DataFrame) -> DataFrame:
    """Add the features that need no cleaning statistics. The input must include the ``member_aggregates`` columns."""
    return with_expressions(household_rollup, _HOUSEHOLD_FEATURES | HEAD_FEATURES)


def with_cleaned_features(
    raw_features: DataFrame, statistics: CleaningStatistics
) -> DataFrame:
    """Add the cleaned housing cost and dependency ratio, imputing a high ratio where no member is employed."""
    cost_expr = clean_cost_expression(
        statistics.cost_floor, statistics.cost_median, statistics.cost_ceiling
    )
    dependency_expr = impute("raw_dependency", statistics.high_dependency)
    return with_expressions(
        raw_features, {"costo_vivienda": cost_expr, "tasa_dependencia": dependency_expr}
    )


def _compute_cleaning_statistics(households: DataFrame) -> CleaningStatistics:
    """Compute the cleaning quantiles, weighting households by ``joined_rows`` to avoid rescanning the persons table."""
    probabilities = {
        "raw_cost": COST_QUANTILES,
        "raw_dependency": [HIGH_DEPENDENCY_QUANTILE],
    }
    quantiles = exact_quantiles(households, probabilities, weight="joined_rows")
    return CleaningStatistics(*quantiles["raw_cost"], *quantiles["raw_dependency"])


def _one_row_per_head(households: DataFrame, persons: DataFrame) -> DataFrame:
    """Expand households to one row per head.

    Each household row already has its first head's features, so only multi-head households are joined to ``persons``.
    """
    multi_head_households = households.where("heads > 1")
    heads = persons.where(IS_HEAD).selectExpr(*HOUSEHOLD_KEYS, *HEAD_INPUT_COLUMNS)
    if is_broadcastable(multi_head_households, row_cost=5):
        joined_heads = null_safe_join(
            F.broadcast(multi_head_households), heads, HOUSEHOLD_KEYS
        )
    else:
        joined_heads = join_members(
            multi_head_households, heads, HOUSEHOLD_KEYS, "inner"
        )
    return households.where("heads = 1").union(
        select_like(with_expressions(joined_heads, HEAD_FEATURES), households.columns)
    )


def recode_members(
    survey: Survey, children_depend: bool = False, unknown_education: Sequence[int] = ()
) -> Survey:
    """Optionally recode person columns to override the default handling of dependants and education.

    With ``children_depend``, members below working age, whose ``pet`` is null, count as dependants.
    Codes in ``unknown_education`` are set to null, so that 9 (unknown) no longer ranks above university.
    """
    recode_exprs = {"p6210": replace_sentinels("p6210", unknown_education, None)}
    if children_depend:
        recode_exprs["pet"] = impute("pet", 0)
    return survey._replace(persons=with_expressions(survey.persons, recode_exprs))


def household_features(
    survey: Survey,
    columns: Sequence[str] = FEATURE_COLUMNS,
    statistics: CleaningStatistics | None = None,
) -> HouseholdFeatures:
    """Compute the requested features, reading only the source columns they need.

    The survey is cleaned with its own quantiles unless precomputed ``statistics`` are provided. No quantiles are
    computed if none of the requested features needs cleaning.
    """
    if {"costo_vivienda", "tasa_dependencia"}.isdisjoint(columns):
        statistics = statistics or CleaningStatistics(None, None, None, None)
    raw_features = with_raw_features(
        aggregate_members(*survey, HOUSEHOLD_KEYS, member_aggregates(survey.persons))
    )
    intermediate_cols = (
        *HOUSEHOLD_KEYS,
        "p5090",
        "heads",
        "joined_rows",
        "raw_cost",
        "raw_dependency",
    )
    households = materialize(
        select_existing(raw_features, [*intermediate_cols, *columns])
    )
    statistics, head_rows = run_concurrently(
        households.sparkSession,
        lambda: statistics or _compute_cleaning_statistics(households),
        lambda: _one_row_per_head(households, survey.persons),
    )
    return HouseholdFeatures(
        select_existing(with_cleaned_features(head_rows, statistics), columns),
        select_existing(
            with_cleaned_features(households.where("heads > 0"), statistics),
            [*columns, "heads"],
        ),
        statistics,
    )
