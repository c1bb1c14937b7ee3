"""Categorical features and their ordered levels, which are learned from training data and reused when scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hearthlens.functions.expressions import as_columns, is_in, literal, sql_literals
from hearthlens.operators.columns import with_expressions, unpivot, unpivot_by_index
from hearthlens.operators.joins import broadcast_if_small
from hearthlens.settings import MAX_LEVELS
from hearthlens.workspace import collect_bounded, materialize, create_small_df

# Maximum number of levels to inline in a query plan as literals.
MAX_LISTED_LEVELS = 10_000

Levels = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Category:
    """Specification for mapping a column's raw values to categorical levels.

    ``merged`` maps a level to the raw values it replaces. ``declared`` levels keep their order and exist even
    if unobserved. Otherwise, levels are ordered by their minimum value if ``numeric``, or else by code point.
    """

    name: str
    numeric: bool = True
    merged: Mapping[str, Sequence[int]] = field(default_factory=dict)
    declared: Sequence[str] = ()

    def level(self, value: str) -> str:
        """Return a SQL expression that maps ``value`` to its level."""
        level_expr = f"string({value})"
        for name, values in self.merged.items():
            level_expr = f"IF({is_in(value, values)}, {literal(name)}, {level_expr})"
        return level_expr


def values_to_levels(df: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Map raw values to levels for each categorical column that exists in ``df``."""
    existing_columns = set(df.columns)
    return with_expressions(
        df,
        {
            category.name: category.level(category.name)
            for category in categories
            if category.name in existing_columns
        },
    )


def learn_levels(df: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Build the level table ``(feature, level, position, n)`` from a DataFrame of raw, unmapped values."""
    numeric_exprs = [
        category.name if category.numeric else "NULL" for category in categories
    ]
    text_cases = "".join(
        f"WHEN {index} THEN {category.name} "
        for index, category in enumerate(categories)
        if not category.numeric
    )
    value_counts = (
        unpivot_by_index(
            df,
            numeric_exprs,
            keep=[category.name for category in categories if not category.numeric],
            kind="bigint",
        )
        .groupBy(
            "variable",
            "value",
            F.expr(f"string(CASE variable {text_cases} WHEN -1 THEN NULL END) AS text"),
        )
        .agg(F.expr("count(*) AS n"))
    )
    level_expr = f"array({', '.join(category.level('value' if category.numeric else 'text') for category in categories)})[variable]"
    declared_rows = [
        (index, name, position, 0)
        for index, category in enumerate(categories)
        for position, name in enumerate(category.declared)
    ]
    return (
        value_counts.selectExpr("variable", f"{level_expr} AS level", "value", "n")
        .where("value IS NOT NULL OR text IS NOT NULL")
        .union(
            create_small_df(
                df.sparkSession,
                declared_rows,
                "variable int, level string, value bigint, n bigint",
            )
        )
        .repartition("variable")
        .groupBy("variable", "level")
        .agg(*as_columns({"value": "min(value)", "n": "sum(n)"}))
        .selectExpr(
            f"array({sql_literals(category.name for category in categories)})[variable] AS feature",
            "level",
            "row_number() OVER (PARTITION BY variable ORDER BY value, level) AS position",
            "n",
        )
    )


def _group_levels_by_feature(rows: Sequence[Row], features: Sequence[str]) -> Levels:
    levels_by_feature = {feature: [] for feature in features}
    for row in sorted(rows, key=lambda row: row.position):
        levels_by_feature[row.feature].append(row.level)
    return levels_by_feature


def collect_levels(levels: DataFrame, features: Sequence[str]) -> Levels:
    """Collect the ordered levels of the features a model will encode, subject to ``MAX_LEVELS``."""
    limit = MAX_LEVELS.of(levels.sparkSession)
    description = f"levels among the predictors; see {MAX_LEVELS.name}"
    rows = collect_bounded(levels.where(is_in("feature", features)), limit, description)
    return _group_levels_by_feature(rows, features)


def nullify_unknown_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Replace values that are not among their feature's known levels with null."""
    return with_expressions(
        df,
        {
            name: f"IF({is_in(name, known_levels)}, {name}, NULL)"
            for name, known_levels in levels.items()
        },
    )


def collect_levels_if_small(
    levels: DataFrame, features: Sequence[str]
) -> Levels | None:
    """Collect the ordered levels of ``features``, or return ``None`` if there are too many to inline in a plan."""
    rows = levels.where(is_in("feature", features)).take(MAX_LISTED_LEVELS + 1)
    return (
        _group_levels_by_feature(rows, features)
        if len(rows) <= MAX_LISTED_LEVELS
        else None
    )


def look_up_levels(
    df: DataFrame, levels: DataFrame, features: Sequence[str], column: str
) -> DataFrame:
    """Replace each feature's value with ``column`` from the matching level table row, or null if unmatched.

    Only features with too many levels to broadcast require a shuffle. ``levels`` should be cheap to reread.
    """
    for feature in features:
        lookup_df = levels.where(f"feature = {literal(feature)}").selectExpr(
            "level AS _level", f"{column} AS _found"
        )
        joined_df = df.join(
            broadcast_if_small(lookup_df), F.expr(f"{feature} = _level"), "left"
        )
        df = with_expressions(joined_df, {feature: "_found"}).drop("_level", "_found")
    return df


def align_levels(
    tables: Sequence[DataFrame], levels: DataFrame, features: Sequence[str]
) -> list[DataFrame]:
    """In each table, replace feature values that are missing from the level table with null.

    A small level table is inlined in the query plan as literals; a large one is joined once per feature.
    """
    if (collected_levels := collect_levels_if_small(levels, features)) is not None:
        return [nullify_unknown_levels(table, collected_levels) for table in tables]
    materialized_levels = materialize(levels)
    return [
        look_up_levels(table, materialized_levels, features, "level")
        for table in tables
    ]


def find_unknown_values(
    df: DataFrame, known_values: DataFrame, columns: Sequence[str], key: str, kind: str
) -> DataFrame:
    """Find non-null values of ``columns`` that are missing from the ``(variable, value)`` table ``known_values``.

    Each value is returned with its row count ``n``, distinct key count ``keys`` and minimum key ``first_key``.
    """
    values_df = unpivot(df, columns, [key], kind).where("value IS NOT NULL")
    agg_exprs = {
        "n": "count(*)",
        "keys": f"count(DISTINCT {key})",
        "first_key": f"min({key})",
    }
    unmatched_df = values_df.join(known_values, ["variable", "value"], "left_anti")
    return unmatched_df.groupBy("variable", "value").agg(*as_columns(agg_exprs))
