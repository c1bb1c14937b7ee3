"""Encoding of numeric and categorical predictors as model terms."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from hearthlens.functions.expressions import (
    is_in,
    literal,
    sql_literals,
    to_select_exprs,
)
from hearthlens.operators.columns import with_expressions, unpivot
from hearthlens.operators.joins import broadcast_if_small
from hearthlens.operators.levels import Levels, collect_levels_if_small, look_up_levels
from hearthlens.operators.profiling import summarise_columns
from hearthlens.workspace import materialize

INTERCEPT = "(intercept)"

DESIGN_SCHEMA = (
    "predictors array<string>, levels map<string, array<string>>, "
    "terms array<struct<name: string, predictor: int, position: int>>"
)


class Term(NamedTuple):
    """A design matrix column: a numeric predictor, or the indicator for one level of a categorical predictor."""

    name: str
    predictor: int
    position: int
    """The level's 1-based position, or 0 for a numeric predictor."""


@dataclass(frozen=True)
class Design:
    """A design matrix specification: the predictors and the terms derived from them.

    Rows are stored in compact form, one double per predictor, with categorical values encoded as level positions.
    Tasks expand these to one-hot indicators, so the wide matrix is never stored or shuffled.
    """

    predictors: tuple[str, ...]
    levels: Levels
    terms: tuple[Term, ...]

    @classmethod
    def of(
        cls,
        predictors: Sequence[str],
        levels: Levels,
        all_levels_of: Sequence[str] = (),
    ) -> "Design":
        """Build a design with one term per numeric predictor and one per categorical level.

        The first (reference) level is dropped unless the predictor is in ``all_levels_of``.
        """
        terms = []
        for index, name in enumerate(predictors):
            if name in levels:
                indicators = [
                    Term(f"{name}={level}", index, position)
                    for position, level in enumerate(levels[name], 1)
                ]
                terms += indicators if name in all_levels_of else indicators[1:]
            else:
                terms.append(Term(name, index, 0))
        return cls(
            tuple(predictors),
            {name: levels[name] for name in predictors if name in levels},
            tuple(terms),
        )

    def as_row(self) -> tuple:
        """Serialize the design to a tuple matching ``DESIGN_SCHEMA``."""
        return (
            self.predictors,
            dict(self.levels),
            [term._asdict() for term in self.terms],
        )

    @classmethod
    def from_row(cls, row: Row) -> "Design":
        """Deserialize a design from a row matching ``DESIGN_SCHEMA``."""
        return cls(
            tuple(row.predictors), row.levels, tuple(Term(*term) for term in row.terms)
        )

    @property
    def term_names(self) -> list[str]:
        """The term names, such as ``hacinamiento`` or ``nper=3``."""
        return [term.name for term in self.terms]

    @property
    def categories(self) -> list[int]:
        """The indexes of the categorical predictors."""
        return [
            index for index, name in enumerate(self.predictors) if name in self.levels
        ]

    def only(self, term_indexes: Sequence[int]) -> "Design":
        """Return a copy of the design restricted to the terms at ``term_indexes``."""
        return replace(self, terms=tuple(self.terms[index] for index in term_indexes))

    def code(self, predictor: str) -> str:
        """Return a SQL expression for a predictor's numeric value or level position (0 if unknown), keeping nulls."""
        if predictor not in self.levels:
            return f"double({predictor})"
        return f"double(array_position(CAST(array({sql_literals(self.levels[predictor])}) AS array<string>), {predictor}))"

    @property
    def vector(self) -> str:
        """The SQL expression for a row's compact feature vector."""
        return f"array({', '.join(map(self.code, self.predictors))})"

    def expand(self, compact_rows: np.ndarray) -> np.ndarray:
        """Expand compact rows into the design matrix. All terms of a missing predictor are NaN."""
        values = compact_rows.take([term.predictor for term in self.terms], axis=1)
        positions = np.array([term.position for term in self.terms])
        return np.where(
            (positions == 0) | np.isnan(values), values, values == positions
        )


def encode_sparse_terms(
    df: DataFrame, design: Design, keep: Sequence[str], intercept: bool = True
) -> DataFrame:
    """Return the design matrix in long format, with one ``(term, value)`` row per non-zero entry."""
    term_exprs = [(literal(INTERCEPT), "1D")] if intercept else []
    for index, predictor in enumerate(design.predictors):
        names_by_position = {
            term.position: term.name for term in design.terms if term.predictor == index
        }
        if predictor in design.levels:
            name_literals = sql_literals(
                map(names_by_position.get, range(len(design.levels[predictor]) + 1))
            )
            term_exprs.append(
                (f"string(array({name_literals})[int({design.code(predictor)})])", "1D")
            )
        elif names_by_position:
            term_exprs.append((literal(predictor), design.code(predictor)))
    stack_expr = f"stack({len(term_exprs)}, {', '.join(f'{term}, {value}' for term, value in term_exprs)}) AS (term, value)"
    return df.selectExpr(*keep, stack_expr).where("term IS NOT NULL AND value != 0")


def encode_indicator_terms(
    df: DataFrame, categories: Sequence[str], levels: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Compute the categorical terms of ``encode_sparse_terms`` by joining with a level table of any size."""
    indicator_levels = levels.where(f"position > 1 AND {is_in('feature', categories)}")
    indicator_levels = broadcast_if_small(
        indicator_levels.selectExpr("feature AS variable", "level AS value")
    )
    matched_df = unpivot(df, categories, keep, "string").join(
        indicator_levels, ["variable", "value"], "left_semi"
    )
    return matched_df.selectExpr(
        *keep, "concat(variable, '=', value) AS term", "1D AS value"
    )


def encode_ordinal(df: DataFrame, design: Design, keep: Sequence[str]) -> DataFrame:
    """Encode each predictor as a non-null double, using level positions for categorical predictors.

    Null numeric values become 0. Null or unknown levels take the position of level ``0`` if it exists, otherwise 0.
    """

    def build_ordinal_expr(predictor: str) -> str:
        if predictor not in design.levels:
            return f"coalesce({design.code(predictor)}, 0)"
        positions = {
            level: position
            for position, level in enumerate(design.levels[predictor], 1)
        }
        lookup = f"CAST(map({sql_literals(chain.from_iterable(positions.items()))}) AS map<string, double>)"
        return f"coalesce({lookup}[{predictor}], {positions.get('0', 0)})"

    return df.selectExpr(
        *keep,
        *to_select_exprs(
            {
                predictor: build_ordinal_expr(predictor)
                for predictor in design.predictors
            }
        ),
    )


def encode_ordinal_from_table(
    df: DataFrame,
    predictors: Sequence[str],
    categories: Sequence[str],
    levels: DataFrame,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``encode_ordinal`` using a level table, which is inlined as literals if small and joined otherwise."""
    if (collected_levels := collect_levels_if_small(levels, categories)) is not None:
        return encode_ordinal(df, Design.of(predictors, collected_levels), keep)
    materialized_levels = materialize(levels.where(is_in("feature", categories)))
    default_positions = (
        materialized_levels.where("level = '0'").select("feature", "position").collect()
    )
    positions_df = look_up_levels(df, materialized_levels, categories, "position")
    filled_df = with_expressions(
        positions_df,
        {
            feature: f"coalesce({feature}, {position})"
            for feature, position in default_positions
        },
    )
    return encode_ordinal(filled_df, Design.of(predictors, {}), keep)


def standardize(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Centre and scale by the mean and sample standard deviation of ``train_df``. Constant columns are only centred."""
    stat_templates = {
        "mean": "IF(min({}) < max({}), avg({}), min({}))",
        "scale": "IF(min({}) < max({}), stddev_samp({}), 1D)",
    }
    train_stats = summarise_columns(train_df, columns, stat_templates).collect()
    return with_expressions(
        df,
        {
            name: f"(double({name}) - {literal(mean)}) / {literal(scale)}"
            for name, mean, scale in train_stats
        },
    )
