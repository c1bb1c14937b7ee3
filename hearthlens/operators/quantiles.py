"""Exact weighted quantiles, computed without collecting a column onto the driver or a single partition.

The quantile ``p`` of ``n`` sorted values is linearly interpolated at the 0-based position ``(n - 1) * p``.
A row of weight ``w`` counts as ``w`` equal values. Nulls and NaNs are ignored.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.expressions import as_columns, literal, sql_literals
from hearthlens.operators.columns import unpivot_by_index
from hearthlens.operators.ordering import with_running_totals

NUM_BUCKETS = 4096

# NUM_BUCKETS buckets per power of two for magnitudes from 2^-32 to 2^64, so under 800,000 buckets per column.
_LOGARITHMIC_BUCKET = (
    f"signum(value) * IF(abs(value) = double('inf'), {97 * NUM_BUCKETS},"
    f" floor({NUM_BUCKETS} * (32 + least(greatest(log2(abs(value)), -32), 64))))"
)


class Histogram(NamedTuple):
    """The minimum, maximum and total weight of each non-empty bucket, in ascending order."""

    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray


class _Bracket(NamedTuple):
    """A search interval from ``low`` to ``high``, with the target value's 0-based ``rank`` within it."""

    low: float
    high: float
    rank: int


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    weight: str = "1",
    bucket: str = _LOGARITHMIC_BUCKET,
) -> list[Histogram]:
    """Compute a fine-grained histogram of bounded size for each column or expression in a single pass."""
    values_df = unpivot_by_index(df, columns, keep=[f"{weight} AS weight"]).where(
        "NOT isnan(value) AND value IS NOT NULL"
    )
    agg_exprs = {"low": "min(value)", "high": "max(value)", "weight": "sum(weight)"}
    table = (
        values_df.groupBy("variable", F.expr(f"{bucket} AS bucket"))
        .agg(*as_columns(agg_exprs))
        .toArrow()
        .sort_by("low")
    )
    column_indices = table["variable"].to_numpy()
    return [
        Histogram(
            *(table[name].to_numpy()[column_indices == index] for name in agg_exprs)
        )
        for index in range(len(columns))
    ]


def _locate_rank(histogram: Histogram, rank: int) -> _Bracket:
    """Return the bracket for the bucket that contains the value at ``rank``."""
    cumulative_weights = np.cumsum(histogram.weight)
    index = np.searchsorted(cumulative_weights, rank, side="right")
    preceding_weight = cumulative_weights[index] - histogram.weight[index]
    return _Bracket(
        float(histogram.low[index]),
        float(histogram.high[index]),
        int(rank - preceding_weight),
    )


def _narrow_brackets(
    df: DataFrame, columns: Sequence[str], brackets: Sequence[_Bracket], weight: str
) -> list[_Bracket]:
    """Split each bracket into equal-width buckets and keep the one that contains its rank."""
    in_range_exprs = [
        f"IF({column} BETWEEN {literal(low)} AND {literal(high)}, {column}, NULL)"
        for column, (low, high, _) in zip(columns, brackets)
    ]
    low_expr = f"array({sql_literals(bracket.low for bracket in brackets)})[variable]"
    width_expr = f"array({sql_literals(bracket.high - bracket.low for bracket in brackets)})[variable]"
    histograms = compute_histograms(
        df,
        in_range_exprs,
        weight,
        bucket=f"floor((value - {low_expr}) / {width_expr} * {NUM_BUCKETS})",
    )
    return [
        _locate_rank(histogram, bracket.rank)
        for histogram, bracket in zip(histograms, brackets)
    ]


def exact_quantiles(
    df: DataFrame, wanted: Mapping[str, Sequence[float]], weight: str = "1"
) -> dict[str, list[float | None]]:
    """Compute the requested quantiles of each column or expression. Each is ``None`` if the column has no values.

    An initial histogram locates the bucket containing each target rank, and later passes narrow that bucket until
    it contains a single distinct value. Each pass is a scan with a small shuffle, and one to three passes are
    typical, so ``df`` should be cheap to rescan.
    """
    histograms = dict(zip(wanted, compute_histograms(df, list(wanted), weight)))
    positions = {
        column: [
            (int(histograms[column].weight.sum()) - 1) * Fraction(str(probability))
            for probability in probabilities
        ]
        for column, probabilities in wanted.items()
        if histograms[column].weight.sum() > 0
    }
    brackets = {
        (column, rank): _locate_rank(histograms[column], rank)
        for column in positions
        for position in positions[column]
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        key: bracket for key, bracket in brackets.items() if bracket.low < bracket.high
    }:
        brackets.update(
            zip(
                unresolved,
                _narrow_brackets(
                    df,
                    [column for column, _ in unresolved],
                    list(unresolved.values()),
                    weight,
                ),
            )
        )

    def interpolate(column: str, position: Fraction) -> float:
        lower = brackets[column, math.floor(position)].low
        upper = brackets[column, math.ceil(position)].low
        return (
            lower if lower == upper else lower + float(position % 1) * (upper - lower)
        )

    quantile_values = {
        column: [interpolate(column, position) for position in positions[column]]
        for column in positions
    }
    return {
        column: quantile_values.get(column, [None] * len(probabilities))
        for column, probabilities in wanted.items()
    }


def grouped_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    wanted: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Compute exact quantiles for each group that has values. Scales to any number or size of groups.

    ``wanted`` maps output column names to quantile probabilities.
    """
    counts_df = (
        df.selectExpr(
            *by, f"nanvl(double({column}), NULL) AS value", f"{weight} AS weight"
        )
        .where("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(F.expr("sum(weight) AS weight"))
    )

    def quantile_expr(probability: float) -> str:
        position = f"((upto_total - 1) * {literal(float(probability))})"
        lower, upper = (
            f"min(IF(upto > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"IF({lower} = {upper}, {lower}, {lower} + max({position} % 1) * ({upper} - {lower}))"

    cumulative_df = with_running_totals(counts_df, by, ["value"], {"upto": "weight"})
    return cumulative_df.groupBy(*by).agg(
        *as_columns(
            {name: quantile_expr(probability) for name, probability in wanted.items()}
        )
    )
