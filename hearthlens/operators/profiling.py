"""Column profiling and summary statistics. ``weight`` is a SQL expression for each row's frequency weight."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.expressions import (
    as_columns,
    group_total,
    literal,
    sql_literals,
    to_select_exprs,
)
from hearthlens.operators.columns import (
    with_expressions,
    restore_variable_names,
    unpivot_by_index,
)
from hearthlens.operators.quantiles import exact_quantiles
from hearthlens.workspace import create_small_df

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Values within this fraction of a bin width from an edge are treated as on the edge.
EDGE_TOLERANCE = 1e-7

# The theta sketch is exact up to 2^14 distinct values and has a standard error of 0.8% above that.
SKETCH_BITS = 14


def summarise_columns(
    df: DataFrame, columns: Sequence[str], agg_templates: Mapping[str, str]
) -> DataFrame:
    """Return one row of aggregates per column (``variable``), substituting the column for ``{}`` in each template.

    Intended for a small number of columns: they are aggregated in wide format and only the result row is unpivoted.
    """
    struct_exprs = [
        f"struct({literal(column)} AS variable, {', '.join(to_select_exprs(agg_templates)).replace('{}', f'`{column}`')})"
        for column in columns
    ]
    return df.agg(F.expr(f"array({', '.join(struct_exprs)}) AS summaries")).selectExpr(
        "inline(summaries)"
    )


def fill_missing_variables(
    summary_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each column absent from a per-``variable`` summary, with ``count_columns`` set to 0."""
    variables_df = create_small_df(
        summary_df.sparkSession, [(column,) for column in columns], "variable string"
    )
    return variables_df.join(summary_df, "variable", "left").fillna(
        0, list(count_columns)
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``na_count``, ``na_percent``, ``min``, ``mean`` and ``max`` per column. Supports streaming input.

    Columns are unpivoted first because hundreds of aggregates would exceed codegen limits. Most survey answers are
    null, so the batch path aggregates only non-null values, plus a constant column that provides the row count. The
    streaming path is limited to a single aggregation, so it aggregates all values.
    """
    agg_exprs = {
        "known": "count(value)",
        "min": "min(value)",
        "mean": "sum(value) / count(value)",
        "max": "max(value)",
    }
    if df.isStreaming:
        summary_df = (
            unpivot_by_index(df, columns)
            .groupBy("variable")
            .agg(*as_columns({"n": "count(*)"} | agg_exprs))
        )
    else:
        non_null_df = unpivot_by_index(df, [*columns, "0"]).where("value IS NOT NULL")
        stats_df = non_null_df.groupBy("variable").agg(*as_columns(agg_exprs))
        stats_map_expr = f"map_from_entries(collect_list(struct(variable, struct({', '.join(agg_exprs)}))))"
        stats_map_df = stats_df.agg(
            *as_columns({"n": "max(known)", "found": stats_map_expr})
        ).where("n > 0")
        exploded_df = stats_map_df.selectExpr(
            "*", f"posexplode(array_repeat(0, {len(columns)})) AS (variable, unused)"
        )
        summary_df = exploded_df.selectExpr(
            "variable", "n", "inline(array(found[variable]))"
        ).fillna(0, ["known"])
    na_exprs = to_select_exprs(
        {"na_count": "n - known", "na_percent": "100 * (n - known) / n"}
    )
    return restore_variable_names(
        summary_df.selectExpr("variable", "n", *na_exprs, "min", "mean", "max"), columns
    )


def quantile_summary(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``missing``, ``complete_rate``, ``min``, ``mean``, ``max`` and exact quantiles per column.

    Unweighted summaries also include the sample standard deviation ``sd``. Scans ``df`` several times.
    """
    weight_expr = weight or "1"
    non_null_weight = f"sum(IF({{}} IS NULL, 0, {weight_expr}))"
    agg_templates = {
        "missing": group_total(f"IF({{}} IS NULL, {weight_expr}, 0)"),
        "complete_rate": f"try_divide({non_null_weight}, sum({weight_expr}))",
        "min": "double(min({}))",
        "mean": f"try_divide(sum(double({{}}) * {weight_expr}), {non_null_weight})",
        "max": "double(max({}))",
        **({} if weight else {"sd": "stddev_samp({})"}),
    }
    quantile_values = exact_quantiles(
        df, dict.fromkeys(columns, list(quantiles.values())), weight_expr
    )
    lookup_exprs = {
        name: f"double(map({', '.join(sql_literals([column, quantile_values[column][index]]) for column in columns)})[variable])"
        for index, name in enumerate(quantiles)
    }
    return with_expressions(summarise_columns(df, columns, agg_templates), lookup_exprs)


def level_frequencies(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    kind: str = "double",
    weight: str = "1",
) -> DataFrame:
    """Count rows as ``n`` per ``variable`` and distinct ``value``, treating null as its own value."""
    unpivoted_df = unpivot_by_index(df, columns, [*by, f"{weight} AS n"], kind)
    return restore_variable_names(
        unpivoted_df.groupBy(*by, "variable", "value").agg(F.expr("sum(n) AS n")),
        columns,
    )


def category_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute completeness, distinct count, mode (lowest value on ties) and length range per string column."""
    agg_exprs = {
        "missing": group_total("IF(value IS NULL, n, 0)"),
        "complete_rate": "try_divide(sum(IF(value IS NULL, 0, n)), sum(n))",
        "n_unique": "count(value)",
        "top_level": "min_by(value, IF(value IS NULL, NULL, struct(-n, value)))",
        "top_count": "max(IF(value IS NULL, NULL, n))",
        "min_length": "min(length(value))",
        "max_length": "max(length(value))",
    }
    summary_df = (
        level_frequencies(df, columns, kind="string")
        .groupBy("variable")
        .agg(*as_columns(agg_exprs))
    )
    return fill_missing_variables(summary_df, columns, ["missing", "n_unique"])


def column_cardinalities(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count (``answered``) and approximate distinct count (``distinct_estimate``).

    Duplicate rows do not affect the estimate. Values are hashed so that columns of every type share one theta-sketch
    aggregate.
    """
    hash_exprs = [
        f"IF(`{column}` IS NULL, NULL, xxhash64(`{column}`))" for column in df.columns
    ]
    estimate_expr = f"theta_sketch_estimate(theta_sketch_agg(value, {SKETCH_BITS}))"
    hashes_df = unpivot_by_index(df, hash_exprs, kind="bigint").where(
        "value IS NOT NULL"
    )
    estimates_df = hashes_df.groupBy("variable").agg(
        *as_columns({"answered": "count(*)", "distinct_estimate": estimate_expr})
    )
    return fill_missing_variables(
        restore_variable_names(estimates_df, df.columns),
        df.columns,
        ["answered", "distinct_estimate"],
    )


def equal_width_histograms(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute a histogram per column with right-closed, equal-width bins (Sturges' rule), including empty bins."""
    agg_templates = {
        "m": f"sum(IF({{}} IS NULL, 0, {weight}))",
        "low": "double(min({}))",
        "high": "double(max({}))",
    }
    bin_records, bin_exprs = [], {}
    for column, non_null_weight, low, high in (
        summarise_columns(df, columns, agg_templates).where("m > 0").collect()
    ):
        num_bins = math.ceil(math.log2(non_null_weight)) + 1 if high > low else 1
        width = (high - low) / num_bins
        edges = [low + index * width for index in range(num_bins)] + [high]
        bin_records += [
            (column, index + 1, edges[index], edges[index + 1])
            for index in range(num_bins)
        ]
        index_expr = f"ceil(try_divide({column} - {literal(low)}, {literal(width)}) - {EDGE_TOLERANCE})"
        bin_exprs[column] = (
            f"IF({column} IS NULL, NULL, least(greatest({index_expr}, 1), {num_bins}))"
        )
    bins_df = create_small_df(
        df.sparkSession,
        bin_records,
        "variable string, bin int, lower_edge double, upper_edge double",
    )
    counts_df = level_frequencies(
        with_expressions(df, bin_exprs), list(bin_exprs), kind="int", weight=weight
    )
    return bins_df.join(
        counts_df.withColumnRenamed("value", "bin"), ["variable", "bin"], "left"
    ).fillna({"n": 0})


def box_stats(df: DataFrame, column: str, weight: str = "1") -> DataFrame:
    """Return one row of box plot statistics: ``n``, five exact quantiles, both whiskers and the ``outliers`` count."""
    probabilities = {"q01": 0.01, **QUARTILES, "q99": 0.99}
    quantile_values = exact_quantiles(
        df, {column: list(probabilities.values())}, weight
    )[column]
    quantile_exprs = {
        name: f"double({literal(value)})"
        for name, value in zip(probabilities, quantile_values)
    }
    fence_offset = f"{WHISKER_IQR_MULTIPLIER} * ({quantile_exprs['q75']} - {quantile_exprs['q25']})"
    within_fences = f"{column} BETWEEN {quantile_exprs['q25']} - {fence_offset} AND {quantile_exprs['q75']} + {fence_offset}"
    agg_exprs = {
        "n": group_total(f"IF({column} IS NULL, 0, {weight})"),
        **quantile_exprs,
        "whisker_low": f"min(IF({within_fences}, {column}, NULL))",
        "whisker_high": f"max(IF({within_fences}, {column}, NULL))",
        "outliers": group_total(f"IF(NOT ({within_fences}), {weight}, 0)"),
    }
    return df.agg(*as_columns(agg_exprs))


def with_total(counts_df: DataFrame, value_expr: str, output_column: str) -> DataFrame:
    """Add the grand total of ``value_expr``. The scalar subquery reuses the shuffle that produces ``counts_df``."""
    return counts_df.withColumn(
        output_column, counts_df.agg(F.expr(f"sum({value_expr})")).scalar()
    )


def crosstabs(
    df: DataFrame, row_variable: str, row_levels: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Cross-tabulate ``row_variable`` against each column, including empty cells and row proportions.

    A column's levels are all of its non-null values. Rows where either value is null are not counted.
    """
    counts_df = level_frequencies(df, columns, by=[row_variable], kind="string").where(
        "value IS NOT NULL"
    )
    cells_df = (
        counts_df.selectExpr(
            "*", f"explode(array({sql_literals(row_levels)})) AS _level"
        )
        .groupBy("variable", "_level", "value")
        .agg(F.expr(f"sum(IF({row_variable} = _level, n, 0)) AS n"))
    )
    return cells_df.selectExpr(
        "variable",
        f"_level AS {row_variable}",
        "value",
        "n",
        "try_divide(n, sum(n) OVER (PARTITION BY variable, _level)) AS proportion",
    )
