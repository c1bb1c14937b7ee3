"""Spark SQL expression builders with explicit null handling for survey data.

Expressions are SQL strings, so a 70-column projection needs only one JVM call.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | int | float | None


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if not isinstance(value, str):
        return str(value)
    if re.fullmatch(r"[\w +\-./=()]*", value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def sql_literals(values: Iterable[Value]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert a mapping of column name to expression into ``selectExpr`` arguments."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def as_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of column name to expression into aliased Columns for ``agg`` or ``groupBy``."""
    return [F.expr(expression) for expression in to_select_exprs(expressions)]


def flag(condition: str) -> str:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def nullable_flag(condition: str) -> str:
    """Return 1 if the condition is true, 0 if it is false and null if it is null."""
    return f"CAST({condition} AS INT)"


def nullable_if(condition: str, if_true: str, if_false: str) -> str:
    """Return ``if_true`` or ``if_false`` depending on the condition, or null if the condition is null."""
    return f"CASE WHEN {condition} THEN {if_true} WHEN NOT ({condition}) THEN {if_false} END"


def is_in(column: str, values: Sequence[Value]) -> str:
    """Test membership in ``values``, returning false rather than null for null input."""
    return (
        f"(array_contains(array({sql_literals(values)}), {column}) IS TRUE)"
        if values
        else "false"
    )


def bucketize(column: str, edges: Sequence[float], labels: Sequence[str]) -> str:
    """Map a value to the label of its left-closed bucket. Expects one more label than there are edges."""
    cases = [
        f"WHEN {column} < {edge} THEN {literal(label)}"
        for edge, label in zip(edges, labels)
    ]
    return f"CASE {' '.join(cases)} WHEN {column} IS NOT NULL THEN {literal(labels[len(edges)])} END"


def label_codes(column: str, labels: Mapping[Value, Value]) -> str:
    """Map codes to labels, returning null for unmapped codes. The key ``None`` matches nulls."""
    cases = [
        f"WHEN {column} <=> {literal(code)} THEN {literal(label)}"
        for code, label in labels.items()
    ]
    return f"CASE {' '.join(cases)} END"


def row_score(indicators: Iterable[str]) -> str:
    """Sum the indicators within a row, treating nulls as 0."""
    return " + ".join(f"coalesce({indicator}, 0)" for indicator in indicators)


def winsorize(column: str, lower: float | None, upper: float | None) -> str:
    """Clip values to the bounds. Nulls are preserved, and a bound of ``None`` is ignored."""
    lower_sql = literal(lower)
    upper_sql = literal(upper)
    return f"CASE WHEN {column} < {lower_sql} THEN {lower_sql} WHEN {column} > {upper_sql} THEN {upper_sql} ELSE {column} END"


def replace_sentinels(
    column: str, sentinels: Sequence[Value], replacement: Value
) -> str:
    """Replace sentinel codes for "unknown" with ``replacement``."""
    return f"IF({is_in(column, sentinels)}, {literal(replacement)}, {column})"


def impute(column: str, value: Value) -> str:
    """Fill nulls with ``value``."""
    return f"coalesce({column}, {literal(value)})"


def group_total(column: str) -> str:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return f"coalesce(sum({column}), 0)"


def group_any(condition: str) -> str:
    """Return 1 if the condition is true for any row in the group, otherwise 0."""
    return flag(f"bool_or({condition})")


def group_all(condition: str) -> str:
    """Return 0 if the condition is false for any row in the group, otherwise 1. Null conditions are ignored."""
    return flag(f"coalesce(bool_and({condition}), true)")


def group_median_of_codes(column: str, codes: Iterable[int]) -> str:
    """Compute the group median of a column that contains only ``codes``, using one cumulative count per code."""

    def find_middle_code(comparison: str) -> str:
        cases = (
            f"WHEN 2 * count_if({column} <= {code}) {comparison} count({column}) THEN double({code})"
            for code in sorted(codes)
        )
        return f"CASE {' '.join(cases)} END"

    return f"({find_middle_code('>=')} + {find_middle_code('>')}) / 2"
