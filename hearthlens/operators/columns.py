"""Column selection and reshaping helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from hearthlens.functions.expressions import literal, sql_literals, to_select_exprs


def select_like(
    df: DataFrame, template_columns: Iterable[str], extra: Iterable[str] = ()
) -> DataFrame:
    """Select ``template_columns`` in order, followed by any ``extra`` columns that exist in ``df``."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"`{name}`"
            for name in [
                *template_columns,
                *(name for name in extra if name in existing_columns),
            ]
        )
    )


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, ignoring duplicate names."""
    return select_like(df, [], extra=dict.fromkeys(columns))


def find_columns(
    df: DataFrame,
    *,
    prefix: str = "",
    kind: type[DataType] = DataType,
    between: tuple[str, str] | None = None,
    exclude: Iterable[str] = (),
) -> list[str]:
    """Return column names filtered by case-insensitive prefix, data type and an inclusive range in schema order."""
    fields = df.schema.fields
    if between:
        fields = fields[df.columns.index(between[0]) : df.columns.index(between[1]) + 1]
    excluded = set(exclude)
    return [
        field.name
        for field in fields
        if field.name.lower().startswith(prefix.lower())
        and isinstance(field.dataType, kind)
        and field.name not in excluded
    ]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return find_columns(df, kind=NumericType)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, given as a mapping of name to SQL expression."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in float and double columns, so missing values have a single representation."""
    return with_expressions(
        df,
        {
            name: f"nanvl(`{name}`, NULL)"
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        },
    )


def is_complete(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all ``columns`` are non-null."""
    return " AND ".join(f"`{name}` IS NOT NULL" for name in columns)


def unpivot(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` to one ``(variable, value)`` row per input row and column, keeping nulls."""
    return restore_variable_names(unpivot_by_index(df, columns, keep, kind), columns)


def unpivot_by_index(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Like ``unpivot``, but ``variable`` is the column's index, which is far cheaper to group by."""
    cast_exprs = ", ".join(f"CAST({column} AS {kind})" for column in columns)
    return df.selectExpr(
        *keep,
        f"posexplode(CAST(array({cast_exprs}) AS array<{kind}>)) AS (variable, value)",
    )


def restore_variable_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map the ``variable`` indexes produced by ``unpivot_by_index`` back to column names."""
    return with_expressions(
        df, {"variable": f"string(array({sql_literals(columns)})[variable])"}
    )


def union_tables(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union the tables by column name, prepending a ``source_column`` that holds each table's name."""
    tagged_dfs = [
        table.selectExpr(*to_select_exprs({source_column: literal(name)}), "*")
        for name, table in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
