"""Skew-aware joins between parent records and their members. Join keys are null-safe and unique per parent.

One parent may have a large share of all members, so no operator here shuffles a hot key's members to a single
task: they are either aggregated before the shuffle or joined to a broadcast copy of their parent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.expressions import as_columns, group_median_of_codes
from hearthlens.operators.columns import with_expressions
from hearthlens.workspace import materialize

# Maximum number of rows to broadcast, assuming a few narrow columns.
MAX_BROADCAST_ROWS = 1_000_000

MAX_COUNTED_CODES = 16

# Approximate row count at which a key is hot. Sampling only affects the join strategy, never the result.
HOT_KEY_ROWS = 10_000
HOT_KEY_SAMPLE = 0.002
MAX_HOT_KEYS = 50_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def is_broadcastable(df: DataFrame, row_cost: int = 1) -> bool:
    """Count ``df`` and return whether it is small enough to broadcast. Use ``row_cost`` to weight wide rows."""
    return df.count() * row_cost <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_cost: int = 1) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes ``is_broadcastable``."""
    return F.broadcast(df) if is_broadcastable(df, row_cost) else df


def prepare_lookup_table(aggregated_df: DataFrame, row_cost: int = 1) -> DataFrame:
    """Materialize an aggregate so it can be joined back to rows with hot keys.

    A small result is broadcast. A large one is reshuffled by the join, which lets Spark split skewed partitions.
    """
    return broadcast_if_small(materialize(aggregated_df), row_cost)


def aggregate_members(
    parents: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return every parent with its member aggregates, its member count ``members``, and ``joined_rows``.

    Both tables are unioned and aggregated together, so there is one shuffle, at parent grain, and no join.
    The aggregates also receive the parent row, whose member columns are all null, so they must ignore nulls
    as SQL aggregates do. ``joined_rows`` is the parent's row count in ``join_members``, at least 1.
    """
    parent_exprs = {
        name: f"max(`{name}`)" for name in parents.columns if name not in keys
    }
    count_exprs = {
        "_is_parent": "bool_or(_is_parent)",
        "members": "count_if(_is_parent IS NULL)",
    }
    return (
        parents.selectExpr("*", "true AS _is_parent")
        .unionByName(members, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*as_columns(parent_exprs | count_exprs | dict(aggregates or {})))
        .where("_is_parent")
        .selectExpr("* EXCEPT (_is_parent)", "greatest(members, 1) AS joined_rows")
    )


def _find_hot_keys(members: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect hot keys by sampling and return them with a broadcast hint, or ``None`` if there are none."""
    sample_counts = (
        members.select(*keys).sample(HOT_KEY_SAMPLE, seed=0).groupBy(*keys).count()
    )
    top_keys = (
        sample_counts.where(f"count >= {HOT_KEY_ROWS * HOT_KEY_SAMPLE}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = top_keys.drop("count").toArrow()
    return (
        F.broadcast(members.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def join_members(
    parents: DataFrame, members: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join parents to their members, keeping one row for each parent without members unless ``how`` is ``inner``.

    Spark cannot split a skewed partition on the right side of a left join. The few parents with hot keys are
    therefore broadcast, which avoids shuffling their members, and only the remaining rows are shuffled.
    """
    hot_keys = _find_hot_keys(members, keys)
    if hot_keys is None:
        return null_safe_join(parents, members, keys, how)
    non_skewed_df = null_safe_join(
        *(
            null_safe_join(side, hot_keys, keys, "left_anti")
            for side in (parents, members)
        ),
        keys,
        how,
    )
    return non_skewed_df.union(
        null_safe_join(
            F.broadcast(null_safe_join(parents, hot_keys, keys, "left_semi")),
            members,
            keys,
        )
    )


def count_joined_rows(
    parents: DataFrame, members: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row count ``n`` of ``join_members``, grouped by the member columns ``by``, including null groups."""
    member_counts = members.groupBy(*keys, *by).count()
    joined_df = null_safe_join(parents.select(*keys), member_counts, keys, "left")
    return joined_df.groupBy(*by).agg(F.expr("sum(coalesce(count, 1)) AS n"))


def median_aggregate(members: DataFrame, column: str) -> str:
    """Return the cheapest SQL aggregate for the exact per-group median of an integer column of ``members``.

    A low-cardinality column uses one counter per code, which keeps the aggregation in whole-stage codegen
    and avoids a sort. Other columns use Spark's ``median``.
    """
    distinct_codes = (
        members.select(column).dropna().distinct().take(MAX_COUNTED_CODES + 1)
    )
    if 0 < len(distinct_codes) <= MAX_COUNTED_CODES:
        return group_median_of_codes(column, [code for (code,) in distinct_codes])
    return f"median({column})"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_expr: str, last: bool = False
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order_expr``, or the highest if ``last``."""
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    agg_func = "max_by" if last else "min_by"
    deduplicated_df = (
        with_expressions(df, {"_order": order_expr})
        .groupBy(*keys)
        .agg(F.expr(f"{agg_func}(struct({value_columns}), _order) AS _row"))
    )
    return deduplicated_df.select(*keys, "_row.*").selectExpr(
        *(f"`{name}`" for name in df.columns)
    )
