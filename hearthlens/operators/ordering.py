"""Running totals and row numbers that scale to arbitrarily large groups.

An ordered window sorts each group in a single task. To avoid that, groups are split into ordered slices. A row's
running total is a window sum within its slice plus the sum of the preceding slices, joined from a small offset table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.expressions import as_columns, to_select_exprs
from hearthlens.operators.columns import with_expressions
from hearthlens.operators.joins import null_safe_join, prepare_lookup_table
from hearthlens.workspace import materialize, get_parallelism

SLICE_COLUMN = "_slice"
SLICE_ROWS = 2**15


def window_clause(by: Sequence[str], order_by: Sequence[str] = ()) -> str:
    """Build an ``OVER`` clause whose frame is the whole partition, or ends at the current row if ordered."""
    partition = f"PARTITION BY {', '.join(by)}" if by else ""
    frame = (
        f"ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING" if order_by else ""
    )
    return f"OVER ({partition} {frame})"


def slice_by_range(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``SLICE_COLUMN``, a slice ID that increases with ``order_by`` within each group.

    Each slice has at most ``SLICE_ROWS`` rows. Range boundaries are sampled at execution time, so materialize the
    result before reusing it.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    return with_expressions(
        sorted_df, {SLICE_COLUMN: f"monotonically_increasing_id() DIV {SLICE_ROWS}"}
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
    slices: str | None = None,
) -> DataFrame:
    """Add each expression's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    The ``order_by`` columns must be unique within a group. If their distribution is known, pass a slice ID
    expression that increases with them as ``slices`` to save a shuffle and a checkpoint.
    """
    sliced_df = (
        with_expressions(df, {SLICE_COLUMN: slices})
        if slices
        else materialize(slice_by_range(df, by, order_by))
    )
    slice_keys = [*by, SLICE_COLUMN]
    slice_sums_df = sliced_df.groupBy(*slice_keys).agg(
        *as_columns({name: f"sum({expr})" for name, expr in value_exprs.items()})
    )
    offsets_df = slice_sums_df.selectExpr(
        *slice_keys,
        *to_select_exprs(
            {
                f"_before_{name}": f"sum({name}) {window_clause(by, [SLICE_COLUMN])} - {name}"
                for name in value_exprs
            }
        ),
        *to_select_exprs(
            {
                f"{name}_total": f"sum({name}) {window_clause(by)}"
                for name in value_exprs
            }
        ),
    )
    total_exprs = {
        name: f"_before_{name} + sum({expr}) {window_clause(slice_keys, order_by)}"
        for name, expr in value_exprs.items()
    }
    joined_df = null_safe_join(sliced_df, prepare_lookup_table(offsets_df), slice_keys)
    return with_expressions(joined_df, total_exprs).drop(
        SLICE_COLUMN, *(f"_before_{name}" for name in value_exprs)
    )


def with_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], slices: str | None = None
) -> DataFrame:
    """Add the 1-based row number within each group as ``position`` and the group size as ``position_total``."""
    return with_running_totals(df, by, order_by, {"position": "1"}, slices)


def with_random_position(
    df: DataFrame, by: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Number rows like ``with_position``, in a pseudo-random order that depends only on the keys and the seed.

    Rows are ordered by a uniformly distributed hash, so its leading bits give evenly sized slices. The number of
    slices scales with the row count to keep each at about ``SLICE_ROWS`` rows or fewer.
    """
    slice_bits = max(df.count() // SLICE_ROWS, 16 * get_parallelism(df)).bit_length()
    hashed_df = with_expressions(df, {"_draw": f"xxhash64({seed}L, {key})"})
    return with_position(
        hashed_df, by, ["_draw", key], slices=f"shiftright(_draw, {64 - slice_bits})"
    ).drop("_draw")


def top_n_rows(df: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows sorted by the ``order_by`` expressions (e.g. ``-score``), with a ``position``.

    Nulls sort last.
    """
    top_df = df.orderBy(*(F.expr(key).asc_nulls_last() for key in order_by)).limit(
        count
    )
    return top_df.selectExpr(
        f"row_number() {window_clause([], [f'{key} NULLS LAST' for key in order_by])} AS position",
        "*",
    )
