"""Deterministic cross-validation folds based on row keys, independent of input order and partitioning."""

from pyspark.sql import DataFrame

from hearthlens.operators.ordering import with_position, with_random_position


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, num_folds: int, seed: int
) -> DataFrame:
    """Add ``fold``, assigned round-robin in random order within each class, so its fold sizes differ by at most 1."""
    ranked_df = with_random_position(df, [label], key, seed)
    return ranked_df.selectExpr(
        *df.columns, f"int((position - 1) % {num_folds} + 1) AS fold"
    )


def assign_ordered_folds(
    df: DataFrame, key: str, num_round_robin_folds: int, num_block_folds: int
) -> DataFrame:
    """Add the ``position`` in key order, a ``round_robin_fold`` and a contiguous ``block_fold``."""
    # Integer ceiling of (position - 1) * num_block_folds / (n - 1), which distributes the larger blocks evenly.
    block_expr = f"((position - 1) * {num_block_folds} + position_total - 2) DIV greatest(position_total - 1, 1)"
    return with_position(df, [], [key]).selectExpr(
        *df.columns,
        "position",
        f"int((position - 1) % {num_round_robin_folds} + 1) AS round_robin_fold",
        f"int(greatest({block_expr}, 1)) AS block_fold",
    )
