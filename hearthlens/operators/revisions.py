"""Apply revisions (upserts and deletes) to a table in event-time order rather than arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthlens.operators.columns import select_like
from hearthlens.operators.joins import first_per_key

REVISION_COLUMNS = ("change_kind", "revised_at", "revision_id")


def get_latest_revisions(revisions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision per key, breaking ties in favour of the last received. Supports streaming input."""
    return first_per_key(
        revisions_df, keys, "struct(revised_at, revision_id)", last=True
    )


def apply_revisions(
    base_df: DataFrame, revisions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge revisions into ``base_df``, keeping the latest row per key and dropping it if it is a ``delete``."""
    # Base rows have a null revised_at, which sorts first, so any revision supersedes them.
    latest_df = get_latest_revisions(
        base_df.unionByName(revisions_df, allowMissingColumns=True), keys
    )
    return select_like(
        latest_df.where("change_kind IS DISTINCT FROM 'delete'"), base_df.columns
    )
