"""Streaming household aggregates over person records and revisions that may arrive out of order."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthlens.functions import households as household
from hearthlens.functions.expressions import as_columns
from hearthlens.operators.revisions import (
    REVISION_COLUMNS,
    apply_revisions,
    get_latest_revisions,
)
from hearthlens.sources.schemas import MEMBER_KEYS
from hearthlens.sources.tables import read_table, stream_table
from hearthlens.streaming.tables import (
    FILES_PER_BATCH,
    HouseholdLookup,
    KeyedTable,
    run_available_now,
)
from hearthlens.workspace import resolve_output_dir

_AGGREGATES = {
    "members": "count(*)",
    "median_education": "median(p6210)",
    **household.HEAD_TOTALS,
    **household.WORK_COUNTS,
    **household.EDUCATION_AND_HEALTH,
    **household.ANY_MEMBER_FLAGS,
}
_ROLLUP_METRICS = (
    "members",
    "heads",
    "num_ocupados",
    "num_informal",
    "median_education",
    "recibe_subsidios",
)
_ROLLUP_INPUT_COLUMNS = (
    *MEMBER_KEYS,
    "oc",
    "p6050",
    "p6210",
    "p6430",
    "p6585s1",
    "p6585s2",
    "p6585s3",
    "p6585s4",
)
_REVISED_ROLLUP_METRICS = (
    "members",
    "num_ocupados",
    "num_dependientes",
    "max_educ_hogar",
)
_REVISED_ROLLUP_INPUT_COLUMNS = (*MEMBER_KEYS, "oc", "ina", "des", "pet", "p6210")


def _aggregate_by_household(members: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    return members.groupBy("id").agg(
        *as_columns({name: _AGGREGATES[name] for name in metrics})
    )


def _deduplicate_members(persons: DataFrame) -> DataFrame:
    """Deduplicate persons by member key.

    Streaming deduplication has no map-side step, so exact duplicates are first dropped within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return persons.mapInArrow(deduplicate_batches, persons.schema).dropDuplicates(
        list(MEMBER_KEYS)
    )


def stream_household_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate the stream of training persons by household, counting redelivered persons only once."""
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "household_rollup")
    persons = stream_table(spark, data_dir, "train_persons", files_per_batch).select(
        *_ROLLUP_INPUT_COLUMNS
    )
    rollup = _aggregate_by_household(_deduplicate_members(persons), _ROLLUP_METRICS)
    households = KeyedTable.like(rollup, f"{job_dir}/households", ["id"])
    writer = rollup.writeStream.outputMode("update")
    run_available_now(
        writer.foreachBatch(
            lambda batch_df, batch_id: households.update(batch_id, batch_df)
        ),
        job_dir,
    )
    return households.current()


def stream_revised_rollups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the test household aggregates from a stream of late, duplicate and out-of-order revisions.

    Streaming state holds each member's latest revision. A maximum cannot be retracted incrementally, so each
    micro-batch recomputes the affected households from their members.
    """
    job_dir = resolve_output_dir(spark, data_dir, output_dir, "revised_rollups")
    persons = read_table(spark, data_dir, "test_persons").select(
        *_REVISED_ROLLUP_INPUT_COLUMNS
    )
    revisions = stream_table(spark, data_dir, "person_revisions", files_per_batch)
    latest = get_latest_revisions(
        revisions.select(*_REVISED_ROLLUP_INPUT_COLUMNS, *REVISION_COLUMNS), MEMBER_KEYS
    )
    member_lookup = HouseholdLookup.of(
        spark, f"{job_dir}/base_members", persons.distinct
    )
    base_rollup = _aggregate_by_household(
        member_lookup.all_rows(), _REVISED_ROLLUP_METRICS
    )

    revised_members = KeyedTable.like(latest, f"{job_dir}/revised_members", MEMBER_KEYS)
    households = KeyedTable.like(base_rollup, f"{job_dir}/households", ["id"])
    if not households.versions():
        households.update(0, base_rollup)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_ids = revised_members.update(batch_id, batch_df).select("id").distinct()
        base = member_lookup.rows_of(changed_ids)
        revised = revised_members.current().join(changed_ids, "id", "left_semi")
        rollup = _aggregate_by_household(
            apply_revisions(base, revised, MEMBER_KEYS), _REVISED_ROLLUP_METRICS
        )
        households.update(
            batch_id + 1,
            changed_ids.join(rollup, "id", "left"),
            removed="members IS NULL",
        )

    run_available_now(
        latest.writeStream.outputMode("update").foreachBatch(upsert_batch), job_dir
    )
    return households.current()
