"""Sinks and lookup tables for streaming jobs. Writes are idempotent, so replaying a micro-batch is safe.

Each job processes the available files and stops. Rerunning it with the same output directory resumes from its
checkpoint. No job uses a watermark, because late survey records must always be counted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hearthlens.functions.expressions import is_in
from hearthlens.operators.joins import first_per_key
from hearthlens.sources.schemas import to_ddl
from hearthlens.sources.sinks import write_table
from hearthlens.workspace import (
    list_committed_dirs,
    is_committed,
    materialize,
    create_small_df,
)

FILES_PER_BATCH = 1_000

# Approximate number of rows per bucket in a static lookup table.
ROWS_PER_BUCKET = 250_000

# Interval between full snapshots of a keyed table, which bounds the number of versions a reader must merge.
VERSIONS_PER_SNAPSHOT = 10


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all data that has arrived since the last checkpoint in ``folder``, and wait for the query to finish."""
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def read_latest_summary(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the latest committed version of a summary. Safe to call while the next version is being written."""
    if versions := list_committed_dirs(spark, f"{folder}/versions"):
        return spark.read.schema(schema).parquet(
            f"{folder}/versions/{max(versions, key=int)}"
        )
    return create_small_df(spark, [], schema)


def write_versioned_summary(summary: DataFrame, folder: str) -> DataFrame:
    """Write a new version of a small streaming aggregate after each micro-batch, and return the latest version."""
    writer = summary.writeStream.outputMode("complete")
    run_available_now(
        writer.foreachBatch(
            lambda df, batch_id: write_table(df, f"{folder}/versions/{batch_id}")
        ),
        folder,
    )
    return read_latest_summary(
        summary.sparkSession, folder, to_ddl(dict(summary.dtypes))
    )


@dataclass(frozen=True)
class HouseholdLookup:
    """The static side of a stream-static join, written once and partitioned by a hash bucket of ``id``.

    Partition pruning lets each micro-batch read only the buckets it needs.
    """

    stored: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, build: Callable[[], DataFrame]
    ) -> "HouseholdLookup":
        """Load the lookup table from ``folder``, building it first unless a previous run already has."""
        if not is_committed(spark, f"{folder}/layout"):
            df = materialize(build())
            num_buckets = df.count() // ROWS_PER_BUCKET + 1
            bucketed = df.selectExpr(
                "*",
                f"{num_buckets}L AS buckets",
                f"pmod(xxhash64(id), {num_buckets}) AS bucket",
            )
            write_table(
                bucketed.repartition("bucket"),
                f"{folder}/rows",
                partition_by=["bucket"],
            )
            write_table(bucketed.limit(1), f"{folder}/layout")
        return cls(
            spark.read.schema(spark.read.parquet(f"{folder}/layout").schema).parquet(
                f"{folder}/rows"
            )
        )

    def all_rows(self) -> DataFrame:
        """Return the full table without the bucketing columns."""
        return self.stored.drop("buckets", "bucket")

    def rows_of(self, households: DataFrame) -> DataFrame:
        """Return the rows whose ``id`` appears in ``households``."""
        (num_buckets,) = self.stored.select("buckets").first() or (1,)
        bucket_rows = (
            households.selectExpr(f"pmod(xxhash64(id), {num_buckets})")
            .distinct()
            .collect()
        )
        pruned = self.stored.where(
            is_in("bucket", [bucket for (bucket,) in bucket_rows])
        ).drop("buckets", "bucket")
        return pruned.join(households.select("id"), "id", "left_semi")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as numbered Parquet versions of the changed rows.

    Keys are randomly distributed, so any batch would touch every file of a plain table. Writing only the changes keeps
    a batch's cost proportional to its size. Versions before the latest snapshot are never read and may be expired.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]

    @classmethod
    def like(cls, rows: DataFrame, folder: str, keys: Sequence[str]) -> "KeyedTable":
        """Return the table in ``folder``, using the schema of ``rows``."""
        return cls(rows.sparkSession, folder, to_ddl(dict(rows.dtypes)), keys)

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(map(int, list_committed_dirs(self.spark, self.folder)))

    def _since_snapshot(self, versions: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _removed boolean"
        snapshot_version = max(
            (version for version in versions if version % VERSIONS_PER_SNAPSHOT == 0),
            default=0,
        )
        paths = [
            f"{self.folder}/{version}"
            for version in versions
            if version >= snapshot_version
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, "_version", last=True).where(
            "NOT _removed"
        )

    def update(
        self, version: int, changes: DataFrame, removed: str = "false"
    ) -> DataFrame:
        """Upsert ``changes`` by key, deleting rows that match the ``removed`` predicate. Return the upserted keys."""
        df = changes.selectExpr(
            "*", f"{version}L AS _version", f"{removed} AS _removed"
        )
        if version and version % VERSIONS_PER_SNAPSHOT == 0:
            previous_df = self._since_snapshot(
                [v for v in self.versions() if v < version]
            )
            df = self._latest(df.unionByName(previous_df))
        written_df = write_table(df, f"{self.folder}/{version}")
        return written_df.where(f"_version = {version} AND NOT _removed").select(
            *self.keys
        )

    def current(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._latest(self._since_snapshot(self.versions())).drop(
            "_version", "_removed"
        )
