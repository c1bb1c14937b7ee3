"""Shared helpers for selecting text columns and running NumPy code on size-bounded batches."""

import gc
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm.arrays import lengths_to_offsets
from hearthlens.workspace import arrow_schema, materialize

# Approximate bytes of text a task processes at a time. A longer text gets its own chunk and is never split.
CHUNK_BYTES = 4 * 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    )


def select_texts_with_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Like ``select_texts``, but drop rows with a null id, for operators whose results reference other rows."""
    return select_texts(docs, id_col, text_col).where("doc_id IS NOT NULL")


def iter_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of consecutive rows with about ``chunk_bytes`` of ``text`` each."""
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        // chunk_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Force garbage collection, which is the only way Spark detects unreferenced shuffles and broadcasts to remove."""
    gc.collect()
    spark._jvm.System.gc()


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at ``CHUNK_BYTES``, unless the session already sets a byte limit.

    Spark buffers each batch several times off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, CHUNK_BYTES)


def map_chunks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows, bounded by the byte size of ``text`` rather than by row count."""
    limit_arrow_batch_bytes(texts.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(chunk), output_schema)
        release_memory()

    return texts.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must choose keys that bound the group size."""
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), output_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled texts by id hash, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored. Repeated ids are
    deduplicated, keeping the highest label and the last text in byte order.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    )
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**53)) / 2**53
    # Pre-filter so that the final sort sees on the order of max_rows rows, regardless of the number of tasks.
    candidates = valid_labels.where(
        sample_key < (2 * max_rows + 100) / max(valid_labels.count(), 1)
    )
    sampled_labels = F.broadcast(
        candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    )
    return (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def select_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label``, cast to long and double respectively."""
    return labels.select(
        labels[id_col].cast("long").alias("doc_id"),
        labels[label_col].cast("double").alias("label"),
    )
