"""Parquet storage for one order of a backoff model, with one row per n-gram.

``context_1`` to ``context_<n-1>`` and ``word`` are the word ids in reading order, where 0 marks the start or end of
a text. ``count`` is the n-gram's training frequency, and ``word_count`` is that of its last word. ``probability`` is
the probability of the word given the context, and ``backoff`` is the context's backoff weight for unseen words.
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.corpus import Columns, map_chunks
from hearthlens.llm.ngrams import NgramLevel, Rows
from hearthlens.llm.words import Words, hash_strings
from hearthlens.operators.arrays import run_starts

_VALUE_SCHEMA = (
    "count long, word_count long, probability double, backoff double, shard int"
)

# Id cardinality is too high for dictionary encoding. Large pages let the codec compress repeated ids instead.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    "parquet.page.row.count.limit": 2**17,
}

_BATCH_ROWS = 2**16


def word_columns(order: int) -> list[str]:
    """Return the names of the columns that hold an n-gram's word ids."""
    return [*(f"context_{position}" for position in range(1, order)), "word"]


def table_schema(order: int) -> str:
    """Return the DDL schema of the n-gram table for the given order."""
    return ", ".join([*(f"{name} long" for name in word_columns(order)), _VALUE_SCHEMA])


def iter_batches(columns: Columns) -> Iterator[Columns]:
    """Yield a shard's rows in batches of at most ``_BATCH_ROWS``."""
    for start in range(0, len(columns["word"]), _BATCH_ROWS):
        yield {
            name: values[start : start + _BATCH_ROWS]
            for name, values in columns.items()
        }


def write_ngrams(ngrams_df: DataFrame, path: str) -> None:
    """Write a DataFrame matching ``table_schema`` to a new Parquet directory."""
    ngrams_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def rows_of(batch: pa.RecordBatch | pa.Table, order: int) -> Rows:
    """Extract the columns needed for scoring from a batch of the n-gram table."""
    column_names = [*word_columns(order), "word_count", "probability", "backoff"]
    return Rows.of(*(batch[name].to_numpy() for name in column_names))


def pack_table_blocks(ngrams_df: DataFrame, level: Broadcast[NgramLevel]) -> DataFrame:
    """Serialize the n-gram table into the per-shard blocks that ``map_shards`` expects, without a shuffle."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [*run_starts(batch["shard"].to_numpy()), len(batch)]
            ):
                blocks = rows_of(batch[start:end], level.value.order).pack(
                    level.value.codec
                )
                yield pa.record_batch(
                    {"shard": batch["shard"].slice(start, 1), "stored": [blocks]}
                )

    return ngrams_df.drop("count").mapInArrow(
        pack_batches, "shard int, stored array<binary>"
    )


def spellings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the id (``word``) and ``spelling`` of every distinct word, as a lookup table for a model's tables.

    Null and empty texts have no words, empty input gives an empty result, and other columns are ignored.
    """

    def extract_vocabulary(chunk: pa.RecordBatch) -> Columns:
        _, vocabulary = Words.of(pc.ascii_lower(chunk["text"])).vocabulary()
        return {"word": hash_strings(vocabulary), "spelling": vocabulary}

    texts_df = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return map_chunks(
        texts_df, extract_vocabulary, "word long, spelling string"
    ).distinct()
