"""Shuffle n-grams in compressed blocks.

A corpus has about as many n-grams as words, so one Spark row per n-gram would take several times the space of the
text. Instead, all n-grams sent from one chunk to one shard are serialised as a single compressed value.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.arrays import lengths_to_offsets
from hearthlens.llm.corpus import Columns
from hearthlens.workspace import arrow_schema

BLOCKS = "shard int, block binary"

# One shard of a stored table, as a list of blocks for each of its parts.
StoredBlocks = list[list[bytes]]


class Records(NamedTuple):
    """Two int64 matrices with one column per record: word hashes and associated values."""

    words: np.ndarray
    values: np.ndarray


def _to_byte_planes(matrix: np.ndarray) -> bytes:
    """Byte-shuffle the integers (all first bytes, then all second bytes, and so on) for much better compression."""
    return np.ascontiguousarray(matrix).reshape(-1, 1).view(np.uint8).T.tobytes()


def _from_byte_planes(
    data: memoryview, dtype: type, shape: tuple[int, int]
) -> tuple[np.ndarray, memoryview]:
    itemsize = np.dtype(dtype).itemsize
    count = shape[0] * shape[1]
    planes = np.frombuffer(data[: itemsize * count], np.uint8).reshape(itemsize, count)
    return (
        np.ascontiguousarray(planes.T).view(dtype).reshape(shape),
        data[itemsize * count :],
    )


class BlockCodec:
    """Encodes and decodes blocks of records. Words in ``common_hashes`` are dictionary-encoded by rank."""

    def __init__(self, common_hashes: Iterable[int] = ()):
        self._common = np.fromiter(common_hashes, np.int64)

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self._common)

    def _codes(self, words: np.ndarray) -> np.ndarray:
        return (
            (self._ranks.get_indexer(words.ravel()) + 1)
            .astype(np.int32)
            .reshape(words.shape)
        )

    @staticmethod
    def _block(codes: np.ndarray, words: np.ndarray, values: np.ndarray) -> bytes:
        shape = np.array([len(words), *values.shape], np.int64)
        parts = [
            shape.tobytes(),
            _to_byte_planes(codes),
            _to_byte_planes(values),
            words[codes == 0].tobytes(),
        ]
        return zstandard.compress(b"".join(parts), 1)

    def pack(self, records: Records) -> bytes:
        """Encode all records as a single block."""
        return self._block(self._codes(records.words), *records)

    def deal(self, records: Records, shard_ids: np.ndarray) -> dict[str, list]:
        """Partition records into one block per shard, preserving order, and return ``shard`` and ``block`` columns."""
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))),
            kind="stable",
        )
        unique_shards, counts = np.unique(shard_ids[order], return_counts=True)
        fields = (self._codes(records.words), *records)
        indices_by_shard = np.split(order, lengths_to_offsets(counts)[1:])[:-1]
        blocks = [
            self._block(*(field.take(indices, axis=1) for field in fields))
            for indices in indices_by_shard
        ]
        return {"shard": unique_shards.tolist(), "block": blocks}

    def unpack(self, block: bytes) -> Records:
        """Decode a block into records."""
        data = memoryview(zstandard.decompress(block))
        word_rows, value_rows, count = np.frombuffer(data[:24], np.int64).tolist()
        codes, data = _from_byte_planes(data[24:], np.int32, (word_rows, count))
        values, data = _from_byte_planes(data, np.int64, (value_rows, count))
        words = (
            self._common[codes - 1]
            if len(self._common)
            else np.empty(codes.shape, np.int64)
        )
        words[codes == 0] = np.frombuffer(data, np.int64)
        return Records(words, values)

    def stream(
        self, blocks: Iterable[bytes], batch_size: int = 2**19
    ) -> Iterator[Records]:
        """Decode the blocks lazily, yielding batches of about ``batch_size`` records."""
        buffer, count = [], 0
        for block in blocks:
            buffer.append(self.unpack(block))
            if (count := count + buffer[-1].values.shape[1]) >= batch_size:
                yield concat_records(buffer)
                buffer, count = [], 0
        if buffer:
            yield concat_records(buffer)


def concat_records(parts: Iterable[Records]) -> Records:
    """Concatenate record batches in order. ``parts`` must not be empty."""
    return Records(
        *(np.concatenate(field, axis=1) for field in zip(*parts, strict=True))
    )


def map_shards(
    blocks: DataFrame,
    num_shards: int,
    process_shard: Callable[[int, StoredBlocks, Iterator[bytes]], Iterable[Columns]],
    schema: str,
    table: DataFrame | None = None,
) -> DataFrame:
    """Repartition blocks by shard and call ``process_shard(shard, stored, blocks)`` for each shard that has any.

    The ``stored`` arrays from the shard's rows in ``table`` are loaded first. The blocks are then streamed, so a
    shard can receive any number of them.
    """
    output_schema = arrow_schema(schema)
    rows = blocks.select(
        "shard", "block", F.lit(None).cast("array<binary>").alias("stored")
    )
    if table is not None:
        rows = rows.unionByName(
            table.select("shard", "stored"), allowMissingColumns=True
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrow_rows = (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        )
        for shard, shard_rows in groupby(
            ([value.as_py() for value in row] for row in arrow_rows), itemgetter(0)
        ):
            stored = []
            for is_stored, group in groupby(shard_rows, lambda row: row[1] is None):
                if is_stored:
                    stored = [row[2] for row in group]
                else:
                    results = process_shard(shard, stored, map(itemgetter(1), group))
                    yield from (
                        pa.RecordBatch.from_pydict(result, output_schema)
                        for result in results
                    )

    partitioned = rows.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", F.col("block").isNotNull()
    )
    return partitioned.mapInArrow(process_partition, schema)
