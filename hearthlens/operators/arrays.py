"""Matrix operations inside Spark tasks, on Arrow batches with array columns."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of partial results merged by a single task or by the driver.
FAN_IN = 32

_BLOCK_COLUMN = "_arrow_block"
PACKED_SCHEMA = f"{_BLOCK_COLUMN} binary"

Batch = pa.RecordBatch | pa.Table
BatchUpdater = Callable[[Batch, np.ndarray], None]


def to_vector(batch: Batch, column: str) -> np.ndarray:
    """Convert a numeric column to a NumPy array, filling nulls with 0."""
    return batch[column].fill_null(0).to_numpy(zero_copy_only=False)


def flatten(batch: Batch, column: str) -> np.ndarray:
    """Flatten an array column into a 1-D NumPy array. Null numeric elements become NaN."""
    arrays = batch[column]
    arrays = arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    return arrays.flatten().to_numpy(zero_copy_only=False)


def array_lengths(batch: Batch, column: str) -> np.ndarray:
    """Return the number of elements in each row of an array column."""
    return pc.list_value_length(batch[column]).to_numpy().astype(np.intp)


def to_matrix(batch: Batch, column: str) -> np.ndarray:
    """Convert an array column to a matrix with one row per batch row."""
    values = flatten(batch, column)
    return values.reshape(batch.num_rows, values.size // max(batch.num_rows, 1))


def to_list_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Build an Arrow list array from the rows of a matrix, or from flat values split at ``offsets``."""
    offsets = (
        np.arange(len(values) + 1) * values.shape[1] if offsets is None else offsets
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.ravel())


def gather(values: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Take the flattened values at ``indexes``, which must be valid. Skipping the bounds check is twice as fast."""
    return values.take(indexes, mode="wrap")


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.zeros(len(keys[0]), dtype=bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def serialize_batch(batch: pa.RecordBatch, compression: str | None = None) -> bytes:
    """Serialize a batch to Arrow IPC bytes, which Spark can cache and shuffle without per-row conversion."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batches(blocks: pa.Array) -> Iterator[pa.RecordBatch]:
    """Yield the record batches from a binary column of ``serialize_batch`` values."""
    for block in blocks:
        yield from pa.ipc.open_stream(
            block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def as_block(batch: pa.RecordBatch, compression: str | None = None) -> pa.RecordBatch:
    """Serialize a batch into a single row matching ``PACKED_SCHEMA``."""
    return pa.record_batch({_BLOCK_COLUMN: [serialize_batch(batch, compression)]})


@contextmanager
def packed(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` as serialized Arrow batches for the duration of an iterative fit.

    Each iteration then reads a few large binary values instead of converting every row to Arrow again.
    """
    packed_df = df.mapInArrow(
        lambda batches: map(as_block, batches), PACKED_SCHEMA
    ).persist()
    try:
        yield packed_df
    finally:
        packed_df.unpersist()


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's record batches, deserializing them if the DataFrame was ``packed``."""
    for batch in batches:
        if batch.column_names != [_BLOCK_COLUMN]:
            yield batch
            continue
        yield from deserialize_batches(batch[_BLOCK_COLUMN])


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that each one, except possibly the last, has at least ``size`` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= size:
            yield pa.concat_batches(buffered) if len(buffered) > 1 else batch
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def with_array_column(
    df: DataFrame,
    keep: Sequence[str],
    name: str,
    compute: Callable[[Batch], np.ndarray],
    kind: str = "double",
) -> DataFrame:
    """Select the ``keep`` columns and append an array column produced by calling ``compute`` on each batch."""

    def append_array_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(keep).append_column(name, to_list_array(compute(batch)))

    dtypes = dict(df.dtypes)
    return df.mapInArrow(
        append_array_column,
        "".join(f"`{column}` {dtypes[column]}, " for column in keep)
        + f"{name} array<{kind}>",
    )


def reduce_batches(
    df: DataFrame,
    shape: Sequence[int],
    update: BatchUpdater,
    combine: np.ufunc,
    identity: float,
    batch_bytes: int = 0,
) -> np.ndarray:
    """Reduce ``df`` to an array by applying ``update`` to each batch and an accumulator initialized to ``identity``.

    Each task emits one partial result. These are merged by tree reduction, so no task or driver receives more
    than ``FAN_IN`` of them, regardless of partition count. Batches are first coalesced to ``batch_bytes``.
    """

    def aggregate_partitions(input_df: DataFrame, update_fn: BatchUpdater) -> DataFrame:
        def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            acc = np.full(shape, identity)
            for batch in coalesce_batches(unpack_batches(batches), batch_bytes):
                update_fn(batch, acc)
            yield pa.record_batch({"partial": [acc.tobytes()]})

        return input_df.mapInArrow(accumulate, "partial binary")

    def merge_partials(batch: Batch, acc: np.ndarray) -> None:
        for partial in batch["partial"]:
            combine(acc, np.frombuffer(partial.as_buffer()).reshape(shape), out=acc)

    partials = aggregate_partitions(df, update)
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = -(-num_partitions // FAN_IN)
        keyed_partials = partials.withColumn(
            "merger", F.expr(f"int(spark_partition_id() / {FAN_IN})")
        )
        partials = aggregate_partitions(
            keyed_partials.repartitionById(num_partitions, "merger"), merge_partials
        )
    result = np.full(shape, identity)
    merge_partials(partials.toArrow(), result)
    return result


def sum_batches(
    df: DataFrame, shape: Sequence[int], update: BatchUpdater, batch_bytes: int = 0
) -> np.ndarray:
    """Sum over the batches of ``df``, with ``update`` adding each batch to a zero-initialized accumulator."""
    return reduce_batches(df, shape, update, np.add, 0.0, batch_bytes)
