"""Pack binned rows into blocks so that they can be shuffled in bulk to the tasks that hold the trees.

A *block* is one DataFrame row of array columns, with an element for each of up to ``ROWS_PER_BLOCK`` input rows. A
*packet* has the same layout, but holds a subset of a block's rows and only the columns that trees need. Tasks
return *partial sums*: pre-aggregated amounts keyed by block and cell index. Merging these by block gives the totals
for every row.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.operators.arrays import (
    Batch,
    array_lengths,
    flatten,
    run_starts,
    to_list_array,
    to_vector,
)
from hearthlens.workspace import arrow_schema, materialize, get_parallelism

ROWS_PER_BLOCK = 2**15

# Approximate upper bound on the rows that one task scores with stored trees.
ROWS_PER_TASK = 2**20

PACKET_SCHEMA = (
    "block long, place array<smallint>, label array<tinyint>, fold array<smallint>, key array<long>, "
    "codes array<smallint>"
)
BINARY_PACKET_SCHEMA = (
    "block long, place binary, label binary, fold binary, key binary, codes binary"
)
PARTIAL_SUMS_SCHEMA = "block long, cell array<int>, amount array<double>"

_PACKET_DTYPES = {
    "place": "<i2",
    "label": "i1",
    "fold": "<i2",
    "key": "<i8",
    "codes": "<i2",
}


def to_binary_packets(packets: pa.RecordBatch) -> pa.RecordBatch:
    """Convert packets to ``BINARY_PACKET_SCHEMA``. Spark copies binary in bulk, but converts arrays per element."""
    for name, dtype in _PACKET_DTYPES.items():
        values = flatten(packets, name).astype(dtype, copy=False)
        offsets = pa.array(
            np.append(0, array_lengths(packets, name).cumsum()) * values.itemsize,
            pa.int32(),
        )
        column = pa.Array.from_buffers(
            pa.binary(),
            len(packets),
            [None, offsets.buffers()[1], pa.py_buffer(values)],
        )
        packets = packets.set_column(packets.column_names.index(name), name, column)
    return packets


class Rows(NamedTuple):
    """The concatenated rows of several blocks or packets. ``place`` is a row's index within its block."""

    block: np.ndarray
    place: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    key: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, packets: Batch) -> "Rows":
        """Unpack a non-empty batch of packets, in either array or binary (``to_binary_packets``) form."""
        if packets["place"].type in (pa.binary(), pa.large_binary()):
            sizes = pc.binary_length(packets["label"]).to_numpy()
            arrays = (
                np.frombuffer(b"".join(packets[col].to_pylist()), dtype)
                for col, dtype in _PACKET_DTYPES.items()
            )
        else:
            sizes = array_lengths(packets, "place")
            arrays = (flatten(packets, col) for col in _PACKET_DTYPES)
        block, *columns, codes = np.repeat(to_vector(packets, "block"), sizes), *arrays
        return cls(block, *columns, codes.reshape(len(block), -1))

    def packets(self, groups: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        """Build packets (``lot`` plus ``PACKET_SCHEMA``) from (tree group, row index) pairs, sorted in that order."""
        starts = run_starts(groups, self.block[rows])
        offsets = np.append(starts, len(rows))
        columns = {
            name: to_list_array(column[rows], offsets)
            for name, column in zip(self._fields[1:-1], self[1:-1])
        }
        columns["codes"] = to_list_array(
            self.codes.take(rows, axis=0), offsets * self.codes.shape[1]
        )
        return pa.record_batch(
            {"lot": groups[starts].astype(np.int32), "block": self.block[rows[starts]]}
            | columns
        )

    def tallies(self, amounts: np.ndarray) -> pa.RecordBatch:
        """Convert a matrix of per-row amounts to ``PARTIAL_SUMS_SCHEMA``, omitting zeros."""
        row, column = np.nonzero(amounts)
        offsets = np.append(starts := run_starts(self.block[row]), len(row))
        cells = (self.place[row].astype(np.int32) * amounts.shape[1] + column).astype(
            np.int32
        )
        packed = {
            "cell": to_list_array(cells, offsets),
            "amount": to_list_array(amounts[row, column], offsets),
        }
        return pa.record_batch({"block": self.block[row[starts]]} | packed)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_block(rows: pa.Table) -> pa.RecordBatch:
        columns = {
            "others": rows.drop(["key", "codes"]).to_struct_array().combine_chunks(),
            "place": np.arange(len(rows), dtype=np.int16),
            "label": to_vector(rows, "label").astype(np.int8),
            "fold": to_vector(rows, "fold").astype(np.int16),
            "key": to_vector(rows, "key"),
            "codes": flatten(rows, "codes"),
        }
        return pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(col)], col)
                for name, col in columns.items()
            }
        )

    buffer = None
    for batch in batches:
        buffer = (
            pa.concat_tables([buffer, pa.table(batch)]) if buffer else pa.table(batch)
        )
        while len(buffer) >= ROWS_PER_BLOCK:
            yield to_block(buffer[:ROWS_PER_BLOCK])
            buffer = buffer[ROWS_PER_BLOCK:]
    if buffer:
        yield to_block(buffer)


def dense_block_sums(block: pa.Table, sums: np.ndarray) -> pa.Table:
    """Return a block's sums as a single dense row that lists every cell index in order."""
    cells = np.arange(sums.size, dtype=np.int32)[None]
    return pa.table(
        {
            "block": block["block"][:1],
            "cell": to_list_array(cells),
            "amount": to_list_array(sums.reshape(1, -1)),
        }
    )


def merge_partial_sums(partial_sums_df: DataFrame) -> DataFrame:
    """Aggregate partial sums into one dense row per block, up to the highest cell index present."""

    def sum_block(group: pa.Table) -> pa.Table:
        return dense_block_sums(
            group, np.bincount(flatten(group, "cell"), flatten(group, "amount"))
        )

    return partial_sums_df.groupBy("block").applyInArrow(sum_block, PARTIAL_SUMS_SCHEMA)


def cogroup_by_tile(
    packets_df: DataFrame,
    trees_df: DataFrame,
    num_tiles: int,
    score_fn: Callable[[Rows, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Cogroup packets and trees by zero-based ``tile`` and apply ``score_fn``, with one task per tile."""
    output_schema = arrow_schema(schema)

    def score_tile(tile_packets: pa.Table, tile_trees: pa.Table) -> pa.Table:
        results = (
            score_fn(Rows.of(tile_packets), tile_trees)
            if tile_packets and tile_trees
            else []
        )
        return pa.Table.from_batches(results, output_schema)

    packets, trees = (
        df.repartitionById(max(num_tiles, 1), "tile").groupBy("tile")
        for df in (packets_df, trees_df)
    )
    return packets.cogroup(trees).applyInArrow(score_tile, schema)


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of ``PACKET_SCHEMA`` plus passthrough columns, materialized so that blocks are stable on retry."""

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Blocks":
        """Pack binned rows into blocks within each partition, without a shuffle."""
        others_field = f"others array<{df.drop('key', 'codes').schema.simpleString()}>"
        packed_df = df.mapInArrow(
            _pack_blocks, PACKET_SCHEMA.replace("block long", others_field)
        )
        return cls(
            materialize(
                packed_df.selectExpr("monotonically_increasing_id() AS block", "*")
            )
        )

    @property
    def packets(self) -> DataFrame:
        """All blocks, with only the columns that trees need."""
        return self.table.drop("others")

    def meet(
        self,
        trees_df: DataFrame,
        num_groups: int,
        score_fn: Callable[[Rows, pa.Table], Iterator[pa.RecordBatch]],
        schema: str,
        row_cost: int = 1,
    ) -> DataFrame:
        """Apply ``score_fn`` to every pair of a tree group (zero-based ``lot``) and a bounded shard of the blocks.

        Both sides are shuffled, so neither the trees nor the rows need to fit on one executor. For wide results, each
        row counts as ``row_cost`` rows when sizing the shards.
        """
        (num_rows,) = self.table.selectExpr("nvl(sum(size(place)), 0)").first()
        shards = max(
            -(-get_parallelism(trees_df) // num_groups),
            -(-num_rows * row_cost // ROWS_PER_TASK),
        )
        # Numbering blocks round-robin across partitions leaves few gaps, which keeps the shards balanced.
        block_index = f"block % {2**33} * {self.table.rdd.getNumPartitions()} + shiftright(block, 33)"
        shard_id = f"int(({block_index}) % {shards})"
        last_tile = num_groups * shards - 1
        packets_df = self.packets.withColumn(
            "tile", F.expr(f"explode(sequence({shard_id}, {last_tile}, {shards}))")
        )
        replicas = trees_df.withColumn(
            "tile",
            F.expr(f"explode(sequence(lot * {shards}, (lot + 1) * {shards} - 1))"),
        )
        return cogroup_by_tile(
            packets_df, replicas, num_groups * shards, score_fn, schema
        )

    def by_row(
        self,
        totals_df: DataFrame,
        width: int,
        expr: str,
        transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Return each row's passthrough columns and ``expr``, a SQL expression over ``sums``, its ``width`` totals.

        ``transform`` is first applied to each block's matrix of totals. Any NaN it returns becomes null.
        """

        def unpack_block(block: pa.Table, totals: pa.Table) -> pa.Table:
            passthrough = block["others"].combine_chunks().flatten()
            amounts = flatten(totals, "amount")
            sums = transform(
                np.pad(amounts, (0, len(passthrough) * width - len(amounts))).reshape(
                    -1, width
                )
            )
            offsets = np.arange(len(sums) + 1) * sums.shape[1]
            values = pa.array(sums.ravel(), from_pandas=True)
            return pa.table(
                {
                    "others": passthrough,
                    "sums": pa.ListArray.from_arrays(offsets.astype(np.int32), values),
                }
            )

        num_partitions = max(
            get_parallelism(totals_df), self.table.rdd.getNumPartitions()
        )
        inputs = self.table.select("block", "others"), totals_df.select(
            "block", "amount"
        )
        grouped_blocks, grouped_sums = (
            df.repartition(num_partitions, "block").groupBy("block") for df in inputs
        )
        schema = f"others {self.table.schema['others'].dataType.elementType.simpleString()}, sums array<double>"
        return (
            grouped_blocks.cogroup(grouped_sums)
            .applyInArrow(unpack_block, schema)
            .selectExpr("others.*", expr)
        )
