"""Bulk-synchronous best-fit bin packing of pieces into sequences of bounded length.

Each superstep opens as many sequences as a lower bound shows are still needed, range-sorts the pending pieces together
with the gaps (free space in open sequences), assigns each piece the smallest gap that fits it and is not taken by a
higher-ranked piece, and updates the gaps. Each superstep places about half the pieces, always including the longest.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.arrays import lengths_to_offsets
from hearthlens.llm.corpus import trigger_spark_cleanup
from hearthlens.workspace import materialize, new_scratch_path

# Target number of rows (pieces and gaps) per range partition in a superstep's sort.
RANGE_ROWS = 2**18

# For a pending piece, id is its rank and size its length. For a gap, id is its sequence and size the free capacity.
_STATE_COLUMNS = ("is_piece", "id", "size")


def _stored(df: DataFrame) -> DataFrame:
    """Materialize ``df``. The explicit partition count lets Spark skip shuffles when there is a single partition."""
    materialized_df = materialize(df)
    return materialized_df.coalesce(max(materialized_df.rdd.getNumPartitions(), 1))


def _with_running_total(
    df: DataFrame, sort_cols: list[Column], run_cols: list[str], delta_expr: str
) -> DataFrame:
    """Sort rows range-partitioned by ``sort_cols`` and add ``total``, the exclusive prefix sum of ``delta_expr``.

    Rows with equal ``run_cols`` must be adjacent in the sort order and have the same delta. Only one summary row per
    run and partition is collected to the driver; the sorted rows are not shuffled again.
    """
    position_cols = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    sorted_df = _stored(df.sortWithinPartitions(*sort_cols).withColumns(position_cols))
    runs = sorted_df.groupBy("part", *run_cols).agg(
        F.min("row").alias("first"), F.sum(F.expr(delta_expr)).alias("sum")
    )
    runs = runs.toArrow().sort_by("first")
    run_offsets = runs.drop("sum").append_column(
        "base", pa.array(lengths_to_offsets(runs["sum"].to_numpy())[:-1])
    )
    joined_df = sorted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(run_offsets)), ["part", *run_cols]
    )
    return joined_df.select(
        *df.columns, F.expr(f"base + (row - first) * ({delta_expr})").alias("total")
    )


def _histograms(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size histograms of the pieces and of the gaps."""
    is_piece, sizes, counts = (
        column.to_numpy()
        for column in state.groupBy("is_piece", "size").count().toArrow()
    )
    histograms = np.zeros((2, capacity + 1), np.int64)
    histograms[is_piece.astype(int), sizes] = counts
    return histograms[1], histograms[0]


def min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the additional sequences any packing needs, given the piece and gap size histograms.

    For every size, the pieces at least that long must fit the gaps at least that long, both by volume and by count.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(1, capacity + 1)

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    gaps_at_least = suffix_sum(gap_counts[1:])
    slot_counts = np.array([gaps_at_least[size - 1 :: size].sum() for size in sizes])
    volume_bounds = -(suffix_sum((gap_counts - piece_counts)[1:] * sizes) // capacity)
    count_bounds = -(
        (slot_counts - suffix_sum(piece_counts[1:])) // (capacity // sizes)
    )
    return int(max(0, volume_bounds.max(), count_bounds.max()))


def _split_gaps_into_slots(
    gaps: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Split each gap into slots that fit the longest piece, so a large gap can take several pieces in one superstep.

    Gaps are split no further than needed to give every pending piece a slot.
    """
    max_length = np.flatnonzero(piece_counts)[-1]
    gaps_by_min_slots = np.cumsum(gap_counts[::-1])[::-1][max_length::max_length]
    max_slots = np.searchsorted(np.cumsum(gaps_by_min_slots), piece_counts.sum()) + 1
    extra_slots = f"int(least(greatest(size DIV {max_length}, 1), {max_slots})) - 1"
    slot_sizes = f"array_append(array_repeat({max_length}L, {extra_slots}), size - {max_length} * ({extra_slots}))"
    return gaps.selectExpr("is_piece", "id", f"explode({slot_sizes}) AS size")


def _match_pieces_to_slots(events: DataFrame, num_partitions: int) -> DataFrame:
    """Return every piece with the ``sequence_id`` of its best-fitting free slot, or null if there is none.

    In descending size order, each slot is pushed onto a stack and each piece pops the top one, the smallest that
    fits. When pieces compete for a slot, the higher-ranked one gets it and the next takes the slot below. The stack
    is implicit: its depth is a running sum, and a piece pops the last slot pushed at its depth. Each depth occurs at
    most twice per size, which bounds the size of the window partitions.
    """
    sort_cols = [F.col("size").desc(), F.col("is_piece"), F.col("id")]
    partitioned_df = events.repartitionByRange(num_partitions, *sort_cols)
    depth_df = _with_running_total(
        partitioned_df, sort_cols, ["size", "is_piece"], "IF(is_piece, -1, 1)"
    )
    top_slot = "lag(IF(is_piece, NULL, id)) OVER (PARTITION BY total - int(is_piece) ORDER BY size DESC, is_piece)"
    return depth_df.selectExpr(*_STATE_COLUMNS, f"{top_slot} AS sequence_id").where(
        "is_piece"
    )


def _run_superstep(
    pending: DataFrame,
    gaps: DataFrame,
    slots: DataFrame,
    capacity: int,
    partitions: int,
) -> DataFrame:
    """Return all pieces, with ``sequence_id`` and ``offset`` if placed, and all gaps with their remaining size."""
    rows = _match_pieces_to_slots(pending.union(slots), partitions).union(
        gaps.withColumn("sequence_id", F.col("id"))
    )
    partition_spec = "PARTITION BY sequence_id IS NULL, nvl(sequence_id, id)"
    running_frame = "ORDER BY is_piece, size DESC, id ROWS UNBOUNDED PRECEDING"
    free_space = "sum(IF(is_piece, -size, size))"
    return rows.selectExpr(
        "is_piece",
        "id",
        f"IF(is_piece, size, {free_space} OVER ({partition_spec})) AS size",
        "sequence_id",
        f"{capacity} - size - {free_space} OVER ({partition_spec} {running_frame}) AS offset",
    )


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    order_cols: list[str],
    length_col: str = "length",
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, packing each sequence contiguously up to ``capacity``.

    ``order_cols`` break ties between pieces of equal length, so the result does not depend on partitioning. All
    input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate
    rows are separate pieces. A length that is null, below 1 or above the capacity gets a null sequence and offset.
    Empty input gives an empty result.

    Each superstep uses one sort task per ``range_rows`` remaining pieces and gaps; this does not affect the result.
    """
    spark = pieces.sparkSession
    input_df = pieces.drop("sequence_id", "offset")
    keyed_df = input_df.select(
        F.struct(*order_cols).alias("key"),
        input_df[length_col].cast("long").alias("size"),
        F.struct("*").alias("piece"),
    )
    ranked_df = _with_running_total(
        materialize(keyed_df).repartitionByRange("key"), [F.col("key")], [], "1"
    )
    ranked_df = ranked_df.withColumnRenamed("total", "id")
    state = ranked_df.where(f"size BETWEEN 1 AND {capacity}").selectExpr(
        "true AS is_piece", "id", "size"
    )
    placements = [spark.range(0).selectExpr("id", "id AS sequence_id", "id AS offset")]
    next_id = 0
    while (histograms := _histograms(state, capacity))[0].any():
        piece_counts, gap_counts = histograms
        new_sequences = spark.range(
            next_id,
            next_id + (num_new := min_sequences_needed(piece_counts, gap_counts)),
        )
        next_id, gap_counts[capacity] = (
            next_id + num_new,
            gap_counts[capacity] + num_new,
        )
        gaps = state.where(
            f"NOT is_piece AND size >= {np.flatnonzero(piece_counts)[0]}"
        )
        gaps = gaps.union(new_sequences.selectExpr("false", "id", f"{capacity}L"))
        num_partitions = math.ceil((piece_counts.sum() + gap_counts.sum()) / range_rows)
        slots = _split_gaps_into_slots(gaps, piece_counts, gap_counts)
        step_df = _stored(
            _run_superstep(
                state.where("is_piece"), gaps, slots, capacity, num_partitions
            )
        )
        placements.append(
            step_df.where("is_piece AND sequence_id IS NOT NULL").select(
                "id", "sequence_id", "offset"
            )
        )
        state = step_df.where("NOT is_piece OR sequence_id IS NULL").select(
            *_STATE_COLUMNS
        )
        trigger_spark_cleanup(spark)
    return ranked_df.join(reduce(DataFrame.union, placements), "id", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def pack_wide_rows(
    pieces: DataFrame, capacity: int, order_cols: list[str], length_col: str = "length"
) -> DataFrame:
    """Run ``pack_best_fit`` on pieces with large payloads, such as token ids. Edge cases are handled the same way.

    The pieces are staged in compressed Parquet and only their lengths are packed, so the payload is shuffled once.
    """
    input_df = pieces.drop("sequence_id", "offset")
    staging_path = new_scratch_path(pieces.sparkSession, "pieces")
    packing_cols = [
        F.struct(*order_cols).alias("key"),
        input_df[length_col].alias("length"),
    ]
    keyed_df = input_df.select(
        F.monotonically_increasing_id().alias("row"),
        *packing_cols,
        F.struct("*").alias("data"),
    )
    keyed_df.write.parquet(staging_path, compression="zstd")
    staged_df = pieces.sparkSession.read.parquet(staging_path)
    placements = pack_best_fit(staged_df.drop("data"), capacity, ["key"]).select(
        "row", "sequence_id", "offset"
    )
    return staged_df.join(placements.hint("shuffle_hash"), "row").select(
        "data.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with its token ``ids``, ``doc_ids`` and ``offsets``.

    Group size is bounded by the capacity. Pieces without a sequence are dropped, those without an id have null in
    ``doc_ids``, and duplicate documents each keep their own position. Empty input gives an empty result, and other
    columns are ignored.
    """
    placed = packed.where("sequence_id IS NOT NULL")
    parts = placed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
