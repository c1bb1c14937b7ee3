"""Cross-validation metrics for comparing candidate models.

The input DataFrame of held-out scores has ``fold``, ``label`` and ``scores``, an array with one probability
per candidate. Searches have hundreds of candidates, so scores are sorted and shuffled as packed arrays
instead of being exploded to one row per score.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthlens.functions.expressions import as_columns
from hearthlens.functions.scores import (
    CLASS_METRICS,
    LOG_LOSS_EPSILON,
    TOTAL_ROWS,
    exact_mean,
)
from hearthlens.operators.arrays import (
    coalesce_batches,
    run_starts,
    to_matrix,
    to_vector,
)
from hearthlens.operators.columns import with_expressions
from hearthlens.operators.joins import prepare_lookup_table
from hearthlens.operators.metrics import merge_score_ranges, with_class_metrics
from hearthlens.operators.ordering import window_clause
from hearthlens.workspace import collect_bounded, materialize, get_parallelism

# Approximate maximum number of scores per candidate that are sorted in one slice.
SLICE_ROWS = 1_000_000
SAMPLES_PER_SLICE = 8
MAX_SLICES = 10_000

# Approximate maximum number of scores per task, and the target size in bytes of each batch to pack.
SCORES_PER_TASK = 2**22
_BATCH_BYTES = 2**24

METRICS = ("auc", "pr_auc", "log_loss", *CLASS_METRICS)

_PACKET_KEYS = ("candidate", "fold", "slice")
_PACKET_SCHEMA = (
    "candidate int, fold int, slice int, label int, rows bigint, tallies binary"
)
# A packet's score counts are stored as one binary value, so Spark shuffles them without per-element conversion.
_SCORE_COUNT_DTYPE = np.dtype([("score", "<f8"), ("rows", "<i4")])
_SUMMARY_SCHEMA = (
    "candidate int, fold int, slice int, tp bigint, fp bigint, fn bigint, tn bigint, "
    "pairs double, precisions double, loss double"
)


def _sample_slice_bounds(scores: DataFrame, rows: int) -> np.ndarray | None:
    """Sample per-candidate score boundaries for evenly sized slices, or return ``None`` to use a single slice."""
    if rows <= SLICE_ROWS:
        return None
    sample_size = SAMPLES_PER_SLICE * min(-(-rows // SLICE_ROWS), MAX_SLICES)
    sample = (
        scores.select("scores")
        .sample(min(sample_size / rows, 1.0), seed=0)
        .limit(2 * sample_size)
        .toArrow()
    )
    return (
        np.sort(to_matrix(sample, "scores"), axis=0)[::SAMPLES_PER_SLICE]
        if sample.num_rows
        else None
    )


def _packets(
    scores: np.ndarray, fold: int, label: int, bounds: np.ndarray | None
) -> pa.RecordBatch:
    """Build score-count packets for one fold and class from ``scores``, a (candidates, rows) matrix."""
    scores.sort(axis=1)
    slices = np.zeros(scores.shape, np.int32)
    if bounds is not None:
        for candidate_slices, candidate_bounds, sorted_scores in zip(
            slices, bounds.T, scores
        ):
            candidate_slices[:] = np.searchsorted(candidate_bounds, sorted_scores)
    candidates = np.arange(len(scores), dtype=np.int32).repeat(scores.shape[1])
    flat_scores = scores.ravel()
    tie_starts = run_starts(candidates, flat_scores)
    is_scored = ~np.isnan(flat_scores[tie_starts])
    row_counts = np.diff(tie_starts, append=len(flat_scores))[is_scored]
    tie_starts = tie_starts[is_scored]
    score_counts = np.empty(len(tie_starts), _SCORE_COUNT_DTYPE)
    score_counts["score"], score_counts["rows"] = flat_scores[tie_starts], row_counts
    candidates = candidates[tie_starts]
    slices = slices.ravel()[tie_starts]
    packet_starts = run_starts(candidates, slices)
    offsets = (
        np.append(packet_starts, len(tie_starts)) * _SCORE_COUNT_DTYPE.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(score_counts.view(np.uint8))]
    return pa.record_batch(
        {
            "candidate": candidates[packet_starts],
            "fold": np.full(len(packet_starts), fold, np.int32),
            "slice": slices[packet_starts],
            "label": np.full(len(packet_starts), label, np.int32),
            "rows": np.add.reduceat(row_counts, packet_starts),
            "tallies": pa.Array.from_buffers(pa.binary(), len(packet_starts), buffers),
        }
    )


def _pack_score_counts(
    batches: Iterator[pa.RecordBatch], bounds: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Count rows per candidate and distinct score, and pack the counts by fold, slice and class."""
    for batch in coalesce_batches(batches, _BATCH_BYTES):
        group_ids = 2 * to_vector(batch, "fold") + to_vector(batch, "label")
        scores = to_matrix(batch, "scores")
        for group_id in np.unique(group_ids):
            yield _packets(
                scores[group_ids == group_id].T.copy(), *divmod(group_id, 2), bounds
            )


def _with_higher_slice_counts(packets: DataFrame) -> DataFrame:
    """Add the positive and negative row counts of all higher slices in the same candidate and fold."""
    classes = ("positives", "negatives")
    partition_keys = _PACKET_KEYS[:2]
    count_exprs = {
        "positives": "sum(rows * label)",
        "negatives": "sum(rows * (1 - label))",
    }
    higher_count_exprs = (
        f"sum({name}) {window_clause(partition_keys)} - sum({name}) {window_clause(partition_keys, ['slice'])} AS higher_{name}"
        for name in classes
    )
    slice_counts = (
        packets.groupBy(*_PACKET_KEYS)
        .agg(*as_columns(count_exprs))
        .selectExpr(*_PACKET_KEYS, *higher_count_exprs)
    )
    return packets.join(prepare_lookup_table(slice_counts), list(_PACKET_KEYS))


def _summarise_slice(packets: pa.Table, cut: float) -> pa.Table:
    """Compute one slice's confusion counts, concordant pairs, and partial sums for PR AUC and log loss."""
    chunks = [
        np.frombuffer(payload, _SCORE_COUNT_DTYPE)
        for payload in packets["tallies"].to_pylist()
    ]
    score_counts = np.concatenate(chunks)
    labels = to_vector(packets, "label").repeat(list(map(len, chunks)))
    distinct_scores, score_indexes = np.unique(
        score_counts["score"], return_inverse=True
    )
    positives, negatives = (
        np.bincount(score_indexes, score_counts["rows"] * class_mask)
        for class_mask in (labels, 1 - labels)
    )
    likelihoods = np.clip(
        [distinct_scores, 1 - distinct_scores], LOG_LOSS_EPSILON, 1 - LOG_LOSS_EPSILON
    )
    cumulative_tp, cumulative_fp = (
        packets[f"higher_{name}"][0].as_py() + np.append(0, np.cumsum(counts[::-1]))
        for name, counts in (("positives", positives), ("negatives", negatives))
    )
    # The precision-recall curve starts at the highest score, so exclude the trapezoid before that point.
    precision = cumulative_tp / np.maximum(cumulative_tp + cumulative_fp, 1)
    trapezoids = (
        positives[::-1]
        * (precision[1:] + precision[:-1])
        / 2
        * ((cumulative_tp + cumulative_fp)[:-1] > 0)
    )
    above_cut = distinct_scores > cut
    confusion_cells = {
        "tp": positives[above_cut],
        "fp": negatives[above_cut],
        "fn": positives[~above_cut],
        "tn": negatives[~above_cut],
    }
    return pa.table(
        {name: packets[name][:1] for name in _PACKET_KEYS}
        | {name: [int(counts.sum())] for name, counts in confusion_cells.items()}
        | {
            "pairs": [positives @ (np.cumsum(negatives) - negatives / 2)],
            "precisions": [trapezoids.sum()],
        }
        | {"loss": [-np.sum([positives, negatives] * np.log(likelihoods))]}
    )


def compute_fold_metrics(scores: DataFrame, cut: float = 0.5) -> DataFrame:
    """Compute exact confusion counts and all ``METRICS`` per ``candidate`` (zero-based) and ``fold``."""
    held_out = materialize(scores.where("fold > 0").select("fold", "label", "scores"))
    num_rows, num_scores = held_out.selectExpr(
        "count(*)", "nvl(sum(size(scores)), 0)"
    ).first()
    bounds = _sample_slice_bounds(held_out, num_rows)
    packets = held_out.mapInArrow(
        lambda batches: _pack_score_counts(batches, bounds), _PACKET_SCHEMA
    )
    if bounds is None:
        packets = with_expressions(
            packets, {"higher_positives": "0L", "higher_negatives": "0L"}
        )
    else:
        packets = _with_higher_slice_counts(packets)
    summaries = (
        packets.repartition(
            max(num_scores // SCORES_PER_TASK, get_parallelism(scores)), *_PACKET_KEYS
        )
        .groupBy(*_PACKET_KEYS)
        .applyInArrow(
            lambda slice_packets: _summarise_slice(slice_packets, cut), _SUMMARY_SCHEMA
        )
    )
    merged_df = merge_score_ranges(
        summaries, ["candidate", "fold"], "slice", also=["precisions", "loss"]
    )
    metrics_df = with_expressions(
        merged_df,
        {
            "pr_auc": "try_divide(precisions, tp + fn)",
            "log_loss": f"loss / {TOTAL_ROWS}",
        },
    )
    return with_class_metrics(metrics_df.drop("pairs", "precisions", "loss"))


def compute_mean_metrics(scores: DataFrame, cut: float = 0.5) -> DataFrame:
    """Compute the unweighted mean of each metric per ``candidate``, skipping folds where it is undefined."""
    return (
        compute_fold_metrics(scores, cut)
        .groupBy("candidate")
        .agg(*as_columns({name: exact_mean(name) for name in METRICS}))
    )


def compare_candidates(
    scores: DataFrame, candidates: int
) -> dict[str, list[float | None]]:
    """Collect ``compute_mean_metrics`` as one list per metric, in candidate order."""
    by_candidate = {
        row.candidate: row
        for row in collect_bounded(
            compute_mean_metrics(scores), candidates, "candidates"
        )
    }
    return {
        name: [
            by_candidate[index][name] if index in by_candidate else None
            for index in range(candidates)
        ]
        for name in METRICS
    }


def best_candidate(
    values: Sequence[float | None], tie_break: Callable[[int], Any] = int
) -> int:
    """Return the index of the highest value, ranking ``None`` last and breaking ties by lowest ``tie_break``."""
    return min(
        range(len(values)),
        key=lambda index: (
            values[index] is None,
            -(values[index] or 0),
            tie_break(index),
        ),
    )


def best_by_metric(
    mean_metrics: Mapping[str, Sequence[float | None]], metric: str
) -> int:
    """Return the index of the first candidate with the best mean ``metric``: lowest for log loss, else highest."""
    sign = -1 if metric == "log_loss" else 1
    return best_candidate(
        [None if value is None else sign * value for value in mean_metrics[metric]]
    )
