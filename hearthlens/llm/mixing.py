"""Mix sources to target weights, where a document may belong to several sources.

Document sizes are aggregated by membership pattern, the set of sources a document belongs to. A min-cost flow
allocates each pattern to its sources with minimal repetition, and whole documents are then sampled in a seeded
random order.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hearthlens.llm.arrays import lengths_to_offsets, explode_indices
from hearthlens.llm.corpus import Columns, map_groups
from hearthlens.llm.flow import Source, allocate_capped_quotas, min_cost_flows
from hearthlens.operators.ordering import with_running_totals
from hearthlens.workspace import collect_bounded, materialize, create_small_df

# Weights by source, or a function that computes them from the observed sources (sorted by code point, nulls last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


class _Allocation(NamedTuple):
    """The total size of a pattern's documents and the amount allocated to each of its sources."""

    size: int
    flows: dict[Source, int]


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _select_to_target_size(sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Greedily select documents that fit in ``wanted``, then add the smallest remaining one if that gets closer."""
    selected = np.cumsum(sizes) <= wanted
    remaining = wanted - sizes[selected].sum()
    for index in np.flatnonzero(~selected & (sizes <= remaining)):
        if sizes[index] <= remaining:
            selected[index], remaining = True, remaining - sizes[index]
    if not selected.all():
        smallest = np.flatnonzero(~selected)[sizes[~selected].argmin()]
        selected[smallest] = sizes[smallest] < 2 * remaining
    return selected


def _sample_slice(rows: pa.Table, allocation: _Allocation) -> Columns:
    """Compute the number of copies of each document in a slice and the source each copy is credited to.

    A pattern's copies are concatenated epoch by epoch in seeded order, and each source is assigned a contiguous
    range of the cumulative size.
    """
    rows = rows.sort_by(
        [("draw", "ascending"), ("doc_id", "ascending"), ("size", "ascending")]
    )
    sizes = rows["size"].to_numpy()
    slice_offset = rows["before"][0].as_py()
    full_epochs, remainder = divmod(
        sum(allocation.flows.values()), max(allocation.size, 1)
    )
    has_extra_copy = _select_to_target_size(sizes, max(remainder - slice_offset, 0))
    copies = np.where(sizes > 0, full_epochs + has_extra_copy, 0)
    doc_indices, epochs = explode_indices(copies)
    ends = np.where(
        epochs < full_epochs,
        np.cumsum(sizes)[doc_indices],
        np.cumsum(sizes * has_extra_copy)[doc_indices],
    )
    midpoints = epochs * allocation.size + slice_offset + ends - sizes[doc_indices] / 2
    nonzero_flows = {source: flow for source, flow in allocation.flows.items() if flow}
    credited = pa.array(list(nonzero_flows), pa.string()).take(
        np.searchsorted(np.cumsum(list(nonzero_flows.values()))[:-1], midpoints)
    )
    return {
        "doc_id": rows["doc_id"],
        "size": sizes,
        "pattern": rows["pattern"],
        "copies": copies,
        "credited": pa.ListArray.from_arrays(
            lengths_to_offsets(copies).astype(np.int32), credited
        ),
    }


def _source_memberships(
    docs: DataFrame, id_col: str, size_col: str, sources_col: str
) -> DataFrame:
    raw_sources = docs[sources_col]
    source_array = (
        raw_sources
        if isinstance(docs.select(raw_sources).schema[0].dataType, ArrayType)
        else F.array(raw_sources)
    )
    sources = F.array_sort(
        F.array_distinct(F.coalesce(source_array.cast("array<string>"), F.array()))
    )
    memberships_df = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.greatest(docs[size_col].cast("long"), F.lit(0)).alias("size"),
        sources.alias("sources"),
    )
    return memberships_df.where("doc_id IS NOT NULL")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    id_col: str = "doc_id",
    size_col: str = "size",
    sources_col: str = "source",
    budget: int | None = None,
    max_repeats: int = 3,
    seed: int = 0,
    slice_rows: int = 4096,
    max_patterns: int = 200_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, number of ``copies`` in the mix, and their total size as ``taken``.

    ``sources_col`` holds a source or an array of sources. ``budget`` defaults to the total size of all documents
    and is split across sources by weight, capping each at ``max_repeats`` times its size. The columns
    ``sources``, ``source_sizes`` and ``targets`` describe the row's sources, and ``credited`` lists the source
    each copy counts towards. No document appears more than ``max_repeats`` times, so sources that share documents
    may fall short of their targets. Otherwise a source misses its target by less than one document per pattern.

    Sampling is deterministic given the ids, sizes and ``seed``. A task processes about ``slice_rows`` documents of
    a pattern at a time. The flow is solved on the driver, so more than ``max_patterns`` patterns raises an error.

    Null is a valid source. Sources without a weight and rows with a null or empty array are not sampled. A null or
    negative size is treated as 0, and such rows get no copies. Duplicate rows are separate documents. Rows with a
    null id are dropped, empty input gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    memberships_df = materialize(
        _source_memberships(docs, id_col, size_col, sources_col)
    )
    totals_df = memberships_df.groupBy("sources").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    patterns = collect_bounded(totals_df, max_patterns, "patterns of source membership")
    patterns.sort(
        key=lambda pattern: [_source_sort_key(source) for source in pattern.sources]
    )

    sizes: Counter[Source] = Counter()
    for pattern in patterns:
        sizes.update(dict.fromkeys(pattern.sources, pattern.size))
    targets = allocate_capped_quotas(
        sum(pattern.size for pattern in patterns) if budget is None else budget,
        weights(sorted(sizes, key=_source_sort_key)) if callable(weights) else weights,
        {source: max_repeats * size for source, size in sizes.items()},
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flows = min_cost_flows(
        [p.sources for p in patterns], [p.size for p in patterns], quotas, max_repeats
    )
    allocations = [
        _Allocation(pattern.size, flow)
        for pattern, flow in zip(patterns, flows, strict=True)
    ]
    allocations_bc = spark.sparkContext.broadcast(allocations)
    plan_df = create_small_df(
        spark,
        [
            (
                pattern_id,
                sources,
                math.ceil(num_rows / slice_rows),
                [sizes[s] for s in sources],
                [targets[s] for s in sources],
            )
            for pattern_id, (sources, _, num_rows) in enumerate(patterns)
        ],
        "pattern int, sources array<string>, slices long, source_sizes array<long>, targets array<double>",
    )

    sliced_df = memberships_df.join(
        F.broadcast(plan_df.select("sources", "pattern", "slices")), "sources"
    ).selectExpr(
        "doc_id",
        "size",
        "pattern",
        f"xxhash64({seed}L, doc_id) AS draw",
        "pmod(draw, slices) AS slice",
    )
    slice_sizes_df = materialize(
        sliced_df.groupBy("pattern", "slice").agg(F.sum("size").alias("own"))
    )
    offsets_df = with_running_totals(
        slice_sizes_df, ["pattern"], ["slice"], {"through": "own"}
    )
    sampled_df = map_groups(
        sliced_df.join(
            offsets_df.selectExpr("pattern", "slice", "through - own AS before"),
            ["pattern", "slice"],
        ),
        ["pattern", "slice"],
        lambda rows: _sample_slice(
            rows, allocations_bc.value[rows["pattern"][0].as_py()]
        ),
        "doc_id long, size long, pattern int, copies int, credited array<string>",
    )
    return sampled_df.join(F.broadcast(plan_df), "pattern").selectExpr(
        "doc_id",
        "size",
        "copies",
        "size * copies AS taken",
        "sources",
        "source_sizes",
        "targets",
        "credited",
    )
