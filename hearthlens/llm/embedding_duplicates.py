"""Near-duplicate embedding detection, using binary codes to select candidate pairs for exact cosine verification.

1. Deduplicate identical vectors and encode each distinct vector as a binary code.
2. Assign codes to k-means cells, and split oversized cells into tiles that cover all their pairs. A pair is a candidate
   if its estimated cosine plus its confidence bound reaches the threshold. Each pair belongs to a single tile.
3. Fetch only the vectors in candidate pairs and verify those pairs in double precision. This outputs a link count
   and one edge per vector, never the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.binary_codes import code_dtype, encode, rescale_vectors
from hearthlens.llm.cells import RESIDENT, VISITOR, Cells, Tiles
from hearthlens.llm.components import (
    connected_components,
    local_connected_components,
    with_component_id,
)
from hearthlens.llm.corpus import Columns, map_groups, lists_to_matrix
from hearthlens.llm.screening import (
    PACKET_SCHEMA,
    PATCH_SCHEMA,
    CandidateScreener,
    read_records,
)
from hearthlens.llm.vectors import l2_normalise, sample_rows
from hearthlens.operators.arrays import sum_batches
from hearthlens.workspace import (
    arrow_schema,
    materialize,
    get_parallelism,
    short_lived_shuffles,
    create_small_df,
)

# Number of synthetic pairs used to measure recall.
CALIBRATION_PAIRS = 2**13

# Approximate maximum number of records, and maximum number of tiles, screened per task.
BUCKET_RECORDS = 2**20
_BUCKET_TILES = 2**10

_IS_VALID_VECTOR = "forall(vector, x -> nvl(abs(x) < double('inf'), false)) AND exists(vector, x -> x <> 0)"
_VERIFIED_SCHEMA = "vector_no long, links long, vec_id long, reached long"


def _group_by_length(lengths: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct length with the indices of the rows that have it."""
    values = lengths.to_numpy()
    return (
        (int(length), np.flatnonzero(values == length)) for length in np.unique(values)
    )


def _encode_distinct_vectors(rows: DataFrame, seed: int) -> DataFrame:
    """Return one row per distinct valid vector, with its ``vector_no``, smallest ``vec_id``, ``copies`` and ``code``."""

    def encode_batch(vectors: pa.Array) -> pa.Array:
        codes = np.empty(len(vectors), object)
        for _, indices in _group_by_length(pc.list_value_length(vectors)):
            codes[indices] = np.array(
                [
                    code.tobytes()
                    for code in encode(lists_to_matrix(vectors.take(indices)), seed)
                ],
                object,
            )
        return pa.array(codes, pa.binary())

    distinct = rows.where("digest IS NOT NULL").groupBy("digest")
    distinct = distinct.agg(
        F.expr("min(vec_id) vec_id"),
        F.expr("count(*) copies"),
        F.expr("any_value(vector) vector"),
    )
    return distinct.withColumns(
        {
            "dimensions": F.size("vector"),
            "code": F.arrow_udf(encode_batch, "binary")("vector"),
            "vector_no": F.monotonically_increasing_id(),
        }
    )


def _verify_candidates(patch: pa.Table, threshold: float) -> Columns:
    """Verify a patch's candidate pairs, returning each vector's linked row count and its local component's smallest id."""
    patch = patch.sort_by("vector_no")
    is_probe = patch["partners"].is_valid().to_numpy()
    probe_rows = np.flatnonzero(is_probe)
    member_rows = np.flatnonzero(~is_probe)
    candidate_bits = read_records(
        patch["partners"].drop_null(), np.dtype(np.uint8)
    ).reshape(len(probe_rows), -1)
    probe_idx, member_idx = np.nonzero(np.unpackbits(candidate_bits, axis=1))
    vectors = rescale_vectors(lists_to_matrix(patch["vector"]))
    products = (vectors[probe_rows] @ vectors[member_rows].T)[probe_idx, member_idx]
    sq_norms = np.vecdot(vectors, vectors)
    left = probe_rows[probe_idx]
    right = member_rows[member_idx]
    is_match = products / np.sqrt(sq_norms[left] * sq_norms[right]) >= threshold
    left = left[is_match]
    right = right[is_match]
    copies = patch["copies"].to_numpy()
    ids = patch["vec_id"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(patch)) + np.bincount(
        right, copies[left], len(patch)
    )
    roots = local_connected_components(len(patch), left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return {
        "vector_no": patch["vector_no"],
        "links": link_counts.astype(np.int64),
        "vec_id": ids,
        "reached": min_ids[roots],
    }


@dataclass(frozen=True)
class _DuplicateSearch:
    """A near-duplicate search over the ``total`` rows of ``coded``, whose vectors all have the same ``dimensions``."""

    coded: DataFrame
    total: int
    dimensions: int
    threshold: float
    tile_rows: int

    def fit_cells(self, recall: float, max_fit_rows: int, seed: int) -> Cells:
        """Fit cells on 75% of a sample, then calibrate the probe count on the rest with synthetic pairs at the threshold."""
        sample = sample_rows(
            self.coded.select("digest", "vector"),
            "digest",
            self.total,
            max_fit_rows,
            seed,
        )
        held_out, train = np.split(
            l2_normalise(lists_to_matrix(sample["vector"])), [-(-len(sample) // 4)]
        )
        # The average cell is half the size of a tile, so only oversized cells are split.
        cells = Cells.fit(
            encode(train, seed)["query"],
            math.ceil(2 * self.total / self.tile_rows),
            seed,
        )
        anchors = held_out[np.arange(CALIBRATION_PAIRS) % len(held_out)]
        noise = np.random.default_rng([seed, 1]).normal(size=anchors.shape)
        orthogonal = l2_normalise(noise - anchors * np.vecdot(noise, anchors)[:, None])
        neighbours = (
            self.threshold * anchors + math.sqrt(1 - self.threshold**2) * orthogonal
        )
        return cells.reaching(
            recall, encode(anchors, seed)["query"], encode(neighbours, seed)["query"]
        )

    def plan_screen(self, cells: Cells, confidence: float) -> CandidateScreener:
        """Count the vectors assigned to and probing each cell, split cells into tiles, and assign tiles to buckets."""
        record_dtype = code_dtype(self.dimensions)
        block_rows = (self.tile_rows, self.tile_rows * cells.probes)

        def update_cell_sizes(batch: pa.RecordBatch, sizes: np.ndarray) -> None:
            probed_cells = cells.visited(
                read_records(batch["code"], record_dtype)["query"]
            )
            np.add.at(sizes[RESIDENT], probed_cells[:, 0], 1.0)
            np.add.at(sizes[VISITOR], probed_cells.ravel(), 1.0)

        tiles = Tiles(
            sum_batches(self.coded.select("code"), (2, cells.count), update_cell_sizes),
            block_rows,
        )
        tiles_per_bucket = min(BUCKET_RECORDS // sum(block_rows) + 1, _BUCKET_TILES)
        num_buckets = max(
            math.ceil(tiles.count / tiles_per_bucket),
            min(tiles.count, get_parallelism(self.coded)),
        )
        return CandidateScreener(
            self.dimensions,
            cells,
            tiles,
            num_buckets,
            self.threshold,
            confidence,
            self.tile_rows // 2 + 1,
        )

    def patches(self, screener: CandidateScreener) -> DataFrame:
        """Return the candidate pairs as a materialized DataFrame with ``PATCH_SCHEMA``."""
        screener_bc = self.coded.sparkSession.sparkContext.broadcast(screener)
        packet_schema = arrow_schema(PACKET_SCHEMA)
        patch_schema = arrow_schema(PATCH_SCHEMA)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.RecordBatch.from_pydict(columns, packet_schema)
                for batch in batches
                for columns in screener_bc.value.route(batch)
            )

        def screen_bucket(packets: pa.Table) -> pa.Table:
            candidate_batches = [
                pa.RecordBatch.from_pydict(columns, patch_schema)
                for columns in screener_bc.value.patches(packets)
            ]
            return pa.Table.from_batches(candidate_batches, patch_schema)

        routed = self.coded.select("vector_no", "code").mapInArrow(
            route_batches, PACKET_SCHEMA
        )
        by_bucket = routed.repartitionById(screener.lots, "lot").groupBy("lot")
        return materialize(by_bucket.applyInArrow(screen_bucket, PATCH_SCHEMA))

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates and materialize a ``_VERIFIED_SCHEMA`` row for each vector and patch in which it has a link."""
        with_vectors = candidates.join(
            self.coded.select("vector_no", "vec_id", "copies", "vector").hint("merge"),
            "vector_no",
        )
        verified = map_groups(
            with_vectors,
            ["tile", "patch"],
            partial(_verify_candidates, threshold=self.threshold),
            _VERIFIED_SCHEMA,
        )
        return materialize(verified.where("links > 0"))


def embedding_duplicate_components(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.999,
    confidence: float = 4.0,
    tile_rows: int = 1024,
    seed: int = 0,
    max_fit_rows: int = 32_768,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (true for a component's smallest id) for every row.

    Rows are linked if their cosine similarity is at least ``threshold``, and never otherwise. Cells are fitted on at
    most ``max_fit_rows`` vectors, then every vector is assigned to one. Each vector probes enough cells to reach
    ``recall`` on calibration pairs exactly at the threshold; if ``recall`` is too high to measure with
    ``CALIBRATION_PAIRS`` pairs, all cells are probed. A pair found by probing is verified unless its estimate is more
    than ``confidence`` standard errors below the threshold. Recall is higher for more similar pairs. ``tile_rows`` is
    the approximate maximum number of cell members per tile.

    A vector that is null, empty or zero, or has a null or non-finite component, is never linked, and neither are
    vectors of different lengths. Duplicate rows count as separate vectors that link to each other. Rows
    with a null id are dropped, empty input gives an empty result, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    if min(tile_rows, max_fit_rows) < 2:
        raise ValueError("Tiles and the sample need at least two rows.")
    rows = embeddings.select(
        embeddings[id_col].cast("long").alias("vec_id"),
        embeddings[vector_col].alias("vector"),
    )
    if rows.dtypes[1][1] != "array<float>":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    digest = F.expr(
        f"IF({_IS_VALID_VECTOR}, struct(xxhash64(1, vector), xxhash64(2, vector)), NULL)"
    )
    rows = rows.where("vec_id IS NOT NULL").withColumn("digest", digest)

    verified = create_small_df(embeddings.sparkSession, [], _VERIFIED_SCHEMA)
    with short_lived_shuffles(embeddings.sparkSession):
        encoded = materialize(_encode_distinct_vectors(rows, seed))
        for dimensions, num_vectors in (
            encoded.groupBy("dimensions").count().where("count > 1").collect()
        ):
            search = _DuplicateSearch(
                encoded.where(f"dimensions = {dimensions}"),
                num_vectors,
                dimensions,
                threshold,
                tile_rows,
            )
            screener = search.plan_screen(
                search.fit_cells(recall, max_fit_rows, seed), confidence
            )
            verified = verified.union(search.confirm(search.patches(screener)))

    link_counts = verified.groupBy("vector_no").agg(F.sum("links").alias("links"))
    digest_groups = encoded.select("digest", "vector_no", "vec_id", "copies").join(
        link_counts, "vector_no", "left"
    )
    digest_groups = with_component_id(
        digest_groups,
        "vec_id",
        connected_components(verified.select("vec_id", "reached")),
    )
    digest_groups = materialize(
        digest_groups.selectExpr(
            "digest", "nvl(links, 0) + copies - 1 AS n_links", "component_id"
        )
    )
    members = rows.drop("vector").join(digest_groups, "digest", "left")
    labelled = members.selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
    )
    return labelled.withColumn("kept", F.col("vec_id") == F.col("component_id"))
