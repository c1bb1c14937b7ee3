"""Approximate nearest neighbour search by inner product, using inverted lists (IVF) scanned in blocks of dimensions.

Centroids are fitted on a bounded sample, and each row is assigned to the list of its nearest centroid. The number of
lists to probe is calibrated: a sample of queries is answered by brute force, and the probe count is increased until
it reaches the target recall. Queries are then routed to the shards that hold their lists. Each task processes a
*tile*, one shard paired with a bounded subset of its queries, and emits only the top-k candidates per query.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.functions.expressions import sql_literals
from hearthlens.llm.arrays import lengths_to_offsets, concat_ranges, explode_indices
from hearthlens.llm.corpus import Columns, limit_arrow_batch_bytes, release_memory
from hearthlens.llm.dimension_scan import (
    DimensionScan,
    TopKCandidates,
    exact_inner_products,
)
from hearthlens.llm.inverted_lists import (
    InvertedLists,
    fit_centroids,
    nearest_centroid,
    row_slices,
)
from hearthlens.llm.vectors import (
    l2_normalise,
    select_finite_vectors,
    to_padded_matrix,
    sample_rows,
)
from hearthlens.operators.arrays import (
    run_starts,
    sum_batches,
    to_list_array,
    to_matrix,
)
from hearthlens.sources.model_store import read_summary, storing_model
from hearthlens.sources.sinks import write_table
from hearthlens.workspace import (
    arrow_schema,
    materialize,
    path_exists,
    scratch_folder,
    short_lived_shuffles,
    create_small_df,
)

_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"

# Approximate minimum number of shards, even for a small table.
_MIN_SHARDS = 12

# Fraction of a query's probed lists that is scanned in the first pass.
_FIRST_PASS_FRACTION = 1 / 8

# Members and queries per batch when scanning a list. Each query's pruning threshold rises between batches.
_MEMBER_BATCH_SIZE = 256
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class IndexSettings:
    """Index layout and accuracy targets.

    At most ``max_lists`` centroids are fitted on at most ``max_fit_rows`` rows, and recall is measured on at most
    ``trial_queries`` queries. The probed lists must contain the fraction ``recall`` of their true neighbours.
    The scan runs a pruning test every ``block_dimensions`` dimensions, and prunes a true neighbour with probability
    at most ``significance``. Each side of a tile holds at most roughly ``tile_numbers`` vector components.
    """

    recall: float = 0.96
    significance: float = 0.01
    block_dimensions: int = 16
    max_fit_rows: int = 32_768
    max_lists: int = 4_096
    trial_queries: int = 256
    tile_numbers: int = 2**22
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.recall <= 1 and 0 <= self.significance < 1):
            raise ValueError(
                "The recall must be above 0 and at most 1, and the significance from 0 to under 1."
            )


def _filter_searchable(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = select_finite_vectors(embeddings, id_col, vector_col)
    return df.where(
        "vec_id IS NOT NULL AND (array_max(vector) > 0 OR array_min(vector) < 0)"
    )


def _top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with their ``rank``. Spark also applies the limit before the shuffle."""
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rank",
    )
    return ranked.where(f"rank <= {count}")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return _top_n_per_group(df, "vec_id", "vector DESC", 1).drop("rank")


def _limit_duplicate_vectors(df: DataFrame, count: int) -> DataFrame:
    """Deduplicate by id and drop copies of a vector that cannot be among a query's top ``count`` neighbours.

    Identical vectors tie, and ties go to the smaller id. Keeping only the ``count`` + 1 smallest ids per vector
    therefore leaves every query's result unchanged.
    """
    return _top_n_per_group(_deduplicate_by_id(df), "vector", "vec_id", count + 1).drop(
        "rank"
    )


def _top_k_candidates(candidates: DataFrame, count: int) -> DataFrame:
    return _top_n_per_group(candidates, "query_id", "score DESC, vec_id", count)


def _map_vectors(
    df: DataFrame,
    cost_per_row: int,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batch slices small enough to compare each row with ``cost_per_row`` others."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in row_slices(len(batch), cost_per_row):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), output_schema)

    return df.mapInArrow(map_batches, schema)


def _vector_type(df: DataFrame) -> str:
    return dict(df.dtypes)["vector"]


def _assign_lists(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Materialise the rows with the ``list`` of their nearest centroid, so that searches do not recompute it."""

    def assign(batch: pa.RecordBatch) -> Columns:
        list_ids = nearest_centroid(
            l2_normalise(to_padded_matrix(batch["vector"], centroids.shape[1])),
            centroids,
        )
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], "list": list_ids}

    with short_lived_shuffles(df.sparkSession):
        return materialize(
            _map_vectors(
                df, 1, assign, f"vec_id long, vector {_vector_type(df)}, list int"
            )
        )


@dataclass(frozen=True)
class VectorIndex:
    """IVF index for top-``count`` searches, holding all candidate rows with their assigned ``list``."""

    rows: DataFrame
    lists: InvertedLists
    count: int
    settings: IndexSettings

    @classmethod
    def _of(
        cls, df: DataFrame, centroids: np.ndarray, count: int, settings: IndexSettings
    ) -> "VectorIndex":
        list_counts = df.groupBy("list").count().toArrow()
        sizes = np.zeros(len(centroids), np.int64)
        sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
        shard_rows = (
            min(
                settings.tile_numbers // centroids.shape[1],
                int(sizes.sum()) // _MIN_SHARDS,
            )
            + 1
        )
        return cls(df, InvertedLists(centroids, sizes, shard_rows), count, settings)

    @classmethod
    def build(
        cls, df: DataFrame, count: int, settings: IndexSettings
    ) -> "VectorIndex | None":
        """Build an index from the ``vec_id`` and ``vector`` columns, or return None if there are no rows."""
        with scratch_folder(df.sparkSession) as folder:
            with short_lived_shuffles(df.sparkSession):
                df = write_table(_limit_duplicate_vectors(df, count), f"{folder}/rows")
            num_rows, dimensions = df.selectExpr(
                "count(*)", "max(size(vector))"
            ).first()
            if not num_rows:
                return None
            sample = sample_rows(
                df, "vec_id", num_rows, settings.max_fit_rows, settings.seed
            )["vector"]
            num_lists = min(2 * math.isqrt(num_rows), settings.max_lists)
            centroids = fit_centroids(
                l2_normalise(to_padded_matrix(sample, dimensions)),
                num_lists,
                settings.seed,
            )
            return cls._of(_assign_lists(df, centroids), centroids, count, settings)

    def extended(
        self,
        embeddings: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "VectorIndex":
        """Return an index with new rows assigned to the existing centroids. Indexed vectors are not read or moved.

        An id that is already indexed keeps its vector, and invalid rows are handled as in ``nearest_neighbours``.
        Every search recalibrates its probes, so distribution drift increases the probe count without reducing recall.
        """
        limit_arrow_batch_bytes(embeddings.sparkSession)
        incoming = _filter_searchable(embeddings, id_col, vector_col)
        (dimensions,) = incoming.selectExpr(
            f"greatest(max(size(vector)), {self.dimensions})"
        ).first()
        centroids = np.pad(
            self.lists.centres, ((0, 0), (0, dimensions - self.dimensions))
        )
        new_rows = _limit_duplicate_vectors(
            incoming.join(self.rows.select("vec_id"), "vec_id", "left_anti"), self.count
        )
        return self._of(
            self.rows.union(_assign_lists(new_rows, centroids)),
            centroids,
            self.count,
            self.settings,
        )

    def save(self, folder: str) -> None:
        """Write the index sorted by list, so that later searches can skip data in lists they do not probe.

        Overwrites any existing index. The rows may have been loaded from that index, so they are materialised first.
        """
        spark, lists = self.rows.sparkSession, self.lists
        df = (
            materialize(self.rows)
            if path_exists(spark, f"{folder}/rows")
            else self.rows
        )
        summary = (self.count, lists.shard_rows, json.dumps(asdict(self.settings)))
        with storing_model(
            folder,
            create_small_df(
                spark, [summary], "neighbours int, shard_rows long, settings string"
            ),
        ):
            centroids = {
                "list": np.arange(len(lists.sizes)),
                "size": lists.sizes,
                "centre": to_list_array(lists.centres),
            }
            write_table(spark.createDataFrame(pa.table(centroids)), f"{folder}/lists")
            write_table(df.orderBy("list", "vec_id"), f"{folder}/rows")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Load a saved index. Only the centroids are collected to the driver."""
        count, shard_rows, settings_json = read_summary(spark, folder)
        centroids = spark.read.parquet(f"{folder}/lists").toArrow().sort_by("list")
        lists = InvertedLists(
            to_matrix(centroids, "centre"), centroids["size"].to_numpy(), shard_rows
        )
        return cls(
            spark.read.parquet(f"{folder}/rows"),
            lists,
            count,
            IndexSettings(**json.loads(settings_json)),
        )

    @property
    def dimensions(self) -> int:
        """The length of the longest indexed vector."""
        return self.lists.centres.shape[1]

    def recall_by_probes(self, trial_queries: pa.Table) -> np.ndarray:
        """Return the fraction of the trial queries' true neighbours in the probed lists, for 1, 2, 3... probes.

        The ground truth comes from a single brute-force pass over all rows.
        """
        lists = self.lists
        count = self.count
        dimensions = self.dimensions
        query_ids = trial_queries["vec_id"].to_numpy()
        query_vectors = to_padded_matrix(trial_queries["vector"], dimensions)

        def exact_top_k(batch: pa.RecordBatch) -> Columns:
            vectors = to_padded_matrix(batch["vector"], dimensions)
            not_self = query_ids[:, None] != batch["vec_id"].to_numpy()
            scores = np.where(
                not_self, l2_normalise(query_vectors) @ vectors.T, -np.inf
            )
            thresholds = np.sort(scores, axis=1)[:, -min(count, len(batch)), None]
            query_idx, row_idx = np.nonzero(not_self & (scores >= thresholds))
            matches = {name: batch[name].take(row_idx) for name in ("vec_id", "list")}
            return matches | {
                "query_id": query_idx,
                "score": scores[query_idx, row_idx],
            }

        ground_truth = _top_k_candidates(
            _map_vectors(
                self.rows,
                len(query_ids),
                exact_top_k,
                f"{_CANDIDATES_SCHEMA}, list int",
            ),
            count,
        ).toArrow()
        list_ranks = np.argsort(lists.ranking(l2_normalise(query_vectors)), axis=1)
        true_list_ranks = list_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()
        ]
        return np.cumsum(
            np.bincount(true_list_ranks, minlength=len(lists.sizes))
        ) / max(len(true_list_ranks), 1)

    def _tiled_queries(
        self, queries: DataFrame, probes: range
    ) -> tuple[DataFrame, np.ndarray, list[int]]:
        """Replicate each query once per shard it probes, with its ``tile`` and the ``lists`` to probe in that shard.

        Also returns the number of tiles per shard and the ids of all probed lists.
        """
        lists = self.lists
        count = self.count
        dimensions = self.dimensions

        def plan_probes(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
            ranking = lists.ranking(
                l2_normalise(to_padded_matrix(batch["vector"], dimensions))
            )
            already_probed, required = (
                lists.is_probed(ranking, limit, count + 1)
                for limit in (probes.start, probes.stop)
            )
            query_idx, list_ids = np.nonzero(required & ~already_probed)
            first_shard, num_shards = lists.shards_of(list_ids)
            query_idx = np.repeat(query_idx, num_shards)
            list_ids = np.repeat(list_ids, num_shards)
            shard_ids = concat_ranges(first_shard, num_shards)
            starts = run_starts(query_idx, shard_ids)
            return (
                query_idx[starts],
                shard_ids[starts],
                to_list_array(
                    list_ids.astype(np.int32), np.append(starts, len(list_ids))
                ),
            )

        def count_queries(batch: pa.RecordBatch, query_counts: np.ndarray) -> None:
            for row_slice in row_slices(len(batch), cost_per_row):
                _, shard_ids, probed_lists = plan_probes(batch[row_slice])
                np.add.at(
                    query_counts,
                    np.append(shard_ids, lists.shards + probed_lists.values.to_numpy()),
                    1.0,
                )

        def route_to_tiles(batch: pa.RecordBatch) -> Columns:
            query_idx, shard_ids, probed_lists = plan_probes(batch)
            tile_ids = (
                lengths_to_offsets(tile_counts)[shard_ids]
                + batch["draw"].to_numpy()[query_idx] % tile_counts[shard_ids]
            )
            return {"tile": tile_ids, "lists": probed_lists} | {
                name: batch[name].take(query_idx) for name in passthrough_cols
            }

        cost_per_row = len(lists.sizes) + lists.shards * dimensions
        passthrough_cols = ("vec_id", "floor", "vector")
        query_counts = sum_batches(
            queries.select("vector"), [lists.shards + len(lists.sizes)], count_queries
        )
        queries_per_shard, queries_per_list = np.split(query_counts, [lists.shards])
        tile_counts = np.ceil(
            queries_per_shard / (self.settings.tile_numbers // dimensions + 1)
        ).astype(np.int64)
        schema = f"tile int, lists array<int>, vec_id long, floor double, vector {_vector_type(queries)}"
        tiled_queries = _map_vectors(
            queries.withColumn("draw", F.xxhash64("vec_id")),
            cost_per_row,
            route_to_tiles,
            schema,
        )
        return tiled_queries, tile_counts, np.flatnonzero(queries_per_list).tolist()

    def _tiled_members(
        self, tile_counts: np.ndarray, probed_lists: list[int]
    ) -> DataFrame:
        """Replicate each row of the probed lists once per ``tile`` of its shard."""
        lists = self.lists

        def route_to_tiles(batch: pa.RecordBatch) -> Columns:
            shard_ids = lists.place(
                batch["list"].to_numpy(), batch["vec_id"].to_numpy()
            )
            row_idx, replica_idx = explode_indices(tile_counts[shard_ids])
            replicated = {
                name: batch[name].take(row_idx) for name in ("list", "vec_id", "vector")
            }
            return replicated | {
                "tile": lengths_to_offsets(tile_counts)[shard_ids[row_idx]]
                + replica_idx
            }

        members = self.rows.where(f"list IN ({sql_literals(probed_lists or [None])})")
        schema = f"tile int, list int, vec_id long, vector {_vector_type(members)}"
        return _map_vectors(
            members, int(tile_counts.max()) * self.dimensions, route_to_tiles, schema
        )

    def _scan(self, queries: DataFrame, probes: range) -> DataFrame:
        """Scan each query's lists at the ranks in ``probes``; return each tile's top candidates that reach its ``floor``."""
        count = self.count
        dimensions = self.dimensions
        settings = self.settings
        output_schema = arrow_schema(_CANDIDATES_SCHEMA)
        scan = DimensionScan.draw(
            dimensions, settings.block_dimensions, settings.significance, settings.seed
        )

        def scan_tile(query_table: pa.Table, member_table: pa.Table) -> pa.Table:
            matches = (
                _scan_tile(scan, query_table, member_table, count, dimensions)
                if len(query_table) and len(member_table)
                else None
            )
            release_memory()
            return (
                pa.Table.from_pydict(matches, output_schema)
                if matches
                else output_schema.empty_table()
            )

        tiled_queries, tile_counts, probed_lists = self._tiled_queries(queries, probes)
        sides = tiled_queries, self._tiled_members(tile_counts, probed_lists)
        query_groups, member_groups = (
            side.repartitionById(max(int(tile_counts.sum()), 1), "tile").groupBy("tile")
            for side in sides
        )
        return query_groups.cogroup(member_groups).applyInArrow(
            scan_tile, _CANDIDATES_SCHEMA
        )

    def search(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return the top neighbours of each query (``vec_id``, ``vector``) found in its ``probes`` nearest lists.

        A first pass scans only the very nearest lists. Its k-th best score is the lower bound for the remaining lists,
        so their candidates are pruned early and each tile emits few rows.
        """
        first_probes = math.ceil(probes * _FIRST_PASS_FRACTION)
        no_floor = F.lit(-math.inf)
        with short_lived_shuffles(queries.sparkSession):
            first_pass = materialize(
                _top_k_candidates(
                    self._scan(
                        queries.withColumn("floor", no_floor), range(first_probes)
                    ),
                    self.count,
                )
            )
        floors = first_pass.where(f"rank = {self.count}").selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        queries_with_floor = materialize(
            queries.join(floors, "vec_id", "left").withColumn(
                "floor", F.coalesce("floor", no_floor)
            )
        )
        candidates = first_pass.drop("rank").union(
            self._scan(queries_with_floor, range(first_probes, probes))
        )
        return _top_k_candidates(candidates, self.count).select(
            "query_id", "rank", "vec_id", "score"
        )

    def neighbours(
        self,
        queries: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        probes: int | None = None,
    ) -> DataFrame:
        """Find each query's nearest neighbours among the indexed rows. See ``nearest_neighbours``."""
        limit_arrow_batch_bytes(queries.sparkSession)
        valid_queries = materialize(
            _deduplicate_by_id(_filter_searchable(queries, id_col, vector_col))
        )
        settings = self.settings
        if not (num_queries := valid_queries.count()):
            return create_small_df(queries.sparkSession, [], _NEIGHBOURS_SCHEMA)
        if probes is None:
            trial_queries = sample_rows(
                valid_queries,
                "vec_id",
                num_queries,
                settings.trial_queries,
                settings.seed + 1,
            )
            probes = (
                int(
                    np.searchsorted(
                        self.recall_by_probes(trial_queries), settings.recall
                    )
                )
                + 1
            )
        return self.search(valid_queries, probes)


def _scan_tile(
    scan: DimensionScan,
    query_table: pa.Table,
    member_table: pa.Table,
    count: int,
    dimensions: int,
) -> Columns:
    """Scan each list of a shard for the queries that probe it, and return the top candidates per query."""
    member_table = member_table.sort_by(
        [("list", "ascending"), ("vec_id", "ascending")]
    )
    queries, members = (
        scan.prepare(
            side["vec_id"].to_numpy(), to_padded_matrix(side["vector"], dimensions)
        )
        for side in (query_table, member_table)
    )
    probed_lists = query_table["lists"].combine_chunks()
    probe_query_idx = np.asarray(pc.list_parent_indices(probed_lists))
    probe_list_ids = np.asarray(probed_lists.flatten())
    member_list_ids = member_table["list"].to_numpy()
    top_k = TopKCandidates(query_table["floor"].to_numpy(), count)
    starts = np.flatnonzero(
        explode_indices(np.bincount(member_list_ids))[1] % _MEMBER_BATCH_SIZE == 0
    )
    for start, end in pairwise([*starts, len(member_list_ids)]):
        member_batch = members.take(slice(start, end))
        list_query_idx = probe_query_idx[probe_list_ids == member_list_ids[start]]
        for batch_idx in np.split(
            list_query_idx,
            range(_QUERY_BATCH_SIZE, len(list_query_idx), _QUERY_BATCH_SIZE),
        ):
            query_idx, member_idx = scan.survivors(
                queries.take(batch_idx), top_k.bars[batch_idx], member_batch
            )
            not_self = queries.ids[batch_idx[query_idx]] != member_batch.ids[member_idx]
            query_idx = batch_idx[query_idx[not_self]]
            member_idx = member_idx[not_self]
            top_k.offer(
                query_idx,
                member_batch.ids[member_idx],
                exact_inner_products(
                    queries.original, query_idx, member_batch.original, member_idx
                ),
            )
    filled_idx = np.nonzero(top_k.filled)
    return {
        "query_id": queries.ids[filled_idx[0]],
        "vec_id": top_k.ids[filled_idx],
        "score": top_k.scores[filled_idx],
    }


def build_index(
    candidates: DataFrame,
    count: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: IndexSettings | None = None,
) -> VectorIndex | None:
    """Build the index used by ``nearest_neighbours``, to save or query repeatedly. Return None if no row is valid."""
    if count < 1:
        raise ValueError("Ask for at least one neighbour.")
    limit_arrow_batch_bytes(candidates.sparkSession)
    return VectorIndex.build(
        _filter_searchable(candidates, id_col, vector_col),
        count,
        settings or IndexSettings(),
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: IndexSettings | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Return the top ``count`` neighbours found per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product of the original vectors in double precision, and ties go to the smaller id. A query
    never matches itself, and has fewer than ``count`` neighbours only if there are too few candidates. ``probes``
    defaults to the smallest value that reaches ``settings.recall``. Probing all lists with a significance of 0 makes
    the search exact.

    Rows with a null id are ignored, as are vectors that are null, empty or zero, or contain a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate ids are deduplicated by keeping the lexicographically
    greatest vector. If either input is empty so is the result, and other columns are ignored.
    """
    if (index := build_index(candidates, count, id_col, vector_col, settings)) is None:
        return create_small_df(queries.sparkSession, [], _NEIGHBOURS_SCHEMA)
    return index.neighbours(queries, id_col, vector_col, probes)
