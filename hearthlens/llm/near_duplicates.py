"""Near-duplicate detection using an inverted-index join on MinHash signatures.

1. Texts are deduplicated by shingle set, and each set is indexed by the (coordinate, value) entries of its signature.
2. Prefix filtering: a set's *prefix* is its rarest entries, enough that any match must share at least one. A set
   that shares none of its prefix entries has no match, which eliminates most of a corpus.
3. Each remaining set is assigned to a *home* tile, a partition of bounded size that holds its likely matches. Each
   tile counts signature collisions among its sets and verifies the candidate pairs on the full shingle sets.
4. If a prefix posting list still spans several connected components, its sets outside the largest one probe the
   list's other home tiles. Every matching pair is therefore either compared or already known to be connected, and
   no task enumerates all pairs of a large group.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.arrays import factorize, lengths_to_offsets
from hearthlens.llm.components import connected_components, with_component_id
from hearthlens.llm.corpus import (
    Columns,
    select_texts_with_ids,
    map_chunks,
    map_groups,
    lists_to_matrix,
)
from hearthlens.llm.minhash import MinHash
from hearthlens.llm.sieve import BloomFilter
from hearthlens.workspace import materialize

# When sizing tiles, a set counts as one row plus one more per this many shingles.
_MAX_SHINGLES_PER_ROW = 8192
# Approximate limit on the number of home tiles in one row of the routing table.
_MAX_PARTITIONS_PER_ROUTE = 2**14


def _hash_shingle_sets(shingle_sets: list[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]


def _compute_signatures(chunk: pa.RecordBatch, scheme: MinHash) -> Columns:
    shingle_sets = scheme.shingle_sets(chunk["text"])
    return {
        "doc_id": chunk["doc_id"],
        "digest": _hash_shingle_sets(shingle_sets),
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "signature": list(scheme.signatures(shingle_sets)),
    }


def _compute_shingle_sets(
    chunk: pa.RecordBatch, scheme: MinHash, wanted: BloomFilter
) -> Columns:
    shingle_sets = scheme.shingle_sets(
        chunk["text"].filter(wanted.passes(chunk["id_hash"].to_numpy()))
    )
    return {
        "digest": _hash_shingle_sets(shingle_sets),
        "shingles": [shingles.tobytes() for shingles in shingle_sets],
    }


def _build_prefixes(sets_df: DataFrame, scheme: MinHash) -> DataFrame:
    """Return ``set_no``, its shared ``prefix`` entries, and the smallest set in their posting lists as ``anchor``."""
    postings_df = sets_df.selectExpr("set_no", "explode(signature) AS entry")
    entry_stats_df = postings_df.groupBy("entry").agg(
        F.count("*").alias("length"), F.min("set_no").alias("leader")
    )
    shared_postings_df = postings_df.join(
        materialize(entry_stats_df.where("length > 1")), "entry"
    )
    return (
        shared_postings_df.groupBy("set_no")
        .agg(F.expr("sort_array(collect_list(struct(length, entry, leader))) AS lists"))
        .where(f"size(lists) >= {scheme.min_collisions}")
        .selectExpr(
            "set_no",
            f"slice(lists, 1, size(lists) - {scheme.min_collisions - 1}) AS lists",
        )
        .selectExpr(
            "set_no", "lists.entry AS prefix", "array_min(lists.leader) AS anchor"
        )
    )


def _count_splits_per_key(df: DataFrame, key: str, tile_rows: int) -> DataFrame:
    """Compute how many ``parts`` each key's sets must be split into for each part to fit in a tile."""
    return materialize(
        df.groupBy(key).agg(F.expr(f"ceil(sum(weight) / {tile_rows}) AS parts"))
    )


def _assign_home_tiles(
    texts_df: DataFrame, sets_df: DataFrame, scheme: MinHash, tile_rows: int
) -> DataFrame:
    """Return the candidate sets with their ``shingles`` and their ``home`` and ``second_home`` tiles.

    The two tiles are the same unless the anchor's group is split. Two independently salted splits overlap, which
    connects the parts of a large group of near duplicates without comparing every pair of parts.
    """
    weighted_df = sets_df.withColumn(
        "weight", F.expr(f"1 + n_shingles DIV {_MAX_SHINGLES_PER_ROW}")
    )
    candidates_df = materialize(
        weighted_df.join(_build_prefixes(sets_df, scheme), "set_no")
    )
    assigned_df = candidates_df.join(
        _count_splits_per_key(candidates_df, "anchor", tile_rows), "anchor"
    ).selectExpr(
        "* EXCEPT (anchor, parts)",
        "xxhash64(anchor, pmod(xxhash64(1, digest), parts)) AS home",
        "xxhash64(anchor, if(parts = 1, 0, parts + pmod(xxhash64(2, digest), parts))) AS second_home",
    )
    compute_shingles = partial(
        _compute_shingle_sets,
        scheme=scheme,
        wanted=BloomFilter(candidates_df, F.xxhash64("doc_id")),
    )
    keyed_df = texts_df.withColumn("id_hash", F.xxhash64("doc_id"))
    shingles_df = map_chunks(
        keyed_df, compute_shingles, "digest binary, shingles binary"
    )
    return materialize(
        assigned_df.join(shingles_df.dropDuplicates(["digest"]), "digest")
    )


def _find_tile_edges(tile: pa.Table, scheme: MinHash) -> Columns:
    """Return verified edges that form a spanning forest of the matches between the tile's components."""
    shingle_sets = [
        np.frombuffer(buffer, np.int64) for buffer in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    codes, _ = factorize(np.concatenate(shingle_sets))
    # Upper bound on each set's overlap: a shingle that is unique within the tile cannot be in any intersection.
    max_overlap = np.add.reduceat(
        (np.bincount(codes) > 1)[codes], lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    is_candidate = scheme.is_similar(
        max_overlap, sizes + np.maximum(max_overlap, sizes.min())
    )
    is_indexed, is_probe = (
        tile[role].to_numpy() & is_candidate for role in ("posted", "probing")
    )
    edges = {"left": [], "right": []}
    if not (is_indexed.any() and is_probe.any()):
        return edges

    signatures = lists_to_matrix(tile["signature"])
    probe_rows, indexed_rows, collisions = scheme.colliding_pairs(
        signatures[is_probe], signatures[is_indexed]
    )
    probe_rows = np.flatnonzero(is_probe)[probe_rows]
    indexed_rows = np.flatnonzero(is_indexed)[indexed_rows]
    can_match = scheme.is_similar(
        np.minimum(max_overlap[probe_rows], max_overlap[indexed_rows]),
        sizes[probe_rows] + sizes[indexed_rows],
    )
    pair_indices = np.flatnonzero(
        can_match & (~is_indexed[probe_rows] | (probe_rows > indexed_rows))
    )
    pair_indices = pair_indices[np.argsort(-collisions[pair_indices])]
    components = tile["component_id"].to_pylist()
    for probe_row, indexed_row in zip(
        probe_rows[pair_indices].tolist(),
        indexed_rows[pair_indices].tolist(),
        strict=True,
    ):
        left, right = components[probe_row], components[indexed_row]
        if left != right:
            overlap = len(
                np.intersect1d(
                    shingle_sets[probe_row],
                    shingle_sets[indexed_row],
                    assume_unique=True,
                )
            )
            if scheme.is_similar(overlap, sizes[probe_row] + sizes[indexed_row]):
                edges["left"].append(left)
                edges["right"].append(right)
                components = [
                    left if component == right else component
                    for component in components
                ]
    return edges


def _find_edges(tiles_df: DataFrame, scheme: MinHash) -> DataFrame:
    projected_df = tiles_df.select(
        "tile", "posted", "probing", "component_id", "signature", "shingles"
    )
    return materialize(
        map_groups(
            projected_df,
            ["tile"],
            partial(_find_tile_edges, scheme=scheme),
            "left long, right long",
        )
    )


def _build_home_tiles(assigned_df: DataFrame) -> DataFrame:
    return assigned_df.selectExpr(
        "*",
        "explode(array_distinct(array(home, second_home))) AS tile",
        "true AS posted",
        "true AS probing",
        "doc_id AS component_id",
    )


def _build_probe_tiles(
    assigned_df: DataFrame, components_df: DataFrame, tile_rows: int
) -> DataFrame:
    """Build tiles in which sets outside a prefix posting list's largest component probe its other home tiles."""
    labelled_df = with_component_id(
        assigned_df.select("set_no", "doc_id", "weight", "home", "prefix"),
        "doc_id",
        components_df,
    )
    labelled_df = materialize(labelled_df)
    postings_df = labelled_df.selectExpr(
        "* EXCEPT (prefix)", "explode(prefix) AS entry"
    )
    multi_component_df = (
        postings_df.groupBy("entry", "component_id")
        .count()
        .groupBy("entry")
        .agg(
            F.expr("max_by(component_id, struct(count, component_id)) AS largest"),
            F.count("*").alias("components"),
        )
        .where("components > 1")
    )
    unresolved_df = materialize(
        postings_df.join(materialize(multi_component_df), "entry")
    )
    num_buckets = max(
        1, math.ceil(labelled_df.count() / (tile_rows * _MAX_PARTITIONS_PER_ROUTE))
    )
    routes_df = unresolved_df.groupBy(
        "entry", F.pmod("home", F.lit(num_buckets)).alias("lane")
    )
    routes_df = materialize(routes_df.agg(F.collect_set("home").alias("homes")))
    probe_targets_df = materialize(
        unresolved_df.where("component_id <> largest")
        .join(routes_df, "entry")
        .groupBy("set_no", "weight", "component_id", "home", "lane")
        .agg(F.expr("array_distinct(flatten(collect_list(homes))) AS homes"))
        .selectExpr(
            "set_no",
            "weight",
            "component_id",
            "explode(array_remove(homes, home)) AS home",
        )
    )
    splits_df = _count_splits_per_key(probe_targets_df, "home", tile_rows)
    probe_side_df = probe_targets_df.join(splits_df, "home").selectExpr(
        "set_no",
        "component_id",
        "home",
        "pmod(xxhash64(set_no), parts) AS part",
        "false AS posted",
    )
    build_side_df = labelled_df.join(splits_df, "home").selectExpr(
        "set_no",
        "component_id",
        "home",
        "explode(sequence(0, parts - 1)) AS part",
        "true AS posted",
    )
    tiles_df = probe_side_df.union(build_side_df).selectExpr(
        "set_no",
        "component_id",
        "xxhash64(home, part) AS tile",
        "posted",
        "NOT posted AS probing",
    )
    return tiles_df.join(
        assigned_df.select("set_no", "signature", "shingles"), "set_no"
    )


def near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    scheme: MinHash | None = None,
    tile_rows: int = 96,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (smallest id in its component).

    Texts are split on ASCII whitespace, with A-Z lowercased. ``scheme`` defines which texts match, by default
    those whose five-word shingles have a Jaccard similarity of at least 75%. ``tile_rows`` bounds the number of
    sets on each side of a comparison task and does not affect the result.

    Null texts and texts without words have no shingles and match nothing. Long texts are not truncated.
    Duplicate rows are all returned, with identical values. Rows with a null id are dropped, empty input gives
    an empty result, and other columns are ignored.
    """
    scheme = scheme or MinHash()
    texts_df = select_texts_with_ids(docs, id_col, text_col)
    schema = "doc_id long, digest binary, n_shingles long, signature array<long>"
    signatures_df = materialize(
        map_chunks(texts_df, partial(_compute_signatures, scheme=scheme), schema)
    )
    sets_df = materialize(
        signatures_df.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")
        )
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    assigned_df = _assign_home_tiles(texts_df, sets_df, scheme, tile_rows)
    components_df = connected_components(
        _find_edges(_build_home_tiles(assigned_df), scheme)
    )
    cross_edges_df = _find_edges(
        _build_probe_tiles(assigned_df, components_df, tile_rows), scheme
    )
    if cross_edges_df.count():
        components_df = connected_components(components_df.union(cross_edges_df))

    set_components_df = materialize(
        with_component_id(
            sets_df.select("digest", "doc_id"), "doc_id", components_df
        ).drop("doc_id")
    )
    members_df = signatures_df.select("doc_id", "digest", "n_shingles").join(
        set_components_df, "digest", "left"
    )
    labelled_df = members_df.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )
    return labelled_df.withColumn("kept", F.col("doc_id") == F.col("component_id"))
