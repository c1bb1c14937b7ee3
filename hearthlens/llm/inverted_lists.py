"""Inverted file (IVF) lists of vectors grouped by k-means centroid and partitioned into shards of bounded size."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hearthlens.llm.arrays import mix64, lengths_to_offsets

_KMEANS_ITERATIONS = 8

# Approximate number of vector-centroid pairs compared per batch.
_MAX_PAIRS_PER_BATCH = 2**21


def row_slices(num_rows: int, num_targets: int) -> list[slice]:
    """Split the rows into slices small enough to compare with all targets in one batch."""
    batch_size = _MAX_PAIRS_PER_BATCH // max(num_targets, 1) + 1
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def _scaled_cosines(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return cosines scaled by a constant. Operands are rounded to integers so that every task gets identical results."""
    return np.rint(unit_vectors * 2**20) @ np.rint(centroids * 2**20).T


def nearest_centroid(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each unit vector's nearest centroid, which is also its list id."""
    list_ids = np.empty(len(unit_vectors), np.int64)
    for batch in row_slices(len(unit_vectors), len(centroids)):
        list_ids[batch] = _scaled_cosines(unit_vectors[batch], centroids).argmax(axis=1)
    return list_ids


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by recursive bisection between two distant pivots, so that nearby ones tend to share a shard."""
    if len(centroids) <= 2:
        return centroids
    pivot_a = centroids[(centroids @ centroids[0]).argmin()]
    pivot_b = centroids[(centroids @ pivot_a).argmin()]
    halves = np.array_split(
        centroids[np.argsort(centroids @ (pivot_a - pivot_b), kind="stable")], 2
    )
    return np.concatenate([_order_by_proximity(half) for half in halves])


def fit_centroids(
    unit_vectors: np.ndarray, num_centroids: int, seed: int
) -> np.ndarray:
    """Fit up to ``num_centroids`` centroids by spherical k-means, deduplicating first so that copies take only one."""
    unit_vectors = np.unique(unit_vectors, axis=0)
    centroids = np.random.default_rng(seed).permutation(unit_vectors)[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_centroid(unit_vectors, centroids), unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return _order_by_proximity(centroids)


@dataclass(frozen=True)
class InvertedLists:
    """The centroid and row count of each inverted list.

    A list with more than ``shard_rows`` rows is hash-partitioned by id into *pieces*. Pieces are packed in order
    into shards, so each shard holds about ``shard_rows`` rows and at most about twice that, regardless of skew.
    """

    centres: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @cached_property
    def _pieces(self) -> np.ndarray:
        return np.maximum(-(-self.sizes // self.shard_rows), 1)

    @cached_property
    def _piece_shards(self) -> np.ndarray:
        piece_sizes = np.repeat(-(-self.sizes // self._pieces), self._pieces)
        return lengths_to_offsets(piece_sizes)[:-1] // self.shard_rows

    @property
    def shards(self) -> int:
        """The number of shards."""
        return int(self._piece_shards[-1]) + 1

    def place(self, list_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return the shard of each row, given its list id and row id."""
        return self._piece_shards[
            lengths_to_offsets(self._pieces)[list_ids]
            + mix64(row_ids) % self._pieces[list_ids]
        ]

    def shards_of(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard of each list and the number of shards it spans."""
        offsets = lengths_to_offsets(self._pieces)
        first_shard = self._piece_shards[offsets[list_ids]]
        last_shard = self._piece_shards[offsets[list_ids + 1] - 1]
        return first_shard, last_shard - first_shard + 1

    def ranking(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each unit vector, ordered from nearest to farthest centroid."""
        return np.argsort(
            -_scaled_cosines(unit_vectors, self.centres), axis=1, kind="stable"
        )

    def is_probed(
        self, ranking: np.ndarray, num_probes: int, min_rows: int
    ) -> np.ndarray:
        """Return a (query, list) mask of the nearest ``num_probes`` lists, plus any more needed to cover ``min_rows``."""
        rows_before = np.cumsum(self.sizes[ranking], axis=1) - self.sizes[ranking]
        mask_by_rank = (np.arange(len(self.sizes)) < num_probes) | (
            rows_before < (min_rows if num_probes else 0)
        )
        mask_by_list = np.empty_like(mask_by_rank)
        np.put_along_axis(mask_by_list, ranking, mask_by_rank, axis=1)
        return mask_by_list & (self.sizes > 0)
