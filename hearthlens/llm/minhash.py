"""Shingling, MinHash signatures, and signature collision counting within a single task."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthlens.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
)
from hearthlens.llm.words import Words


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold and MinHash parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent``. A pair exactly at the threshold falls short of ``min_collisions`` with probability at
    most ``miss_rate``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-5
    seed: int = 0

    @cached_property
    def min_collisions(self) -> int:
        """The number of coordinates on which two signatures must agree to become a candidate pair."""
        num_hashes = self.coordinates
        similarity = self.min_percent / 100
        binomial_pmf = (
            math.comb(num_hashes, n)
            * similarity**n
            * (1 - similarity) ** (num_hashes - n)
            for n in range(num_hashes)
        )
        return max(
            1,
            sum(miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)),
        )

    def is_similar(
        self, shared: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold for two sets with ``shared`` common shingles and sizes totalling ``size_sum``."""
        return 100 * shared >= self.min_percent * (size_sum - shared)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle yields one."""
        words = Words.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        # Zero-pad between texts so that a short text still fills one shingle.
        padded = np.zeros(len(words.hashes) + padding * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.hashes)) + padding * words.owners] = (
            words.hashes.view(np.uint64)
        )
        rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded[offset : offset + len(rolling_hashes)]
            )
        shingles = mix64(rolling_hashes).view(np.int64)
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(words.counts - padding, words.counts > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts, strict=True)
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_shingles
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set, all zeros if empty. Each entry hashes a coordinate with its minimum."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets).view(np.uint64)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.coordinates, dtype=np.uint64
            )
            | 1
        )
        signatures = np.zeros((len(sets), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(multipliers):
            signatures[sizes > 0, coordinate] = (
                np.minimum.reduceat(shingles * multiplier, starts) ^ multiplier
            )
        return mix64(signatures).view(np.int64)

    def colliding_pairs(
        self, probes: np.ndarray, indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``probes`` row, ``indexed`` row and collision count of each pair reaching ``min_collisions``.

        Uses prefix filtering: a probe's longest ``min_collisions - 1`` posting lists cannot produce a match on
        their own, so only the shorter ones (its prefix) are merged. Candidates are then looked up in the long
        lists by binary search, and pruned as soon as the remaining lists cannot bring them to the threshold.
        """
        num_rows = len(indexed)
        prefix_length = self.coordinates - self.min_collisions + 1
        entries, list_ids = np.unique(indexed, return_inverse=True)
        postings = np.sort(
            (
                list_ids.reshape(indexed.shape) * num_rows
                + np.arange(num_rows)[:, None]
            ).ravel()
        )
        # Append an empty sentinel posting list for entries that are not in the index.
        lengths = np.bincount(list_ids.ravel(), minlength=len(entries) + 1)
        starts = lengths_to_offsets(lengths)[:-1]
        probe_lists = lookup_indices(entries, probes.ravel()).reshape(probes.shape)
        probe_lists = np.take_along_axis(
            probe_lists, np.argsort(lengths[probe_lists], axis=1), axis=1
        )

        prefix_lists = probe_lists[:, :prefix_length]
        pair_keys = (
            postings[
                concat_ranges(
                    starts[prefix_lists].ravel(), lengths[prefix_lists].ravel()
                )
            ]
            % num_rows
        )
        pair_keys += num_rows * np.repeat(
            np.arange(len(probes)), lengths[prefix_lists].sum(axis=1)
        )
        pair_counts = np.bincount(pair_keys)
        probe_rows, indexed_rows = np.divmod(np.flatnonzero(pair_counts), num_rows)
        collisions = pair_counts[pair_counts > 0]
        for column in range(prefix_length, self.coordinates):
            search_keys = probe_lists[probe_rows, column] * num_rows + indexed_rows
            collisions += (
                postings.take(np.searchsorted(postings, search_keys), mode="clip")
                == search_keys
            )
            can_match = (
                collisions + (self.coordinates - 1 - column) >= self.min_collisions
            )
            probe_rows = probe_rows[can_match]
            indexed_rows = indexed_rows[can_match]
            collisions = collisions[can_match]
        return probe_rows, indexed_rows, collisions
