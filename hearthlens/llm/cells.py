"""Partition vectors into cells by cosine similarity, and split each cell's comparisons into bounded-size tiles.

A vector is assigned to its nearest cell, its home cell, as a ``RESIDENT``. It probes its few nearest cells, including
the home cell, as a ``VISITOR``. Two vectors form a candidate pair if either probes the other's home cell.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from hearthlens.llm.arrays import mix64, lengths_to_offsets, explode_indices
from hearthlens.llm.inverted_lists import fit_centroids, nearest_centroid, row_slices
from hearthlens.llm.vectors import l2_normalise

# Capped because tasks hold a few values per cell in memory. Larger tables get larger cells, which are split into tiles.
MAX_CELLS = 2**21

# Maximum centroids per codebook. Higher cell counts are reached by combining centroids from multiple codebooks.
MAX_CENTRES = 2**11

RESIDENT, VISITOR = range(2)


def _smallest_k(keys: np.ndarray, count: int) -> np.ndarray:
    return np.sort(np.partition(keys, min(count, keys.shape[1]) - 1)[:, :count])


@dataclass(frozen=True)
class Cells:
    """Coarse quantiser in which each cell combines one centroid from each codebook.

    A point's similarity to a cell is the sum of its inner products with those centroids. Centroids and points have
    integer coordinates, so cell assignment is deterministic across tasks.
    """

    codebooks: tuple[np.ndarray, ...]
    probes: int = 1

    @classmethod
    def fit(cls, points: np.ndarray, count: int, seed: int) -> "Cells":
        """Fit up to ``count`` cells with spherical k-means, training each codebook on the previous residuals."""
        count, num_levels = min(count, MAX_CELLS), 1
        while MAX_CENTRES**num_levels < count:
            num_levels += 1
        codebooks = []
        residuals = l2_normalise(points.astype(np.float64))
        for level in range(num_levels):
            centroids = fit_centroids(
                residuals, int(count ** (1 / num_levels)), seed + level
            )
            assigned = centroids[nearest_centroid(residuals, centroids)]
            residuals = l2_normalise(
                residuals - assigned * np.vecdot(residuals, assigned)[:, None]
            )
            codebooks.append(np.rint(centroids * 2**12))
        return cls(tuple(codebooks))

    @property
    def count(self) -> int:
        """The number of cells."""
        return math.prod(map(len, self.codebooks))

    def _closest(self, points: np.ndarray) -> np.ndarray:
        # Sort keys pack the distance into the high bits and the cell id into the low bits, so they add without ties.
        keys = np.zeros((len(points), 1), np.int64)
        stride = 1
        for centroids in self.codebooks:
            similarities = (points @ centroids.T).astype(np.int64)
            level_keys = _smallest_k(
                np.arange(len(centroids)) * stride - similarities * MAX_CELLS,
                self.probes,
            )
            # Prune combinations: i * j - 1 others outrank the i-th best so far paired with this level's j-th best.
            ranks = np.outer(
                np.arange(keys.shape[1]) + 1, np.arange(level_keys.shape[1]) + 1
            )
            prev_idx, level_idx = np.nonzero(ranks <= self.probes)
            keys = _smallest_k(
                keys[:, prev_idx] + level_keys[:, level_idx], self.probes
            )
            stride = stride * len(centroids)
        return keys % MAX_CELLS

    def visited(self, points: np.ndarray) -> np.ndarray:
        """Return the ``probes`` nearest cells for each point, nearest first."""
        cells = np.empty((len(points), self.probes), np.int64)
        for rows in row_slices(
            len(points),
            sum(map(len, self.codebooks)) + self.probes * self.probes.bit_length(),
        ):
            cells[rows] = self._closest(points[rows].astype(np.float64))
        return cells

    def reaching(
        self, recall: float, points: np.ndarray, others: np.ndarray
    ) -> "Cells":
        """Return a copy with the fewest probes that achieve ``recall`` on the pairs ``(points[i], others[i])``.

        If there are too few pairs to measure the target recall, all cells are probed.
        """
        max_misses, probes = math.floor((1 - recall) * len(points)), 1
        while max_misses:
            probes = min(4 * probes, self.count)
            point_cells, other_cells = (
                replace(self, probes=probes).visited(side) for side in (points, others)
            )
            missed = np.logical_and.accumulate(
                (point_cells != other_cells[:, :1])
                & (other_cells != point_cells[:, :1]),
                axis=1,
            )
            if (meets_recall := missed.sum(axis=0) <= max_misses).any():
                return replace(self, probes=int(meets_recall.argmax()) + 1)
            points, others = points[missed[:, -1]], others[missed[:, -1]]
        return replace(self, probes=self.count)


class Tiles:
    """Hash-partitions each cell's assigned and probing rows into blocks. A tile pairs one block from each side."""

    def __init__(self, sizes: np.ndarray, block_rows: tuple[int, int]) -> None:
        """``sizes`` holds row counts by side and cell. ``block_rows`` is the approximate block size limit per side."""
        self._blocks = np.ceil(sizes / np.array(block_rows)[:, None]).astype(np.int32)
        self._first = lengths_to_offsets(self._blocks.prod(axis=0, dtype=np.int64))

    @property
    def count(self) -> int:
        """The number of tiles. Cells with no assigned rows have no tiles."""
        return int(self._first[-1])

    @property
    def most_blocks(self) -> int:
        """The maximum number of tiles that a row is replicated to within one cell."""
        return int(self._blocks.max())

    def of(
        self, side: int, cells: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and tile ids for rows on the given ``side`` of ``cells``."""
        num_blocks = self._blocks[:, cells]
        row_idx, opposite_block = explode_indices(num_blocks[1 - side])
        hash_block = (mix64(keys) % num_blocks[side])[row_idx]
        assigned_block, probe_block = (
            (hash_block, opposite_block)
            if side == RESIDENT
            else (opposite_block, hash_block)
        )
        return (
            row_idx,
            self._first[cells[row_idx]]
            + assigned_block * num_blocks[VISITOR, row_idx]
            + probe_block,
        )
