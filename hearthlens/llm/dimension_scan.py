"""Prune nearest-neighbour candidates one block of dimensions at a time, based on ADSampling (Gao and Long, 2023).

A candidate enters a query's top k only if the distance between their unit vectors is within some radius.
After a random rotation, the first ``d`` of ``D`` coordinates hold a Beta(d/2, (D-d)/2) fraction of any squared
distance. Each block of columns therefore allows a hypothesis test that the candidate lies within the radius, and a
candidate that fails a test is pruned. Exact inner products are computed only for candidates that pass every test.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hearthlens.llm.arrays import explode_indices
from hearthlens.llm.vectors import l2_normalise

# Partial distances are summed in single precision, so candidates within this tolerance of the limit are not pruned.
_ROUNDING_TOLERANCE = 1e-4

# While more than this fraction of pairs remains, a dense matrix product is cheaper than gathering those pairs.
_DENSE_THRESHOLD = 1 / 16

# Approximate maximum number of elements gathered at once for exact inner products.
_MAX_GATHER_ELEMENTS = 2**18


def distance_fraction_quantile(
    scanned_dims: int, dimensions: int, significance: float
) -> float:
    """Return the squared-distance fraction that ``scanned_dims`` random dimensions exceed with probability ``significance``."""
    if scanned_dims >= dimensions or significance == 0:
        return 1.0
    # Substituting sin^2 of an angle for the fraction removes the density's singularities.
    angles = (np.arange(2**14) + 0.5) * (step := np.pi / 2**15)
    log_density = (scanned_dims - 1) * np.log(np.sin(angles)) + (
        dimensions - scanned_dims - 1
    ) * np.log(np.cos(angles))
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.sin(
            angles[
                np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1]
                )
            ]
            + step / 2
        )
        ** 2
    )


class Vectors(NamedTuple):
    """Vectors with their ids, norms and rotated unit vectors, the latter laid out as ``blocks[block, row, column]``."""

    ids: np.ndarray
    original: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        """Return the vectors at ``indices``."""
        return Vectors(
            self.ids[indices],
            self.original[indices],
            self.norms[indices],
            self.blocks[:, indices],
        )

    def squares(self) -> np.ndarray:
        """Return the cumulative squared norms of the rotated unit vectors, indexed by block and row."""
        return np.cumsum(np.vecdot(self.blocks, self.blocks), axis=0)


@dataclass(frozen=True)
class DimensionScan:
    """A random rotation, laid out as ``rotation[block, dimension, column]``, and the pruning limit for each block."""

    rotation: np.ndarray
    limits: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, block_dimensions: int, significance: float, seed: int
    ) -> "DimensionScan":
        """Create a random scan whose overall probability of pruning a true neighbour is at most ``significance``."""
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimensions, dimensions))
        )
        padded = np.pad(
            q * np.sign(np.diag(r)), ((0, 0), (0, -dimensions % block_dimensions))
        )
        rotation = (
            padded.reshape(dimensions, -1, block_dimensions).transpose(1, 0, 2).copy()
        )
        test_significance = significance / max(len(rotation) - 1, 1)
        block_ends = block_dimensions * np.arange(1, len(rotation) + 1)
        return cls(
            rotation,
            np.array(
                [
                    distance_fraction_quantile(end, dimensions, test_significance)
                    for end in block_ends
                ],
                np.float32,
            ),
        )

    def prepare(self, ids: np.ndarray, vectors: np.ndarray) -> Vectors:
        """Normalise and rotate the vectors, and split them into column blocks."""
        unit_vectors = l2_normalise(vectors)
        return Vectors(
            ids,
            vectors,
            np.vecdot(vectors, unit_vectors),
            (unit_vectors @ self.rotation).astype(np.float32),
        )

    def survivors(
        self, queries: Vectors, min_scores: np.ndarray, candidates: Vectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) indices left after pruning pairs unlikely to reach the query's minimum score."""
        with np.errstate(all="ignore"):
            min_cosines = (
                np.nan_to_num(min_scores / queries.norms, nan=-np.inf)[:, None]
                / candidates.norms
            )
        sq_radii = 2 - 2 * min_cosines.clip(-2, 2).astype(np.float32)
        query_sq_norms = queries.squares()
        candidate_sq_norms = candidates.squares()

        products = np.zeros_like(sq_radii)
        active = np.ones(sq_radii.shape, bool)
        block = 0
        while (
            block < len(self.limits)
            and np.count_nonzero(active) > _DENSE_THRESHOLD * active.size
        ):
            products += queries.blocks[block] @ candidates.blocks[block].T
            active &= (
                query_sq_norms[block, :, None]
                + candidate_sq_norms[block]
                - 2 * products
                <= self.limits[block] * sq_radii + _ROUNDING_TOLERANCE
            )
            block += 1

        (query_idx, candidate_idx), products, sq_radii = (
            np.nonzero(active),
            products[active],
            sq_radii[active],
        )
        for i in range(block, len(self.limits)):
            products += np.einsum(
                "pc,pc->p",
                queries.blocks[i][query_idx],
                candidates.blocks[i][candidate_idx],
            )
            active = (
                query_sq_norms[i, query_idx]
                + candidate_sq_norms[i, candidate_idx]
                - 2 * products
                <= self.limits[i] * sq_radii + _ROUNDING_TOLERANCE
            )
            query_idx = query_idx[active]
            candidate_idx = candidate_idx[active]
            products = products[active]
            sq_radii = sq_radii[active]
        return query_idx, candidate_idx


def exact_inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner products of row pairs. Results do not depend on row position, so equal vectors tie exactly."""
    batch_size = _MAX_GATHER_ELEMENTS // left.shape[1] + 1
    products = np.empty(len(left_idx))
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(left_idx), batch_size):
            batch = slice(start, start + batch_size)
            products[batch] = (left[left_idx[batch]] * right[right_idx[batch]]).sum(
                axis=1
            )
    return products


class TopKCandidates:
    """The running top ``count`` candidates that reach each query's minimum score, with ties broken by smaller id."""

    def __init__(self, min_scores: np.ndarray, count: int) -> None:
        self.scores = np.repeat(min_scores[:, None], count, axis=1)
        self.ids, self.filled = np.zeros(self.scores.shape, np.int64), np.zeros(
            self.scores.shape, bool
        )

    @property
    def bars(self) -> np.ndarray:
        """The minimum score a candidate currently needs to enter each query's top k."""
        return self.scores[:, -1]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge each candidate into the top k of its query."""
        is_eligible = scores >= self.bars[query_idx]
        affected_queries = np.unique(query_idx[is_eligible])
        row, rank = np.nonzero(self.filled[affected_queries])
        existing_slots = affected_queries[row], rank
        query_idx, ids, scores = (
            np.concatenate([old, new[is_eligible]])
            for old, new in (
                (existing_slots[0], query_idx),
                (self.ids[existing_slots], ids),
                (self.scores[existing_slots], scores),
            )
        )
        order = np.lexsort((ids, -scores, query_idx))
        _, rank = explode_indices(np.bincount(query_idx)[affected_queries])
        order = order[rank < self.ids.shape[1]]
        rank = rank[rank < self.ids.shape[1]]
        slots = query_idx[order], rank
        self.ids[slots], self.scores[slots], self.filled[slots] = (
            ids[order],
            scores[order],
            True,
        )
