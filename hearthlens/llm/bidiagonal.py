"""Truncated SVD of a distributed matrix X using Golub-Kahan-Lanczos bidiagonalisation.

Step j multiplies X by the unit vector v_j to get u_j, then X' by u_j to get v_(j+1). Each new vector is
reorthogonalised against all previous vectors on the same side. This yields X V = U B, where B is a small bidiagonal
matrix whose singular values converge to the largest singular values of X.

The right vectors v have one entry per column and are kept on the driver. The left vectors u have one entry per row
and are never stored or collected: each task recomputes them for its own rows by replaying the recurrence. Each step
is therefore a single read-only pass, and no state is lost if an executor fails.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthlens.operators.arrays import sum_batches

# Vector norms below this fraction of the norm of X are treated as rounding error.
ZERO_TOLERANCE = 1e-13

# Singular vectors from two random starts are considered equal if they differ by less than this.
_SUBSPACE_TOLERANCE = 1e-7

# Number of steps replayed per block. The last block is zero-padded so that rounding is identical in every pass.
_BLOCK_STEPS = 8


class SVDResult(NamedTuple):
    """Singular values in descending order, their right singular vectors as rows, and the residual of each pair."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise ``vector`` against the rows of ``basis``. Two Gram-Schmidt passes give full precision."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


class Bidiagonalisation:
    """State of a Lanczos bidiagonalisation from one random starting vector.

    ``right`` holds the vectors v as rows, including the next one. ``alphas`` and ``betas`` are the diagonal and
    superdiagonal of B. Row j of ``pulled`` is X' u_j, and row j of ``overlaps`` holds the coefficients of the previous
    vectors u that were subtracted from X v_j.
    """

    def __init__(self, dimensions: int, norm: float, rng: np.random.Generator) -> None:
        self._noise = ZERO_TOLERANCE * norm
        self._norm = norm
        self._random = rng
        self.right, self.pulled = np.empty((2, 0, dimensions))
        self.alphas: list[float] = []
        self.betas: list[float] = []
        self.overlaps = np.zeros((_BLOCK_STEPS, _BLOCK_STEPS))
        self._extend(np.zeros(dimensions))

    def _extend(self, vector: np.ndarray) -> float:
        """Append the next v and return its norm before scaling. On breakdown, use a random direction and return 0."""
        vector = _orthogonalise(vector, self.right)
        if (beta := float(np.linalg.norm(vector))) <= self._noise:
            vector = _orthogonalise(self._random.normal(size=len(vector)), self.right)
            beta = 0.0
        self.right = np.vstack([self.right, vector / (np.linalg.norm(vector) or 1)])
        return beta

    def products(self, rows: np.ndarray) -> np.ndarray:
        """Compute partial sums r'r, U'r and X'r over ``rows``, where r is X v minus its component along the last u."""
        num_steps = len(self.right)
        columns = np.ascontiguousarray(rows.T)
        right = np.vstack(
            [self.right, np.zeros((-num_steps % _BLOCK_STEPS, len(columns)))]
        )
        left = np.empty((len(right), len(rows)))
        for step, alpha in enumerate([*self.alphas, 1.0]):
            if (start := step - step % _BLOCK_STEPS) == step:
                block = slice(start, start + _BLOCK_STEPS)
                np.subtract(
                    right[block] @ columns,
                    self.overlaps[block, :start] @ left[:start],
                    out=left[block],
                )
            else:
                left[step] -= self.overlaps[step, start:step].dot(left[start:step])
            left[step] *= 1 / (alpha or np.inf)
        residual = left[num_steps - 1]
        return np.concatenate(
            [
                [residual @ residual],
                left[: num_steps - 1] @ residual,
                columns @ residual,
            ]
        )

    def advance(self, sums: np.ndarray) -> None:
        """Complete one step, given the output of ``products`` summed over all rows."""
        (squared_norm,), projections, xt_residual = np.split(sums, [1, len(self.right)])
        alpha = float(np.sqrt(max(squared_norm - projections @ projections, 0)))
        alpha = alpha if alpha > self._noise else 0.0
        self.overlaps[(step := len(projections)), :step] += projections
        self.pulled = np.vstack(
            [self.pulled, (xt_residual - projections @ self.pulled) / (alpha or np.inf)]
        )
        self.alphas.append(alpha)
        self.betas.append(self._extend(self.pulled[-1] - alpha * self.right[-1]))
        self.overlaps = np.pad(self.overlaps, (0, 1))
        self.overlaps[step + 1, step] = self.betas[-1]

    def largest(self, count: int) -> SVDResult:
        """Estimate the top ``count`` singular values and right vectors from the SVD of B."""
        left, values, right = np.linalg.svd(
            np.diag(self.alphas) + np.diag(self.betas[:-1], 1)
        )
        return SVDResult(
            values[:count],
            right[:count] @ self.right[:-1],
            np.abs(self.betas[-1] * left[-1, :count]),
        )

    def has_converged(self, count: int) -> bool:
        """Return whether the residuals of the top ``count`` estimates are within rounding error."""
        return bool((self.largest(count).residuals <= self._noise).all())

    def has_seen_enough(self, count: int) -> bool:
        """Return whether the part of X outside the span of V is too small to hold a top-``count`` singular value."""
        values = self.largest(count).values
        remaining_energy = (
            self._norm**2
            - np.square(self.alphas).sum()
            - np.square(self.betas[:-1]).sum()
        )
        return (
            len(values) == count
            and remaining_energy + self._noise * self._norm <= values[-1] ** 2
        )


def _subspaces_match(first: SVDResult, second: SVDResult) -> bool:
    residual = first.vectors - (first.vectors @ second.vectors.T) @ second.vectors
    return bool(np.abs(residual).max() <= _SUBSPACE_TOLERANCE)


def truncated_svd(
    rows: DataFrame,
    to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    dimensions: int,
    norm: float,
    count: int,
    seed: int,
) -> SVDResult:
    """Compute the top ``count`` singular values of X and their right singular vectors to double precision.

    ``to_matrix`` converts a batch of ``rows`` to the corresponding rows of X, and ``norm`` is the Frobenius norm of X.
    A single run finds a repeated singular value only once, so two runs with different random starts share each pass.
    They agree unless a value is repeated, in which case iteration continues until no large value can be missing.
    Takes at most ``dimensions`` steps.
    """
    runs = [
        Bidiagonalisation(dimensions, norm, rng)
        for rng in np.random.default_rng(seed).spawn(2)
    ]
    # Process rows in chunks small enough to stay in the CPU cache while the steps are replayed.
    chunk_size = 2**16 // dimensions + 1

    def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        for chunk in map(
            np.asfortranarray,
            np.split(to_matrix(batch), range(chunk_size, len(batch), chunk_size)),
        ):
            sums += [run.products(chunk) for run in runs]

    for step in range(1, dimensions + 1):
        for run, sums in zip(
            runs, sum_batches(rows, (len(runs), step + dimensions), accumulate)
        ):
            run.advance(sums)
        if step >= count and runs[0].has_converged(count):
            if runs[0].has_seen_enough(count) or _subspaces_match(
                *(run.largest(count) for run in runs)
            ):
                break
    return runs[0].largest(count)
