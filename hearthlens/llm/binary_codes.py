"""Binary quantisation of unit vectors with unbiased cosine similarity estimates, based on RaBitQ (Gao and Long 2024).

A vector ``o`` is randomly rotated and quantised to its signs ``b``, a hypercube vertex. Given the stored correction
factor <b, o>, the ratio <b, q> / <b, o> is an unbiased estimator of <o, q> with known variance.
"""

import math
from functools import lru_cache

import numpy as np

# Vectors are padded to a multiple of this many dimensions so that the error bounds hold for low-dimensional input.
_DIMENSION_ALIGNMENT = 64


def _padded_dimensions(dimensions: int) -> int:
    return -(-dimensions // _DIMENSION_ALIGNMENT) * _DIMENSION_ALIGNMENT


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random isometry into the padded space."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(
            size=(_padded_dimensions(dimensions), dimensions)
        )
    )
    return (q * np.sign(np.diag(r))).T


def code_dtype(dimensions: int) -> np.dtype:
    """Return the structured dtype of a code: sign bits, correction factor, int8 query vector and its scale ``step``."""
    width = _padded_dimensions(dimensions)
    return np.dtype(
        [
            ("signs", "u1", width // 8),
            ("factor", "<f4"),
            ("query", "i1", width),
            ("step", "<f4"),
        ]
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def encode(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Quantise each row to a code. Rows must be finite and non-zero."""
    scaled = rescale_vectors(vectors)
    rotated = (
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    ) @ _random_rotation(vectors.shape[1], seed)
    codes = np.empty(len(vectors), code_dtype(vectors.shape[1]))
    codes["signs"] = np.packbits(rotated > 0, axis=1)
    codes["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    codes["step"] = np.abs(rotated).max(axis=1) / 127
    codes["query"] = np.rint(rotated / codes["step"][:, None])
    return codes


def estimate_cosines(codes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Estimate pairwise cosine similarities, with one row per stored code and one column per query."""
    sign_vectors = np.unpackbits(codes["signs"], axis=1).astype(np.float32) * 2 - 1
    sign_vectors /= codes["factor"][:, None] * math.sqrt(sign_vectors.shape[1])
    return sign_vectors @ (queries["query"] * queries["step"][:, None]).T


def error_bounds(codes: np.ndarray, cosine: float, z_score: float) -> np.ndarray:
    """Return ``z_score`` standard errors of each code's estimates, for pairs whose true similarity is ``cosine``."""
    factors = codes["factor"].astype(np.float64)
    width = 8 * codes["signs"].shape[1]
    sign_variance = max(1 - cosine**2, 0) * np.maximum(1 - factors**2, 0) / (width - 1)
    rounding_variance = (1 / 127) ** 2 / 12
    return z_score * np.sqrt(sign_variance + rounding_variance) / factors
