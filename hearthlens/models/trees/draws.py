"""Deterministic, key-based random sampling that is reproducible across repartitioning and task retries."""

import math

import numpy as np

_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(16)])

# Bootstrap count indexed by a hash's top 16 bits, or -1 for the few prefixes that need the remaining bits too.
_LEAST, _MOST = (
    np.searchsorted(_POISSON_CDF, (np.arange(2**16) + offset) / 2**16)
    for offset in (0, 1)
)
_POISSON_LOOKUP = np.where(_LEAST == _MOST, _LEAST, -1).astype(np.int8)


def _partial_splitmix64(key: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Compute SplitMix64 without the final xorshift, which does not affect the top 31 bits."""
    state = (
        key.astype(np.uint64, copy=False)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    )
    state ^= state >> 30
    state *= 0xBF58476D1CE4E5B9
    state ^= state >> 27
    state *= 0x94D049BB133111EB
    return state


def splitmix64(key: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash keys and salts to well-distributed 64-bit integers with SplitMix64."""
    state = _partial_splitmix64(key, salt)
    return state ^ (state >> 31)


def uniform(key: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Return uniform random numbers in [0, 1)."""
    return (splitmix64(key, salt) >> 11).view(np.int64) * 2.0**-53


def bootstrap_counts(key: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Return each row's bootstrap count, drawn from Poisson(1) so that rows can be sampled independently."""
    state = _partial_splitmix64(key, salt)
    counts = _POISSON_LOOKUP.take((state >> 48).view(np.int64), mode="wrap")
    unresolved = state[indices := np.nonzero(counts < 0)]
    counts[indices] = np.searchsorted(
        _POISSON_CDF, ((unresolved ^ (unresolved >> 31)) >> 11) * 2.0**-53
    )
    return counts.astype(np.intp)


def tree_keys(seed: int, tree_ids: np.ndarray | int) -> np.ndarray:
    """Derive the keys that seed row and predictor sampling for the given trees."""
    return splitmix64(splitmix64(np.array([seed]), 0), tree_ids)


def sample_predictors(
    key: np.ndarray, num_predictors: int, sample_size: int
) -> np.ndarray:
    """Sample predictors without replacement, one row per key. A smaller sample is a prefix of a larger one."""
    return np.argsort(
        splitmix64(~key[:, None], np.arange(num_predictors)), axis=1, kind="stable"
    )[:, :sample_size]
