"""NumPy helpers for hashing and for ragged arrays (variable-length lists stored contiguously)."""

import numpy as np
import pandas as pd

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser, preserving the dtype."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * _MIX_MULTIPLIER_1
    bits ^= bits >> 27
    bits *= _MIX_MULTIPLIER_2
    bits ^= bits >> 31
    return bits.view(values.dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and position within that list, given the list lengths."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code per key, assigned in order of first appearance, and one index into ``keys`` per code."""
    codes, uniques = pd.factorize(keys)
    positions = np.empty(len(uniques), np.int64)
    positions[codes] = np.arange(len(keys))
    return codes, positions


def value_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    return np.unique(keys, return_counts=True)


def lookup_indices(unique_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``unique_keys``, or -1 if it is not found."""
    return pd.Index(unique_keys).get_indexer(keys)
