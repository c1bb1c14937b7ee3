"""Vectorised CRC-32: strings of equal length are stacked into a byte matrix and processed column by column."""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hearthlens.llm.words import to_utf8_buffer

# CRC-32 (IEEE 802.3) generator polynomial in reflected bit order.
_POLYNOMIAL = np.uint32(0xEDB88320)
_CRC_MASK = np.uint32(0xFFFFFFFF)

# Rows wider than this are split into segments, so that very long strings need few column iterations.
_MAX_COLUMNS = 256

_BYTE_SHIFTS = np.arange(0, 32, 8, dtype=np.uint32)[:, None]


def _build_crc_table() -> np.ndarray:
    remainders = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        remainders = (remainders >> 1) ^ (remainders & 1) * _POLYNOMIAL
    return remainders


_CRC_TABLE = _build_crc_table()


def _update_crc(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the CRC registers, each updated with the bytes in its row of the matrix."""
    for column in matrix.T:
        registers = _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _segmented_crc(matrix: np.ndarray) -> np.ndarray:
    """Compute ``_update_crc`` from all-ones registers in about 3 * sqrt(n) iterations for rows of n bytes.

    Because CRC is linear, the segments of a row can be processed in parallel from zero and then combined: a lookup
    table advances the running register over one segment of zero bytes, and the result is XORed with the next
    segment's CRC.
    """
    num_rows, length = matrix.shape
    segment_size = math.isqrt(length)
    # Leading zeros do not change a zero register, and an all-ones initial value equals inverting the first four bytes.
    padding = -length % segment_size
    padded = np.pad(matrix, ((0, 0), (padding, 0)))
    padded[:, padding : padding + 4] ^= 0xFF
    segment_crcs = _update_crc(
        np.zeros(padded.size // segment_size, np.uint32),
        padded.reshape(-1, segment_size),
    )
    shift_table = _update_crc(
        np.arange(256, dtype=np.uint32) << _BYTE_SHIFTS,
        np.zeros((1, segment_size), np.uint8),
    )
    registers = np.zeros(num_rows, np.uint32)
    for segment_crc in segment_crcs.reshape(num_rows, -1).T:
        byte_terms = np.take_along_axis(
            shift_table, (registers >> _BYTE_SHIFTS) & 0xFF, axis=1
        )
        registers = np.bitwise_xor.reduce(byte_terms) ^ segment_crc
    return registers


def crc32_of_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute the unsigned CRC-32 of each row of a byte matrix."""
    if matrix.shape[1] > _MAX_COLUMNS:
        return ~_segmented_crc(matrix)
    return ~_update_crc(np.full(len(matrix), _CRC_MASK), matrix)


def crc32_of_strings(strings: pa.Array) -> np.ndarray:
    """Compute the unsigned CRC-32 of each string's UTF-8 bytes. Strings may be of any length."""
    data, offsets = to_utf8_buffer(strings)
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    unique_lengths, group_starts = np.unique(lengths[order], return_index=True)
    checksums = np.empty(len(strings), np.uint32)
    for length, indices in zip(unique_lengths, np.split(order, group_starts[1:])):
        checksums[indices] = crc32_of_rows(
            sliding_window_view(data, length)[offsets[indices]]
        )
    return checksums
