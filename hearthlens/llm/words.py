"""Vectorised tokenisation and word hashing on a batch's raw bytes, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthlens.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    explode_indices,
)

# Lookup tables of word bytes: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def to_utf8_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings, padded with eight zero bytes, and the string offsets."""
    _, offsets, data = (large_strings := strings.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([content, np.zeros(8, np.uint8)]), offsets - offsets[0]


def read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian unsigned integer."""
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    hashes = mix64(
        read_uint64(data, starts, lengths) ^ lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_block_counts = (lengths[long_spans] - 1) // 8
        parent_indices, block_indices = explode_indices(extra_block_counts)
        span_indices = long_spans[parent_indices]
        byte_offsets = 8 * (block_indices + 1)
        blocks = read_uint64(
            data,
            starts[span_indices] + byte_offsets,
            lengths[span_indices] - byte_offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks ^ byte_offsets.astype(np.uint64) * ~GOLDEN_GAMMA),
            lengths_to_offsets(extra_block_counts)[:-1],
        )
    return hashes.view(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, consistent with ``Words.hashes``."""
    data, offsets = to_utf8_buffer(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``, where text ``i`` starts at ``text_starts[i]`` and ends with a space."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> "Words":
        """Tokenise non-null texts into maximal runs of the bytes flagged in ``is_word_byte``."""
        data, text_starts = to_utf8_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte[data[:-8]], prepend=False))
        return cls(
            data,
            text_starts,
            boundaries[0::2].copy(),
            boundaries[1::2] - boundaries[0::2],
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The word offsets of the texts: text ``i`` contains the words in ``offsets[i]:offsets[i + 1]``."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash that identifies each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def spell(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        lengths = self.lengths[indices]
        content = self.data[concat_ranges(self.starts[indices], lengths)]
        return pa.StringArray.from_buffers(
            len(lengths),
            pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
            pa.py_buffer(content),
        )

    def vocabulary(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary index and the distinct words."""
        codes, unique_indices = factorize(self.hashes)
        return codes, self.spell(unique_indices)
