"""Sliding word windows over texts, with hashed word and character n-gram features."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthlens.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    explode_indices,
)
from hearthlens.llm.words import (
    ALPHANUMERIC,
    Words,
    to_utf8_buffer,
    hash_strings,
    read_uint64,
)

# Character n-gram lengths in bytes, including the boundary markers at both ends of the word.
NGRAM_BYTE_LENGTHS = (4, 6, 8)


def split_words(texts: pa.Array) -> Words:
    """Tokenise texts into lower-case words, splitting on all non-alphanumeric ASCII characters."""
    return Words.of(pc.utf8_lower(texts), ALPHANUMERIC)


def character_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and 64-bit hash of every character n-gram, ordered by word."""
    data, offsets = to_utf8_buffer(pc.binary_join_element_wise("<", words, ">", ""))
    lengths = np.diff(offsets)
    word_indices, positions = explode_indices(
        np.maximum(lengths - min(NGRAM_BYTE_LENGTHS) + 1, 0)
    )
    in_bounds = (lengths[word_indices] - positions)[:, None] >= NGRAM_BYTE_LENGTHS
    ngrams = read_uint64(
        data, (offsets[word_indices] + positions)[:, None], np.array(NGRAM_BYTE_LENGTHS)
    )
    return np.repeat(word_indices, in_bounds.sum(axis=1)), mix64(
        ngrams[in_bounds]
    ).view(np.int64)


class Features(NamedTuple):
    """Words or n-grams hashed to embedding table ``columns``, with a bias (``head_starts``) on the first dimension."""

    columns: np.ndarray
    head_starts: np.ndarray

    def take(self, indices: np.ndarray) -> "Features":
        """Return the features at the given indices."""
        return Features(self.columns[indices], self.head_starts[indices])

    def values(self, embedding_table: np.ndarray, dim: int) -> np.ndarray:
        """Look up one dimension of each feature's embedding, adding the bias for dimension 0."""
        weights = embedding_table[dim].take(self.columns)
        return weights if dim else weights + self.head_starts


@dataclass(frozen=True)
class Spellings:
    """Hashed features of distinct words. Word ``i`` has the ``grams`` in ``gram_offsets[i]:gram_offsets[i + 1]``.

    Each word's first n-gram is always a padding entry that maps to column 0.
    """

    words: Features
    gram_offsets: np.ndarray
    grams: Features

    @classmethod
    def of(
        cls,
        words: pa.Array,
        num_buckets: int,
        bias_fn: Callable[[np.ndarray], np.ndarray],
    ) -> "Spellings":
        """Hash every word and n-gram into ``num_buckets`` table columns. ``bias_fn`` maps their hashes to biases."""
        word_indices, ngram_hashes = character_ngrams(words)
        padded_hashes = np.zeros(len(ngram_hashes) + len(words), np.int64)
        padded_hashes[np.arange(len(ngram_hashes)) + word_indices + 1] = ngram_hashes
        word_features, ngram_features = (
            Features((hashes >> 32 & 2**31 - 1) * num_buckets >> 31, bias_fn(hashes))
            for hashes in (hash_strings(words), padded_hashes)
        )
        return cls(
            word_features,
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words)) + 1),
            ngram_features,
        )

    def only(self, indices: np.ndarray, is_unknown: np.ndarray) -> "Spellings":
        """Select words by index. Words flagged in ``is_unknown`` are masked out and keep only their n-grams."""
        ngram_counts = self.gram_offsets[indices + 1] - self.gram_offsets[indices]
        word_features = Features(
            *(values * ~is_unknown for values in self.words.take(indices))
        )
        return Spellings(
            word_features,
            lengths_to_offsets(ngram_counts),
            self.grams.take(concat_ranges(self.gram_offsets[indices], ngram_counts)),
        )

    def embed(self, embedding_table: np.ndarray) -> np.ndarray:
        """Return one column per word: its word embedding concatenated with its max-pooled n-gram embeddings."""
        dims = range(len(embedding_table))
        starts = self.gram_offsets[:-1]
        pooled = [
            np.maximum.reduceat(self.grams.values(embedding_table, dim), starts)
            for dim in dims
        ]
        return np.array(
            [*(self.words.values(embedding_table, dim) for dim in dims), *pooled]
        )

    def gradient(
        self,
        embedding_table: np.ndarray,
        embeddings: np.ndarray,
        grad_output: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate ``grad_output``, the gradient of the ``embeddings`` from ``embed``, to the embedding table."""
        num_dims, num_buckets = embedding_table.shape
        word_indices, _ = explode_indices(np.diff(self.gram_offsets))
        grad_table = np.empty_like(embedding_table)
        for dim in range(num_dims):
            max_indices = np.flatnonzero(
                self.grams.values(embedding_table, dim)
                == embeddings[num_dims + dim][word_indices]
            )
            max_indices = max_indices[
                np.diff(word_indices[max_indices], prepend=-1) > 0
            ]
            grad_table[dim] = np.bincount(
                self.words.columns, grad_output[dim], num_buckets
            )
            grad_table[dim] += np.bincount(
                self.grams.columns[max_indices],
                grad_output[num_dims + dim],
                num_buckets,
            )
        return grad_table


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``width`` words that start every ``stride`` words. The last window is aligned to the end of its text."""

    words: Words
    width: int
    stride: int

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of windows in each text, or 0 for a text with no words."""
        return -(-np.maximum(self.words.counts - self.width, 0) // self.stride) + (
            self.words.counts > 0
        )

    @cached_property
    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """The start (inclusive) and end (exclusive) word positions of each window."""
        text_indices, window_numbers = explode_indices(self.counts)
        word_counts = self.words.counts[text_indices]
        starts = self.words.offsets[text_indices] + np.minimum(
            window_numbers * self.stride, np.maximum(word_counts - self.width, 0)
        )
        return starts, starts + np.minimum(word_counts, self.width)

    def steps(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions and a validity mask for the selected windows, both indexed by step and window."""
        starts, ends = (bound[window_indices] for bound in self.bounds)
        positions = starts + np.arange(self.width)[:, None]
        return np.minimum(positions, ends - 1), positions < ends

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that has words, taking the first on a tie."""
        text_indices, _ = explode_indices(self.counts)
        return np.lexsort((-scores, text_indices))[
            lengths_to_offsets(self.counts)[:-1][self.counts > 0]
        ]

    def passages(self, window_indices: np.ndarray) -> pa.Array:
        """Return the words of each selected window, joined by spaces."""
        starts, ends = (bound[window_indices] for bound in self.bounds)
        words = self.words.spell(concat_ranges(starts, ends - starts))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(ends - starts).astype(np.int32), words
            ),
            " ",
        )
