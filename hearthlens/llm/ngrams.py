"""Computations for one order of a Katz backoff model (Katz 1987), on the n-grams of one chunk or shard.

Words, n-grams and contexts are identified by 64-bit hashes. An n-gram matrix has one column per n-gram.
"Busy" contexts and n-grams are hot keys, which are broadcast and spread across shards to avoid skew.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hearthlens.llm.arrays import mix64, factorize, lookup_indices, explode_indices
from hearthlens.llm.shards import BlockCodec, Records, StoredBlocks
from hearthlens.llm.words import Words
from hearthlens.operators.arrays import run_starts

# Used both as the end-of-text token and as padding before the start of a text.
BOUNDARY_TOKEN = 0


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token and its text index. Tokens are the lowercased words plus an end token."""
    words = Words.of(pc.ascii_lower(texts))
    text_indices, positions = explode_indices(words.counts + 1)
    tokens = np.full(len(text_indices), BOUNDARY_TOKEN)
    tokens[positions < words.counts[text_indices]] = words.hashes
    context = [
        np.where(positions >= lag, np.roll(tokens, lag), BOUNDARY_TOKEN)
        for lag in range(order - 1, 0, -1)
    ]
    return np.stack([*context, tokens]), text_indices


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return one hash per n-gram. Supports any order, including 0."""
    keys = np.ones(ngrams.shape[1], np.int64)
    for words in ngrams:
        keys = mix64(keys + words)
    return keys


def summed(counted: Records) -> Records:
    """Group by n-gram and sum the counts."""
    codes, positions = factorize(hash_ngrams(counted.words))
    return Records(
        counted.words[:, positions],
        np.bincount(codes, counted.values[0]).astype(np.int64)[None],
    )


def good_turing_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Return the discount factor for each count up to k + 1, given the number of n-grams with each of those counts.

    Counts above k are not discounted, nor are counts whose frequencies are too irregular to give a factor in (0, 1).
    """
    counts = np.arange(len(count_freqs))
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = counts[-1] * count_freqs[-1] / count_freqs[1]
        factors = (
            counts[1:] * count_freqs[1:] / (counts[:-1] * count_freqs[:-1]) - correction
        ) / (1 - correction)
    return np.append(np.where((factors > 0) & (factors < 1), factors, 1.0), 1.0)


class Contexts(NamedTuple):
    """Each context's normalising denominator for discounted counts, and its backoff weight."""

    keys: np.ndarray
    divisors: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        counts: np.ndarray,
        discount_sums: np.ndarray,
        lower_mass: np.ndarray,
    ) -> "Contexts":
        """Compute divisors and backoff weights from per-context sums of counts, discounts and lower-order probability.

        The backoff weight redistributes exactly the discounted mass to words not seen after the context. If no
        count was discounted, one pseudo-count is reserved so that no text has zero probability.
        """
        pseudo_counts = discount_sums == 0
        divisors = counts + pseudo_counts
        return cls(
            keys,
            divisors,
            (discount_sums + pseudo_counts) / divisors / (1 - lower_mass),
        )

    def overruled_by(self, overrides: "Contexts") -> "Contexts":
        """Return these contexts, taking the values from ``overrides`` where the keys match."""
        matches = lookup_indices(overrides.keys, self.keys)
        indices = np.where(
            matches < 0, len(overrides.keys) + np.arange(len(matches)), matches
        )
        return self._make(
            np.concatenate(field)[indices]
            for field in zip(overrides, self, strict=True)
        )


class BackoffTable(NamedTuple):
    """Backoff weights keyed by context hash."""

    keys: np.ndarray
    weights: np.ndarray


class ProbabilityTable(NamedTuple):
    """Probabilities and last-word counts keyed by n-gram hash."""

    keys: np.ndarray
    probabilities: np.ndarray
    word_counts: np.ndarray


class Rows(NamedTuple):
    """A batch of n-grams, each with its last word's count, its probability and its context's backoff weight."""

    ngrams: np.ndarray
    word_counts: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(cls, *columns: np.ndarray) -> "Rows":
        """Build rows from one column per word position, followed by word counts, probabilities and backoff weights."""
        return cls(np.stack(columns[:-3]), *columns[-3:])

    def pack(self, codec: BlockCodec) -> list[bytes]:
        """Serialize to two blocks. Probabilities and backoff weights mostly repeat, so they are run-length encoded."""
        starts = run_starts(self.probabilities, self.backoffs)
        weights = np.stack([self.probabilities[starts], self.backoffs[starts]]).view(
            np.int64
        )
        runs = Records(
            self.ngrams[:0, starts],
            np.vstack([np.diff(starts, append=len(self.backoffs)), weights]),
        )
        return [
            codec.pack(Records(self.ngrams, self.word_counts[None])),
            codec.pack(runs),
        ]

    @classmethod
    def unpack(cls, codec: BlockCodec, stored: StoredBlocks) -> "Rows":
        """Deserialize and concatenate one or more results of ``pack``."""
        parts = []
        for blocks in stored:
            (ngrams, (word_counts,)), (_, runs) = map(codec.unpack, blocks)
            parts.append(
                cls(
                    ngrams,
                    word_counts,
                    *runs[1:].view(np.float64).repeat(runs[0], axis=1),
                )
            )
        return cls._make(
            np.concatenate(field, axis=-1) for field in zip(*parts, strict=True)
        )

    def entries(self) -> ProbabilityTable:
        """Return the probabilities and word counts keyed by n-gram hash."""
        return ProbabilityTable(
            hash_ngrams(self.ngrams), self.probabilities, self.word_counts
        )

    def contexts(self) -> BackoffTable:
        """Return the backoff weight of each distinct context, keyed by context hash."""
        _, positions = factorize(keys := hash_ngrams(self.ngrams[:-1]))
        return BackoffTable(keys[positions], self.backoffs[positions])


def assign_shards(
    ngrams: np.ndarray, hot_context_keys: np.ndarray, num_shards: int
) -> np.ndarray:
    """Hash-partition n-grams by context, salting hot contexts with the last word to spread them across all shards."""
    keys = hash_ngrams(ngrams[:-1])
    is_hot = lookup_indices(hot_context_keys, keys) >= 0
    keys[is_hot] = mix64(keys[is_hot] + ngrams[-1, is_hot])
    return keys % num_shards


@dataclass(frozen=True)
class NgramLevel:
    """Metadata for one order that is broadcast to every task, including its few hot contexts and n-grams."""

    order: int
    shards: int
    codec: BlockCodec
    busy_contexts: BackoffTable
    busy_entries: ProbabilityTable

    def route(self, ngrams: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the shard to query for each n-gram. Hot n-grams are on every shard, so they are routed by salt."""
        is_hot = lookup_indices(self.busy_entries.keys, hash_ngrams(ngrams)) >= 0
        return np.where(
            is_hot,
            salts % self.shards,
            assign_shards(ngrams, self.busy_contexts.keys, self.shards),
        )


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Multiply each count by its discount factor."""
    return counts * discounts.take(counts, mode="clip")


class NgramShard:
    """A lookup index over one shard's stored n-grams and contexts, plus the hot ones of the same order."""

    def __init__(self, level: NgramLevel, stored: StoredBlocks):
        entries = level.busy_entries
        contexts = level.busy_contexts
        if stored:
            rows = Rows.unpack(level.codec, stored)
            entries = self._completed(entries, rows.entries())
            contexts = self._completed(contexts, rows.contexts())
        self._entries = pd.Index(entries.keys)
        self._contexts = pd.Index(contexts.keys)
        # Unseen keys resolve to index -1, so each array ends with the default value.
        self._probabilities = np.append(entries.probabilities, 0.0)
        self._word_counts = np.append(entries.word_counts, 0)
        self._backoffs = np.append(contexts.weights, 1.0)

    @staticmethod
    def _completed[Table: (BackoffTable, ProbabilityTable)](
        hot: Table, local: Table
    ) -> Table:
        is_new = lookup_indices(hot.keys, local.keys) < 0
        return hot._make(
            np.concatenate([left, right[is_new]])
            for left, right in zip(hot, local, strict=True)
        )

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's probability and the count of its last word, both 0 for an unseen n-gram."""
        positions = self._entries.get_indexer(hash_ngrams(ngrams))
        return self._probabilities[positions], self._word_counts[positions]

    def backoffs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each n-gram's context, or 1 for an unseen context."""
        return self._backoffs[self._contexts.get_indexer(hash_ngrams(ngrams[:-1]))]
