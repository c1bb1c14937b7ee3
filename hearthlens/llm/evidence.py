"""Toxicity scores for the words and character n-grams of labelled texts, stored in a fixed-size sketch."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.arrays import value_counts, factorize
from hearthlens.llm.corpus import Columns, map_chunks
from hearthlens.llm.windows import character_ngrams, split_words
from hearthlens.llm.words import hash_strings
from hearthlens.workspace import materialize

# A feature's score compares two hypotheses: it is independent of the label, or a fraction _TOXIC_PURITY of the
# documents containing it are toxic. _TOXIC_ODDS is the prior odds of the second hypothesis.
_TOXIC_PURITY = 0.98
_TOXIC_ODDS = 1e-4

# Each feature maps to three one-byte cells, indexed by the bit fields at these offsets of its 64-bit key.
_TABLE_SIZE = 2**21
_KEY_BIT_OFFSETS = (0, 21, 42)
_MAX_EVIDENCE = 255

_CHUNK_BYTES = 2 * 2**20


def _count_features(chunk: pa.RecordBatch) -> Columns:
    """Compute weighted toxic and clean counts per word and n-gram, counting each distinct word once per document."""
    words = split_words(chunk["text"])
    word_ids, vocabulary = words.vocabulary()
    doc_word_ids, doc_idx = np.divmod(
        value_counts(word_ids * len(chunk) + words.owners)[0], len(chunk)
    )
    is_toxic = chunk["label"].to_numpy()[doc_idx] == 1
    weights = chunk["weight"].to_numpy()[doc_idx]
    ngram_word_ids, ngram_hashes = character_ngrams(vocabulary)
    keys = np.concatenate([hash_strings(vocabulary), ngram_hashes])
    key_word_ids = np.concatenate([np.arange(len(vocabulary)), ngram_word_ids])
    feature_ids, unique_idx = factorize(keys)
    toxic, clean = (
        np.bincount(doc_word_ids, weights * mask, len(vocabulary))[key_word_ids]
        for mask in (is_toxic, ~is_toxic)
    )
    return {
        "key": keys[unique_idx],
        "toxic": np.bincount(feature_ids, toxic),
        "clean": np.bincount(feature_ids, clean),
    }


@dataclass(frozen=True)
class Evidence:
    """A sketch in which each cell stores the maximum probability of its features and lookups take the minimum cell.

    No feature is dropped, however many there are. A feature is overestimated only if all its cells collide with higher-scoring ones.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, sample: DataFrame) -> "Evidence":
        """Build the sketch from all features of a DataFrame with ``text``, ``label`` and ``weight`` columns."""
        counts = map_chunks(
            sample,
            _count_features,
            "key long, toxic double, clean double",
            _CHUNK_BYTES,
        )
        counts = materialize(
            counts.groupBy("key").agg(
                F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
            )
        )
        base_rate = counts.selectExpr(
            "coalesce((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5D)"
        ).first()[0]
        toxic_log_ratio = math.log(_TOXIC_PURITY / base_rate)
        clean_log_ratio = math.log((1 - _TOXIC_PURITY) / (1 - base_rate))
        log_odds = (
            F.col("toxic") * toxic_log_ratio
            + F.col("clean") * clean_log_ratio
            + math.log(_TOXIC_ODDS)
        )
        scored = counts.select(
            "key", F.round(_MAX_EVIDENCE / (1 + F.exp(-log_odds))).alias("level")
        ).where("level > 0")
        cell_exprs = ", ".join(
            f"shiftright(key, {offset}) & {_TABLE_SIZE - 1}"
            for offset in _KEY_BIT_OFFSETS
        )
        cell_levels = (
            scored.selectExpr(f"explode(array({cell_exprs})) AS cell", "level")
            .groupBy("cell")
            .max("level")
            .toArrow()
        )
        cells = np.zeros(_TABLE_SIZE, np.uint8)
        cells[cell_levels[0].to_numpy()] = cell_levels[1].to_numpy()
        return cls(cells)

    def chances(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated probability that each feature is itself toxic."""
        levels = self.cells.take(keys & (_TABLE_SIZE - 1))
        nonzero_idx = np.flatnonzero(levels)
        levels[nonzero_idx] = np.min(
            [
                self.cells.take(keys[nonzero_idx] >> offset & (_TABLE_SIZE - 1))
                for offset in _KEY_BIT_OFFSETS
            ],
            axis=0,
        )
        return levels / np.float32(_MAX_EVIDENCE)
