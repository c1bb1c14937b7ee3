"""Select the documents most similar to a target corpus using importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets and counted in both corpora. A bucket's *gain* is the log ratio of its smoothed
frequencies in the target and raw corpora, and a document's *weight* is the mean gain of its features. Adding Gumbel
noise to the weights and taking the top k samples without replacement, in proportion to ``exp(weight)``.

Logarithms are stored as fixed-point integers (thousandths), so sums are exact and results do not depend on row order.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm.arrays import factorize
from hearthlens.llm.checksums import crc32_of_strings
from hearthlens.llm.corpus import (
    Columns,
    limit_arrow_batch_bytes,
    iter_chunks,
    map_chunks,
    select_texts,
)
from hearthlens.llm.selection import repeat_documents
from hearthlens.llm.sieve import BloomFilter
from hearthlens.llm.words import ALPHANUMERIC, Words
from hearthlens.operators.arrays import sum_batches
from hearthlens.operators.ordering import with_position
from hearthlens.sources.model_store import read_summary, storing_model
from hearthlens.sources.sinks import write_table
from hearthlens.workspace import materialize, create_small_df

# Logarithms are multiplied by this factor and rounded down.
FIXED_POINT_SCALE = 1000

# Each task and the fitted model hold one value per bucket, so this caps their arrays at 32 MB.
MAX_BUCKETS = 2**22


@dataclass(frozen=True)
class HashedFeatures:
    """Word n-grams of length ``shortest`` to ``longest``, joined with spaces and hashed into buckets with CRC-32.

    Text is split on non-alphanumeric ASCII characters, and only A to Z are lower-cased.
    """

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Runs must have at least one word, and there must be 1 to {MAX_BUCKETS} buckets."
            )

    def of(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ascending start positions and the buckets of the n-grams of each length.

        Each distinct n-gram is built and hashed once, and its bucket is then mapped back to every occurrence.
        """
        encoded = words.spell(
            starts := np.arange(len(words.starts))
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        vocabulary = encoded.dictionary
        ngram_ids, unique_ngrams = word_ids, vocabulary
        for length in range(1, self.longest + 1):
            if length > 1:
                in_bounds = starts + length <= words.offsets[words.owners[starts] + 1]
                starts = starts[in_bounds]
                prefix_ids = ngram_ids[in_bounds]
                last_word_ids = word_ids[starts + length - 1]
                ngram_ids, unique_idx = factorize(
                    prefix_ids * len(vocabulary) + last_word_ids
                )
                parts = unique_ngrams.take(prefix_ids[unique_idx]), vocabulary.take(
                    last_word_ids[unique_idx]
                )
                unique_ngrams = pc.binary_join_element_wise(*parts, " ")
            if length >= self.shortest:
                yield starts, (crc32_of_strings(unique_ngrams) % self.buckets).astype(
                    np.intp
                ).take(ngram_ids)


def _tokenize_chunk(chunk: pa.RecordBatch) -> Words:
    return Words.of(pc.ascii_lower(chunk["text"]), ALPHANUMERIC)


def count_buckets(
    docs: DataFrame, features: HashedFeatures, text_col: str = "text"
) -> np.ndarray:
    """Count the features in each bucket over all untruncated texts, merging task counts by tree aggregation."""

    def accumulate_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for chunk in iter_chunks(batch):
            for _, buckets in features.of(_tokenize_chunk(chunk)):
                counts += np.bincount(buckets, minlength=features.buckets)

    limit_arrow_batch_bytes(docs.sparkSession)
    texts = docs.select(docs[text_col].alias("text")).where("text IS NOT NULL")
    return sum_batches(texts, [features.buckets], accumulate_counts).astype(np.int64)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket gains (target-to-raw log frequency ratios), in thousandths."""

    features: HashedFeatures
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        target: DataFrame,
        features: HashedFeatures,
        text_col: str = "text",
    ) -> "ImportanceModel":
        """Fit on both full corpora with add-one smoothing, so an empty corpus is uniform over the buckets."""
        raw_counts, target_counts = (
            count_buckets(corpus, features, text_col) + 1.0 for corpus in (raw, target)
        )
        ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
        return cls(
            features, np.floor(FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one, so later corpora can be weighted on the same scale."""
        summary = create_small_df(
            spark, [astuple(self.features)], "shortest int, longest int, buckets int"
        )
        with storing_model(path, summary):
            gains = pa.table({"bucket": np.arange(len(self.gains)), "gain": self.gains})
            write_table(spark.createDataFrame(gains), f"{path}/gains")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        """Load a saved model."""
        features = HashedFeatures(*read_summary(spark, path))
        return cls(
            features,
            spark.read.parquet(f"{path}/gains")
            .toArrow()
            .sort_by("bucket")["gain"]
            .to_numpy(),
        )

    def weigh(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down) for each row."""
        features = self.features
        broadcast_gains = docs.sparkSession.sparkContext.broadcast(self.gains)

        def compute_chunk_weights(chunk: pa.RecordBatch) -> Columns:
            words = _tokenize_chunk(chunk)
            counts, totals = np.zeros((2, len(chunk)), np.int64)
            for starts, buckets in features.of(words):
                bounds = np.searchsorted(starts, words.offsets)
                counts += np.diff(bounds)
                totals += np.diff(
                    np.cumulative_sum(
                        broadcast_gains.value.take(buckets), include_initial=True
                    )[bounds]
                )
            weights = totals // np.maximum(counts, 1)
            return {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_features": counts,
                "weight": weights,
            }

        schema = "doc_id long, n_words long, n_features long, weight long"
        return map_chunks(
            select_texts(docs, id_col, text_col), compute_chunk_weights, schema
        )


def _gumbel_noise(seed: int) -> str:
    """Build a SQL expression for standard Gumbel noise, in thousandths, determined by the seed and ``doc_id``."""
    hash_expr = (
        f"bigint(conv(left(sha2(concat('{seed:d}:', string(doc_id)), 256), 8), 16, 10))"
    )
    return f"floor(-{FIXED_POINT_SCALE}D * ln(-ln(({hash_expr} + 0.5D) / {2**32}D)))"


def sample_by_weight(
    weighted: DataFrame, percent: float, min_words: int, seed: int
) -> DataFrame:
    """Add a noisy ``score`` to the output of ``ImportanceModel.weigh``, and a ``rank`` for the sampled rows.

    Rows are range-partitioned and ranked in parallel, so no single task has to process the whole dataset.
    """
    scored = materialize(
        weighted.selectExpr("*", f"weight + {_gumbel_noise(seed)} AS score")
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    eligible = scored.where(is_eligible)
    sample_size = math.floor(Fraction(str(percent)) * eligible.count() / 100)
    ordered = with_position(
        eligible.selectExpr("*", "-score AS falling"), [], ["falling", "doc_id"]
    )
    ranked = ordered.selectExpr(
        *scored.columns, f"IF(position <= {sample_size}L, position, NULL) AS rank"
    )
    return ranked.unionByName(scored.where(~is_eligible), allowMissingColumns=True)


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float,
    features: HashedFeatures | None = None,
    min_words: int = 0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank`` for each row.

    Samples the top ``percent`` per cent (rounded down) by score of the documents with at least ``min_words`` words,
    breaking ties by the smaller id. Only ``text_col`` is read from ``target``. Texts are scanned twice and are never
    truncated or shuffled.

    A text that is null or has no words has no features and a weight of 0. Duplicate rows are counted and ranked as
    separate documents. A row with a null id is counted and weighted, but has no score and is never sampled. Empty input
    gives an empty result, an empty target is uniform over the buckets, and other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The percentage must be from 0 to 100.")
    model = ImportanceModel.fit(docs, target, features or HashedFeatures(), text_col)
    return sample_by_weight(
        model.weigh(docs, id_col, text_col), percent, min_words, seed
    )


def select_sampled_documents(
    docs: DataFrame, ranked: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the full rows of ``docs`` that were sampled in ``ranked``, its ``importance_resample`` result.

    A Bloom filter keeps most unsampled texts out of the shuffle. A duplicated id returns as many rows as were sampled.
    Null and empty texts are unchanged, rows with a null id are dropped, and empty input gives an empty result.
    """
    counts = materialize(ranked.selectExpr("doc_id", "int(rank IS NOT NULL) AS copies"))
    id_filter = BloomFilter(counts.where("copies > 0"), F.xxhash64("doc_id"))
    return repeat_documents(
        docs.where(id_filter.condition(F.xxhash64(docs[id_col].cast("long")))),
        counts,
        id_col,
    )
