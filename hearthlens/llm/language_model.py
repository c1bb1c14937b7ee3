"""A Katz backoff language model of any order, stored as a Parquet table with a row for each n-gram.

    P(w | h) = d(c) c / c(h)            if the n-gram hw was seen c times
             = backoff(h) P(w | h')     otherwise, h' being h without its first word

No n-grams are pruned. They are partitioned by context, so each shard can normalise its own contexts locally.
Scoring routes each token to the shard of its context and backs off to the next lower order on a miss.
Hot keys (the ``busy_*`` fields) are contexts or n-grams that would overload a shard. They are broadcast to
every task and their work is spread evenly to avoid skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm.arrays import mix64, factorize, lookup_indices
from hearthlens.llm.corpus import Columns, select_texts_with_ids, map_chunks
from hearthlens.llm.ngram_table import (
    iter_batches,
    rows_of,
    pack_table_blocks,
    table_schema,
    word_columns,
    write_ngrams,
)
from hearthlens.llm.ngrams import (
    BOUNDARY_TOKEN,
    BackoffTable,
    Contexts,
    NgramLevel,
    NgramShard,
    apply_discounts,
    good_turing_discounts,
    assign_shards,
    hash_ngrams,
    extract_ngrams,
    summed,
)
from hearthlens.llm.shards import (
    BLOCKS,
    BlockCodec,
    Records,
    StoredBlocks,
    concat_records,
    map_shards,
)
from hearthlens.workspace import (
    materialize,
    new_scratch_path,
    scratch_folder,
    short_lived_shuffles,
    create_small_df,
)

# Target bytes of training text per shard, which bounds the number of n-grams a task holds in memory.
SHARD_BYTES = 12 * 2**20

# Only n-grams with at least this share of all tokens are collected to the driver: at most 2**22 for any corpus.
_MIN_COLLECTED_SHARE = 2.0**-22
_MIN_COLLECTED_COUNT = 32
# An n-gram is a hot key once its count reaches this fraction of the average number of tokens per shard.
_HOT_KEY_SHARD_FRACTION = 1 / 16
# Partial sums are shuffled as fixed-point integers, so that totals do not depend on the order of addition.
_FIXED_POINT_RESOLUTION = 2.0**-30

_TOTALS_SCHEMA = f"""{BLOCKS}, tokens long, ngrams long, tallies array<long>,
    busy_sums array<struct<key: long, discount_no: long, count: double, covered: double>>"""
_SUMMARY_SCHEMA = """shards int, tokens long, ngrams long, discounts array<double>,
    busy_contexts array<long>, busy_backoffs array<double>"""


def _collect_threshold(num_tokens: int) -> float:
    return max(num_tokens * _MIN_COLLECTED_SHARE, _MIN_COLLECTED_COUNT)


def _hot_key_threshold(num_tokens: int, shards: int) -> float:
    return max(
        num_tokens * _HOT_KEY_SHARD_FRACTION / shards, _collect_threshold(num_tokens)
    )


def _value_records(*rows: np.ndarray) -> Records:
    """Build records with values but no words. Doubles are reinterpreted as int64, preserving their bits."""
    return Records(
        np.empty((0, len(rows[0])), np.int64),
        np.stack([row.view(np.int64) for row in rows]),
    )


def _to_structs(*fields: np.ndarray) -> list[tuple]:
    return list(zip(*(field.tolist() for field in fields), strict=True))


@dataclass(frozen=True)
class _NgramCounter:
    """The count, aggregate and normalise stages that build the n-gram table one order above ``lower``."""

    lower: NgramLevel | None
    shards: int
    codec: BlockCodec
    max_discounted: int

    @property
    def order(self) -> int:
        return self.lower.order + 1 if self.lower else 1

    @property
    def busy_contexts(self) -> np.ndarray:
        start_key = hash_ngrams(np.full((self.order - 1, 1), BOUNDARY_TOKEN))
        return (
            np.union1d(start_key, self.lower.busy_entries.keys)
            if self.lower
            else start_key
        )

    def count(self, chunk: pa.RecordBatch) -> Columns:
        """Count the n-grams in a chunk and route each to a shard that can look up its suffix."""
        ngrams, _ = extract_ngrams(chunk["text"], self.order)
        counted = summed(Records(ngrams, np.ones((1, ngrams.shape[1]))))
        keys = hash_ngrams(counted.words)
        return self.codec.deal(
            counted,
            (
                self.lower.route(counted.words[1:], keys)
                if self.lower
                else keys % self.shards
            ),
        )

    def _busy_sums(
        self, ngrams: np.ndarray, counts: np.ndarray, lower_probs: np.ndarray
    ) -> list[tuple]:
        """Compute partial sums for the hot contexts, per discount bucket because discounts are not known yet."""
        hot_keys = self.busy_contexts
        num_buckets = self.max_discounted + 2
        hot_rows = np.flatnonzero(
            (key_indices := lookup_indices(hot_keys, hash_ngrams(ngrams[:-1]))) >= 0
        )
        groups, codes = np.unique(
            key_indices[hot_rows] * num_buckets
            + counts[hot_rows].clip(max=num_buckets - 1),
            return_inverse=True,
        )
        sums = (
            np.bincount(codes, values[hot_rows]) for values in (counts, lower_probs)
        )
        return _to_structs(hot_keys[groups // num_buckets], groups % num_buckets, *sums)

    def total(
        self, _: int, stored: StoredBlocks, blocks: Iterator[bytes]
    ) -> Iterator[Columns]:
        """Sum the counts, look up each suffix in the lower order, and route the n-grams to their final shards."""
        ngrams, (counts,) = reduce(
            lambda *parts: summed(concat_records(parts)),
            map(summed, self.codec.stream(blocks)),
        )
        lower_probs, word_counts = (
            NgramShard(self.lower, stored).look_up(ngrams[1:])
            if self.lower
            else (counts * 0.0, counts)
        )
        records = Records(
            ngrams, _value_records(counts, word_counts, lower_probs).values
        )
        partitioned = self.codec.deal(
            records, assign_shards(ngrams, self.busy_contexts, self.shards)
        )
        count_of_counts = np.bincount(
            counts[counts <= self.max_discounted + 1], minlength=self.max_discounted + 2
        )
        hot_sums = self._busy_sums(ngrams, counts, lower_probs)
        padding = [None] * (len(partitioned["shard"]) - 1)
        stats = {
            "tokens": counts.sum(),
            "ngrams": len(counts),
            "tallies": count_of_counts,
            "busy_sums": hot_sums,
        }
        yield partitioned | {name: [value, *padding] for name, value in stats.items()}

    def normalise(
        self,
        discounts: np.ndarray,
        hot_contexts: Contexts,
        shard: int,
        blocks: Iterator[bytes],
    ) -> Columns:
        """Compute one shard's rows of the table, grouped by context and sorted by ascending count."""
        ngrams, (counts, word_counts, lower_probs) = concat_records(
            self.codec.stream(blocks)
        )
        codes, unique_indices = factorize(keys := hash_ngrams(ngrams[:-1]))
        discounted = apply_discounts(counts, discounts)
        sums = (
            np.bincount(codes, values)
            for values in (counts, counts - discounted, lower_probs.view(np.float64))
        )
        contexts = Contexts.of(keys[unique_indices], *sums).overruled_by(hot_contexts)
        sort_order = np.argsort(
            codes << 32
            | counts.clip(max=2**8 - 1) << 24
            | word_counts.clip(max=2**24 - 1)
        )
        return dict(
            zip(word_columns(self.order), ngrams.take(sort_order, axis=1), strict=True)
        ) | {
            "count": counts[sort_order],
            "word_count": word_counts[sort_order],
            "probability": discounted[sort_order]
            / contexts.divisors[codes[sort_order]],
            "backoff": contexts.backoffs[codes[sort_order]],
            "shard": np.full(len(sort_order), shard, np.int32),
        }


def _normalise_hot_contexts(totals_df: DataFrame, discounts: np.ndarray) -> Contexts:
    """Normalise the hot contexts by aggregating their partial sums across all shards."""
    discounted_mass = F.col("count") * (
        1 - F.lit(discounts.tolist())[F.col("discount_no")]
    )
    partial_sums_df = totals_df.selectExpr("inline(busy_sums)").withColumn(
        "freed", discounted_mass
    )
    sums = partial_sums_df.groupBy("key").sum("count", "freed", "covered").toArrow()
    return Contexts.of(*(column.to_numpy() for column in sums.columns))


def _emit_lookups(chunk: pa.RecordBatch, shared: Broadcast[NgramLevel]) -> Columns:
    """Emit a highest-order lookup for every token, carrying its context and document id."""
    level = shared.value
    ngrams, doc_indices = extract_ngrams(chunk["text"], level.order)
    ids = chunk["doc_id"].to_numpy()
    return level.codec.deal(
        Records(ngrams, ids[doc_indices][None]),
        level.route(ngrams, mix64(ids)[doc_indices]),
    )


def _resolve_lookups(
    levels: list[Broadcast[NgramLevel]],
    unseen_words: int,
    _: int,
    stored: StoredBlocks,
    blocks: Iterator[bytes],
) -> Iterator[Columns]:
    """Resolve lookups at the last of ``levels``, yielding per-document sums and the tokens that back off."""
    level = levels[-1].value
    lower = levels[-2].value if len(levels) > 1 else None
    shard = NgramShard(level, stored)
    for ngrams, (ids,) in level.codec.stream(blocks):
        factors, word_counts = shard.look_up(ngrams)
        unseen = word_counts == 0
        factors[unseen] = shard.backoffs(ngrams[:, unseen]) / (
            1 if lower else unseen_words
        )
        codes, unique_indices = factorize(ids)
        metrics = (
            ~unseen,
            unseen & (not lower),
            *np.log10([word_counts + 1, factors]) / _FIXED_POINT_RESOLUTION,
        )
        sums = _value_records(
            ids[unique_indices],
            *(
                np.rint(np.bincount(codes, metric)).astype(np.int64)
                for metric in metrics
            ),
        )
        resolved = BlockCodec().deal(sums, mix64(ids[unique_indices]) % level.shards)
        yield resolved | {"settled": [True] * len(resolved["shard"])}
        if lower:
            suffixes = ngrams[1:, unseen]
            pending = lower.codec.deal(
                Records(suffixes, ids[unseen][None]),
                lower.route(suffixes, mix64(ids[unseen])),
            )
            yield pending | {"settled": [False] * len(pending["shard"])}


def _sum_by_document(*parts: Records) -> Records:
    ids, *metrics = concat_records(parts).values
    codes, unique_indices = factorize(ids)
    sums = np.zeros((len(metrics), len(unique_indices)), np.int64)
    for total, metric in zip(sums, metrics, strict=True):
        np.add.at(total, codes, metric)
    return _value_records(ids[unique_indices], *sums)


def _document_totals(
    _: int, __: StoredBlocks, blocks: Iterator[bytes]
) -> Iterator[Columns]:
    totals = reduce(
        _sum_by_document, map(_sum_by_document, BlockCodec().stream(blocks))
    )
    ids, n_known, n_unknown, log_counts, scores = totals.values
    yield {
        "doc_id": ids,
        "n_tokens": n_known + n_unknown,
        "n_known": n_known,
        "log_counts": log_counts * _FIXED_POINT_RESOLUTION,
        "score": scores * _FIXED_POINT_RESOLUTION,
    }


class KatzModel:
    """A Katz backoff model stored under ``path`` as ``ngrams`` and ``summary`` tables, partitioned by ``order``.

    ``tokens`` is the number of training tokens and ``vocabulary`` is the number of distinct ones.
    """

    def __init__(self, spark: SparkSession, path: str, order: int):
        """Load a stored model, up to and including ``order``."""
        self.spark, self.path = spark, path
        self.tokens = self.vocabulary = 0
        self._codec = BlockCodec()
        self._tables: list[DataFrame] = []
        self._levels: list[Broadcast[NgramLevel]] = []
        for _ in range(order):
            self._open_next()

    def ngrams(self, order: int) -> DataFrame:
        """Return the n-gram table that scoring reads for ``order``. See ``ngram_table`` for the schema."""
        if not 1 <= order <= len(self._tables):
            raise ValueError(f"The model has the orders 1 to {len(self._tables)}.")
        return self._tables[order - 1]

    def _stored(self, order: int) -> DataFrame:
        return pack_table_blocks(self.ngrams(order), self._levels[order - 1])

    def _open_next(self) -> None:
        """Open the next order's table and broadcast its hot keys, which every task needs."""
        order = len(self._levels) + 1
        summary = (
            self.spark.read.schema(_SUMMARY_SCHEMA)
            .parquet(f"{self.path}/summary/order={order}")
            .first()
        )
        ngrams_df = self.spark.read.schema(table_schema(order)).parquet(
            f"{self.path}/ngrams/order={order}"
        )
        hot_ngrams = ngrams_df.where(
            F.col("count")
            >= math.ceil(_hot_key_threshold(summary.tokens, summary.shards))
        ).toArrow()
        hot_backoffs = BackoffTable(
            np.array(summary.busy_contexts, np.int64), np.array(summary.busy_backoffs)
        )
        level = NgramLevel(
            order,
            summary.shards,
            self._codec,
            hot_backoffs,
            rows_of(hot_ngrams, order).entries(),
        )
        self._tables.append(ngrams_df)
        self._levels.append(self.spark.sparkContext.broadcast(level))
        if order == 1:
            frequent_df = ngrams_df.where(
                F.col("count") >= math.ceil(_collect_threshold(summary.tokens))
            ).select("word", "count")
            words = (
                frequent_df.toArrow()
                .sort_by([("count", "descending"), ("word", "ascending")])["word"]
                .to_numpy()
            )
            self.tokens, self.vocabulary, self._codec = (
                summary.tokens,
                summary.ngrams,
                BlockCodec(words),
            )

    def _learn_next(
        self, texts_df: DataFrame, shards: int, max_discounted: int
    ) -> None:
        """Count, discount, normalise and write the next order. The summary is written last as a commit marker."""
        order = len(self._levels) + 1
        lower, lower_df = (
            (self._levels[-1].value, self._stored(order - 1))
            if self._levels
            else (None, None)
        )
        counter = self.spark.sparkContext.broadcast(
            _NgramCounter(lower, shards, self._codec, max_discounted)
        )

        def normalise_shard(
            shard: int, _: StoredBlocks, blocks: Iterator[bytes]
        ) -> Iterator[Columns]:
            return iter_batches(
                counter.value.normalise(discounts, hot_contexts, shard, blocks)
            )

        with scratch_folder(self.spark) as scratch_dir, short_lived_shuffles(
            self.spark
        ):
            counts_df = map_chunks(
                texts_df, lambda chunk: counter.value.count(chunk), BLOCKS
            )
            totals_df = map_shards(
                counts_df,
                shards,
                lambda *args: counter.value.total(*args),
                _TOTALS_SCHEMA,
                lower_df,
            )
            totals_df.write.parquet(f"{scratch_dir}/totals")
            totals_df = self.spark.read.schema(_TOTALS_SCHEMA).parquet(
                f"{scratch_dir}/totals"
            )
            sum_cols = [
                "tokens",
                "ngrams",
                *(f"tallies[{count}]" for count in range(max_discounted + 2)),
            ]
            num_tokens, num_ngrams, *count_of_counts = totals_df.selectExpr(
                *(f"nvl(sum({col}), 0)" for col in sum_cols)
            ).first()
            discounts = good_turing_discounts(np.array(count_of_counts, float))
            hot_contexts = _normalise_hot_contexts(totals_df, discounts)
            ngrams_df = map_shards(
                totals_df, shards, normalise_shard, table_schema(order)
            )
            write_ngrams(ngrams_df, f"{self.path}/ngrams/order={order}")
        summary = (
            shards,
            num_tokens,
            num_ngrams,
            discounts,
            hot_contexts.keys,
            hot_contexts.backoffs,
        )
        create_small_df(self.spark, [summary], _SUMMARY_SCHEMA).write.parquet(
            f"{self.path}/summary/order={order}"
        )
        self._open_next()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int,
        text_col: str = "text",
        path: str | None = None,
        max_discounted: int = 5,
        shards: int | None = None,
    ) -> "KatzModel":
        """Train on all texts and write the model to the new directory ``path``, by default in shared scratch space.

        Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Null text is treated
        as empty, and duplicate rows are each counted. Counts up to ``max_discounted`` are discounted. The number
        of ``shards`` is derived from the input size by default and does not affect the probabilities.
        """
        if order < 1:
            raise ValueError("The order must be 1 or more.")
        spark = docs.sparkSession
        texts_df = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"))
        if shards is None:
            total_bytes = texts_df.selectExpr(
                "nvl(sum(octet_length(text) + 1), 0)"
            ).first()[0]
            shards = max(
                math.ceil(total_bytes / SHARD_BYTES),
                int(spark.conf.get("spark.sql.shuffle.partitions")),
            )
        model = cls(spark, path or new_scratch_path(spark, "language-model"), 0)
        for _ in range(order):
            model._learn_next(texts_df, shards, max_discounted)
        return model

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each document id.

        ``score`` is the log10 probability of the whole text, regardless of length. ``unigram_score`` is a baseline
        from an add-one smoothed unigram model, and ``n_known`` is the number of in-vocabulary tokens. The leftover
        unigram probability mass is split evenly across ``vocabulary + 1`` out-of-vocabulary words, so a model
        trained on no text scores everything 0.

        Null or empty text is a single end token. Rows with the same id are summed as parts of one document. Rows
        with a null id are dropped, empty input gives an empty result, and other columns are ignored.
        """
        shards = self._levels[-1].value.shards
        pending_df = map_chunks(
            select_texts_with_ids(docs, id_col, text_col),
            partial(_emit_lookups, shared=self._levels[-1]),
            BLOCKS,
        )
        resolved_dfs = []
        with short_lived_shuffles(self.spark):
            for order in range(len(self._levels), 0, -1):
                resolve = partial(
                    _resolve_lookups, self._levels[:order][-2:], self.vocabulary + 1
                )
                step_df = map_shards(
                    pending_df,
                    shards,
                    resolve,
                    f"{BLOCKS}, settled boolean",
                    self._stored(order),
                )
                step_df = materialize(step_df)
                resolved_dfs.append(step_df.where("settled"))
                pending_df = step_df.where("NOT settled")
        schema = (
            "doc_id long, n_tokens long, n_known long, log_counts double, score double"
        )
        totals_df = map_shards(
            reduce(DataFrame.union, resolved_dfs), shards, _document_totals, schema
        )
        baseline = F.col("log_counts") - F.col("n_tokens") * math.log10(
            self.tokens + self.vocabulary + 1
        )
        return totals_df.select(
            "doc_id", "n_tokens", "n_known", baseline.alias("unigram_score"), "score"
        )
