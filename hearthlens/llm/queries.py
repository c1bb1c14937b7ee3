"""Queries that apply each operator, with its production settings, to a full table in a directory of Parquet tables.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``quality`` and ``toxic`` for some documents;
``benchmark`` has the target ``text`` for data selection; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.llm.embedding_duplicates import embedding_duplicate_components
from hearthlens.llm.entities import PII_ENTITY_KINDS
from hearthlens.llm.exact_duplicates import exact_duplicate_groups
from hearthlens.llm.flow import Source
from hearthlens.llm.language_model import KatzModel
from hearthlens.llm.licenses import find_notices
from hearthlens.llm.mixing import mix_sources
from hearthlens.llm.near_duplicates import near_duplicate_components
from hearthlens.llm.packing import pack_best_fit, pack_wide_rows
from hearthlens.llm.quality import fit_quality_rules
from hearthlens.llm.resampling import HashedFeatures, importance_resample
from hearthlens.llm.sanitisation import TERM_KIND, sanitise
from hearthlens.llm.tokens import token_pieces
from hearthlens.llm.toxicity import ToxicityModel, fit_toxicity
from hearthlens.llm.vector_search import nearest_neighbours
from hearthlens.llm.vectors import select_finite_vectors
from hearthlens.llm.whitening import fit_whitening
from hearthlens.workspace import materialize, ensure_min_partitions

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
LANGUAGE_MODEL_ORDER = 2
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_ORDER = ["doc_id", "piece", "ids_crc32"]
# Phrases whose exact matches are counted and located in the licence report.
COUNTED_PHRASES = ("mit license", "apache license", "general public license")
RESAMPLING_FEATURES = HashedFeatures(shortest=1, longest=1, buckets=10_000)
RESAMPLED_PERCENT = 10
RESAMPLING_MIN_WORDS = 20
RESAMPLING_SEED = 2024
QUERY_ID_STEP = 20
NEIGHBOURS = 20
GRID_STEPS_PER_UNIT = 256
WHITENED_COMPONENTS = 4


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with at least one partition per core."""
    return ensure_min_partitions(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Flag rows in the held-out fold. Folds use a checksum of ``doc_id``, so they are stable as the corpus changes."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, held_out: Column
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)


def _classify_scores(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's PII, and locate the terms that could reveal it."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_spans = f"filter(spans, s -> s.kind <> '{TERM_KIND}')"
    return sanitise(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind.name}'))) AS n_{kind.name}"
            for kind in PII_ENTITY_KINDS
        ),
        f"sha2({format_spans(pii_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 75% of their five-word shingles into connected components."""
    return near_duplicate_components(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a rule ensemble trained on four fifths of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_quality_rules(docs, _read_training_labels(spark, data_dir, held_out))
    return _classify_scores(model.score(docs), held_out, QUALITY_THRESHOLD)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_toxicity(docs, _read_training_labels(spark, data_dir, _in_fold(3, 1)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its most toxic window."""
    scores = toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _classify_scores(scores, _in_fold(3, 1), TOXICITY_THRESHOLD)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences mentioned in each document, and locate the exact matches of three common ones."""

    def format_labels(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    exact_matches = F.filter(
        "matches",
        lambda match: (match.edits == 0) & match.phrase.isin(*COUNTED_PHRASES),
    )
    notices_df = find_notices(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumn("exact", exact_matches)
    return notices_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(exact)) AS n_base",
        "array_min(exact.word) AS first_word",
        "array_max(exact.word) AS last_word",
        f"{format_labels('exact')} AS base_labels",
        f"{format_labels('matches')} AS labels",
        "nvl(array_max(matches.similarity), 0D) AS score",
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def _cycle_source_weights(sources: Sequence[Source]) -> dict[Source, float]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def mix_by_words(docs: DataFrame) -> DataFrame:
    """Build a mix with the same word count as ``docs``, cycling through source weights 5, 2 and 1."""
    sizes_df = docs.select(
        "doc_id",
        "source",
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("size"),
    )
    return mix_sources(sizes_df, _cycle_source_weights)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contribution to a mix that cycles through source weights 5, 2 and 1."""
    return mix_by_words(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_sizes[0] AS source_size",
        "targets[0] AS target",
        "taken",
        "copies",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = LANGUAGE_MODEL_ORDER
) -> DataFrame:
    """Score every document with a Katz backoff model trained on six sevenths of them, and with a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(7, 2)
    model = KatzModel.fit(docs.where(~held_out), order)
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def _pieces_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return token_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_TEXT).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's token ids, checksum and packed position. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return pack_wide_rows(
        _pieces_with_checksums(docs, tokenizer_dir), SEQUENCE_TOKENS, PIECE_ORDER
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise and pack all documents into 2,048-token sequences, returning each piece's position and checksum."""
    pieces = _pieces_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_best_fit(pieces.drop("ids"), SEQUENCE_TOKENS, PIECE_ORDER)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with a cosine similarity of at least 0.9 into connected components."""
    return embedding_duplicate_components(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unigram importance weight against the benchmark, and sample 10% of the longer ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    options = {
        "features": RESAMPLING_FEATURES,
        "min_words": RESAMPLING_MIN_WORDS,
        "seed": RESAMPLING_SEED,
    }
    return importance_resample(docs, target, RESAMPLED_PERCENT, **options).drop(
        "n_words"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector whose id is a multiple of 20, find the top 20 other vectors by inner product."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(
        embeddings.where(f"vec_id % {QUERY_ID_STEP} = 0"), embeddings, NEIGHBOURS
    )


def _scaled_squared_distance(train_df: DataFrame, num_rows: int) -> str:
    """Build SQL for an integer ``vector``'s squared distance from the mean of ``train_df``, times ``num_rows ** 2``.

    The result is an integer and is computed exactly. It is null on 64-bit overflow.
    """
    sums_df = (
        train_df.selectExpr("posexplode(vector)")
        .groupBy("pos")
        .agg(F.expr("try_sum(try_cast(col AS long))"))
    )
    sum_literals = ", ".join(
        "NULL" if total is None else f"{total}L"
        for _, total in sorted(sums_df.collect())
    )
    diff_lambda = f"(x, total) -> try_subtract(try_multiply({num_rows}L, try_cast(x AS long)), total)"
    diffs_expr = (
        f"zip_with(vector, CAST(array({sum_literals}) AS array<long>), {diff_lambda})"
    )
    return f"aggregate({diffs_expr}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"


def whiten_on_grid(embeddings: DataFrame) -> DataFrame:
    """Floor vectors to steps of 1/256, fit whitening on the distinct ones, and return each row's top 4 components."""
    vectors = select_finite_vectors(embeddings, "vec_id", "embedding")
    quantise_expr = (
        f"transform(vector, entry -> double(floor({GRID_STEPS_PER_UNIT}D * entry)))"
    )
    padding_expr = f"array_repeat(0D, {vectors.selectExpr('nvl(max(size(vector)), 0)').first()[0]} - size(vector))"
    quantised_df = vectors.selectExpr(
        "vec_id", f"{quantise_expr} || {padding_expr} AS embedding"
    )
    distinct_df = materialize(quantised_df.select("embedding").distinct())
    model = fit_whitening(distinct_df, WHITENED_COMPONENTS)
    distance = _scaled_squared_distance(distinct_df.toDF("vector"), model.rows)
    whitened_df = model.with_whitened(quantised_df.toDF("vec_id", "vector")).withColumn(
        "deviation", F.expr(distance)
    )
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(model.identity_error(distinct_df)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every embedding onto the top four principal components, scaled to unit variance."""
    return whiten_on_grid(read_corpus_table(spark, data_dir, "embeddings"))
