"""Pipeline from raw documents to packed training sequences: toxicity filtering, deduplication, mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Stages never truncate
text and return an empty DataFrame for empty input. All stages except the last preserve every input column,
regardless of its name or null values.
"""

from collections.abc import Callable
from functools import partial
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from hearthlens.llm.exact_duplicates import exact_duplicate_groups
from hearthlens.llm.near_duplicates import near_duplicate_components
from hearthlens.llm.packing import assemble_sequences
from hearthlens.llm.queries import (
    TOXICITY_THRESHOLD,
    mix_by_words,
    pack_documents,
    read_corpus_table,
    toxicity_model,
)
from hearthlens.llm.selection import filter_documents, repeat_documents
from hearthlens.workspace import (
    fingerprint_paths,
    is_committed,
    new_scratch_path,
    path_exists,
    create_small_df,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a neural network trained on the labels in ``sf_dir``.

    Each row is scored on its own text, even if its id is null. Null and empty texts are kept, and duplicate rows are
    either all kept or all dropped.
    """
    return toxicity_model(spark, sf_dir).keep_clean(docs, TOXICITY_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the smallest id in each group.

    Null and empty texts form one group. Duplicate rows are kept at most once, and rows with a null id are dropped.
    """
    return filter_documents(docs, exact_duplicate_groups(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts never match and are kept. Duplicate rows are kept at most once, and rows with a null id are
    dropped.
    """
    return filter_documents(docs, near_duplicate_components(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting zero to three copies of each with the original id.

    A null source is treated as its own source, and duplicate rows count as separate documents. Rows with no words or
    a null id are dropped.
    """
    return repeat_documents(docs, mix_by_words(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk of each copy with its token ids, sequence and position.

    A null or empty text yields one chunk containing the end token id. Duplicate rows and rows with a null id are all
    packed.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def _load_or_create(
    spark: SparkSession, path: str, make: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, first writing it with ``make`` if no earlier run committed it.

    Partial output from a failed write is neither read nor deleted. The next attempt writes to ``path.2``, and so on.
    """
    candidates = chain([path], (f"{path}.{attempt}" for attempt in count(2)))
    path = next(
        candidate
        for candidate in candidates
        if is_committed(spark, candidate) or not path_exists(spark, candidate)
    )
    if not is_committed(spark, path):
        make().write.parquet(path)
    return spark.read.parquet(path)


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each to Parquet, and return the packed chunks.

    Stage outputs are written under ``output_dir`` (default: the shared scratch directory), followed by ``sequences``,
    which holds the token ids of each full training sequence. Rerunning with the same directory resumes after the last
    completed stage, or raises ``FileExistsError`` if the input tables have changed.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    fingerprint = fingerprint_paths(
        spark, [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    )
    if (
        _load_or_create(
            spark,
            f"{base_dir}/inputs",
            lambda: create_small_df(spark, [[fingerprint]], "files string"),
        )
        .first()
        .files
        != fingerprint
    ):
        raise FileExistsError(f"{base_dir} holds the stages of other inputs.")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _load_or_create(
            spark, f"{base_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    _load_or_create(spark, f"{base_dir}/sequences", partial(assemble_sequences, docs))
    return docs
