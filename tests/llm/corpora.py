"""Small synthetic corpora and pure Python reference implementations shared by the operator tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlens.workspace import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest",
    "score",
    "kept",
    "component_id",
    "row",
    "copies",
    "pattern",
    "count",
    "spans",
    "key",
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    syllables = ("ba", "te", "ri", "lo", "mu", "sé", "ka", "no")
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    words = ("".join(syllables[int(digit)] for digit in f"{rank:o}") for rank in ranks)
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts, with extra columns to expose name collisions."""
    return add_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def create_embeddings_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, list | None]],
    element_type: str = "double",
) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and vectors, with extra columns to expose name collisions."""
    df = create_small_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)
    return add_conflicting_columns(df).withColumns(
        {name: F.lit("other") for name in ("vector", "rank", "tile", "whitened")}
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
