"""Shared helpers for embedding operators: vector validation, sampling, matrix conversion and normalisation."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.binary_codes import rescale_vectors

# Spark orders NaN above infinity, so the upper bound excludes both.
_IS_FINITE = (
    "size(array_compact(vector)) = size(vector)"
    " AND nvl(array_max(vector) < double('inf') AND array_min(vector) > double('-inf'), true)"
)


def select_finite_vectors(
    embeddings: DataFrame, id_col: str | None, vector_col: str
) -> DataFrame:
    """Select ``vector``, and ``vec_id`` if ``id_col`` is given, from rows whose vector is non-null and finite.

    Float arrays keep their type, which halves the shuffle size. Any other numeric type is cast to double.
    """
    df = embeddings.select(
        *([embeddings[id_col].cast("long").alias("vec_id")] if id_col else []),
        embeddings[vector_col].alias("vector"),
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", df["vector"].cast("array<double>"))
    return df.where(f"vector IS NOT NULL AND {_IS_FINITE}")


def sample_rows(
    df: DataFrame, key_col: str, num_rows: int, max_rows: int, seed: int
) -> pa.Table:
    """Sample at most ``max_rows`` of the ``num_rows`` rows by hashing the unique ``key_col``.

    Only slightly more than ``max_rows`` rows are collected to the driver.
    """
    fraction = (max_rows + 4 * math.sqrt(max_rows) + 10) / max(num_rows, 1)
    hashed = df.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(seed), key_col), F.lit(2**53)) / 2**53
    )
    return (
        hashed.where(F.col("draw") < fraction)
        .toArrow()
        .sort_by("draw")
        .slice(0, max_rows)
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding or truncating each to ``dimensions``."""
    lengths = np.asarray(pc.list_value_length(vectors))
    values = np.asarray(pc.list_flatten(vectors))
    if (lengths == dimensions).all():
        return values.reshape(len(lengths), dimensions).astype(np.float64)
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows of any magnitude to unit L2 norm. All-zero rows are left unchanged."""
    vectors = rescale_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=vectors, where=norms > 0)
