"""PCA whitening of embeddings: centre them, project onto the top principal components and scale to unit variance.

The components are computed by bidiagonalising the centred rows, which avoids aggregating a full covariance matrix
and the loss of precision that comes from squaring the data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthlens.llm.bidiagonal import ZERO_TOLERANCE, truncated_svd
from hearthlens.llm.corpus import limit_arrow_batch_bytes
from hearthlens.llm.vectors import select_finite_vectors, to_padded_matrix
from hearthlens.operators.arrays import packed, sum_batches, with_array_column
from hearthlens.sources.model_store import read_summary
from hearthlens.sources.sinks import write_table
from hearthlens.workspace import get_parallelism, create_small_df

# Target number of vector elements per task in each pass. Tasks are smaller if cores would otherwise be idle.
ELEMENTS_PER_TASK = 2**24

_SUMMARY_SCHEMA = "rows long, mean array<double>, components array<double>, deviations array<double>, explained array<double>"


@dataclass(frozen=True)
class Whitening:
    """A whitening model: the training row count, the mean and unit-norm ``components`` in descending order of variance.

    ``deviations`` holds the population standard deviation (divisor ``rows``) along each component, and ``explained``
    the explained variance ratios. Signs are normalised so that each component's largest-magnitude entry is positive.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one, so that new vectors can be whitened into the same space."""
        summary = (
            self.rows,
            self.mean,
            self.components.ravel(),
            self.deviations,
            self.explained,
        )
        write_table(
            create_small_df(spark, [summary], _SUMMARY_SCHEMA), f"{path}/summary"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model."""
        row_count, *arrays = read_summary(spark, path)
        mean, components, std_devs, variance_ratios = map(np.array, arrays)
        return cls(
            row_count,
            mean,
            components.reshape(len(std_devs), len(mean)),
            std_devs,
            variance_ratios,
        )

    def apply(self, batch: pa.RecordBatch) -> np.ndarray:
        """Whiten the ``vector`` column of an Arrow batch."""
        centred = to_padded_matrix(batch["vector"], len(self.mean)) - self.mean
        return np.einsum("rd,cd->rc", centred, self.components) / self.deviations

    def with_whitened(self, df: DataFrame) -> DataFrame:
        """Add a ``whitened`` column. The ``vector`` column must contain only finite values."""
        limit_arrow_batch_bytes(df.sparkSession)
        return with_array_column(df, df.columns, "whitened", self.apply)

    def transform(
        self,
        embeddings_df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return ``vec_id``, ``vector`` and ``whitened``, an array with one value per component, without a shuffle.

        Rows whose vector is null or contains a null or non-finite element are dropped. All others are kept, including
        duplicates and rows with a null id. Empty input gives an empty result, and other columns are ignored.
        """
        return self.with_whitened(
            select_finite_vectors(embeddings_df, id_col, vector_col)
        )

    def identity_error(
        self, embeddings_df: DataFrame, vector_col: str = "embedding"
    ) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        Returns 0 if there are no rows or no components.
        """
        vectors_df = select_finite_vectors(embeddings_df, None, vector_col)
        num_components = len(self.components)

        def accumulate_sums(batch: pa.RecordBatch, acc: np.ndarray) -> None:
            acc += np.append(len(batch), self.apply(batch).sum(axis=0))

        def accumulate_scatter(batch: pa.RecordBatch, acc: np.ndarray) -> None:
            centred = self.apply(batch) - column_sums / row_count
            acc += centred.T @ centred

        (row_count,), column_sums = np.split(
            sum_batches(vectors_df, [1 + num_components], accumulate_sums), [1]
        )
        if not (row_count and num_components):
            return 0.0
        return float(
            np.abs(
                sum_batches(
                    vectors_df, (num_components, num_components), accumulate_scatter
                )
                / row_count
                - np.eye(num_components)
            ).max()
        )


def fit_whitening(
    embeddings_df: DataFrame,
    num_components: int,
    vector_col: str = "embedding",
    seed: int = 0,
) -> Whitening:
    """Compute the mean and the top ``num_components`` principal components of all rows, to double precision.

    Rows whose vector is null or contains a null or non-finite element are excluded. Shorter or empty vectors are
    zero-padded, and duplicates are not removed. Zero-variance directions cannot be whitened and are dropped, so small,
    constant or empty inputs give fewer components or none. ``seed`` breaks ties between components of equal variance.
    Other columns are ignored.
    """
    if num_components < 1:
        raise ValueError("Ask for at least one component.")
    limit_arrow_batch_bytes(embeddings_df.sparkSession)
    vectors_df = select_finite_vectors(embeddings_df, None, vector_col)
    max_abs_expr = "nvl(max(greatest(array_max(vector), -array_min(vector))), 0)"
    row_count, num_dims, max_abs = vectors_df.selectExpr(
        "count(*)", "nvl(max(size(vector)), 0)", max_abs_expr
    ).first()
    if not max_abs:
        return Whitening(
            row_count,
            np.zeros(num_dims),
            np.empty((0, num_dims)),
            np.empty(0),
            np.empty(0),
        )
    # Scale rows by a power of two, which is exact, so that squaring them neither overflows nor underflows.
    _, exponent = math.frexp(max_abs)

    def scale_batch(batch: pa.RecordBatch) -> np.ndarray:
        return to_padded_matrix(batch["vector"], num_dims) / math.ldexp(0.5, exponent)

    def centre_batch(batch: pa.RecordBatch) -> np.ndarray:
        return scale_batch(batch) - mean

    def accumulate_sums(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        acc += scale_batch(batch).sum(axis=0)

    def accumulate_squares(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        acc += np.square(centre_batch(batch)).sum()

    num_partitions = max(
        get_parallelism(vectors_df), row_count * num_dims // ELEMENTS_PER_TASK
    )
    with packed(vectors_df.coalesce(num_partitions)) as packed_df:
        mean = sum_batches(packed_df, [num_dims], accumulate_sums) / row_count
        frobenius_norm = math.sqrt(sum_batches(packed_df, [1], accumulate_squares)[0])
        singular_values, components, _ = truncated_svd(
            packed_df, centre_batch, num_dims, frobenius_norm, num_components, seed
        )

    has_variance = singular_values > 100 * ZERO_TOLERANCE * (
        frobenius_norm + math.sqrt(row_count) * np.linalg.norm(mean)
    )
    singular_values, components = (
        singular_values[has_variance],
        components[has_variance],
    )
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    mean, std_devs = (
        np.ldexp(scaled, exponent - 1)
        for scaled in (mean, singular_values / math.sqrt(row_count))
    )
    return Whitening(
        row_count,
        mean,
        components * signs,
        std_devs,
        np.square(singular_values / (frobenius_norm or 1)),
    )
