"""Means and covariances of the design terms for every fit, computed in a single pass over the data."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from hearthlens.models.dataset import Dataset, training_mask
from hearthlens.operators.arrays import Batch, sum_batches, to_matrix, to_vector
from hearthlens.settings import MAX_TERMS

# Variance below this fraction of the mean square is treated as rounding error.
_VARIANCE_TOLERANCE = 1e-12

# A term is collinear if earlier terms explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Moments:
    """The Gram matrix (sums of cross-products) of an intercept column followed by the terms, over a set of rows."""

    products: np.ndarray

    @property
    def count(self) -> float:
        """The number of rows."""
        return self.products[0, 0]

    @cached_property
    def mean(self) -> np.ndarray:
        """The mean of each term, or 0 if there are no rows."""
        return self.products[0, 1:] / max(self.count, 1)

    @cached_property
    def scatter(self) -> np.ndarray:
        """The scatter matrix of the centred terms. Entries for constant terms are exactly 0."""
        scatter = self.products[1:, 1:] - self.count * np.outer(self.mean, self.mean)
        has_variance = (
            np.diag(scatter) > _VARIANCE_TOLERANCE * np.diag(self.products)[1:]
        )
        return scatter * np.outer(has_variance, has_variance)

    @cached_property
    def deviation(self) -> np.ndarray:
        """The sample standard deviation of each term."""
        return np.sqrt(np.diag(self.scatter) / max(self.count - 1, 1))

    @cached_property
    def scaling(self) -> np.ndarray:
        """The factors that scale each term to unit standard deviation. Constant terms get 0, which drops them."""
        return safe_reciprocal(self.deviation)

    def independent_terms(self, candidate_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate terms that are neither constant nor a linear combination of earlier ones."""
        residual = (
            self.scatter * np.outer(self.scaling, self.scaling) / max(self.count - 1, 1)
        )
        is_independent = np.zeros(len(residual), dtype=bool)
        for term in np.flatnonzero(candidate_mask):
            if residual[term, term] > _COLLINEARITY_TOLERANCE:
                is_independent[term] = True
                residual -= np.outer(
                    residual[term], residual[term] / residual[term, term]
                )
        return is_independent


@dataclass(frozen=True)
class FoldMoments:
    """Moments aggregated by fold and class, which can be summed to get the moments of any fit's training set."""

    folds: np.ndarray
    products: np.ndarray

    def overall(self) -> Moments:
        """Return the moments of all rows."""
        return Moments(self.products.sum(axis=(0, 1)))

    def of_fit(self, held_out_fold: int, label: int | None = None) -> Moments:
        """Return the moments of the training rows for a held-out fold, optionally restricted to one class."""
        products_by_class = self.products[training_mask(self.folds, held_out_fold)].sum(
            axis=0
        )
        return Moments(
            products_by_class.sum(axis=0) if label is None else products_by_class[label]
        )


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return ``1 / value`` for positive values and 0 otherwise."""
    return np.divide(1, values, out=np.zeros_like(values), where=values > 0)


def add_intercept(terms: np.ndarray) -> np.ndarray:
    """Prepend a column of ones to the terms."""
    return np.column_stack([np.ones(len(terms)), terms])


def _check_term_limit(data: Dataset) -> None:
    if len(data.design.terms) > (limit := MAX_TERMS.of(data.rows.sparkSession)):
        raise ValueError(
            f"The predictors make more than {limit} terms; see {MAX_TERMS.name}."
        )


def correlation_matrix(data: Dataset) -> tuple[int, np.ndarray]:
    """Return the labelled row count and the correlation matrix of the terms followed by the label.

    Correlations with a constant column are 0.
    """
    _check_term_limit(data)
    design = data.design
    num_cols = len(data.design.terms) + 2

    def stack_terms_and_label(batch: Batch) -> np.ndarray:
        return np.column_stack(
            [design.expand(to_matrix(batch, "x")), to_vector(batch, "label")]
        )

    # Shift the data by one of its rows to avoid catastrophic cancellation when the mean is large and the variance small.
    first_row = data.labelled.orderBy("id").limit(1).toArrow()
    shift = stack_terms_and_label(first_row) if first_row.num_rows else 0

    def accumulate_products(batch: Batch, acc: np.ndarray) -> None:
        shifted = add_intercept(stack_terms_and_label(batch) - shift)
        acc += shifted.T @ shifted

    moments = Moments(
        sum_batches(data.labelled.drop("id"), (num_cols, num_cols), accumulate_products)
    )
    inverse_norms = safe_reciprocal(np.sqrt(np.diag(moments.scatter)))
    return int(moments.count), (
        moments.scatter * np.outer(inverse_norms, inverse_norms)
    ).clip(-1, 1)


def compute_fold_moments(
    data: Dataset, labelled_df: DataFrame | None = None
) -> FoldMoments:
    """Sum the labelled rows' term cross-products by fold and class. ``labelled_df`` may be a packed copy of those rows."""
    design = data.design
    folds = np.arange(-1 - data.folds, data.folds + 1)
    _check_term_limit(data)

    def accumulate_products(batch: Batch, acc: np.ndarray) -> None:
        terms = add_intercept(design.expand(to_matrix(batch, "x")))
        group_ids = 2 * (to_vector(batch, "fold") - folds[0]) + to_vector(
            batch, "label"
        )
        for group_id in np.unique(group_ids):
            group_terms = terms[group_ids == group_id]
            acc[divmod(group_id, 2)] += group_terms.T @ group_terms

    num_cols = len(design.terms) + 1
    source_df = data.labelled.drop("id") if labelled_df is None else labelled_df
    return FoldMoments(
        folds,
        sum_batches(
            source_df, (len(folds), 2, num_cols, num_cols), accumulate_products
        ),
    )
