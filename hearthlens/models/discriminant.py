"""Linear and quadratic discriminant analysis, using one pass for the class moments of all folds and one to score."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthlens.models.dataset import ROW_COLUMNS, Dataset, sigmoid
from hearthlens.models.moments import Moments, compute_fold_moments, safe_reciprocal
from hearthlens.operators.arrays import Batch, to_matrix, to_vector, with_array_column

# Within-class variance below this threshold, along any direction of the standardized terms, is treated as zero.
_MIN_VARIANCE = 1e-9


class _ClassGaussian(NamedTuple):
    """A class's log posterior, up to a shared constant: ``offset - |(terms - mean) @ whitening|^2 / 2``."""

    mean: np.ndarray
    whitening: np.ndarray
    offset: float

    def log_posterior(self, terms: np.ndarray) -> np.ndarray:
        whitened = (terms - self.mean) @ self.whitening
        return self.offset - np.vecdot(whitened, whitened) / 2


def _log_class_count(moments: Moments) -> float:
    return np.log(moments.count) if moments.count else -np.inf


def _fit_lda(classes: list[Moments]) -> list[_ClassGaussian] | None:
    row_count = sum(moments.count for moments in classes)
    if not row_count:
        return None
    pooled_covariance = sum(moments.scatter for moments in classes) / max(
        row_count - 2, 1
    )
    scaling = safe_reciprocal(np.sqrt(np.diag(pooled_covariance)))
    eigenvalues, eigenvectors = np.linalg.eigh(
        pooled_covariance * np.outer(scaling, scaling)
    )
    has_variance = eigenvalues > _MIN_VARIANCE
    whitening = (
        scaling[:, None]
        * eigenvectors[:, has_variance]
        / np.sqrt(eigenvalues[has_variance])
    )
    return [
        _ClassGaussian(moments.mean, whitening, _log_class_count(moments))
        for moments in classes
    ]


def _fit_qda(classes: list[Moments], ridge: float) -> list[_ClassGaussian] | None:
    if min(moments.count for moments in classes) < 2:
        return None
    scaling = Moments(sum(moments.products for moments in classes)).scaling
    gaussians = []
    for moments in classes:
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments.scatter * np.outer(scaling, scaling) / (moments.count - 1)
        )
        whitening = scaling[:, None] * eigenvectors / np.sqrt(eigenvalues + ridge)
        gaussians.append(
            _ClassGaussian(
                moments.mean,
                whitening,
                _log_class_count(moments) - np.log(eigenvalues + ridge).sum() / 2,
            )
        )
    return gaussians


def _predict_posteriors(
    data: Dataset, fit_fn: Callable[[list[Moments]], list[_ClassGaussian] | None]
) -> DataFrame:
    fold_moments = compute_fold_moments(data)
    design = data.design
    models = {
        fold: fit_fn([fold_moments.of_fit(fold, label) for label in (0, 1)])
        for fold in data.all_folds
    }

    def predict_batch(batch: Batch) -> np.ndarray:
        terms = design.expand(to_matrix(batch, "x"))
        fold_ids = to_vector(batch, "fold")
        log_odds = np.full(len(terms), np.nan)
        for held_out_fold, gaussians in models.items():
            if gaussians:
                negative, positive = (
                    gaussian.log_posterior(terms[fold_ids == held_out_fold])
                    for gaussian in gaussians
                )
                log_odds[fold_ids == held_out_fold] = positive - negative
        return sigmoid(log_odds)[:, None]

    return with_array_column(
        data.rows.where("fold >= 0"), ROW_COLUMNS, "scores", predict_batch
    )


def linear_discriminant_scores(data: Dataset) -> DataFrame:
    """Return out-of-fold LDA posteriors, using a pooled covariance. Zero-variance directions are ignored."""
    return _predict_posteriors(data, _fit_lda)


def quadratic_discriminant_scores(data: Dataset, ridge: float = 0.01) -> DataFrame:
    """Return out-of-fold QDA posteriors, using per-class covariances, or NaN if a class has fewer than two rows.

    Indicator variables make the covariances singular, so ``ridge`` is added to the variance of each standardized term.
    """
    return _predict_posteriors(data, lambda classes: _fit_qda(classes, ridge))
