"""NumPy reference implementations of the encoding, linear models and metrics, using model input derived in SQL."""

from functools import cache

import numpy as np
import pandas as pd

from hearthlens.plans.matrices import stratified_folds
from hearthlens.plans.matrices_sql import MODEL_INPUT
from hearthlens.plans.model_data import PredictorSet
from hearthlens.plans.preparation_sql import CATEGORY_LEVELS
from tests.builders import compute_f1, pairwise_auc
from tests.compare import run_sql


@cache
def encoded(
    data_dir: str, chosen: PredictorSet, split: str = "train"
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the design matrix and labels for a split's complete rows, indexed by ascending ``id``."""
    rows = run_sql(
        f"FROM ({MODEL_INPUT}) WHERE split = '{split}' AND {chosen.trains_on} ORDER BY id",
        data_dir,
    )
    rows, levels = (
        rows.to_pandas().set_index("id"),
        run_sql(CATEGORY_LEVELS, data_dir).to_pandas(),
    )
    terms = {}
    for name in chosen.predictors:
        if (feature_levels := levels[levels.feature == name]).empty:
            terms[name] = rows[name]
        terms |= {
            f"{name}={level}": rows[name] == level
            for level in feature_levels.sort_values("position").level[1:]
        }
    return pd.DataFrame(terms).astype(float), rows.pobre.to_numpy(float)


@cache
def folds_of(spark, data_dir: str) -> pd.Series:
    return stratified_folds(spark, data_dir).toPandas().set_index("id").fold


def standardize_terms(terms: pd.DataFrame, reference: pd.DataFrame) -> np.ndarray:
    return (
        ((terms - reference.mean()) / reference.std())
        .loc[:, reference.nunique() > 1]
        .to_numpy()
    )


def fit_elastic_net(
    x: np.ndarray, label: np.ndarray, alpha: float, penalty: float
) -> np.ndarray:
    """Fit the intercept and coefficients by damped Newton steps, approximating the lasso with a reweighted ridge."""
    x, weights = np.c_[np.ones(len(x)), x], np.full(x.shape[1] + 1, 0.01)
    for _ in range(60):
        p = np.tanh(x @ weights / 2) / 2 + 0.5
        ridge = (
            penalty
            * (1 - alpha + alpha / (np.abs(weights) + 1e-6))
            * (np.arange(len(weights)) > 0)
            + 1e-10
        )
        hessian = (x.T * p * (1 - p)) @ x / len(x) + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (p - label) / len(x) + ridge * weights)
        weights -= step / max(1, np.abs(step).max())
    return weights


def compute_metrics(label: np.ndarray, score: np.ndarray) -> dict[str, float]:
    thresholds = np.unique(score)[::-1]
    true_pos, predicted_pos = (
        (score[mask, None] >= thresholds).sum(axis=0)
        for mask in (label == 1, label >= 0)
    )
    return {
        "auc": pairwise_auc(label, score),
        "pr_auc": np.trapezoid(true_pos / predicted_pos, true_pos / label.sum()),
        "log_loss": -np.log(
            np.where(label == 1, score, 1 - score).clip(1e-15, 1 - 1e-15)
        ).mean(),
        "accuracy": ((score > 0.5) == label).mean(),
        "f1": compute_f1(label, score > 0.5),
    }


def cross_validate_elastic_net(
    spark, data_dir: str, chosen: PredictorSet, alpha: float, penalty: float
) -> pd.Series:
    """Return the elastic net's validation metrics, averaged over the stratified folds."""
    (terms, label), fold_metrics = encoded(data_dir, chosen), []
    for test in (
        folds_of(spark, data_dir)[terms.index].to_numpy() == fold
        for fold in range(1, 6)
    ):
        intercept, *coefs = fit_elastic_net(
            standardize_terms(terms[~test], terms[~test]), label[~test], alpha, penalty
        )
        log_odds = intercept + standardize_terms(terms[test], terms[~test]) @ coefs
        fold_metrics.append(
            compute_metrics(label[test], np.tanh(log_odds / 2) / 2 + 0.5)
        )
    return pd.DataFrame(fold_metrics).mean()


def squared_distances(queries: pd.DataFrame, examples: pd.DataFrame) -> np.ndarray:
    x_query = standardize_terms(queries, examples)
    x_train = standardize_terms(examples, examples)
    return (
        (x_query**2).sum(axis=1)[:, None]
        + (x_train**2).sum(axis=1)
        - 2 * x_query @ x_train.T
    ).round(7)
