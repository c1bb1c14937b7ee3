"""Feature selection for logistic regression, ranking terms by their z statistics."""

from collections.abc import Sequence

import numpy as np

from hearthlens.models.dataset import FINAL_FOLD, Dataset
from hearthlens.models.logistic import LogisticModels, LogisticSetting, fit_logistic


def recursive_feature_elimination(
    data: Dataset, subset_sizes: Sequence[int]
) -> tuple[list[str], LogisticModels]:
    """Return the term names in descending order of importance, and a model on the top terms for each subset size.

    Each fold's models use a ranking computed without that fold, so their held-out scores are free of leakage.
    The returned ranking, which the final models use, is by mean absolute z statistic across the folds.
    """
    full_models = fit_logistic(data, folds=data.validation_folds)
    importances = {
        fold: np.abs(z_by_setting[0, 1:])
        for fold, z_by_setting in full_models.z_statistics.items()
    }
    importances[FINAL_FOLD] = np.mean(list(importances.values()), axis=0)
    rankings = {
        fold: np.argsort(-values, kind="stable") for fold, values in importances.items()
    }

    selected_terms = np.unique(
        [ranking[: max(subset_sizes)] for ranking in rankings.values()]
    )
    settings = [
        LogisticSetting(
            terms={
                fold: np.searchsorted(selected_terms, ranking[:size])
                for fold, ranking in rankings.items()
            }
        )
        for size in subset_sizes
    ]
    models = fit_logistic(data.with_design(data.design.only(selected_terms)), settings)
    return [data.design.term_names[term] for term in rankings[FINAL_FOLD]], models
