"""The encoded dataset shared by all models, and its cross-validation splits."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from hearthlens.operators.encoding import Design

# The fold assigned to unlabelled rows. Holding it out trains on every labelled row, so it also identifies the final fit.
FINAL_FOLD = 0

# The columns that identify a row in a table of scores.
ROW_COLUMNS = ("id", "label", "fold")


@dataclass(frozen=True)
class Dataset:
    """Rows of ``id``, ``label``, ``fold`` and ``x``, the compact feature encoding defined by ``design``.

    Labelled rows have folds from 1 to ``folds`` and no missing predictors, unless a model documents otherwise.
    Each fit holds out one fold, trains on the remaining labelled rows and scores the held-out rows.
    A synthetic row belongs to a single fit and is never scored; see ``synthetic_fold``.
    """

    rows: DataFrame
    design: Design
    folds: int

    @property
    def labelled(self) -> DataFrame:
        """The labelled rows, which are used for training."""
        return self.rows.where(f"fold != {FINAL_FOLD}")

    @property
    def validation_folds(self) -> range:
        """The folds to hold out for cross-validation."""
        return range(1, self.folds + 1)

    @property
    def all_folds(self) -> range:
        """The folds to hold out for cross-validation and the final fit."""
        return range(self.folds + 1)

    def with_design(self, design: Design) -> "Dataset":
        """Return a copy that uses the given design, which must have the same predictors."""
        return replace(self, design=design)


def synthetic_fold(held_out_expr: str) -> str:
    """Return a SQL expression for the fold of a synthetic row generated for the fit that holds out the given fold."""
    return f"-1 - {held_out_expr}"


def training_mask(fold_ids: np.ndarray, held_out_fold: int) -> np.ndarray:
    """Return a boolean mask of the training rows for the given held-out fold."""
    return ((fold_ids > FINAL_FOLD) & (fold_ids != held_out_fold)) | (
        fold_ids == -1 - held_out_fold
    )


def class_sizes(labelled_df: DataFrame, folds: Iterable[int]) -> dict[int, list[int]]:
    """Count the real (non-synthetic) negative and positive training rows for each held-out fold in ``folds``."""
    counts = labelled_df.groupBy("fold", "label").count().collect()
    return {
        held_out_fold: [
            sum(
                n
                for fold, label, n in counts
                if fold != held_out_fold and label == class_label
            )
            for class_label in (0, 1)
        ]
        for held_out_fold in folds
    }


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))
