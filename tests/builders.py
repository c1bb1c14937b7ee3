"""Builders for small synthetic tables, and other shared test helpers."""

import fnmatch
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from hearthlens.models.dataset import Dataset
from hearthlens.operators.arrays import to_matrix
from hearthlens.operators.encoding import Design
from hearthlens.settings import Setting
from hearthlens.sources.schemas import Schema, to_ddl
from hearthlens.workspace import materialize, create_small_df


@contextmanager
def configured(spark: SparkSession, setting: Setting, value: object) -> Iterator[None]:
    """Set a library setting for the duration of the block, and unset it on exit."""
    spark.conf.set(setting.name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(setting.name)


def table(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted columns with null."""
    return create_small_df(
        spark, [[row.get(name) for name in schema] for row in rows], to_ddl(schema)
    )


class SyntheticSample:
    """Encoded rows with a known signal, available as NumPy arrays and as a ``Dataset``. Fold 0 is unlabelled.

    The predictors are an amount, a ratio with many ties, a four-level categorical, a constant, and a
    collinear column equal to twice the ratio.
    """

    def __init__(
        self, spark: SparkSession, rows: int = 600, folds: int = 3, copies: int = 0
    ) -> None:
        rng = np.random.default_rng(rows)
        amount = rng.lognormal(12, 0.5, rows).round(-2)
        ratio = rng.integers(0, 7, rows) / 2
        self.x = np.column_stack(
            [amount, ratio, rng.integers(1, 5, rows), np.full(rows, 0.1), 2 * ratio]
        )
        self.x[:copies] = self.x[0]
        log_odds = (
            -2 * (np.log(self.x[:, 0]) - 12)
            + 0.8 * self.x[:, 1]
            + 1.5 * (self.x[:, 2] % 2)
            - 3
        )
        self.label = (rng.random(rows) < 1 / (1 + np.exp(-log_odds))).astype(int)
        self.fold = rng.integers(0, folds + 1, rows)
        self.ids = np.array([f"r{index:05d}" for index in range(rows)])
        self.design = Design.of(
            ["amount", "ratio", "kind", "constant", "twice"],
            {"kind": ["a", "b", "c", "d"]},
        )
        self.terms = self.design.expand(self.x)
        labels = [
            label if fold else None
            for label, fold in zip(self.label.tolist(), self.fold)
        ]
        records = zip(self.ids.tolist(), labels, self.fold.tolist(), self.x.tolist())
        df = create_small_df(
            spark, records, "id string, label int, fold int, x array<double>"
        )
        self.data = Dataset(materialize(df.repartition(3)), self.design, folds)

    @property
    def by_name(self) -> DataFrame:
        """The rows with a named column for each non-constant predictor."""
        return self.data.rows.selectExpr(
            "*",
            "x[0] AS amount",
            "x[1] AS ratio",
            "substr('abcd', int(x[2]), 1) AS kind",
            "x[4] AS twice",
        )

    def fitted(self, holdout_fold: int) -> np.ndarray:
        """Return a boolean mask of the training rows when ``holdout_fold`` is held out."""
        return (self.fold > 0) & (self.fold != holdout_fold)


def collect_score_matrix(scores: DataFrame) -> np.ndarray:
    """Collect the ``scores`` column as a matrix, sorted by ``id``."""
    return to_matrix(scores.toArrow().sort_by("id"), "scores")


def collect_score_vector(scores: DataFrame) -> np.ndarray:
    """Collect the ``score`` column as a vector, sorted by ``id``."""
    return scores.toArrow().sort_by("id")["score"].to_numpy()


def capture_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the IDs of the Spark jobs it triggers."""
    spark.sparkContext.setJobGroup(group_id := uuid.uuid4().hex, "counted")
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


def get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each of the local session's shuffle files, keyed by path."""
    files = (
        spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
        .mkString("\n")
        .splitlines()
    )
    sizes = {}
    for path in fnmatch.filter(files, "*shuffle_*.data"):
        # Spark may delete the shuffle files of finished jobs at any time.
        with suppress(FileNotFoundError):
            sizes[path] = os.path.getsize(path)
    return sizes


@contextmanager
def refusing_collected_trees(monkeypatch) -> Iterator[None]:
    """Fail if a DataFrame of tree nodes is collected to the driver within the block."""

    def add_guard(collect):
        def guarded_collect(df, *args):
            assert "left" not in df.columns
            return collect(df, *args)

        return guarded_collect

    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                ClassicDataFrame, name, add_guard(getattr(ClassicDataFrame, name))
            )
        yield


def pairwise_auc(label: np.ndarray, score: np.ndarray) -> float:
    """Compute the AUC by comparing every positive row with every negative row."""
    label = np.asarray(label)
    score = np.asarray(score)
    return (np.sign(score[label == 1, None] - score[label == 0]).mean() + 1) / 2


def compute_f1(label: np.ndarray, predicted: np.ndarray) -> float:
    """Compute the F1 score of the positive class."""
    return (
        2
        * np.sum((label == 1) & (predicted == 1))
        / (np.sum(label == 1) + np.sum(predicted == 1))
    )
