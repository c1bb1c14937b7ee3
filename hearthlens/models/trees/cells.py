"""Group rows with identical bin codes into *cells*. No split can separate them, so each cell is routed only once."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.operators.joins import prepare_lookup_table
from hearthlens.workspace import materialize, get_parallelism

# Approximate upper bound on the rows sorted in one task.
_ROWS_PER_TASK = 2**19

# A cell's bin codes take about as much memory as this many narrow rows.
_CELL_COST = 4


def cluster_by_cell(df: DataFrame, approx_rows: int) -> DataFrame:
    """Repartition and sort binned rows so that each cell is contiguous. A skewed cell spans several partitions."""
    num_partitions = max(get_parallelism(df), approx_rows // _ROWS_PER_TASK)
    cell_hash = F.xxhash64("codes")
    return df.repartitionByRange(num_partitions, cell_hash, "key").sortWithinPartitions(
        cell_hash
    )


def score_distinct_cells(
    df: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Score each distinct cell once, then join the ``score`` back to every row in place of its bin codes."""
    rows = materialize(df.drop("key").withColumnRenamed("codes", "cell"))
    cells = (
        rows.select("cell")
        .distinct()
        .selectExpr("cell", "0 AS label", "0 AS fold", "0L AS key", "cell AS codes")
    )
    return rows.join(
        prepare_lookup_table(score_fn(cells).select("cell", "score"), _CELL_COST),
        "cell",
    ).drop("cell")


class Cells(NamedTuple):
    """Runs of consecutive rows with identical ``codes``. Row order affects the runs, but not the results."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> "Cells":
        """Run-length encode a non-empty matrix of bin codes."""
        starts = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]).any(axis=1)))
        return cls(
            codes.take(starts, axis=0), starts, np.diff(starts, append=len(codes))
        )

    @classmethod
    def among(cls, codes: np.ndarray) -> tuple[np.ndarray, "Cells"]:
        """Return a sort order that makes each cell contiguous, and the runs in that order."""
        order = np.lexsort(codes.T)
        return order, cls.of(codes.take(order, axis=0))

    @property
    def of_rows(self) -> np.ndarray:
        """The cell index of each row."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def rows(self, cells: np.ndarray) -> np.ndarray:
        """Return the concatenated row indices of the given cells."""
        sizes = self.sizes[cells]
        return np.repeat(
            self.starts[cells] - np.cumsum(sizes) + sizes, sizes
        ) + np.arange(sizes.sum())
