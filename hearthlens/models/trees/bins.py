"""Discretize each predictor into a bounded number of bins, whose edges are the candidate tree splits."""

from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, Row

from hearthlens.models.dataset import Dataset
from hearthlens.operators.arrays import Batch, to_matrix, with_array_column
from hearthlens.operators.encoding import DESIGN_SCHEMA, Design
from hearthlens.operators.quantiles import Histogram, compute_histograms
from hearthlens.workspace import materialize

DEFAULT_BINS = 256
MAX_BINS = np.iinfo(np.int16).max

BINS_SCHEMA = f"{DESIGN_SCHEMA}, edges array<array<double>>, typical array<int>"


@dataclass(frozen=True)
class Bins:
    """Per-predictor inclusive upper edges of all bins but the last, and the bin used for missing values.

    Categorical predictors are binned by level index. Missing values are imputed with the median or the mode.
    """

    design: Design
    edges: tuple[np.ndarray, ...]
    typical: tuple[int, ...]

    @property
    def widths(self) -> np.ndarray:
        """The number of bins of each predictor."""
        return np.array([len(edges) + 1 for edges in self.edges])

    def encode(self, batch: Batch) -> np.ndarray:
        """Return the bin codes for a batch of compact rows."""
        columns = zip(to_matrix(batch, "x").T, self.edges, self.typical)
        codes = [
            np.where(np.isnan(x), fill_bin, np.searchsorted(edges, x))
            for x, edges, fill_bin in columns
        ]
        return np.column_stack(codes).astype(np.int16)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace ``x`` with bin ``codes`` and add a ``key`` that seeds each row's random sampling."""
        binned_df = with_array_column(
            df, df.drop("x").columns, "codes", self.encode, "smallint"
        )
        return binned_df.selectExpr("*", "xxhash64(id) AS key")

    def as_row(self) -> tuple:
        """Serialize to a tuple matching ``BINS_SCHEMA``."""
        return (
            *self.design.as_row(),
            [edges.tolist() for edges in self.edges],
            self.typical,
        )

    @classmethod
    def from_row(cls, row: Row) -> "Bins":
        """Deserialize from a row matching ``BINS_SCHEMA``."""
        return cls(
            Design.from_row(row), tuple(map(np.array, row.edges)), tuple(row.typical)
        )

    def condition(self, predictor: int, bin_mask: np.ndarray) -> str:
        """Return a readable SQL predicate matching the rows whose bin is selected by ``bin_mask``."""
        name = self.design.predictors[predictor]
        edges = self.edges[predictor]
        if name in self.design.levels:
            levels = (
                level.replace("'", "''")
                for level in compress(self.design.levels[name], bin_mask[1:])
            )
            return name + " IN ('" + "', '".join(levels) + "')"
        if bin_mask[0]:
            return f"{name} <= {float(edges[bin_mask.sum() - 1])!r}"
        return f"{name} > {float(edges[-bin_mask.sum()])!r}"


@dataclass(frozen=True)
class BinnedData:
    """A dataset with bin ``codes`` in place of ``x``, and a ``key`` that seeds each row's random sampling."""

    rows: DataFrame
    bins: Bins
    labelled_rows: int

    @classmethod
    def of(cls, data: Dataset, bins: Bins) -> "BinnedData":
        """Bin a dataset using previously fitted bins."""
        binned_df = materialize(bins.apply(data.rows))
        return cls(binned_df, bins, binned_df.where("fold > 0").count())

    @property
    def labelled(self) -> DataFrame:
        """The labelled rows, with only the columns needed for training."""
        return self.rows.where("fold > 0").select("label", "fold", "key", "codes")


def _compute_bin_edges(histogram: Histogram, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values, reduced to roughly equal-weight bins if there are too many."""
    midpoints = (histogram.high[:-1] + histogram.low[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cdf = np.cumsum(histogram.weight) / histogram.weight.sum()
    return midpoints[
        np.unique(np.searchsorted(cdf[:-2], np.arange(1, max_bins) / max_bins))
    ]


def bin_rows(data: Dataset, max_bins: int = DEFAULT_BINS) -> BinnedData:
    """Fit and apply bins, using exact counts of the labelled rows so that they do not depend on partitioning.

    A numeric predictor with more than ``max_bins`` distinct values gets that many bins, of roughly equal weight.
    """
    if not 2 <= max_bins <= MAX_BINS:
        raise ValueError(f"max_bins must be from 2 to {MAX_BINS}.")
    design = data.design
    histograms = compute_histograms(
        data.labelled, [f"x[{index}]" for index in range(len(design.predictors))]
    )
    edges, fill_bins = [], []
    for name, histogram in zip(design.predictors, histograms):
        if name in design.levels:
            edges.append(np.arange(len(design.levels[name])) + 0.5)
            fill_mask = histogram.weight == histogram.weight.max(initial=0)
        else:
            edges.append(_compute_bin_edges(histogram, max_bins))
            fill_mask = 2 * np.cumsum(histogram.weight) >= histogram.weight.sum()
        fill_bins.append(
            int(
                np.searchsorted(edges[-1], histogram.low[fill_mask].min(initial=np.inf))
            )
        )
    bins = Bins(design, tuple(edges), tuple(fill_bins))
    binned_df = materialize(bins.apply(data.rows))
    return BinnedData(
        binned_df, bins, max(int(histogram.weight.sum()) for histogram in histograms)
    )
