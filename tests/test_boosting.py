"""Test boosting against a sequential reference implementation and for invariance to how the work is partitioned."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hearthlens.models.trees import blocks, splitting
from hearthlens.models.trees.bins import bin_rows
from hearthlens.models.trees.early_stopping import find_stopping_round
from hearthlens.models.trees.nodes import GrowthRule
from tests import plain_trees
from tests.builders import SyntheticSample

FOLDS = [1, 2, 3]


@pytest.fixture(scope="module")
def sample(spark):
    """Return a synthetic sample in which a third of the rows have identical predictor values."""
    return SyntheticSample(spark, rows=600, copies=200)


@pytest.fixture(scope="module")
def binned(sample):
    return bin_rows(sample.data, max_bins=32)


@pytest.fixture(scope="module")
def table(binned):
    return plain_trees.Table.of(binned)


def test_growing_wide_level_in_batches_gives_same_trees(binned, table, monkeypatch):
    def compute_leaf_sums():
        rule = GrowthRule(np.array([9, 3]), np.ones(2), np.zeros(2))
        tree_idx, row_idx = np.divmod(np.arange(2 * len(table.codes)), len(table.codes))
        search = splitting.SplitSearch(
            table.codes, table.codes.T, binned.bins.widths, np.arange(5), rule
        )
        trees = search.grow(
            splitting.Draws(tree_idx, row_idx, 1 + 1j * table.label[row_idx])
        )
        return trees.sums[trees.leaves(table.codes, row_idx, tree_idx)]

    expected = compute_leaf_sums()
    monkeypatch.setattr(splitting, "BINS_AT_ONCE", 1)
    np.testing.assert_array_equal(compute_leaf_sums(), expected)


@pytest.mark.parametrize(
    "curve, expected",
    [
        ([1, 2, 3], None),
        ([1, 2, 2, 2], 4),
        ([3, 1, 4, 1, 2, 9], 5),
        ([None, None, None], 3),
    ],
)
def test_early_stopping_patience_resets_only_on_strict_improvement(curve, expected):
    assert find_stopping_round(curve, patience=2) == expected
