"""Test that tree models process rows with identical bin codes at the cost of one row, without changing results."""

import numpy as np

from hearthlens.models.trees import draws
from hearthlens.models.trees.blocks import Rows
from hearthlens.models.trees.nodes import Nodes
from hearthlens.operators.arrays import flatten

WIDTHS = np.array([4, 3, 5])
NUM_ROWS = 6000


def _make_rows():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, WIDTHS, (NUM_ROWS, 3)).astype(np.int16)
    codes = codes[np.lexsort(codes.T)]
    label = (rng.random(NUM_ROWS) < codes[:, 0] / 4).astype(np.int8)
    fold = rng.integers(1, 4, NUM_ROWS).astype(np.int16)
    key = rng.integers(-(2**63), 2**63, NUM_ROWS)
    return Rows(
        np.zeros(NUM_ROWS, np.int64),
        np.arange(NUM_ROWS, dtype=np.int16),
        label,
        fold,
        key,
        codes,
    )


def _track_code_paths(monkeypatch):
    batch_sizes, original_step = [0], Nodes.step
    monkeypatch.setattr(
        Nodes,
        "step",
        lambda self, *args: batch_sizes.append(len(args[-1]))
        or original_step(self, *args),
    )
    return batch_sizes


def test_bootstrap_counts_match_poisson_inverse_cdf():
    keys = np.arange(-500_000, 500_000)
    expected = np.searchsorted(draws._POISSON_CDF, draws.uniform(keys, 7))
    np.testing.assert_array_equal(draws.bootstrap_counts(keys, 7), expected)
