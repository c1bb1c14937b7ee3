"""A Bloom filter for pruning rows before a shuffle when only a few keys are relevant.

The filter grows with the number of keys from 8 MB to a cap of 128 MB, so it can always be broadcast. It has no false
negatives, and a false positive rate of about 1% for up to 80 million keys. With billions of keys it saturates and
matches everything. It must therefore be followed by an exact check.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds on the number of low-order hash bits used to index a 64-bit cell.
LEAST_ADDRESS_BITS = 20
MOST_ADDRESS_BITS = 24

# Each key sets three bits in its cell, selected by the 6-bit hash fields at these offsets above the address bits.
_HASH_BIT_OFFSETS = (0, 6, 12)

# The filter is rebuilt at a larger size if the fraction of set bits exceeds this ratio.
_MAX_FILL_RATIO = 0.2


def _build_filter_cells(hashes: DataFrame, address_bits: int) -> np.ndarray:
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {address_bits + offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )
    masks = hashes.selectExpr(
        f"int(hash & {2**address_bits - 1}) AS cell", f"{mask_expr} AS bits"
    )
    nonzero_cells = masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(2**address_bits, np.int64)
    for batch in nonzero_cells.to_batches():
        cells[batch["cell"].to_numpy()] = batch["bits"].to_numpy()
    return cells


def _doublings_needed(cells: np.ndarray) -> float:
    """Estimate how many times the filter must double in size to stay within ``_MAX_FILL_RATIO``.

    The fraction of unset bits decays exponentially with the number of keys.
    """
    unset_ratio = 1 - np.bitwise_count(cells.view(np.uint64)).mean() / 64
    return (
        math.log2(max(math.log(unset_ratio, 1 - _MAX_FILL_RATIO), 1))
        if unset_ratio
        else math.inf
    )


class BloomFilter:
    """A broadcast Bloom filter over the values of a 64-bit hash column. Lookups may return false positives."""

    def __init__(self, df: DataFrame, hash_col: Column):
        cells = _build_filter_cells(
            hashes := df.select(hash_col.alias("hash")), LEAST_ADDRESS_BITS
        )
        self._address_bits = math.ceil(
            min(LEAST_ADDRESS_BITS + _doublings_needed(cells), MOST_ADDRESS_BITS)
        )
        if self._address_bits > LEAST_ADDRESS_BITS:
            cells = _build_filter_cells(hashes, self._address_bits)
        self._cells = df.sparkSession.sparkContext.broadcast(cells)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that might be in the set."""
        cells = self._cells.value[hashes & (2**self._address_bits - 1)]
        high_bits = hashes >> self._address_bits
        return np.all(
            [cells >> (high_bits >> offset & 63) & 1 for offset in _HASH_BIT_OFFSETS],
            axis=0,
        )

    def condition(self, hash_col: Column) -> Column:
        """Return ``passes`` as a column predicate. Only the hashes are sent to the Python workers."""

        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.passes(hashes.to_numpy()))

        return F.arrow_udf(might_contain, "boolean")(hash_col)
