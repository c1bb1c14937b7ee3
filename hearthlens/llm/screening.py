"""Find candidate vector pairs whose cosine similarity may reach a threshold, using only their quantised codes.

An estimate needs the 1-bit code of one vector and the 8-bit code of the other. The larger 8-bit code is shuffled once,
to the vector's nearest (``home``) cell, as the index side (``RESIDENT``). Only the 1-bit code is replicated to every
probed cell, as the probe side (``VISITOR``). Codes that a batch sends to the same task are packed together.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hearthlens.llm.binary_codes import code_dtype, error_bounds, estimate_cosines
from hearthlens.llm.cells import RESIDENT, VISITOR, Cells, Tiles
from hearthlens.llm.corpus import Columns
from hearthlens.llm.inverted_lists import row_slices
from hearthlens.operators.arrays import run_starts

PACKET_SCHEMA = "lot int, side tinyint, records binary"

# A *patch* is a bounded subset of a tile's candidate pairs. ``partners`` is null for index-side rows. For probe-side
# rows it is a bitmap with one bit per index-side row in the patch, ordered by ``vector_no``.
PATCH_SCHEMA = "tile long, patch int, vector_no long, partners binary"

_CODE_FIELDS = {RESIDENT: ("query", "step"), VISITOR: ("signs", "factor")}


def read_records(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode a binary column into a single array of records."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


@dataclass(frozen=True)
class CandidateScreener:
    """Executor-side screening of fixed-dimension vectors. Tiles are assigned round-robin to ``lots`` partitions."""

    dimensions: int
    cells: Cells
    tiles: Tiles
    lots: int
    threshold: float
    confidence: float
    patch_rows: int

    def _layout(self, side: int) -> np.dtype:
        """Return the record dtype: the tile's index in its partition (``place``) and the fields this side needs."""
        full_dtype = code_dtype(self.dimensions)
        code_fields = [(name, full_dtype[name]) for name in _CODE_FIELDS[side]]
        return np.dtype(
            [("place", "<u2"), ("vector_no", "<i8"), ("home", "<i4"), *code_fields]
        )

    def _packets(
        self, side: int, vector_ids: np.ndarray, codes: np.ndarray, cells: np.ndarray
    ) -> Columns:
        probe_idx, tile = self.tiles.of(
            side, cells.ravel(), vector_ids.repeat(cells.shape[1])
        )
        order = np.argsort(tile % self.lots, kind="stable")
        row, (tile_idx, partition) = probe_idx[order] // cells.shape[1], np.divmod(
            tile[order], self.lots
        )
        records = np.empty(len(row), self._layout(side))
        records["place"], records["vector_no"], records["home"] = (
            tile_idx,
            vector_ids[row],
            cells[row, 0],
        )
        for name in _CODE_FIELDS[side]:
            records[name] = codes[name][row]
        starts = run_starts(partition)
        packed = [group.tobytes() for group in np.split(records, starts[1:])]
        return {
            "lot": partition[starts],
            "side": np.full(len(starts), side),
            "records": packed,
        }

    def route(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Pack rows of ``vector_no`` and ``code`` into per-partition ``PACKET_SCHEMA`` rows."""
        vector_ids = batch["vector_no"].to_numpy()
        codes = read_records(batch["code"], code_dtype(self.dimensions))
        for rows in row_slices(
            len(batch),
            self.cells.probes * self.tiles.most_blocks * codes.itemsize // 64,
        ):
            probed_cells = self.cells.visited(codes["query"][rows])
            yield self._packets(
                RESIDENT, vector_ids[rows], codes[rows], probed_cells[:, :1]
            )
            yield self._packets(VISITOR, vector_ids[rows], codes[rows], probed_cells)

    def _doubts(
        self, probes: np.ndarray, indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the probe vectors that have a candidate pair, each with a bitmap over the indexed vectors.

        Vectors that probe each other's home cells are compared twice. To deduplicate, the pair is kept only where the
        probe vector has the smaller id.
        """
        min_estimates = self.threshold - error_bounds(
            probes, self.threshold, self.confidence
        )
        pair_mask = estimate_cosines(probes, indexed) >= min_estimates[:, None].astype(
            np.float32
        )
        pair_mask &= probes["vector_no"][:, None] != indexed["vector_no"].copy()
        probes, pair_mask = (
            probes[has_candidate := pair_mask.any(axis=1)],
            pair_mask[has_candidate],
        )

        matched = indexed[is_matched := pair_mask.any(axis=0)]
        home_cells, home_idx = np.unique(probes["home"], return_inverse=True)
        matched_idx, probe_rank = np.nonzero(
            np.isin(reverse_cells := self.cells.visited(matched["query"]), home_cells)
        )
        is_mutual = np.zeros((len(home_cells), len(matched)), bool)
        is_mutual[
            np.searchsorted(home_cells, reverse_cells[matched_idx, probe_rank]),
            matched_idx,
        ] = True
        pair_mask[:, is_matched] &= ~is_mutual[home_idx] | (
            probes["vector_no"][:, None] < matched["vector_no"]
        )
        return probes["vector_no"][has_candidate := pair_mask.any(axis=1)], np.packbits(
            pair_mask[has_candidate], axis=1
        )

    def _tile_patches(
        self, tile: int, indexed: np.ndarray, probes: np.ndarray
    ) -> Iterator[Columns]:
        step = self.patch_rows
        candidates = (
            self._doubts(probes[start : start + step], indexed)
            for start in range(0, len(probes), step)
        )
        probe_ids, bitmaps = map(np.concatenate, zip(*candidates))
        for patch, start in enumerate(range(0, len(probe_ids), step)):
            pair_mask = np.unpackbits(
                bitmaps[start : start + step], axis=1, count=len(indexed)
            )
            matched_ids = indexed["vector_no"][is_matched := pair_mask.any(axis=0)]
            partners = [None] * len(matched_ids) + [
                row.tobytes() for row in np.packbits(pair_mask[:, is_matched], axis=1)
            ]
            key_columns = {
                "tile": np.full(len(partners), tile),
                "patch": np.full(len(partners), patch),
            }
            yield key_columns | {
                "vector_no": np.append(matched_ids, probe_ids[start : start + step]),
                "partners": partners,
            }

    def _by_place(self, packets: pa.Table, side: int) -> dict[int, np.ndarray]:
        records = read_records(
            packets["records"].filter(packets["side"].to_numpy() == side),
            self._layout(side),
        )
        records = records.take(np.lexsort((records["vector_no"], records["place"])))
        starts = run_starts(records["place"])
        return dict(
            zip(records["place"][starts].tolist(), np.split(records, starts[1:]))
        )

    def patches(self, packets: pa.Table) -> Iterator[Columns]:
        """Yield the candidate pairs from all packets of one partition as ``PATCH_SCHEMA`` rows.

        A pair is a candidate if its estimated cosine plus its error bound reaches the threshold.
        """
        indexed = self._by_place(packets, RESIDENT)
        probes = self._by_place(packets, VISITOR)
        partition = packets["lot"][0].as_py()
        for tile_idx in sorted(indexed.keys() & probes.keys()):
            yield from self._tile_patches(
                tile_idx * self.lots + partition, indexed[tile_idx], probes[tile_idx]
            )
