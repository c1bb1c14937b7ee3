"""Serialize trees to and from tables with one row per tree and one array column per node attribute."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthlens.models.trees.nodes import Nodes, Trees
from hearthlens.operators.arrays import Batch, array_lengths, flatten, to_list_array

# The root comes first, and ``left`` indices are relative to it. Only leaves have a ``value``.
NODES_SCHEMA = (
    "predictor array<int>, threshold array<int>, left array<int>, value array<double>"
)

# An unpruned tree has about as many nodes as its data has cells, and Spark would convert arrays element by element.
# The packed form stores each attribute as one binary value with these dtypes. ``left`` then only flags the internal
# nodes, whose children follow in order.
PACKED_NODES_SCHEMA = "predictor binary, threshold binary, left binary, value binary"
_PACKED_DTYPES = {"predictor": "<i2", "threshold": "<i2", "left": "?", "value": "?"}


def to_node_columns(trees: Trees, values: np.ndarray) -> dict[str, pa.Array]:
    """Serialize trees to the columns of ``NODES_SCHEMA``, given one value per node."""
    order = np.argsort(trees.tree, kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(trees.tree)))
    local_indices = -offsets[trees.tree]
    local_indices[order] += np.arange(len(order))
    columns = {
        "predictor": trees.predictor.astype(np.int32),
        "threshold": trees.threshold,
        "left": local_indices[trees.left].astype(np.int32),
        "value": np.where(trees.is_leaf, values, 0.0),
    }
    return {
        name: to_list_array(column[order], offsets) for name, column in columns.items()
    }


def to_packed_columns(trees: Trees, votes: np.ndarray) -> dict[str, list[bytes]]:
    """Serialize trees grown level by level to the columns of ``PACKED_NODES_SCHEMA``, given each node's vote."""
    order = np.argsort(trees.tree, kind="stable")
    is_split = ~trees.is_leaf
    nodes_by_tree = np.split(order, np.cumsum(np.bincount(trees.tree))[:-1])
    columns = {
        "predictor": trees.predictor,
        "threshold": trees.threshold,
        "left": is_split,
        "value": votes & ~is_split,
    }
    downcast = {
        name: columns[name].astype(dtype) for name, dtype in _PACKED_DTYPES.items()
    }
    return {
        name: [column[nodes].tobytes() for nodes in nodes_by_tree]
        for name, column in downcast.items()
    }


class LoadedTrees(NamedTuple):
    """Trees deserialized from table rows, with their nodes concatenated."""

    roots: np.ndarray
    nodes: Nodes
    value: np.ndarray

    @classmethod
    def _of_packed(cls, batch: Batch) -> "LoadedTrees":
        predictor, threshold, is_split, votes = (
            np.frombuffer(b"".join(batch[name].to_pylist()), dtype)
            for name, dtype in _PACKED_DTYPES.items()
        )
        sizes = pc.binary_length(batch["left"]).to_numpy().astype(np.intp)
        left = np.arange(len(is_split))
        roots = np.cumsum(sizes) - sizes
        left[is_split] = np.delete(left, roots)[::2]
        return cls(roots, Nodes(predictor.astype(np.intp), threshold, left), votes)

    @classmethod
    def of(cls, batch: Batch) -> "LoadedTrees":
        """Deserialize trees from either schema, preserving row order."""
        if batch["left"].type in (pa.binary(), pa.large_binary()):
            return cls._of_packed(batch)
        sizes = array_lengths(batch, "left")
        roots = np.cumsum(sizes) - sizes
        predictor = flatten(batch, "predictor").astype(np.intp)
        left = flatten(batch, "left") + np.repeat(roots, sizes)
        return cls(
            roots,
            Nodes(predictor, flatten(batch, "threshold").astype(np.int16), left),
            flatten(batch, "value"),
        )
