"""Compute connected components by iteratively contracting edge blocks of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from spokewise.operators.joins import lookup
from spokewise.runtime import materialize

EDGES_PER_BLOCK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the bigint edges (``a``, ``b``) and its ``component``, the smallest connected node id.

    Each pass range-partitions the edges and contracts every component within a block to its smallest node.
    Nodes shared between blocks produce the edges for the next pass. A block contracts its part of a chain in one
    pass regardless of length, so few passes are needed when neighboring nodes have similar ids.
    """
    labels_by_pass = []
    partitioned_edges = edges.select("a", "b").repartitionByRange("a", "b")
    while True:
        block_roots = materialize(_contract_blocks(partitioned_edges, EDGES_PER_BLOCK))
        min_roots = block_roots.groupBy("node").agg(F.min("root").alias("component"))
        labels_by_pass.append(min_roots)
        conflicts = block_roots.join(min_roots, "node").filter(
            col("root") != col("component")
        )
        root_edges = materialize(
            conflicts.select(
                col("root").alias("a"), col("component").alias("b")
            ).distinct()
        )
        n_root_edges = root_edges.count()
        if n_root_edges == 0:
            break
        partitioned_edges = root_edges.repartitionByRange(
            1 + n_root_edges // EDGES_PER_BLOCK, "a", "b"
        )

    # Each pass labels the roots of the previous pass, so propagate the final labels in reverse order.
    labels = materialize(labels_by_pass.pop())
    for pass_labels in reversed(labels_by_pass):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("_final")
        )
        merged = lookup(pass_labels, final_labels, ["component"])
        labels = materialize(
            merged.select("node", coalesce("_final", "component").alias("component"))
        )
    return labels


def _contract_blocks(edges: DataFrame, block_size: int) -> DataFrame:
    """Return each ``node`` with its block-local ``root``, once per block that contains the node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(lowest_reachable, _iter_edge_blocks(batches, block_size))

    return edges.sortWithinPartitions("a", "b").mapInArrow(
        contract_partition, "node long, root long"
    )


def _iter_edge_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[np.ndarray]:
    """Regroup Arrow batches into arrays of about ``size`` edges."""
    pending, n_pending = [], 0
    for batch in batches:
        pending.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        n_pending += batch.num_rows
        if n_pending >= size:
            yield from np.array_split(np.concatenate(pending), n_pending // size)
            pending, n_pending = [], 0
    if n_pending:
        yield np.concatenate(pending)


def lowest_reachable(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node to the smallest node reachable within the block, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
