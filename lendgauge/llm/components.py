"""Distributed connected components, without loading the full graph into a single task or machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendgauge.llm.arrays import rebatch_by_key
from lendgauge.operators.frames import select_columns, aggregate_by
from lendgauge.operators.joins import salted_join
from lendgauge.session import checkpoint

EDGE_SCHEMA = "node bigint, parent bigint"

_EDGE_BATCH_SIZE = 2**19


class Forest:
    """Union-find over nodes sorted in ascending order and addressed by index. Each root is its tree's smallest node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self.roots = np.arange(len(nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each left node with the corresponding right node."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root."""
        parents = self._nodes[self.roots]
        return pa.record_batch({"node": self._nodes, "parent": parents}).filter(
            parents != self._nodes
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", _EDGE_BATCH_SIZE):
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        forest = Forest(nodes)
        forest.join(*endpoints.reshape(2, -1))
        yield forest.links()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node except the smallest in each component.

    `edges` has columns (node, parent) with parent < node. Two steps alternate until only star graphs remain: tasks
    merge each node's parents with union-find, then pointer jumping redirects every edge to its grandparent. The number
    of iterations is polylogarithmic in the size of the largest component. The children of a high-degree node are never
    collected in a single task.
    """
    while True:
        forest = checkpoint(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        min_parents = checkpoint(
            aggregate_by(
                forest,
                ["node"],
                component="min(parent)",
                forked="min(parent) != max(parent)",
            )
        )
        grandparents = select_columns(
            min_parents, parent="node", grandparent="component"
        )
        with_grandparents = checkpoint(
            salted_join(forest, grandparents, ["parent"], ["node"], "left")
        )
        unconverged_nodes = (
            min_parents.filter("forked")
            .select("node")
            .union(with_grandparents.dropna().select("node"))
        )
        if unconverged_nodes.count() == 0:
            return min_parents.drop("forked")
        edges = select_columns(
            with_grandparents, "node", parent="coalesce(grandparent, parent)"
        )
