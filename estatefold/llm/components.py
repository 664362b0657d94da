"""Connected components of a graph that is spread over the cluster: distributed union-find.

Each task first joins the edges of its own partition with union-find, which leaves at most
one edge a node. Then rounds contract the graph: every node follows its neighbour that comes
first in a fixed random order, and edges between followed nodes form the next, smaller graph.
Once few edges are left, one task joins them.
Nodes are never gathered by component, so a component may hold any share of all nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatefold.llm.workspace import Workspace


FEW_EDGES = 200_000
"""So many edges take one task well under a second and some 40 MB."""


class UnionFind:
    """Disjoint sets of integers; a set's root is its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        if x != y:
            self.parent[max(x, y)] = min(x, y)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of a partition's edges, as an edge from each node to its root."""
    sets = UnionFind()
    for batch in batches:
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sets.join(u, v)
    nodes = list(sets.parent)
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array(map(sets.root, nodes), pa.int64())], ["u", "v"]
    )


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of a graph with its root, also the roots."""
    for forest in _forest(batches):
        nodes, roots = forest.columns
        tops = roots.unique()
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([nodes, tops]), pa.concat_arrays([roots, tops])], ["u", "to"])


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Label each node that has an edge with the smallest node of its component.

    ``edges`` has two long columns. Repeated edges, both directions and edges from a node to
    itself may occur; a node with only the latter is left out, and so is an edge with a NULL.
    Returns (node, component); without edges, no rows.
    """
    u, v = edges.columns
    edges = edges.select(F.col(u).cast("long").alias("u"), F.col(v).cast("long").alias("v")).where("u <> v")
    edges = work.write(edges.mapInArrow(_forest, "u long, v long"), "forest")
    steps = []
    while left := edges.count():
        if left <= FEW_EDGES:
            steps.append(work.write(edges.coalesce(1).mapInArrow(_roots, "u long, to long"), "follows"))
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        order = F.struct(F.xxhash64("v"), F.col("v").alias("node"))
        own = F.struct(F.xxhash64("u"), F.col("u").alias("node"))
        follows = work.write(
            both.groupBy("u").agg(F.min(order).alias("best")).select("u", F.least("best", own)["node"].alias("to")), "follows"
        )
        steps.append(follows)
        moved = (
            edges.join(follows, "u").select(F.col("to").alias("v2"), "v")
            .join(follows.withColumnRenamed("u", "v"), "v").select(F.col("v2").alias("u"), F.col("to").alias("v"))
            .where("u <> v")
        )
        smaller = work.write(moved.mapInArrow(_forest, "u long, v long"), "forest")
        work.drop(edges)
        edges = smaller
    if not steps:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    labels = steps[0]
    for follows in steps[1:]:
        labels = labels.join(follows.toDF("to", "next"), "to", "left").select("u", F.coalesce("next", "to").alias("to"))
    labels = work.write(labels, "labels")
    names = labels.groupBy("to").agg(F.min("u").alias("component"))
    named = work.write(labels.join(names, "to").select(F.col("u").alias("node"), "component"), "components")
    work.drop(labels, edges, *steps)
    return named
