"""Connected components of a link table, and links reduced to forests inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.tables import stored


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The root of each node; ``parent`` of a root is itself."""
    while True:
        up = parent[nodes]
        if np.array_equal(up, nodes):
            return nodes
        nodes = parent[up]


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of every pair (a[i], b[i]); the smallest index of a tree is its root."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        parent[b] = a  # where b occurs more than once, the pairs that lost come round again


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not its component's smallest node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each step is a
    minimum per node (combined before the shuffle) and a join that adaptive execution
    can split, so a node with very many links does not end in one task.  The number
    of rounds grows with the logarithm of the longest chain.
    """
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a <> b").select(*larger).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(least.select("a", F.col("m").alias("b")).union(inward).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
