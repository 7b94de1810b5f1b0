"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editquiz.llm.tables import stored


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every node on an edge (a, b): the smallest id that it can reach.

    Alternates two steps until nothing changes: link a node's larger neighbours
    to its smallest one, then link its smaller neighbours and itself to that.
    Each halves long chains, so the rounds grow with the logarithm of the
    longest path.  Loops and repeated edges do no harm; every round is written
    to the checkpoint folder.
    """
    current = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        # Edges point from a larger to a smaller node; once each node has one edge, to a root, it is a star.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(current.select("b", "b").distinct())
        before = state
        smallest = current.groupBy("a").agg(F.min("b").alias("m"))
        both = current.union(current.select("b", "a"))
        roots = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = current.select(F.col("b").alias("a"), F.col("a").alias("v")).join(roots, "a").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest)
        current = stored(small.filter("a <> b").distinct(), "edges")


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the edges (a, b), within one task."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        # Lower the labels' own nodes too, so that whole groups move at once.
        for at in (a, b, labels[a], labels[b]):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
