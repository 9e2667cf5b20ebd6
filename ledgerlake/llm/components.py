"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import staged


def spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Of the links in a symmetric matrix, just enough to join whatever all of them join."""
    links, seen = [], np.zeros(len(alike), bool)
    for root in range(len(alike)):
        front = [] if seen[root] else [root]
        seen[root] = True
        while front:
            i = front.pop()
            new = np.flatnonzero(alike[i] & ~seen)
            seen[new] = True
            links += [(i, j) for j in new.tolist()]
            front += new.tolist()
    return links


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("hi", "lo").union(edges.select("lo", "hi"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for each node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each round at
    least shortens all paths, so rounds grow with the logarithm of the graph's
    diameter.  Smallest neighbours are found with partial aggregation, so a hub
    weighs one row a task there.
    """
    edges = staged(links.filter("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
                    .union(edges.select("lo", "lo")).distinct())
        before = state
        around = _both_ways(edges).toDF("node", "other")
        least = around.groupBy("node").agg(F.min("other").alias("least"))
        large = (around.filter("other > node").join(least, "node")
                 .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi")
        edges = staged(small.select("hi", F.col("least").alias("lo"))
                       .union(small.filter("lo != least").select("lo", "least")).distinct(), "components")
