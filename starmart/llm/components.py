"""Connected components of a graph too large for one machine, and link reduction inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

HUBS = 64  # a node with more than this part of all links is a hub


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    Returns ``node``, ``component`` for each node of a link other than its
    component's smallest; a node without a row is its own component. Links
    with a null end and links of a node to itself count for nothing.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them (large-star and small-star contraction), so paths shrink
    by a constant factor and no round holds more links than the one before.
    Minima are pre-aggregated before each shuffle. A node with a large share of
    all links is a hub; its links stay where they are and learn its minimum by
    broadcast, so one node may have any number of links.
    """
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = stored(ends.filter((F.col(a).isNotNull() & F.col(b).isNotNull())
                               & (F.col("node") != F.col("root"))).distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now[0] == 0 or now == before:
            return stars.withColumnRenamed("root", "component")
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = stored(_with_lowest(both, now[0]).filter("root > node").select(
            F.col("root").alias("node"), F.least("lowest", "node").alias("root")), "links")
        small = _with_lowest(large, now[0]).select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        lowest = large.groupBy("node").agg(F.min("root").alias("root"))
        stars = stored(small.unionByName(lowest)
                       .filter("node != root").distinct(), "links")


def _with_lowest(links: DataFrame, total: int) -> DataFrame:
    """Each link with the ``lowest`` root of its node; ``links`` holds at most twice the ``total``."""
    lowest = links.groupBy("node").agg(F.min("root").alias("lowest"), F.count(F.lit(1)).alias("n"))
    hubs = F.broadcast(lowest.filter(F.col("n") > total / HUBS).select("node", "lowest"))  # 2 x HUBS rows at most
    others = links.join(hubs, "node", "left_anti").join(lowest.select("node", "lowest"), "node")
    return links.join(hubs, "node").unionByName(others)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the links ``a[i]``-``b[i]`` connect: node and group minimum."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    own = root != np.arange(len(nodes))
    return nodes[own], nodes[root[own]]
