"""Groups of nodes that links connect, directly or through others.

Each round points the larger neighbours of every node at its smallest neighbour, then does
the same among what is left above each node. The links shrink to stars around each group's
smallest node in a number of rounds that grows with the logarithm of the longest chain.

No link or group reaches the driver. A node with very many links is no bottleneck: its smallest
neighbour is found before the shuffle, and its links are dealt out to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.operators.spread import join_facts
from vulnscope.session import saved


def _stars(links: DataFrame) -> DataFrame:
    """``links(a, b)`` with ``low``, the smallest ``b`` of each ``a``."""
    return join_facts(links, links.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node that is not the smallest of its group.

    ``links`` has columns ``a`` and ``b`` of one ordered type. ``component`` is the smallest node that can be
    reached. Links of a node to itself, repeated links and links with a null are ignored.
    """
    now = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark[0] == 0 or mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = _stars(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        below = _stars(above)
        moved = below.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = saved(moved.union(below.select("a", F.col("low").alias("b"))).distinct(), "links")
