"""Connected components of a link table, by alternating star contraction.

Each round points every node's larger neighbours at its smallest neighbour, then
does the same downwards. The links shrink to stars around the smallest id of
each component in a number of rounds that grows with the logarithm of the
component's size. Everything stays distributed: no link or component reaches
the driver, and the minimum per node is taken before the shuffle, so a node
with very many links is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.session import saved


def _star(links: DataFrame) -> DataFrame:
    """Point each neighbour ``b`` of ``a``, and ``a`` itself, at the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(lowest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, two long columns.

    ``component`` is the smallest id reachable. Nodes that are their own
    smallest id, and nodes without links, have no row. Loops, repeated links and
    nulls are ignored; an empty table gives an empty table.
    """
    now = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        mark = now.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))"), F.count_distinct("a")).first()
        if mark[0] == 0 or mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = _star(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        down = _star(up)
        now = saved(
            down.where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(down.select("a", F.col("low").alias("b")))
            .distinct(),
            "links",
        )
