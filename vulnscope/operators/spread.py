"""Equi-joins in which one key may hold a large share of the rows.

The side with one row per key is repeated, and the rows of the other side are dealt out among
the copies, so that the rows of a hot key are joined by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of each fact, and so the tasks that one key's rows are dealt out to at most.
COPIES = 16


def join_facts(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with the one row that ``facts`` has per ``key``; both sides name it so.

    Spark's size estimates do not foresee the copies, so the join is always a sorted one: it never sends them
    whole to every executor.
    """
    share = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(COPIES)).cast("int")
    copies = facts.withColumn("__share", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    return rows.withColumn("__share", share).join(copies.hint("merge"), [key, "__share"], how).drop("__share")
