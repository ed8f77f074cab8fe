"""What each filter of a chain removes, in every order of the chain.

Every text is judged once by all filters, which gives it a mask of those it fails. All
orders follow from the number of documents per mask: a chain of five filters has at most 32.
"""

from __future__ import annotations

import re
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnscope.llm.tries import judged_copies

#: The filters: too few words, too few different words, too many capitals, odd characters, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 50
#: Least share of different words, and greatest share of capitals, in percent.
DISTINCT, CAPITALS = 65, 5

_ODD = re.compile(rb"[#$%&*|]")
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failed_filters(text: str) -> int:
    """The filters A to D that a text fails, as bits from the lowest on."""
    data = text.encode("utf-8", "replace")
    # For bytes, words are what stands between ASCII white space.
    words = data.split()
    capitals = len(data) - len(data.translate(None, _UPPER))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < DISTINCT * len(words)) << 1
        | (100 * capitals > CAPITALS * len(text)) << 2
        | bool(_ODD.search(data)) << 3
    )


def _steps() -> Column:
    """Every step of every order: ``filter_order``, ``step``, the filters before it and its own, as bits."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            steps.append(("".join(order), step, before, own))
            before |= own
    kinds = "array<struct<filter_order: string, step: int, before: int, own: int>>"
    return F.from_json(
        F.lit("[" + ",".join('{"filter_order":"%s","step":%d,"before":%d,"own":%d}' % s for s in steps) + "]"), kinds
    )


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", part_col: str = "source", **columns) -> DataFrame:
    """One row per part of the corpus, order of the five filters, and step.

    ``kept`` documents pass this step and all before it. Of those that fail its filter, ``removed``
    are still there, ``redundant`` are gone already, and ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` count removed documents with these labels. ``shapley`` sums what
    the filter removes over all orders.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A null part counts as the empty one, a missing or null
    label as none. Ids and texts as in :func:`vulnscope.llm.tries.judged_copies`.
    """
    judged = judged_copies(docs, failed_filters, id_col=id_col, part_col=part_col, **columns)
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    mask = F.col("mask").bitwiseOR(F.when(F.col("copy"), COPY).otherwise(0))
    masks = (
        judged.join(known, "id", "left")
        .groupBy(F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask"))
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
        )
    )
    # At most 32 entries per part.
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    own, before = F.col("own"), F.col("before")

    def total(amount: str, where) -> Column:
        chosen = F.filter("masks", lambda m: where(m["mask"]))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda s, m: s + m[amount])

    fails = lambda m: m.bitwiseAND(own) != 0
    gone = lambda m: m.bitwiseAND(before) != 0
    orders = factorial(len(FILTERS))
    # In an equal share of all orders each failed filter comes first.
    shares = F.aggregate(
        F.filter("masks", lambda m: fails(m["mask"])),
        F.lit(0).cast("long"),
        lambda s, m: s + (m["n"] * F.floor(F.lit(orders) / F.bit_count(m["mask"]))).cast("long"),
    )
    return parts.select("part", "masks", F.inline(_steps())).select(
        "part",
        "filter_order",
        "step",
        total("n", lambda m: m.bitwiseAND(before.bitwiseOR(own)) == 0).alias("kept"),
        total("n", lambda m: fails(m) & ~gone(m)).alias("removed"),
        total("n", lambda m: fails(m) & gone(m)).alias("redundant"),
        total("n", lambda m: m == own).alias("unique_fails"),
        total("good", lambda m: fails(m) & ~gone(m)).alias("good_lost"),
        total("toxic", lambda m: fails(m) & ~gone(m)).alias("toxic_lost"),
        shares.alias("shapley"),
    )
