"""The nearest stored names to misspelt ones, within two typing errors.

Two names are at most ``d`` edits apart only if deleting up to ``d`` characters from each can make them
equal. So names are joined on what such deletions leave of them, and the pairs found are checked by
their true distance. Names that match with fewer edits are settled first; only the others go on to
more deletions.

A name leaves over a hundred such rests, which Spark's size estimates do not foresee. So these joins
are always sorted ones: no side is sent whole to every executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnscope.session import saved


def _without(text: Column, at: Column) -> Column:
    """``text`` without its character at position ``at``, from 1."""
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))


def _shortened(names: DataFrame, deletions: int) -> DataFrame:
    """``key`` for all that is left of ``plain`` after up to ``deletions`` deletions, hashed."""
    left = names.withColumns({"rest": F.col("plain"), "last": F.length("plain") + 1})
    stages = [left]
    for _ in range(deletions):
        # Deleting from right to left makes each choice of characters once.
        at = F.explode(F.sequence(F.lit(1), F.col("last") - 1))
        cut = stages[-1].where("last > 1").withColumn("at", at)
        stages.append(cut.withColumns({"rest": _without(F.col("rest"), F.col("at")), "last": F.col("at")}).drop("at"))
    return reduce(DataFrame.union, stages).withColumn("key", F.xxhash64("rest")).drop("rest", "last")


def nearest_names(asked: DataFrame, stored: DataFrame, most: int = 2) -> DataFrame:
    """``(asked, stored, edits)``: for each asked name the stored names with the fewest edits, all if several tie.

    Both sides have a column ``name`` and may repeat it; nulls match nothing. Names are compared in lower
    case and without outer spaces. Names with more than ``most`` edits are not near. The work grows with the
    length of names to the power of ``most``, so asked names far longer or shorter than all stored ones are left out first.
    """
    plain = F.lower(F.trim("name"))
    stored = saved(stored.select(F.col("name").alias("stored"), plain.alias("plain")).where("plain is not null").distinct(), "names")
    lengths = stored.select(F.explode(F.sequence(F.length("plain") - most, F.length("plain") + most)).alias("length")).distinct()
    open_names = asked.select(F.col("name").alias("asked"), plain.alias("plain")).where("plain is not null").distinct()
    open_names = saved(open_names.join(lengths, F.length("plain") == F.col("length"), "left_semi"), "asked-names")
    found = []
    for edits in range(most + 1):
        theirs = _shortened(stored, edits).withColumnRenamed("plain", "other")
        pairs = _shortened(open_names, edits).join(theirs.hint("merge"), "key").where(F.levenshtein("plain", "other", most) == edits)
        near = pairs.select("asked", "stored", F.lit(edits).cast("long").alias("edits")).distinct()
        found.append(saved(near, "near-names"))
        open_names = saved(open_names.join(found[-1].select("asked").distinct(), "asked", "left_anti"), "asked-names")
    return reduce(DataFrame.union, found)
