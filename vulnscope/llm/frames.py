"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_BUCKET_BITS = 10


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_columns(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """Add columns; an input column of the same name is replaced."""
    names = {n.lower() for n in new}
    kept = df.drop(*[c for c in df.columns if c.lower() in names])
    hidden = {fresh(df, f"new_{n}"): n for n in new}
    return df.select("*", *[new[n].alias(h) for h, n in hidden.items()]).select(
        *[F.col(quoted(c)) for c in kept.columns], *[F.col(quoted(h)).alias(n) for h, n in hidden.items()]
    )


def quoted(name: str) -> str:
    """A column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def running_total(df: DataFrame, group: str, order: str, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    ``order`` is a column of evenly spread 64-bit hashes; rows go in its unsigned
    order. A group of any size is cut into 1,024 ranges of that order. The sums of
    the ranges give each range its start, and a window inside the range does
    the rest, so no task holds a whole group. ``group`` may be null.
    """
    part, start = fresh(df, "part"), fresh(df, "start")
    keyed = df.withColumn(part, F.shiftrightunsigned(F.col(order), 64 - _BUCKET_BITS))
    sums = keyed.groupBy(F.col(group).alias("g"), F.col(part).alias("p")).agg(F.sum(amount).alias("own"))
    before = Window.partitionBy("g").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("g", "p", F.coalesce(F.sum("own").over(before), F.lit(0)).alias(start))
    inside = Window.partitionBy(group, part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.join(starts, F.col(group).eqNullSafe(F.col("g")) & (F.col(part) == F.col("p")))
        .withColumn(name, F.col(start) + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("g", "p", part, start)
    )
