"""Global row numbering and top-k ranking without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one
task. :func:`number_rows` instead counts the rows of each value of the leading
order key, turns the counts into start offsets, and numbers the rows of each value
on their own. Both steps follow from the rows' values alone, so they
agree however Spark partitions the data. If one value has too many rows for a task,
as undated records may, the rows are stored in sorted ranges and numbered range by range.

:func:`top_k` is for queries whose output is bounded by ``k``: Spark plans
``orderBy(...).limit(k)`` as ``TakeOrderedAndProject`` (each task keeps its own
best ``k``), and only those ``k`` rows are numbered.

Rows that tie on every order key are ordered by all their columns, so pages
and repeated runs agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.session import saved

#: Rows that one task numbers at most, as a rule.
TASK_ROWS = 100_000


def search_order() -> list[Column]:
    """Search result order: newest first, then id, then newest version first."""
    return [
        F.col("published_date").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("lastmodified_date").desc_nulls_last(),
    ]


def _settled(df: DataFrame, order: Sequence[Column]) -> list[Column]:
    """``order``, with every column as a last tie-breaker."""
    return [*order, *[F.col(c).asc_nulls_last() for c in df.columns]]


def sorted_ranges(df: DataFrame, order: Sequence[Column], ranges: int) -> DataFrame:
    """``df`` stored in about equal ranges of ``order``, with the number of the range as ``__part``.

    Equal rows are told apart by where they are read, so that they too can lie in several ranges.
    """
    rows = df.withColumn("__row", F.monotonically_increasing_id())
    dealt = rows.repartitionByRange(ranges, *_settled(df, order), "__row")
    # Bounds are drawn from a sample, so the ranges must be stored before they are counted.
    return saved(dealt.withColumn("__part", F.spark_partition_id()), "sorted-ranges")


def _number_ranges(df: DataFrame, order: Sequence[Column], ranges: int, name: str) -> DataFrame:
    rows = sorted_ranges(df, order, ranges)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    own = F.row_number().over(Window.partitionBy("__part").orderBy(*_settled(df, order), "__row"))
    return rows.join(offsets, "__part").select((F.col("__offset") + own).cast("long").alias(name), *df.columns)


def number_rows(
    df: DataFrame, order: Sequence[Column], lead: str, name: str = "position", task_rows: int = TASK_ROWS
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``, computed in parallel.

    ``lead`` names the column that ``order`` starts with. The running sum over its distinct
    values is the only step in one task. The plan depends on the largest number of rows
    that one value has, which is counted first; positions do not.
    """
    sizes = df.groupBy(F.col(lead).alias("__lead")).agg(F.count(F.lit(1)).alias("__size"))
    total, largest = sizes.agg(F.sum("__size"), F.max("__size")).first()
    if (largest or 0) > task_rows:
        return _number_ranges(df, order, total // task_rows + 1, name)
    before = Window.orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sizes.withColumnRenamed("__lead", lead)
        .withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0)))
        .select(F.col(lead).alias("__lead"), "__offset")
    )
    own = F.row_number().over(Window.partitionBy(lead).orderBy(*_settled(df, order[1:])))
    return df.join(offsets, F.col(lead).eqNullSafe(F.col("__lead"))).select(
        (F.col("__offset") + own).cast("long").alias(name), *df.columns
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 as ``name``."""
    order = _settled(df, order)
    limited = df.orderBy(*order).limit(int(k))
    w = Window.orderBy(*order)
    return limited.select(F.row_number().over(w).cast("long").alias(name), *df.columns)


def page_of(
    df: DataFrame, order: Sequence[Column], lead: str, page: int, per_page: int, name: str = "position"
) -> DataFrame:
    """Positions ``(page-1)*per_page+1 .. page*per_page`` in ``order``.

    Shallow pages use a bounded top-k (each task keeps ``page*per_page`` rows);
    deep pages number all rows in parallel and keep the requested range, so no
    task ever holds more than its own share. Both give the same positions.
    """
    if page < 1 or per_page < 1:
        return top_k(df, order, 1, name).where(F.lit(False))
    first = (page - 1) * per_page + 1
    last = page * per_page
    if last <= SHALLOW_PAGE_ROWS:
        ranked = top_k(df, order, last, name)
    else:
        ranked = number_rows(df, order, lead, name)
    return ranked.where(F.col(name).between(first, last))


# Deepest position served through a per-task top-k; beyond it, pages come from
# the parallel numbering instead.
SHALLOW_PAGE_ROWS = 10_000
