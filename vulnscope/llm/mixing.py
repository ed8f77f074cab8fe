"""Mix sources to target weights along a curriculum that changes over time.

Each source has a target in words and a schedule: its relative weight at even
steps of the training run. The integral of the schedule, scaled to the target,
is the source's cumulative demand. The documents of a source queue in hashed
order, and each is due at the time when the demand reaches its place in the
queue. The mix is the documents range-sorted by due time; where a target
exceeds the source, the queue starts again.

A place in the queue follows from a histogram of words over slices of the
hash, so only the histogram is shuffled before the final sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.llm.frames import WORD, quoted
from vulnscope.session import saved

#: Weights of the sources, which take turns in code point order.
WEIGHTS = (3.0, 1.0, 2.0)
#: Weights over time, at even steps from the start to the end of training: sources take turns in fading, growing and
#: staying level.
SCHEDULES = ((3.0, 2.0, 1.0), (1.0, 2.0, 3.0), (1.0, 1.0, 1.0))
#: Slices of each source's queue, and histogram rows that are still broadcast.
SLICES, BROADCAST_ROWS = 1024, 1_000_000


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, turn, target)`` from ``(source, size)`` rows.

    Sources sorted by code point, null last, take the weights in turn. Together
    they get ``share`` of all words, each at most ``most`` times its own; the excess goes
    to the others by weight. Sources fill up in the order of their room per
    weight, so one pass in that order finds the level at which the rest stay.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") % len(weights))
    fill = Window.orderBy("per_weight", "turn")
    full = F.coalesce(F.sum("room").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) * float(share) - full) / rest
    return (
        sums.withColumn("turn", turn)
        .withColumns({"weight": weight, "room": F.col("source_size") * float(most)})
        .withColumn("per_weight", F.col("room") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("per_weight"), F.col("level"))).over(Window.partitionBy()))
        .select("source", "source_size", "turn", F.least("room", F.col("level") * F.col("weight")).alias("target"))
    )


def due_time(share: Column, turn: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """The time, 0 to 1, at which a source's demand reaches ``share`` of its target.

    Between two steps the weight goes in a straight line from a to b, so the
    demand grows by a t + (b - a) t^2 / 2, which is solved for t.
    """
    time = F.lit(1.0)
    for k, schedule in enumerate(schedules):
        steps = list(zip(schedule, schedule[1:]))
        total = sum(a + b for a, b in steps) / 2
        for step in reversed(range(len(steps))):
            a, b = steps[step]
            before = sum(x + y for x, y in steps[:step]) / 2
            need = share * total - before
            # This form of the root also holds for a = b.
            part = 2 * need / (a + F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) * need)))
            inside = (turn % len(schedules) == k) & (need >= 0) & (need < (a + b) / 2)
            time = F.when(inside, F.when(need > 0, (step + part) / len(steps)).otherwise(step / len(steps))).otherwise(time)
    return time


def plan_mix(
    rows: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """``(row, source_size, target, copies, due)``; ``row`` is a struct of the input row.

    ``copies`` says how often the mix takes the row, at most ``most`` times (rounded up), and ``due`` holds the
    time of each copy. A null source is a source of its own; rows with equal ids are due together; null sizes count
    as 0. Reruns agree, however the rows are stored. An empty table gives an empty table.
    """
    queue = F.xxhash64(F.col(quoted(id_col)))
    keyed = rows.select(
        F.struct("*").alias("row"),
        F.col(quoted(source_col)).alias("source"),
        F.coalesce(F.col(quoted(size_col)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(queue, 54).alias("slice"),
        ((F.shiftrightunsigned(queue, 1) % (1 << 53)).cast("double") / float(1 << 53)).alias("rest"),
    )
    sums = saved(
        keyed.groupBy("source", "slice").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "queue-slices"
    )
    targets = source_targets(sums, weights, share, most).withColumnRenamed("source", "of")
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = saved(
        sums.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(F.broadcast(targets) if sums.count() <= BROADCAST_ROWS else targets, F.col("source").eqNullSafe(F.col("of")))
        .select("of", F.col("slice").alias("at"), F.col("size").alias("own"), "rows", "start", "source_size", "turn", "target"),
        "queue-starts",
    )
    slices = F.broadcast(slices) if slices.count() <= BROADCAST_ROWS else slices
    # A document alone in its slice stands in the middle of its words; others spread by hash.
    place = F.col("start") + F.col("own") * F.when(F.col("rows") == 1, 0.5).otherwise(F.col("rest"))
    times = F.greatest(F.lit(0), F.ceil((F.col("target") - F.col("place")) / F.greatest("source_size", F.lit(1))))
    due = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)), lambda k: k < F.col("copies")),
        lambda k: due_time((F.col("place") + k * F.col("source_size")) / F.col("target"), F.col("turn"), schedules),
    )
    return (
        keyed.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("place", place)
        .withColumn("copies", F.least(times, F.lit(math.ceil(most))).cast("int"))
        .select("row", "source_size", "target", "copies", due.alias("due"))
    )


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options) -> DataFrame:
    """The documents in training order, with the input's columns, each as often as the mix takes it."""
    sized = docs.select("*", word_count(F.col(quoted(text_col))).alias("mix size"))
    planned = plan_mix(sized, id_col, source_col, "mix size", **options)
    copies = planned.select("row", F.explode("due").alias("due"))
    return copies.orderBy("due").select(*[F.col(f"row.{quoted(c)}") for c in docs.columns])
