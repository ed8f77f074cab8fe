"""As-of lookup: for each probe, the latest event of the same key strictly before it.

Spark has no as-of join. The obvious window, partitioned by key and ordered by
time, sends every row of a key to one task, and one key (a busy session, a
bot) may hold a large share of all rows. This operator splits each key's
timeline into fixed time buckets instead:

1. Inside one (key, bucket) a running ``max`` over the time-ordered rows gives
   each probe the latest earlier event of its own bucket.
2. A compact summary, one row per (key, bucket) with that bucket's latest
   event, is scanned per key in bucket order to give each bucket the latest
   event of all earlier buckets. A key has at most one summary row per bucket,
   so this window stays small however many rows the key has.
3. The probe takes the in-bucket answer, else the carried one.

Every step is an equi-partitioned window or join; nothing pairs probes with
events, and the result is exact. Events and probes at the same instant do not
match (strictly before); among events at the same instant the larger
tie-breaker wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _epoch_seconds(ts):
    """Seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, computed without any time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def latest_before(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    tie: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    result: str = "match",
) -> DataFrame:
    """Add to ``probes`` a struct column ``result`` = (time, tie) of the chosen event, or null.

    ``probes`` and ``events`` both have columns ``key`` and ``time``; ``events``
    also has ``tie``. Probe columns are kept unchanged.
    """
    bucket = F.floor(_epoch_seconds(F.col(time)) / F.lit(bucket_seconds)).cast("long")
    probe_cols = probes.columns
    p = probes.select(
        F.struct(*[F.col(c) for c in probe_cols]).alias("__probe"),
        F.col(key).alias("__key"),
        F.col(time).alias("__t"),
        bucket.alias("__b"),
        F.lit(0).alias("__kind"),
        F.lit(None).cast("struct<t: timestamp_ntz, tie: long>").alias("__ev"),
    )
    e = events.select(
        F.lit(None).cast(p.schema["__probe"].dataType).alias("__probe"),
        F.col(key).alias("__key"),
        F.col(time).alias("__t"),
        bucket.alias("__b"),
        F.lit(1).alias("__kind"),
        F.struct(F.col(time).cast("timestamp_ntz").alias("t"), F.col(tie).cast("long").alias("tie")).alias("__ev"),
    )
    both = p.unionByName(e)
    # 1. Latest earlier event inside the same (key, bucket). At equal times probes
    # sort before events, so an event at the probe's own instant is not "before".
    running = (
        Window.partitionBy("__key", "__b")
        .orderBy("__t", "__kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_bucket = both.select("*", F.max("__ev").over(running).alias("__inb"))
    probed = in_bucket.where(F.col("__kind") == 0)
    # 2. Latest event of all earlier buckets, from one summary row per (key, bucket).
    summary = both.groupBy("__key", "__b").agg(F.max("__ev").alias("__best"))
    earlier = Window.partitionBy("__key").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("__key", "__b", F.max("__best").over(earlier).alias("__carry"))
    # 3. Prefer the in-bucket answer.
    joined = probed.join(carried, ["__key", "__b"], "left")
    return joined.select(
        *[F.col("__probe").getField(c).alias(c) for c in probe_cols],
        F.coalesce(F.col("__inb"), F.col("__carry")).alias(result),
    )
