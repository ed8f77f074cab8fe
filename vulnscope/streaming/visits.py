"""Visits followed while requests arrive: a session's requests without a pause of half an hour.

The stream keeps no open visits. Each micro-batch adds up its requests per session, half hour of
the clock and requested id. Requests within one half hour always belong to one visit, so these sums can
be merged in any order, late rows included, and visits follow from them whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vulnscope.plans.requests import detail_id
from vulnscope.streaming.request_stream import answer_batches, logged_requests

PAUSE_SECONDS = 30 * 60


def half_hour_sums(requests: DataFrame) -> DataFrame:
    """Requests, first and last time per session, half hour and requested id."""
    slot = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("requested_at")) / PAUSE_SECONDS)
    return requests.groupBy("session_id", slot.alias("slot"), detail_id().alias("cve_id")).agg(
        F.count("*").alias("requests"), F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at")
    )


def start_visit_sums(
    spark: SparkSession, log_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Add up every request once under ``out_dir``, as log files arrive.

    Request ids that were seen are kept in the stream's state, and each micro-batch has a folder of its own that a
    replay replaces. So a stop and restart from ``checkpoint`` neither loses nor repeats requests.
    """
    return answer_batches(logged_requests(spark, log_dir, files_per_batch), half_hour_sums, out_dir, checkpoint)


def read_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """All visits so far: start, end, requests, and how many different ids they ask for."""
    return visits(spark.read.parquet(out_dir))


def visits(sums: DataFrame) -> DataFrame:
    """Join half hours into visits wherever the pause between them is shorter than half an hour.

    A session has one row per half hour here, however many requests it makes.
    """
    slots = sums.groupBy("session_id", "slot").agg(
        F.sum("requests").alias("requests"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )
    by_time = Window.partitionBy("session_id").orderBy("slot")
    before = F.lag("ended_at").over(by_time)
    # Whole microseconds, so that a pause of exactly half an hour starts a new visit.
    pause = F.timestamp_diff("MICROSECOND", before, F.col("started_at"))
    starts = slots.withColumn("start", F.when(before.isNull() | (pause >= PAUSE_SECONDS * 1_000_000), F.col("started_at")))
    joined = starts.withColumn("visit", F.last("start", ignorenulls=True).over(by_time)).drop("start")
    ids = (
        sums.where("cve_id is not null")
        .join(joined.select("session_id", "slot", "visit"), ["session_id", "slot"])
        .groupBy("session_id", "visit")
        .agg(F.count_distinct("cve_id").alias("records_viewed"))
    )
    return (
        joined.groupBy("session_id", "visit")
        .agg(F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests"))
        .join(ids, ["session_id", "visit"], "left")
        .select(
            "session_id",
            F.col("visit").alias("started_at"),
            "ended_at",
            "requests",
            F.coalesce("records_viewed", F.lit(0)).alias("records_viewed"),
        )
    )
