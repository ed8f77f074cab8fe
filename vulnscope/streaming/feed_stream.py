"""Streaming ingest of feed pages as they land.

Landed pages arrive as Parquet files of rows ``(page_file, start_index,
landed_at, body)`` in a landing folder. Each job below is a Structured
Streaming query over that folder with a declared schema; every micro-batch runs
the same DataFrame code as the batch jobs.

Exactly-once: each query writes through Spark's file sink, whose commit log sits
beside the data, and keeps its progress in its own checkpoint folder. A query
restarted after a stop resumes from the last committed batch: no landed file is
lost or written twice.

The upsert stream is log-structured: it appends every landed record, with its
landing time, to a change log. The current table is the newest version per id
over the stored base table and the log (:func:`current_table`), and
:func:`compact` merges the log into a new stored base. Each id's winner
depends only on its own rows, so pages that land late with older versions
never replace newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vulnscope.operators.versions import latest_per_key
from vulnscope.plans.ingest import feed_records
from vulnscope.schema import FEED_SINCE, RECORD_COLUMNS, RECORD_SCHEMA
from vulnscope.sources import feed as feedsrc
from vulnscope.sources import sinks

FEED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_file", T.StringType()),
        T.StructField("start_index", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def landed_pages(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(FEED_PAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _start(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.outputMode("append").trigger(availableNow=True).start()


def start_bad_page_quarantine(
    spark: SparkSession, landing_dir: str, quarantine_dir: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Judge each landed file alone and append the bad ones, with the reason, to the quarantine."""
    bad = feedsrc.bad_pages(landed_pages(spark, landing_dir, files_per_batch))
    return _start(bad, quarantine_dir, checkpoint)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint: str,
    since: str = FEED_SINCE,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Append the records of every usable landed page to the table, partitioned by year."""
    records = feed_records(landed_pages(spark, landing_dir, files_per_batch), since)
    return _start(records, table_dir, checkpoint, ["published_year"])


def start_change_log(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    checkpoint: str,
    since: str = FEED_SINCE,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Append every landed record, with its page's landing time, to the change log."""
    rows = feed_records(landed_pages(spark, landing_dir, files_per_batch), since, provenance=True)
    return _start(rows.select(*RECORD_COLUMNS, "landed_at"), log_dir, checkpoint)


CHANGE_LOG_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("landed_at", T.TimestampNTZType())])


def read_change_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The change log written by :func:`start_change_log` (committed files only)."""
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(log_dir)


def current_table(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest version per id over the base table and the change log.

    Greatest lastmodified_date wins (a null date loses); at equal dates a logged
    feed row beats a base row, and a later landing beats an earlier one.
    """
    pooled = base.select(
        *RECORD_COLUMNS, F.lit(0).alias("from_feed"), F.lit(None).cast("timestamp_ntz").alias("landed_at")
    ).unionByName(changes.select(*RECORD_COLUMNS, F.lit(1).alias("from_feed"), "landed_at"))
    return latest_per_key(pooled, "id", RECORD_COLUMNS, [F.col("from_feed"), F.col("landed_at")])


def compact(spark: SparkSession, base: DataFrame, changes: DataFrame, target_dir: str) -> DataFrame:
    """Merge the change log into a new stored base table at ``target_dir`` and return it."""
    sinks.write_table(current_table(base, changes), target_dir)
    return sinks.read_written_table(spark, target_dir).select(*RECORD_COLUMNS)
