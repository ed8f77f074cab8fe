"""Readers for the four stored tables.

Each table is a Parquet dataset. The record table is conformed on read: a NaN
score means "unscored" and becomes null, once, here, so every later filter,
sort and statistic sees the same value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnscope.functions.scores import clean_score
from vulnscope.schema import RECORD_COLUMNS

FEED_PAGES = "feed_pages"
SHARD_FILES = "shard_files"
VULN_RECORDS = "vuln_records"
WEB_REQUESTS = "web_requests"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table inside a tables folder (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def conform_records(df: DataFrame) -> DataFrame:
    """The nine record columns, in table order, with NaN scores as null."""
    return df.select(
        *[clean_score("base_score").alias("base_score") if c == "base_score" else F.col(c) for c in RECORD_COLUMNS]
    )


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record table, conformed."""
    return conform_records(read_table(spark, tables_dir, VULN_RECORDS))


def read_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed files: page_file, start_index, landed_at, body."""
    return read_table(spark, tables_dir, FEED_PAGES)


def read_shard_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files of earlier fetch runs: file_name, written_at, content."""
    return read_table(spark, tables_dir, SHARD_FILES)


def read_web_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search application's request log."""
    return read_table(spark, tables_dir, WEB_REQUESTS)
