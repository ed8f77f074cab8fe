"""Schemas and column names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of the consolidated record table, in table order.
RECORD_COLUMNS = [
    "id",
    "description",
    "reference_urls",
    "published_date",
    "lastmodified_date",
    "attack_vector",
    "attack_complexity",
    "base_score",
    "base_severity",
]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("reference_urls", T.ArrayType(T.StringType())),
        T.StructField("published_date", T.TimestampNTZType()),
        T.StructField("lastmodified_date", T.TimestampNTZType()),
        T.StructField("attack_vector", T.StringType()),
        T.StructField("attack_complexity", T.StringType()),
        T.StructField("base_score", T.DoubleType()),
        T.StructField("base_severity", T.StringType()),
    ]
)

# The four CVSS v3 columns: all present or all null.
CVSS_COLUMNS = ["attack_vector", "attack_complexity", "base_score", "base_severity"]

# Header of a CSV shard written by a fetch run (camelCase, feed order).
SHARD_COLUMNS = [
    "id",
    "description",
    "references",
    "publishedDate",
    "lastModifiedDate",
    "attackVector",
    "attackComplexity",
    "baseScore",
    "baseSeverity",
]

# A shard whose records are all unscored carries only the first five columns.
SHORT_SHARD_COLUMNS = SHARD_COLUMNS[:5]

# Shard column -> record column.
SHARD_TO_RECORD = {
    "id": "id",
    "description": "description",
    "references": "reference_urls",
    "publishedDate": "published_date",
    "lastModifiedDate": "lastmodified_date",
    "attackVector": "attack_vector",
    "attackComplexity": "attack_complexity",
    "baseScore": "base_score",
    "baseSeverity": "base_severity",
}

# Columns a search result shows.
RESULT_COLUMNS = ["id", "description", "published_date", "base_score", "base_severity"]

# Default page size of the feed API (records per page).
FEED_PAGE_SIZE = 2000

# The feed query's publication cut-off.
FEED_SINCE = "2019-01-01 00:00:00"

# The overview's "recent" cut-off day.
OVERVIEW_SINCE = "2021-02-04"
