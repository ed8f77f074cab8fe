"""Overview lists, record detail, labels and reference URLs.

The overview shows the newest records and the highest-scored recent ones; both
are top-k queries (``TakeOrderedAndProject``: every task keeps its best ``k``).
The detail page shows one record's newest version with its labels and URLs,
read from the same table the searches use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnscope.functions.scores import round_half_up, score_label, vector_label
from vulnscope.functions.timefmt import day_start
from vulnscope.operators.numbering import search_order, top_k
from vulnscope.operators.versions import lookup
from vulnscope.schema import OVERVIEW_SINCE, RECORD_COLUMNS

def critical_order() -> list[Column]:
    """Highest score first (unscored last), then id, then newest version."""
    return [
        F.col("base_score").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("lastmodified_date").desc_nulls_last(),
    ]


def recent_scored(records: DataFrame, since: str = OVERVIEW_SINCE) -> DataFrame:
    """Rows published on or after ``since`` (whole day) that carry CVSS v3 metrics."""
    return records.where((F.col("published_date") >= day_start(since)) & F.col("attack_vector").isNotNull())


def top_latest(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently published rows, with rank and all nine columns."""
    return top_k(records, search_order(), k, "rank")


def top_critical(records: DataFrame, since: str = OVERVIEW_SINCE, k: int = 10) -> DataFrame:
    """The ``k`` highest-scored rows since ``since`` with an attack vector; score to two decimals."""
    ranked = top_k(recent_scored(records, since), critical_order(), k, "rank")
    return ranked.select("rank", "id", round_half_up("base_score", 2).alias("base_score"), "base_severity")


def overview(records: DataFrame, k: int = 10, since: str = OVERVIEW_SINCE) -> DataFrame:
    """Both overview lists as one table: list ('latest' or 'critical'), rank and the shown fields."""
    shown = ["rank", "id", "published_date", round_half_up("base_score", 2).alias("base_score"), "base_severity", "attack_vector"]
    latest = top_k(records, search_order(), k, "rank").select(F.lit("latest").alias("list"), *shown)
    critical = top_k(recent_scored(records, since), critical_order(), k, "rank").select(
        F.lit("critical").alias("list"), *shown
    )
    return latest.unionByName(critical)


def display_labels(records: DataFrame) -> DataFrame:
    """Every row's score label (``"9.8 CRITICAL"`` or ``N/A``) and vector label."""
    return records.select(
        "id",
        "lastmodified_date",
        score_label("base_score", "base_severity").alias("score_label"),
        vector_label("attack_vector").alias("vector_label"),
    )


def record_detail(records: DataFrame, cve_id: str) -> DataFrame:
    """The detail page of one id: its newest version, labels and URLs; no row if unknown."""
    return lookup(records, cve_id).select(
        "id",
        "description",
        "published_date",
        "lastmodified_date",
        "attack_complexity",
        score_label("base_score", "base_severity").alias("score_label"),
        vector_label("attack_vector").alias("vector_label"),
        "reference_urls",
    )


def reference_urls(records: DataFrame) -> DataFrame:
    """One row per stored URL: id, lastmodified_date, 1-based url_pos, url (repeats kept)."""
    return records.select(
        "id", "lastmodified_date", F.posexplode("reference_urls").alias("url_pos", "url")
    ).select("id", "lastmodified_date", (F.col("url_pos") + 1).cast("long").alias("url_pos"), "url")


def table_view(records: DataFrame, name: str = "cves") -> DataFrame:
    """Register the record table as a temporary view and return a scan of it."""
    records.createOrReplaceTempView(name)
    return records.sparkSession.table(name).select(*RECORD_COLUMNS)
