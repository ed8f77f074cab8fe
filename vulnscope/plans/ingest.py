"""Feed ingest: landed pages to the record table, with reports of what is bad or missing.

The feed is fetched page by page (``start_index`` in steps of the page size)
until the total it reports. Pages land as files; some are damaged, some never
land, some land twice. These jobs turn whatever landed into records and tell
the operator what to fetch again:

* :func:`ingest_table` flattens every usable page into the record table.
* :func:`missing_pages` and :func:`resume_point` list the offsets no usable page covers.
* :func:`upsert` merges landed records into an existing table, newest version per id.
* :func:`fetch_run` redoes one sequential fetch run into a single CSV shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnscope.functions.scores import score_text
from vulnscope.functions.timefmt import ntz
from vulnscope.operators.numbering import number_rows
from vulnscope.operators.versions import latest_per_key
from vulnscope.schema import FEED_PAGE_SIZE, FEED_SINCE, RECORD_COLUMNS, SHARD_COLUMNS, SHORT_SHARD_COLUMNS
from vulnscope.session import saved
from vulnscope.sources import feed as feedsrc
from vulnscope.sources import sinks


def flatten(feed_pages: DataFrame) -> DataFrame:
    """One row per item with an id on every usable page, with its file, offset and position."""
    return feedsrc.flat_items(feed_pages).select(
        "page_file",
        "start_index",
        "item_pos",
        "id",
        "description",
        "reference_urls",
        "published_date",
        "lastmodified_date",
    )


def cvss_metrics(feed_pages: DataFrame) -> DataFrame:
    """Each item's CVSS v3 metrics under the all-or-none rule."""
    return feedsrc.flat_items(feed_pages).select(
        "page_file", "item_pos", "id", "scored", "base_score", "base_severity", "attack_vector", "attack_complexity"
    )


def published_since(feed_pages: DataFrame, since: str = FEED_SINCE) -> DataFrame:
    """Flattened items published at or after ``since``; undated items are dropped."""
    return (
        feedsrc.flat_items(feed_pages)
        .where(F.col("published_date") >= ntz(since))
        .select("page_file", "item_pos", "id", "published_date")
    )


def feed_records(feed_pages: DataFrame, since: str = FEED_SINCE, provenance: bool = False) -> DataFrame:
    """Record-table rows made from landed pages, with the publication cut-off and ``published_year``.

    With ``provenance`` the page's ``landed_at`` is kept too (for merges).
    """
    items = feedsrc.flat_items(feed_pages).where(F.col("published_date") >= ntz(since))
    extra = ["landed_at"] if provenance else []
    return items.select(*RECORD_COLUMNS, F.year("published_date").cast("int").alias("published_year"), *extra)


def duplicate_items(feed_pages: DataFrame) -> DataFrame:
    """Ids found in two or more items of usable pages: items, files, offsets, versions, latest."""
    items = feedsrc.flat_items(feed_pages)
    per_id = items.groupBy("id").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"),
        F.count_distinct("page_file").cast("long").alias("files"),
        F.count_distinct("start_index").cast("long").alias("offsets"),
        F.count_distinct("lastmodified_date").cast("long").alias("versions"),
        F.max("lastmodified_date").alias("latest_modified"),
    )
    return per_id.where(F.col("occurrences") >= 2)


def _coverage(feed_pages: DataFrame, start: int, page_size: int) -> tuple[DataFrame | None, int | None]:
    """Expected offsets (start_index, usable), and the feed's total; no offsets if no page is usable.

    Offsets run from ``start`` in steps of ``page_size`` below the largest total of a usable
    page. ``usable`` is null where no file landed. Bodies are read once, for one small row per offset.
    """
    status = feedsrc.page_status(feed_pages).groupBy("start_index")
    total = F.max(F.when(F.col("parsed"), F.col("total_results")))
    landed = saved(status.agg(F.max("parsed").alias("usable"), total.alias("total")), "landed-offsets")
    known = landed.agg(F.max("usable").alias("usable"), F.max("total").alias("total")).first()
    if not known["usable"]:
        return None, None
    offsets = feed_pages.sparkSession.range(start, known["total"] or start, page_size).withColumnRenamed("id", "start_index")
    return offsets.join(landed.select("start_index", "usable"), "start_index", "left"), known["total"]


def missing_pages(feed_pages: DataFrame, start: int = 0, page_size: int = FEED_PAGE_SIZE) -> DataFrame:
    """Expected offsets with no usable page: start_index and reason ('bad' if something landed there).

    With no usable page at all, the single row is ``start`` with reason 'absent'.
    """
    offsets, _ = _coverage(feed_pages, start, page_size)
    if offsets is None:
        return feed_pages.sparkSession.range(1).select(F.lit(start).cast("long").alias("start_index"), F.lit("absent").alias("reason"))
    reason = F.when(F.col("usable").isNull(), F.lit("absent")).otherwise(F.lit("bad"))
    return offsets.where(~F.coalesce("usable", F.lit(False))).select("start_index", reason.alias("reason"))


def refetch_plan(feed_pages: DataFrame, page_size: int = FEED_PAGE_SIZE) -> DataFrame:
    """Offsets to fetch again, why, and the newest file that landed there.

    An offset is done once any good file landed for it, in whatever order.
    """
    landed = saved(feedsrc.page_status(feed_pages), "landed-files")
    newest = F.max_by(F.struct("reason", "page_file", "landed_at"), F.struct("landed_at", "page_file"))
    offsets = landed.groupBy("start_index").agg(newest.alias("newest"), F.bool_and(F.col("reason").isNotNull()).alias("bad"))
    absent = missing_pages(landed, 0, page_size).join(offsets, "start_index", "left_anti")
    return offsets.where("bad").select("start_index", "newest.*").unionByName(absent, allowMissingColumns=True)


def resume_point(feed_pages: DataFrame, start: int = 0, page_size: int = FEED_PAGE_SIZE) -> DataFrame:
    """Where a stopped fetch must restart, with expected and covered page counts and the total."""
    offsets, total = _coverage(feed_pages, start, page_size)
    if offsets is None:
        nothing = {"resume_index": start, "expected_pages": 0, "covered_pages": 0, "total_results": None}
        return feed_pages.sparkSession.range(1).select(*[F.lit(v).cast("long").alias(k) for k, v in nothing.items()])
    covered = F.coalesce("usable", F.lit(False))
    return offsets.agg(
        F.min(F.when(~covered, F.col("start_index"))).alias("resume_index"),
        F.count("*").alias("expected_pages"),
        F.count_if(covered).alias("covered_pages"),
        F.lit(total).cast("long").alias("total_results"),
    )


def ingest_table(
    spark: SparkSession,
    feed_pages: DataFrame,
    table_path: str,
    bad_pages_path: str,
    missing_pages_path: str,
    since: str = FEED_SINCE,
    start: int = 0,
    page_size: int = FEED_PAGE_SIZE,
) -> DataFrame:
    """Write the record table from landed pages, plus the bad-page and missing-offset reports.

    The table replaces whatever was at ``table_path`` and is partitioned by
    ``published_year``; the reports are small Parquet datasets. Returns the
    written table, read back. Bodies are parsed once; the three writes share the
    flat items, stored in the scratch folder.
    """
    items = saved(feedsrc.item_rows(feed_pages), "feed-items")
    sinks.write_table(feed_records(items, since), table_path)
    feedsrc.bad_pages(items).write.mode("overwrite").parquet(bad_pages_path)
    missing_pages(items, start, page_size).write.mode("overwrite").parquet(missing_pages_path)
    return sinks.read_written_table(spark, table_path)


def _pooled(records: DataFrame, feed_pages: DataFrame, since: str) -> DataFrame:
    table_rows = records.select(*RECORD_COLUMNS, F.lit(0).alias("from_feed"), F.lit(None).cast("timestamp_ntz").alias("landed_at"))
    feed_rows = feed_records(feed_pages, since, provenance=True).select(
        *RECORD_COLUMNS, F.lit(1).alias("from_feed"), "landed_at"
    )
    return table_rows.unionByName(feed_rows)


def merged(records: DataFrame, feed_pages: DataFrame, since: str = FEED_SINCE) -> DataFrame:
    """Table rows and landed feed rows pooled, one row per id: its newest version.

    At equal dates a feed row beats a table row, and a later-landed page beats an
    earlier one; a late page with an older version never replaces a newer one.
    """
    return latest_per_key(
        _pooled(records, feed_pages, since), "id", RECORD_COLUMNS, [F.col("from_feed"), F.col("landed_at")]
    )


def upsert(
    spark: SparkSession, records: DataFrame, feed_pages: DataFrame, table_path: str, since: str = FEED_SINCE
) -> DataFrame:
    """Write the merged table (replacing ``table_path``) and return it read back.

    The merged rows are stored first, because writing them in ranges reads them twice.
    """
    sinks.write_table(saved(merged(records, feed_pages, since), "merged-records"), table_path)
    return sinks.read_written_table(spark, table_path).select(*RECORD_COLUMNS)


def table_changes(records: DataFrame, feed_pages: DataFrame, since: str = FEED_SINCE) -> DataFrame:
    """Per id among the landed feed rows: what an upsert would do ('insert', 'update', 'unchanged')."""
    feed_side = feed_records(feed_pages, since).groupBy("id").agg(F.max("lastmodified_date").alias("feed_modified"))
    table_side = records.groupBy("id").agg(
        F.max("lastmodified_date").alias("table_modified"), F.lit(True).alias("in_table")
    )
    joined = feed_side.join(table_side, "id", "left")
    action = (
        F.when(F.col("in_table").isNull(), F.lit("insert"))
        .when(
            F.col("feed_modified").isNotNull()
            & (F.col("table_modified").isNull() | (F.col("table_modified") < F.col("feed_modified"))),
            F.lit("update"),
        )
        .otherwise(F.lit("unchanged"))
    )
    return joined.select("id", "feed_modified", "table_modified", action.alias("action"))


def fresh_records(records: DataFrame, feed_pages: DataFrame, since: str = FEED_SINCE) -> DataFrame:
    """The rows that :func:`upsert` inserts or updates, one per id."""
    items = saved(feedsrc.flat_items(feed_pages), "feed-items")
    changed = saved(table_changes(records, items, since).where("action <> 'unchanged'").select("id"), "changed-ids")
    return merged(records.join(changed, "id", "left_semi"), items.join(changed, "id", "left_semi"), since)


def fetch_run_pages(
    feed_pages: DataFrame, start: int = 0, page_size: int = FEED_PAGE_SIZE
) -> tuple[DataFrame, int | None]:
    """The pages one sequential fetch run from ``start`` takes, and the offset where it stops.

    Each offset uses its latest usable landing. With T the total of the page at
    ``start``, the run takes ``start, start+P, ...`` below T and stops before the
    first offset without a usable page; the stop is None when it reaches T.
    """
    usable = feedsrc.page_status(feed_pages).where("parsed").groupBy("start_index")
    newest = F.max_by(F.struct("page_file", "total_results"), F.struct("landed_at", "page_file"))
    latest = saved(usable.agg(newest.alias("page")).select("start_index", "page.*"), "run-pages")
    first = latest.where(F.col("start_index") == start).first()
    if first is None:
        return latest.where(F.lit(False)), start
    end = max(first["total_results"] or 0, start + 1)
    offsets = feed_pages.sparkSession.range(start, end, page_size).withColumnRenamed("id", "start_index")
    stop = offsets.join(latest, "start_index", "left_anti").agg(F.min("start_index")).first()[0]
    inside = (F.col("start_index") >= start) & (F.col("start_index") < (end if stop is None else stop))
    return latest.where(inside & ((F.col("start_index") - start) % page_size == 0)), stop


def fetch_run(
    feed_pages: DataFrame, shard_path: str, start: int = 0, page_size: int = FEED_PAGE_SIZE
) -> tuple[DataFrame, int | None]:
    """Redo one fetch run into one CSV shard at ``shard_path``.

    The shard has the nine-column header if any record is scored, else the first
    five columns; nothing is written when the start offset has no usable page.
    Returns the shard rows, numbered in offset then item order as ``position``, and the
    offset where the run stopped (None when it reached the total).
    """
    items = saved(feedsrc.item_rows(feed_pages), "feed-items")
    pages, stop = fetch_run_pages(items, start, page_size)
    taken = feedsrc.flat_items(items).join(pages.select("page_file"), "page_file", "left_semi")
    numbered = number_rows(taken, [F.col("start_index").asc(), F.col("item_pos").asc()], "start_index", "position")
    text = numbered.select(
        "position",
        "id",
        "description",
        F.when(F.size("reference_urls") > 0, F.array_join("reference_urls", ";")).alias("references"),
        "publishedDate",
        "lastModifiedDate",
        F.col("attack_vector").alias("attackVector"),
        F.col("attack_complexity").alias("attackComplexity"),
        score_text("base_score").alias("baseScore"),
        F.col("base_severity").alias("baseSeverity"),
    )
    rows = saved(text, "run-rows")
    if stop != start:
        columns = SHORT_SHARD_COLUMNS if rows.where("baseScore is not null").isEmpty() else SHARD_COLUMNS
        sinks.write_single_csv(rows.orderBy("position").select(*columns), shard_path)
    return rows, stop
