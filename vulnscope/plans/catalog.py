"""Named jobs with their standard parameters, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``
(``vuln_records``, ``feed_pages``, ``shard_files``, ``web_requests``). Every
function reads whole tables and returns a lazy DataFrame; jobs whose purpose
is to write files write them under the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnscope.operators import profile as prof
from vulnscope.operators.search import Criteria
from vulnscope.operators.versions import latest_version, lookup
from vulnscope.plans import batch_search, discovery, history, ingest, reach, reports, requests, search, shards
from vulnscope.session import saved, scratch_dir
from vulnscope.sources import feed as feedsrc
from vulnscope.sources import sinks
from vulnscope.sources.tables import read_feed_pages, read_records, read_shard_files, read_web_requests

# Standard parameters of the named jobs.
FLAGSHIP_KEYWORD = "the"
KEYWORD = "overflow"
PREFIX_KEYWORD = "sql"
SUFFIX_KEYWORD = "issue."
WILDCARD_KEYWORD = "o_erflow"
WEIGHTED_KEYWORD = "sql"
LOOKUP_ID = "CVE-2020-20000000"
SEARCH_ID = "CVE-2020-20000383"
DATE_RANGE = ("2020-03-01", "2020-06-30")
SCORE_RANGE = (7.0, 8.9)
COMBINED = Criteria(keyword="overflow", start_date="2019-06-01", end_date="2020-12-31", end_score=9.0)
PAGE, PER_PAGE = 2, 10


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir)


# --- search --------------------------------------------------------------------


def flagship_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest 2020 records mentioning 'the' and scoring 7 to 10."""
    return search.flagship_search(_records(spark, tables_dir), FLAGSHIP_KEYWORD, 2020, 10)


def search_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record in results form, newest first, numbered."""
    return search.search_all(_records(spark, tables_dir))


def search_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of one id, numbered newest first."""
    return search.search_by_id(_records(spark, tables_dir), SEARCH_ID)


def search_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose description contains the keyword anywhere, ignoring case."""
    return search.search_results(_records(spark, tables_dir), Criteria(keyword=KEYWORD))


def search_keyword_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose description starts with the keyword, ignoring case."""
    return search.search_results(_records(spark, tables_dir), Criteria(keyword=PREFIX_KEYWORD, keyword_mode="prefix"))


def search_keyword_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose description ends with the keyword, ignoring case."""
    return search.search_results(_records(spark, tables_dir), Criteria(keyword=SUFFIX_KEYWORD, keyword_mode="suffix"))


def search_keyword_wildcard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword search where '%' and '_' in the keyword act as wildcards."""
    return search.search_results(
        _records(spark, tables_dir), Criteria(keyword=WILDCARD_KEYWORD, keyword_mode="wildcard")
    )


def search_keyword_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword matches repeated once per pattern they meet."""
    return search.search_weighted(_records(spark, tables_dir), WEIGHTED_KEYWORD)


def search_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records published within whole days."""
    start, end = DATE_RANGE
    return search.search_results(_records(spark, tables_dir), Criteria(start_date=start, end_date=end))


def search_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records within an inclusive score range."""
    low, high = SCORE_RANGE
    return search.search_results(_records(spark, tables_dir), Criteria(start_score=low, end_score=high))


def search_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows matching keyword, date and score criteria at once."""
    return search.search_combined(_records(spark, tables_dir), COMBINED)


def search_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match of the combined search with its row number."""
    return search.search_ranked(_records(spark, tables_dir), COMBINED)


def search_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 2 (ten rows a page) of the keyword search."""
    return search.search_page(_records(spark, tables_dir), Criteria(keyword=KEYWORD), PAGE, PER_PAGE)


def search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results page of the combined search (its statistics: :func:`search_stats`)."""
    page, _stats = search.search_job(_records(spark, tables_dir), COMBINED, 1, PER_PAGE)
    return page


def search_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match count and score statistics of the keyword search."""
    return search.search_stats(_records(spark, tables_dir), Criteria(keyword=KEYWORD))


def search_stats_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics where a keyword match counts once per pattern it meets."""
    return search.search_stats_weighted(_records(spark, tables_dir), Criteria(keyword=WEIGHTED_KEYWORD))


def search_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of records matching the combined search."""
    return search.search_match_count(_records(spark, tables_dir), COMBINED)


# --- overview and detail ---------------------------------------------------------


def top_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most recently published records."""
    return reports.top_latest(_records(spark, tables_dir), 10)


def top_critical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-scored records since 2021-02-04."""
    return reports.top_critical(_records(spark, tables_dir), "2021-02-04", 10)


def recent_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored records published since 2021-02-04."""
    return reports.recent_scored(_records(spark, tables_dir), "2021-02-04")


def overview_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both overview lists."""
    return reports.overview(_records(spark, tables_dir), 10, "2021-02-04")


def lookup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of one record."""
    return lookup(_records(spark, tables_dir), LOOKUP_ID)


def record_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail page of one record."""
    return reports.record_detail(_records(spark, tables_dir), LOOKUP_ID)


def display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and vector labels of every row."""
    return reports.display_labels(_records(spark, tables_dir))


def reference_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored reference URL."""
    return reports.reference_urls(_records(spark, tables_dir))


def table_view_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record table registered as view ``cves`` and scanned."""
    return reports.table_view(_records(spark, tables_dir), "cves")


# --- profiles ------------------------------------------------------------------------


def counts_by_complexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per attack complexity, most frequent first."""
    return prof.value_counts(_records(spark, tables_dir), "attack_complexity")


def counts_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per base severity, most frequent first."""
    return prof.value_counts(_records(spark, tables_dir), "base_severity")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type, row count and non-null count of every column."""
    return prof.column_profile(_records(spark, tables_dir))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows by id."""
    return prof.preview(_records(spark, tables_dir), 5)


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once."""
    return prof.duplicate_ids(_records(spark, tables_dir))


def cvss_invariant_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose CVSS v3 columns are partly null."""
    return prof.cvss_violations(_records(spark, tables_dir))


def latest_version_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id, its newest version."""
    return latest_version(_records(spark, tables_dir))


# --- feed ----------------------------------------------------------------------------

FEED_TEST_PAGE_SIZE = 20


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_pages(spark, tables_dir)


def feed_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file decoded: offset, total, item count."""
    return feedsrc.page_scan(_pages(spark, tables_dir))


def feed_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that are not usable pages, with the reason."""
    return feedsrc.bad_pages(_pages(spark, tables_dir))


def feed_items_without_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of usable pages that have no id."""
    return feedsrc.items_without_id(_pages(spark, tables_dir))


def feed_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item with an id, with provenance."""
    return ingest.flatten(_pages(spark, tables_dir))


def feed_cvss_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's CVSS v3 metrics, all four or none."""
    return ingest.cvss_metrics(_pages(spark, tables_dir))


def feed_published_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items published at or after the feed's cut-off."""
    return ingest.published_since(_pages(spark, tables_dir))


def feed_duplicate_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids found in more than one feed item."""
    return ingest.duplicate_items(_pages(spark, tables_dir))


def feed_missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets no usable page covers (pages of 20)."""
    return ingest.missing_pages(_pages(spark, tables_dir), 0, FEED_TEST_PAGE_SIZE)


def feed_resume_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a stopped fetch restarts (pages of 20)."""
    return ingest.resume_point(_pages(spark, tables_dir), 0, FEED_TEST_PAGE_SIZE)


def ingest_feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages to the partitioned record table, with bad-page and missing-offset reports."""
    out = scratch_dir(spark, "ingest")
    return ingest.ingest_table(
        spark,
        _pages(spark, tables_dir),
        f"{out}/table",
        f"{out}/bad_pages",
        f"{out}/missing_pages",
        page_size=FEED_TEST_PAGE_SIZE,
    )


def upsert_feed_into_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed records merged into the record table, newest version per id."""
    out = scratch_dir(spark, "upsert")
    return ingest.upsert(spark, _records(spark, tables_dir), _pages(spark, tables_dir), f"{out}/table")


def feed_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an upsert of the landed feed would do to each id."""
    return ingest.table_changes(_records(spark, tables_dir), _pages(spark, tables_dir))


def fetch_run_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fetch run from offset 0 redone into a CSV shard (pages of 20), with its stop offset beside it."""
    out = scratch_dir(spark, "fetch-run")
    rows, stop = ingest.fetch_run(_pages(spark, tables_dir), f"{out}/shard", 0, FEED_TEST_PAGE_SIZE)
    spark.range(1).select(F.lit(stop).cast("long").alias("stop_index")).write.json(f"{out}/stop")
    return rows


# --- CSV shards ------------------------------------------------------------------------


def _shard_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shard_files(spark, tables_dir)


def csv_shard_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard files to combine and their headers."""
    return shards.discovery(_shard_files(spark, tables_dir))


def csv_shard_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shard record as text, bound by header name."""
    return shards.scan(_shard_files(spark, tables_dir))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard records conformed to typed record columns."""
    return shards.conform(_shard_files(spark, tables_dir))


def union_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All shards stacked by column name."""
    return shards.union(_shard_files(spark, tables_dir))


def shard_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard records that cannot be conformed."""
    return shards.bad_records(_shard_files(spark, tables_dir))


def combine_shards_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All shards combined into the typed table, written as CSV and Parquet."""
    out = scratch_dir(spark, "combine")
    return shards.combine(spark, _shard_files(spark, tables_dir), f"{out}/cves_csv", f"{out}/table")


def store_load_from_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard records loaded into a table keyed by id, newest version each."""
    out = scratch_dir(spark, "store")
    return shards.load_store(spark, _shard_files(spark, tables_dir), f"{out}/store")


def csv_shard_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record table written as CSV shards, read back as text."""
    out = scratch_dir(spark, "csv-write")
    return shards.write_shards(spark, _records(spark, tables_dir), f"{out}/shards")


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record table written to CSV and read back typed."""
    out = scratch_dir(spark, "csv-roundtrip")
    return shards.roundtrip(spark, _records(spark, tables_dir), f"{out}/shards")


def table_write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record table written as Parquet partitioned by year and read back."""
    out = scratch_dir(spark, "table")
    records = _records(spark, tables_dir)
    sinks.write_table(records, f"{out}/table")
    return sinks.read_written_table(spark, f"{out}/table")


# --- request log ---------------------------------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_web_requests(spark, tables_dir)


def parse_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submitted search form, typed, with its unreadable fields."""
    return requests.parse_submissions(_log(spark, tables_dir))


def results_request_search_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each results-page request linked to the search it shows."""
    return requests.results_links(_log(spark, tables_dir))


def batch_detail_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detail-page request resolved to the record version it shows."""
    return requests.detail_requests(_log(spark, tables_dir), _records(spark, tables_dir))


def batch_search_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match count and score statistics of every logged search submission."""
    return batch_search.search_statistics(_log(spark, tables_dir), _records(spark, tables_dir))


def batch_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that every logged results page shows."""
    return batch_search.results_pages(_log(spark, tables_dir), _records(spark, tables_dir))


def keyword_day_score_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per logged keyword, publication day and exact score."""
    return batch_search.keyword_day_scores(_log(spark, tables_dir), _records(spark, tables_dir))


def search_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged searches that records new in the feed match, with the highest-scored one."""
    fresh = saved(ingest.fresh_records(_records(spark, tables_dir), _pages(spark, tables_dir)), "fresh-records")
    return batch_search.search_alerts(_log(spark, tables_dir), fresh)


def session_search_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each session gets from search to results page to detail view."""
    return requests.session_funnel(_log(spark, tables_dir))


def missing_record_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ids that the record table lacks, and whether feed pages or shards have them."""
    shard_ids = shards.scan(_shard_files(spark, tables_dir)).select("id")
    feed_ids = ingest.flatten(_pages(spark, tables_dir)).select("id")
    return requests.missing_demand(_log(spark, tables_dir), _records(spark, tables_dir), feed_ids, shard_ids)


# --- history -------------------------------------------------------------------------------


def severity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity mix and mean score of the records published each month."""
    return history.severity_trend(_records(spark, tables_dir))


def score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every record, from feed pages, shards and table, with its change of score."""
    return history.score_history(_pages(spark, tables_dir), _shard_files(spark, tables_dir), _records(spark, tables_dir))


def feed_refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page offsets to fetch again, and why (pages of 20)."""
    return ingest.refetch_plan(_pages(spark, tables_dir), FEED_TEST_PAGE_SIZE)


def source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record versions on which feed pages, shards and table disagree, column by column."""
    return history.source_conflicts(_pages(spark, tables_dir), _shard_files(spark, tables_dir), _records(spark, tables_dir))


def stale_detail_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail pages that showed an outdated record though a newer version had landed."""
    items = feedsrc.flat_items(_pages(spark, tables_dir)).select("id", "lastmodified_date", "landed_at")
    return requests.stale_views(_log(spark, tables_dir), _records(spark, tables_dir), items)


# --- discovery -----------------------------------------------------------------------------


def relevance_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most relevant records for every logged keyword."""
    return discovery.relevance_search(_log(spark, tables_dir), _records(spark, tables_dir))


def advisory_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records grouped by shared reference URLs."""
    return discovery.advisory_groups(_records(spark, tables_dir))


def also_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each viewed record, the ten that are most typically viewed in the same sessions."""
    return discovery.also_viewed(_log(spark, tables_dir), _records(spark, tables_dir))


def id_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest stored ids to every requested id that the table lacks."""
    return discovery.id_suggestions(_log(spark, tables_dir), _records(spark, tables_dir))


def reach_by_day_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different visitors and requested ids of every range of days, from stored summaries per day."""
    return reach.reach_of_ranges(saved(reach.day_summaries(_log(spark, tables_dir)), "day-summaries"))
