"""Every named job equals its plain SQL statement on the stored tables."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from tests.oracle import assert_same, duck
from vulnscope.plans import catalog
from vulnscope.plans import catalog_sql as sql

PAIRS = {
    "flagship_search": sql.FLAGSHIP_SEARCH,
    "search_all": sql.ALL_RECORDS_NUMBERED,
    "search_by_id": sql.ID_SEARCH,
    "search_keyword": sql.KEYWORD_SEARCH,
    "search_keyword_prefix": sql.PREFIX_SEARCH,
    "search_keyword_suffix": sql.SUFFIX_SEARCH,
    "search_keyword_wildcard": sql.WILDCARD_SEARCH,
    "search_keyword_weighted": sql.WEIGHTED_KEYWORD_SEARCH,
    "search_date_range": sql.DATE_RANGE_SEARCH,
    "search_score_range": sql.SCORE_RANGE_SEARCH,
    "search_combined": sql.COMBINED_SEARCH,
    "search_ranked": sql.RANKED_SEARCH,
    "search_page": sql.KEYWORD_SEARCH_PAGE_2,
    "search_job": sql.COMBINED_SEARCH_PAGE_1,
    "search_stats": sql.KEYWORD_SEARCH_STATS,
    "search_stats_weighted": sql.WEIGHTED_KEYWORD_STATS,
    "search_match_count": sql.COMBINED_MATCH_COUNT,
    "top_latest": sql.TEN_LATEST,
    "top_critical": sql.TEN_MOST_CRITICAL,
    "recent_scored": sql.RECENT_SCORED,
    "overview_page": sql.OVERVIEW_LISTS,
    "lookup_by_id": sql.LOOKUP_NEWEST_VERSION,
    "record_detail": sql.RECORD_DETAIL_PAGE,
    "display_labels": sql.ROW_LABELS,
    "reference_urls": sql.URL_ROWS,
    "table_view_scan": sql.WHOLE_TABLE,
    "counts_by_complexity": sql.COMPLEXITY_COUNTS,
    "counts_by_severity": sql.SEVERITY_COUNTS,
    "column_profile": sql.COLUMN_PROFILE,
    "table_preview": sql.PREVIEW_FIVE,
    "duplicate_id_report": sql.DUPLICATE_IDS,
    "cvss_invariant_check": sql.CVSS_PARTLY_NULL,
    "latest_version_per_id": sql.NEWEST_VERSION_PER_ID,
    "parse_search_requests": sql.TYPED_SUBMISSIONS,
    "results_request_search_link": sql.RESULTS_SEARCH_LINKS,
    "batch_detail_requests": sql.DETAIL_REQUESTS_RESOLVED,
    "batch_search_statistics": sql.SUBMISSION_STATISTICS,
    "batch_search_requests": sql.RESULTS_PAGES,
    "keyword_day_score_cells": sql.KEYWORD_DAY_SCORES,
    "severity_trend": sql.SEVERITY_BY_MONTH,
    "session_search_funnel": sql.SESSION_FUNNEL,
    "relevance_search": sql.RELEVANCE,
    "also_viewed": sql.ALSO_VIEWED,
    "id_suggestions": sql.NEAREST_IDS,
}

SCALES = ["sf0.001", "sf0.01", "odd"]

# Jobs that pick one row among rows tied on the version date. Where tied rows
# differ (the odd table set has such rows), any one is a right answer, so
# there only the id and date of the chosen row are compared.
TIE_TOLERANT = {"latest_version_per_id": ["id", "lastmodified_date"], "lookup_by_id": ["id", "lastmodified_date"],
                "record_detail": ["id", "lastmodified_date"],
                "batch_detail_requests": ["request_id", "cve_id", "found", "lastmodified_date"]}


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql_statement(spark, scale, name):
    folder = tables(scale)
    con = duck(folder)
    df = getattr(catalog, name)(spark, folder)
    query = PAIRS[name]
    # Lists that are ordered down to the id have no ties.
    tied = name not in ("relevance_search", "also_viewed")
    numbered = [c for c in df.columns if tied and c in ("position", "row_num", "rank", "row_no")]
    if scale == "odd" and numbered and name not in TIE_TOLERANT:
        # Rows tied on every ordering key may swap numbers; compare the numbers
        # with the ordering keys only.
        keys = numbered + [c for c in ("list", "id", "published_date") if c in df.columns]
        df = df.select(*keys)
        query = f"SELECT {', '.join(keys)} FROM ({query})"
    elif scale == "odd" and name in TIE_TOLERANT:
        keys = TIE_TOLERANT[name]
        df = df.select(*keys)
        query = f"SELECT {', '.join(keys)} FROM ({query})"
    assert_same(df, con, query)
