"""Logged searches stay exact when keywords and questions are worked off in many small parts."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from vulnscope.plans import catalog
from vulnscope.plans import catalog_sql as sql


def test_records_without_dates_or_scores(spark):
    columns = "id string, description string, published_date timestamp_ntz, base_score double"
    rest = "null lastmodified_date, null base_severity, null attack_vector, null attack_complexity, null reference_urls"
    rows = [("a", "One", None, None), ("b", None, None, None), ("b", None, None, None)]
    records = spark.createDataFrame(rows, columns).selectExpr(
        "*", *[f"cast({c.split()[0]} as string) {c.split()[1]}" for c in rest.split(", ")]
    )
    # Search forms made up for the test.
    forms = [(1, "", ""), (2, "one", ""), (3, "", "2021-01-01"), (4, "none", ""), (5, "", "soon")]
    log = spark.createDataFrame(forms, "request_id long, form_keyword string, form_end_date string").selectExpr(
        "*", "'s' session_id", "timestamp_ntz'2021-03-10 00:00:00' requested_at", "'POST' method", "'/search' path",
        "'' form_cve_id", "'' form_start_date", "'' form_start_score", "'' form_end_score",
    )
    found = catalog.batch_search.search_statistics(log, records).collect()
    assert {r.request_id: r.match_count for r in found} == {1: 3, 2: 1, 3: 0, 4: 0, 5: 0}
    assert all(r.mean_score is None and r.min_score is None and r.max_score is None for r in found)


def matches(search, record) -> bool:
    day, score = record.published_date and record.published_date.date(), record.base_score
    return (
        (search.cve_id is None or record.id == search.cve_id)
        and (search.keyword is None or search.keyword.lower() in (record.description or "").lower())
        and (search.start_date is None or (day is not None and day >= search.start_date))
        and (search.end_date is None or (day is not None and day <= search.end_date))
        and (search.start_score is None or (score is not None and score >= search.start_score))
        and (search.end_score is None or (score is not None and score <= search.end_score))
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_alerts_match_each_search_with_each_new_record(spark, scale):
    folder = tables(scale)
    changed = {r.id for r in catalog.feed_table_changes(spark, folder).where("action <> 'unchanged'").collect()}
    fresh = [r for r in catalog.upsert_feed_into_table(spark, folder).collect() if r.id in changed]
    expected = {}
    for search in catalog.parse_search_requests(spark, folder).where("valid").collect():
        found = [r for r in fresh if matches(search, r)]
        if found:
            top = min(found, key=lambda r: (r.base_score is None, -(r.base_score or 0), r.id))
            expected[search.request_id] = (search.session_id, len(found), top.id, top.base_score)
    got = catalog.search_alerts(spark, folder).collect()
    assert expected and {r.request_id: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected)
