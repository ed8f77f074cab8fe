"""Jobs that combine several tables, against plain-Python statements of the same results."""

from __future__ import annotations

import collections
import math

import pytest

from tests import brute
from tests.conftest import tables
from tests.test_feed_shards import bag, pybag
from vulnscope.plans import catalog


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def test_refetch_plan(spark, folder):
    landed, totals, usable = collections.defaultdict(list), [], False
    for page in brute.rows(folder, "feed_pages"):
        reason, items, total, _ = brute.decode(page["body"])
        landed[page["start_index"]].append((page["landed_at"], page["page_file"], reason))
        usable = usable or items is not None
        totals += [total] if items is not None and total is not None else []
    expected = []
    for offset, files in landed.items():
        if all(reason for _, _, reason in files):
            at, name, reason = max(files)
            expected.append({"start_index": offset, "reason": reason, "page_file": name, "landed_at": at})
    for offset in range(0, max(totals, default=0), 20) if usable else [0]:
        if offset not in landed:
            expected.append({"start_index": offset, "reason": "absent", "page_file": None, "landed_at": None})
    columns = ["start_index", "reason", "page_file", "landed_at"]
    got = catalog.feed_refetch_plan(spark, folder)
    assert got.columns == columns
    assert bag(got) == pybag(expected, columns)


def test_missing_record_demand(spark, folder):
    stored = {r["id"] for r in brute.rows(folder, "vuln_records")}
    feed = {r["id"] for r in brute.flat_items(folder)}
    shards = {r["id"] for r in brute.shard_records(folder)}
    wanted = collections.defaultdict(dict)
    for r in brute.rows(folder, "web_requests"):
        name = r["path"][1:]
        if r["method"] == "GET" and name and "/" not in name and name not in ("search", "search-results"):
            if name not in stored:
                wanted[name][r["request_id"]] = r
    expected = [
        {
            "cve_id": name,
            "requests": len(found),
            "sessions": len({r["session_id"] for r in found.values()}),
            "last_requested_at": max(r["requested_at"] for r in found.values()),
            "in_feed": name in feed,
            "in_shards": name in shards,
        }
        for name, found in wanted.items()
    ]
    got = catalog.missing_record_demand(spark, folder)
    assert bag(got) == pybag(expected, got.columns)


def test_score_history(spark, folder):
    sources = {
        "in_feed": brute.flat_items(folder),
        "in_shards": [brute.conform(r) for r in brute.shard_records(folder)],
        "in_table": brute.rows(folder, "vuln_records"),
    }
    pool = collections.defaultdict(lambda: collections.defaultdict(list))
    for name, found in sources.items():
        for r in found:
            if r["id"] is not None and r["lastmodified_date"] is not None:
                score = r["base_score"]
                score = None if score is None or math.isnan(score) else score
                at = r["lastmodified_date"].replace(tzinfo=None)
                pool[r["id"]][at].append((name, score))
    expected = []
    for ident, versions in pool.items():
        before, dates = None, sorted(versions)
        for k, at in enumerate(dates):
            score = max((s for _, s in versions[at] if s is not None), default=None)
            if k == 0:
                change = "first"
            elif score == before:
                change = "same"
            elif before is None or score is None:
                change = "scored" if before is None else "unscored"
            else:
                change = "raised" if score > before else "lowered"
            names = {n for n, _ in versions[at]}
            expected.append(
                {"id": ident, "lastmodified_date": at, "version_no": k + 1, "base_score": score, "previous_score": before,
                 "valid_until": dates[k + 1] if k + 1 < len(dates) else None, "score_change": change}
                | {n: n in names for n in sources}
            )
            before = score
    got = catalog.score_history(spark, folder)
    assert bag(got) == pybag(expected, got.columns)
