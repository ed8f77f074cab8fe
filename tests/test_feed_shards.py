"""Feed and shard jobs against plain-Python statements of the same results."""

from __future__ import annotations

import collections
import json

import pytest

from tests import brute
from tests.conftest import tables
from tests.oracle import norm
from vulnscope.plans import catalog

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return tables(request.param)


def bag(df, columns=None):
    columns = columns or df.columns
    return collections.Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def pybag(dicts, columns):
    return collections.Counter(tuple(norm(d[c]) for c in columns) for d in dicts)


def test_page_scan_and_bad_pages(spark, folder):
    expected_scan, expected_bad = [], []
    for p in brute.rows(folder, "feed_pages"):
        reason, items, total, start = brute.decode(p["body"])
        parsed = items is not None
        expected_scan.append(
            {**p, "parsed": parsed, "total_results": total if parsed else None,
             "body_start_index": start if parsed else None, "item_count": len(items) if parsed else None}
        )
        if reason is not None:
            noid = sum(1 for it in items if brute.item_id(it) is None) if reason == "item_without_id" else None
            expected_bad.append({**p, "reason": reason, "items_without_id": noid})
    scan = catalog.feed_page_scan(spark, folder)
    assert bag(scan) == pybag(expected_scan, scan.columns)
    bad = catalog.feed_bad_pages(spark, folder)
    assert bag(bad) == pybag(expected_bad, bad.columns)


def _canon(text: str) -> str:
    """A JSON value's canonical text: keys sorted, every number as a float (5 equals 5.0)."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def test_items_without_id(spark, folder):
    expected = []
    for p in brute.rows(folder, "feed_pages"):
        _reason, items, _t, _s = brute.decode(p["body"])
        for pos, it in enumerate(items or []):
            if brute.item_id(it) is None:
                expected.append((p["page_file"], p["start_index"], pos, _canon(json.dumps(it))))
    got = [
        (r.page_file, r.start_index, r.item_pos, _canon(r.item))
        for r in catalog.feed_items_without_id(spark, folder).collect()
    ]
    assert collections.Counter(got) == collections.Counter(expected)


def test_flatten_metrics_and_cutoff(spark, folder):
    items = brute.flat_items(folder)
    flat = catalog.feed_flatten(spark, folder)
    assert bag(flat) == pybag(items, flat.columns)
    metrics = catalog.feed_cvss_metrics(spark, folder)
    assert bag(metrics) == pybag(items, metrics.columns)
    since = catalog.feed_published_since(spark, folder)
    cutoff = brute.feed_time("2019-01-01T00:00Z")
    kept = [i for i in items if i["published_date"] is not None and i["published_date"] >= cutoff]
    assert bag(since) == pybag(kept, since.columns)


def test_duplicate_items(spark, folder):
    by_id = collections.defaultdict(list)
    for i in brute.flat_items(folder):
        by_id[i["id"]].append(i)
    expected = []
    for ident, group in by_id.items():
        if len(group) < 2:
            continue
        dates = {g["lastmodified_date"] for g in group if g["lastmodified_date"] is not None}
        expected.append(
            {"id": ident, "occurrences": len(group), "files": len({g["page_file"] for g in group}),
             "offsets": len({g["start_index"] for g in group}), "versions": len(dates),
             "latest_modified": max(dates) if dates else None}
        )
    got = catalog.feed_duplicate_items(spark, folder)
    assert bag(got) == pybag(expected, got.columns)


def _coverage(folder, start=0, size=20):
    pages = brute.rows(folder, "feed_pages")
    usable, landed, totals = set(), set(), []
    for p in pages:
        _reason, items, total, _s = brute.decode(p["body"])
        landed.add(p["start_index"])
        if items is not None:
            usable.add(p["start_index"])
            if total is not None:
                totals.append(total)
    return usable, landed, (max(totals) if totals else None), bool(usable)


def test_missing_pages_and_resume_point(spark, folder):
    usable, landed, total, any_usable = _coverage(folder)
    expected_offsets = list(range(0, total, 20)) if total else []
    missing = [o for o in expected_offsets if o not in usable]
    expected = [(o, "bad" if o in landed else "absent") for o in missing] if any_usable else [(0, "absent")]
    got = catalog.feed_missing_pages(spark, folder).collect()
    assert collections.Counter((r.start_index, r.reason) for r in got) == collections.Counter(expected)
    resume = catalog.feed_resume_point(spark, folder).collect()
    assert len(resume) == 1
    r = resume[0]
    assert r.resume_index == (min(missing) if missing else None)
    assert r.expected_pages == len(expected_offsets)
    assert r.covered_pages == len(expected_offsets) - len(missing)
    assert r.total_results == total


def test_ingest_table(spark, folder):
    cutoff = brute.feed_time("2019-01-01T00:00Z")
    expected = [
        {**i, "published_year": i["published_date"].year}
        for i in brute.flat_items(folder)
        if i["published_date"] is not None and i["published_date"] >= cutoff
    ]
    got = catalog.ingest_feed_table(spark, folder)
    assert bag(got) == pybag(expected, got.columns)


def test_shard_scan_union_conform(spark, folder):
    recs = brute.shard_records(folder)
    scan = catalog.csv_shard_scan(spark, folder)
    assert bag(scan) == pybag(recs, scan.columns)
    union = catalog.union_shards(spark, folder)
    assert bag(union) == pybag(recs, union.columns)
    conformed = [{"file_name": r["file_name"], "record_no": r["record_no"], **brute.conform(r)} for r in recs]
    got = catalog.conform_schema(spark, folder)
    assert bag(got) == pybag(conformed, got.columns)
    combined = catalog.combine_shards_table(spark, folder)
    assert bag(combined) == pybag([brute.conform(r) for r in recs], combined.columns)


def test_shard_discovery(spark, folder):
    expected = []
    for f in brute.rows(folder, "shard_files"):
        n = f["file_name"]
        if n.endswith(".csv") and n not in ("cves.csv", "test.csv"):
            first = f["content"].split("\n", 1)[0]
            expected.append({"file_name": n, "written_at": f["written_at"], "header": first.removesuffix("\r")})
    got = catalog.csv_shard_discovery(spark, folder)
    assert bag(got) == pybag(expected, got.columns)
    names = {r.file_name for r in got.collect()}
    assert not any(n in names for n in ("cves.csv", "test.csv", "CVES_OLD.CSV", "cves_2020.csv.bak", "notes.txt"))


def test_shard_bad_records(spark, folder):
    expected = []
    for r in brute.shard_records(folder):
        problems = []
        if r["id"] is None:
            problems.append("id")
        for col in ("publishedDate", "lastModifiedDate"):
            if r[col] is not None and brute.feed_time(r[col]) is None:
                problems.append(col)
        if r["baseScore"] is not None and not brute.DECIMAL.match(r["baseScore"]):
            problems.append("baseScore")
        if problems:
            expected.append({"file_name": r["file_name"], "record_no": r["record_no"], "problems": tuple(problems)})
    got = catalog.shard_bad_records(spark, folder)
    assert bag(got) == pybag(expected, got.columns)


def test_store_load_keeps_newest(spark, folder):
    best = {}
    for r in brute.shard_records(folder):
        c = brute.conform(r)
        key = (c["lastmodified_date"] is not None, c["lastmodified_date"] or 0, r["written_at"])
        cur = best.get(c["id"])
        if cur is None or key > cur[0]:
            best[c["id"]] = (key, c)
    got = catalog.store_load_from_shards(spark, folder).collect()
    assert len(got) == len(best)
    for row in got:
        key, c = best[row.id]
        assert norm(row.lastmodified_date) == norm(c["lastmodified_date"])
