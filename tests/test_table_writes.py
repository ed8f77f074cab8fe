"""Jobs that write the record table, against plain-Python statements of the rows they keep."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import math

import pytest

from tests import brute
from tests.conftest import tables
from tests.test_feed_shards import bag, pybag
from vulnscope.plans import catalog, ingest
from vulnscope.schema import FEED_SINCE, RECORD_COLUMNS, SHARD_COLUMNS
from vulnscope.sources.tables import read_feed_pages, read_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def stored(folder: str) -> list[dict]:
    found = brute.rows(folder, "vuln_records")
    for r in found:
        r["base_score"] = None if r["base_score"] is None or math.isnan(r["base_score"]) else r["base_score"]
        for name in ("published_date", "lastmodified_date"):
            r[name] = r[name] and r[name].replace(tzinfo=None)
    return found


def fed(folder: str) -> list[dict]:
    since = dt.datetime.fromisoformat(FEED_SINCE)
    return [r for r in brute.flat_items(folder) if r["published_date"] and r["published_date"] >= since]


def test_csv_round_trip(spark, folder):
    expected = []
    for r in stored(folder):
        urls = [part for url in r["reference_urls"] for part in url.split(";")]
        expected.append(r | {"description": r["description"] or None, "reference_urls": urls})
    assert bag(catalog.csv_roundtrip(spark, folder)) == pybag(expected, RECORD_COLUMNS)


def test_upsert_keeps_a_newest_row_of_each_id(spark, folder):
    pool = collections.defaultdict(list)
    for rank, found in enumerate((stored(folder), fed(folder))):
        for r in found:
            landed = r["landed_at"].replace(tzinfo=None) if rank else dt.datetime.min
            pool[r["id"]].append(((r["lastmodified_date"] or dt.datetime.min, rank, landed), r))
    allowed = {}
    for ident, found in pool.items():
        best = max(key for key, _ in found)
        allowed[ident] = pybag([r for key, r in found if key == best], RECORD_COLUMNS)
    got = bag(catalog.upsert_feed_into_table(spark, folder), RECORD_COLUMNS)
    assert sorted(row[0] for row in got.elements()) == sorted(allowed)
    assert all(row in allowed[row[0]] for row in got)


def test_table_changes(spark, folder):
    def newest(found):
        dates = collections.defaultdict(list)
        for r in found:
            dates[r["id"]] += [r["lastmodified_date"]] if r["lastmodified_date"] else []
        return {ident: max(own, default=None) for ident, own in dates.items()}

    feed, table, expected = newest(fed(folder)), newest(stored(folder)), []
    for ident, at in feed.items():
        before = table.get(ident)
        action = "update" if at and (before is None or before < at) else "unchanged"
        action = action if ident in table else "insert"
        expected.append({"id": ident, "feed_modified": at, "table_modified": before, "action": action})
    got = catalog.feed_table_changes(spark, folder)
    assert bag(got) == pybag(expected, got.columns)


def time_text(at: dt.datetime | None) -> str | None:
    return at and at.strftime("%Y-%m-%dT%H:%MZ")


def shard_row(r: dict) -> dict:
    return {
        "id": r["id"],
        "description": r["description"] or None,
        "references": ";".join(r["reference_urls"]) or None,
        "publishedDate": r.get("publishedDate", time_text(r["published_date"])),
        "lastModifiedDate": r.get("lastModifiedDate", time_text(r["lastmodified_date"])),
        "attackVector": r["attack_vector"],
        "attackComplexity": r["attack_complexity"],
        "baseScore": None if r["base_score"] is None else repr(float(r["base_score"])),
        "baseSeverity": r["base_severity"],
    }


def read_csv(folder) -> list[dict]:
    found = []
    for file in folder.glob("*.csv"):
        with open(file, newline="", encoding="utf-8") as lines:
            found += [{k: v or None for k, v in row.items()} for row in csv.DictReader(lines)]
    return found


def test_csv_shards_hold_the_table_as_text(spark, folder, tmp_path):
    expected = pybag([shard_row(r) for r in stored(folder)], SHARD_COLUMNS)
    assert bag(catalog.csv_shard_write(spark, folder), SHARD_COLUMNS) == expected
    catalog.shards.write_shards(spark, read_records(spark, folder), str(tmp_path / "shards"))
    assert pybag(read_csv(tmp_path / "shards"), SHARD_COLUMNS) == expected


def run_items(folder: str, start: int, size: int) -> tuple[list[dict], int | None]:
    """The items of one fetch run in order, and the offset where it stopped."""
    newest = {}
    for page in brute.rows(folder, "feed_pages"):
        _, items, total, _ = brute.decode(page["body"])
        if items is not None and page["landed_at"] > newest.get(page["start_index"], (dt.datetime.min,))[0]:
            newest[page["start_index"]] = page["landed_at"], page["page_file"], total
    items, at = collections.defaultdict(list), start
    for item in brute.flat_items(folder):
        items[item["page_file"]].append(item)
    found = []
    while at in newest and (at == start or at < newest[start][2]):
        found += sorted(items[newest[at][1]], key=lambda item: item["item_pos"])
        at += size
    return found, None if start in newest and at >= newest[start][2] else at


@pytest.mark.parametrize("start", [0, 20, 100, 7])
def test_fetch_run_writes_one_shard(spark, folder, tmp_path, start):
    items, stopped = run_items(folder, start, 20)
    expected = [shard_row(item) | {"position": k} for k, item in enumerate(items, 1)]
    rows, stop = ingest.fetch_run(read_feed_pages(spark, folder), str(tmp_path / "shard"), start, 20)
    assert stop == stopped
    assert bag(rows) == pybag(expected, rows.columns)
    if stop == start:
        assert not (tmp_path / "shard").exists()
    else:
        assert len(list((tmp_path / "shard").glob("*.csv"))) == 1
        columns = SHARD_COLUMNS if any(r["baseScore"] for r in expected) else SHARD_COLUMNS[:5]
        assert [tuple(r.items()) for r in read_csv(tmp_path / "shard")] == [tuple((c, r[c]) for c in columns) for r in expected]


def test_ingest_writes_its_reports(spark, folder, tmp_path):
    pages = read_feed_pages(spark, folder)
    paths = [str(tmp_path / name) for name in ("table", "bad", "missing")]
    ingest.ingest_table(spark, pages, *paths, page_size=20)
    for path, job in zip(paths[1:], (catalog.feed_bad_pages, catalog.feed_missing_pages)):
        expected = job(spark, folder)
        assert bag(spark.read.parquet(path), expected.columns) == bag(expected)


def test_pages_without_any_usable_one(spark):
    # Bodies made up for the test.
    pages = spark.createDataFrame([("a", 0, "busy"), ("b", 20, "")], "page_file string, start_index long, body string")
    for landed in (pages, pages.limit(0)):
        landed = landed.selectExpr("*", "timestamp_ntz'2021-01-01 00:00:00' landed_at")
        assert [tuple(r) for r in ingest.missing_pages(landed, 40, 20).collect()] == [(40, "absent")]
        assert [tuple(r) for r in ingest.resume_point(landed, 40, 20).collect()] == [(40, 0, 0, None)]
