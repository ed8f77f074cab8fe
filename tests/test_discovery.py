"""Relevance, shared references, shared visitors, near ids and reach, against plain-Python statements."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math

import pytest
import regex
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import tables
from tests.test_feed_shards import bag, pybag
from vulnscope.operators.nearest import nearest_names
from vulnscope.operators.relevance import most_relevant
from vulnscope.operators.spread import COPIES, join_facts
from vulnscope.plans import catalog, discovery, reach
from vulnscope.session import saved


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def details(folder):
    """Detail-page requests by request id: (session, id, time)."""
    found = {}
    for r in brute.rows(folder, "web_requests"):
        name = r["path"][1:]
        if r["method"] == "GET" and name and "/" not in name and name not in ("search", "search-results"):
            found[r["request_id"]] = (r["session_id"], name, r["requested_at"])
    return found


def ranked(questions, documents, k=10):
    """``documents`` maps ids to texts."""
    terms = lambda text: regex.findall(r"[\p{L}\p{N}]+", text.lower())
    counts = {i: collections.Counter(terms(text)) for i, text in documents.items()}
    mean = sum(c.total() for c in counts.values()) / max(len(counts), 1)
    holders = collections.Counter(w for c in counts.values() for w in c)
    rows = []
    for question in questions:
        scores = {}
        for i, c in counts.items():
            found = [w for w in sorted(set(terms(question))) if c[w]]
            parts = [
                math.log(1 + (len(counts) - holders[w] + 0.5) / (holders[w] + 0.5))
                * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * c.total() / mean)
                for w in found
            ]
            if parts:
                scores[i] = round(sum(parts), 10)
        best = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        rows += [(question, n, i, scores[i]) for n, i in enumerate(best, 1)]
    return rows


def test_relevance(spark, folder):
    newest = {}
    for r in brute.rows(folder, "vuln_records"):
        key = (r["lastmodified_date"] or dt.datetime.min, r["description"] is not None, r["description"])
        newest[r["id"]] = max(newest.get(r["id"], key), key)
    documents = {i: key[2] for i, key in newest.items() if key[1]}
    submitted = [r for r in brute.rows(folder, "web_requests") if r["method"] == "POST" and r["path"] == "/search"]
    questions = {r["form_keyword"].lower() for r in submitted if r["form_keyword"]}
    got = {(r.keyword, r.position): (r.id, r.relevance) for r in catalog.relevance_search(spark, folder).collect()}
    expected = {(q, n): (i, s) for q, n, i, s in ranked(questions, documents)}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == i and abs(got[k][1] - s) < 1e-9 for k, (i, s) in expected.items())


def test_relevance_ignores_order_and_repeats_of_words(spark):
    texts = {"a": "Stack overflow, overflow again", "b": "heap OVERFLOW", "c": "", "d": "Über-stack 42", "e": None}
    questions = ["overflow stack", "Stack; stack OVERFLOW!", "über 42", "?!", "", "missing"]
    got = most_relevant(
        spark.createDataFrame([(q,) for q in questions], "question string"),
        spark.createDataFrame(list(texts.items()), "id string, text string"),
        k=2,
    )
    expected = ranked(questions, {i: t for i, t in texts.items() if t is not None}, 2)
    assert {(r[0], r[1], r[2], round(r[3], 9)) for r in got.collect()} == {(*r[:3], round(r[3], 9)) for r in expected}


def groups(cited, scores):
    """Groups of ids by repeated merging; ``cited`` maps ids to their URLs."""
    group = {i: i for i in cited}
    by_url = collections.defaultdict(set)
    for i, urls in cited.items():
        for url in urls:
            by_url[url].add(i)
    changed = True
    while changed:
        changed = False
        for ids in by_url.values():
            low = min(group[i] for i in ids)
            for i in ids:
                changed = changed or group[i] != low
                group[i] = low
    members = collections.defaultdict(list)
    for i, g in group.items():
        members[g].append(i)
    for i, g in group.items():
        top = max((s for m in members[g] for s in scores[m]), default=None)
        yield i, g, len(members[g]), sum(len(by_url[u]) > 1 for u in cited[i]), top


def advisory_input(rows):
    cited, scores = collections.defaultdict(set), collections.defaultdict(list)
    for r in rows:
        cited[r["id"]] |= {u for u in r["reference_urls"] if u}
        score = r["base_score"]
        scores[r["id"]] += [] if score is None or math.isnan(score) else [score]
    return cited, scores


def test_advisory_groups(spark, folder):
    expected = groups(*advisory_input(brute.rows(folder, "vuln_records")))
    assert {tuple(r) for r in catalog.advisory_groups(spark, folder).collect()} == set(expected)


def test_advisory_groups_of_a_hub_and_a_long_chain(spark):
    rows = [{"id": f"c{k:03}", "reference_urls": [f"u{k}", f"u{k + 1}", None, ""], "base_score": k / 10} for k in range(60)]
    rows += [{"id": f"h{k:03}", "reference_urls": ["hub", "hub"], "base_score": None} for k in range(400)]
    rows += [{"id": "alone", "reference_urls": [], "base_score": 1.0}] * 2
    got = discovery.advisory_groups(spark.createDataFrame(rows, "id string, reference_urls array<string>, base_score double"))
    assert {tuple(r) for r in got.collect()} == set(groups(*advisory_input(rows)))


def similar(viewed, k=10):
    """``viewed`` maps sessions to the records they view."""
    sessions = collections.defaultdict(set)
    for s, ids in viewed.items():
        for i in ids:
            sessions[i].add(s)
    for i, own in sessions.items():
        both = collections.Counter(o for s in own for o in viewed[s] if o != i)
        order = sorted(both, key=lambda o: (-both[o] / len(own | sessions[o]), -both[o], o))
        for n, o in enumerate(order[:k], 1):
            yield i, n, o, both[o], both[o] / len(own | sessions[o])


@pytest.mark.parametrize("busy", [discovery.BUSY, 6])
def test_also_viewed(spark, folder, busy):
    stored = {r["id"] for r in brute.rows(folder, "vuln_records")}
    viewed = collections.defaultdict(set)
    for session, name, _ in details(folder).values():
        if name in stored:
            viewed[session].add(name)
    log, records = catalog._log(spark, folder), catalog._records(spark, folder)
    assert {tuple(r) for r in discovery.also_viewed(log, records, busy=busy).collect()} == set(similar(viewed))


def test_copies_of_facts_are_not_broadcast(spark, capsys):
    facts = spark.range(COPIES).withColumn("square", F.col("id") * F.col("id"))
    joined = join_facts(spark.range(100).select((F.col("id") % 5).alias("id")), facts, "id")
    joined.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert collections.Counter(map(tuple, joined.collect())) == {(k, k * k): 20 for k in range(5)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(asked, stored):
    for a in asked:
        plain = a.lower().strip(" ")
        near = {s: edits(plain, s.lower().strip(" ")) for s in stored if abs(len(s.strip(" ")) - len(plain)) < 3}
        least = min(near.values(), default=3)
        yield from ((a, s, d) for s, d in near.items() if d == least <= 2)


def test_nearest_names(spark):
    stored = ["CVE-2020-1001", "cve-2020-1001 ", "CVE-2020-1010", "CVE-2019-1001", "ab", "a", "", "naïve", "aab", None]
    asked = [" cve-2020-1001", "CVE-2020-101", "CVE-2020-11001", "CVE2020-1100", "ba", "b", "naive", "x" * 3000, "abab", None, "b"]
    frame = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    got = nearest_names(frame(asked), frame(stored))
    names = lambda found: {n for n in found if n is not None}
    assert sorted(map(tuple, got.collect())) == sorted(nearest(names(asked), names(stored)))


def test_shortened_names_are_not_broadcast(spark, monkeypatch, capsys):
    def explained(df, purpose):
        df.explain()
        return saved(df, purpose)

    monkeypatch.setattr("vulnscope.operators.nearest.saved", explained)
    stored, asked = (spark.createDataFrame([(n,) for n in names], "name string") for names in (["abcd", "abce"], ["abxy", "abc"]))
    got = nearest_names(asked, stored)
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [key#" in line]
    assert len(joins) == 3 and all("SortMergeJoin" in line for line in joins)
    assert sorted(map(tuple, got.collect())) == [("abc", "abcd", 1), ("abc", "abce", 1), ("abxy", "abcd", 2), ("abxy", "abce", 2)]


def test_id_suggestions(spark):
    folder = tables("sf0.001")
    stored = {r["id"] for r in brute.rows(folder, "vuln_records")}
    typed = {r["form_cve_id"] for r in brute.rows(folder, "web_requests") if r["method"] == "POST" and r["form_cve_id"]}
    asked = (typed | {name for _, name, _ in details(folder).values()}) - stored
    assert sorted(map(tuple, catalog.id_suggestions(spark, folder).collect())) == sorted(nearest(asked, stored))


def test_reach_is_close_for_every_range(spark, folder):
    visitors, ids = collections.defaultdict(set), collections.defaultdict(set)
    for r in brute.rows(folder, "web_requests"):
        visitors[r["requested_at"].date()].add(r["session_id"])
    for _, name, at in details(folder).values():
        ids[at.date()].add(name)
    got = {(r[0], r[1]): r[2:] for r in catalog.reach_by_day_range(spark, folder).collect()}
    ranges = list(itertools.combinations_with_replacement(sorted(visitors), 2))
    assert sorted(got) == ranges
    for first, last in ranges:
        for counted, values in zip(got[first, last], (visitors, ids)):
            true = len(set().union(*(v for day, v in values.items() if first <= day <= last)))
            assert abs(counted - true) <= max(1, 0.05 * true)


def test_reach_of_a_day_without_views(spark):
    rows = [(1, "s", dt.datetime(2021, 3, 1), "GET", "/"), (2, "s", dt.datetime(2021, 3, 3), "GET", "/CVE-1")]
    log = spark.createDataFrame(rows, "request_id long, session_id string, requested_at timestamp_ntz, method string, path string")
    got = sorted(tuple(r)[2:] for r in reach.reach_of_ranges(reach.day_summaries(log)).collect())
    assert got == [(1, 0), (1, 1), (1, 1)]


def test_source_conflicts(spark, folder):
    columns = ["description", "reference_urls", "published_date", "attack_vector", "attack_complexity", "base_score", "base_severity"]
    sources = [
        brute.flat_items(folder),
        [brute.conform(r) for r in brute.shard_records(folder)],
        brute.rows(folder, "vuln_records"),
    ]
    pool = collections.defaultdict(lambda: [set(), set(), set()])
    for k, rows in enumerate(sources):
        for r in rows:
            if r["id"] is None or r["lastmodified_date"] is None:
                continue
            for column in columns:
                value = r[column]
                value = None if value != value else tuple(value) if isinstance(value, list) else value
                value = value.replace(tzinfo=None) if isinstance(value, dt.datetime) else value
                pool[r["id"], r["lastmodified_date"].replace(tzinfo=None), column][k].add(value)
    names = ["id", "lastmodified_date", "column_name", "distinct_values", "feed_values", "shard_values", "table_values"]
    expected = [
        dict(zip(names, (*key, len(set.union(*values)), *map(len, values))))
        for key, values in pool.items()
        if len(set.union(*values)) > 1
    ]
    got = catalog.source_conflicts(spark, folder)
    assert got.columns == names
    assert bag(got) == pybag(expected, names)


def stale(views, newest, landed):
    """``landed`` lists (id, version date, landing time)."""
    for request, (_, name, at) in views.items():
        known = [(date, since) for i, date, since in landed if i == name and date is not None and since <= at]
        if name in newest and known:
            top = max(date for date, _ in known)
            if newest[name] is None or top > newest[name]:
                yield request, name, at, newest[name], top, min(since for date, since in known if date == top)


def test_stale_detail_views(spark, folder):
    newest = {}
    for r in brute.rows(folder, "vuln_records"):
        dates = [d for d in (newest.get(r["id"]), r["lastmodified_date"]) if d is not None]
        newest[r["id"]] = max(dates, default=None)
    landed = collections.defaultdict(list)
    for r in brute.flat_items(folder):
        landed[r["id"]].append((r["id"], r["lastmodified_date"] and r["lastmodified_date"].replace(tzinfo=None), r["landed_at"]))
    views = details(folder)
    expected = [row for v in views for row in stale({v: views[v]}, newest, landed[views[v][1]])]
    assert sorted(map(tuple, catalog.stale_detail_views(spark, folder).collect()), key=str) == sorted(expected, key=str)
