"""Main texts, whitening and the filter audit against brute force.

All pages, texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from vulnscope.llm import audit, tries, whitening
from vulnscope.llm.main_text import extract_main_text, main_text

PROSE = "The house by the river was sold in the spring, and all of its old tables went to a museum in the town."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<nav>{PROSE}</nav><article><h1>A &amp; b</h1><p>{PROSE}<p>Yes.</article><footer>{PROSE}</footer>", f"A & b\n\n{PROSE}\n\nYes."),
        (f"<body><div>{PROSE}</div><div>Short.</div><ul><li><a href=/x>{PROSE}</a></ul></body>", f"{PROSE}\n\nShort."),
        (f'<main><p>{PROSE}</p><div class="comment-list"><p>{PROSE}</p></div><form>{PROSE}</form></main>', PROSE),
        (f'<div class="cookie-notice">{PROSE}</div><p>{PROSE}</p><aside>{PROSE}</aside><p hidden>{PROSE}', PROSE),
        ("<article><p>one\n\t two<br>three&nbsp;&#8364;<b>4</b></p></article>", "one two three €4"),
        ("<article></article><div class=ad>Buy</div>", ""),
        (f'<div class="with-sidebar"><main><p>{PROSE}</main><p>Side</div><div class="related"><article>{PROSE}</article></div><p>End', PROSE),
        ("<script>if (a < b) '</p>'</script><style>p{}</style><!-- <p>no --><p title=don't>yes</p>", "yes"),
        (f"<p>{PROSE}</p><p>{'x9 ' * 100}</p><p>{PROSE}</p>", f"{PROSE}\n\n{PROSE}"),
        ("1 < 2", "1 < 2"),
        ("", ""),
        (None, ""),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_broken_pages_take_no_longer():
    start = time.process_time()
    for page in ("<a" * 100_000, "<" * 100_000, "<!--" * 50_000, '<a b="' * 50_000, "<div>" * 50_000 + "x", "<b>" * 30_000 + "</i>" * 30_000):
        main_text(page)
    assert time.process_time() - start < 20


def test_pages_of_a_table(spark):
    pages = spark.createDataFrame([(1, f"<p>{PROSE}"), (2, None), (3, f"<article><p>{PROSE * 20_000}</article>")], "page_id int, html string")
    got = dict(pages.select("page_id", extract_main_text(F.col("html"))).collect())
    assert got == {1: PROSE, 2: "", 3: PROSE * 20_000}


def _spectrum(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    return values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("kind", ["plain", "graded", "ties", "flat", "one column"])
def test_directions_are_those_of_the_covariance(kind):
    draw = np.random.default_rng(3)
    rows = {
        "plain": draw.normal(size=(300, 40)),
        "graded": draw.normal(size=(300, 40)) * np.logspace(-7, 0, 40),
        "ties": np.vstack([np.eye(7), -np.eye(7)]),
        "flat": draw.normal(size=(6, 12)),
        "one column": draw.normal(size=(9, 1)),
    }[kind]
    rows = rows - rows.mean(0)
    triangle = np.zeros((rows.shape[1],) * 2)
    small = np.linalg.qr(rows, mode="r")
    triangle[: len(small)] = small
    values, found = whitening.principal_directions(triangle, rows.shape[1])
    want = np.maximum(_spectrum(rows)[0], 0) * len(rows) if rows.shape[1] > 1 else [np.square(rows).sum()]
    assert np.abs(values - want).max() < 1e-12 * values[0]
    live = found[:, values > 0]
    assert np.abs(live.T @ live - np.eye(live.shape[1])).max() < 1e-11
    assert np.abs(rows.T @ rows @ live - live * values[values > 0]).max() < 1e-12 * values[0]


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(700, 9)) * np.arange(1, 10)).round(2)
    odd = [None, [], [1.0] * 8 + [None], [1.0] * 8 + [float("inf")], [float("nan")] * 9, [1.0]]
    table = [*enumerate(vectors.tolist()), (700, vectors[3].tolist()), *enumerate(odd, 800)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>").withColumn("N", F.lit("old")).repartition(70)
    got = whitening.whiten(frame).toPandas().set_index(["id", "component"]).sort_index()
    x = np.floor(vectors * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, directions = _spectrum(fit)
    assert sorted(set(got.index.get_level_values(0))) == list(range(701)) and set(got["n"]) == {len(fit)}
    want = (x - fit.mean(0)) @ directions[:, :4] / np.sqrt(values[:4])
    found = got["whitened"].unstack().to_numpy()[:700]
    assert np.abs(found * np.sign((found * want).sum(0)) - want).max() < 1e-9
    assert got["deviation"].xs(1, level="component").tolist()[:700] == np.square(len(fit) * x - fit.sum(0)).sum(1).tolist()
    assert np.abs(got["explained"].unstack().to_numpy() - values[:4] / values.sum()).max() < 1e-12
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-9


def test_vectors_that_do_not_vary(spark):
    frame = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(3)], "vec_id long, embedding array<double>")
    got = whitening.whiten(frame).collect()
    assert len(got) == 6 and all(r["whitened"] is None and r["n"] == 1 and r["deviation"] == 0 for r in got)
    assert whitening.whiten(frame.where("vec_id < 0")).count() == 0


def test_trie_holds_each_text_once():
    draw = random.Random(5)
    texts = {"".join(draw.choice("ab") for _ in range(draw.randint(0, 12))) for _ in range(500)} | {"ü" * 5000, "ü" * 4999 + "x"}
    trie = tries.Trie()
    for text in [*texts, *texts]:
        trie.node(text)[1] = [text]
    found = list(trie.ends())
    assert len(found) == len(texts) and all([text] == value for text, value in found)


def _documents() -> list[tuple]:
    draw = random.Random(9)
    words = "ab Cd ef GH ij # $5 kl mn op q* rs tu vw xy é ü".split()
    texts = [" ".join(draw.choice(words[: draw.randint(2, len(words))]) for _ in range(draw.choice([3, 49, 50, 90, 400]))) for _ in range(120)]
    texts += [texts[0]] * 300 + [texts[4] + f" {k}" for k in range(100)] + texts[5:40] + [None, "", "", " \t", "a\xa0b", "x" * 50_000]
    draw.shuffle(texts)
    return [(k, text, draw.choice(["web", "code", None, ""])) for k, text in enumerate(texts)]


@pytest.mark.parametrize("held", [tries.HELD, 3_000])
def test_filter_audit(spark, monkeypatch, held):
    monkeypatch.setattr(tries, "HELD", held)
    rows = _documents()
    labels = [(k, k % 3 % 2, k % 5 == 0) for k in range(0, len(rows), 2)] + [(2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("mask", F.lit(7)).repartition(5)
    known = spark.createDataFrame([(k, q, None if t is None else int(t)) for k, q, t in labels], "doc_id long, quality int, toxic int")
    got = audit.filter_interactions(docs, known)
    first = {}
    for k, text, _ in rows:
        first.setdefault(text or "", k)
    good, toxic = {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t}
    parts = collections.defaultdict(list)
    for k, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": first[text] < k,
        }
        parts[source or ""].append((k, {f for f, fails in checks.items() if fails}))
    want = {}
    for part, own in parts.items():
        shapley = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out = [k for k, fails in left if f in fails]
                left = [(k, fails) for k, fails in left if f not in fails]
                shapley[f] += len(out)
                failing = [fails for _, fails in own if f in fails]
                want[part, "".join(order), step] = [
                    len(left), len(out), len(failing) - len(out), failing.count({f}), len(good & {*out}), len(toxic & {*out}),
                ]
        for key, counts in want.items():
            if key[0] == part:
                counts.append(shapley[key[1][key[2] - 1]])
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == want
    assert audit.filter_interactions(docs.where("doc_id < 0"), known).count() == 0


def test_copies_of_rows_without_id_or_with_a_repeated_id(spark):
    table = [(3, "t", "x"), (3, "t", "x"), (5, "t", "y"), (None, "t", "x"), (None, "u", "x"), (None, "u", "y"), (9, None, "x"), (8, "", "x")]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string").repartition(4)
    found = tries.judged_copies(docs, len).groupBy("id", "mask", "copy").agg(F.sum("n")).collect()
    assert {tuple(r) for r in found} == {(3, 1, False, 2), (5, 1, True, 1), (None, 1, True, 1), (None, 1, False, 2), (9, 0, True, 1), (8, 0, False, 1)}
