"""Text operators against brute force, on small tables with nulls, ties, repeats and clashing names.

All texts, ids, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from vulnscope.llm import caps, languages, leaks, lines, mixing, repeats, resampling, sharding, simhash, toxicity
from vulnscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, owner string"
WORDS = "the of and red blue green house river stone cloud paper glass summer winter table music".split()


def _text(draw: random.Random, n: int) -> str:
    return "".join(draw.choice(WORDS).title() + draw.choice(["", "s", "ed"]) + draw.choice([" ", "  ", "\n", " "]) for _ in range(n))


def _documents() -> list[tuple]:
    draw = random.Random(7)
    texts = [_text(draw, draw.randint(0, 150)) for _ in range(150)]
    passage = _text(draw, 60)
    texts += [passage + _text(draw, 40) for _ in range(12)] + [texts[3]] * 40 + [texts[5] + " end"] * 3
    texts += [f"{t}\n  Shared LINE \n" for t in texts[20:35]]
    texts += [None, None, "", "", "\n\n", " ", "12 34", "é", "ünï cödé", "a" * 900, _text(draw, 20_000)]
    sources = ["web", "books", None, "code"]
    return [(k, t, ["en", "de", None][k % 3], sources[k % 4], len(t or ""), "old", None) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def test_components_reach_the_smallest_id(spark):
    draw = random.Random(3)
    pairs = [(k, k + 1) for k in range(60)] + [(draw.randint(100, 400), draw.randint(100, 400)) for _ in range(220)] + [(500, 500)]
    root = {k: k for k in range(501)}
    for _ in range(500):
        moved = False
        for a, b in pairs:
            low = min(root[a], root[b])
            moved |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not moved:
            break
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {k: v for k, v in root.items() if k != v}


def _simhash(text):
    tokens = (text or "").encode().lower().split()
    parts = [b" ".join(tokens[k : k + 3]) for k in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, rows, none):
    prints = {r[0]: _simhash(r[1]) for r in rows}
    root = {k: k for k in prints}
    for _ in range(5):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.simhash_components(docs).collect()}
    assert got == {k: (prints[k], root[k]) for k in prints}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))
    assert simhash.simhash_components(none).count() == 0


def test_one_of_repeated_rows_and_rows_without_id_stays(spark):
    draw = random.Random(11)
    one, two, three = (_text(draw, 80) for _ in range(3))
    table = [(1, one)] * 5 + [(2, one), (None, one)] + [(None, two)] * 4 + [(None, three), (7, three), (7, three)]
    kept = simhash.drop_near_copies(spark.createDataFrame(table, "doc_id long, text string").repartition(3))
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(1, one), (None, two), (7, three)], key=str)


@pytest.mark.parametrize("cell_rows", [20, 1_000_000])
def test_trie_join_links_all_near_fingerprints(spark, cell_rows):
    draw = np.random.default_rng(1)
    keys = draw.integers(0, 1 << 63, 60).tolist()
    keys += [k ^ (1 << int(a)) ^ (1 << int(b)) for k in keys for a, b in draw.integers(0, 63, (6, 2))]
    keys = sorted(set(keys))
    links = simhash.near_fingerprints(spark.createDataFrame(list(zip(keys, range(len(keys)))), "print long, id long"), 3, cell_rows)
    got, want = np.arange(len(keys)), np.arange(len(keys))
    for r in links.collect():
        assert keys[r["a"]] != keys[r["b"]]
        got = simhash.merge_roots(got, np.array([r["a"]]), np.array([r["b"]]))
    i, j = np.nonzero(np.bitwise_count(np.array(keys)[:, None] ^ np.array(keys)[None]) <= 3)
    assert got.tolist() == simhash.merge_roots(want, i, j).tolist()


def test_shards_are_even_and_copies_stay_together(docs, rows, none):
    found = sharding.kd_shards(docs, shards=7).toPandas()
    assert sorted(found["doc_id"]) == [r[0] for r in rows]
    assert found["size"].sum() == sum(len((r[1] or "").encode()) + 16 for r in rows)
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    small = [r for r in rows if r[0] != rows[-1][0]]
    even = sharding.kd_shards(docs.where(F.col("doc_id") != rows[-1][0]), shards=4).groupby("shard").agg(F.sum("size").alias("n")).toPandas()["n"]
    assert len(even) == 4 and even.max() - even.min() <= 2 * max(len(r[1] or "") for r in small)
    placed = sharding.add_shards(docs.union(docs), shards=3)
    assert placed.count() == 2 * len(rows) and sorted(placed.columns) == sorted(docs.columns)
    assert sharding.kd_shards(none, shards=3).count() == 0
    assert sharding.kd_shards(none, target_bytes=100).count() == 0


def test_equal_texts_share_a_shard_unless_they_exceed_it(spark):
    draw = random.Random(13)
    # One text has a third of all bytes, thirty others are half as large as a shard, and copies differ in their language.
    texts = [str(k) + "x" * draw.randint(1, 400) for k in range(3000)]
    texts += ["hot" * 100] * 1300 + [f"group {k} " * 10 for k in range(30) for _ in range(80)]
    table = [(k, text, draw.choice(["en", "de", None])) for k, text in enumerate(texts)]
    found = sharding.kd_shards(spark.createDataFrame(table, "doc_id long, text string, lang string"), shards=40).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and sizes.max() < 1.08 * sizes.mean() and sizes.min() > 0.92 * sizes.mean()
    places = found.assign(text=[texts[k] for k in found["doc_id"]]).groupby("text").agg(shards=("shard", "nunique"), size=("size", "sum"))
    assert (places["shards"][places["size"] <= sizes.mean()] == 1).all() and places["shards"].max() > 12


def test_mix_meets_its_targets(docs, rows, none):
    sized = docs.select("*", mixing.word_count(F.col("text")).alias("size"))
    found = mixing.plan_mix(sized).select("row.*", "source_size", "target", "copies", "due").toPandas()
    sizes = collections.Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    found["taken"] = found["size"] * found["copies"]
    for source, part in found.groupby(found["source"].fillna("-"), dropna=False):
        own = sizes[None if source == "-" else source]
        assert (part["source_size"] == own).all() and part["target"].iloc[0] <= 2 * own + 1e-6
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= part["size"].max()
    assert abs(found.drop_duplicates("source")["target"].sum() - 1.5 * sum(sizes.values())) < 1e-6
    assert all(len(d) == c and all(0 <= t <= 1 for t in d) for d, c in zip(found["due"], found["copies"]))
    assert mixing.mix(docs).count() == found["copies"].sum() and mixing.mix(docs).columns == docs.columns
    assert mixing.mix(none).count() == 0


def test_due_time_inverts_the_demand(spark):
    shares = spark.createDataFrame([(k / 20, t) for k in range(20) for t in range(3)], "share double, turn int")
    for r in shares.select("*", mixing.due_time(F.col("share"), F.col("turn"), mixing.SCHEDULES).alias("time")).collect():
        at = np.linspace(0, 1, 20_001)
        weight = np.interp(at, [0, 0.5, 1], mixing.SCHEDULES[r["turn"]])
        assert abs(weight[at <= r["time"]].sum() / weight.sum() - r["share"]) < 1e-3


def test_common_lines_go_and_others_stay(docs, rows, none):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    split = {r[0]: (r[1] or "").split("\n") for r in rows}
    held = collections.Counter(k for own in split.values() for k in {key(x) for x in own} - {""})
    want = {n: ("\n".join(x for x in own if held[key(x)] < 10), len(own), sum(held[key(x)] >= 10 for x in own)) for n, own in split.items()}
    found = lines.drop_common_lines(docs, enough=10)
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()} == want
    assert any(w[2] for w in want.values()) and lines.drop_common_lines(none).count() == 0


@pytest.mark.parametrize("length", [12, 150, 400])
def test_repeated_passages_match_brute_force(docs, rows, none, length):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = collections.Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    want = {}
    for n, text in texts.items():
        cut = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                cut[k : k + length] = b"\1" * length
        runs = sum(1 for k, c in enumerate(cut) if c and (not k or not cut[k - 1]))
        want[n] = (bytes(b for b, c in zip(text, cut) if not c), sum(cut), runs)
    found = repeats.cut_repeats(docs, length=length)
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in found.collect()} == want
    assert repeats.cut_repeats(none, length=length).count() == 0


def test_repeats_in_rows_with_repeated_or_missing_ids(spark):
    draw = random.Random(14)
    shared, parts = _text(draw, 90), [_text(draw, 30) for _ in range(6)]
    table = [(1, parts[0] + shared), (1, parts[1]), (None, shared + parts[2]), (None, parts[3] * 2), (2, parts[4]), (3, parts[5]), (3, parts[5])]
    length = len(parts[5].encode()) - 20
    texts = [t.encode() for _, t in table]
    seen = collections.Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    want = []
    for (number, _), text in zip(table, texts):
        cut = {p for k in range(len(text) - length + 1) if seen[text[k : k + length]] > 1 for p in range(k, k + length)}
        want.append((number, bytes(b for p, b in enumerate(text) if p not in cut)))
    found = repeats.cut_repeats(spark.createDataFrame(table, "doc_id long, text string").repartition(3), length=length).collect()
    assert sorted(((r["doc_id"], bytes(r["kept"])) for r in found), key=str) == sorted(want, key=str)
    assert want[0][1] != texts[0] and want[-1][1] == b""


def test_covers_hold_every_difference():
    for period, cover in repeats.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(300, 24))
    vectors = np.concatenate([base, base[:100] + draw.normal(size=(100, 24)) * 0.15, base[:40] * 2, base[:20]])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0]]
    table = [(k, v.tolist(), k % 100 % 4) for k, v in enumerate(vectors)] + [(1000 + k, v, 1) for k, v in enumerate(odd)]
    frame = spark.createDataFrame([*table, (2000, base[0].tolist(), None)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in caps.vector_components(frame).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(units)) % 100 % 4
    near = (units @ units.T >= 0.93) & (label[:, None] == label[None])
    links = near.sum(axis=1) - 1
    found = np.array([got[k]["n_links"] for k in range(len(units))])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum() > 100
    for k in [*range(1000, 1000 + len(odd)), 2000]:
        assert (got[k]["n_links"], got[k]["component_id"], got[k]["kept"]) == (0, k, True)
    assert caps.vector_components(frame.where("vec_id < 0")).count() == 0


@pytest.mark.parametrize("table", [2_000, 300_000, 100_000_000])
def test_near_vectors_share_a_filter_in_tables_of_any_size(table):
    """Of pairs just above the limit, nearly all share one of the filters that such a table would have."""
    draw = np.random.default_rng(15)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    one = unit(draw.normal(size=(200, 64)))
    side = draw.normal(size=one.shape)
    side = unit(side - (side * one).sum(1, keepdims=True) * one)
    other = 0.93 * one + (1 - 0.93**2) ** 0.5 * side
    size, share = caps.code_size(table)
    met = set()
    for seed in range(caps.CODES):
        code = caps.ProductCode(64, size, share, seed)
        first, second = (set(zip(*map(np.ndarray.tolist, code.decode(rows)))) for rows in (one, other))
        met |= {row for row, _ in first & second}
    assert len(met) >= 190


def test_blocks_of_a_crowded_filter_meet(spark):
    units = np.random.default_rng(4).normal(size=(60, 8)) * 0.05 + 1
    frame = spark.createDataFrame([(k, "a", 8, v.tolist(), 1) for k, v in enumerate(units)], "id long, part string, dim int, vector array<double>, copies long")
    assert caps.near_vectors(frame, 0.93, block=7).count() == 60 * 59 // 2


def test_languages_and_mixtures(spark, none):
    draw = random.Random(5)
    kinds = {"xa": "ka lo mi tora sela vuno".split(), "xb": "schra pfund grotz wicht knarf blims".split()}
    say = lambda kind, n: " ".join(draw.choice(kinds[kind]) for _ in range(n))
    known = spark.createDataFrame([(say(k, 40), k) for k in kinds for _ in range(40)] + [("x", None)], "text string, class string")
    models = languages.train_languages(known)
    texts = [say("xa", 30), say("xb", 30), say("xa", 150) + " " + say("xb", 50), None, "", "12 %", say("xa", 3000)]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("score", F.lit("old"))
    got = {r["doc_id"]: r for r in languages.identify_languages(asked, models).collect()}
    assert [got[k]["lang_pred"] for k in range(7)] == ["xa", "xb", "xa", "und", "und", "und", "xa"]
    assert set(got[2]["lang_shares"]) == {"xa", "xb"} and 0.6 < got[2]["score"] < 0.9 and got[0]["score"] == 1
    assert {r["lang_pred"] for r in languages.identify_languages(asked, {}).collect()} == {"und"}
    assert languages.identify_languages(none, models).count() == 0


def test_a_text_may_hold_any_number_of_languages(spark):
    draw = random.Random(12)
    letters = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    say = lambda own, n: " ".join("".join(draw.choice(own) for _ in range(5)) for _ in range(n))
    known = spark.createDataFrame([(say(own, 60), own) for own in letters for _ in range(20)], "text string, class string")
    models = languages.train_languages(known)
    texts = [" ".join(say(own, 200) for own in letters[:k]) for k in range(1, 7)]
    asked = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id int, text string")
    for r in languages.identify_languages(asked, models).collect():
        assert set(r["lang_shares"]) == set(letters[: r["doc_id"]])
        assert all(abs(share - 1 / r["doc_id"]) < 0.05 for share in r["lang_shares"].values())


def test_texts_without_any_language_label_stay(spark, docs, rows):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [r[0] for r in rows if any(c.isalpha() for c in r[1] or "")]


def test_group_mentions_do_not_make_a_text_toxic(spark):
    draw = random.Random(6)
    rows = []
    for k in range(1200):
        bad = k % 4 == 0
        # In the labels, one group is mentioned mostly in toxic texts.
        group = "women" if draw.random() < (0.8 if bad else 0.05) else draw.choice(["men", "people"])
        rows.append((k, f"{_text(draw, 12)} {group} {'grubby' if bad and draw.random() < 0.9 else ''}", int(bad)))
    frame = spark.createDataFrame(rows, "id long, text string, toxic int")
    weights = toxicity.fit_toxicity(frame.select("id", "text"), frame.select("id", "toxic"))
    asked = spark.createDataFrame([(k, t) for k, t in enumerate(["women walk", "men walk", "a grubby house", None, ""])], "k int, text string")
    score = [r["s"] for r in asked.select("k", toxicity.toxicity(F.col("text"), weights).alias("s")).orderBy("k").collect()]
    assert score[2] > 0.5 > max(score[0], score[1]) and abs(score[0] - score[1]) < 0.2 and score[3] == score[4] < 0.5
    assert toxicity.fit_toxicity(frame.select("id", "text"), frame.select("id", "toxic").where("toxic = 0"))[-1] < 0


def test_resampling_prefers_the_wanted_kind(spark, none):
    draw = random.Random(8)
    rows = [(k, _text(draw, 40) if k % 2 else "".join(draw.choice("%$#|&*") for _ in range(200))) for k in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 200"), 0.4).toPandas().set_index("doc_id")
    assert found["selected"].sum() == round(0.4 * 402) and not found.loc[0:398:2, "selected"].any()
    assert resampling.resample(none, none.select("text"), 0.5).count() == 0


def _distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_and_leaks(spark, docs, none):
    draw = random.Random(9)
    for _ in range(200):
        item, text = ("".join(draw.choice("abc") for _ in range(draw.randint(1, n))) for n in (70, 40))
        masks: dict[str, int] = {}
        for k, c in enumerate(item):
            masks[c] = masks.get(c, 0) | 1 << k
        assert leaks.least_distance(item, masks, text) == _distance(item, text)
    item = "Which river runs through the old town of the seven glass bridges?"
    bench = spark.createDataFrame([(1, item), (2, item.upper()), (3, None), (4, "Old zebra"), (5, ""), (6, "?!")], "item_id long, text string")
    edited = item.replace("glass", "gloss").replace("runs", "run")
    texts = ["x " + item, f"so {edited} y", item[:40], None, "", item.replace("river", "creek"), item.replace(" ", "\n ")]
    texts += ["An old  ZEBRA.", "old zebras", "?!", "cold zebra"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("leaks", F.lit(1))
    got = {r["doc_id"]: [(x["item_ids"], x["distance"]) for x in r["leaks"]] for r in leaks.find_leaks(asked, bench).collect()}
    assert got == {0: [([1, 2], 0)], 1: [([1, 2], 2)], 6: [([1, 2], 0)], 7: [([4], 0)]}
    assert sorted(r["doc_id"] for r in leaks.drop_leaks(asked, bench).collect()) == [2, 3, 4, 5, 8, 9, 10]
    assert leaks.find_leaks(none, bench).count() == 0 and leaks.find_leaks(docs, bench.where("item_id > 9")).count() == 0


def test_hash_of_what_is_kept_is_that_of_its_bytes(docs):
    row = repeats.cut_repeats(docs, length=400).select("kept", F.sha2("kept", 256).alias("h")).first()
    assert row["h"] == hashlib.sha256(bytes(row["kept"])).hexdigest()
