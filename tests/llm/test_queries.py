"""The text jobs over stored tables: their columns and types, folds, digests and number formats."""

from __future__ import annotations

import collections
import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from tests.conftest import tables
from vulnscope.llm import queries

COLUMNS = {
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "repeated_passages": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "simhash_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "vector_groups": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "uncommon_lines": "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "whitened_vectors": "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    "filter_audit": "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint",
}


@pytest.fixture(scope="module")
def folder():
    return tables("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    found = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return {k: t or "" for k, t in zip(found["doc_id"], found["text"])}


@pytest.fixture(scope="module")
def found(spark, folder):
    """The rows of a job, run once; its leading columns are checked on the way."""
    results = {}

    def rows(name):
        if name not in results:
            frame = getattr(queries, name)(spark, folder)
            columns = COLUMNS[name].split(", ")
            assert [f"{c} {t}" for c, t in frame.dtypes][: len(columns)] == columns
            results[name] = frame.collect()
        return results[name]

    return rows


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_types(found, name):
    assert found(name)


@pytest.mark.parametrize("name, of, held", [("toxicity_scores", 5, 0), ("document_languages", 4, 2)])
def test_held_out_fold_is_told_by_the_id(found, texts, name, of, held):
    got = {r["doc_id"]: r["held_out"] for r in found(name)}
    assert got == {k: zlib.crc32(str(k).encode()) % of == held for k in texts}


def test_predictions_follow_scores(found):
    assert all(r["predicted"] == (r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in found("toxicity_scores"))


def test_sizes_and_checksums_are_those_of_the_bytes(found, texts):
    got = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in found("document_shards")}
    assert got == {k: (len(t.encode()) + 16, zlib.crc32(t.encode())) for k, t in texts.items()}
    assert {r["law"] for r in found("document_shards")} == {"bytes"} and {r["shard"] for r in found("document_shards")} <= set(range(40))


def test_fingerprints_are_sixteen_hex_digits(found, texts):
    for r in found("simhash_groups"):
        words = texts[r["doc_id"]].encode().lower().split()
        parts = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        assert r["fingerprint"] == f"{sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)):016x}"


def test_digest_of_texts_without_common_lines(found, texts):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    held = collections.Counter(k for t in texts.values() for k in {key(x) for x in t.split("\n")} - {""})
    for r in found("uncommon_lines"):
        lines = texts[r["doc_id"]].split("\n")
        kept = [x for x in lines if held[key(x)] < 10]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (len(lines), len(lines) - len(kept), digest)


def test_digest_of_texts_without_repeated_passages(found, texts):
    seen = collections.Counter()
    for text in texts.values():
        data = text.encode()
        seen.update(hash(data[k : k + 400]) for k in range(len(data) - 399))
    for r in found("repeated_passages"):
        data = texts[r["doc_id"]].encode()
        end, kept = 0, bytearray()
        for k in range(len(data)):
            end = k + 400 if k + 400 <= len(data) and seen[hash(data[k : k + 400])] > 1 else end
            kept += data[k : k + 1] if k >= end else b""
        assert (r["n_bytes"], r["n_removed"], r["kept_sha256"]) == (len(data), len(data) - len(kept), hashlib.sha256(kept).hexdigest())


def test_pipeline_from_documents_to_shards(spark, folder, texts):
    got = corpus_pipeline.run(spark, folder)
    names = pq.read_schema(f"{folder}/documents.parquet").names
    assert [name for name, _ in corpus_pipeline.STAGES] == ["languages", "near copies", "benchmark leaks", "source mix", "shards"]
    assert got.columns == [*names, "shard"]
    rows = got.collect()
    assert {r["doc_id"] for r in rows} < set(texts) and all(texts[r["doc_id"]] == r["text"] for r in rows)
    assert {r["shard"] for r in rows} <= set(range(corpus_pipeline.SHARDS)) and len(rows) > len({r["doc_id"] for r in rows})
    # Of equal texts one document is left, and none without a letter.
    assert len({r["text"] for r in rows}) == len({r["doc_id"] for r in rows})
    assert all(any(c.isalpha() for c in r["text"]) for r in rows)
