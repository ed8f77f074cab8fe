"""Passages that repeat anywhere in a corpus, found by sorting suffixes bucket by bucket.

Two suffixes that share ``length`` bytes also share a shorter window that starts at
a position of a difference cover: a set of offsets, modulo a period, in which
every difference occurs. So only one suffix in sixteen is sorted at first. Where
such samples tie, the suffixes nearby are sorted on their whole ``length`` bytes. A
suffix that ties there starts a repeated passage.

Suffixes are dealt into buckets by their key, and a task sorts one bucket
at a time. Only ties matter, not the order between them, so the key is a 64-bit hash of the
window instead of its bytes. Keys that tie within a task's own documents
are settled there and sent on once, however often they occur. Documents that share
a sample are therefore brought together before their suffixes are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vulnscope.llm.frames import fresh, quoted, with_columns
from vulnscope.session import saved

#: Difference covers by period: every number below the period is a difference of two members.
COVERS = {
    7: (1, 2, 4),
    73: (1, 2, 4, 8, 16, 32, 37, 55, 64),
    273: (1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256),
}
#: Suffixes keyed before they are dealt out, bytes of a text keyed at once, and bytes of text per bucket.
GATHER, PIECE, BUCKET_BYTES = 1 << 20, 1 << 20, 1 << 25
BASE, SPICE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Per document: starts, how many more starts follow each directly, and the smallest key among them.
TIES = "doc long, at array<int>, more array<int>, low long"


class Keys:
    """Hashes of equally long windows of a byte string, at any starts."""

    def __init__(self, window: int):
        self.window, size = window, PIECE + window
        self.codes = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.up = np.cumprod(np.full(size, BASE, np.uint64))
        self.down = np.cumprod(np.full(size, pow(BASE, -1, 1 << 64), np.uint64))

    def at(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        found = [np.empty(0, np.uint64)]
        for low in range(0, len(text), PIECE):
            here = starts[np.searchsorted(starts, low) : np.searchsorted(starts, low + PIECE)] - low
            if not len(here):
                continue
            piece = self.codes[text[low : low + PIECE + self.window]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * self.up[: len(piece)])])
            keys = (sums[here + self.window] - sums[here]) * self.down[here]
            found.append((keys ^ (keys >> np.uint64(32))) * np.uint64(SPICE))
        return np.concatenate(found)


def _blobs(docs: np.ndarray, at: np.ndarray, keys: np.ndarray, bits: int, kind: str) -> Iterator[pa.RecordBatch]:
    """The suffixes of each bucket in one row, and those that tie already in another."""
    order = np.argsort(keys, kind="stable")
    docs, at, keys = docs[order], at[order], keys[order]
    again = np.concatenate([[False], keys[1:] == keys[:-1]])
    tied = again | np.concatenate([again[1:], [False]])
    rows = []
    if tied.any():
        settled = pa.BufferOutputStream()
        with pa.ipc.new_stream(settled, (ties := _ties(docs[tied], at[tied], keys[tied])).schema) as stream:
            stream.write_batch(ties)
        rows.append((int(docs[0]) % (1 << bits), None, None, None, settled.getvalue().to_pybytes()))
    docs, at, keys = docs[~again], at[~again], keys[~again]
    ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(1 << bits), side="right")
    for bucket, (low, high) in enumerate(zip([0, *ends[:-1]], ends)):
        if low < high:
            # By document, so that ids and offsets compress well.
            own = low + np.lexsort((at[low:high], docs[low:high]))
            rows.append((bucket, docs[own].tobytes(), at[own].tobytes(), keys[own].astype(kind).tobytes(), None))
    kinds = (pa.int32(), *[pa.binary()] * 4)
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
    yield pa.RecordBatch.from_arrays(columns, ["bucket", "docs", "at", "keys", "settled"])


def _ties(docs: np.ndarray, at: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row per document; starts that follow each other directly are one run."""
    order = np.lexsort((at, docs))
    docs, at, keys = docs[order], at[order], keys[order]
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    run = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (at[1:] > at[:-1] + 1)]))
    more = at[np.concatenate([run[1:], [len(at)]]) - 1] - at[run]
    offsets = pa.array(np.append(np.searchsorted(run, first), len(run)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (at[run], more)]
    low = np.minimum.reduceat(keys & np.uint64(0xFFFFFFFF), first).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(docs[first]), *lists, pa.array(low)], ["doc", "at", "more", "low"])


def _sorted_bucket(rows: list[tuple[bytes, bytes, bytes]], kind: str) -> Iterator[pa.RecordBatch]:
    docs, at, keys = (np.concatenate([np.frombuffer(r[k], t) for r in rows]) for k, t in enumerate(("<i8", "<i4", kind)))
    order = np.argsort(keys)
    again = keys[order[1:]] == keys[order[:-1]]
    tied = order[np.concatenate([[False], again]) | np.concatenate([again, [False]])]
    if len(tied):
        yield _ties(docs[tied], at[tied], keys[tied].astype(np.uint64))


def tied_suffixes(texts: DataFrame, window: int, bits: int, starts_of, exact: bool) -> DataFrame:
    """Starts of windows that occur at least twice, as rows of ``TIES`` that may overlap.

    ``texts`` has (doc, text) and what else ``starts_of(row, length)`` needs to
    choose the starts of a text. Unless ``exact``, buckets compare 32 bits of the
    keys, which lets one in some thousand starts tie by chance.
    """
    kind = "<u8" if exact else "<u4"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = Keys(window), [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                text = np.frombuffer(batch["text"][row].as_buffer(), np.uint8)
                starts = starts_of(batch, row, len(text))
                if not len(starts):
                    continue
                held.append((batch["doc"][row].as_py(), starts, hashes.at(text, starts)))
                size += len(starts)
                if size >= GATHER:
                    yield from flushed(held)
                    held, size = [], 0
        if held:
            yield from flushed(held)

    def flushed(held) -> Iterator[pa.RecordBatch]:
        docs = np.repeat(np.array([h[0] for h in held], "<i8"), [len(h[1]) for h in held])
        at, keys = (np.concatenate([h[k] for h in held]) for k in (1, 2))
        return _blobs(docs, at.astype("<i4"), keys, bits, kind)

    def ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                if batch["settled"][row].is_valid:
                    yield from pa.ipc.open_stream(batch["settled"][row].as_buffer())
                    continue
                if held and batch["bucket"][row].as_py() != bucket:
                    yield from _sorted_bucket(held, kind)
                    held = []
                bucket = batch["bucket"][row].as_py()
                held.append(tuple(batch[k][row].as_py() for k in ("docs", "at", "keys")))
        if held:
            yield from _sorted_bucket(held, kind)

    dealt = texts.mapInArrow(deal, "bucket int, docs binary, at binary, keys binary, settled binary")
    # One bucket per task, so that no task happens to get several.
    return dealt.repartitionById(1 << bits, "bucket").mapInArrow(ties, TIES)


def _near(length: int, period: int):
    """Starts whose first ``length`` bytes hold a tied sample at one of the first ``period`` offsets."""

    def starts(batch: pa.RecordBatch, row: int, size: int) -> np.ndarray:
        at, more = (batch[k][row].values.to_numpy().astype(np.int64) for k in ("at", "more"))
        last = size - length
        change = np.zeros(max(0, last) + 2, np.int64)
        low, high = np.clip(at - period + 1, 0, None), np.minimum(at + more, last)
        some = low <= high
        np.add.at(change, low[some], 1)
        np.add.at(change, high[some] + 1, -1)
        return np.flatnonzero(np.cumsum(change) > 0)

    return starts


def _sampled(window: int, period: int):
    """Starts at the positions of the difference cover."""
    cover = COVERS[period]

    def starts(batch: pa.RecordBatch, row: int, size: int) -> np.ndarray:
        blocks = np.arange(0, max(0, size), period)
        at = (blocks[:, None] + np.array(cover)).ravel()
        return at[at <= size - window]

    return starts


def spans(at: np.ndarray, more: np.ndarray, length: int, size: int) -> list[tuple[int, int]]:
    """Maximal runs, within ``size`` bytes, that passages of ``length`` bytes cover.

    Passages start at each of ``at`` and at the ``more`` positions after it.
    """
    order = np.argsort(at)
    starts, ends = at[order], np.maximum.accumulate((at + more)[order]) + length
    gap = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = starts[np.concatenate([[0], gap + 1])], ends[np.append(gap, len(at) - 1)]
    return list(zip(starts.tolist(), np.minimum(ends, size).tolist()))


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """``(doc, at, more, whole)``: where passages of ``length`` bytes start that occur elsewhere.

    ``docs`` has (doc, text), with text as binary. A text with exact copies has ``whole`` set
    and no starts, and only one copy takes part in the search.
    """
    period = max((p for p in COVERS if p <= 0.7 * length), default=None)
    if period is None:
        raise ValueError("the passage length must be at least 10 bytes")
    window = length - period + 1
    long = docs.where(F.octet_length("text") >= length)
    slim = saved(long.select("doc", F.xxhash64("text").alias("h"), F.octet_length("text").alias("n")), "text-hashes")
    groups = slim.groupBy("h", "n").agg(F.min("doc").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copied = saved(slim.join(groups, ["h", "n"]).select("doc", "first"), "copied-texts")
    others = saved(copied.where("doc <> first").select("doc"), "later-copies")
    singles = long.join(others, "doc", "left_anti")
    total = slim.agg(F.sum("n")).first()[0] or 0
    bits = max(4, (total // BUCKET_BYTES).bit_length())
    samples = tied_suffixes(singles.select("doc", "text"), window, bits, _sampled(window, period), exact=False)
    # Texts that share a sample come together; a range of keys and ids splits even the largest group.
    near = singles.join(_by_document(samples, "tied-samples"), "doc").select("doc", "text", "at", "more", "low")
    near = near.repartitionByRange("low", "doc").sortWithinPartitions("low", "doc")
    # Every position near a tied sample may start a passage, so there is more to sort here.
    ties = tied_suffixes(near, length, bits + 2, _near(length, period), exact=True)
    whole = copied.select("doc", F.lit(True).alias("whole")).distinct()
    return _by_document(ties, "repeated-starts").join(whole, "doc", "full")


def _by_document(ties: DataFrame, purpose: str) -> DataFrame:
    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("at", "more")]
    return saved(ties.groupBy("doc").agg(*lists, F.min("low").alias("low")), purpose)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """The documents as bytes, without every byte of a passage that occurs elsewhere.

    A passage is any string of ``length`` bytes that also starts at another
    place, in the same document or another; passages may overlap and are judged on the
    input. Adds ``kept`` (the remaining bytes, joined), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs). Rows are told apart by id and text
    together, so ids may repeat or be null; rows that agree in both are copies of each other. Null and short
    texts stay whole; an empty table gives an empty table.
    """
    key, owner, found, cut, again = (fresh(docs, name) for name in ("row_id", "owner", "starts", "cut", "again"))
    data = F.coalesce(F.col(quoted(text_col)).cast("binary"), F.lit(b""))
    number = F.col(quoted(id_col)).cast("long")
    # Ids serve as row numbers where they can, because hashes would take twice the space.
    unclear = docs.groupBy(number.alias(owner)).agg((F.count("*") > 1).alias(again)).where(F.col(again) | F.col(owner).isNull())
    unclear = saved(unclear.select(owner, F.lit(True).alias(again)), "repeated-ids")
    hashed = -F.shiftrightunsigned(F.xxhash64(number, data), 1) - 1
    docs = docs.join(unclear, number.eqNullSafe(F.col(owner)), "left").withColumn(
        key, F.when(F.col(again), hashed).otherwise(number)
    )
    docs = docs.drop(owner, again)
    starts = saved(repeated_starts(docs.select(F.col(key).alias("doc"), data.alias("text")), length), "starts")

    @pandas_udf("kept binary, removed long, spans long")
    def remove(texts: pd.Series, starts: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, at, more, whole in zip(texts, starts["at"], starts["more"], starts["whole"]):
            runs = [(0, len(text))] if whole is True else [] if at is None else spans(at, more, length, len(text))
            edges = [0, *[x for run in runs for x in run], len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(text) - len(kept), len(runs)))
        return pd.DataFrame(rows, columns=["kept", "removed", "spans"])

    starts = starts.select(F.col("doc").alias(owner), F.struct("at", "more", "whole").alias(found))
    joined = docs.join(starts, F.col(key) == F.col(owner), "left")
    touched = joined.withColumn(cut, remove(data, F.struct(*[F.col(f"{found}.{c}") for c in ("at", "more", "whole")])))
    new = {
        "kept": F.col(f"{cut}.kept"),
        "n_bytes": F.octet_length(data).cast("long"),
        "n_removed": F.col(f"{cut}.removed"),
        "n_spans": F.col(f"{cut}.spans"),
    }
    return with_columns(touched, new).drop(key, owner, found, cut)
