"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words of a text is fitted to labelled rows. For each of them that
mentions a group of people, a twin is made by swapping the group for another
of its kind, and the fit is penalised for scoring the two differently. So the
mere mention of a group does not make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vulnscope.llm.frames import quoted

#: Words that name groups of people; a word is swapped for the next of its line.
GROUPS = (
    "men women",
    "man woman",
    "boys girls",
    "male female",
    "christian muslim jewish hindu buddhist atheist",
    "christians muslims jews hindus buddhists atheists",
    "gay lesbian straight bisexual",
    "black white asian latino",
    "africans europeans asians americans",
    "immigrants natives refugees",
    "young old",
    "disabled blind deaf",
)
#: Labelled rows of each class that the model is fitted to at most, on average.
SAMPLE = 10_000
#: Bins that words are hashed into, and bins that the model keeps.
BINS, KEPT = 1 << 18, 2_048
#: Weight of the counterfactual penalty and of the squared weights, and fitting steps.
FAIRNESS, SHRINK, STEPS = 1.0, 1e-4, 400
_SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def _swaps() -> dict[bytes, bytes]:
    lines = [line.encode().split() for line in GROUPS]
    return {a: b for words in lines for a, b in zip(words, words[1:] + words[:1])}


def _words(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode("utf-8", "replace").translate(_SPACED).split())


def _bins(words: set[bytes]) -> np.ndarray:
    return np.unique(np.fromiter((crc32(w) % BINS for w in words), np.int32, len(words)))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    swaps = _swaps()
    for batch in batches:
        texts, twins = [], []
        for text in batch["text"]:
            words = _words(text.as_py())
            texts.append(_bins(words))
            named = words & swaps.keys()
            twins.append(_bins((words - named) | {swaps[w] for w in named}) if named else None)
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(texts, kind), pa.array(twins, kind), batch["toxic"]], ["bins", "twin", "toxic"])


def _design(rows: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and kept column of every word that the model keeps."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = place[np.concatenate([np.empty(0, np.int32), *rows])]
    return row[column >= 0], column[column >= 0]


def fit_toxicity(texts: DataFrame, labels: DataFrame) -> np.ndarray:
    """Word weights, with the offset last, from ``texts(id, text)`` and ``labels(id, toxic)``.

    At most about ``SAMPLE`` rows of each class are used, chosen by a hash of the id. Without
    rows of both classes all weights are 0 and the offset follows the labels.
    """
    known = labels.where("toxic in (0, 1) and id is not null")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chance = {k: min(1.0, SAMPLE / n) for k, n in sizes.items()}
    weights = np.zeros(BINS + 1)
    if len(sizes) < 2:
        weights[-1] = 5.0 if sizes.get(1) else -5.0
        return weights
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    # The sample is bounded, so its ids may be broadcast and its features fetched.
    sample = known.where(draw < F.when(F.col("toxic") == 1, chance[1]).otherwise(chance[0])).dropDuplicates(["id"])
    found = texts.join(F.broadcast(sample.select("id", F.col("toxic").cast("int").alias("toxic"))), "id")
    table = found.select("text", "toxic").mapInArrow(_featured, "bins array<int>, twin array<int>, toxic int").toArrow()
    toxic = table["toxic"].to_numpy().astype(float)
    rows, twins = (table[c].to_pandas().tolist() for c in ("bins", "twin"))
    if not 0 < toxic.sum() < len(toxic):
        return weights

    # Keep the words whose share differs most between the classes, in standard errors.
    hits = [np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == k]), minlength=BINS) for k in (0, 1)]
    totals = np.array([(toxic == k).sum() for k in (0, 1)])
    both = (hits[0] + hits[1]) / totals.sum()
    error = np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / totals).sum())
    gap = np.abs(hits[1] / totals[1] - hits[0] / totals[0]) / error
    kept = np.argsort(-gap, kind="stable")[:KEPT]
    kept = kept[(gap[kept] > 3) & (hits[0] + hits[1] >= 5)[kept]]
    place = np.full(BINS, -1)
    place[kept] = np.arange(len(kept))

    row, column = _design(rows, place)
    paired = [k for k, t in enumerate(twins) if t is not None]
    plain, swapped = _design([rows[k] for k in paired], place), _design([twins[k] for k in paired], place)
    own, offset = np.zeros(len(kept)), np.log(totals[1] / totals[0])
    momentum, scale = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, STEPS + 1):
        score = np.bincount(row, own[column], len(rows)) + offset
        miss = (1 / (1 + np.exp(-score)) - toxic) / len(rows)
        slope = np.append(np.bincount(column, miss[row], len(kept)) + SHRINK * own, miss.sum())
        if paired:
            apart = np.bincount(plain[0], own[plain[1]], len(paired)) - np.bincount(swapped[0], own[swapped[1]], len(paired))
            apart *= 2 * FAIRNESS / len(paired)
            slope[:-1] += np.bincount(plain[1], apart[plain[0]], len(kept)) - np.bincount(swapped[1], apart[swapped[0]], len(kept))
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.999 * scale + 0.001 * slope**2
        move = 0.05 * momentum / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-9)
        own, offset = own - move[:-1], offset - move[-1]
    weights[kept] = own
    # The sample holds the classes in other proportions than the labels do.
    weights[-1] = offset + np.log(chance[0] / chance[1])
    return weights


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """Score of a text from 0 to 1; null and empty texts get that of a text without known words."""
    used = np.flatnonzero(weights[:-1])
    known, offset = dict(zip(used.tolist(), weights[used].tolist())), float(weights[-1])

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [offset + sum(known.get(b, 0.0) for b in {crc32(w) % BINS for w in _words(t)}) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500))))

    return score(text)
