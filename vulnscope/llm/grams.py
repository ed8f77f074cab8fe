"""Hashed byte n-grams of texts, and their counts over a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of bins that n-grams are hashed into.
BINS = 1 << 14
PIECE = 1 << 20


def gram_counts(text: str | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Bins and counts of a text's n-grams: lower-cased bytes between spaces, so that every text has one."""
    data = np.frombuffer(f"{' ' * (width - 1)}{(text or '').lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BINS, np.int64)
    for low in range(0, len(data) - width + 1, PIECE):
        piece = data[low : low + PIECE + width - 1].astype(np.uint32)
        mixed = np.zeros(len(piece) - width + 1, np.uint32)
        for k in range(width):
            mixed = (mixed ^ piece[k : len(piece) - width + 1 + k]) * np.uint32(0x9E3779B1)
        counts += np.bincount(mixed >> np.uint32(18), minlength=BINS)
    bins = np.flatnonzero(counts)
    return bins, counts[bins]


def class_counts(texts: DataFrame, width: int) -> dict[str, np.ndarray]:
    """N-gram counts per class over all rows of ``(text, class)``.

    Each task adds up its rows first. What returns is one number per class and
    bin, however many rows there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, name in zip(batch["text"], batch["class"].to_pylist()):
                bins, counts = gram_counts(text.as_py(), width)
                sums.setdefault(name, np.zeros(BINS, np.int64))[bins] += counts
        for name, counts in sums.items():
            bins = np.flatnonzero(counts)
            columns = [pa.array([name] * len(bins), pa.string()), pa.array(bins), pa.array(counts[bins])]
            yield pa.RecordBatch.from_arrays(columns, ["class", "bin", "n"])

    parts = texts.mapInArrow(count, "class string, bin long, n long")
    found = parts.groupBy("class", "bin").agg(F.sum("n").alias("n")).toArrow()
    names, bins, counts = found["class"].to_numpy(), found["bin"].to_numpy(), found["n"].to_numpy()
    sums = {name: np.zeros(BINS, np.int64) for name in sorted(set(names))}
    for name, own in sums.items():
        own[bins[names == name]] = counts[names == name]
    return sums


def log_shares(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each bin, with half a count added to all."""
    return np.log((counts + 0.5) / (counts.sum() + 0.5 * BINS))
