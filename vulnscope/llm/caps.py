"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and it holds the vectors whose cosine with it exceeds a
threshold. The directions form a product code: a vector is cut into two blocks,
each block has its own short list of random directions, and every
combination is a filter. So a vector is decoded to all filters it exceeds by extending only
those first halves that can still reach the threshold. Similar vectors
share filters with high probability; vectors in a filter are then
compared exactly.

Some vectors lie badly for one code and exceed few of its filters. So several codes are used, each
turned another way, and together they give a vector more filters as the table grows and
filters get narrower.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.llm.components import connected_components
from vulnscope.llm.frames import quoted
from vulnscope.session import saved

#: Filters that a vector exceeds on average, per doubling of the table, and vectors that a filter holds on average.
FILTERS, HELD = 2.5, 128
#: Independent product codes.
CODES = 4
#: A filter with more vectors is compared in pairs of blocks of this size.
BLOCK = 8_192


def cap_height(dim: int, share: float) -> float:
    """The cosine that a random direction exceeds with probability ``share``."""
    edges = np.linspace(-1, 1, 200_001)
    middle = (edges[1:] + edges[:-1]) / 2
    density = (1 - middle**2) ** ((max(dim, 2) - 3) / 2)
    above = np.cumsum(density[::-1]) / density.sum()
    return float(edges[::-1][min(np.searchsorted(above, share), len(middle) - 1) + 1])


def code_size(vectors: int) -> tuple[int, float]:
    """Directions per block of a code for so many vectors, and the share of its filters that a vector exceeds."""
    filters = FILTERS * max(vectors, 2).bit_length() / CODES
    size = max(8, round((vectors * filters / HELD) ** 0.5))
    return size, filters / size**2


class ProductCode:
    """Random product code for vectors of one dimension; equal seeds give equal codes."""

    def __init__(self, dim: int, size: int, share: float, seed: int = 0):
        draw = np.random.default_rng((dim, seed))
        self.turn = np.linalg.qr(draw.normal(size=(dim, dim)))[0]
        self.blocks = np.array_split(np.arange(dim), min(2, dim))
        self.words = [self._unit(draw.normal(size=(size, len(b)))) / len(self.blocks) ** 0.5 for b in self.blocks]
        self.least = cap_height(dim, min(1.0, share))

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter number of every filter that a unit vector exceeds."""
        turned = units @ self.turn
        scores = [turned[:, b] @ w.T for b, w in zip(self.blocks, self.words)]
        best = [s.max(axis=1) for s in scores]
        rows, word = np.nonzero(scores[0] + sum(best[1:], np.zeros(1))[:, None] >= self.least)
        if len(scores) == 1:
            return rows, word
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for low in range(0, len(rows), 1 << 14):
            r, w = rows[low : low + (1 << 14)], word[low : low + (1 << 14)]
            k, other = np.nonzero(scores[0][r, w][:, None] + scores[1][r] >= self.least)
            found.append((r[k], w[k] * len(self.words[1]) + other))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _matrix(vectors: pa.ListArray, rows: np.ndarray, dim: int) -> np.ndarray:
    """The chosen rows as unit vectors in double precision; they all have ``dim`` components."""
    wide = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), dim)
    wide = wide / np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _decode(size: int, share: float):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[tuple[int, int], ProductCode] = {}
        for batch in batches:
            dims = batch["dim"].to_numpy()
            for dim in np.unique(dims).tolist():
                for seed in range(CODES):
                    if (dim, seed) not in codes:
                        codes[dim, seed] = ProductCode(dim, size, share, seed)
                own = np.flatnonzero(dims == dim)
                for part in np.array_split(own, len(own) // 1024 + 1):
                    for seed in range(CODES) if len(part) else ():
                        rows, found = codes[dim, seed].decode(_matrix(batch["vector"], part, dim))
                        yield pa.RecordBatch.from_arrays(
                            [batch["id"].take(pa.array(part[rows])), pa.array(found * CODES + seed)], ["id", "filter"]
                        )

    return decode


def _compare(least: float):
    """Vectors sorted by cell and side to the pairs of a cell that are near."""

    def pairs(cell: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(cell).combine_chunks().to_batches()[0]
        ids, copies, side = (rows[c].to_numpy() for c in ("id", "copies", "side"))
        units = _matrix(rows["vector"], np.arange(len(ids)), rows["dim"][0].as_py())
        crossed = bool(rows["paired"][0].as_py())
        for low in range(0, len(ids), 1024):
            near = units[low : low + 1024] @ units[low:].T >= least
            i, j = np.nonzero(near)
            i, j = i + low, j + low
            use = (i < j) & ((side[i] != side[j]) | (not crossed))
            i, j = i[use], j[use]
            a, b = np.where(ids[i] < ids[j], (i, j), (j, i))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[a], ids[b], copies[a], copies[b])], ["a", "b", "copies_a", "copies_b"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = [], None
        for batch in batches:
            cells = batch["cell"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
            for low, high in zip(edges, edges[1:]):
                if low == high:
                    continue
                if held and cells[low] != now:
                    yield from pairs(held)
                    held = []
                now = cells[low]
                held.append(batch.slice(low, high - low))
        if held:
            yield from pairs(held)

    return compare


def near_vectors(vectors: DataFrame, least: float, block: int = BLOCK) -> DataFrame:
    """Distinct pairs ``(a, b, copies_a, copies_b)`` with a cosine of at least ``least``.

    ``vectors`` has (id, part, dim, vector, copies) with distinct usable
    vectors; only those equal in ``part`` and ``dim`` are compared.
    """
    decoded = vectors.mapInArrow(_decode(*code_size(vectors.count())), "id long, filter long")
    filters = saved(decoded.join(vectors.select("id", "part", "dim"), "id"), "vector-filters")
    sizes = filters.groupBy("part", "dim", "filter").agg(F.ceil(F.count("*") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = (
        filters.join(sizes.where("blocks > 1"), ["part", "dim", "filter"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "id",
            F.xxhash64("part", "dim", "filter", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            (F.col("own") != F.col("other")).alias("paired"),
        )
    )
    dealt = cells.join(vectors.select("id", "dim", "vector", "copies"), "id")
    dealt = dealt.repartition("cell").sortWithinPartitions("cell", "side")
    return dealt.mapInArrow(_compare(least), "a long, b long, copies_a long, copies_b long").distinct()


def vector_components(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", part_col: str = "label", least: float = 0.93
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every input row.

    Vectors with equal ``part_col`` and a cosine of at least ``least`` are linked.
    ``n_links`` counts a vector's direct links, copies included; ``component_id`` is the
    smallest id reachable, and ``kept`` marks the vector that has it. A null part, and a vector that is null, empty,
    zero or not finite throughout, links with nothing. Ids are unique integers. An empty table gives an
    empty table.
    """
    vector = F.col(quoted(vector_col)).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    all_rows = rows.select(
        F.col(quoted(id_col)).cast("long").alias("id"),
        F.col(quoted(part_col)).cast("string").alias("part"),
        vector.alias("vector"),
    )
    usable = all_rows.where(F.col("part").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    groups = saved(
        usable.groupBy("part", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors"
    )
    distinct = groups.withColumn("dim", F.size("vector"))
    pairs = saved(near_vectors(distinct, least), "near-vectors")
    ends = pairs.select("a", F.col("copies_b").alias("n")).union(pairs.select("b", F.col("copies_a").alias("n")))
    links = ends.groupBy(F.col("a").alias("linked")).agg(F.sum("n").alias("n"))
    classes = (
        groups.join(links, F.col("id") == F.col("linked"), "left")
        .join(connected_components(pairs.select("a", "b")), F.col("id") == F.col("node"), "left")
        .select(
            "part",
            "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    found = all_rows.join(classes, ["part", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
