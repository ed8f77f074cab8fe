"""SimHash near-duplicates: fingerprints joined with themselves in a binary trie.

A pair of 64-bit fingerprints that differ in at most ``bits`` bits agrees on at
least one of ``bits + 1`` equal slices. The fingerprints are therefore laid out
once per slice, rotated so that this slice comes first, and dealt to tasks by
it. Each task holds tries whose roots are the slices. It walks pairs of trie
nodes together, level by level, adds up the bits in which their paths differ,
and drops a pair of nodes as soon as the sum exceeds the budget.

A slice that very many fingerprints share is split further: by the pairs of its
subtrees that lie within the budget. Equal fingerprints count once, so copies
never meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vulnscope.llm.components import connected_components
from vulnscope.llm.frames import fresh, quoted
from vulnscope.session import saved

SEED = 42
#: Node pairs walked at once, and fingerprints that a task gathers before it walks them.
FRONTIER, GATHER = 1 << 17, 1 << 17
#: A slice shared by more fingerprints than this is split by its next ``SPLIT_BITS`` bits.
CELL_ROWS, SPLIT_BITS = 1_000_000, 8


def simhash(text: str | None, words: int) -> int:
    """SimHash of one text: bit k is 1 if set in over half of the shingle hashes.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    of fewer than ``words`` words is one shingle. No words give 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(tokens))
    starts, ends = starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 14):
        spans = zip(starts[at : at + (1 << 14)], ends[at : at + (1 << 14)])
        hashes = np.array([digest(line[s:e], SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """The SimHash of a text column as a signed long."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def trie_links(keys: np.ndarray, nodes: np.ndarray, depth: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``keys`` that differ in at most ``bits`` bits, walking node pairs.

    A trie node is a range of ``keys``, whose rows are sorted within each node. ``nodes``
    has a row (start, end, start, end, differing bits) per pair of nodes at
    ``depth`` to start from; a node paired with itself gives its inner pairs.
    """
    work, level, ones = [(depth, nodes)], -1, np.empty(0)
    while work:
        depth, pairs = work.pop()
        if len(pairs) > FRONTIER:
            work += [(depth, half) for half in np.array_split(pairs, 2)]
            continue
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = (sizes <= 16) | (depth == 64)
        leaf, sizes = pairs[small], sizes[small]
        if len(leaf):
            k = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            row = np.repeat(np.arange(len(leaf)), sizes)
            wide = leaf[row, 3] - leaf[row, 2]
            i, j = leaf[row, 0] + k // wide, leaf[row, 2] + k % wide
            near = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= bits)
            yield i[near], j[near]
        pairs = pairs[~small]
        if not len(pairs):
            continue
        if level != depth:
            level, ones = depth, np.cumsum((keys >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)
            ones = np.concatenate([[0], ones])
        a0, a1, b0, b1, spent = pairs.T
        am, bm = (end - (ones[end] - ones[start]) for start, end in ((a0, a1), (b0, b1)))
        inner = a0 == b0
        children = np.concatenate(
            [
                np.stack(x, axis=1)
                for x in (
                    (a0, am, b0, bm, spent),
                    (am, a1, bm, b1, spent),
                    (a0, am, bm, b1, spent + 1),
                    (am[~inner], a1[~inner], b0[~inner], bm[~inner], spent[~inner] + 1),
                )
            ]
        )
        full = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= bits)
        work.append((depth + 1, children[full]))


def merge_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union the sets of ``i`` and ``j``; ``root`` maps each row to its set's first row."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def _walk(bits: int, depth: int):
    """Batches of (cell, side, key, id), sorted, to links (a, b) that join what is near."""

    def links_of(rows: pd.DataFrame) -> pa.RecordBatch:
        keys, ids = rows["key"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        cell, side = rows["cell"].to_numpy(), rows["side"].to_numpy()
        cuts = np.flatnonzero(np.diff(cell)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
        right = np.concatenate([[0], np.cumsum(side != 0)])
        middle = ends - (right[ends] - right[starts])
        paired = rows["paired"].to_numpy()[starts]
        nodes = np.stack(
            [starts, np.where(paired, middle, ends), np.where(paired, middle, starts), ends, 0 * starts], axis=1
        )
        nodes = nodes[(nodes[:, 0] < nodes[:, 1]) & (nodes[:, 2] < nodes[:, 3]) & (ends - starts > 1)]
        root = np.arange(len(keys))
        for i, j in trie_links(keys, nodes, depth, bits):
            root = merge_roots(root, i, j)
        moved = np.flatnonzero(root != np.arange(len(keys)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch.to_pandas())
            if sum(map(len, held)) < GATHER or held[0]["cell"].iloc[0] == held[-1]["cell"].iloc[-1]:
                continue
            rows = pd.concat(held, ignore_index=True)
            whole = int((rows["cell"] == rows["cell"].iloc[-1]).argmax())
            yield links_of(rows[:whole])
            held = [rows[whole:]]
        if held and len(rows := pd.concat(held, ignore_index=True)):
            yield links_of(rows)

    return walk


def near_fingerprints(prints: DataFrame, bits: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``bits`` differing bits.

    ``prints`` holds distinct fingerprints as (print, id), both long. Chains of
    links stand for all pairs: two ids are connected exactly when a chain of near
    fingerprints joins them.
    """
    width = min(64 // (bits + 1), 32)
    turned = prints.select(F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("turn"), "print", "id").select(
        "turn",
        "id",
        F.expr(f"shiftleft(print, turn * {width}) | shiftrightunsigned(print, 64 - turn * {width})").alias("turned"),
        "print",
    )
    # A shift by 64 is a shift by 0, which gives the fingerprint itself for turn 0.
    slices = turned.select(
        (F.shiftrightunsigned("turned", 64 - width) * (bits + 1) + F.col("turn")).alias("slice"),
        F.expr(f"shiftrightunsigned(turned, {64 - width - SPLIT_BITS}) & {2**SPLIT_BITS - 1}").alias("next"),
        F.col("turned").alias("key"),
        "id",
    )
    # At most (bits + 1) x rows / cell_rows slices are this large, so the table is small.
    large = slices.groupBy("slice").count().where(F.col("count") > cell_rows).select("slice", F.lit(True).alias("large"))
    near = f"filter(sequence(0L, {2**SPLIT_BITS - 1}L), x -> bit_count(x ^ next) <= {bits})"
    cells = (
        slices.join(F.broadcast(large), "slice", "left")
        .withColumn("other", F.explode(F.expr(f"if(large, {near}, array(next))")))
        .withColumn("pair", F.expr(f"if(large, least(next, other) * {2**SPLIT_BITS} + greatest(next, other), 0L)"))
        .select(
            (F.col("slice") * 2 ** (2 * SPLIT_BITS) + F.col("pair")).alias("cell"),
            F.expr("if(next > other, 1, 0)").alias("side"),
            (F.col("next") != F.col("other")).alias("paired"),
            "key",
            "id",
        )
    )
    dealt = cells.repartition("cell").sortWithinPartitions("cell", "side", "key")
    return dealt.mapInArrow(_walk(bits, width), "a long, b long")


def _with_components(groups: DataFrame, bits: int) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` reachable, to distinct fingerprints (print, id, ...)."""
    joined = connected_components(near_fingerprints(groups, bits))
    return groups.join(joined, groups["id"] == joined["node"], "left").select(
        *[groups[c] for c in groups.columns if c != "id"], F.coalesce("component", "id").alias("component_id")
    )


def simhash_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, bits: int = 3
) -> DataFrame:
    """Every document's id with its ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    ``component_id`` is the smallest id reachable. Ids are integers. One row comes back per
    input row. Null and empty texts have fingerprint 0 and link like
    any other; rows with a null id keep a null component unless another row
    shares it. An empty table gives an empty table.
    """
    found = saved(
        docs.select(
            F.col(quoted(id_col)).cast("long").alias("doc_id"),
            fingerprint(F.col(quoted(text_col)), words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    groups = found.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("id"))
    groups = saved(groups.where("id is not null"), "distinct-fingerprints")
    classes = _with_components(groups, bits)
    return found.join(classes, found["fingerprint"] == classes["print"], "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, bits: int = 3
) -> DataFrame:
    """The input rows, one per group of near copies: that with the smallest id.

    Of rows that share the smallest id one stays, and a row without an id stays only if its
    whole group has none. Ids are integers. An empty table gives an empty table.
    """
    row = fresh(docs, "row_key")
    # Written once, so that a row has the same key whenever it is read.
    keyed = saved(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    prints = keyed.select(
        fingerprint(F.col(quoted(text_col)), words).alias("print"),
        F.col(quoted(id_col)).cast("long").alias("doc_id"),
        F.col(row).alias("id"),
    )
    # Null sorts before every id, so rows without an id are put last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "id"))
    groups = saved(prints.groupBy("print").agg(F.min("id").alias("id"), first.alias("first")), "distinct-fingerprints")
    best = _with_components(groups, bits).groupBy("component_id").agg(F.min("first").alias("first"))
    kept = saved(best.select(F.col("first.id").alias("kept_key")), "kept-documents")
    # A merge join whatever the size, so that time and space grow evenly with the table.
    return keyed.join(kept.hint("merge"), keyed[row] == kept["kept_key"], "left_semi").drop(row)
