"""Exact copies of texts, found in compressed tries.

A radix trie holds each text once, along edges that part where texts differ.
Where a text ends, it keeps the smallest id of its copies. Tries are used twice.

1. Where rows are read, tries of bounded size settle copies that lie near each other.
   Only the copies with the smallest id of a trie go on with their text.
2. The rest is dealt out by ranges of texts that begin alike. A prefix that begins
   too much text is lengthened, again and again, until each range fits a task. Each
   task reads its texts in order, so it may empty its trie whenever that is full.

So a text that a third of all rows share moves once per trie of the first step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnscope.llm.frames import quoted

#: Characters of text that a trie holds before it is emptied.
HELD = 16 << 20
#: Settled rows that a task gathers before it passes them on.
ROWS = 50_000
#: Characters of the first prefixes, and the factor by which they are lengthened.
FIRST, GROWTH = 8, 8


class Trie:
    """A compressed trie of texts. A node is [edge text, value or None, children by first character]."""

    def __init__(self) -> None:
        self.root: list = ["", None, {}]

    def node(self, text: str) -> list:
        """The node where ``text`` ends, made if there is none."""
        node, at = self.root, 0
        while at < len(text):
            child = node[2].get(text[at])
            if child is None:
                child = node[2][text[at]] = [text[at:], None, {}]
                return child
            edge = child[0]
            if not text.startswith(edge, at):
                # Cut the edge where the text parts from it.
                same = _common(edge, text, at)
                child[0] = edge[same:]
                child = node[2][text[at]] = [edge[:same], None, {edge[same]: child}]
            node, at = child, at + len(child[0])
        return node

    def ends(self) -> Iterator[tuple[str, list]]:
        """All texts that have a value, with it."""
        todo = [("", self.root)]
        while todo:
            before, node = todo.pop()
            text = before + node[0]
            if node[1] is not None:
                yield text, node[1]
            todo.extend((text, child) for child in node[2].values())


def _common(edge: str, text: str, at: int) -> int:
    """How many characters ``edge`` shares with ``text`` from ``at`` on."""
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(edge[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def _smaller(one: object, other: object) -> bool:
    """Whether an id is smaller than another; null is the greatest."""
    return one is not None and (other is None or one < other)


def _settle(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, held: int, judge: Callable[[str], int] | None
) -> Iterator[pa.RecordBatch]:
    """Put rows of ``schema`` (id, part, n, mask, copy, text) into tries and return them settled.

    ``copy`` marks rows whose text has a smaller id; they have no text any more. Of the others there is
    one row per text and part, ``n`` counts them. With ``judge`` each text gets its mask
    here; otherwise texts come in order.
    """
    trie, size, rows = Trie(), 0, []
    node: list | None = None

    def settled() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def empty() -> None:
        for text, (number, mask, counts) in trie.ends():
            rows.extend((number, part, n, mask, False, text) for part, n in counts.items())

    for batch in batches:
        for number, part, n, mask, copy, text in zip(*[batch[k].to_pylist() for k in range(5)], batch[5]):
            if copy:
                rows.append((number, part, n, mask, True, None))
                continue
            text = text.as_py()
            node = trie.node(text)
            if node[1] is None:
                node[1] = [number, judge(text) if judge else mask, {part: n}]
                size += len(text) + 300
            else:
                least, mask, counts = node[1]
                if number == least:
                    counts[part] = counts.get(part, 0) + n
                elif _smaller(number, least):
                    rows.extend((least, p, k, mask, True, None) for p, k in counts.items())
                    node[1] = [number, mask, {part: n}]
                else:
                    rows.append((number, part, n, mask, True, None))
            if size > held:
                # More copies of the text at hand may follow, so it stays.
                last, node[1] = node[1], None
                empty()
                trie, size = Trie(), len(text)
                node = trie.node(text)
                node[1] = last
            if len(rows) > ROWS:
                yield settled()
    empty()
    yield settled()


def _range_of(texts: DataFrame, ranges: int) -> Column:
    """A key per range of texts that begin alike, none with much more than its share of all characters.

    Copies of one text always share a range.
    """
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    length, heavy, longer = FIRST, [], texts
    while True:
        prefix = F.xxhash64(F.left("text", F.lit(length)))
        longer = longer.where(F.length("text") > length)
        sums = longer.groupBy(prefix.alias("prefix")).agg(F.sum(F.length("text")).alias("size"))
        # There are never more heavy prefixes than ranges.
        found = [row[0] for row in sums.where(F.col("size") > total / ranges).collect()]
        if not found:
            break
        heavy.append((length, found))
        longer = longer.where(prefix.isin(found))
        length *= GROWTH
    key = F.xxhash64(F.left("text", F.lit(length)))
    for length, found in reversed(heavy):
        prefix = F.xxhash64(F.left("text", F.lit(length)))
        key = F.when((F.length("text") > length) & prefix.isin(found), key).otherwise(prefix)
    return key


def judged_copies(
    docs: DataFrame, judge: Callable[[str], int], id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """``(id, part, n, mask, copy)``: every row's text judged, and whether a smaller id has the same text.

    ``judge`` gives a text's mask; it is called once per distinct text of a trie. Rows that agree in
    all columns may come as one row that counts them in ``n``.

    A null text is an empty one. A null id is greater than all others. Rows that repeat
    an id with its text are no copies of each other. An empty table gives an empty table.
    """
    texts = docs.select(
        F.col(quoted(id_col)).alias("id"),
        F.col(quoted(part_col)).cast("string").alias("part"),
        F.lit(1).cast("long").alias("n"),
        F.lit(0).alias("mask"),
        F.lit(False).alias("copy"),
        F.coalesce(F.col(quoted(text_col)), F.lit("")).alias("text"),
    )
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = texts.limit(0).toArrow().schema
    kinds = ", ".join(f"{name} {kind}" for name, kind in texts.dtypes)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _settle(batches, schema, HELD, judge)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _settle(batches, schema, HELD, None)

    first = texts.mapInArrow(near, kinds)
    # Copies need no company; they are dealt out by their id.
    key = F.when(F.col("copy"), F.xxhash64("id")).otherwise(_range_of(texts, ranges))
    return first.repartition(ranges, key).sortWithinPartitions("text").mapInArrow(rest, kinds).drop("text")
