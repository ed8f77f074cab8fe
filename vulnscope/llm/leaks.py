"""Benchmark decontamination: test items found in documents, small edits included.

An item within ``k`` edits of a passage, cut into ``k + 1`` pieces, has at least one piece in it
unchanged. All pieces of all items are searched at once by an automaton. Around each
piece found, the item is compared with the text by the bit-parallel edit
distance, which handles a whole column of the distance table in a few integer operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vulnscope.llm.frames import quoted, with_columns

#: One edit is allowed per so many characters of an item. Shorter items must match as whole words.
PER_EDIT = 20
#: Characters of items that are searched in one pass over the documents.
BLOCK_CHARS = 1_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def least_distance(item: str, masks: dict[str, int], passage: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``passage``.

    ``masks`` has, per character, a bit for each of its places in the item. The
    differences down one column of the distance table are two bit sets, ``up`` and
    ``down``; a character of the passage turns them into the next column.
    """
    full, last = (1 << len(item)) - 1, len(item) - 1
    up, down, now, best = full, 0, len(item), len(item)
    for char in passage:
        equal = masks.get(char, 0)
        level = ((((equal & up) + up) ^ up) | equal | down) & full
        more, less = down | (full & ~(level | up)), level & up
        now += (more >> last) - (less >> last)
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (full & ~(level | more)), more & level
        best = min(best, now)
    return best


class Items:
    """Test items, ready to be searched in texts."""

    def __init__(self, items: list[str], per_edit: int):
        self.items = items
        self.edits = [len(item) // per_edit for item in items]
        self.masks: dict[int, dict[str, int]] = {}
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (item, edits) in enumerate(zip(items, self.edits)):
            cuts = [len(item) * part // (edits + 1) for part in range(edits + 2)]
            for low, high in zip(cuts, cuts[1:]):
                places.setdefault(item[low:high], []).append((k, low))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def _masks(self, k: int) -> dict[str, int]:
        if k not in self.masks:
            own = self.masks[k] = {}
            for place, char in enumerate(self.items[k]):
                own[char] = own.get(char, 0) | 1 << place
        return self.masks[k]

    def search(self, text: str) -> dict[int, int]:
        """Items within their error budget, each with its smallest distance."""
        tried, found = set(), {}
        for end, (size, places) in self.pieces.iter(text):
            for k, offset in places:
                start = end + 1 - size - offset
                if found.get(k) == 0 or (k, start) in tried:
                    continue
                tried.add((k, start))
                item, edits = self.items[k], self.edits[k]
                if not edits:
                    # The piece is the item itself.
                    if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                        found[k] = 0
                    continue
                passage = text[max(0, start - edits) : start + len(item) + edits]
                distance = 0 if item in passage else least_distance(item, self._masks(k), passage)
                if distance <= edits:
                    found[k] = min(distance, found.get(k, distance))
        return found


def _search(text: Column, items: dict[str, list[int]], per_edit: int) -> Column:
    names, ids = list(items), [sorted(found) for found in items.values()]

    @pandas_udf("array<struct<item_ids:array<long>,distance:int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Items(names, per_edit)
        for texts in batches:
            found = (known.search(plain(text)) for text in texts)
            yield pd.Series([[{"item_ids": ids[k], "distance": d} for k, d in sorted(f.items())] for f in found], dtype=object)

    return search(text)


def _blocks(benchmark: DataFrame) -> Iterator[dict[str, list[int]]]:
    """The items' texts with their ids, in blocks of a bounded size."""
    items = benchmark.select("text", "item_id").where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    count = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(count):
        known: dict[str, list[int]] = {}
        # A block holds about BLOCK_CHARS characters, whatever the number of items.
        mine = F.pmod(F.xxhash64(F.lower(F.regexp_replace("text", r"\s", ""))), F.lit(count)) == block
        for text, ids in items.where(mine).groupBy("text").agg(F.collect_set("item_id")).collect():
            known.setdefault(plain(text), []).extend(ids)
        if known:
            yield known


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", per_edit: int = PER_EDIT) -> DataFrame:
    """The input rows that hold test items, with ``leaks``: the ids and edit distance of each item.

    ``benchmark`` has (item_id, text). Case and white space don't count. An item may
    have one edit per ``per_edit`` characters. Items with equal texts are one leak
    with several ids. Items too short for an edit are found where they stand as whole
    words. Items without a letter or digit are left out, like null ones. Null and empty documents hold nothing. A large benchmark
    is searched in blocks, and a row comes back for each block that it
    holds items of. An empty table on either side gives an empty table.
    """
    found = [with_columns(docs, {"leaks": _search(F.col(quoted(text_col)), b, per_edit)}) for b in _blocks(benchmark)]
    empty = with_columns(docs, {"leaks": F.lit(None).cast("array<struct<item_ids:array<long>,distance:int>>")})
    return reduce(DataFrame.unionByName, found or [empty]).where(F.size("leaks") > 0)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", per_edit: int = PER_EDIT) -> DataFrame:
    """The input rows that hold no test item, as :func:`find_leaks` finds them."""
    for block in _blocks(benchmark):
        docs = docs.where(F.size(_search(F.col(quoted(text_col)), block, per_edit)) == 0)
    return docs
