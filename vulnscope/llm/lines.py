"""Line dedup with levelled sorted runs: lines that many documents share are dropped.

The store keeps, per line key, in how many documents it was found. Each batch of
documents is first anti-joined with the keys that are settled (found often enough already), and
what is left becomes a new run, sorted by key hash. When a level holds
``FAN_OUT`` runs they are merged into one run of the next level, where counts are summed.
Runs are bucketed tables: joins with them and merges of them need no shuffle.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnscope.llm.frames import SPACES, fresh, quoted, with_columns
from vulnscope.session import saved, scratch_dir

FAN_OUT = 2
#: Batches that one table of documents is fed in.
BATCHES = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """A 64-bit hash per line of the text: ends stripped of white space, A-Z lower-cased; null if nothing is left."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    stripped = F.transform(F.split(lowered, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)))
    return F.transform(stripped, lambda line: F.when(line != "", F.xxhash64(line)))


class LineRuns:
    """Document counts of line keys, in levels of sorted runs under the shared scratch folder."""

    def __init__(self, spark: SparkSession, enough: int):
        self.spark, self.enough = spark, enough
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = counts.write.bucketBy(self.buckets, "key").sortBy("key").format("parquet")
        writer.option("path", scratch_dir(self.spark, "line-run")).saveAsTable(name)
        return name

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = reduce(DataFrame.union, [self.spark.table(name) for name in runs])
        return rows.groupBy("key").agg(F.sum("docs").alias("docs"))

    def add(self, batch: DataFrame) -> None:
        """Add a batch of ``(key, docs)`` rows; keys may repeat."""
        for name in [name for level in self.levels for name in level]:
            settled = self.spark.table(name).where(F.col("docs") >= self.enough)
            batch = batch.join(settled.hint("merge"), "key", "left_anti")
        self.levels[0].append(self._write(batch.groupBy("key").agg(F.sum("docs").alias("docs"))))
        for level, runs in enumerate(self.levels):
            if len(runs) == FAN_OUT:
                self._lift(level)

    def _lift(self, level: int) -> None:
        runs, self.levels[level] = self.levels[level], []
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[level + 1].append(self._write(self._merged(runs)))
        self._forget(runs)

    def _forget(self, runs: list[str]) -> None:
        for name in runs:
            self.spark.sql(f"DROP TABLE {name}")

    def common(self) -> DataFrame:
        """Keys found in enough documents, over all batches. The store is closed."""
        runs = [name for level in self.levels for name in level]
        found = saved(self._merged(runs).where(F.col("docs") >= self.enough).select("key"), "common-lines")
        self._forget(runs)
        return found


def drop_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", enough: int = 10, batches: int = BATCHES
) -> DataFrame:
    """The documents without the lines that at least ``enough`` of them hold.

    Adds ``n_lines`` and ``n_dropped``; the text keeps its other lines, joined by
    newlines. White space at the ends and the case of A-Z don't tell lines
    apart; blank lines always stay. A null text counts as one
    empty line and becomes an empty text. Every input row comes back once; rows with equal
    ids count as documents of their own. An empty table gives an empty table.
    """
    text, row = F.col(quoted(text_col)), F.col(quoted(id_col))
    held = saved(
        docs.select(row.alias("held_by"), F.array_compact(F.array_distinct(line_keys(text))).alias("keys")), "line-keys"
    )
    part = F.pmod(F.xxhash64("held_by"), F.lit(batches))
    runs = LineRuns(docs.sparkSession, enough)
    counted = held.select(part.alias("part"), F.explode("keys").alias("key")).groupBy("part", "key")
    counts = saved(counted.agg(F.count("*").alias("docs")), "line-counts")
    for k in range(batches):
        runs.add(counts.where(F.col("part") == k).select("key", "docs"))
    owner, common, kept = (fresh(docs, name) for name in ("line_owner", "common_lines", "kept_lines"))
    hits = held.select("held_by", F.explode("keys").alias("key")).join(runs.common(), "key", "left_semi")
    drops = saved(hits.groupBy(F.col("held_by").alias(owner)).agg(F.collect_set("key").alias(common)), "lines-to-drop")
    stays = F.zip_with(
        split_lines(text), line_keys(text), lambda line, key: F.when(key.isNull() | ~F.array_contains(common, key), line)
    )
    # A merge join whatever the size, so that time and space grow evenly with the table.
    found = docs.join(drops.hint("merge"), row.eqNullSafe(F.col(owner)), "left").withColumn(
        kept, F.when(F.col(common).isNotNull(), F.array_compact(stays))
    )
    n_lines = F.size(split_lines(text)).cast("long")
    n_dropped = F.when(F.col(common).isNotNull(), n_lines - F.size(kept)).otherwise(0)
    new = {
        text_col: F.coalesce(F.array_join(kept, "\n"), text, F.lit("")),
        "n_lines": n_lines,
        "n_dropped": n_dropped.cast("long"),
    }
    return with_columns(found, new).drop(owner, common, kept)
