"""Sharding by a k-d tree: cut the table at weighted medians until each leaf has its bytes.

Equal texts are placed as one group. Every metadata column becomes a coordinate from 0 to 1: the
share of all bytes in groups that sort before this one. A node of the tree is a box in these
coordinates. It is cut across its widest side, where a histogram of bytes,
summed before the shuffle, reaches the share that the left half needs. Only
histograms of slim rows move; the texts stay where they are.

A group that is large beside a shard would make any cut uneven. Such groups are dealt to the shards
first, and the tree fills what they leave free. A group larger than a whole shard is the only
one that is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.llm.frames import fresh, quoted, running_total, with_columns
from vulnscope.session import saved

#: Bytes that a row takes besides its text.
ROW_BYTES = 16
#: Slices of a node's widest side in the histogram that places its cut.
SLICES = 16_384
#: Least share of a shard's bytes that makes a group large.
LARGE = 0.05
#: Least share of a shard that the tree fills, however much large groups take of it.
LEAST_FREE = 0.001


def _unit(*cols: Column | str) -> Column:
    """A hash of the columns as a double from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / float(1 << 53)


def _coordinates(rows: DataFrame, sides: list[str]) -> DataFrame:
    """``rows`` with ``at``: for each side, the share of bytes that sorts before the row."""
    before = Window.orderBy(F.col("v").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    for k, side in enumerate(sides):
        sums = rows.groupBy(F.col(side).alias("v")).agg(F.sum("size").cast("double").alias("own"))
        shares = sums.select(
            "v",
            F.coalesce(F.sum("own").over(before), F.lit(0.0)).alias("start"),
            "own",
            F.sum("own").over(Window.partitionBy()).alias("total"),
        )
        rows = (
            rows.join(shares, F.col(side).eqNullSafe(F.col("v")))
            .withColumn(f"x{k}", (F.col("start") + F.col("own") * _unit(F.lit(k), "text_group")) / F.col("total"))
            .drop("v", "start", "own", "total", side)
        )
    return rows.withColumn("at", F.array(*[f"x{k}" for k in range(len(sides))]))


def _cut(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``cut``: where the left half has its share of the node's bytes."""
    slot = F.floor((F.get("at", "side") - F.col("low")) / (F.col("high") - F.col("low")) * SLICES)
    sums = (
        placed.join(F.broadcast(nodes.select("shard", "side", "low", "high")), "shard")
        .groupBy("shard", slot.alias("slice"))
        .agg(F.sum("size").alias("own"))
    )
    node = Window.partitionBy("shard")
    upto = node.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.select("shard", "slice", F.sum("own").over(upto).alias("upto"), F.sum("own").over(node).alias("all"))
    share = F.col("all") * F.col("left_share")
    ends = (
        sums.join(F.broadcast(nodes.select("shard", "left_share")), "shard")
        .groupBy("shard")
        .agg(F.min_by("slice", F.abs(F.col("upto") - share)).alias("slice"))
    )
    cut = F.col("low") + (F.col("high") - F.col("low")) * (F.coalesce("slice", F.lit(SLICES // 2)) + 1) / SLICES
    return nodes.join(ends, "shard", "left").withColumn("cut", cut).drop("slice")


def place_rows(
    docs: DataFrame,
    target_bytes: float | None = None,
    shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    sides: tuple[str, ...] = ("lang",),
) -> DataFrame:
    """``(id, copies, size, text_crc32, shard)`` for every input row; ``copies`` hashes the text.

    Give the bytes that a shard should hold, or the number of shards. ``size`` is
    the text's UTF-8 bytes plus 16. The tree's sides are the text size and the
    columns in ``sides``. Copies of a text share a shard unless they exceed it.

    A null text has no bytes and checksum 0. Nulls in ``sides`` sort last; of copies that differ there the first
    value counts. An empty table gives an empty table. With fewer texts than shards, some shards stay empty.
    """
    text = F.col(quoted(text_col))
    names = ["scale", *[f"side{k}" for k in range(len(sides))]]
    rows = saved(
        docs.select(
            F.col(quoted(id_col)).alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
            F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
            F.xxhash64(text).alias("copies"),
            *[F.col(quoted(c)).cast("string").alias(f"side{k}") for k, c in enumerate(sides)],
        ).withColumn("scale", F.floor(F.log2("size") * 64)),
        "shard-rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    leaves = shards or max(1, round(total / target_bytes))
    target = total / leaves
    # There are fewer groups above a shard's size than shards, so their table may be broadcast.
    split = rows.groupBy("copies").agg(F.sum("size").alias("all")).where(F.col("all") > target)
    split = split.select("copies", F.ceil(F.col("all") / (LARGE * target)).alias("pieces"))
    piece = F.when(F.col("pieces").isNotNull(), F.xxhash64("copies", F.pmod(F.xxhash64("id"), F.col("pieces"))))
    rows = rows.join(F.broadcast(split), "copies", "left").withColumn("text_group", F.coalesce(piece, "copies"))
    groups = saved(
        rows.groupBy("text_group").agg(F.sum("size").alias("size"), *[F.min(c).alias(c) for c in names]), "text-groups"
    )
    shard_of = _place_groups(groups, names, target, leaves)
    return rows.join(shard_of, "text_group").select("id", "copies", "size", "text_crc32", "shard")


def _place_groups(groups: DataFrame, sides: list[str], target: float, leaves: int) -> DataFrame:
    """``(text_group, shard)`` for groups with a ``size`` and ``sides``."""
    is_large = F.col("size") > LARGE * target
    # At most leaves / LARGE groups are large. They go to the shards forth and back, by falling size.
    turn = (F.row_number().over(Window.orderBy(F.desc("size"), "text_group")) - 1) % (2 * leaves)
    dealt = groups.where(is_large).select("text_group", "size", turn.alias("turn"))
    large = saved(
        dealt.select("text_group", "size", F.least("turn", 2 * leaves - 1 - F.col("turn")).cast("int").alias("shard")), "large-groups"
    )
    placed = saved(
        _coordinates(groups.where(~is_large), sides).select("text_group", "size", "at", F.lit(0).alias("shard")),
        "shard-coordinates",
    )
    # A node is named by its first shard and holds the free bytes of each of its shards. There are
    # never more nodes than shards, so their table may be broadcast.
    zeros, ones = (F.array(*[F.lit(v)] * len(sides)) for v in (0.0, 1.0))
    taken = large.groupBy("shard").agg(F.sum("size").alias("size"))
    used = taken.agg(F.map_from_entries(F.collect_list(F.struct("shard", "size"))).alias("used"))
    free = F.transform(
        F.sequence(F.lit(0), F.lit(leaves - 1)),
        lambda k: F.greatest(F.lit(target) - F.coalesce(F.try_element_at("used", k), F.lit(0)), F.lit(LEAST_FREE * target)),
    )
    nodes = saved(used.select(F.lit(0).alias("shard"), free.alias("free"), zeros.alias("from"), ones.alias("to")), "shard-nodes")
    total = lambda amounts: F.aggregate(amounts, F.lit(0.0), lambda a, b: a + b)
    for _ in range((leaves - 1).bit_length()):
        widths = F.zip_with("from", "to", lambda a, b: b - a)
        open_nodes = (
            nodes.where(F.size("free") > 1)
            .withColumn("side", (F.array_position(widths, F.array_max(widths)) - 1).cast("int"))
            .withColumns({"low": F.get("from", "side"), "high": F.get("to", "side")})
            .withColumn("left", F.floor(F.size("free") / 2).cast("int"))
            .withColumn("left_share", total(F.slice("free", F.lit(1), F.col("left"))) / total("free"))
        )
        cuts = saved(_cut(placed, open_nodes), "shard-cuts")
        edge = lambda box: F.transform(box, lambda v, k: F.when(k == F.col("side"), F.col("cut")).otherwise(v))
        lower, upper = F.slice("free", F.lit(1), F.col("left")), F.slice("free", F.col("left") + 1, F.size("free"))
        # Nodes of one shard need no further cut.
        nodes = cuts.select("shard", lower.alias("free"), "from", edge("to").alias("to")).unionByName(
            cuts.select((F.col("shard") + F.col("left")).alias("shard"), upper.alias("free"), edge("from").alias("from"), "to")
        )
        right = F.when(F.get("at", "side") >= F.col("cut"), F.col("left")).otherwise(0)
        moved = placed.join(F.broadcast(cuts.select("shard", "side", "cut", "left")), "shard", "left").select(
            "text_group", "size", "at", (F.col("shard") + F.coalesce(right, F.lit(0))).alias("shard")
        )
        # Stored at each level, so that plans stay short however deep the tree is.
        placed = saved(moved, "placed-groups")
    return placed.select("text_group", "shard").union(large.select("text_group", "shard"))


def kd_shards(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row, placed by :func:`place_rows`.

    ``slot`` counts from 0 within each shard without gaps.
    """
    placed = place_rows(docs, **options).withColumns({"order": F.xxhash64("id"), "one": F.lit(1)})
    return running_total(placed, "shard", "order", "one", "slot").select(
        F.col("id").alias("doc_id"), "size", "text_crc32", "shard", "slot"
    )


def add_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input rows with the number of their ``shard``, placed by :func:`place_rows`.

    Rows that agree in id and text share a shard.
    """
    owner, text, shard = (fresh(docs, name) for name in ("owner", "text_hash", "shard_found"))
    placed = place_rows(docs, id_col=id_col, text_col=text_col, **options)
    shards = placed.groupBy(F.col("id").alias(owner), F.col("copies").alias(text)).agg(F.min("shard").alias(shard))
    same = F.col(quoted(id_col)).eqNullSafe(F.col(owner)) & (F.xxhash64(F.col(quoted(text_col))) == F.col(text))
    return with_columns(docs.join(shards, same), {"shard": F.col(shard)}).drop(owner, text, shard)
