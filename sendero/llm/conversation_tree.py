"""A prefix tree of conversations, with totals over every subtree.

A node stands for the first turns that some conversations share. It is named by a hash of them,
which each turn contributes to with its place, role and text. Texts leave the job at the first step.

Subtree totals are rolled up in bands of depth: a node adds its values to its ancestors inside its
own band only, then the bands' top nodes, which form a tree of a fraction of the depth, are rolled up
the same way and passed to the band above. So the rounds grow with the logarithm of the depth, and no
node becomes more rows than a band is high, twice.

Turns are in the order of their number, null first, and equal numbers in the order of a hash of role and
text; repeated rows are turns of their own. A null role or text is empty. Rows without a conversation
id are left out. Long conversations are numbered in blocks of turn numbers, not in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package

BAND = 16
BLOCK_TURNS = 1024
IDS_AT_ONCE = 4096
VALUES = ("n_leaves", "saved_tokens")


def turn_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, chars, last`` of every prefix of every conversation, the empty one included."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.lit(1), F.length(role), role, text).alias("a"),
        F.xxhash64(F.lit(2), F.length(role), role, text).alias("b"), F.length(text).alias("chars"))
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "a", "b")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")

    blocks = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("above"),
                           F.sum("n").over(whole).alias("turns"))
    rows = rows.withColumn("place", F.row_number().over(inside)).join(blocks, ["conv_id", "block"])
    rows = rows.withColumn("depth", F.col("place") + F.col("above"))
    rows = cut_lineage(rows.select("conv_id", "block", "depth", "chars", (F.col("depth") == F.col("turns")).alias("last"),
                                   F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("depth", "b", "a").alias("b")))

    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    blocks = rows.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_above") for c in "ab"))
    rows = rows.withColumns({f"{c}_upto": F.bit_xor(c).over(upto) for c in "ab"}).join(blocks, ["conv_id", "block"])
    node = [F.col(f"{c}_upto").bitwiseXOR(F.col(f"{c}_above")) for c in "ab"]
    rows = rows.select("conv_id", "depth", F.struct(node[0].alias("a"), node[1].alias("b")).alias("node"),
                       F.struct(node[0].bitwiseXOR(F.col("a")).alias("a"), node[1].bitwiseXOR(F.col("b")).alias("b")).alias("parent"),
                       "chars", "last")

    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter(F.col("conv_id").isNotNull())
    ids = ids.withColumn("turns", F.lit(0)).unionByName(rows.select("conv_id", F.lit(1).alias("turns")))
    top = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = ids.groupBy("conv_id").agg(F.max("turns").alias("turns")).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), top.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
        F.lit(0).alias("chars"), (F.col("turns") == 0).alias("last"))
    return rows.unionByName(roots)


def roll_up(nodes: DataFrame, prefixes: DataFrame, deepest: int, step: int = 1, band: int = BAND) -> DataFrame:
    """``node`` and the sums of ``VALUES`` over its subtree, for nodes whose depths are multiples of ``step``."""
    height = step * band
    paths = (prefixes.filter(F.col("depth") % step == 0).groupBy("conv_id", F.floor(F.col("depth") / height).alias("band"))
             .agg(F.collect_list(F.struct("depth", "node")).alias("path")))

    def added(rows: DataFrame, own: int) -> DataFrame:
        """Every row's values, once for each ancestor in its own band, or in the one above."""
        rows = rows.withColumn("band", F.floor(F.col("depth") / height) - (1 - own))
        above = F.filter("path", lambda p: p["depth"] <= F.col("depth"))
        return rows.join(paths, ["conv_id", "band"]).select(F.explode(above).alias("p"), *VALUES).select("p.node", *VALUES)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(*(F.sum(v).alias(v) for v in VALUES))

    inside = summed(added(nodes, own=1))
    if deepest < height:
        return inside
    inside = cut_lineage(inside)
    tops = cut_lineage(nodes.filter(F.col("depth") % height == 0).drop(*VALUES).join(inside, "node"))
    whole = cut_lineage(tops.drop(*VALUES).join(roll_up(tops, prefixes, deepest, height, band), "node"))
    return summed(inside.unionByName(added(whole.filter(F.col("depth") > 0), own=0)))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive in order and in pieces."""
    node, digest = None, None
    for batch in batches:
        done: list[tuple[dict, str]] = []
        for here, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if here == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = here, hashlib.sha256(ids.encode())
        yield _digests(done, batch.schema)
    if node is not None:
        yield _digests([(node, digest.hexdigest())], batch.schema)


def _digests(done: list[tuple[dict, str]], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], schema.field("node").type),
                                       pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])


def ending_digests(prefixes: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the sorted ids of the conversations that end at a node."""
    piece = F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ends = prefixes.filter("last").groupBy("node", piece).agg(ids.alias("ids"))
    return ends.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(
        _digest, "node struct<a:bigint,b:bigint>, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row a node, from the columns ``conv_id, turn, role, text`` of ``turns``.

    ``conversations`` adds the ids of conversations that may have no turn. A node is told by ``depth`` and the
    smallest id of its conversations, ``conv_id``; ``parent_conv_id`` is that of its parent. ``saved_tokens`` counts
    the characters that a subtree's conversations need not store again when they share their prefixes.
    """
    ship_package()
    prefixes = cut_lineage(turn_prefixes(turns, turns if conversations is None else conversations))
    nodes = prefixes.groupBy("node", "parent", "depth", "chars").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = cut_lineage(nodes)
    children = nodes.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    valued = nodes.select("node", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    totals = roll_up(valued, prefixes, deepest, band=band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = cut_lineage(nodes.join(parents, "parent", "left"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (placed.join(totals, "node").join(ending_digests(prefixes), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
