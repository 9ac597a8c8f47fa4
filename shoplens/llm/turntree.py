"""The tree of shared beginnings of conversations, for storing or computing each common prefix once.

Every different sequence of first turns is a node. Conversations are first grouped by digests of whole blocks of turns, where
a block counts together with all blocks before it. Most blocks have no sibling: what follows there is the same for all
conversations that come so far, so one of them gives the nodes of its turns. Only where several blocks follow the same
beginning are their turns compared one by one.

Turns get their positions from one sort of the whole table, and running sums are taken in pieces of bounded length, so a
conversation may be as long as the table. Sums over the branches below a node are sums over the conversations that pass it:
what a node saves is booked on its first conversation.

Turns are ordered by turn number, nulls first, then by role and text; null roles and texts count as empty. Equal rows are
turns of their own. Rows without conversation id are left out. An empty table has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

#: Turns of a block.
BLOCK_TURNS = 4
#: Rows that a running sum passes over at once.
PIECE_ROWS = 4096
#: Conversation ids that are joined to one text at once.
PIECE_IDS = 65536

_TREE_KEY = ["depth", "x", "y"]
_ROW_BITS = 33  # monotonically_increasing_id() numbers the rows of a partition in the lower bits


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns (``conv_id, turn, role, text``) with their position ``at`` in the conversation, from 0."""
    clean = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    row = stored(clean.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "turns")
    part, place = F.shiftright("row", _ROW_BITS).cast("int"), F.col("row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    before, starts = 0, {}
    for p, n in sorted(row.groupBy(part).count().collect()):  # one row for each partition
        starts[p] = before
        before += n
    offsets = F.array(*[F.lit(starts.get(p, 0)).cast("long") for p in range(max(starts, default=0) + 1)])
    placed = row.withColumn("row", F.get(offsets, part) + place)
    first = placed.groupBy("conv_id").agg(F.min("row").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", "turn", "role", "text", (F.col("row") - F.col("first")).alias("at"))


def _running(rows: DataFrame, key: str, at: str, total, columns: list[str]) -> DataFrame:
    """``rows`` with ``<column>_before`` for each column: its total over the rows of the same ``key`` with a smaller ``at``."""
    piece = F.floor(F.col(at) / PIECE_ROWS)
    cut = rows.withColumn("_piece", piece)
    totals = cut.groupBy(key, "_piece").agg(*[total(c).alias(c) for c in columns])
    earlier = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    heads = totals.select(key, "_piece", *[total(c).over(earlier).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy(key, "_piece").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    both = cut.select("*", *[total(c).over(inside).alias(f"{c}_before") for c in columns]).join(heads, [key, "_piece"])

    def joined(c: str) -> Column:
        head, own = F.coalesce(f"_{c}", F.lit(0)), F.coalesce(f"{c}_before", F.lit(0))
        return (head.bitwiseXOR(own) if total is F.bit_xor else head + own).alias(f"{c}_before")

    return both.select(*rows.columns, *[joined(c) for c in columns])


def turn_blocks(numbered: DataFrame) -> DataFrame:
    """One row per conversation and block: digest ``x, y`` of the block, ``x_before, y_before`` of all earlier ones, and its ``turns``.

    The digest of a sequence combines those of its turns with their positions, in two lanes of 64 bits.
    """
    turn = F.struct("at", F.xxhash64("at", "role", "text").alias("x"), F.xxhash64("text", "role", "at").alias("y"),
                    F.char_length("text").cast("long").alias("length"))
    hashed = numbered.select("conv_id", F.floor(F.col("at") / BLOCK_TURNS).alias("block"), turn.alias("turn"))
    blocks = hashed.groupBy("conv_id", "block").agg(
        F.bit_xor("turn.x").alias("x"), F.bit_xor("turn.y").alias("y"), F.sort_array(F.collect_list("turn")).alias("turns"))
    return stored(_running(blocks, "conv_id", "block", F.bit_xor, ["x", "y"]), "blocks")


def _nodes(blocks: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Every node but the root: its key, that of its parent (``up_x, up_y``), the first conversation, the length of its last text and ``sums``."""
    before = ["block", "x_before", "y_before"]
    groups = blocks.groupBy(*before, "x", "y").agg(F.min(F.struct("conv_id", "turns")).alias("first"), *[F.sum(c).alias(n) for n, c in sums.items()])
    groups = stored(groups, "groups")
    siblings = groups.groupBy(*before).count().withColumnRenamed("count", "siblings")

    def digest(lane: str, turns: int | Column) -> Column:
        taken = F.slice("first.turns", F.lit(1), turns)
        return F.aggregate(taken, F.col(f"{lane}_before"), lambda a, t: a.bitwiseXOR(t[lane])).alias(lane)

    i = F.col("i")
    turns = groups.join(siblings, before).withColumn("i", F.explode(F.sequence(F.lit(1), F.size("first.turns")))).select(
        (F.col("block") * BLOCK_TURNS + i).alias("depth"), digest("x", i), digest("y", i), digest("x", i - 1).alias("up_x"), digest("y", i - 1).alias("up_y"),
        F.col("first.conv_id"), F.get("first.turns", i - 1)["length"].alias("length"), "siblings", *sums)
    key = [*_TREE_KEY, "up_x", "up_y", "length"]
    alone = turns.where("siblings = 1").select(*key, "conv_id", *sums)
    return alone.union(turns.where("siblings > 1").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), *[F.sum(n).alias(n) for n in sums]))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and for each conversation (``conv_id``) the node at which it ends.

    A node is known by ``depth``, ``x`` and ``y``. ``conv_id`` is its smallest conversation, ``parent_conv_id`` that of its parent
    (null for the root), ``n_convs`` the number of conversations, ``n_children`` of nodes right below it and ``n_leaves`` of childless
    ones at or below it. ``saved_tokens`` adds up, over it and all nodes below, the characters of the last text for every
    conversation but one. ``conversations`` (``conv_id``) may name conversations without turns.
    """
    blocks = turn_blocks(numbered_turns(turns))
    ends = blocks.groupBy("conv_id").agg(F.max(F.struct(
        (F.col("block") * BLOCK_TURNS + F.size("turns")).alias("depth"), F.col("x").bitwiseXOR(F.col("x_before")).alias("x"),
        F.col("y").bitwiseXOR(F.col("y_before")).alias("y"))).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        ends = known.join(ends, "conv_id", "full").select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in _TREE_KEY])
    ends = stored(ends, "ends")

    below = stored(_nodes(blocks, {"n_convs": F.lit(1)}), "nodes")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(c) for c in (*_TREE_KEY, "up_x", "up_y", "length")], "conv_id", "n_convs")
    children = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = stored(below.select(root.columns).union(root).join(children, _TREE_KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("length")), "counted")

    booked = stored(nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves")), "booked")
    sums = {"n_leaves": F.col("leaves"), "passing": F.col("saved")}
    paths = blocks.join(booked, "conv_id", "left").na.fill(0, ["saved", "leaves"])
    totals = _nodes(paths, sums).select(*_TREE_KEY, *sums).union(
        booked.agg(F.sum("leaves"), F.sum("saved")).select(*[F.lit(0).cast("long")] * 3, "*"))
    # of the first conversation, what is booked on shorter beginnings lies above the node
    full = _running(nodes, "conv_id", "depth", F.sum, ["saved"]).join(totals, _TREE_KEY)
    parent = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    found = full.join(parent, ["depth", "up_x", "up_y"], "left").select(
        *_TREE_KEY, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("passing") - F.col("saved_before")).alias("saved_tokens"))
    return found, ends


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the texts of each node as one; its rows follow one another, also across batches."""
    key, digest = None, None

    def finished() -> pa.RecordBatch:
        depth, x, y = key
        return pa.RecordBatch.from_pylist([{"depth": depth, "x": x, "y": y, "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        for depth, x, y, text in zip(*(batch.column(c).to_pylist() for c in range(4))):
            if key == (depth, x, y):
                digest.update(b",")
            else:
                if key:
                    yield finished()
                key, digest = (depth, x, y), sha256()
            digest.update(text.encode())
    if key:
        yield finished()


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at a node, in ascending order and joined by commas.

    Ids are joined in pieces of bounded size first, so one node may be the end of any number of conversations.
    """
    pieces = ends.groupBy(*_TREE_KEY, F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return pieces.repartition(*_TREE_KEY).sortWithinPartitions(*_TREE_KEY, "piece").select(*_TREE_KEY, "ids").mapInArrow(
        _digest, "depth long, x long, y long, ends_sha256 string")
