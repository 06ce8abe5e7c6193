"""The trie of all conversation openings, built by halving its height again and again.

Each distinct sequence of first turns is a node. The trie is cut at half its height (the
van Emde Boas order): every prefix that ends at the cut gets a name, made of the name
above it and that of the half between, and starts a lower trie of its own. Upper and
lower tries are cut in turn, all of one height together, until each holds one turn. So a
conversation of n turns takes about log2(n) steps, and its turns spread over many tasks.

Totals over subtrees go the other way. Neighbouring tries of equal height are joined:
the totals of the lower ones are grafted onto the node at the cut, and onto all nodes
above it in the upper trie.

A node is known by its least conversation and its depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.session import staged


def _name(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, name, chars) of each turn: its place from 0, a name for its role and text, and the text's length."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    named = turns.where("conv_id is not null").select(
        "conv_id", "turn", _name(F.length(role).cast("string"), F.lit(":"), role, text).alias("name"), F.length(text).cast("bigint").alias("chars"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "name")
    return named.select("conv_id", (F.row_number().over(in_order) - 1).cast("bigint").alias("place"), "name", "chars")


def named_openings(turns: DataFrame, height: int) -> DataFrame:
    """(conv_id, depth, name, chars): the opening that ends with each turn; equal openings have equal names."""
    # halves[k]: names of whole runs of 2^k turns, at places that 2^k divides.
    halves = [turns.select("conv_id", "place", "name")]
    while 2 ** (len(halves) + 1) <= height:
        step = 2 ** len(halves)
        left = F.col("place") % step == 0
        pairs = halves[-1].groupBy("conv_id", (F.col("place") - F.col("place") % step).alias("place")).agg(
            F.max(F.when(left, F.col("name"))).alias("left"), F.max(F.when(~left, F.col("name"))).alias("right"))
        halves.append(staged(pairs.where("right is not null").select("conv_id", "place", _name(F.col("left"), F.col("right")).alias("name")), "trie"))
    # Openings above the top turn of each trie that is still to be cut; the first is empty.
    tops = [turns.where("place = 0").select("conv_id", "place", F.lit(b"").alias("above"))]
    for level, half in reversed(list(enumerate(halves if height > 1 else []))):
        step = 2 ** level
        cut = reduce(DataFrame.unionByName, tops).join(half, ["conv_id", "place"]).select(
            "conv_id", (F.col("place") + step).alias("place"), _name(F.col("above"), F.col("name")).alias("above"))
        tops.append(staged(cut, "trie"))
    return reduce(DataFrame.unionByName, tops).join(turns, ["conv_id", "place"]).select(
        "conv_id", (F.col("place") + 1).alias("depth"), _name(F.col("above"), F.col("name")).alias("name"), "chars")


def grafted_totals(nodes: DataFrame, paths: DataFrame, height: int, values: list[str]) -> DataFrame:
    """``nodes`` (node, depth, parent, ...) with each of ``values`` summed over every node's subtree, itself included.

    ``paths`` (conv_id, depth, node) has the nodes that each conversation passes.
    """
    sums = [F.sum(v).alias(v) for v in values]
    kept = [F.max(c).alias(c) for c in nodes.columns if c not in ("node", "depth", *values)]
    step = 1
    while step < height:
        block = F.floor((F.col("depth") - 1) / step)
        # Tops of lower tries, summed by the node at the cut above them.
        grafts = nodes.where((block % 2 == 1) & ((F.col("depth") - 1) % step == 0)) \
            .groupBy(F.col("parent").alias("conv_id"), (block - 1).alias("block")).agg(*sums)
        upper = paths.select("conv_id", "node", "depth", block.alias("block")).join(grafts, ["conv_id", "block"]).select("node", "depth", *values)
        nodes = staged(nodes.unionByName(upper, allowMissingColumns=True).groupBy("node", "depth").agg(*kept, *sums), "trie")
        step *= 2
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of conversations given as rows (conv_id, turn, role, text).

    Turns are ordered by turn number, nulls first, and equal numbers by a digest of role
    and text; null roles and texts are empty; repeated rows are repeated turns. Rows with
    a null conv_id belong to no conversation. ``conversations`` names, in its column
    conv_id, all conversations if some have no turn. Other columns are ignored. Without
    any conversation there is no node.

    Returns two tables. Nodes: conv_id (the least conversation that starts with the
    node's turns), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (childless nodes in the subtree) and saved_chars (characters that need not be
    stored or read again as the conversations share the subtree's turns).
    Ends: conv_id, depth and end_conv_id, one row for each conversation end_conv_id, which ends at the node of the first two.
    """
    turns = staged(numbered_turns(turns), "trie")
    everyone = turns.select("conv_id") if conversations is None else conversations.select("conv_id").where("conv_id is not null")
    everyone = staged(everyone.distinct(), "trie")
    longest = turns.agg(F.max("place")).first()[0]
    height = 1 << (longest or 0).bit_length()

    openings = staged(named_openings(turns, height), "trie")
    named = openings.groupBy("name", "depth").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
    paths = staged(openings.drop("chars").join(named, ["name", "depth"]).select("conv_id", "depth", "node", "n_convs", "chars"), "trie")
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    own = paths.where("conv_id = node").join(above, ["conv_id", "depth"], "left")
    least, n_convs = everyone.agg(F.min("conv_id"), F.count("*")).first()
    own = staged(own.select("node", "depth", F.coalesce("parent", F.lit(least)).alias("parent"), "n_convs", "chars"), "trie")

    children = own.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    valued = own.join(children, ["node", "depth"], "left").select(
        "node", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    nodes = grafted_totals(valued, paths, height, ["n_leaves", "saved_chars"])
    root = nodes.where("depth = 1").agg(
        F.lit(least).alias("node"), F.lit(0).alias("depth"), F.lit(None).cast("bigint").alias("parent"), F.lit(n_convs).alias("n_convs"),
        F.count("*").alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_chars"), F.lit(0)).alias("saved_chars")).where("n_convs > 0")

    ended = paths.groupBy("conv_id").agg(F.max_by(F.struct("node", "depth"), "depth").alias("end"))
    ends = everyone.join(ended, "conv_id", "left").select(
        F.coalesce("end.node", F.lit(least)).alias("conv_id"), F.coalesce("end.depth", F.lit(0)).alias("depth"), F.col("conv_id").alias("end_conv_id"))
    return nodes.unionByName(root).select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_chars"), ends


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ends of each node, from rows sorted by node and end; holds one batch and one digest at a time."""
    node, digest = None, None

    def told(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.int64(), pa.string()))],
                                          names=["conv_id", "depth", "ends_sha256"])

    for batch in batches:
        done = []
        for conv, depth, end in zip(*(c.to_pylist() for c in batch.columns)):
            if (conv, depth) == node:
                digest.update(b",%d" % end)
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), sha256(b"%d" % end)
        if done:
            yield told(done)
    if node:
        yield told([(*node, digest.hexdigest())])


def end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of each node where conversations end: SHA-256 of their ids, ascending and comma-joined."""
    node = ["conv_id", "depth"]
    return ends.select(*node, "end_conv_id").repartition(*node).sortWithinPartitions(*node, "end_conv_id") \
        .mapInArrow(_joined_digests, "conv_id bigint, depth bigint, ends_sha256 string")
