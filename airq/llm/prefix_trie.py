"""The trie of turns that conversations share from their start.

Equal conversations are collapsed into one weighted sequence.  A sequence that
is a proper prefix of another is no leaf.  Everything else about a node is a
sum over the prefixes of the weighted sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.common import word_count, written


class PrefixTrie(NamedTuple):
    """The nodes of a trie, and the node at which each conversation ends (conv_id, node)."""

    nodes: DataFrame
    ends: DataFrame


def _node(depth: Column, high: Column, low: Column) -> Column:
    return F.struct(depth.cast("bigint").alias("depth"), high.alias("high"), low.alias("low"))


def _root() -> Column:
    return _node(F.lit(0), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))


def _steps(turns: DataFrame) -> DataFrame:
    """Each turn with the nodes it leads to and from, and the words of its text.

    A node is known by its depth and 128 bits that combine hashes of its turns,
    each mixed with its place, so texts are read once and not moved.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), word_count(text).alias("words"),
        F.xxhash64(F.lit(1), role, text).alias("high"), F.xxhash64(F.lit(2), role, text).alias("low"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "high", "low")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("depth", F.row_number().over(in_order))
    rows = rows.withColumns({c: F.xxhash64("depth", c) for c in ("high", "low")})
    rows = rows.withColumns({f"{c}_path": F.bit_xor(c).over(so_far) for c in ("high", "low")})
    before = [F.col(f"{c}_path").bitwiseXOR(F.col(c)) for c in ("high", "low")]
    return rows.select(
        "conv_id", "words",
        _node(F.col("depth"), F.col("high_path"), F.col("low_path")).alias("node"),
        _node(F.col("depth") - 1, *before).alias("parent"),
    )


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie over the turns (role and text) of all conversations.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn with
    nulls first, and those of equal number by role and a digest of the text, so
    repeated rows follow each other.  A null role or text is empty; rows with a
    null conv_id take no part.  ``conversations`` may name further conv_ids,
    which have no turns and end at the root.  Other columns are ignored.  With
    no conversation at all there is no node.

    Each node has: node, parent (null for the root), conv_id (the least of its
    members, the conversations that start with its turns), parent_conv_id,
    n_convs (members), n_children, n_leaves (childless nodes in its subtree,
    itself included) and saved_words: over its subtree, the words of each
    node's last text times its members but one, which is what storing shared
    turns once saves.
    """
    steps = written(_steps(turns), "conversation-steps")
    last = steps.select("conv_id", "node")
    if conversations is not None:
        last = last.union(conversations.where("conv_id is not null").select("conv_id", _root().alias("node")))
    ends = written(last.groupBy("conv_id").agg(F.max("node").alias("node")), "conversation-ends")

    # One conversation stands for all that are equal to it.
    sequences = written(
        ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")), "sequences"
    )
    paths = steps.join(sequences.select("conv_id", "weight"), "conv_id").select("conv_id", "weight", "node", "parent", "words")
    no_parent, no_words = F.lit(None).cast(dict(steps.dtypes)["parent"]), F.lit(0).cast("bigint")
    paths = written(paths.union(sequences.select("conv_id", "weight", _root(), no_parent, no_words)), "sequence-prefixes")

    inner = paths.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = paths.join(leaves, "conv_id", "left").groupBy("node").agg(
        F.max("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.max("words").alias("words"),
    )
    nodes = written(nodes, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))

    # Each node's saving is booked once, with the sequence of its conv_id, and
    # counts for all nodes that lie above it on that sequence.
    booked = nodes.select("conv_id", F.col("node.depth").alias("depth"), ((F.col("n_convs") - 1) * F.col("words")).alias("saving"))
    upwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = paths.select("conv_id", "node", F.col("node.depth").alias("depth")).join(booked, ["conv_id", "depth"], "left")
    saved = below.select("node", F.sum(F.coalesce("saving", F.lit(0))).over(upwards).alias("saving"))
    saved = saved.groupBy("node").agg(F.sum("saving").alias("saved_words"))

    full = nodes.drop("words").join(children, "node", "left").join(saved, "node")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = full.join(above, "parent", "left").select(
        "node", "parent", "conv_id", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"), "n_leaves", "saved_words",
    )
    return PrefixTrie(full, ends)


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids, in ascending order, that end at each node.

    The ids stream through the hash in order, so a node may have any number of them.
    """
    ordered = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    ordered = ordered.select("node.*", F.col("conv_id").cast("string").alias("conv_id"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, ids in batch.groupby(["depth", "high", "low"], sort=False)["conv_id"]:
                joined = ",".join(ids).encode()
                if node == current:
                    digest.update(b"," + joined)
                    continue
                if current is not None:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(joined)
            yield pd.DataFrame(done, columns=["depth", "high", "low", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(*current, digest.hexdigest())], columns=["depth", "high", "low", "ends_sha256"])

    found = ordered.mapInPandas(digests, "depth bigint, high bigint, low bigint, ends_sha256 string")
    return found.select(F.struct("depth", "high", "low").alias("node"), "ends_sha256")
