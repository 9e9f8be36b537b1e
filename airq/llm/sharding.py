"""Placing documents into shards by descending a weighted hash tree.

Shards hang in racks and racks in regions.  At each level every child draws an
exponential waiting time from a hash of the document's key and the child's
name, scaled by the weight below it, and the shortest time wins.  A child thus
gets its share by weight, and changing a weight moves documents only into or
out of the subtrees whose weights changed.  A shard that opens a region of its
own takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Hashable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.common import free_name, hash_unit, written

# Rows of one shard are numbered in this many groups, so none is large.
SLOT_GROUPS = 4096


class Shard(NamedTuple):
    """A leaf of the tree; ``rack`` is unique across regions."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 3) -> list[Shard]:
    """``shards`` shards of equal weight, filling racks and regions in order."""
    return [Shard(s // per_rack // racks_per_region, s // per_rack, s) for s in range(shards)]


def _draw(key: Column, level: str, weights: dict[Hashable, float]) -> Column:
    """The child of ``weights`` with the shortest waiting time for ``key``."""
    times = [
        F.struct((-F.log(hash_unit(key, F.lit(f"{level} {child}"))) / F.lit(float(w))).alias("time"), F.lit(child).alias("child"))
        for child, w in weights.items()
        if w > 0
    ]
    return F.array_min(F.array(*times))["child"]


def _descend(parent: Column, key: Column, level: str, tree: list[Shard], above: str) -> Column:
    """For each value of ``parent``, a draw among its own children."""
    below: dict[int, dict[int, float]] = {}
    for leaf in tree:
        weights = below.setdefault(getattr(leaf, above), {})
        child = getattr(leaf, level)
        weights[child] = weights.get(child, 0.0) + leaf.weight
    chosen = F.lit(None).cast("int")
    for value, weights in below.items():
        if any(w > 0 for w in weights.values()):
            chosen = F.when(parent == value, _draw(key, level, weights)).otherwise(chosen)
    return chosen


def place(docs: DataFrame, tree: list[Shard], key: str = "doc_id", name: str = "shard") -> DataFrame:
    """Add (or replace) column ``name``: the shard of each row.

    Only ``key`` and the tree decide, so repeated keys share a shard and a null
    key has a shard like any other value.  Other columns are untouched.
    """
    if not any(leaf.weight > 0 for leaf in tree):
        raise ValueError("the tree has no shard with a positive weight")
    regions: dict[int, float] = {}
    for leaf in tree:
        regions[leaf.region] = regions.get(leaf.region, 0.0) + leaf.weight
    region, rack = free_name("_region", docs), free_name("_rack", docs)
    hashed = F.col(key)
    return (
        docs.withColumn(region, _draw(hashed, "region", regions))
        .withColumn(rack, _descend(F.col(region), hashed, "rack", tree, "region"))
        .withColumn(name, _descend(F.col(rack), hashed, "shard", tree, "rack"))
        .drop(region, rack)
    )


def shard_documents(docs: DataFrame, tree: list[Shard], grown_tree: list[Shard]) -> DataFrame:
    """Manifest of a sharded corpus: each document's size, checksum, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text counts as
    empty.  ``slot`` numbers the rows of each shard from 0 without gaps, and
    ``grown_shard`` is the place under ``grown_tree``.  Every input row gets a
    row, repeated ones too; columns other than doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.monotonically_increasing_id(), F.lit(SLOT_GROUPS)).alias("slot_group"),
    )
    placed = written(place(place(rows, tree), grown_tree, name="grown_shard"), "shards")
    counts = placed.groupBy("shard", "slot_group").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "slot_group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "slot_group").orderBy("doc_id", "text_crc32", "size")
    # At most SLOT_GROUPS rows a shard, whatever the corpus size.
    return placed.join(F.broadcast(first), ["shard", "slot_group"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("first") + F.row_number().over(within) - 1).cast("bigint").alias("slot"),
        "grown_shard",
    )
