"""Mixing sources to target weights by repeating and thinning documents.

Words are summed per source, the weights are turned into a word target for
each source, and target over size is the source's repetition rate.  A document
is emitted floor(rate) times, plus once more if a draw seeded by its hash falls
below the fraction that is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.common import broadcast_up_to, free_name, hash_unit, word_count, written

# Largest table of sources that is broadcast to the documents.
BROADCAST_SOURCES = 100_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_rate: float = 2.0
) -> DataFrame:
    """One row per source: source, source_size and its word target.

    ``sizes`` has source and size.  Sources in code-point order, null last,
    take ``weights`` in turn.  Together they should get ``share`` times all
    words; a source stops at ``max_rate`` times its size, and what it can't
    take goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so a window over all of them is small.
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.withColumn("weight", F.get(table, (order - 1) % len(weights))).withColumn(
        "most", F.col("source_size") * F.lit(float(max_rate))
    )
    # Sources fill up in the order of most / weight.  One is full if the level
    # that the rest would reach, once those before it are full, is above its own.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(every) * F.lit(float(share))
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    full = F.col("most") <= F.col("level") * F.col("weight")
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(every), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    return (
        weighed.withColumn("budget", budget)
        .withColumn("level", level)
        .withColumn("full", full)
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * left / open_weight))
        .select("source", "source_size", "target")
    )


def copies(target: Column, source_size: Column, *seed: Column) -> Column:
    """How often a document appears in the mix."""
    rate = F.when(source_size > 0, target / source_size).otherwise(F.lit(0.0))
    return (F.floor(rate) + (hash_unit(*seed) < rate - F.floor(rate)).cast("int")).cast("int")


def mix_plan(docs: DataFrame, **options) -> DataFrame:
    """Each document's size, its source's size and target, and the copies it gets.

    Every input row has a row.  A null text has no words, a null source is a
    source of its own, and columns other than doc_id, text and source are
    ignored.  ``options`` go to :func:`source_targets`.
    """
    sizes = written(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")),
        "mix-sizes",
    )
    targets = broadcast_up_to(written(source_targets(sizes, **options), "mix-targets"), BROADCAST_SOURCES)
    joined = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    return joined.select(
        "doc_id", "size", "source_size", "target",
        copies(F.col("target"), F.col("source_size"), F.col("doc_id"), F.col("text_hash")).alias("copies"),
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows and columns of ``docs``, each as often as its source's rate asks.

    Nulls and ties are handled as in :func:`mix_plan`.  Repeated rows of the
    same id and text get the same number of copies, and no table gives no rows.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    source, size, target, copy = (free_name(name, docs) for name in ("_source", "_size", "_target", "_copy"))
    targets = written(source_targets(sizes, **options), "mix-targets").select(
        F.col("source").alias(source), F.col("source_size").alias(size), F.col("target").alias(target)
    )
    joined = docs.join(broadcast_up_to(targets, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col(source)))
    times = copies(F.col(target), F.col(size), F.col("doc_id"), F.xxhash64("text"))
    repeated = joined.withColumn(copy, F.explode(F.array_repeat(F.lit(0), times)))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
