"""Near-duplicate documents by Order MinHash.

A text is the sequence of its five-word shingles, repeated ones told apart by
a count.  Each of several sketches keeps the two shingles with the least hash,
in the order in which the text has them, so texts share a sketch if they share
the shingles and their order.  Texts that do are aligned within a band, and the
shingles they have in the same order decide.
"""

from __future__ import annotations

import functools
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.common import free_name, row_key, written
from airq.llm.graph import connected_components
from airq.llm.words import Words, hash_words, mix

SHINGLE = 5
SKETCHES = 10
SIMILARITY = 0.8
BITMAP_LONGS = 32
BLOCK = 512  # documents of a bucket that one task compares with others at a time
HUBS = 32  # documents with which a bucket is compared in one turn
HUB_TURNS = 2

_WEIGHTS = np.random.default_rng(11).integers(1, 2**63, SHINGLE, np.uint64) | np.uint64(1)
_ORDERS = np.random.default_rng(13).integers(1, 2**63, SKETCHES, np.uint64) | np.uint64(1)


def shingles(words: Words) -> Words:
    """Labelled shingles of each text; a text of fewer words than a shingle has one of them all."""
    sizes = np.diff(words.starts)
    counts = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    starts = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(sizes)), counts)
    first = np.arange(starts[-1]) - starts[text] + words.starts[text]
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE, np.uint64)])
    found = np.zeros(len(first), np.uint64)
    for i, weight in enumerate(_WEIGHTS):
        found += np.where(first + i < words.starts[text + 1], padded[first + i], np.uint64(0)) * weight
    # Equal shingles of a text become neighbours, and their rank is the label.
    keys = mix(found + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    if not new.all():
        at = np.arange(len(order))
        found[order] += (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64) * _WEIGHTS[0]
    return Words(mix(found), starts)


def sketch(items: Words) -> np.ndarray:
    """One row of ``SKETCHES`` numbers for each text that has a shingle."""
    sizes = np.diff(items.starts)
    starts, text = items.starts[:-1][sizes > 0], np.repeat(np.arange((sizes > 0).sum()), sizes[sizes > 0])
    sketches = np.zeros((len(starts), SKETCHES), np.int64)
    for i, factor in enumerate(_ORDERS if len(starts) else []):
        ranks = items.hashes * factor
        places = []
        for _ in range(2):
            hits = np.flatnonzero(ranks == np.minimum.reduceat(ranks, starts)[text])
            places.append(hits[np.searchsorted(hits, starts)])
            ranks[places[-1]] = np.iinfo(np.uint64).max
        earlier, later = np.minimum(*places), np.maximum(*places)
        sketches[:, i] = mix(items.hashes[earlier] * _WEIGHTS[1] + items.hashes[later]).view(np.int64)
    return sketches


def bitmaps(items: Words) -> np.ndarray:
    """The shingles of each text as bits of ``BITMAP_LONGS`` numbers."""
    bits = np.zeros((len(items.starts) - 1, 64 * BITMAP_LONGS), bool)
    text = np.repeat(np.arange(len(bits)), np.diff(items.starts))
    bits[text, (items.hashes % np.uint64(bits.shape[1])).astype(int)] = True
    return np.packbits(bits, axis=1).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that ``a`` and ``b`` have in the same order, over all they have; 0 if below ``least``.

    Pairs that are further apart than the rest of the shingles allows lie
    outside the band and can't belong to an alignment that is good enough.
    """
    needed = least * (len(a) + len(b)) / (1 + least)
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    there = order[at]
    hit = (b[there] == a) & (np.abs(there - np.arange(len(a))) <= max(len(a), len(b)) - needed + 1)
    there = there[hit]
    if len(there) < needed - 1e-9:
        return 0.0
    length = len(there)
    if length > 1 and (np.diff(there) <= 0).any():
        tails: list[int] = []  # longest increasing subsequence
        for j in there.tolist():
            k = bisect_left(tails, j)
            tails[k : k + 1] = [j]
        length = len(tails)
    similarity = length / (len(a) + len(b) - length)
    return similarity if similarity >= least - 1e-12 else 0.0


def _sketched(docs: DataFrame) -> DataFrame:
    """doc_id, a key of the text, its number of shingles, its sketches and its bitmap."""
    rows = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, words in hash_words(batch["text"].tolist()):
                items = shingles(words)
                counts = np.diff(items.starts)
                rows = batch.iloc[first : first + len(counts)][["doc_id", "text_key"]].assign(n_shingles=counts)
                found = iter(sketch(items))
                yield rows.assign(sketches=[next(found) if count else None for count in counts], bitmap=list(bitmaps(items)))

    key = dict(docs.dtypes)["doc_id"]
    columns = "text_key binary, n_shingles bigint, sketches array<bigint>, bitmap array<bigint>"
    return rows.mapInPandas(sketches, f"doc_id {key}, {columns}")


def _shingled(docs: DataFrame) -> DataFrame:
    """doc_id and its labelled shingles, four bytes each."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, words in hash_words(batch["text"].tolist()):
                items = shingles(words)
                short = (items.hashes >> np.uint64(32)).astype(np.uint32)
                parts = [short[a:b].tobytes() for a, b in zip(items.starts, items.starts[1:])]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first : first + len(parts)], "items": parts})

    key = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(packed, f"doc_id {key}, items binary")


def _hub_pairs(buckets: DataFrame, keys: list[str], least: float) -> DataFrame:
    """Each row's document with the least document of its bucket, if their lengths allow a link."""
    hubs = buckets.groupBy(*keys).agg(F.min(F.struct("doc_id", "n_shingles")).alias("hub"), F.count(F.lit(1)).alias("rows"))
    pairs = buckets.join(hubs.where("rows > 1"), keys).where("hub.doc_id <> doc_id")
    shorter, longer = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
    return pairs.where(shorter >= longer * F.lit(least)).select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b"))


def _with_roots(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``buckets`` with the root of each document's class so far."""
    return buckets.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))


def _dealt_by_pairs(parted: DataFrame) -> DataFrame:
    """Documents of buckets with several classes, dealt again by pairs of sketches (``next`` is the other one).

    Alike texts share most of their sketches, and unrelated ones with a passage
    in common hardly ever two.
    """
    mixed = parted.groupBy("band", "value").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    again = parted.join(mixed.where("low <> high"), ["band", "value"])
    others = [F.struct(F.lit(i).alias("step"), F.get("sketches", (F.col("band") + i) % SKETCHES).alias("other")) for i in (1, 2, 3)]
    return again.select("doc_id", "n_shingles", "root", "band", "value", F.explode(F.array(*others)).alias("next"))


def _parted_members(parted: DataFrame, texts: DataFrame, bucket: list[str]) -> DataFrame:
    """Documents of buckets that hold several classes, with the bucket's largest class and their bitmaps."""
    sizes = parted.groupBy(*bucket, "root").agg(F.count(F.lit(1)).alias("rows")).groupBy(*bucket)
    sizes = sizes.agg(F.max_by("root", "rows").alias("main"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("parts"))
    blocks = F.ceil(F.col("rows") / BLOCK).alias("blocks")
    members = parted.select("doc_id", "root", *bucket).join(sizes.where("parts > 1").select(*bucket, "main", blocks), bucket)
    set_bits = F.aggregate("bitmap", F.lit(0), lambda n, bits: n + F.bit_count(bits))
    # Shingles that fell on a bit already set may be shared, too.
    texts = texts.select("doc_id", "n_shingles", "bitmap", (F.col("n_shingles") - set_bits).alias("hidden"))
    return written(members.join(texts, "doc_id"), "open-buckets")


def _hubs(members: DataFrame, bucket: list[str], turn: int) -> DataFrame:
    """``HUBS`` documents of each bucket, others in each turn; most are of its large classes."""
    order = Window.partitionBy(*bucket).orderBy(F.xxhash64(F.lit(turn), "doc_id"), "doc_id")
    chosen = members.select(*bucket, "doc_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= HUBS)
    return members.join(chosen.drop("rank"), [*bucket, "doc_id"], "left_semi")


def _possible_pairs(some: DataFrame, members: DataFrame, bucket: list[str], least: float) -> DataFrame:
    """Pairs of ``some`` documents and others of their bucket, in different classes, whose bitmaps allow a link.

    A bucket's documents are dealt over tasks in blocks, and ``some`` meet each block.
    """
    x = some.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    y = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    # A sum written out over all numbers is more code than the JVM will compile.
    common = F.aggregate(F.zip_with("x.bitmap", "y.bitmap", lambda a, b: F.bit_count(a.bitwiseAND(b))), F.lit(0), lambda sum_, n: sum_ + n)
    shared = common + F.least("x.hidden", "y.hidden")
    same_block = functools.reduce(Column.__and__, [F.col(f"x.{c}") == F.col(f"y.{c}") for c in (*bucket, "block")])
    close = (F.least(n, m) >= F.greatest(n, m) * F.lit(least)) & (shared * F.lit(1 + least) >= (n + m) * F.lit(least) - F.lit(1e-6))
    pairs = x.alias("x").join(y.alias("y"), same_block & (F.col("x.root") != F.col("y.root")) & close)
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def _verified(pairs: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose aligned similarity is ``least`` or more."""
    sides = pairs.join(items.toDF("b", "items_b"), "b").join(items.toDF("a", "items_a"), "a")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            close = [
                aligned_similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), least) > 0
                for x, y in zip(batch["items_a"], batch["items_b"])
            ]
            yield batch.loc[close, ["a", "b"]]

    return sides.mapInPandas(check, pairs.schema)


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after the classes that ``links``, a written table, connects became one."""
    return roots if links.isEmpty() else connected_components(roots.toDF("a", "b").union(links))


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id, the least doc_id of the document's near duplicates, for every row.

    Texts are linked if ``least`` of their shingles are the same in the same
    order, and classes are what links connect.  Equal texts are one class;
    texts without a word stand alone, null ones too.  Rows with a null doc_id
    keep a null class unless their text occurs under an id.  Other columns are
    ignored.

    In each bucket of equal sketches all documents are first compared with one,
    and where that leaves a bucket in parts, with one for each pair of sketches.
    Then some more documents of each bucket are compared with the others, which
    leaves few outside the class of a large group of copies.  In the end these
    are compared with all documents that share two sketches with them and are
    in another class, unless their bitmaps rule out a link.  Texts that are
    alike share six of the ten sketches on average, so of a thousand such pairs
    about three are never compared, and even those mostly meet through others.
    """
    sketched = written(_sketched(docs), "order-minhash")
    leaders = written(
        sketched.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("leader")), "equal-texts"
    )
    distinct = sketched.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
    distinct = distinct.dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "sketches", "bitmap")
    buckets = distinct.select("doc_id", "n_shingles", "sketches", F.posexplode("sketches").alias("band", "value"))
    shared = buckets.groupBy("band", "value").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    buckets = written(buckets.join(shared, ["band", "value"], "left_semi"), "buckets")
    items = written(_shingled(docs.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")), "shingles")
    items = items.dropDuplicates(["doc_id"])

    links = written(_verified(_hub_pairs(buckets, ["band", "value"], least).distinct(), items, least), "links")
    roots = connected_components(links)
    again = _dealt_by_pairs(_with_roots(buckets, roots))
    pairs = _hub_pairs(again, ["band", "value", "next"], least).distinct().join(links, ["a", "b"], "left_anti")
    roots = _joined(roots, written(_verified(pairs, items, least), "links"))
    bitmaps_of = distinct.select("doc_id", "n_shingles", "bitmap")
    for turn in (*range(HUB_TURNS), None):
        parted, bucket = _with_roots(buckets, roots), ["band", "value"]
        if turn is None:
            parted, bucket = _dealt_by_pairs(parted), [*bucket, "next"]
        members = _parted_members(written(parted.select("doc_id", "root", *bucket), "parted-buckets"), bitmaps_of, bucket)
        some = members.where("root <> main") if turn is None else _hubs(members, bucket, turn)
        pairs = written(_possible_pairs(some, members, bucket, least), "open-pairs")
        if not pairs.isEmpty():
            roots = _joined(roots, written(_verified(pairs, items, least), "links"))

    return (
        sketched.select("doc_id", "text_key")
        .join(leaders, "text_key", "left")
        .join(roots.withColumnRenamed("node", "leader"), "leader", "left")
        .select("doc_id", F.coalesce("root", "leader", "doc_id").alias("class_id"))
    )


def keep_one_of_each_class(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The document with the least doc_id of each class of near duplicates, with all columns.

    Of repeated rows one stays.  Documents without a word have no duplicates
    but those of the same id and text.
    """
    key = free_name("_key", docs)
    keyed = docs.withColumn(key, row_key())
    classes = near_duplicate_classes(keyed.select(F.col(key).alias("doc_id"), "text"), least)
    ids = keyed.select("doc_id", key).join(classes.withColumnRenamed("doc_id", key).distinct(), key)
    firsts = ids.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(key).alias("key"))).alias("first"))
    firsts = firsts.select(F.col("first.key").alias(key))
    return keyed.join(firsts, key, "left_semi").dropDuplicates([key]).drop(key)
