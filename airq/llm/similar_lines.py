"""Finding all lines that are much like each other, by an exact set-similarity join.

A line is the set of its words.  With all words in one order, rare ones first,
two lines that share most words also share one near the start of both.  So
lines meet under the first few words, and under pairs of them where a word is
common.  The lengths and a bitmap of each line rule out most of the pairs that
meet, and the words of the two lines decide on the rest.

Lines of the same words are compared once, however often they occur.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.llm.common import BATCH_BYTES, broadcast_up_to, setting, written
from airq.llm.graph import connected_components
from airq.llm.words import Words, hash_words, mix

SIMILARITY = 0.8
RARITY_BITS = 22
HASH_BITS = 39  # with the scale of a word and the number of its text in a block this makes 64
COMMON = 8  # words found 2 ** COMMON times or more are filed in pairs
LONG = 128  # lines of more words have too many pairs
BITMAP_LONGS = 2
BROADCAST_LINES = 2_000_000
BROADCAST_BYTES = 128 << 20  # of the words of lines that are compared
KEY_PARTS = 4  # lines meet under one part of the keys at a time
TEXT_AT_A_TIME = "4m"  # that a task hands to Python
AT = ["doc_id", "line"]


def word_rarity(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur, on a scale of powers of two; 0 for once or never."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            found = [words.hashes >> np.uint64(64 - RARITY_BITS) for _, words in hash_words(batch["text"].tolist())]
            if found:
                counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=len(counts))
        there = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": there.astype(np.int32), "n": counts[there]})

    counts = docs.select("text").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counts.where("n > 1").select("bucket", F.least(F.log2("n"), F.lit(31)).cast("tinyint").alias("scale")).toArrow()
    scales = np.zeros(1 << RARITY_BITS, np.uint8)
    scales[found["bucket"].to_numpy()] = found["scale"].to_numpy()
    return scales


def ordered_sets(words: Words, scales: np.ndarray) -> Words:
    """The distinct words of each text as hashes headed by how common the word is, in rising order."""
    text = np.repeat(np.arange(len(words.starts) - 1, dtype=np.uint64), np.diff(words.starts))
    scale = scales[words.hashes >> np.uint64(64 - RARITY_BITS)].astype(np.uint64)
    short = words.hashes & np.uint64((1 << HASH_BITS) - 1)
    items = np.sort(text << np.uint64(HASH_BITS + 5) | scale << np.uint64(HASH_BITS) | short)
    items = items[np.diff(items, prepend=~items[:1]) != 0]
    counts = np.bincount((items >> np.uint64(HASH_BITS + 5)).astype(np.int64), minlength=len(words.starts) - 1)
    return Words(items & np.uint64((1 << HASH_BITS + 5) - 1), np.concatenate([[0], np.cumsum(counts)]))


def meeting_keys(sets: Words, least: float) -> Words:
    """Keys under which each set is filed, so that any two that are alike have one in common.

    These are its first words, but for words that occur only once.  A common
    one is filed together with each word after it, since sets that are alike
    share a second word not far behind the first.  Long sets, those that may be
    like a long one, and those that may share a single word with another are
    filed under common words, too.
    """
    sizes = np.diff(sets.starts)
    needed = np.ceil(sizes * least - 1e-9).astype(np.int64)
    reach = sizes - needed + 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(text)) - sets.starts[text]
    scale = sets.hashes >> np.uint64(HASH_BITS)
    first, common = (place < reach[text]) & (scale > 0), scale >= COMMON
    alone = np.flatnonzero(first & (~common | ((sizes >= LONG * least - 1e-9) | (needed < 2))[text]))
    paired = np.flatnonzero(first & common & (sizes <= LONG)[text])
    followers = np.minimum(reach + 1, sizes)[text[paired]] - place[paired] - 1
    one = np.repeat(paired, followers)
    other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(followers) - followers, followers)
    keys = np.concatenate([mix(sets.hashes[alone]), mix(mix(sets.hashes[one]) + sets.hashes[other])])
    text = np.concatenate([text[alone], text[one]])
    counts = np.bincount(text, minlength=len(sizes))
    return Words(keys[np.argsort(text, kind="stable")], np.concatenate([[0], np.cumsum(counts)]))


def _bitmaps(sets: Words) -> np.ndarray:
    """The words of each set as bits of ``BITMAP_LONGS`` numbers."""
    bits = np.zeros((len(sets.starts) - 1, 64 * BITMAP_LONGS), bool)
    text = np.repeat(np.arange(len(bits)), np.diff(sets.starts))
    bits[text, (sets.hashes % np.uint64(bits.shape[1])).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.int64)


def _line_sets(texts: pd.Series, scales: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Words]]:
    """Lines that have a word, in blocks: row of the text, line number, a hash of the set and the set."""
    split = [text.split("\n") if text else [] for text in texts]
    counts = np.array([len(lines) for lines in split], np.int64)
    row = np.repeat(np.arange(len(split)), counts)
    line = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    for first, words in hash_words([line for lines in split for line in lines]):
        sets = ordered_sets(words, scales)
        sizes = np.diff(sets.starts)
        there = np.flatnonzero(sizes)
        sets = Words(sets.hashes, np.append(sets.starts[:-1][there], len(sets.hashes)))
        if len(there):
            ids = mix(np.add.reduceat(mix(sets.hashes), sets.starts[:-1])).view(np.int64)
            yield row[first + there], line[first + there], ids, sets


def _lines(docs: DataFrame, scales: np.ndarray, least: float) -> DataFrame:
    """doc_id, line, set_id, number of words, bitmap and keys of every line that has a word."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, line, ids, sets in _line_sets(batch["text"], scales):
                keys, bits = meeting_keys(sets, least), _bitmaps(sets)
                found = {"doc_id": batch["doc_id"].iloc[row].array, "line": line, "set_id": ids, "words": np.diff(sets.starts)}
                found |= {f"bits{i}": bits[:, i] for i in range(BITMAP_LONGS)}
                yield pd.DataFrame(found | {"keys": np.split(keys.hashes.view(np.int64), keys.starts[1:-1])})

    bits = "".join(f", bits{i} bigint" for i in range(BITMAP_LONGS))
    columns = f"doc_id string, line int, set_id bigint, words int{bits}, keys array<bigint>"
    # As numbers, large ids would be rounded next to a null one.
    lines = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(describe, columns)
    return lines.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def _sets(docs: DataFrame, scales: np.ndarray) -> DataFrame:
    """set_id and the words, eight bytes each, of every line that has a word."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, ids, sets in _line_sets(batch["text"], scales):
                packed = [sets.hashes[a:b].tobytes() for a, b in zip(sets.starts, sets.starts[1:])]
                yield pd.DataFrame({"set_id": ids, "items": packed}).drop_duplicates("set_id")

    return docs.select("text").mapInPandas(pack, "set_id bigint, items binary")


def _enough(shared: Column, a: Column, b: Column, least: float) -> Column:
    """Whether ``shared`` words make sets of ``a`` and ``b`` words similar enough."""
    return shared * F.lit(1 + least) >= (a + b) * F.lit(least) - F.lit(1e-6)


def _may_match(x: str, y: str, least: float) -> Column:
    """Whether two lines that meet can share enough words, by length and bitmap."""

    def of_both(own: str, other: str) -> Column:
        bits = [F.bit_count(F.col(f"{own}.bits{i}").bitwiseAND(F.bitwise_not(f"{other}.bits{i}"))) for i in range(BITMAP_LONGS)]
        return F.col(f"{own}.words") - sum(bits[1:], bits[0])

    return _enough(F.least(of_both(x, y), of_both(y, x)), F.col(f"{x}.words"), F.col(f"{y}.words"), least)


def shared_items(x: list[bytes], y: list[bytes]) -> np.ndarray:
    """How many items each set of ``x`` has in common with the one of ``y`` at the same place."""
    items = np.frombuffer(b"".join([*x, *y]), np.uint64)
    pair = np.tile(np.arange(len(x)), 2).repeat([len(side) // 8 for side in (*x, *y)])
    keys = mix(items + pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    return np.bincount(pair[order[1:]][np.diff(keys[order]) == 0], minlength=len(x))


def _met(firsts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of set_ids that have a key in common and may match.

    Lines that are alike meet under most of their keys.  Each part of the keys
    is joined and rid of repeated pairs on its own, so that the disk never
    holds the keys of all lines with all their meetings.
    """
    bits = [f"bits{i}" for i in range(BITMAP_LONGS)]
    meets = firsts.select("set_id", "words", *bits, F.explode("keys").alias("key"))
    close = (F.col("x.key") == F.col("y.key")) & (F.col("x.set_id") < F.col("y.set_id")) & _may_match("x", "y", least)
    found = []
    for part in range(KEY_PARTS):
        some = meets.where(F.pmod("key", F.lit(KEY_PARTS)) == part)
        pairs = some.alias("x").join(some.alias("y"), close).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        found.append(written(pairs.distinct(), "met-lines"))
    return written(functools.reduce(DataFrame.union, found).distinct(), "line-pairs")


def _matched(pairs: DataFrame, docs: DataFrame, scales: np.ndarray, least: float) -> DataFrame:
    """The ``pairs`` (a, b) of set_ids whose words do match."""
    needed = written(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "paired-lines")
    sets = _sets(docs, scales).join(broadcast_up_to(needed, BROADCAST_LINES), "set_id", "left_semi")
    sets = written(sets.dropDuplicates(["set_id"]), "line-sets")
    size = sets.agg(F.coalesce(F.sum(F.octet_length("items")), F.lit(0))).first()[0]
    # Else the words of a line would be written once for each of its pairs.
    sides = F.broadcast(sets) if size <= BROADCAST_BYTES else sets
    both = pairs.join(sides.toDF("a", "x"), "a").join(sides.toDF("b", "y"), "b")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = (batch["x"].str.len() + batch["y"].str.len()) // 8
            shared = shared_items(batch["x"].tolist(), batch["y"].tolist())
            yield batch.loc[shared * (1 + least) >= sizes * least - 1e-6, ["a", "b"]]

    return written(both.mapInPandas(check, pairs.schema), "matched-lines")


class LikeLines(NamedTuple):
    """Lines by their words, and which of them are alike.

    ``lines`` has every line that has a word: doc_id, line (from 0), set_id,
    which lines of the same words share, and ``first``, the place of the
    earliest of these.  ``links`` has each pair of sets that are alike once,
    by set_id: later and earlier, as their first lines are.
    """

    lines: DataFrame
    links: DataFrame


def like_lines(docs: DataFrame, least: float = SIMILARITY) -> LikeLines:
    """All lines of ``docs`` and all links between lines of different words.

    Lines are alike if the Jaccard similarity of their word sets is ``least``
    or more.  Earlier means a smaller doc_id (null first), then a smaller line
    number.  A null text has no lines, and columns other than doc_id and text
    are ignored.  Rows that repeat a doc_id should have the same text.
    """
    bits = [f"bits{i}" for i in range(BITMAP_LONGS)]
    with setting(docs.sparkSession, BATCH_BYTES, TEXT_AT_A_TIME):
        scales = word_rarity(docs)
        lines = written(_lines(docs, scales, least), "lines")
        firsts = lines.groupBy("set_id").agg(F.min(F.struct(*AT, "words", *bits, "keys")).alias("first"))
        firsts = written(firsts.select("set_id", "first.*"), "first-lines")
        matched = _matched(_met(firsts, least), docs, scales, least)

    places = firsts.select("set_id", F.struct(*AT).alias("first"))
    ends = matched.join(places.toDF("a", "x"), "a").join(places.toDF("b", "y"), "b")
    forward = F.col("x") > F.col("y")
    later, earlier = F.when(forward, F.col("a")).otherwise(F.col("b")), F.when(forward, F.col("b")).otherwise(F.col("a"))
    links = written(ends.select(later.alias("later"), earlier.alias("earlier")), "line-links")
    return LikeLines(lines.select(*AT, "set_id").join(places, "set_id"), links)


def repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Every line that has a word: doc_id, line (from 0) and whether an earlier line is like it.

    A line counts also if it is itself repeated; :func:`like_lines` says what
    is alike and what is earlier.
    """
    return mark_repeated(like_lines(docs, least)).select(*AT, "repeated")


def mark_repeated(found: LikeLines) -> DataFrame:
    """The lines of ``found`` with ``repeated``, whether an earlier line is like them."""
    like = found.links.select(F.col("later").alias("set_id")).distinct().withColumn("like", F.lit(True))
    later = F.struct(*AT) != F.col("first")
    marked = found.lines.join(like, "set_id", "left")
    return marked.select(*AT, "set_id", (later | F.coalesce("like", F.lit(False))).alias("repeated"))


def documents_by_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The lines of every document, their links and the document's class.

    One row per row of ``docs``: doc_id; class_id, the least doc_id of the
    documents that consist of the same lines, where lines that links connect
    count as the same; n_lines, its lines with a word; n_repeated, those that
    are like an earlier line; n_links, for each of its different lines the
    number of lines of other words that are like it, here or elsewhere.  A
    document without a word is a class of its own.
    """
    found = like_lines(docs, least)
    ends = found.links.select(F.explode(F.array("later", "earlier")).alias("set_id"))
    degrees = ends.groupBy("set_id").agg(F.count(F.lit(1)).alias("links"))
    roots = connected_components(found.links.toDF("a", "b")).toDF("set_id", "root")
    own = mark_repeated(found).groupBy(F.col("doc_id").alias("id"), "set_id")
    own = own.agg(F.count(F.lit(1)).alias("lines"), F.count_if("repeated").alias("repeated"))
    own = own.join(degrees, "set_id", "left").join(roots, "set_id", "left")
    kinds = F.sort_array(F.collect_set(F.coalesce("root", "set_id")))
    counts = own.groupBy("id").agg(
        F.sum("lines").alias("n_lines"), F.sum("repeated").alias("n_repeated"),
        F.coalesce(F.sum("links"), F.lit(0)).alias("n_links"), F.md5(F.array_join(kinds, ",")).alias("kinds"),
    )
    counts = written(counts, "document-lines")
    counts = counts.join(counts.groupBy("kinds").agg(F.min("id").alias("class_id")), "kinds")
    joined = docs.select("doc_id").join(counts, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_lines", "n_repeated", "n_links")]
    return joined.select("doc_id", *numbers, F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` marks; other columns stay."""
    gone = repeated_lines(docs, least).where("repeated").groupBy("doc_id").agg(F.collect_set("line").alias("__gone"))
    gone = gone.withColumnRenamed("doc_id", "__id")
    joined = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("i")))
    kept = F.filter(numbered, lambda x: ~F.array_contains("__gone", x["i"]))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
    return joined.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])
