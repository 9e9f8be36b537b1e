"""Finding benchmark items in documents, also reworded ones, by latent semantic retrieval.

Benchmark items are TF-IDF vectors over their own words, with document
frequencies counted over the whole corpus.  A randomised singular value
decomposition of these vectors gives the latent space.  Every passage of every
document is folded into it and compared with all items by cosine, and with the
parts of items that are too long to lie within a passage.  Passages
that come close, and are not much shorter vectors than the item or part, are
then compared with the whole item word by word: most of an item has to occur
in order, or half of it together with its end, where the answer stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.common import free_name, row_key
from airq.llm.words import hash_words

BLOCK = 16  # words; a passage is three blocks, and one begins at each block
PART = 2 * BLOCK  # words; wherever so many stand in a text, one passage has them all
RANK = 256
ROW_GROUPS = 16
_PART = 1 << 13  # words looked up at once
COMMON = 0.05  # words in a larger share of documents tell nothing, unless an item has few others
FEW_WORDS = 5

# Case and ASCII punctuation don't count.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)


class Limits(NamedTuple):
    """From when on a passage is a candidate, and an item is in it."""

    cosine: float = 0.5
    in_order: float = 0.7
    with_answer: float = 0.5
    answer_words: int = 3


class Items(NamedTuple):
    """The benchmark: its words, and for each item its id, its words in order and its TF-IDF vector."""

    vocabulary: np.ndarray
    ids: list
    words: list[np.ndarray]


def read_items(benchmark: DataFrame) -> Items:
    """Collect the benchmark, which must fit into memory many times over.  Items without a word are left out."""
    rows = benchmark.select("item_id", "text").toPandas()
    words = [w.hashes[a:b] for _, w in hash_words(rows["text"].tolist(), _PLAIN) for a, b in zip(w.starts, w.starts[1:])]
    kept = [i for i, own in enumerate(words) if len(own)]
    vocabulary = np.unique(np.concatenate([words[i] for i in kept])) if kept else np.empty(0, np.uint64)
    return Items(vocabulary, [rows["item_id"].iloc[i] for i in kept], [words[i] for i in kept])


def _look_up(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of words in the vocabulary; its length for other words."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


def word_weights(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each word of the vocabulary over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, texts = np.zeros(len(vocabulary) + 1, int), 0
        for batch in batches:
            texts += len(batch)
            for _, words in hash_words(batch["text"].tolist(), _PLAIN):
                text = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
                pairs = np.unique(text * (len(vocabulary) + 1) + _look_up(vocabulary, words.hashes))
                found += np.bincount(pairs % (len(vocabulary) + 1), minlength=len(found))
        found[-1] = texts  # in the place of all other words
        yield pd.DataFrame({"word": np.flatnonzero(found), "texts": found[found > 0]})

    counted = docs.select("text").mapInPandas(count, "word bigint, texts bigint")
    rows = counted.groupBy("word").agg(F.sum("texts").alias("texts")).toPandas()
    frequency = np.zeros(len(vocabulary) + 1)
    frequency[rows["word"]] = rows["texts"]
    return np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.01


def telling_words(items: Items, weights: np.ndarray) -> np.ndarray:
    """Which words of the vocabulary are not common, or belong to an item with few that aren't."""
    telling = weights >= np.log(1 / COMMON)
    kept = telling.copy()
    for words in items.words:
        at = np.unique(_look_up(items.vocabulary, words))
        if telling[at].sum() < FEW_WORDS:
            kept[at] = True
    return kept


def _add_rows(group: pd.DataFrame) -> pd.DataFrame:
    """Sum the parts of each matrix row."""
    sums: dict[int, np.ndarray] = {}
    for row, values in zip(group["row"], group["values"]):
        sums[row] = sums.get(row, 0) + np.frombuffer(values)
    return pd.DataFrame({"row": list(sums), "values": [values.tobytes() for values in sums.values()]})


def latent_space(benchmark: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Leading right singular vectors of the items' TF-IDF matrix, one column each.

    The matrix A stays distributed by its rows.  Each task multiplies its rows
    with random vectors R and adds up its part of A'(AR); the sum spans the
    space, and a second pass rotates its basis to the singular vectors.
    """
    rank = min(rank, len(vocabulary))

    def multiply(basis: np.ndarray, squared: bool) -> np.ndarray:
        """The sum over all items of a'(aB), or of (aB)'(aB)."""

        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((basis.shape[1] if squared else len(vocabulary), basis.shape[1]))
            for batch in batches:
                for _, words in hash_words(batch["text"].tolist(), _PLAIN):
                    for a, b in zip(words.starts, words.starts[1:]):
                        at = _look_up(vocabulary, words.hashes[a:b])
                        at, times = np.unique(at[at < len(vocabulary)], return_counts=True)
                        row = times * weights[at]
                        row /= max(np.linalg.norm(row), 1e-12)
                        product = row @ basis[at]
                        if squared:
                            total += np.outer(product, product)
                        else:
                            total[at] += np.outer(row, product)
            yield pd.DataFrame({"row": np.arange(len(total)), "values": [row.tobytes() for row in total]})

        parts = benchmark.select("text").mapInPandas(part, "row bigint, values binary")
        sums = parts.groupBy(F.pmod("row", F.lit(ROW_GROUPS))).applyInPandas(_add_rows, parts.schema)
        # One row of rank numbers for each word of the benchmark.
        found = sorted((row["row"], row["values"]) for row in sums.collect())
        return np.stack([np.frombuffer(values) for _, values in found])

    random = np.random.default_rng(17).standard_normal((len(vocabulary), rank))
    basis, _ = np.linalg.qr(multiply(random, squared=False))
    values, rotation = np.linalg.eigh(multiply(basis, squared=True))
    return (basis @ rotation)[:, values > 1e-9 * values.max()]


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    masks: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    state = every
    for word in b.tolist():
        hit = state & masks.get(word, 0)
        if hit:
            state = ((state + hit) | (state - hit)) & every
    return len(a) - state.bit_count()


def _passages(at: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and latent vector of every passage; ``at`` are the words' places in ``table``."""
    blocks = -(-np.diff(starts) // BLOCK)
    text = np.repeat(np.arange(len(blocks)), blocks)
    first = starts[text] + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    known = np.flatnonzero(at < len(table))
    block = np.searchsorted(first, known, side="right") - 1
    sums = np.zeros((len(first) + 2, table.shape[1]), np.float32)
    for begin in range(0, len(known), _PART):
        own = block[begin : begin + _PART]
        edges = np.flatnonzero(np.diff(own, prepend=-1))
        sums[own[edges]] += np.add.reduceat(table[at[known[begin : begin + _PART]]], edges)
    text = np.append(text, [-1, -1])
    vectors = sums[:-2].copy()
    for step in (1, 2):
        same = text[:-2] == text[step : len(text) - 2 + step]
        vectors[same] += sums[step : len(sums) - 2 + step][same]
    return first, vectors


def _searched(item: np.ndarray) -> list[np.ndarray]:
    """An item and, if it is longer than ``PART``, equal parts of it that aren't."""
    parts = -(-len(item) // PART)
    return [item, *np.array_split(item, parts)] if parts > 1 else [item]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Which documents hold which items: doc_id, item_id and the share of the item that occurs in order.

    Each pair comes once for each row of the document.  Null and empty texts
    and items match nothing; other columns are ignored.
    """
    key, item_key = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {key}, item_id {item_key}, share double"
    items = read_items(benchmark)
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    weights = word_weights(docs, items.vocabulary)
    kept = telling_words(items, weights)
    vocabulary, weights = items.vocabulary[kept], weights[kept]
    table = (weights[:, None] * latent_space(benchmark, vocabulary, weights, min(RANK, len(items.ids)))).astype(np.float32)
    searched = [_searched(_look_up(vocabulary, words)) for words in items.words]
    owners = np.repeat(np.arange(len(searched)), [len(parts) for parts in searched])
    places = [at for parts in searched for at in parts]
    vectors = np.stack([table[at[at < len(vocabulary)]].sum(axis=0) for at in places])
    sizes = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
    vectors /= sizes[:, None]

    def share(item: np.ndarray, passage: np.ndarray) -> float:
        found = common_words(item, passage) / len(item)
        answered = np.isin(item[-limits.answer_words :], passage).all()
        return found if found >= (limits.with_answer if answered else limits.in_order) else 0.0

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].tolist()
            for offset, words in hash_words(batch["text"].tolist(), _PLAIN):
                first, found = _passages(_look_up(vocabulary, words.hashes), words.starts, table)
                least = np.maximum(np.linalg.norm(found, axis=1)[:, None], sizes) * limits.cosine
                best: dict[tuple[int, int], float] = {}
                passages, near = np.nonzero(found @ vectors.T >= least)
                for passage, item in sorted(set(zip(passages.tolist(), owners[near].tolist()))):
                    text = int(np.searchsorted(words.starts, first[passage], side="right")) - 1
                    own = items.words[item]
                    begin = max(words.starts[text], first[passage] - len(own))
                    end = min(words.starts[text + 1], first[passage] + 3 * BLOCK + len(own))
                    if best.get((text, item), 0.0) < 1:
                        best[text, item] = max(best.get((text, item), 0.0), share(own, words.hashes[begin:end]))
                rows = [(ids[offset + text], items.ids[item], s) for (text, item), s in best.items() if s]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "share"])

    return docs.select("doc_id", "text").mapInPandas(search, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay.

    Documents with a null or empty text hold none.  Repeated rows stay or go together.
    """
    key = free_name("_key", docs)
    found = find_benchmark_items(docs.select(row_key().alias("doc_id"), "text"), benchmark, limits)
    found = found.select(F.col("doc_id").alias(key)).distinct()
    return docs.join(found, row_key() == F.col(key), "left_anti")
