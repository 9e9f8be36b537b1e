"""Removing byte strings that an earlier document already has.

Texts are packed into chunks of a few megabytes.  Every string of ``length``
bytes is filed under the least hash of the short strings within it, so equal
strings share a key wherever they are, and neighbouring strings mostly share
one too.  Chunks first send their keys to learn which of them other chunks
have, and then one copy of each piece of text under such a key.  Where pieces
under one key differ, a suffix array over them brings equal strings together,
a few keys at a time.  A key that very many chunks have, such as that of a
phrase in most documents, would gather a piece from each of them, so its strings
are filed one by one under their own hashes instead.  Each chunk gets back which
strings an earlier document has.

A passage that many documents share is sent once per chunk, not per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.common import written
from airq.llm.suffix_array import suffix_array

CHUNK_BYTES = 2 << 20
CHUNKS_PER_BUCKET = 4  # a bucket gets the keys of about as much text
LENGTH = 50
GRAM = 32  # bytes of a hashed string; a power of two below the length, and long enough to be rare in unrelated texts
COMMON = 256  # chunks with a key from which on its strings are spread over buckets
SORTED_BYTES = 1 << 20  # text that goes into one suffix array, which takes some hundred times as much memory
NO_ID = np.iinfo(np.int64).max

_VALUES = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16


def _squeeze(data: bytes | np.ndarray) -> bytes:
    data = bytes(data)
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expand(data: bytes, dtype: type = np.uint8) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True), dtype)


def _pack(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Chunks of whole documents: chunk, doc_ids, sizes in bytes and the compressed text."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            # Ids are exact integers also beside nulls.
            ids, texts, size = [], [], 0
            for i, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"])):
                ids.append(doc_id)
                texts.append((text or "").encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= chunk_bytes or i == len(batch) - 1:
                    yield pd.DataFrame({
                        "chunk": [number], "doc_ids": [ids], "sizes": [[len(t) for t in texts]],
                        "bytes": [size], "text": [_squeeze(b"".join(texts))],
                    })
                    number, ids, texts, size = number + 1, [], [], 0

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return rows.mapInPandas(chunks, "chunk bigint, doc_ids array<string>, sizes array<bigint>, bytes bigint, text binary")


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _keys(data: np.ndarray) -> np.ndarray:
    """For the string of ``LENGTH`` bytes at each place, the least hash of the grams in it."""
    keys = np.full(len(data), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, max(0, len(data) - LENGTH + 1), _BLOCK):
        hashes, size = _VALUES[data[at : at + _BLOCK + LENGTH - 1]], 1
        while size < GRAM:
            hashes = hashes[:-size] * np.uint64(pow(_BASE, size, 2**64)) + hashes[size:]
            size *= 2
        hashes = _mixed(hashes)
        size, grams = 1, LENGTH - GRAM + 1
        while size < grams:
            step = min(size, grams - size)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            size += step
        keys[at : at + len(hashes)] = hashes
    return keys


class _Runs(NamedTuple):
    """Neighbouring strings of one document under one key."""

    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    docs: np.ndarray


def _runs(data: np.ndarray, sizes: np.ndarray) -> _Runs:
    ends = np.cumsum(sizes)
    keys, doc = _keys(data), np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(data)) + LENGTH <= ends[doc]
    new = np.ones(len(data), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(data))
    real = inside[starts]
    return _Runs(starts[real], counts[real], keys[starts[real]], doc[starts[real]])


def _single_strings(data: np.ndarray, runs: _Runs) -> _Runs:
    """Each string of the runs as a run of its own, under its own hash."""
    run = np.repeat(np.arange(len(runs.starts)), runs.counts)
    starts = runs.starts[run] + np.arange(len(run)) - (np.cumsum(runs.counts) - runs.counts)[run]
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(LENGTH):
        hashes = hashes * np.uint64(_BASE) + _VALUES[data[starts + i]]
    return _Runs(starts, np.ones(len(starts), int), _mixed(hashes), runs.docs[run])


class _Keyed(NamedTuple):
    """The distinct keys of a chunk, by bucket and key, with the bounds of each bucket."""

    inverse: np.ndarray
    buckets: np.ndarray
    low: np.ndarray
    bounds: np.ndarray

    def parts(self) -> Iterator[tuple[int, slice]]:
        for a, b in zip(self.bounds, self.bounds[1:]):
            yield int(self.buckets[a]), slice(a, b)


def _by_bucket(keys: np.ndarray, buckets: int) -> _Keyed:
    """Half of a key chooses the bucket and the other half is compared within it."""
    mixed = ((keys >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))
    distinct, inverse = np.unique(mixed, return_inverse=True)
    bucket = (distinct >> np.uint64(32)).astype(np.int64)
    bounds = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    return _Keyed(inverse, bucket, distinct.astype(np.uint32), bounds)


class _Pieces(NamedTuple):
    """The distinct texts of the runs under shared keys, by bucket."""

    runs: _Runs
    of_run: np.ndarray
    texts: list[bytes]
    keys: np.ndarray
    buckets: np.ndarray
    firsts: np.ndarray  # least document id with the text


def _shared_pieces(data: np.ndarray, runs: _Runs, ids: np.ndarray, buckets: int, replies: pd.DataFrame) -> _Pieces:
    """Pieces under keys that another document has, here or (by ``replies``) in another chunk."""
    keyed = _by_bucket(runs.keys, buckets)
    low, high = np.full(len(keyed.low), len(ids)), np.zeros(len(keyed.low), int)
    np.minimum.at(low, keyed.inverse, runs.docs)
    np.maximum.at(high, keyed.inverse, runs.docs)
    shared, common = low < high, np.zeros(len(keyed.low), bool)
    flags = dict(zip(replies["bucket"], replies["bits"]))
    for bucket, part in keyed.parts():
        if bucket in flags:
            size = part.stop - part.start
            bits = np.unpackbits(_expand(flags[bucket]), count=2 * size).astype(bool)
            shared[part] |= bits[:size]
            common[part] = bits[size:]
    spread = common[keyed.inverse]
    together = _Runs(*[x[shared[keyed.inverse] & ~spread] for x in runs])
    runs = _Runs(*map(np.concatenate, zip(together, _single_strings(data, _Runs(*[x[spread] for x in runs])))))
    keyed = _by_bucket(runs.keys, buckets)
    order = np.argsort(keyed.inverse, kind="stable")  # by bucket and key
    runs = _Runs(*[x[order] for x in runs])
    whole, numbers = data.tobytes(), {}
    ends = runs.starts + runs.counts + LENGTH - 1
    of_run = np.array([numbers.setdefault(whole[a:b], len(numbers)) for a, b in zip(runs.starts.tolist(), ends.tolist())], int)
    firsts = np.full(len(numbers), NO_ID)
    np.minimum.at(firsts, of_run, ids[runs.docs])
    at = np.empty(len(numbers), int)
    at[of_run[::-1]] = keyed.inverse[order][::-1]
    return _Pieces(runs, of_run, list(numbers), keyed.low[at], keyed.buckets[at], firsts)


def _order_ids(doc_ids: list) -> np.ndarray:
    """Ids as numbers; a null id comes after all others."""
    return np.array([NO_ID if i is None else int(i) for i in doc_ids], np.int64)


def _repeated(data: np.ndarray) -> np.ndarray:
    """Where a string of ``LENGTH`` bytes starts whose hash comes up twice or more."""
    powers = np.multiply.accumulate(np.full(len(data), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * powers)])
    inverse = np.multiply.accumulate(np.full(len(data), pow(_BASE, -1, 2**64), np.uint64))
    hashes = (sums[LENGTH:] - sums[:-LENGTH]) * inverse[: len(data) - LENGTH + 1]
    _, found, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return np.append(counts[found] > 1, np.zeros(LENGTH - 1, bool))


def _least_by_string(texts: list[bytes], firsts: np.ndarray) -> np.ndarray:
    """For each string of the texts, one after the other, the least of ``firsts`` over the texts that have it."""
    sizes = np.array([len(t) for t in texts])
    # Texts are kept apart by a symbol that no byte has.
    apart = np.insert(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16) + 1, np.cumsum(sizes)[:-1], 0)
    of_text = np.repeat(np.arange(len(texts)), sizes + 1)[:-1]
    inside = np.arange(len(apart)) + LENGTH < np.cumsum(sizes + 1)[of_text]
    order = suffix_array(apart)
    order = order[inside[order]]
    strings = np.lib.stride_tricks.sliding_window_view(apart, LENGTH)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), _BLOCK):
        part = order[at - 1 : at + _BLOCK]
        new[at : at + _BLOCK] = (strings[part[1:]] != strings[part[:-1]]).any(axis=1)
    least = np.minimum.reduceat(firsts[of_text[order]], np.flatnonzero(new))
    found = np.full(len(apart), NO_ID)
    found[order] = least[np.cumsum(new) - 1]
    return found[inside]


def _earlier_strings(texts: list[bytes], firsts: np.ndarray) -> list[np.ndarray]:
    """For each string of each text, the least of ``firsts`` over the texts that have it.

    Only stretches of strings that seem to come up again go into the suffix
    array, and equal stretches go there once.
    """
    whole = b"".join(texts)
    data, sizes = np.frombuffer(whole, np.uint8), np.array([len(t) for t in texts])
    ends, of_text = np.cumsum(sizes), np.repeat(np.arange(len(texts)), sizes)
    found = firsts[of_text]
    again = _repeated(data) & (np.arange(len(data)) + LENGTH <= ends[of_text])
    new = again & ~np.concatenate([[False], again[:-1] & (of_text[1:] == of_text[:-1])])
    starts = np.flatnonzero(new)
    if len(starts):
        counts = np.add.reduceat(again, starts, dtype=int)
        numbers: dict[bytes, int] = {}
        stretch = np.array([
            numbers.setdefault(whole[a : a + n + LENGTH - 1], len(numbers)) for a, n in zip(starts.tolist(), counts.tolist())
        ])
        least = np.full(len(numbers), NO_ID)
        np.minimum.at(least, stretch, firsts[of_text[starts]])
        by_string = _least_by_string(list(numbers), least)
        lengths = np.array([len(t) - LENGTH + 1 for t in numbers])
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found[again] = by_string[np.repeat((np.cumsum(lengths) - lengths)[stretch], counts) + within]
    return [found[end - size : end - LENGTH + 1] for end, size in zip(ends, sizes)]


def _shared_keys(group: pd.DataFrame, common: int = COMMON) -> pd.DataFrame:
    """Which of its keys each chunk has in common with another one, and which of them with ``common`` or more."""
    keys = [_expand(k, np.uint32) for k in group["keys"]]
    _, inverse, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    chunks = np.split(counts[inverse], np.cumsum([len(k) for k in keys])[:-1])
    shared = [c > 1 for c in chunks]
    bits = [_squeeze(np.packbits(np.concatenate([s, c >= common]))) for s, c in zip(shared, chunks)]
    replies = group[["chunk", "bucket"]].assign(kind=0, bits=bits)
    return replies[[bool(s.any()) for s in shared]]


def _by_keys(pieces: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """``pieces`` in parts of about ``SORTED_BYTES`` that keep the pieces of one key together."""
    order = np.argsort(keys, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    _, first, inverse = np.unique(keys[order], return_index=True, return_inverse=True)
    part = before[first][inverse] // SORTED_BYTES
    return np.split(pieces[order], np.flatnonzero(np.diff(part)) + 1)


def _compare_pieces(group: pd.DataFrame) -> pd.DataFrame:
    """For every string of every piece, whether an earlier document than the chunk's first has it."""
    numbers: dict[bytes, int] = {}
    of_row, row_firsts, keys = [], [], []
    for text, sizes, own_keys, firsts in zip(group["text"], group["sizes"], group["keys"], group["firsts"]):
        whole, ends = _expand(text).tobytes(), np.cumsum(_expand(sizes, np.int64)).tolist()
        of_row.append(np.array([numbers.setdefault(whole[a:b], len(numbers)) for a, b in zip([0, *ends], ends)]))
        row_firsts.append(_expand(firsts, np.int64))
        keys.append(_expand(own_keys, np.uint32))
    every, key = np.concatenate(of_row), np.zeros(len(numbers), np.uint32)
    firsts = np.full(len(numbers), NO_ID)
    np.minimum.at(firsts, every, np.concatenate(row_firsts))
    key[every] = np.concatenate(keys)
    texts = list(numbers)
    earliest: list = firsts.tolist()  # one document for all strings of a piece, or one for each
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    several = np.flatnonzero(counts[inverse] > 1)
    sizes = np.array([len(texts[i]) for i in several], int)
    for part in _by_keys(several, key[several], sizes) if len(several) else []:
        for i, found in zip(part.tolist(), _earlier_strings([texts[i] for i in part], firsts[part])):
            earliest[i] = found
    bits = []
    for pieces, own in zip(of_row, row_firsts):
        hits = [
            np.broadcast_to(earliest[p] < f, len(texts[p]) - LENGTH + 1) for p, f in zip(pieces.tolist(), own.tolist())
        ]
        bits.append(_squeeze(np.packbits(np.concatenate(hits))))
    return group[["chunk", "bucket"]].assign(kind=1, bits=bits)


def _cut(data: np.ndarray, row: pd.Series, hit: np.ndarray) -> pd.DataFrame:
    """Documents without the bytes that are covered by strings starting where ``hit`` is set."""
    covering = np.cumsum(np.concatenate([np.zeros(LENGTH, np.int64), hit]))
    covered = covering[LENGTH:] > covering[:-LENGTH]
    rows, end = [], 0
    for doc_id, size in zip(row["doc_ids"], row["sizes"]):
        own, text = covered[end : end + size], data[end : end + size]
        end += size
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else np.empty(0, int)
        rows.append((doc_id, size, edges[::2], edges[1::2], (text[~own] if len(edges) else text).tobytes()))
    return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "starts", "ends", "kept"])


_REPLY = "chunk bigint, bucket bigint, kind int, bits binary"


def remove_repeated_passages(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, common: int = COMMON) -> DataFrame:
    """Every document without the bytes that lie in a string of ``LENGTH`` bytes of an earlier document.

    Earlier means a smaller doc_id; a null id comes last, and documents with
    equal ids leave each other alone.  Texts count as UTF-8, null ones as
    empty; strings are judged on the input and never span documents.  The
    result has one row per input row: doc_id, n_bytes, the starts and ends of
    the removed runs and the kept bytes.  Other columns are ignored.  Neither
    ``chunk_bytes`` nor ``common`` changes the result.
    """
    packed = written(_pack(docs, chunk_bytes), "chunks")
    total = packed.agg(F.sum("bytes")).first()[0] or 0
    buckets = 1 + total // (CHUNKS_PER_BUCKET * chunk_bytes)

    def opened(row: pd.Series) -> tuple[np.ndarray, np.ndarray, _Runs]:
        data = _expand(row["text"])
        return data, _order_ids(row["doc_ids"]), _runs(data, np.asarray(row["sizes"], int))

    def ask_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                keyed = _by_bucket(opened(row)[2].keys, buckets)
                asked = [(row["chunk"], bucket, _squeeze(keyed.low[part])) for bucket, part in keyed.parts()]
                yield pd.DataFrame(asked, columns=["chunk", "bucket", "keys"])

    keys = packed.mapInPandas(ask_keys, "chunk bigint, bucket bigint, keys binary")
    flags = written(keys.groupBy("bucket").applyInPandas(lambda group: _shared_keys(group, common), _REPLY), "shared-keys")

    def ask_pieces(chunk: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        asked = []
        for _, row in chunk.iterrows():
            data, ids, runs = opened(row)
            pieces = _shared_pieces(data, runs, ids, buckets, replies)
            bounds = np.append(np.flatnonzero(np.diff(pieces.buckets, prepend=-1)), len(pieces.buckets))
            for a, b in zip(bounds, bounds[1:]):
                texts = pieces.texts[a:b]
                sizes = np.array([len(t) for t in texts], np.int64)
                asked.append((
                    row["chunk"], pieces.buckets[a], _squeeze(b"".join(texts)), _squeeze(sizes),
                    _squeeze(pieces.keys[a:b]), _squeeze(pieces.firsts[a:b]),
                ))
        return pd.DataFrame(asked, columns=["chunk", "bucket", "text", "sizes", "keys", "firsts"])

    pieces = packed.groupBy("chunk").cogroup(flags.groupBy("chunk")).applyInPandas(
        ask_pieces, "chunk bigint, bucket bigint, text binary, sizes binary, keys binary, firsts binary"
    )
    answers = written(pieces.groupBy("bucket").applyInPandas(_compare_pieces, _REPLY), "repeated-strings")

    def cut(chunk: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        done = []
        for _, row in chunk.iterrows():
            data, ids, runs = opened(row)
            pieces = _shared_pieces(data, runs, ids, buckets, replies[replies["kind"] == 0])
            earlier = dict(zip(*[replies.loc[replies["kind"] == 1, c] for c in ("bucket", "bits")]))
            counts = np.array([len(t) - LENGTH + 1 for t in pieces.texts], int)
            first = np.cumsum(counts) - counts
            bits = np.zeros(counts.sum(), bool)
            bounds = np.append(np.flatnonzero(np.diff(pieces.buckets, prepend=-1)), len(pieces.buckets))
            for a, b in zip(bounds, bounds[1:]):
                size = counts[a:b].sum()
                bits[first[a] : first[a] + size] = np.unpackbits(_expand(earlier[pieces.buckets[a]]), count=size)
            # A run is gone if its text came earlier in this chunk, else string by string.
            runs, of_run = pieces.runs, pieces.of_run
            within = np.arange(runs.counts.sum()) - np.repeat(np.cumsum(runs.counts) - runs.counts, runs.counts)
            hit = np.zeros(len(data), bool)
            hit[np.repeat(runs.starts, runs.counts) + within] = bits[np.repeat(first[of_run], runs.counts) + within] | np.repeat(
                ids[runs.docs] > pieces.firsts[of_run], runs.counts
            )
            done.append(_cut(data, row, hit))
        return pd.concat(done)

    replies = flags.union(answers)
    schema = "doc_id string, n_bytes bigint, starts array<int>, ends array<int>, kept binary"
    cut_docs = packed.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInPandas(cut, schema)
    return cut_docs.withColumn("doc_id", F.col("doc_id").cast(dict(docs.dtypes)["doc_id"]))
