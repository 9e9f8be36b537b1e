"""Hard negatives for contrastive training, found with one-bit codes.

Vectors are rotated at random and reduced to their signs.  Beside this code,
each row keeps how far it is aligned with its code vector and how much of it
lies outside.  For an anchor, popcounts over the code give its product with the
code vector, and by the Cauchy-Schwarz inequality the rest can only add so
much.  Rows whose interval can't matter are passed over; all others are scored
exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.llm.common import written

CHUNK_ROWS = 1 << 15  # rows that meet a block of anchors in one task
BLOCK_ANCHORS = 1 << 14
ANCHORS_AT_ONCE = 32
PLANES = 8  # bits to which an anchor's rotated components are rounded
SLACK = 1e-6  # share of the norms that covers rounding of floating-point numbers


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` dimensions."""
    return np.linalg.qr(np.random.default_rng(17).standard_normal((size, size)))[0]


class Codes(NamedTuple):
    """One-bit codes of some vectors, with their alignment and what is left of each."""

    bits: np.ndarray  # 64 signs a number
    aligned: np.ndarray
    rest: np.ndarray


def encode(vectors: np.ndarray, turn: np.ndarray) -> Codes:
    """Codes of the rows of ``vectors``, whose length is a multiple of 64."""
    rotated = vectors @ turn
    bits = np.packbits(rotated > 0, axis=1, bitorder="little").view(np.uint64)
    aligned = np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1])
    return Codes(bits, aligned, np.sqrt(np.maximum((rotated**2).sum(axis=1) - aligned**2, 0)))


def score_bounds(anchors: np.ndarray, codes: Codes, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest product that each anchor (rows) can have with each coded vector (columns)."""
    rotated = anchors @ turn
    size = rotated.shape[1]
    low = rotated.min(axis=1, keepdims=True)
    step = np.maximum(rotated.max(axis=1, keepdims=True) - low, 1e-300) / (2**PLANES - 1)
    levels = np.rint((rotated - low) / step).astype(np.uint8)
    rounded = low + step * levels
    ones = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64)
    weighted = np.zeros((len(anchors), len(ones)), np.int64)
    for plane in range(PLANES):
        on = np.packbits(levels >> plane & 1, axis=1, bitorder="little").view(np.uint64)
        for word in range(on.shape[1]):
            weighted += np.bitwise_count(on[:, word, None] & codes.bits[:, word]).astype(np.int64) << plane
    # The sum over the signs is twice the sum over the ones less the sum over all.
    along = (2 * (low * ones + step * weighted) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(size)
    across = np.sqrt(np.maximum((rounded**2).sum(axis=1, keepdims=True) - along**2, 0))
    norms = np.hypot(codes.aligned, codes.rest)
    off = np.linalg.norm(rotated - rounded, axis=1, keepdims=True) + SLACK * np.linalg.norm(rotated, axis=1, keepdims=True)
    margin = across * codes.rest + off * norms
    middle = along * codes.aligned
    return middle - margin, middle + margin


def _matrix(packed: pd.Series) -> np.ndarray:
    """Packed whole numbers as rows, in a type whose products are exact."""
    rows = np.frombuffer(b"".join(packed), np.int64).reshape(len(packed), -1)
    largest = int(np.abs(rows).max(initial=0))
    return rows.astype(np.float64 if largest**2 * rows.shape[1] < 2**52 else object)


def _coded(vectors: DataFrame, scale: int) -> tuple[DataFrame, np.ndarray]:
    """One row per vec_id with label, whole numbers and code, and the rotation behind the codes."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = usable.select("vec_id", "anchor", "label", numbers.alias("numbers"))
    rows = usable.groupBy("vec_id").agg(F.min(F.struct("label", "numbers", "anchor")).alias("row")).select("vec_id", "row.*")
    longest = usable.agg(F.max(F.size("numbers"))).first()[0] or 1
    size = -(-longest // 64) * 64
    turn = rotation(size)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            whole = np.zeros((len(batch), size), np.int64)
            for row, numbers in zip(whole, batch.pop("numbers")):
                row[: len(numbers)] = numbers
            codes = encode(whole.astype(np.float64), turn)
            yield batch.assign(
                numbers=[row.tobytes() for row in whole], bits=[row.tobytes() for row in codes.bits],
                aligned=codes.aligned, rest=codes.rest,
            )

    types = dict(vectors.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, anchor boolean, numbers binary, bits binary, aligned double, rest double"
    return written(rows.select("vec_id", "label", "anchor", "numbers").mapInPandas(code, schema), "vector-codes"), turn


def _search(rows: DataFrame, anchors: DataFrame, turn: np.ndarray, choose: Callable, schema: str) -> DataFrame:
    """Let every anchor meet every row, a chunk of rows and a block of anchors to a task.

    ``choose`` gets one anchor, the rows of the chunk, both score bounds and a
    function that scores chosen rows exactly, and returns its finds.
    """
    chunks, blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, CHUNK_ROWS), (anchors, BLOCK_ANCHORS)))

    anchors = anchors.toDF(*anchors.columns)  # apart from the same columns of the rows

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")).withColumn("block", each(blocks))
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("chunk", each(chunks))
    names = [field.split()[0] for field in schema.split(", ")]

    def meet(chunk: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=names)]
        if len(chunk) and len(block):
            numbers, asked = _matrix(chunk["numbers"]), _matrix(block["numbers"])
            bits = np.frombuffer(b"".join(chunk["bits"]), np.uint64).reshape(len(chunk), -1)
            codes = Codes(bits, chunk["aligned"].to_numpy(), chunk["rest"].to_numpy())
            ids, labels = chunk["vec_id"].to_numpy(), chunk["label"].to_numpy()
            for at in range(0, len(block), ANCHORS_AT_ONCE):
                low, high = score_bounds(asked[at : at + ANCHORS_AT_ONCE].astype(np.float64), codes, turn)
                for i, anchor in enumerate(block.iloc[at : at + ANCHORS_AT_ONCE].itertuples()):
                    vector = asked[at + i]
                    found += choose(anchor, ids, labels, low[i], high[i], lambda some: (numbers[some] @ vector).astype(np.int64))
        return pd.concat([f for f in found if len(f)] or found[:1])[names]

    keys = ["chunk", "block"]
    return rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInPandas(meet, schema)


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, the smaller id first among equal ones."""
    return np.lexsort((ids, -scores))[:n]


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256
) -> DataFrame:
    """The rows of other labels that score almost as high as an anchor's positives.

    ``vectors`` has vec_id, embedding and label; ``anchor`` says which rows are
    anchors.  Components are multiplied by ``scale`` and rounded down, and a
    row's score is its inner product with the anchor.  Higher scores come
    first, the smaller vec_id among equal ones.  An anchor's positives are its
    first rows of the same label but itself, and a positive's negatives are the
    first rows of other labels that score from ``least`` to ``most`` percent of
    it.  Where there are fewer, all are returned.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows with a null id, label, vector or component, or with a
    component that isn't finite, take no part.  Of rows that share a vec_id, the
    one with the least label and vector does.  A shorter vector is as if filled
    with zeros.  Other columns are ignored.
    """
    plain = vectors.select("vec_id", "embedding", "label", F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows, turn = _coded(plain, scale)
    key = dict(vectors.dtypes)["vec_id"]
    anchors = rows.where("anchor").select("vec_id", "label", "numbers")

    def nearest(anchor, ids, labels, low, high, score) -> list[pd.DataFrame]:
        same = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
        if len(same) > positives:
            enough = np.partition(low[same], -positives)[-positives]
            same = same[high[same] >= enough]
        scores = score(same)
        top = _first(ids[same], scores, positives)
        return [pd.DataFrame({"anchor_id": anchor.vec_id, "positive_id": ids[same[top]], "positive_score": scores[top]})]

    found = _search(rows, anchors, turn, nearest, f"anchor_id {key}, positive_id {key}, positive_score bigint")
    by_score = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    found = written(found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives).drop("rank"), "positives")
    pairs = F.collect_list(F.struct("positive_id", "positive_score"))
    by_anchor = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(pairs.alias("pairs"))
    asked = anchors.join(by_anchor, "vec_id").select(
        "vec_id", "label", "numbers", F.col("pairs.positive_id").alias("positive_ids"), F.col("pairs.positive_score").alias("positive_scores")
    )

    def close(anchor, ids, labels, low, high, score) -> list[pd.DataFrame]:
        # Least and greatest whole scores that fit each positive; Python's numbers can't overflow.
        fits = [(-(-least * int(s) // 100), most * int(s) // 100) for s in anchor.positive_scores]
        possible = [fit for fit in fits if fit[0] <= fit[1]]
        if not possible:
            return []
        reachable = (high >= min(f[0] for f in possible)) & (low <= max(f[1] for f in possible))
        others = np.flatnonzero((labels != anchor.label) & reachable)
        scores = score(others)
        out = []
        for positive_id, positive_score, (bottom, top) in zip(anchor.positive_ids, anchor.positive_scores, fits):
            within = np.flatnonzero((scores >= bottom) & (scores <= top))
            chosen = within[_first(ids[others[within]], scores[within], negatives)]
            out.append(pd.DataFrame({
                "anchor_id": anchor.vec_id, "positive_id": positive_id, "negative_id": ids[others[chosen]],
                "positive_score": positive_score, "negative_score": scores[chosen],
            }))
        return out

    schema = f"anchor_id {key}, positive_id {key}, negative_id {key}, positive_score bigint, negative_score bigint"
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    mined = _search(rows, asked, turn, close, schema).withColumn("rank", F.row_number().over(ranked))
    return mined.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
