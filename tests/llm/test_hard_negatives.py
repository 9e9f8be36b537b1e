"""Mined negatives against exact scores of all pairs, and the bounds behind them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from airq.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, chunk string, anchor string"


def brute_force(rows, is_anchor):
    rows = [(v, lab, np.array([math.floor(256 * x) for x in e], np.int64)) for v, e, lab in rows]
    out = []
    for v, label, vector in rows:
        if not is_anchor(v):
            continue
        order = sorted(((-int(x @ vector), w, lab) for w, lab, x in rows if w != v))
        for s, p, _ in [o for o in order if o[2] == label][:5]:
            near = [(w, -t) for t, w, lab in order if lab != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out += [(v, p, i + 1, w, -s, t) for i, (w, t) in enumerate(near)]
    return out


def test_equals_brute_force(spark, monkeypatch):
    # Small chunks and blocks, so that finds of several tasks are put together.
    monkeypatch.setattr(hn, "CHUNK_ROWS", 150)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 70))
    vectors = [(centres[i % 6] + 0.7 * rng.standard_normal(70)).astype(np.float32).tolist() for i in range(600)]
    vectors[10:40] = [vectors[0]] * 30  # ties
    vectors[41] = [0.0] * 70
    rows = [(i, v, int(rng.integers(3))) for i, v in enumerate(vectors)]
    odd = [(None, vectors[1], 1), (900, None, 1), (901, vectors[1], None), (902, [*vectors[1][:-1], None], 1),
           (903, [*vectors[1][:-1], math.nan], 1), (900 + 20, [*vectors[1][:-1], math.inf], 1), rows[3], rows[20]]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA)
    found = hn.mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    wanted = brute_force(rows, lambda v: v % 20 == 0)
    assert len(wanted) > 100 and sorted(map(tuple, found.collect())) == sorted(wanted)
    assert hn.mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert hn.mine_hard_negatives(table, F.lit(False)).count() == 0


def test_bounds_hold_and_rule_out_most_rows():
    rng = np.random.default_rng(9)
    rows = np.floor(256 * rng.standard_normal((2000, 128)))
    anchors = np.vstack([rows[:20] + np.floor(20 * rng.standard_normal((20, 128))), np.zeros((1, 128))])
    turn = hn.rotation(128)
    low, high = hn.score_bounds(anchors, hn.encode(rows, turn), turn)
    exact = anchors @ rows.T
    assert (low <= exact).all() and (exact <= high).all()
    own = exact[np.arange(20), np.arange(20)]
    assert (high[:20] >= 0.8 * own[:, None]).mean() < 0.1


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [3e6, 1.0], 0), (1, [3e6, 2.0], 0), (2, [3e6, 0.0], 1), (3, [2.9e6, 5.0], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = hn.mine_hard_negatives(table, F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, lambda v: v == 0))
