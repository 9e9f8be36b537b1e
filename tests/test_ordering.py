"""Scalable order-dependent operators against brute-force single-window versions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airq.operators import ordering


def _series(spark, n=600, stations=3, seed=1):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 3, 8)
    rows, seen = [], set()
    while len(rows) < n:
        s = rnd.randrange(stations)
        t = start + dt.timedelta(minutes=15 * rnd.randrange(0, 4 * 24 * 6))
        if (s, t) in seen:
            continue
        seen.add((s, t))
        v = None if rnd.random() < 0.15 else round(rnd.uniform(0, 300), 2)
        rows.append((s, t, v))
    return spark.createDataFrame(rows, "station_id bigint, t timestamp_ntz, v double")


def test_global_row_number_is_gap_free_and_ordered(spark):
    df = _series(spark).repartition(5)
    got = ordering.global_row_number(df, ["t", "station_id"], "rn", num_partitions=4)
    rows = sorted(got.collect(), key=lambda r: r["rn"])
    assert [r["rn"] for r in rows] == list(range(1, len(rows) + 1))
    assert [(r["t"], r["station_id"]) for r in rows] == sorted((r["t"], r["station_id"]) for r in rows)


@pytest.mark.parametrize("full_buckets", [False, True])
def test_previous_values_matches_one_window(spark, full_buckets):
    df = _series(spark)
    got = ordering.previous_values(df, ["station_id"], "t", F.to_date("t"), ["v", "t"], prefix="p_", full_buckets=full_buckets)
    brute = df.select(
        "station_id", "t",
        F.lag("v").over(Window.partitionBy("station_id").orderBy("t")).alias("p_v"),
        F.lag("t").over(Window.partitionBy("station_id").orderBy("t")).alias("p_t"),
    )
    a = sorted(tuple(r) for r in got.select("station_id", "t", "p_v", "p_t").collect())
    b = sorted(tuple(r) for r in brute.collect())
    assert a == b


@pytest.mark.parametrize("full_buckets", [False, True])
def test_previous_values_keep_readings_without_series_or_time(spark, full_buckets):
    day = dt.datetime(2024, 3, 8)
    rows = [
        (None, day, 1.0, "a"), (None, day + dt.timedelta(days=40), None, None), (None, day + dt.timedelta(days=41), 3.0, "c"),
        (7, None, 4.0, "d"), (7, day, 5.0, "e"), (7, day + dt.timedelta(hours=1), 6.0, None), (8, None, None, "g"),
    ]
    df = spark.createDataFrame(rows, "station_id bigint, t timestamp_ntz, v double, w string")
    week = F.trunc(F.to_date("t"), "week")
    got = ordering.previous_values(df, ["station_id"], "t", week, ["v", "w"], "p_", full_buckets)
    assert got.columns == ["station_id", "t", "v", "w", "p_v", "p_w"]
    found = {(r["station_id"], r["t"]): (r["v"], r["w"], r["p_v"], r["p_w"]) for r in got.collect()}
    assert found == {
        (None, rows[0][1]): (1.0, "a", None, None),
        (None, rows[1][1]): (None, None, 1.0, "a"),
        (None, rows[2][1]): (3.0, "c", None, None),
        (7, None): (4.0, "d", None, None),  # a reading without time comes first
        (7, rows[4][1]): (5.0, "e", 4.0, "d"),
        (7, rows[5][1]): (6.0, None, 5.0, "e"),
        (8, None): (None, "g", None, None),
    }
    assert not ordering.previous_values(df.limit(0), ["station_id"], "t", week, ["v"], "p_", full_buckets).collect()


def test_running_max_matches_one_window(spark):
    df = _series(spark).withColumn("seq", F.monotonically_increasing_id())
    got = ordering.running_max(df, ["station_id"], "t", F.to_date("t"), "v", "m")
    w = Window.partitionBy("station_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    brute = df.select("station_id", "t", F.max("v").over(w).alias("m"))
    a = sorted(tuple(r) for r in got.select("station_id", "t", "m").collect())
    b = sorted(tuple(r) for r in brute.collect())
    assert a == b


def test_rolling_window_by_brute_force(spark):
    from airq.functions.timefns import epoch_seconds

    df = _series(spark, n=300)
    pdf = df.toPandas()
    want = {}
    for (s, t), _ in pdf.set_index(["station_id", "t"]).iterrows():
        w = pdf[(pdf.station_id == s) & (pdf.t > t - pd.Timedelta(hours=24)) & (pdf.t <= t)]
        want[(s, t)] = (len(w), int(w.v.notna().sum()))
    secs = df.withColumn("_s", epoch_seconds("t"))
    w = Window.partitionBy("station_id").orderBy("_s").rangeBetween(-86399, 0)
    got = secs.select("station_id", "t", F.count(F.lit(1)).over(w).alias("n"), F.count("v").over(w).alias("k")).collect()
    assert {(r[0], pd.Timestamp(r[1])): (r[2], r[3]) for r in got} == want
