"""Nearest places and trailing-year percentiles against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest

from airq.operators.nearest import nearest_places
from airq.plans import percentiles
from airq.plans.common import Inputs
from airq.schemas import CONCENTRATIONS
from airq.sources import store


def great_circle(a, b):
    (_, lat1, lon1), (_, lat2, lon2) = a, b
    x = [(math.cos(math.radians(u)) * math.cos(math.radians(v)), math.cos(math.radians(u)) * math.sin(math.radians(v)), math.sin(math.radians(u)))
         for u, v in ((lat1, lon1), (lat2, lon2))]
    return round(math.dist(*x), 9)


@pytest.mark.parametrize("count", [1, 4, 400])
def test_nearest_places_equal_all_distances(spark, count):
    rng = random.Random(count)
    # A dense town, places around the date line and the poles, and many at one point.
    places = [(i, 31 + rng.random() / 10, 74 + rng.random() / 10) for i in range(count // 2)]
    places += [(i, rng.choice([-90, 90, rng.uniform(-90, 90)]), rng.choice([180.0, -180.0, 179.9, rng.uniform(-180, 180)])) for i in range(count // 2, count)]
    places = [(i, 10.0, 20.0) if i % 9 == 0 else (i, float(a), float(b)) for i, a, b in places]
    found = defaultdict(list)
    for r in nearest_places(spark.createDataFrame(places, "id long, lat double, lon double"), "id", 5).collect():
        found[r["id"]].append(r["neighbour"])
    for p in places:
        distances = sorted((great_circle(p, q), q[0]) for q in places if q != p)[:5]
        got = found[p[0]]
        assert sorted(great_circle(p, places[i]) for i in got) == pytest.approx([d for d, _ in distances], abs=1e-8)
        if places.count((p[0], 10.0, 20.0)):
            assert sorted(got) == sorted(i for _, i in distances)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trailing_year_ranks(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    values, months = defaultdict(list), set()
    for r in Inputs(spark, tables).current.collect():
        month = dt.date.fromisoformat(r["timestamp_str"][:10]).replace(day=1)
        months.add((r["station_id"], month))
        for c in CONCENTRATIONS:
            if r[c] is not None:
                values[r["station_id"], c, month.year * 12 + month.month].append(r[c])
    found = percentiles.trailing_year_percentiles(spark, tables).collect()
    assert sorted({(r["station_id"], r["month"]) for r in found}) == sorted(months) and len(found) == 8 * len(months)
    for r in found:
        last = r["month"].year * 12 + r["month"].month
        window = sorted(v for m in range(last - 11, last + 1) for v in values[r["station_id"], r["pollutant"], m])
        assert r["non_null"] == len(window)
        for p, value in ((0.5, r["median"]), (0.98, r["p98"])):
            if not window:
                assert value is None
            else:
                ranks = [i + 1 for i, v in enumerate(window) if v == value]
                assert min(abs(rank - p * len(window)) for rank in ranks) <= 0.01 * len(window) + 1


def test_a_refresh_reads_only_changed_months(spark, small_dir, scratch, monkeypatch):
    history = Inputs(spark, small_dir).history
    summaries = percentiles.MonthlySummaries(spark, scratch)
    summaries.refresh(history)
    read = []
    plain = store.read_table_parts
    monkeypatch.setattr(store, "read_table_parts", lambda s, t, parts: read.extend(parts) or plain(s, t, parts))
    summaries.refresh(history.where("timestamp_str like '2024-03%'"))
    assert read == ["2024-03"]
