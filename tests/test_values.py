"""Values of jobs that SQL can't state, or not exactly: upserts, checks, sketches and merged sources."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from airq.operators.feed import readings as feed_readings
from airq.plans import features, feed, readings, reports
from airq.plans.common import Inputs
from airq.schemas import CAPPED_FEATURES, CONCENTRATIONS, RAW_KEY, VALUE_COLUMNS

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def has_rank(values, value, p, tolerance):
    """Whether ``value`` is one of the sorted values and its rank is near that of quantile ``p``."""
    if not values:
        return value is None
    return any(v == value and abs(i + 1 - p * len(values)) <= tolerance * len(values) + 1 for i, v in enumerate(values))


@FOLDERS
def test_approximate_quantiles_have_the_right_ranks(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = Inputs(spark, tables).current_with_aqi().collect()
    found = {r["column_name"]: r for r in readings.approx_column_quantiles(spark, tables).collect()}
    assert sorted(found) == sorted(CONCENTRATIONS)
    for c, r in found.items():
        values = sorted(row[c] for row in rows if row[c] is not None)
        assert r["non_null"] == len(values)
        assert all(has_rank(values, r[q], p, 0.001) for q, p in (("q01", 0.01), ("q50", 0.5), ("q99", 0.99)))
    stations = defaultdict(list)
    for row in rows:
        stations[row["station_id"]].append(row["calculated_aqi"])
    per_station = reports.approx_station_aqi_percentiles(spark, tables).collect()
    assert {r["station_id"]: r["readings"] for r in per_station} == {s: len(v) for s, v in stations.items()}
    for r in per_station:
        values = sorted(v for v in stations[r["station_id"]] if v is not None)
        assert r["aqi_readings"] == len(values)
        assert has_rank(values, r["median_aqi"], 0.5, 0.01) and has_rank(values, r["p95_aqi"], 0.95, 0.01)


def test_approximate_caps_clip_at_values_of_the_right_rank(spark, small_dir):
    uncapped = {r["id"]: r for r in features.feature_frame(spark, small_dir, cap=False)[0].collect()}
    capped = {r["id"]: r for r in features.approx_winsorize_features(spark, small_dir).collect()}
    assert capped.keys() == uncapped.keys()
    for c in CAPPED_FEATURES:
        values = sorted(r[c] for r in uncapped.values() if r[c] is not None)
        kept = [r[c] for r in capped.values() if r[c] is not None]
        low, high = min(kept), max(kept)
        assert has_rank(values, low, 0.01, 0.001) and has_rank(values, high, 0.99, 0.001)
        assert all(capped[i][c] == (None if r[c] is None else min(max(r[c], low), high)) for i, r in uncapped.items())


@FOLDERS
def test_daily_distinct_stations(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    days = defaultdict(list)
    for r in Inputs(spark, tables).responses.select("requested_at", "station_id").collect():
        days[r["requested_at"].date()].append(r["station_id"])
    found = {r["day"]: (r["responses"], r["stations"]) for r in feed.approx_daily_distinct_stations(spark, tables).collect()}
    assert found == {d: (len(s), len(set(s))) for d, s in days.items()}  # below 100 a day, so exact


def test_feature_upsert_replaces_and_keeps(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    early = features.history_before(spark, small_dir, "2024-07-01 00:00:00")
    old, new = (features.build_features_from(raw, inputs.bands)[0].collect() for raw in (early, inputs.current))
    want = {r["id"]: r for r in old} | {r["id"]: r for r in new}
    assert {r["id"]: r for r in features.upsert_features(spark, small_dir).collect()} == want


def test_feature_rules_count_breaking_rows(spark, small_dir):
    found = {r["rule"]: (r["violations"], r["passed"]) for r in features.feature_table_checks(spark, small_dir).collect()}
    table, fit = features.feature_frame(spark, small_dir)
    nulls = table.where("calculated_aqi is null").count()
    good = dict.fromkeys(("id_gap_free", "aqi_range", "scaled_range", "capped_order"), (0, True))
    assert found == good | {"null_label": (nulls, True)}
    broken = table.selectExpr("if(id = 2, 3, id) as id", "if(id = 1, 501, calculated_aqi) as calculated_aqi", "if(id < 4, 2, co_scaled) as co_scaled",
                              *[c for c in features.FEATURE_COLUMNS if c not in ("id", "calculated_aqi", "co_scaled")])
    counts = {r["rule"]: r["violations"] for r in features.check_features(broken, fit).collect()}
    assert counts["aqi_range"] == 1 and counts["scaled_range"] == 3 and counts["id_gap_free"] >= 1
    with pytest.raises(ValueError, match="aqi_range"):
        features.write_checked(spark, broken, fit, "never written")


@FOLDERS
def test_merged_sources_keep_the_latest_arrival(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    inputs = Inputs(spark, tables)
    latest = {}
    for r in inputs.current.collect():
        latest[r["station_id"], r["timestamp_str"]] = (r["loaded_at"], 0, 0, "history", [r[c] for c in VALUE_COLUMNS])
    for r in feed_readings(inputs.responses, ("seq", "station_id", "requested_at"), with_time=True).collect():
        key = r["station_id"], str(r["reading_time"])
        arrival = (r["requested_at"], 1, r["seq"], "feed", [r[c] for c in VALUE_COLUMNS])
        if key not in latest or arrival[:3] > latest[key][:3]:
            latest[key] = arrival
    found = feed.rebuild_raw_from_all_sources(spark, tables).collect()
    assert len(found) == len(latest)
    for r in found:
        at, _, _, source, values = latest[tuple(r[k] for k in RAW_KEY)]
        assert (r["arrived_at"], r["source"], [r[c] for c in VALUE_COLUMNS]) == (at, source, values)
