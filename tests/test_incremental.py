"""New readings through stored state: equal to a rebuild, and worked by hand."""

from __future__ import annotations

import math
import os

import pytest

from airq.functions.aqi import default_bands
from airq.plans import incremental
from airq.plans.common import Inputs
from airq.plans.features import load_fit, numbered_features
from airq.schemas import FEATURE_SOURCES, LABEL, RAW_KEY, RAW_READINGS


def raw(spark, rows):
    """Made-up readings of (station, key, pm2_5, no); the other values are equal."""
    return spark.createDataFrame([(s, k, 1, 1.0, no, 1.0, 1.0, 1.0, pm, 1.0, 1.0) for s, k, pm, no in rows], RAW_READINGS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_appended_rows_equal_a_rebuild(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    inputs = Inputs(spark, tables)
    columns = ["id", *RAW_KEY, LABEL, *FEATURE_SOURCES]
    want = numbered_features(inputs.current, inputs.bands).select(*columns).collect()
    found = incremental.append_features(spark, tables).select(*columns).collect()
    assert sorted(map(repr, map(_plain, found))) == sorted(map(repr, map(_plain, want))) and want


def _plain(row):
    return tuple(float(x) if isinstance(x, (int, float)) else x for x in row)


def test_new_rows_follow_their_predecessors(spark, scratch):
    history = incremental.FeatureHistory(spark, scratch, default_bands())
    # A pm2_5 of 6 gives an AQI of 25, one of 12 gives 50.
    history.add(raw(spark, [(1, "2024-01-01 10:00:00", 12.0, 1.0), (1, "2024-01-03 09:00:00", 6.0, 2.0), (2, "2024-01-01 00:00:00", 6.0, 3.0)]))
    new = [
        (1, "2024-01-03 09:00:00", 12.0, 9.0),  # a stored key: the old row stays
        (1, "2024-01-05 00:00:00", 12.0, 1.0),  # repeats the values of a stored reading
        (1, "2024-01-04 00:00:00", 12.0, 4.0),  # after the last stored one
        (1, "2024-01-03 07:00:00", 6.0, 5.0),  # late: its predecessor is two days back
        (1, "2024-01-03 11:00:00", 12.0, 6.0),  # its predecessor is of the same day
        (3, "2024-01-02 00:00:00", 6.0, 7.0),  # a new station
    ]
    found = history.new_rows(raw(spark, new)).orderBy("id").select("id", *RAW_KEY, LABEL, "aqi_change_rate").collect()
    assert [tuple(r) for r in found] == [
        (4, 3, "2024-01-02 00:00:00", 25.0, 0.0), (5, 1, "2024-01-03 07:00:00", 25.0, -25.0),
        (6, 1, "2024-01-03 11:00:00", 50.0, 25.0), (7, 1, "2024-01-04 00:00:00", 50.0, 0.0),
    ]
    before = history.rows().collect()
    history.add(raw(spark, new))
    history.add(raw(spark, new))
    rows = history.rows().collect()
    assert len(rows) == 7 and set(before) <= set(rows)


def test_new_feed_readings_are_scaled_and_scored_with_stored_fits(spark, small_dir):
    history, feed, path = incremental._fitted_on_history(spark, small_dir)
    fit, stored = load_fit(spark, f"{path}/scaling"), history.rows()
    last = stored.count()
    unscaled = {r["id"]: r for r in history.new_rows(feed).collect()}
    scaled = {r["id"]: r for r in incremental.scaled_new_rows(history, feed, path).collect()}
    assert sorted(scaled) == sorted(unscaled) == list(range(last + 1, last + 1 + len(scaled))) and scaled
    keys = {tuple(r) for r in stored.select(*RAW_KEY).collect()}
    coefs = {r["term"]: r["coefficient"] for r in spark.read.parquet(f"{path}/coefficients").collect()}
    scored = {r["id"]: r["prediction"] for r in incremental.scored_new_rows(history, feed, path).collect()}
    for i, row in scaled.items():
        assert (row["station_id"], row["timestamp_str"]) not in keys
        for c in FEATURE_SOURCES:
            low, high = fit.ranges[c]
            value = unscaled[i][c]
            if value is not None:
                value = (value - low) / (high - low if high > low else 1.0)
                at_least, at_most = fit.caps.get(f"{c}_scaled", (-math.inf, math.inf))
                value = pytest.approx(min(max(value, at_least), at_most))
            assert row[f"{c}_scaled"] == value
        inputs = [row[f"{c}_scaled"] for c in FEATURE_SOURCES]
        if row[LABEL] is None or None in inputs:
            assert i not in scored
        else:
            assert scored[i] == pytest.approx(coefs["intercept"] + sum(coefs[f"{c}_scaled"] * x for c, x in zip(FEATURE_SOURCES, inputs)))
