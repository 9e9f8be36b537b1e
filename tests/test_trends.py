"""NowCast, monthly trend and episode reports on small reading tables built here.

Each case is checked against a plain-Python computation of the same
definition over the same rows, and against a few values worked by hand.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from airq.functions.aqi import DEFAULT_BANDS
from airq.plans import features, reports
from airq.schemas import AQI_BANDS, CONCENTRATIONS, READING_HISTORY

LOAD_1 = dt.datetime(2024, 3, 1)
LOAD_2 = dt.datetime(2024, 3, 2)


def _row(station, key, pm2_5=None, loaded_at=LOAD_1, **others):
    values = {c: others.get(c) for c in CONCENTRATIONS}
    values["pm2_5"] = pm2_5
    return (station, key, 1, *[values[c] for c in CONCENTRATIONS], loaded_at)


def _write_history(spark, folder, rows) -> str:
    df = spark.createDataFrame(rows, READING_HISTORY)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "reading_history.parquet"))
    bands = spark.createDataFrame([(i, 1, *b) for i, b in enumerate(DEFAULT_BANDS)], AQI_BANDS)
    bands.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "aqi_bands.parquet"))
    return folder


def _pm25_index(value):
    """Scheme-1 PM2.5 sub-index of a value truncated to 0.1, rounded to two decimals."""
    if value is None:
        return None
    t = math.floor(value * 10 + 1e-9) / 10
    for pollutant, low, high, aqi_low, aqi_high in DEFAULT_BANDS:
        if pollutant == "pm2_5" and low <= t <= high:
            return round(((aqi_high - aqi_low) / (high - low) * (t - low) + aqi_low) * 100) / 100
    return None


def _rank(r):
    """Latest load first; between equal loads, larger values first, missing values last."""
    def value(v):
        return (0,) if v is None or (isinstance(v, float) and math.isnan(v)) else (1, v)

    return (r[-1], *[value(v) for v in r[2:11]])


def _current(rows):
    """Latest load per (station, key); date-only keys mean midnight; NaN is missing."""
    latest = {}
    for r in rows:
        key = r[1] if len(r[1]) > 10 else r[1] + " 00:00:00"
        if (r[0], key) not in latest or _rank(r) > _rank(latest[(r[0], key)]):
            latest[(r[0], key)] = r
    out = []
    for (station, key), r in latest.items():
        values = {c: (None if v is not None and math.isnan(v) else v) for c, v in zip(CONCENTRATIONS, r[3:11])}
        out.append((station, dt.datetime.strptime(key, "%Y-%m-%d %H:%M:%S"), values))
    return out


def _nowcast_by_hand(rows, hours=12):
    per_hour = defaultdict(list)
    for station, t, values in _current(rows):
        per_hour[(station, t.replace(minute=0, second=0))].append(values["pm2_5"])
    means = {}
    for k, vs in per_hour.items():
        valid = [v for v in vs if v is not None]
        means[k] = sum(valid) / len(valid) if valid else None
    out = {}
    for (station, hour), mean in means.items():
        window = []
        for age in range(hours):
            m = means.get((station, hour - dt.timedelta(hours=age)))
            if m is not None:
                window.append((age, m))
        recent = sum(1 for age, _ in window if age <= 2)
        if recent >= 2:
            lo, hi = min(m for _, m in window), max(m for _, m in window)
            w = max(lo / hi, 0.5) if hi > 0 else 1.0
            value = sum(w**age * m for age, m in window) / sum(w**age for age, _ in window)
        else:
            w = value = None
        out[(station, hour)] = (len(per_hour[(station, hour)]), mean, len(window), w, value)
    return out


# Made-up readings: two per hour in one hour, a NULL and a NaN hour, a key
# loaded twice with a changed value, a date-only key, a gap, and a second
# station whose window crosses midnight.
NOWCAST_ROWS = [
    _row(1, "2024-01-01 09:10:00", 10.0),
    _row(1, "2024-01-01 10:05:00", 20.0),
    _row(1, "2024-01-01 11:00:00", 40.0),
    _row(1, "2024-01-01 11:30:00", 60.0),
    _row(1, "2024-01-01 12:00:00", None),
    _row(1, "2024-01-01 13:00:00", float("nan")),
    _row(1, "2024-01-01 14:00:00", 5.0),
    _row(1, "2024-01-01 14:00:00", 7.0, loaded_at=LOAD_2),
    _row(1, "2024-01-01 15:00:00", 0.0),
    _row(1, "2024-01-02 03:00:00", 30.0),
    _row(2, "2024-01-01 22:00:00", 12.0),
    _row(2, "2024-01-01 23:00:00", 8.0),
    _row(2, "2024-01-02", 9.0),
    _row(2, "2024-01-02 01:00:00", -2.0),
    _row(2, "2024-01-02 02:00:00", 11.0),
    _row(3, "2024-01-05 00:00:00", 0.0),
    _row(3, "2024-01-05 01:00:00", 0.0),
]


def test_nowcast_matches_definition(spark, scratch):
    folder = _write_history(spark, scratch, NOWCAST_ROWS)
    got = {
        (r.station_id, r.hour): (r.readings, r.hour_mean, r.hours_present, r.weight_factor, r.nowcast, r.nowcast_aqi)
        for r in reports.nowcast_pm25(spark, folder).collect()
    }
    want = _nowcast_by_hand(NOWCAST_ROWS)
    assert set(got) == set(want)
    for k, (readings, mean, present, w, value) in want.items():
        g = got[k]
        assert g[:3] == (readings, mean, present), k
        assert (g[3] is None) == (w is None) and (g[4] is None) == (value is None), k
        if value is not None:
            assert g[3] == pytest.approx(w, rel=1e-12) and g[4] == pytest.approx(value, rel=1e-12), k
        assert g[5] == pytest.approx(_pm25_index(value), abs=1e-9) if value is not None else g[5] is None, k


def test_nowcast_worked_values(spark, scratch):
    folder = _write_history(spark, scratch, NOWCAST_ROWS)
    got = {(r.station_id, r.hour.hour): r for r in reports.nowcast_pm25(spark, folder).collect()}
    # 10:00 has 20 and 09:00 has 10: w = 10/20 = 0.5, (20 + 0.5 * 10) / 1.5.
    assert got[(1, 10)].nowcast == pytest.approx(25 / 1.5)
    # Its index uses 16.6 in the 12.1-35.4 band: 49 / 23.3 * 4.5 + 51.
    assert got[(1, 10)].nowcast_aqi == 60.46
    # 11:00 is the mean of two readings; 10:00 and 09:00 sit behind it.
    assert got[(1, 11)].hour_mean == 50.0
    assert got[(1, 11)].weight_factor == 0.5
    # 12:00 and 13:00 have no valid value, so 13:00 has one of three recent hours.
    assert got[(1, 13)].nowcast is None and got[(1, 13)].hours_present == 3
    # The later load of 14:00 wins; 15:00 sees 14:00 and itself.
    assert got[(1, 14)].hour_mean == 7.0
    assert got[(1, 15)].hours_present == 5
    # Twelve hours after 15:00 the window is empty but for itself.
    assert got[(1, 3)].hours_present == 1 and got[(1, 3)].nowcast is None
    # Across midnight, with a negative hour, the factor falls to its floor.
    assert got[(2, 2)].weight_factor == 0.5 and got[(2, 2)].hours_present == 5
    # All-zero hours: factor 1 and a NowCast of zero.
    assert got[(3, 1)].weight_factor == 1.0 and got[(3, 1)].nowcast == 0.0


def _trend_by_hand(rows):
    sums = defaultdict(list)
    for station, t, values in _current(rows):
        for c in CONCENTRATIONS:
            sums[(station, t.year * 12 + t.month - 1, c)].append(values[c])
    points = defaultdict(list)
    for (station, m, c), vs in sums.items():
        valid = [v for v in vs if v is not None]
        if valid:
            points[(station, c)].append((m, sum(valid) / len(valid)))
    out = {}
    for k, pts in points.items():
        n = len(pts)
        mx = sum(m for m, _ in pts) / n
        my = sum(y for _, y in pts) / n
        sxx = sum((m - mx) ** 2 for m, _ in pts)
        sxy = sum((m - mx) * (y - my) for m, y in pts)
        out[k] = (n, sxy / sxx if n > 1 else None)
    return out


# Made-up readings: a straight pm2_5 line across a year end, a month with two
# readings, a reloaded key, a gap month, a NaN, and a station with one month.
TREND_ROWS = [
    _row(1, "2023-11-03 10:00:00", 10.0, co=1.0),
    _row(1, "2023-12-03 10:00:00", 11.0, co=1.5),
    _row(1, "2023-12-20 10:00:00", 13.0),
    _row(1, "2024-01-03 10:00:00", 14.0, co=float("nan")),
    _row(1, "2024-01-03 10:00:00", 16.0, loaded_at=LOAD_2),
    _row(1, "2024-03-01", 20.0, co=4.0),
    _row(2, "2024-05-05 05:00:00", 3.0),
    _row(2, "2024-05-06 05:00:00", 5.0),
]


def test_trend_matches_definition(spark, scratch):
    folder = _write_history(spark, scratch, TREND_ROWS)
    rows = reports.station_pollutant_trend(spark, folder).collect()
    got = {(r.station_id, r.pollutant): r for r in rows}
    want = _trend_by_hand(TREND_ROWS)
    assert set(got) == set(want)
    for k, (months, slope) in want.items():
        assert got[k].months == months, k
        if slope is None:
            assert got[k].slope_per_month is None, k
        else:
            assert got[k].slope_per_month == pytest.approx(slope, rel=1e-12), k
            assert got[k].slope_per_year == pytest.approx(12 * slope, rel=1e-12), k
    line = got[(1, "pm2_5")]
    # Monthly means 10, 12, 16, 20 in Nov, Dec, Jan and Mar: four months over a year end.
    assert (line.months, line.first_month, line.last_month) == (4, "2023-11", "2024-03")
    assert got[(2, "pm2_5")].months == 1 and got[(2, "pm2_5")].r2 is None
    assert (1, "no") not in got


def test_nowcast_random_readings_match_definition(spark, scratch):
    # Made-up readings: random minutes over ten days, with NULL, NaN and negative values.
    import random

    rng = random.Random(11)
    start = dt.datetime(2024, 2, 27)
    rows = []
    for station in (1, 2, 3):
        for _ in range(150):
            t = start + dt.timedelta(minutes=rng.randrange(10 * 24 * 60))
            pick = rng.random()
            value = None if pick < 0.1 else float("nan") if pick < 0.15 else round(rng.uniform(-5, 300), 2)
            loaded = LOAD_2 if rng.random() < 0.2 else LOAD_1
            rows.append(_row(station, t.strftime("%Y-%m-%d %H:%M:%S"), value, loaded_at=loaded))
    folder = _write_history(spark, scratch, rows)
    got = {
        (r.station_id, r.hour): (r.readings, r.hour_mean, r.hours_present, r.weight_factor, r.nowcast)
        for r in reports.nowcast_pm25(spark, folder).collect()
    }
    want = _nowcast_by_hand(rows)
    assert set(got) == set(want)
    assert sum(1 for v in want.values() if v[4] is not None) > 20
    for k, (readings, mean, present, w, value) in want.items():
        g = got[k]
        assert g[0] == readings and g[2] == present, k
        assert (g[1] is None) == (mean is None) and (g[3] is None) == (w is None), k
        if mean is not None:
            assert g[1] == pytest.approx(mean, rel=1e-12), k
        if value is not None:
            assert g[3] == pytest.approx(w, rel=1e-12) and g[4] == pytest.approx(value, rel=1e-9), k


# Made-up readings: pm2_5 40-60 gives an AQI above 100, pm2_5 10 one below.
# A run crosses midnight, a low reading breaks it, a four-hour hole breaks
# the next, and a reading without any AQI breaks the last; station 2 is never high.
EPISODE_ROWS = [
    _row(1, "2024-01-01 22:00:00", 40.0),
    _row(1, "2024-01-01 23:00:00", 50.0),
    _row(1, "2024-01-02 00:30:00", 45.0),
    _row(1, "2024-01-02 02:00:00", 10.0),
    _row(1, "2024-01-02 03:00:00", 60.0),
    _row(1, "2024-01-02 07:00:00", 60.0),
    _row(1, "2024-01-02 08:00:00", None),
    _row(1, "2024-01-02 09:00:00", 40.0),
    _row(1, "2024-01-02", 40.0, loaded_at=LOAD_2),
    _row(2, "2024-01-02 09:00:00", 10.0),
]


def test_aqi_episodes(spark, scratch):
    folder = _write_history(spark, scratch, EPISODE_ROWS)
    rows = reports.aqi_episodes(spark, folder).orderBy("station_id", "started_at").collect()
    got = [(r.station_id, r.started_at.strftime("%d %H:%M"), r.ended_at.strftime("%d %H:%M"), r.hours, r.readings) for r in rows]
    assert got == [
        (1, "01 22:00", "02 00:30", 2.5, 4),
        (1, "02 03:00", "02 03:00", 0.0, 1),
        (1, "02 07:00", "02 07:00", 0.0, 1),
        (1, "02 09:00", "02 09:00", 0.0, 1),
    ]
    assert all(r.peak_aqi > 100 and r.mean_aqi <= r.peak_aqi for r in rows)


def test_restated_months_by_hand(spark, scratch):
    early = dt.datetime(2024, 1, 31, 23, 59)
    late = dt.datetime(2024, 2, 1)  # the first instant that is too late for January
    rows = [
        _row(1, "2024-01-05 10:00:00", 12.0, early),
        _row(1, "2024-01-05 10:00:00", 0.0, late),  # corrected from 50 to 0
        _row(1, "2024-01-06", 12.0, early),
        _row(1, "2024-01-07 10:00:00", 6.0, late),  # added
        _row(2, "2024-01-05 10:00:00", 12.0, early),
        _row(2, "2024-01-05 10:00:00", 12.0, late),  # loaded again with the same value
        _row(2, "2024-01-06 10:00:00", None, late),  # added without an AQI
        _row(3, "2024-01-05 10:00:00", 12.0, late),
    ]
    got = reports.restated_monthly_aqi(spark, _write_history(spark, scratch, rows)).orderBy("station_id").collect()
    january = dt.date(2024, 1, 1)
    assert [tuple(r) for r in got] == [
        (1, january, 2, 3, 1, 50.0, 25.0, True),
        (2, january, 1, 2, 0, 50.0, 50.0, False),
        (3, january, 0, 1, 0, None, 50.0, True),
    ]


def test_unscaled_table_scales_to_the_feature_table(spark, small_dir):
    unscaled = features.unscaled_feature_table(spark, small_dir)
    assert unscaled.columns == [
        "id", "co", "no2", "o3", "hour", "day", "month", "calculated_aqi", "aqi_change_rate", "no_log", "so2_log", "nh3_log",
    ]
    rebuilt, _ = features.scale_and_cap(unscaled)
    expected = features.build_features(spark, small_dir)
    assert sorted(rebuilt.select(expected.columns).collect(), key=lambda r: r["id"]) == sorted(expected.collect(), key=lambda r: r["id"])


def test_only_the_columns_of_features_are_numbered(spark, small_dir):
    stored = spark.read.parquet(*features.unscaled_feature_table(spark, small_dir).inputFiles()).columns
    assert {"no_log", "aqi_change_rate", "timestamp_str"} <= set(stored)
    assert not {"no", "so2", "nh3", "pm2_5", "pm10", "aqi_index"} & set(stored)


def test_monthly_feature_ranges_by_hand(spark, scratch):
    tables = _write_history(spark, scratch, [
        _row(1, "soon", 3.0),  # no time, so no month, and before all others of its station
        _row(1, "2024-01-31 23:00:00", 6.0, o3=1000.0, no=-2.0),
        _row(1, "2024-02-01", 12.0),
        _row(1, "2024-02-02", 12.0),  # a repeat
        _row(2, "2024-02-29 10:00:00"),
    ])
    rows = features.feature_range_drift(spark, tables).collect()
    found = {(r["month"] and r["month"].month, r["feature"]): (r["min_value"], r["max_value"], r["rows"]) for r in rows}
    assert len(rows) == len(found) == 3 * len(features.UNSCALED_FEATURES)
    assert found[None, "calculated_aqi"] == (12.5, 12.5, 1) and found[None, "aqi_change_rate"] == (0.0, 0.0, 1)
    assert found[1, "calculated_aqi"] == (25.0, 25.0, 1) and found[1, "aqi_change_rate"] == (12.5, 12.5, 1)
    assert found[2, "calculated_aqi"] == (50.0, 50.0, 2) and found[2, "aqi_change_rate"] == (0.0, 25.0, 2)
    assert found[1, "o3"] == (1000.0, 1000.0, 1) and found[1, "no_log"] == (None, None, 1) and found[2, "co"] == (None, None, 2)
