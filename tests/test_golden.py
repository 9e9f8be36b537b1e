"""Golden cases for the column functions and operators, on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airq.functions.aqi import aqi_category, default_bands, overall_aqi, sub_index
from airq.functions.numeric import round_half_even
from airq.operators import cleaning, scaling
from airq.plans.common import with_aqi
from airq.plans.features import build_features_from
from airq.schemas import RAW_READINGS

BANDS = default_bands()

SUB_INDEX_CASES = [
    ("pm2_5", 0.0, 0.0),
    ("pm2_5", 12.0, 50.0),
    ("pm2_5", 12.05, None),
    ("pm2_5", 12.1, 51.0),
    ("pm2_5", 100.0, 173.98),
    ("pm2_5", 500.4, 500.0),
    ("pm2_5", 500.5, None),
    ("pm2_5", -1.0, None),
    ("pm10", 54.5, None),
    ("pm10", 100.0, 73.27),
    ("co", 7.0, 76.0),
    ("co", 300.0, None),
    ("no2", 77.0, 75.5),
    ("so2", 14.0, 20.0),
    ("o3", 200.0, 300.0),
    ("o3", 200.01, None),
]


@pytest.mark.parametrize("pollutant,value,expected", SUB_INDEX_CASES)
def test_sub_index_rounded(spark, pollutant, value, expected):
    df = spark.createDataFrame([(value,)], "c double")
    got = df.select(round_half_even(sub_index("c", BANDS.scheme(1)[pollutant]), 2)).first()[0]
    assert got == expected


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.545, 0.575, 2.675, 1.005] + [i / 1000 for i in range(0, 5001, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
    assert got[:5] == [0.12, 0.55, 0.57, 2.68, 1.0]


def test_aqi_column_equals_the_expression_for_missing_and_odd_values(spark):
    values = [None, float("nan"), float("inf"), -float("inf"), -0.0, 0.0, 12.0, 12.05, 12.1, 35.4, 54.5, 200.0, 1e9]
    rows = [(a, b, None, None, a, 5) for a in values for b in values]
    df = spark.createDataFrame(rows, "pm2_5 double, co double, no2 double, o3 double, nh3 double, aqi_index long")
    found = with_aqi(df, BANDS).withColumn("expected", overall_aqi(df.columns, BANDS))
    assert found.columns == [*df.columns, "calculated_aqi", "expected"]
    got = [tuple(map(repr, r)) for r in found.collect()]
    assert sorted(r[:6] for r in got) == sorted(tuple(map(repr, r)) for r in rows)
    assert all(r[6] == r[7] for r in got) and len({r[6] for r in got}) > 5


def test_overall_aqi_skips_missing_and_out_of_band(spark):
    rows = [(None, None, None, None, None, None), (12.05, 54.5, 300.0, 53.5, 35.5, 54.5), (100.0, 20.0, None, float("nan"), 7.0, 20.0)]
    df = spark.createDataFrame(rows, "pm2_5 double, pm10 double, co double, no2 double, so2 double, o3 double")
    df = df.withColumn("no2", F.nanvl("no2", F.lit(None).cast("double")))
    got = [r[0] for r in df.select(overall_aqi(df.columns, BANDS)).collect()]
    assert got == [None, None, 173.98]


def test_minmax_scale_constant_and_null(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    ranges = scaling.fit_ranges(df, ["x"])
    got = [r[0] for r in scaling.minmax_scale(df, ["x"], ranges).collect()]
    assert got == [0.0, 0.0, None]


def test_exact_quantiles_by_hand(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (100.0,), (None,), (float("nan"),)], "x double")
    assert scaling.exact_quantiles(df, ["x"], [0.01, 0.99])["x"] == pytest.approx([0.04, 96.12], abs=1e-12)


@pytest.mark.parametrize("buckets", [4, 16, 4096])
def test_exact_quantiles_match_numpy(spark, buckets):
    rng = np.random.default_rng(11)
    # A third of the values repeat one number, the rest are heavy-tailed, and some are missing.
    a = np.concatenate([np.full(300, 0.25), rng.lognormal(size=600), -rng.exponential(size=100)])
    b = rng.normal(size=1000) * 1e-9 + 5.0
    rows = [(float(x), float(y) if i % 13 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.01, 1 / 3, 0.5, 0.99, 1.0]
    bvals = np.array([r[1] for r in rows if r[1] is not None])
    got = scaling.exact_quantiles(df, ["a", "b"], probs, buckets)
    assert got["a"] == pytest.approx(list(np.quantile(a, probs)), rel=1e-15, abs=0)
    assert got["b"] == pytest.approx(list(np.quantile(bvals, probs)), rel=1e-15, abs=0)


def test_exact_quantiles_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 2.0)] * 5, "a double, b double")
    got = scaling.exact_quantiles(df, ["a", "b"], [0.01, 0.99])
    assert got == {"a": [None, None], "b": [2.0, 2.0]}


def test_winsorize_caps_without_dropping(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (100.0,), (None,)], "x double")
    bounds = {"x": tuple(scaling.exact_quantiles(df, ["x"], [0.01, 0.99])["x"])}
    got = [r[0] for r in scaling.winsorize(df, bounds).collect()]
    assert got[:5] == pytest.approx([0.04, 1.0, 2.0, 3.0, 96.12])
    assert got[5] is None


def test_normalize_names(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "` PM2_5 ` double, `Co` double")
    assert cleaning.normalize_names(df).columns == ["pm2_5", "co"]
    clash = spark.createDataFrame([(1.0, 2.0)], "`co` double, `CO ` double")
    with pytest.raises(ValueError):
        cleaning.normalize_names(clash)


def test_feature_job_golden(spark):
    cols = "timestamp_str string, aqi_index bigint, co double, no double, no2 double, o3 double, so2 double, pm2_5 double, pm10 double, nh3 double"
    rows = [
        ("2024-01-31 22:00:00", 2, 300.0, 0.0, 10.0, 20.0, 7.0, 6.0, 20.0, 1.0),
        ("2024-02-01 00:00:00", 5, 900.0, 3.0, 77.0, 78.0, 14.0, 100.0, 100.0, 7.0),
        ("2024-02-01 03:00:00", 2, 300.0, 0.0, 10.0, 20.0, 7.0, 6.0, 20.0, 1.0),
        ("2024-02-01 01:00:00", 3, 600.0, 1.0, 53.5, 54.5, 35.5, 12.05, 54.5, 3.0),
        ("2024-02-01 05:00:00", 3, 450.0, 0.0, 10.0, 78.0, 7.0, None, 100.0, 1.0),
        ("2024-02-01 02:00:00", 2, 300.0, 0.0, 77.0, 20.0, 7.0, 600.0, 20.0, 1.0),
    ]
    raw = spark.createDataFrame(rows, cols).select(F.lit(1).cast("bigint").alias("station_id"), "*")
    assert [f.name for f in raw.schema.fields] == [f.name for f in RAW_READINGS.fields]
    got, _ = build_features_from(raw, BANDS)
    expected = [
        (1, 25.0, 0, 0, 0, 0, 0, 0, 1, 1, 0, 0),
        (2, 173.98, 1, 0.98, 1, 1, 0.414138, 1, 0, 0, 1, 0.973425),
        (3, None, 0.5, 0.5, 0.649254, 0.594828, 0.976566, 0.5, 0.045455, 0, 1, 0),
        (4, 75.5, 0, 0, 1, 0, 0, 0, 0.090909, 0, 1, 0),
        (5, 125.5, 0.25, 0, 0, 1, 0, 0, 0.227273, 0, 1, 0.335616),
    ]
    actual = sorted(tuple(r) for r in got.collect())
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a[0] == e[0]
        for x, y in zip(a[1:], e[1:]):
            assert (x is None and y is None) or math.isclose(x, y, abs_tol=5e-7), (a, e)


def test_aqi_category_boundaries(spark):
    values = [None, 0.0, 50.0, 51.0, 100.0, 100.01, 150.0, 151.0, 200.0, 201.0, 300.0, 301.0, 500.0]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r[0] for r in df.select(aqi_category("a")).collect()]
    assert got == [
        None, "good", "good", "moderate", "moderate", "unhealthy_for_sensitive_groups",
        "unhealthy_for_sensitive_groups", "unhealthy", "unhealthy", "very_unhealthy", "very_unhealthy",
        "hazardous", "hazardous",
    ]
