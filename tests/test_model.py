"""Model jobs against NumPy on the same rows: exact fit, iterative fit, per-station fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from airq.plans import model
from airq.plans.features import FEATURE_COLUMNS, feature_frame
from airq.schemas import LABEL, SCALED_FEATURES


@pytest.fixture(scope="module")
def split_rows(spark, small_dir):
    return model.split(model.features(spark, small_dir)).toPandas()


def _design(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf[list(SCALED_FEATURES)].to_numpy(float)]), pdf[LABEL].to_numpy(float)


def test_split_sizes(split_rows):
    n = len(split_rows)
    assert split_rows.is_test.sum() == math.ceil(0.2 * n)
    assert split_rows.id.is_unique


def test_fit_matches_lstsq_on_training_rows(spark, small_dir, split_rows):
    coefs = {r["term"]: r["coefficient"] for r in model.fit_linear(spark, small_dir).collect()}
    x, y = _design(split_rows[~split_rows.is_test])
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = np.array([coefs["intercept"]] + [coefs[c] for c in SCALED_FEATURES])
    assert np.allclose(x @ got, x @ want, atol=1e-6)


def test_iterative_fit_reaches_the_least_squares_loss(spark, small_dir, split_rows):
    coefs = {r["term"]: r["coefficient"] for r in model.fit_linear_iterative(spark, small_dir).collect()}
    x, y = _design(split_rows[~split_rows.is_test])
    best, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = np.array([coefs["intercept"]] + [coefs[c] for c in SCALED_FEATURES])
    mse = np.mean((y - x @ got) ** 2)
    optimum = np.mean((y - x @ best) ** 2)
    assert mse <= optimum * (1 + 1e-6)


def test_metrics_match_numpy(spark, small_dir, split_rows):
    r = model.train_evaluate(spark, small_dir).first()
    x, y = _design(split_rows[~split_rows.is_test])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    xt, yt = _design(split_rows[split_rows.is_test])
    err = yt - xt @ beta
    assert r["n_test"] == len(yt) and r["n_train"] == len(y)
    assert r["mse"] == pytest.approx(np.mean(err ** 2), rel=1e-6)
    assert r["mae"] == pytest.approx(np.mean(np.abs(err)), rel=1e-6)
    assert r["r2"] == pytest.approx(1 - np.sum(err ** 2) / np.sum((yt - yt.mean()) ** 2), rel=1e-6)


def test_per_station_fit_matches_numpy(spark, small_dir):
    df, _ = feature_frame(spark, small_dir)
    rows = model.complete(df.select("station_id", *FEATURE_COLUMNS)).toPandas()
    got = {r["station_id"]: r for r in model.fit_linear_per_station(spark, small_dir).collect()}
    for station, part in rows.groupby("station_id"):
        if len(part) < 12:
            assert station not in got
            continue
        x, y = _design(part)
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        mse = np.mean((y - x @ beta) ** 2)
        assert got[station]["rows"] == len(part)
        assert got[station]["mse"] == pytest.approx(mse, rel=1e-6, abs=1e-9)


def test_residual_outliers_are_the_largest_errors(spark, small_dir):
    top = model.residual_outliers(spark, small_dir).orderBy("rank").collect()
    errors = [r["abs_error"] for r in top]
    assert errors == sorted(errors, reverse=True)
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))


def test_each_station_is_judged_by_the_others(spark, small_dir):
    pdf = model.complete(feature_frame(spark, small_dir)[0].select("station_id", *FEATURE_COLUMNS)).toPandas()
    found = {r["station_id"]: tuple(r)[1:] for r in model.unseen_station_error(spark, small_dir).collect()}
    assert found.keys() == set(pdf.station_id)
    x, y = pdf[list(SCALED_FEATURES)].to_numpy(float), pdf[LABEL].to_numpy(float)
    for station, row in found.items():
        own = (pdf.station_id == station).to_numpy()
        past_x, past_y = x[~own], y[~own]
        coef = np.linalg.lstsq(past_x - past_x.mean(0), past_y - past_y.mean(), rcond=1e-10)[0]
        error = past_y.mean() + (x[own] - past_x.mean(0)) @ coef - y[own]
        want = (own.sum(), (~own).sum(), error.mean(), np.abs(error).mean(), np.sqrt((error**2).mean()))
        assert row == pytest.approx(want, rel=1e-6, abs=1e-8)


def test_actual_vs_predicted_values(spark, small_dir, split_rows):
    found = {r["id"]: r for r in model.actual_vs_predicted(spark, small_dir).collect()}
    x, y = _design(split_rows[~split_rows.is_test])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    test = split_rows[split_rows.is_test]
    labels = [r[0] for r in model.features(spark, small_dir).select(LABEL).collect() if r[0] is not None]
    assert sorted(found) == sorted(test.id)
    for i, actual, predicted in zip(test.id, test[LABEL], _design(test)[0] @ coef):
        r = found[i]
        assert tuple(r) == (i, actual, pytest.approx(predicted, rel=1e-6, abs=1e-6), min(labels), max(labels))
