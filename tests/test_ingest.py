"""Feed parsing, the keyed raw table and the load-history merge, on rows built here.

The response bodies below are made up for the test; they imitate the feed's
JSON, including the defects it is known to have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airq.operators import cleaning, feed
from airq.plans.feed import ingest, quarantined, raw_table
from airq.schemas import API_RESPONSES, READING_HISTORY
from airq.sources import store

GOOD = (
    '{"list": [{"dt": 1704067200, "main": {"aqi": 2}, "components": {"co": 300.5, "no": 0, "no2": 10, '
    '"o3": 20, "so2": 7, "pm2_5": 6, "pm10": 20, "nh3": 1}}]}'
)
TWO = (
    '{"list": [{"dt": 1704070800, "main": {"aqi": 3}, "components": {"co": 1, "no": 2}}, '
    '{"dt": 1704074400, "main": {"aqi": 4}, "components": {"co": 9}}]}'
)
NO_NH3 = '{"list": [{"dt": 1704078000, "main": {"aqi": 1}, "components": {"co": 5, "so2": NaN, "no": null}}]}'
LATER = '{"list": [{"dt": 1704067200, "main": {"aqi": 5}, "components": {"co": 999}}]}'
T0 = dt.datetime(2024, 1, 1, 0, 5)

RESPONSES = [
    (1, 10, T0, 200, GOOD),
    (2, 10, T0, 401, '{"cod": 401}'),
    (3, 10, T0, 200, TWO),
    (4, 10, T0, 200, '{"list": []}'),
    (5, 10, T0, 200, '{"list": [{"dt": 1704067200, "main": {"aqi": 2}, "comp'),
    (6, 10, T0, 200, NO_NH3),
    (7, 10, T0, 200, None),
    (8, 10, T0, 200, '{"coord": {}}'),
    (9, 10, T0, 200, '{"list": [{"main": {"aqi": 2}}]}'),
    (10, 10, T0, 503, None),
    (11, 20, T0, 200, GOOD),
    (12, 10, T0, 200, LATER),
]


def responses(spark, rows=RESPONSES):
    return spark.createDataFrame(rows, API_RESPONSES)


def test_readings_take_first_element_and_skip_bad_bodies(spark):
    got = {r["seq"]: r for r in feed.readings(responses(spark)).collect()}
    assert sorted(got) == [1, 3, 6, 11, 12]
    assert got[1]["no"] == 0.0 and got[1]["co"] == 300.5 and got[1]["aqi_index"] == 2
    assert got[3]["dt"] == 1704070800 and got[3]["aqi_index"] == 3
    assert got[6]["nh3"] is None and got[6]["so2"] is None and got[6]["no"] is None


def test_quarantine_reasons_cover_the_rest(spark):
    q = {r["seq"]: r["reason"] for r in quarantined(responses(spark)).collect()}
    assert q == {2: "status", 4: "empty_list", 5: "malformed", 7: "null_body", 8: "no_list", 9: "no_dt", 10: "status"}
    assert len(q) + feed.readings(responses(spark)).count() == len(RESPONSES)


def test_all_elements_unpacks_every_element(spark):
    got = sorted((r["seq"], r["position"]) for r in feed.all_elements(responses(spark)).collect())
    assert (3, 0) in got and (3, 1) in got and (1, 0) in got


def test_ingest_latest_seq_wins_and_rerun_changes_nothing(spark, scratch):
    table = raw_table(f"{scratch}/raw")
    first = sorted(tuple(r) for r in ingest(spark, responses(spark), table).collect())
    keys = {(r[0], r[1]) for r in first}
    assert (10, "2024-01-01 00:00:00") in keys and (20, "2024-01-01 00:00:00") in keys
    row = [r for r in first if r[0] == 10 and r[1] == "2024-01-01 00:00:00"][0]
    assert row[2] == 5 and row[3] == 999.0  # seq 12 beat seq 1
    assert len(first) == len(keys) == 4
    again = sorted(tuple(r) for r in ingest(spark, responses(spark), table).collect())
    assert again == first
    older = [(0, 10, T0, 200, GOOD.replace("300.5", "1.5"))]
    after_old = sorted(tuple(r) for r in ingest(spark, responses(spark, older), table).collect())
    assert after_old == first  # a lower seq never replaces a stored row


def test_upsert_keeps_other_partitions(spark, scratch):
    table = raw_table(f"{scratch}/raw")
    ingest(spark, responses(spark), table)
    march = '{"list": [{"dt": 1709251200, "main": {"aqi": 1}, "components": {"co": 1}}]}'
    out = ingest(spark, responses(spark, [(100, 30, T0, 200, march)]), table)
    assert out.count() == 5
    assert store.read_stored(spark, table).select(store.PART_COL).distinct().count() == 2


def test_merge_history_normalizes_keys_and_breaks_ties(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    nan = float("nan")
    rows = [
        (1, "2024-01-01", 1, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, t1),
        (1, "2024-01-01 00:00:00", 2, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, t2),
        (1, "2024-01-01 00:00:00", 2, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, t2),
        (2, "2024-01-02", 3, nan, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, t1),
        (2, "2024-01-02", 3, nan, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, t1),
    ]
    merged = {r["station_id"]: r for r in cleaning.merge_history(spark.createDataFrame(rows, READING_HISTORY)).collect()}
    assert merged[1]["timestamp_str"] == "2024-01-01 00:00:00" and merged[1]["co"] == 2.0
    assert merged[2]["timestamp_str"] == "2024-01-02 00:00:00" and merged[2]["co"] is None
    assert len(merged) == 2


def test_dedup_keeps_earliest_and_is_idempotent(spark):
    rows = [
        (1, "2024-01-01 05:00:00", 1, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (1, "2024-01-01 01:00:00", 1, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (2, "2024-01-01 03:00:00", 1, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "station_id bigint, timestamp_str string, aqi_index bigint, co double, no double, no2 double, o3 double, so2 double, pm2_5 double, pm10 double, nh3 double")
    once = sorted(tuple(r) for r in cleaning.dedup_readings(df).collect())
    twice = sorted(tuple(r) for r in cleaning.dedup_readings(cleaning.dedup_readings(df)).collect())
    assert [r[:2] for r in once] == [(1, "2024-01-01 01:00:00"), (2, "2024-01-01 03:00:00")]
    assert once == twice


def test_read_table_fails_on_missing_declared_column(spark, scratch):
    import pytest

    from airq.sources.tables import read_table

    spark.createDataFrame([(1, "x")], "station_id bigint, timestamp_str string").write.parquet(f"{scratch}/t")
    with pytest.raises(ValueError):
        read_table(spark, f"{scratch}/t", READING_HISTORY)
    assert F is not None
