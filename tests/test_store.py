"""Keyed tables that survive stopped writes, merge their change sets, and are found by name and version."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airq.functions.aqi import BANDED_POLLUTANTS, Band, BandTable, dominant, overall_aqi, with_sub_indices
from airq.plans import versions
from airq.plans.common import Inputs
from airq.plans.features import build_features_from, history_before
from airq.schemas import schema_of
from airq.sources import store
from airq.sources.registry import Registry

SCHEMA = schema_of("id BIGINT, value DOUBLE")


def table_at(path):
    return store.KeyedTable(path, SCHEMA, ("id",), partition=store.id_range(width=10))


def rows(spark, values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


def stored(spark, table):
    return {r["id"]: r["value"] for r in store.read_table(spark, table).collect()}


def data_files(path):
    found = [f"{folder}/{name}" for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    return {f: os.path.getmtime(f) for f in found}


def test_the_newest_upsert_wins_however_many_there_are(spark, scratch):
    table, want = table_at(f"{scratch}/t"), {}
    for n in range(2 * store.MERGE_SETS + 3):
        # Values fall and turn null, so the greatest value is never the newest.
        new = {k: None if n % 5 == 4 else float(-n) for k in range(n, n + 20, 3)}
        store.upsert(spark, rows(spark, new), table)
        want |= new
    assert stored(spark, table) == want
    store.upsert(spark, rows(spark, new), table)
    assert stored(spark, table) == want
    assert len(store._state(spark, table).sets) < store.MERGE_SETS
    assert sorted(r["id"] for r in store.read_table_parts(spark, table, ["1"]).collect()) == [k for k in sorted(want) if 10 <= k < 20]


def test_a_stopped_write_loses_no_stored_row(spark, scratch, monkeypatch):
    table = table_at(f"{scratch}/t")
    store.upsert(spark, rows(spark, {1: 1.0, 11: 2.0}), table)
    before = data_files(table.path)

    @F.udf("double")
    def fails(x):
        raise RuntimeError("stopped while writing")

    with pytest.raises(Exception, match="stopped while writing"):
        store.upsert(spark, rows(spark, {1: 9.0}).withColumn("value", fails("value")), table)
    assert stored(spark, table) == {1: 1.0, 11: 2.0}

    def stops(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store, "_record", stops)  # after the files, before the log
        with pytest.raises(KeyboardInterrupt):
            store.upsert(spark, rows(spark, {1: 9.0}), table)
    assert stored(spark, table) == {1: 1.0, 11: 2.0}
    store.upsert(spark, rows(spark, {1: 9.0}), table)
    assert stored(spark, table) == {1: 9.0, 11: 2.0}
    assert before.items() <= data_files(table.path).items()  # nothing was changed in place


def test_registered_tables_keep_their_key_and_version(spark, scratch):
    registry = Registry(spark, scratch)
    one = registry.create("t", 1, SCHEMA, ("id",), "first")
    two = registry.create("t", 2, SCHEMA, ("id", "value"), "second")
    store.upsert(spark, rows(spark, {1: 1.0}), one)
    assert registry.create("t", 1, SCHEMA, ("value",), "other") == one  # exists, so nothing changes
    again = Registry(spark, scratch).open("t", 1)
    assert (again, stored(spark, again), stored(spark, two)) == (one, {1: 1.0}, {})
    assert {(r["name"], r["version"], r["description"]) for r in registry.tables().collect()} == {("t", 1, "first"), ("t", 2, "second")}
    with pytest.raises(KeyError):
        registry.open("t", 3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_tables_hold_the_newest_rows(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    inputs = Inputs(spark, tables)
    early = history_before(spark, tables, versions.FIRST_LOADS_END)
    want = {("raw_readings", 1): (["station_id", "timestamp_str"], inputs.current.count(), None)}
    for version in (1, 2):
        aqi = {}
        for current in (early, inputs.current):
            features, _ = build_features_from(current, inputs.bands.with_default(version))
            aqi |= {r["id"]: r["calculated_aqi"] for r in features.collect()}
        known = [x for x in aqi.values() if x is not None]
        want["features", version] = (["id"], len(aqi), pytest.approx(sum(known) / len(known)))
    assert want["features", 1][2] != want["features", 2][2]
    found = versions.publish_table_versions(spark, tables).collect()
    assert {(r["name"], r["version"]): (r["primary_key"], r["rows"], r["mean_aqi"]) for r in found} == want
    assert all(r["description"] for r in found)


def test_a_pollutant_without_bands_has_no_sub_index(spark):
    bands = BandTable([Band(1, 1, "pm2_5", 0.0, 10.0, 0, 50)])
    df = spark.createDataFrame([(5.0, *[100.0] * 5), (50.0, *[1.0] * 5)], ", ".join(f"{p} double" for p in BANDED_POLLUTANTS))
    df = with_sub_indices(df, bands)
    pollutant, top = dominant(df.columns, bands)
    found = df.select(overall_aqi(list(BANDED_POLLUTANTS), bands), pollutant, top, "_si_o3").collect()
    assert [tuple(r) for r in found] == [(25.0, "pm2_5", 25.0, None), (None, None, None, None)]
