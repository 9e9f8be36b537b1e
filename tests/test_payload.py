"""Which bodies are JSON, which readings they hold, and layouts and names of stored tables.  All rows are made up."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from airq.operators import feed
from airq.plans import feed as feed_jobs
from airq.plans import readings
from airq.plans.common import Inputs
from airq.sources.tables import read_table
from airq.schemas import RAW_READINGS
from airq.streaming import queries

GOOD = '{"list":[{"dt":5,"main":{"aqi":2},"components":{"co":1}}]}'
BODIES = [
    (GOOD, None), (GOOD + " x", "malformed"), (GOOD + "," + GOOD, "malformed"), (GOOD.replace('"', "'"), "malformed"),
    (GOOD.replace(":1}", ":Infinity}"), "malformed"), (GOOD.replace(":1}", ":NaN}"), None),
    (GOOD.replace('"aqi":2', '"aqi":2.0'), None), (GOOD.replace("}}]", '}},7,{"dt":"soon"}]'), None),
    (GOOD[:-1] + r',"note":"limits: Infinity, \" :INF}"}', None), (GOOD.replace(":5,", ":5.0,"), None),
    (GOOD.replace(":5,", ":null,"), "no_dt"), (GOOD[:-1] + ',"note":"x","top":-Infinity}', "malformed"),
    (GOOD[:-4], "malformed"), ("[1]", "malformed"), ("", "malformed"), (None, "null_body"), ("{}", "no_list"),
    ('{"list":[]}', "empty_list"), ('{"list":[{"main":{"aqi":2}}]}', "no_dt"),
]


def test_bodies_are_readings_or_have_a_reason(spark):
    rows = [(i, 1, 200, body) for i, (body, _) in enumerate(BODIES)]
    responses = spark.createDataFrame(rows, "seq bigint, station_id bigint, status_code int, body string")
    reasons = {r["seq"]: r["_reason"] for r in feed.classify(responses).collect()}
    assert reasons == {i: reason for i, (_, reason) in enumerate(BODIES)}
    found = {r["seq"]: (r["dt"], r["aqi_index"], r["co"]) for r in feed.readings(responses).collect()}
    good = {i for i, reason in reasons.items() if reason is None}
    assert found == {i: (5, 2, None if "NaN" in BODIES[i][0] else 1.0) for i in good}


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_a_file_or_a_folder(spark, small_dir, scratch, parts):
    source = f"{small_dir}/api_responses.parquet"
    target = f"{scratch}/api_responses.parquet"
    if parts > 1:
        spark.read.parquet(source).repartition(parts).write.parquet(target)
    else:
        shutil.copy(source, target)
    shutil.copy(f"{small_dir}/aqi_bands.parquet", f"{scratch}/aqi_bands.parquet")
    batch = feed_jobs.ingest_responses(spark, small_dir)
    stream = queries.ingest_responses_stream(spark, scratch)
    assert stream.count() == batch.count() > 0
    assert stream.exceptAll(batch).count() == 0
    requests = queries.stream_status_report(spark, scratch).agg(F.sum("requests")).first()[0]
    assert requests == Inputs(spark, small_dir).responses.count()


def test_reports_of_an_empty_stream_are_empty(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/api_responses.parquet").limit(0).write.parquet(f"{scratch}/api_responses.parquet")
    assert queries.stream_status_report(spark, scratch).count() == 0
    assert queries.stream_hourly_readings(spark, scratch).count() == 0


def test_stored_names_are_normalized(spark, scratch):
    row = (1, "2024-01-01 00:00:00", 2, *[float(i) for i in range(8)])
    stored = spark.createDataFrame([row], RAW_READINGS)
    stored.withColumnRenamed("co", " CO ").write.parquet(f"{scratch}/blank")
    assert [tuple(r) for r in read_table(spark, f"{scratch}/blank", RAW_READINGS).collect()] == [row]


def test_merging_again_changes_nothing_and_later_loads_win(spark, small_dir, scratch):
    current = Inputs(spark, small_dir).current
    table = readings.merged_table(f"{scratch}/merged")
    first = sorted(map(str, readings.store_merged(spark, current, table).collect()))
    assert first == sorted(map(str, current.collect()))
    assert sorted(map(str, readings.store_merged(spark, current, table).collect())) == first
    key = current.first()
    row = current.where((F.col("station_id") == key[0]) & (F.col("timestamp_str") == key[1]))
    later = row.withColumn("co", F.lit(-7.0)).withColumn("loaded_at", F.lit("2030-01-01").cast("timestamp_ntz"))
    assert readings.store_merged(spark, later, table).where("co = -7.0").count() == 1
