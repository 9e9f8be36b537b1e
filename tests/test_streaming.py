"""Streaming jobs survive a stop, a restart from the checkpoint and a replay.

Responses are landed in several files; the stream processes some, stops,
then resumes with the rest.  The final tables must equal the batch jobs over
all responses, and landing an already processed file again changes nothing.
"""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from airq.plans import feed as feed_jobs
from airq.plans.common import Inputs
from airq.plans.feed import raw_table
from airq.sources import store
from airq.sources.tables import api_responses
from airq.streaming import jobs


def _land(spark, small_dir, landing, parts):
    """Write the responses as ``parts`` files, split on seq ranges, and return their names."""
    responses = api_responses(spark, small_dir)
    bounds = responses.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    names = []
    for i in range(parts):
        chunk = responses.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        out = f"{landing}/staging/{i}"
        chunk.coalesce(1).write.parquet(out)
        names.append(out)
    return names


def _publish(staged: str, landing: str, name: str) -> None:
    part = [p for p in os.listdir(staged) if p.endswith(".parquet")][0]
    shutil.copy(f"{staged}/{part}", f"{landing}/in/{name}.parquet")


def _run(spark, landing, fn, *args):
    stream = jobs.read_responses(spark, f"{landing}/in", "*.parquet", max_files_per_trigger=1)
    q = fn(spark, stream, *args)
    q.awaitTermination()


def test_ingest_stream_restart_and_replay(spark, small_dir, scratch):
    os.makedirs(f"{scratch}/in")
    staged = _land(spark, small_dir, scratch, 4)
    for i in (2, 0):
        _publish(staged[i], scratch, f"r{i}")
    table_path, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run(spark, scratch, jobs.ingest_stream, table_path, ckpt)
    for i in (3, 1):
        _publish(staged[i], scratch, f"r{i}")
    _run(spark, scratch, jobs.ingest_stream, table_path, ckpt)
    table = raw_table(table_path)
    got = sorted(tuple(r) for r in store.read_table(spark, table).collect())
    want = sorted(tuple(r) for r in feed_jobs.feed_raw(spark, small_dir).collect())
    assert got == want
    _publish(staged[2], scratch, "replayed")
    _run(spark, scratch, jobs.ingest_stream, table_path, ckpt)
    assert sorted(tuple(r) for r in store.read_table(spark, table).collect()) == want


def test_status_stream_restart_and_replay(spark, small_dir, scratch):
    os.makedirs(f"{scratch}/in")
    staged = _land(spark, small_dir, scratch, 3)
    _publish(staged[1], scratch, "a")
    base, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    _run(spark, scratch, jobs.status_report_stream, base, ckpt)
    _publish(staged[0], scratch, "b")
    _publish(staged[2], scratch, "c")
    _run(spark, scratch, jobs.status_report_stream, base, ckpt)
    _publish(staged[0], scratch, "b_again")
    _run(spark, scratch, jobs.status_report_stream, base, ckpt)
    got = sorted(tuple(r) for r in jobs.read_status_report(spark, base).collect())
    want = sorted(tuple(r) for r in feed_jobs.response_status_report(spark, small_dir).collect())
    assert got == want


def test_alert_stream_emits_each_alert_once(spark, small_dir, scratch):
    os.makedirs(f"{scratch}/in")
    staged = _land(spark, small_dir, scratch, 2)
    bands = Inputs(spark, small_dir).bands
    out, ckpt = f"{scratch}/alerts", f"{scratch}/ckpt"

    def start(sp, stream):
        return jobs.aqi_alerts_stream(stream, bands, out, ckpt)

    _publish(staged[0], scratch, "a")
    _run(spark, scratch, start)
    _publish(staged[1], scratch, "b")
    _run(spark, scratch, start)
    alerts = jobs.read_alerts(spark, out)
    assert alerts.count() == alerts.select("seq").distinct().count() > 0
    batch = jobs.alerts(api_responses(spark, small_dir), bands)
    assert sorted(r["seq"] for r in alerts.collect()) == sorted(r["seq"] for r in batch.collect())
