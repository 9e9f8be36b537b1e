"""Streaming jobs run to completion over a folder of input tables.

Each job streams ``api_responses`` from ``tables_dir`` with an
available-now trigger, writes its table under a fresh folder of the session's
work dir, and returns that table.  On a live feed the same functions in
:mod:`airq.streaming.jobs` run with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airq.plans.common import Inputs
from airq.plans.feed import raw_table
from airq.session import new_output_path
from airq.sources import store
from airq.streaming import jobs

# As a pattern, the name stands for one file as well as for a folder of them.
RESPONSES = "api_responses.parque[t]"


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.read_responses(spark, f"{tables_dir.rstrip('/')}/{RESPONSES}")


def ingest_responses_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed raw readings table, fed micro-batch by micro-batch."""
    base = new_output_path(spark, "ingest_stream")
    q = jobs.ingest_stream(spark, _stream(spark, tables_dir), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return store.read_table(spark, raw_table(f"{base}/table"))


def stream_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station, per-day feed health counts kept current from the response stream."""
    base = new_output_path(spark, "status_stream")
    q = jobs.status_report_stream(spark, _stream(spark, tables_dir), f"{base}/state", f"{base}/checkpoint")
    q.awaitTermination()
    return jobs.read_status_report(spark, f"{base}/state")


def stream_hourly_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station hourly windows of streamed readings, late readings included."""
    base = new_output_path(spark, "hourly_stream")
    q = jobs.hourly_readings_stream(spark, _stream(spark, tables_dir), f"{base}/state", f"{base}/checkpoint")
    q.awaitTermination()
    return jobs.read_hourly_report(spark, f"{base}/state")


def stream_aqi_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for streamed readings with AQI above 200, appended exactly once."""
    base = new_output_path(spark, "alerts_stream")
    bands = Inputs(spark, tables_dir).compiled_bands
    q = jobs.aqi_alerts_stream(_stream(spark, tables_dir), bands, f"{base}/alerts", f"{base}/checkpoint")
    q.awaitTermination()
    return jobs.read_alerts(spark, f"{base}/alerts")
