"""Structured Streaming jobs over landed feed responses.

Responses land as parquet files in a folder.  Each job reads them with the
declared response schema, checkpoints its progress, and writes idempotently,
so a stop and restart, a retried micro-batch or a replay of processed input
never counts a row twice or loses one:

* :func:`ingest_stream` upserts readings into the keyed raw table; per key
  the highest ``seq`` wins, whatever batch it arrives in.
* :func:`status_report_stream` and :func:`hourly_readings_stream` keep a slim
  copy of each response keyed by ``seq`` (so replays dedupe), then recompute
  only the stations and days or hours that the batch touched.  No watermark is used:
  late rows, even weeks late, update the days they belong to.
* :func:`aqi_alerts_stream` appends alerts through the exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airq.functions.aqi import BandTable, overall_aqi
from airq.functions.timefns import epoch_to_timestamp
from airq.operators import feed
from airq.plans.feed import raw_table, status_counts
from airq.schemas import API_RESPONSES, schema_of
from airq.sources import store

STATUS_ROWS = schema_of(
    "seq BIGINT, station_id BIGINT, day DATE, status_code INT, is_reading BOOLEAN"
)
HOURLY_ROWS = schema_of(
    "seq BIGINT, station_id BIGINT, window_start TIMESTAMP_NTZ, dt BIGINT, aqi_index BIGINT, pm2_5 DOUBLE"
)
STATUS_REPORT = schema_of(
    "station_id BIGINT, day DATE, requests BIGINT, ok BIGINT, client_errors BIGINT, "
    "server_errors BIGINT, readings BIGINT"
)
HOURLY_REPORT = schema_of(
    "station_id BIGINT, window_start TIMESTAMP_NTZ, deliveries BIGINT, distinct_times BIGINT, "
    "max_rating BIGINT, mean_pm2_5 DOUBLE"
)
ALERTS = schema_of("seq BIGINT, station_id BIGINT, reading_time TIMESTAMP_NTZ, calculated_aqi DOUBLE")


def read_responses(
    spark: SparkSession, source_dir: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of landed responses from ``source_dir`` with the declared schema."""
    reader = spark.readStream.schema(API_RESPONSES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- raw table


def ingest_stream(
    spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert each micro-batch's readings into the keyed raw table at ``table_path``."""
    table = raw_table(table_path)
    store.ensure_table(spark, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = feed.raw_rows(feed.readings(batch))
        store.upsert(batch.sparkSession, rows, table, order="seq")

    return _start(stream, handle, checkpoint, available_now)


# ---------------------------------------------------------------- status report


def status_tables(base: str) -> tuple[store.KeyedTable, store.KeyedTable]:
    """The slim per-response table and the report table under ``base``."""
    slim = store.KeyedTable(path=f"{base}/responses", schema=STATUS_ROWS, key=("seq",), partition=store.key_period("day"))
    report = store.KeyedTable(
        path=f"{base}/report", schema=STATUS_REPORT, key=("station_id", "day"), partition=store.key_period("day")
    )
    return slim, report


def _keep_current(
    rows: DataFrame, slim: store.KeyedTable, report: store.KeyedTable, make: Callable[[DataFrame], DataFrame]
) -> None:
    """Store a micro-batch's slim rows, then report anew on just the groups that they touch.

    A stop in between is made good when the batch runs again.
    """
    spark = rows.sparkSession
    rows = rows.persist()
    try:
        touched = [r[0] for r in rows.select(slim.part_expr()).distinct().collect()]
        if touched:
            store.upsert(spark, rows, slim, order="seq")
            stored = store.read_table_parts(spark, slim, touched)
            groups = rows.select(*report.key).distinct()
            store.upsert(spark, make(stored.join(groups, list(report.key), "left_semi")), report)
    finally:
        rows.unpersist()


def _status_report(rows: DataFrame) -> DataFrame:
    classified = rows.select(
        "station_id",
        F.col("day").cast("timestamp_ntz").alias("requested_at"),
        "status_code",
        F.when(F.col("is_reading"), F.lit(None).cast("string")).otherwise(F.lit("no_reading")).alias("_reason"),
    )
    return status_counts(classified)


def status_report_stream(
    spark: SparkSession, stream: DataFrame, base: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-station, per-day feed health counts current; late rows update old days."""
    slim, report = status_tables(base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = feed.classify(batch)
        rows = c.select(
            "seq", "station_id", F.to_date("requested_at").alias("day"), "status_code",
            F.col("_reason").isNull().alias("is_reading"),
        )
        _keep_current(rows, slim, report, _status_report)

    return _start(stream, handle, checkpoint, available_now)


def _read_report(spark: SparkSession, report: store.KeyedTable) -> DataFrame:
    """A report table, which is empty if no batch has written to it yet."""
    store.ensure_table(spark, report)
    return store.read_table(spark, report)


def read_status_report(spark: SparkSession, base: str) -> DataFrame:
    return _read_report(spark, status_tables(base)[1])


# ---------------------------------------------------------------- hourly windows


def hourly_tables(base: str) -> tuple[store.KeyedTable, store.KeyedTable]:
    """The slim per-reading table and the report table under ``base``."""
    slim = store.KeyedTable(path=f"{base}/readings", schema=HOURLY_ROWS, key=("seq",), partition=store.key_period("window_start"))
    report = store.KeyedTable(
        path=f"{base}/report", schema=HOURLY_REPORT, key=("station_id", "window_start"), partition=store.key_period("window_start")
    )
    return slim, report


def _hourly_report(rows: DataFrame) -> DataFrame:
    return rows.groupBy("station_id", "window_start").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("dt").alias("distinct_times"),
        F.max("aqi_index").alias("max_rating"),
        F.avg("pm2_5").alias("mean_pm2_5"),
    )


def hourly_readings_stream(
    spark: SparkSession, stream: DataFrame, base: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-station hourly windows of reading time; readings weeks late still land in their hour."""
    slim, report = hourly_tables(base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        r = feed.readings(batch)
        rows = r.select(
            "seq", "station_id",
            epoch_to_timestamp(F.col("dt") - F.pmod(F.col("dt"), F.lit(3600))).alias("window_start"),
            "dt", "aqi_index", "pm2_5",
        )
        _keep_current(rows, slim, report, _hourly_report)

    return _start(stream, handle, checkpoint, available_now)


def read_hourly_report(spark: SparkSession, base: str) -> DataFrame:
    return _read_report(spark, hourly_tables(base)[1])


# ---------------------------------------------------------------- alerts


def alerts(stream: DataFrame, bands: BandTable, threshold: float = 200.0) -> DataFrame:
    """Readings whose AQI exceeds ``threshold``, one row per response (a stateless map/filter)."""
    r = feed.readings(stream, with_time=True)
    scored = r.withColumn("calculated_aqi", overall_aqi(r.columns, bands))
    return scored.where(F.col("calculated_aqi") > F.lit(threshold)).select(
        "seq", "station_id", "reading_time", "calculated_aqi"
    )


def aqi_alerts_stream(
    stream: DataFrame, bands: BandTable, alerts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append alerts to a parquet table with the exactly-once file sink."""
    writer = (
        alerts(stream, bands).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", alerts_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(alerts_path)
