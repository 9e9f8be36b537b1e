"""Jobs over landed feed responses: parsing, health reports and the raw table.

The raw readings table is keyed by (station_id, timestamp_str) and written
with :mod:`airq.sources.store`, so ingest is an upsert in which the highest
``seq`` wins, and running it again on the same responses changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.timefns import epoch_to_timestamp, seconds_between, timestamp_key
from airq.operators import feed, ordering
from airq.operators.cleaning import keep_successful as keep_status_200
from airq.operators.cleaning import latest_per_key
from airq.plans.common import Inputs
from airq.schemas import RAW_KEY, RAW_READINGS, VALUE_COLUMNS
from airq.session import new_output_path
from airq.sources import csv_export, store

SKETCH_LG_K = 14  # HLL sketch size 2^14: about 0.8% relative standard error


def raw_table(path: str, period: int = store.MONTH) -> store.KeyedTable:
    """The keyed raw readings table at ``path``, partitioned by reading month (or day)."""
    return store.KeyedTable(
        path=path,
        schema=RAW_READINGS,
        key=RAW_KEY,
        order_type="bigint",
        partition=store.key_period("timestamp_str", period),
        description="Raw air-quality readings, one row per station and reading time",
    )


def keep_successful(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses with status 200, body untouched."""
    responses = Inputs(spark, tables_dir).responses
    return keep_status_200(responses).select("seq", "station_id", "requested_at", "body")


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first reading of every successful response, typed; bad bodies give no row."""
    return feed.readings(Inputs(spark, tables_dir).responses)


def timestamp_key_of_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's dt as a UTC timestamp and as the full-form raw-table key."""
    r = feed.readings(Inputs(spark, tables_dir).responses)
    t = epoch_to_timestamp("dt")
    return r.select("seq", "dt", t.alias("reading_time"), timestamp_key(t).alias("timestamp_str"))


def explode_forecast_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list element with a dt of every successful response, with its position."""
    out = feed.all_elements(Inputs(spark, tables_dir).responses)
    return out.select(
        "seq", "position", "station_id", "reading_time", "aqi_index",
        "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3",
    )


def quarantined(responses: DataFrame) -> DataFrame:
    """Responses that yield no reading, with the first reason that applies."""
    c = feed.classify(responses)
    return c.where(F.col("_reason").isNotNull()).select(
        "seq", "station_id", "status_code", F.col("_reason").alias("reason")
    )


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every response that yields no reading to its own table, and ingest the others.

    Returns the quarantine table; the readings are in the keyed table beside it.
    """
    base, responses = new_output_path(spark, "quarantine"), Inputs(spark, tables_dir).responses
    quarantined(responses).write.parquet(f"{base}/rejected")
    ingest(spark, responses, raw_table(f"{base}/readings"))
    return spark.read.parquet(f"{base}/rejected")


def response_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day: requests, status classes and responses that gave a reading."""
    return status_counts(feed.classify(Inputs(spark, tables_dir).responses))


def status_counts(classified: DataFrame) -> DataFrame:
    """Feed health counts per (station_id, day) from classified responses."""
    s = F.col("status_code")
    return classified.groupBy("station_id", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s == 200).alias("ok"),
        F.count_if(s.between(400, 499)).alias("client_errors"),
        F.count_if(s.between(500, 599)).alias("server_errors"),
        F.count_if(F.col("_reason").isNull()).alias("readings"),
    )


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Readings that arrived more than ``threshold_seconds`` after their reading time."""
    r = feed.readings(Inputs(spark, tables_dir).responses, carry=("seq", "station_id", "requested_at"), with_time=True)
    delay = seconds_between("reading_time", "requested_at")
    out = r.select("seq", "station_id", "reading_time", "requested_at", delay.alias("delay_seconds"))
    return out.where(F.col("delay_seconds") > threshold_seconds)


def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station, dt) pairs delivered more than once, and how many distinct value sets they carried."""
    r = feed.readings(Inputs(spark, tables_dir).responses)
    out = r.groupBy("station_id", "dt").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("distinct_values"),
    )
    return out.where(F.col("deliveries") >= 2)


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, maximal runs of consecutive non-200 responses in seq order.

    A failed response belongs to the run that follows the station's latest
    earlier 200 response; that seq is found with a running max per
    (station, request day), carried across days, so no task holds a whole
    station.  Requests of one station are in seq order by time.
    """
    responses = Inputs(spark, tables_dir).responses.select("seq", "station_id", "requested_at", "status_code")
    ok_seq = F.when(F.col("status_code") == 200, F.col("seq"))
    marked = ordering.running_max(
        responses.withColumn("_ok_seq", ok_seq),
        ["station_id"], "seq", F.to_date("requested_at"), "_ok_seq", "_last_ok",
    )
    failed = marked.where(F.col("status_code") != 200).withColumn("_run", F.coalesce("_last_ok", F.lit(-1)))
    runs = failed.groupBy("station_id", "_run").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("responses"),
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        F.array_sort(F.collect_set("status_code")).alias("statuses"),
    )
    return runs.select("first_seq", "station_id", "last_seq", "responses", "started_at", "ended_at", "statuses")


def approx_daily_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact request count and an HLL-sketch estimate of distinct stations."""
    responses = Inputs(spark, tables_dir).responses
    out = responses.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.hll_sketch_estimate(F.hll_sketch_agg("station_id", SKETCH_LG_K)).alias("stations"),
    )
    return out


def ingest(spark: SparkSession, responses: DataFrame, table: store.KeyedTable) -> DataFrame:
    """Upsert the readings of ``responses`` into the keyed raw table; return the table.

    Creates the table if absent.  Per key, the reading with the highest seq
    wins, also against rows already stored.
    """
    rows = feed.raw_rows(feed.readings(responses))
    store.upsert(spark, rows, table, order="seq")
    return store.read_table(spark, table)


def ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses into a new keyed raw readings table; returns the table."""
    table = raw_table(new_output_path(spark, "raw_readings"))
    return ingest(spark, Inputs(spark, tables_dir).responses, table)


def feed_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table the feed implies (same rows as ingest, without writing)."""
    return feed.latest_raw(feed.readings(Inputs(spark, tables_dir).responses))


def reconcile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-by-key comparison of the feed's raw table with the merged load history."""
    inputs = Inputs(spark, tables_dir)
    a = feed.latest_raw(feed.readings(inputs.responses)).select(
        *RAW_KEY, F.struct(*VALUE_COLUMNS).alias("_fv"), F.lit(True).alias("in_feed")
    )
    b = inputs.current.select(
        *RAW_KEY, F.struct(*VALUE_COLUMNS).alias("_hv"), F.lit(True).alias("in_history")
    )
    j = a.join(b, list(RAW_KEY), "full_outer")
    in_feed = F.coalesce("in_feed", F.lit(False))
    in_hist = F.coalesce("in_history", F.lit(False))
    equal = F.when(in_feed & in_hist, F.col("_fv").eqNullSafe(F.col("_hv")))
    return j.select(*RAW_KEY, in_feed.alias("in_feed"), in_hist.alias("in_history"), equal.alias("values_equal"))


def rebuild_raw_from_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current raw table from the load history and the feed together.

    Per (station_id, timestamp_str) the most recent arrival wins: ``loaded_at``
    for a history row, ``requested_at`` for a feed reading; on equal times the
    feed wins, then the higher seq, then the greater value tuple.  ``source`` and ``arrived_at``
    tell where each row came from.
    """
    inputs = Inputs(spark, tables_dir)
    fr = feed.readings(inputs.responses, carry=("seq", "station_id", "requested_at"))
    parsed = fr.select(
        "station_id",
        timestamp_key(epoch_to_timestamp("dt")).alias("timestamp_str"),
        *VALUE_COLUMNS,
        F.col("requested_at").alias("arrived_at"),
        F.lit(1).alias("_rank"),
        "seq",
        F.lit("feed").alias("source"),
    )
    hist = inputs.current.select(
        *RAW_KEY, *VALUE_COLUMNS, F.col("loaded_at").alias("arrived_at"), F.lit(0).alias("_rank"),
        F.lit(None).cast("bigint").alias("seq"), F.lit("history").alias("source")
    )
    both = parsed.unionByName(hist)
    won = latest_per_key(both, RAW_KEY, ["arrived_at", "_rank", "seq"], [*VALUE_COLUMNS, "source"])
    return won.select(*RAW_KEY, *VALUE_COLUMNS, "source", "arrived_at")


def export_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the responses, export the raw table as CSV, and read the folder back."""
    table = ingest_responses(spark, tables_dir)
    path = new_output_path(spark, "raw_csv")
    csv_export.export_csv(table, path)
    return csv_export.read_csv(spark, path, RAW_READINGS)
