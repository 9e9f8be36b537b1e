"""Transforms over landed feed responses: classify, parse and flatten.

The body of a response is parsed exactly once per row.  Because a filter on a
parsed field would be pushed below the projection that parses it (and parse
again), readings are selected through a generator: each response yields an
array of zero or one reading structs, which ``inline`` expands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.functions.payload import element_columns, first_element, parse_body, parse_element, reject_reason
from airq.functions.timefns import epoch_to_timestamp, timestamp_key
from airq.operators.cleaning import keep_successful, latest_per_key
from airq.schemas import CONCENTRATIONS, RAW_KEY, VALUE_COLUMNS

READING_COLUMNS = ("dt", "aqi_index", *CONCENTRATIONS)


def classify(responses: DataFrame) -> DataFrame:
    """Add ``_reason``: why the response yields no reading (NULL for a reading).

    Only status-200 bodies are parsed.
    """
    status, body = F.col("status_code"), F.col("body")
    parsed = F.when(status == F.lit(200), parse_body(body))
    rows = responses.withColumn("_p", parsed).withColumn("_e", first_element(F.col("_p")))
    return rows.withColumn("_reason", reject_reason(status, body, F.col("_p"), F.col("_e"))).drop("_p", "_e")


def readings(responses: DataFrame, carry: tuple[str, ...] = ("seq", "station_id"), with_time: bool = False) -> DataFrame:
    """One typed row per response that yields a reading, from the first list element.

    ``carry`` columns of the response are kept in front.  With ``with_time``,
    ``reading_time`` (UTC time of dt) follows ``dt``.
    """
    ok = keep_successful(responses).withColumn("_p", parse_body("body")).withColumn("_e", first_element(F.col("_p")))
    fields = element_columns(F.col("_e"), with_time=with_time)
    reason = reject_reason(F.col("status_code"), F.col("body"), F.col("_p"), F.col("_e"))
    rec = F.struct(reason.alias("_reason"), *[e.alias(n) for n, e in fields.items()])
    chosen = F.filter(F.array(rec), lambda r: r["_reason"].isNull())
    return ok.select(*carry, F.inline(chosen)).drop("_reason")


def all_elements(responses: DataFrame, carry: tuple[str, ...] = ("seq", "station_id")) -> DataFrame:
    """One typed row per list element with a dt, with its 0-based ``position``."""
    ok = keep_successful(responses).withColumn("_p", parse_body("body"))
    exploded = ok.select(*carry, F.posexplode("_p.list").alias("position", "_text"))
    exploded = exploded.withColumn("_e", parse_element(F.col("_text")))
    fields = element_columns(F.col("_e"), with_time=True)
    out = exploded.select(*carry, F.col("position").cast("int").alias("position"), *[e.alias(n) for n, e in fields.items()])
    return out.where(F.col("dt").isNotNull())


def raw_rows(parsed_readings: DataFrame) -> DataFrame:
    """Readings shaped as raw-table rows (key from dt), keeping ``seq`` for ordering."""
    key = timestamp_key(epoch_to_timestamp("dt"))
    return parsed_readings.select(
        "station_id", key.alias("timestamp_str"), *VALUE_COLUMNS, "seq"
    )


def latest_raw(parsed_readings: DataFrame) -> DataFrame:
    """One raw row per (station_id, timestamp_str): the reading with the highest seq."""
    rows = raw_rows(parsed_readings)
    return latest_per_key(rows, RAW_KEY, ["seq"], VALUE_COLUMNS).select(*RAW_KEY, *VALUE_COLUMNS)
