"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers pass these schemas to Spark, and the JSON payload
of a feed response is parsed with :data:`PAYLOAD_BODIES` and :data:`PAYLOAD_ELEMENT`.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Concentration columns in raw-table order.
CONCENTRATIONS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
# The nine value columns of a reading: the feed's own rating, then the concentrations.
VALUE_COLUMNS = ("aqi_index",) + CONCENTRATIONS
# Key of the raw readings table.
RAW_KEY = ("station_id", "timestamp_str")


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def schema_of(spec: str) -> T.StructType:
    """A struct from ``"name TYPE, name TYPE, ..."`` with the simple types above.

    Built without a Spark session, so modules can declare schemas at import time.
    """
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()]))
    return T.StructType(fields)


_fields = schema_of


STATIONS = _fields(
    "station_id BIGINT, station_code STRING, city STRING, lat DOUBLE, lon DOUBLE, "
    "elevation_m DOUBLE, scheme_id INT, commissioned_at TIMESTAMP_NTZ, "
    "decommissioned_at TIMESTAMP_NTZ"
)

AQI_BANDS = _fields(
    "band_id BIGINT, scheme_id INT, pollutant STRING, low DOUBLE, high DOUBLE, "
    "aqi_low INT, aqi_high INT"
)

API_RESPONSES = _fields(
    "seq BIGINT, station_id BIGINT, requested_at TIMESTAMP_NTZ, status_code INT, body STRING"
)

READING_HISTORY = _fields(
    "station_id BIGINT, timestamp_str STRING, aqi_index BIGINT, co DOUBLE, no DOUBLE, "
    "no2 DOUBLE, o3 DOUBLE, so2 DOUBLE, pm2_5 DOUBLE, pm10 DOUBLE, nh3 DOUBLE, "
    "loaded_at TIMESTAMP_NTZ"
)

# The keyed raw readings table written by ingest.
RAW_READINGS = _fields(
    "station_id BIGINT, timestamp_str STRING, aqi_index BIGINT, co DOUBLE, no DOUBLE, "
    "no2 DOUBLE, o3 DOUBLE, so2 DOUBLE, pm2_5 DOUBLE, pm10 DOUBLE, nh3 DOUBLE"
)

# One element of the feed's "list" array.
COMPONENTS = T.StructType([T.StructField(c, T.DoubleType()) for c in CONCENTRATIONS])
PAYLOAD_ELEMENT = T.StructType(
    [
        T.StructField("dt", T.DoubleType()),
        T.StructField("main", T.StructType([T.StructField("aqi", T.DoubleType())])),
        T.StructField("components", COMPONENTS),
    ]
)
# Bodies with the elements of their list left as text.
PAYLOAD_BODIES = T.ArrayType(T.StructType([T.StructField("list", T.ArrayType(T.StringType()))]))

# Scaled model inputs in feature-table order.
FEATURE_SOURCES = (
    "co", "no_log", "no2", "o3", "so2_log", "nh3_log", "hour", "day", "month", "aqi_change_rate",
)
SCALED_FEATURES = tuple(f"{c}_scaled" for c in FEATURE_SOURCES)
LABEL = "calculated_aqi"
# The three skewed features whose outliers are capped.
CAPPED_FEATURES = ("no_log_scaled", "so2_log_scaled", "aqi_change_rate_scaled")

FEATURES = _fields(
    "id BIGINT, calculated_aqi DOUBLE, "
    + ", ".join(f"{c} DOUBLE" for c in SCALED_FEATURES)
)

TABLE_SCHEMAS = {
    "stations": STATIONS,
    "aqi_bands": AQI_BANDS,
    "api_responses": API_RESPONSES,
    "reading_history": READING_HISTORY,
}
