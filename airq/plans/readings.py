"""Jobs over the stored readings: merge, typing, keys, AQI and per-reading features.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  "Current
readings" are the load history reduced to one row per station and reading time
(:func:`merge_reading_history`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.aqi import BANDED_POLLUTANTS, BandTable, band_id, dominant, scheme_aqi, with_sub_indices
from airq.functions.numeric import fill_missing, log1p_guarded, round_half_even
from airq.functions.timefns import normalize_key, parse_key, time_parts, timestamp_key
from airq.operators import cleaning, ordering, scaling
from airq.plans.common import Inputs, banded_values, with_aqi, with_reading_time
from airq.schemas import CONCENTRATIONS, RAW_KEY, READING_HISTORY, VALUE_COLUMNS
from airq.session import new_output_path
from airq.sources import store

QUANTILE_PROBS = (0.01, 0.5, 0.99)


def merge_reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load history merged into a new keyed table (latest load per normalized key wins)."""
    table = merged_table(new_output_path(spark, "merged_history"))
    return store_merged(spark, Inputs(spark, tables_dir).current, table)


def merged_table(path: str) -> store.KeyedTable:
    """The merged raw table at ``path``, one row per station and reading time."""
    return store.KeyedTable(
        path=path, schema=READING_HISTORY, key=RAW_KEY, order_type="timestamp_ntz", partition=store.key_period()
    )


def store_merged(spark: SparkSession, loads: DataFrame, table: store.KeyedTable) -> DataFrame:
    """Upsert ``loads`` into the merged table, where the latest load wins; return the table."""
    store.upsert(spark, loads, table, order="loaded_at")
    return store.read_table(spark, table)


def read_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full scan of the stored load history with its declared schema, values as stored."""
    return Inputs(spark, tables_dir).history


def cast_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row typed: bigint rating, double concentrations, NaN as NULL."""
    typed = cleaning.cast_readings(Inputs(spark, tables_dir).history)
    return typed.select("station_id", "timestamp_str", "aqi_index", "loaded_at", *CONCENTRATIONS)


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows under trimmed, lower-case column names (collisions fail)."""
    return cleaning.normalize_names(Inputs(spark, tables_dir).history)


def parse_timestamp_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored key parsed, in either form, with its full-form rewrite."""
    keys = Inputs(spark, tables_dir).history.select("timestamp_str").distinct()
    parsed = keys.withColumn("reading_time", parse_key("timestamp_str"))
    return parsed.select(
        "timestamp_str",
        "reading_time",
        timestamp_key("reading_time").alias("normalized_key"),
        F.col("reading_time").isNotNull().alias("valid"),
    )


def time_parts_of_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, day of month and month of each current reading."""
    df = Inputs(spark, tables_dir).current_with_time()
    parts = time_parts("reading_time")
    return df.select(*RAW_KEY, *[e.alias(n) for n, e in parts.items()])


def log_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + x) of no, so2 and nh3 for each current reading; NULL at or below -1."""
    df = Inputs(spark, tables_dir).current
    return df.select(*RAW_KEY, *[log1p_guarded(c).alias(f"{c}_log") for c in ("no", "so2", "nh3")])


def aqi_per_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall AQI of each current reading (largest sub-index, two decimals)."""
    inputs = Inputs(spark, tables_dir)
    return with_aqi(inputs.current, inputs.bands).select(*RAW_KEY, "calculated_aqi")


def sub_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded sub-index of each banded pollutant of each current reading (six rows per reading)."""
    inputs = Inputs(spark, tables_dir)
    if not isinstance(inputs.bands, BandTable):
        return banded_values(inputs.current, inputs.bands).select(*RAW_KEY, "pollutant", "sub_index")
    df = with_sub_indices(inputs.current, inputs.bands)
    pairs = ", ".join(f"'{p}', `_si_{p}`" for p in BANDED_POLLUTANTS)
    return df.selectExpr(
        *RAW_KEY, f"stack({len(BANDED_POLLUTANTS)}, {pairs}) as (pollutant, sub_index)"
    )


def band_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheme-1 band holding each banded concentration of each current reading."""
    inputs = Inputs(spark, tables_dir)
    if not isinstance(inputs.bands, BandTable):
        return banded_values(inputs.current, inputs.bands).drop("sub_index")
    scheme = inputs.bands.scheme(1)
    df = inputs.current.withColumns({f"_band_{p}": band_id(p, scheme.get(p, [])) for p in BANDED_POLLUTANTS})
    triples = ", ".join(f"'{p}', `{p}`, `_band_{p}`" for p in BANDED_POLLUTANTS)
    return df.selectExpr(
        *RAW_KEY, f"stack({len(BANDED_POLLUTANTS)}, {triples}) as (pollutant, concentration, band_id)"
    )


def dominant_pollutant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pollutant whose sub-index sets each reading's AQI, with that sub-index."""
    inputs = Inputs(spark, tables_dir)
    df = with_sub_indices(inputs.current, inputs.compiled_bands)
    pollutant, top = dominant(df.columns, inputs.compiled_bands)
    out = df.select(*RAW_KEY, pollutant.alias("pollutant"), top.alias("sub_index"))
    return out.where(F.col("sub_index").isNotNull())


def aqi_by_station_scheme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AQI of each current reading under its station's band scheme (default scheme when unknown)."""
    inputs = Inputs(spark, tables_dir)
    known = inputs.compiled_bands.schemes
    stations = inputs.stations.select(
        "station_id",
        F.when(F.col("scheme_id").isin(known), F.col("scheme_id")).otherwise(F.lit(1)).alias("_scheme"),
    )
    df = inputs.current.join(stations, "station_id", "left")
    scheme = F.coalesce(F.col("_scheme"), F.lit(1)).cast("int")
    df = df.withColumn("scheme_id", scheme)
    return df.select(
        *RAW_KEY, "scheme_id", scheme_aqi(df.columns, inputs.compiled_bands, "scheme_id").alias("calculated_aqi")
    )


def column_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, maximum and non-NULL count of each concentration over current readings."""
    return scaling.column_ranges(Inputs(spark, tables_dir).current, CONCENTRATIONS)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each concentration of the current readings scaled to [0, 1] by its own range."""
    df = merge_reading_history(spark, tables_dir).select(*RAW_KEY, *CONCENTRATIONS)
    ranges = scaling.fit_ranges(df, CONCENTRATIONS)
    return scaling.minmax_scale(df, CONCENTRATIONS, ranges)


def column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 1%, 50% and 99% quantiles of each concentration over current readings."""
    df = merge_reading_history(spark, tables_dir).select(*CONCENTRATIONS)
    qs = scaling.exact_quantiles(df, CONCENTRATIONS, QUANTILE_PROBS)
    rows = [(c, *qs[c]) for c in CONCENTRATIONS]
    return spark.createDataFrame(rows, "column_name string, q01 double, q50 double, q99 double")


def approx_column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 1%, 50%, 99% quantiles and exact non-NULL counts, in one aggregate."""
    df = Inputs(spark, tables_dir).current
    aggs = []
    for c in CONCENTRATIONS:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.percentile_approx(c, list(QUANTILE_PROBS), 10_000).alias(f"{c}__q"),
        ]
    row = df.agg(*aggs)
    entries = ", ".join(
        f"'{c}', `{c}__n`, `{c}__q`[0], `{c}__q`[1], `{c}__q`[2]" for c in CONCENTRATIONS
    )
    return row.selectExpr(f"stack({len(CONCENTRATIONS)}, {entries}) as (column_name, non_null, q01, q50, q99)")


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings without repeats of the same station's values, earliest time kept."""
    return cleaning.dedup_readings(Inputs(spark, tables_dir).current)


def sequential_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids 1..n over deduplicated readings in (time, station) order."""
    deduped = with_reading_time(cleaning.dedup_readings(Inputs(spark, tables_dir).current))
    numbered = ordering.global_row_number(deduped, ["reading_time", "station_id"], "id")
    return numbered.select("id", *RAW_KEY)


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings in (time, station) order with their 1-based position."""
    df = Inputs(spark, tables_dir).current_with_time()
    return ordering.sort_by_time(df, "reading_time").select("position", *RAW_KEY)


def with_change_rate(df: DataFrame, aqi_col: str = "calculated_aqi", name: str = "aqi_change_rate") -> DataFrame:
    """Per station, this AQI minus the previous reading's, rounded; 0 when either is missing.

    ``df`` needs ``station_id``, ``reading_time`` and the AQI column.  The
    previous reading is found per (station, week) with a carry across weeks, so
    a busy station does not put all of its rows in one task.
    """
    week = F.trunc(F.to_date("reading_time"), "week")
    prev = ordering.previous_values(
        df, ["station_id"], "reading_time", week, [aqi_col], prefix="_prev_", full_buckets=True
    )
    change = round_half_even(fill_missing(F.col(aqi_col) - F.col(f"_prev_{aqi_col}")), 2)
    return prev.withColumn(name, change).drop(f"_prev_{aqi_col}")


def aqi_change_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AQI of each distinct reading and its change from the station's previous one."""
    inputs = Inputs(spark, tables_dir)
    deduped = cleaning.dedup_readings(inputs.current)
    df = with_aqi(with_reading_time(deduped), inputs.bands)
    return with_change_rate(df).select(*RAW_KEY, "calculated_aqi", "aqi_change_rate")


def missing_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and value column, the stored rows, NULLs and NaNs."""
    df = Inputs(spark, tables_dir).history
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in VALUE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        nan = F.lit(False) if c == "aqi_index" else F.isnan(F.col(c))
        aggs.append(F.count_if(nan).alias(f"{c}__nans"))
    per_station = df.groupBy("station_id").agg(*aggs)
    entries = ", ".join(f"'{c}', `{c}__nulls`, `{c}__nans`" for c in VALUE_COLUMNS)
    return per_station.selectExpr(
        "station_id", f"stack({len(VALUE_COLUMNS)}, {entries}) as (column_name, nulls, nans)", "rows"
    ).select("station_id", "column_name", "rows", "nulls", "nans")


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys loaded more than once: loads, distinct versions, load times, and latest-load ties."""
    df = cleaning.cast_readings(Inputs(spark, tables_dir).history).withColumn(
        "timestamp_str", normalize_key("timestamp_str")
    )
    values = F.struct(*VALUE_COLUMNS)
    per_key = df.groupBy(*RAW_KEY).agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct(values).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("loads") > 1)
    per_load = df.groupBy(*RAW_KEY, "loaded_at").agg(F.count_distinct(values).alias("_nv"))
    latest = per_load.groupBy(*RAW_KEY).agg(F.max_by("_nv", "loaded_at").alias("_latest_versions"))
    out = per_key.join(latest, list(RAW_KEY), "left")
    return out.select(
        *RAW_KEY,
        "loads",
        "versions",
        "first_loaded_at",
        "last_loaded_at",
        (F.col("versions") > 1).alias("changed"),
        (F.col("_latest_versions") > 1).alias("tied_latest"),
    )
