"""The model feature table and the jobs around it.

Building features turns current readings into one row per distinct reading:

1. normalize column names, drop repeats of a station's values (earliest kept);
2. AQI per reading, change from the station's previous reading;
3. ln(1 + x) of no, so2, nh3; hour, day of month and month;
4. ids 1..n in (time, station) order;
5. min-max scale ten features over all rows;
6. cap three skewed scaled features at their 1% and 99% quantiles.

Steps 5 and 6 are fitted on the whole table, so one new reading can change
every row; :mod:`airq.plans.incremental` reuses stored fits instead so that
old rows stay put.  The fitted ranges and caps are small dictionaries (two
numbers per feature) that are applied as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.numeric import log1p_guarded
from airq.functions.timefns import time_parts
from airq.operators import cleaning, ordering, scaling
from airq.plans.common import Inputs, with_aqi, with_reading_time
from airq.plans.readings import with_change_rate
from airq.schemas import CAPPED_FEATURES, FEATURE_SOURCES, FEATURES, LABEL, RAW_KEY, SCALED_FEATURES
from airq.session import new_output_path
from airq.sources import csv_export, store

CAP_PROBS = (0.01, 0.99)
FEATURES_HELD = "One row per distinct reading: its AQI as label, and ten inputs for models, each between 0 and 1"
RAW_HELD = "Latest load of every reading, by station and UTC time"
UNSCALED_FEATURES = ("co", "no2", "o3", "no_log", "so2_log", "nh3_log", "calculated_aqi", "aqi_change_rate")
UNSCALED_TABLE_COLUMNS = (
    "id", "co", "no2", "o3", "hour", "day", "month", LABEL, "aqi_change_rate", "no_log", "so2_log", "nh3_log",
)
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]


@dataclass
class FeatureFit:
    """Fitted state of the feature job: scaler ranges and cap bounds."""

    ranges: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    caps: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)


def described_readings(deduped: DataFrame, bands) -> DataFrame:
    """Readings with time, AQI, logs and calendar parts: all that each reading tells by itself."""
    df = with_aqi(with_reading_time(deduped), bands)
    logs = {f"{c}_log": log1p_guarded(c) for c in ("no", "so2", "nh3")}
    return df.withColumns({**logs, **time_parts("reading_time")})


def distinct_readings(raw_current: DataFrame, bands) -> DataFrame:
    """Distinct readings with AQI, logs and calendar parts: steps 1-3 without the change rate."""
    return described_readings(cleaning.dedup_readings(cleaning.normalize_names(raw_current)), bands)


def unscaled_features(raw_current: DataFrame, bands) -> DataFrame:
    """Distinct readings with AQI, change rate, logs and calendar parts (steps 1-3)."""
    return with_change_rate(distinct_readings(raw_current, bands))


def numbered_features(raw_current: DataFrame, bands) -> DataFrame:
    """Steps 1-4: id, station and key, label and the ten unscaled features."""
    # Numbering shuffles and stores its rows, so columns that no feature needs go before it.
    df = unscaled_features(raw_current, bands).select(*RAW_KEY, "reading_time", LABEL, *FEATURE_SOURCES)
    numbered = ordering.global_row_number(df, ["reading_time", "station_id"], "id")
    return numbered.select("id", *df.columns)


def scale_and_cap(
    base: DataFrame, fit: FeatureFit | None = None, cap: bool = True, approx: bool = False
) -> tuple[DataFrame, FeatureFit]:
    """Steps 5-6 with given or freshly fitted ranges and caps."""
    fit = fit or FeatureFit()
    if not fit.ranges:
        fit.ranges = scaling.fit_ranges(base, FEATURE_SOURCES)
    scaled = scaling.minmax_scale(base, FEATURE_SOURCES, fit.ranges)
    if not cap:
        return scaled, fit
    if not fit.caps:
        quantiles = (scaling.approx_quantiles if approx else scaling.exact_quantiles)(
            scaled, CAPPED_FEATURES, CAP_PROBS
        )
        fit.caps = {c: (q[0], q[1]) for c, q in quantiles.items()}
    return scaling.winsorize(scaled, fit.caps), fit


def feature_frame(
    spark: SparkSession, tables_dir: str, cap: bool = True, approx: bool = False
) -> tuple[DataFrame, FeatureFit]:
    """Feature rows with ``station_id`` and ``timestamp_str`` kept, and the fit used."""
    inputs = Inputs(spark, tables_dir)
    return scale_and_cap(numbered_features(inputs.current, inputs.bands), cap=cap, approx=approx)


def build_features_from(raw_current: DataFrame, bands) -> tuple[DataFrame, FeatureFit]:
    """The 12-column feature table from a current raw table."""
    df, fit = scale_and_cap(numbered_features(raw_current, bands))
    return df.select(*FEATURE_COLUMNS), fit


def feature_table(path: str) -> store.KeyedTable:
    """The keyed feature table at ``path``, partitioned by id ranges."""
    return store.KeyedTable(
        path=path,
        schema=FEATURES,
        key=("id",),
        order_type="bigint",
        partition=store.id_range("id"),
        description=FEATURES_HELD,
    )


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings to the 12-column feature table, written (overwritten) keyed by id."""
    inputs = Inputs(spark, tables_dir)
    features, _ = build_features_from(inputs.current, inputs.bands)
    table = feature_table(new_output_path(spark, "features"))
    store.overwrite(spark, features, table)
    return store.read_table(spark, table)


def unscaled_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature rows before scaling, for models that need none and for fitting the scaler anew.

    Ids are those of :func:`build_features`.  Nothing is filled or capped.
    """
    inputs = Inputs(spark, tables_dir)
    numbered = numbered_features(inputs.current, inputs.bands)
    kept = cleaning.drop_columns(numbered, [*RAW_KEY, "reading_time"])
    return cleaning.select_columns(kept, UNSCALED_TABLE_COLUMNS)


def winsorize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three skewed scaled features capped at their exact 1% and 99% quantiles."""
    df, _ = feature_frame(spark, tables_dir)
    return df.select("id", *CAPPED_FEATURES)


def approx_winsorize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three skewed scaled features capped at approximate 1% and 99% quantiles."""
    df, _ = feature_frame(spark, tables_dir, approx=True)
    return df.select("id", *CAPPED_FEATURES)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, label and the columns whose name contains ``_scaled``, in table order."""
    df, _ = feature_frame(spark, tables_dir)
    features = [c for c in df.columns if "_scaled" in c]
    return df.select("id", LABEL, *features)


def check_features(features: DataFrame, fit: FeatureFit) -> DataFrame:
    """One row per rule with the number of breaking rows and whether it passed."""
    n = features.count()
    in_range = F.col("id").between(1, n)
    scaled_bad = F.lit(False)
    for c in SCALED_FEATURES:
        scaled_bad = scaled_bad | (F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 1)))
    cap_bad = F.lit(False)
    for c in CAPPED_FEATURES:
        lo, hi = fit.caps.get(c, (None, None))
        if lo is not None and hi is not None:
            cap_bad = cap_bad | (F.col(c).isNotNull() & ((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))))
    aqi = F.col(LABEL)
    row = features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(in_range, F.col("id"))).alias("ids_in_range"),
        F.count_if(aqi.isNotNull() & ((aqi < 0) | (aqi > 500))).alias("aqi_range"),
        F.count_if(scaled_bad).alias("scaled_range"),
        F.count_if(cap_bad).alias("capped_order"),
        F.count_if(aqi.isNull()).alias("null_label"),
    )
    gap = F.lit(n) - F.col("ids_in_range") + (F.col("rows") - F.col("ids_in_range"))
    stacked = row.select(
        F.explode(
            F.array(
                F.struct(F.lit("id_gap_free").alias("rule"), gap.alias("violations")),
                F.struct(F.lit("aqi_range").alias("rule"), F.col("aqi_range").alias("violations")),
                F.struct(F.lit("scaled_range").alias("rule"), F.col("scaled_range").alias("violations")),
                F.struct(F.lit("capped_order").alias("rule"), F.col("capped_order").alias("violations")),
                F.struct(F.lit("null_label").alias("rule"), F.col("null_label").alias("violations")),
            )
        ).alias("_r")
    ).select("_r.*")
    passed = (F.col("rule") == "null_label") | (F.col("violations") == 0)
    return stacked.select("rule", F.col("violations").cast("bigint"), passed.alias("passed"))


def write_checked(spark: SparkSession, features: DataFrame, fit: FeatureFit, path: str) -> DataFrame:
    """Check the feature rules; write the table only when every rule except null_label holds."""
    checks = check_features(features, fit)
    failed = checks.where(~F.col("passed")).collect()
    if failed:
        raise ValueError(f"feature table breaks rules: {[(r['rule'], r['violations']) for r in failed]}")
    store.overwrite(spark, features.select(*FEATURE_COLUMNS), feature_table(path))
    return checks


def feature_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the built feature table rule by rule, writing it only if it passes."""
    features, fit = feature_frame(spark, tables_dir)
    features = features.select(*FEATURE_COLUMNS)
    checks = write_checked(spark, features, fit, new_output_path(spark, "checked_features"))
    return checks


def monthly_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per month of ``reading_time``, the range of each of ``features`` and the number of rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in features:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    monthly = df.groupBy(F.trunc(F.to_date("reading_time"), "month").alias("month")).agg(*aggs)
    entries = ", ".join(f"'{c}', cast(`{c}__min` as double), cast(`{c}__max` as double)" for c in features)
    return monthly.selectExpr("month", f"stack({len(features)}, {entries}) as (feature, min_value, max_value)", "rows")


def feature_range_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the range of each unscaled feature, showing how the scaler's inputs move.

    Only the change rate needs a station's readings in order.  Its ranges
    are found apart, so the other features are not shuffled for it.
    """
    inputs = Inputs(spark, tables_dir)
    own = [c for c in UNSCALED_FEATURES if c != "aqi_change_rate"]
    ranges = monthly_ranges(distinct_readings(inputs.current, inputs.bands), own)
    return ranges.union(monthly_ranges(unscaled_features(inputs.current, inputs.bands), ["aqi_change_rate"]))


def history_before(spark: SparkSession, tables_dir: str, cutoff: str) -> DataFrame:
    """Current raw table built from the loads made before ``cutoff``."""
    inputs = Inputs(spark, tables_dir)
    early = inputs.history.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return cleaning.merge_history(early)


def upsert_features(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Write the features of the early loads, then upsert the features of all loads on id.

    Rows of the new set replace stored rows with the same id; stored rows
    whose id is absent from the new set stay.
    """
    inputs = Inputs(spark, tables_dir)
    table = feature_table(new_output_path(spark, "features"))
    old, _ = build_features_from(history_before(spark, tables_dir, cutoff), inputs.bands)
    store.upsert(spark, old, table)
    new, _ = build_features_from(inputs.current, inputs.bands)
    store.upsert(spark, new, table)
    return store.read_table(spark, table)


def export_features_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the feature table as a CSV folder with a header and read it back."""
    inputs = Inputs(spark, tables_dir)
    features, _ = build_features_from(inputs.current, inputs.bands)
    path = new_output_path(spark, "features_csv")
    csv_export.export_csv(features, path)
    return csv_export.read_csv(spark, path, FEATURES)


# ---------------------------------------------------------------- fitted state

FIT_SCHEMA = "kind string, name string, low double, high double"


def save_fit(spark: SparkSession, fit: FeatureFit, path: str) -> None:
    """Store fitted ranges and caps as a small table."""
    def num(v):
        return None if v is None else float(v)

    rows = [("range", c, num(lo), num(hi)) for c, (lo, hi) in fit.ranges.items()]
    rows += [("cap", c, num(lo), num(hi)) for c, (lo, hi) in fit.caps.items()]
    spark.createDataFrame(rows, FIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_fit(spark: SparkSession, path: str) -> FeatureFit:
    """Read fitted ranges and caps back (a few rows per feature)."""
    fit = FeatureFit()
    for r in spark.read.schema(FIT_SCHEMA).parquet(path).collect():
        (fit.ranges if r["kind"] == "range" else fit.caps)[r["name"]] = (r["low"], r["high"])
    return fit
