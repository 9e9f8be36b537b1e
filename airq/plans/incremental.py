"""Features of new readings from stored state, without going through the old readings again.

A :class:`FeatureHistory` keeps the unscaled feature row of every distinct
reading, with a hash of its values, and the last AQI of every station and day.
New readings are compared with the hashes, take their change rate from the
reading before them, and are numbered on.  Old rows never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airq.operators import cleaning, ordering
from airq.operators import regression as reg
from airq.operators.feed import latest_raw, readings
from airq.plans import model
from airq.plans.common import Inputs
from airq.plans.features import FEATURE_COLUMNS, described_readings, load_fit, save_fit, scale_and_cap
from airq.plans.readings import with_change_rate
from airq.schemas import FEATURE_SOURCES, LABEL, RAW_KEY, VALUE_COLUMNS, schema_of
from airq.session import new_output_path
from airq.sources import store

ROWS = schema_of(
    "id BIGINT, station_id BIGINT, timestamp_str STRING, reading_time TIMESTAMP_NTZ, value_hash BIGINT, "
    + ", ".join(f"{c} DOUBLE" for c in (LABEL, *FEATURE_SOURCES))
)
DAYS = schema_of(f"station_id BIGINT, day DATE, reading_time TIMESTAMP_NTZ, {LABEL} DOUBLE")


class FeatureHistory:
    """The stored feature rows in folder ``path``; the AQI comes from ``bands``."""

    def __init__(self, spark: SparkSession, path: str, bands):
        self.spark, self.bands = spark, bands
        self._rows = store.KeyedTable(f"{path}/rows", ROWS, RAW_KEY, partition=store.key_period())
        self._days = store.KeyedTable(f"{path}/days", DAYS, ("station_id", "day"), order_type="timestamp_ntz")
        for table in (self._rows, self._days):
            store.ensure_table(spark, table)

    def rows(self) -> DataFrame:
        """All stored rows."""
        return store.read_table(self.spark, self._rows)

    def new_rows(self, raw: DataFrame) -> DataFrame:
        """Rows for those readings of ``raw`` that the history has neither under their key nor with their values.

        Of the stored rows only keys and hashes are read in full, and otherwise
        the days on which new readings fall.  Ids go on from the last stored one
        in order of time and station.
        """
        known = self.rows()
        fresh = cleaning.normalize_names(raw).select(*RAW_KEY, *VALUE_COLUMNS).join(known.select(*RAW_KEY), list(RAW_KEY), "left_anti")
        # Nulls don't count in a hash, so where they are is hashed too.
        values = F.xxhash64(*[F.col(c).isNull() for c in VALUE_COLUMNS], *VALUE_COLUMNS)
        fresh = cleaning.dedup_readings(fresh).withColumn("value_hash", values)
        fresh = fresh.join(known.select("station_id", "value_hash"), ["station_id", "value_hash"], "left_anti")
        path = new_output_path(self.spark, "new_readings")
        described_readings(fresh, self.bands).write.parquet(path)
        fresh = self.spark.read.parquet(path)

        rows = fresh.withColumn("_new", F.lit(True)).unionByName(self._before(fresh), allowMissingColumns=True)
        changed = with_change_rate(rows).where("_new").drop("_new")
        last = known.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        numbered = ordering.global_row_number(changed, ["reading_time", "station_id"], "id").withColumn("id", F.col("id") + last)
        return numbered.select(*[F.col(f.name).cast(f.dataType) for f in ROWS.fields])

    def _before(self, fresh: DataFrame) -> DataFrame:
        """Time and AQI of the stored readings that may come right before one of ``fresh``."""
        columns = ["station_id", "reading_time", LABEL]
        day = F.to_date("reading_time")
        touched = fresh.select("station_id", day.alias("day")).distinct()
        months = [r[0] for r in fresh.select(self._rows.part_expr()).distinct().collect()]
        same_day = store.read_table_parts(self.spark, self._rows, months).select(*columns, day.alias("day"))
        same_day = same_day.join(touched, ["station_id", "day"], "left_semi").select(*columns)
        ends = store.read_table(self.spark, self._days).select("station_id", "day", F.struct("reading_time", LABEL).alias("end"))
        marked = ends.unionByName(touched, allowMissingColumns=True)
        # Within a day the mark comes first, so it sees the ends of earlier days alone.
        earlier = Window.partitionBy("station_id").orderBy("day", F.col("end").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
        marked = marked.withColumn("before", F.last("end", True).over(earlier)).where("end is null and before is not null")
        return same_day.union(marked.select("station_id", "before.*")).distinct()

    def add(self, raw: DataFrame) -> None:
        """Store the rows of new readings.  A stop in between is made good by adding them again."""
        new = self.new_rows(raw)
        ends = new.select("station_id", F.to_date("reading_time").alias("day"), "reading_time", LABEL)
        store.upsert(self.spark, ends, self._days, order="reading_time")
        store.upsert(self.spark, new, self._rows)


def fit_model(history: FeatureHistory, path: str) -> None:
    """Fit scaling, caps and the AQI model on the stored rows, and keep all three in folder ``path``."""
    features, fit = scale_and_cap(history.rows())
    save_fit(history.spark, fit, f"{path}/scaling")
    coefs = model.fitted(model.split(features.select(*FEATURE_COLUMNS)))
    reg.coefficients_frame(history.spark, coefs).coalesce(1).write.parquet(f"{path}/coefficients")


def scaled_new_rows(history: FeatureHistory, raw: DataFrame, path: str) -> DataFrame:
    """Feature rows of new readings under the scaling and caps kept in ``path``."""
    scaled, _ = scale_and_cap(history.new_rows(raw), load_fit(history.spark, f"{path}/scaling"))
    return scaled.select("id", *RAW_KEY, *FEATURE_COLUMNS[1:])


def scored_new_rows(history: FeatureHistory, raw: DataFrame, path: str) -> DataFrame:
    """Predicted AQI of new readings under the model kept in ``path``."""
    stored = {r["term"]: r["coefficient"] for r in history.spark.read.parquet(f"{path}/coefficients").collect()}
    scored = reg.predict(model.complete(scaled_new_rows(history, raw, path)), stored)
    return scored.select("id", *RAW_KEY, LABEL, "prediction")


def _fitted_on_history(spark: SparkSession, tables_dir: str) -> tuple[FeatureHistory, DataFrame, str]:
    """A history and model of the loaded readings, and what the feed has delivered."""
    inputs, path = Inputs(spark, tables_dir), new_output_path(spark, "feature_history")
    history = FeatureHistory(spark, path, inputs.bands)
    history.add(inputs.current)
    fit_model(history, path)
    return history, latest_raw(readings(inputs.responses)), path


def apply_fitted_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of feed readings that were never loaded, scaled and capped as fitted on the loaded ones."""
    return scaled_new_rows(*_fitted_on_history(spark, tables_dir))


def score_new_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted AQI of feed readings that were never loaded, by the model fitted on the loaded ones."""
    return scored_new_rows(*_fitted_on_history(spark, tables_dir))


def append_features(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """The unscaled feature rows of readings before ``cutoff``, with those of later ones appended.

    They equal the rows made from all readings at once.
    """
    inputs = Inputs(spark, tables_dir)
    history = FeatureHistory(spark, new_output_path(spark, "feature_history"), inputs.bands)
    history.add(inputs.current.where(F.col("timestamp_str") < cutoff))
    history.add(inputs.current.where(F.col("timestamp_str") >= cutoff))
    return history.rows().drop("value_hash")
