"""Percentiles of the trailing year, from a stored sketch of every month.

Air-quality limits often hold for twelve months.  Each month of a station is
summed up once per pollutant, as a count and a quantile sketch that can be
merged with others.  New loads change few months, so a refresh reads and sums
up only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.functions.timefns import parse_key
from airq.operators.cleaning import merge_history
from airq.plans.common import Inputs
from airq.plans.readings import merged_table
from airq.schemas import CONCENTRATIONS, schema_of
from airq.session import new_output_path
from airq.sources import store

MONTHS = 12
SKETCH_K = 2000  # ranks are then right to about 0.2% of the values
SUMMARY = T.StructType(
    [*schema_of("station_id BIGINT, month DATE, pollutant STRING, non_null BIGINT").fields, T.StructField("sketch", T.BinaryType())]
)


def summarize_months(readings: DataFrame) -> DataFrame:
    """Count and sketch of each pollutant by station and month; a month without a value has no sketch."""
    entries = ", ".join(f"'{c}', {c}" for c in CONCENTRATIONS)
    month = F.trunc(F.to_date(parse_key("timestamp_str")), "month")
    values = readings.select("station_id", month.alias("month"), F.expr(f"stack({len(CONCENTRATIONS)}, {entries}) as (pollutant, value)"))
    counted = values.groupBy("station_id", "month", "pollutant").agg(
        F.count("value").alias("non_null"), F.kll_sketch_agg_double("value", SKETCH_K).alias("sketch")
    )
    return counted.where("month is not null").withColumn("sketch", F.when(F.col("non_null") > 0, F.col("sketch")))


class MonthlySummaries:
    """The merged readings and their monthly summaries, stored in folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._readings = merged_table(f"{path}/readings")
        self._summaries = store.KeyedTable(
            f"{path}/summaries", SUMMARY, ("station_id", "month", "pollutant"), partition=store.key_period("month")
        )

    def refresh(self, loads: DataFrame) -> None:
        """Merge new loads into the readings and sum up the months that they touch."""
        path = new_output_path(self.spark, "loads")
        merge_history(loads).write.parquet(path)
        new = self.spark.read.parquet(path)
        store.upsert(self.spark, new, self._readings, order="loaded_at")
        months = [r[0] for r in new.select(self._readings.part_expr()).distinct().collect()]
        touched = store.read_table_parts(self.spark, self._readings, months)
        store.upsert(self.spark, summarize_months(touched), self._summaries)

    def trailing_year(self) -> DataFrame:
        """Median and 98th percentile of each month and the eleven before it, for months with a reading."""
        months = store.read_table(self.spark, self._summaries)
        ahead = F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1))).alias("ahead")
        spread = months.select("*", ahead).withColumn("month", F.add_months("month", F.col("ahead")).cast("date"))
        merged = spread.groupBy("station_id", "month", "pollutant").agg(
            F.min("ahead").alias("ahead"), F.sum("non_null").alias("non_null"), F.kll_merge_agg_double("sketch").alias("sketch")
        )

        def quantile(p: float):
            return F.when(F.col("non_null") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))

        return merged.where("ahead = 0").select(
            "station_id", "month", "pollutant", "non_null", quantile(0.5).alias("median"), quantile(0.98).alias("p98")
        )


def trailing_year_percentiles(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Trailing-year percentiles from the loads before ``cutoff``, refreshed with the later ones."""
    history = Inputs(spark, tables_dir).history
    summaries = MonthlySummaries(spark, new_output_path(spark, "monthly_summaries"))
    early = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    summaries.refresh(history.where(early))
    summaries.refresh(history.where(~early))
    return summaries.trailing_year()
