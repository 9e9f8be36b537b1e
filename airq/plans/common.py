"""Inputs shared by the jobs: the current readings and their AQI."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.functions.aqi import BANDED_POLLUTANTS, DEFAULT_SCHEME, MAX_BAND_ROWS, BandTable, bands_from_table, with_overall_aqi
from airq.functions.numeric import round_half_even
from airq.functions.timefns import parse_key
from airq.operators.bands import match_bands
from airq.operators.cleaning import merge_history
from airq.schemas import RAW_KEY
from airq.sources import tables


class Inputs:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def history(self) -> DataFrame:
        return tables.reading_history(self.spark, self.tables_dir)

    @cached_property
    def responses(self) -> DataFrame:
        return tables.api_responses(self.spark, self.tables_dir)

    @cached_property
    def stations(self) -> DataFrame:
        return tables.stations(self.spark, self.tables_dir)

    @cached_property
    def bands_table(self) -> DataFrame:
        return tables.aqi_bands(self.spark, self.tables_dir)

    @cached_property
    def bands(self) -> BandTable | DataFrame:
        """The bands, to compile into expressions, or the table itself where it is too large for that."""
        return bands_from_table(self.bands_table) or self.bands_table

    @property
    def compiled_bands(self) -> BandTable:
        """The bands for jobs that need them as expressions; a table too large for that is an error."""
        if not isinstance(self.bands, BandTable):
            raise ValueError(f"this job takes at most {MAX_BAND_ROWS} bands")
        return self.bands

    @cached_property
    def current(self) -> DataFrame:
        """The current raw table: one row per (station_id, full-form key), latest load winning."""
        return merge_history(self.history)

    def current_with_time(self) -> DataFrame:
        return with_reading_time(self.current)

    def current_with_aqi(self) -> DataFrame:
        """Current readings with ``reading_time`` and ``calculated_aqi``."""
        return with_aqi(with_reading_time(self.current), self.bands)


def with_reading_time(df: DataFrame, key_col: str = "timestamp_str") -> DataFrame:
    """Add ``reading_time`` parsed from the (normalized) key."""
    return df.withColumn("reading_time", parse_key(key_col))


def banded_values(df: DataFrame, bands: DataFrame) -> DataFrame:
    """The band and sub-index of each banded pollutant of each reading, from a large band table."""
    pairs = ", ".join(f"'{p}', `{p}`" for p in BANDED_POLLUTANTS)
    values = df.selectExpr(*RAW_KEY, f"stack({len(BANDED_POLLUTANTS)}, {pairs}) as (pollutant, concentration)")
    return match_bands(values, bands.where(F.col("scheme_id") == DEFAULT_SCHEME), RAW_KEY)


def with_aqi(df: DataFrame, bands: BandTable | DataFrame, name: str = "calculated_aqi") -> DataFrame:
    """Add the overall AQI of each reading under the default scheme."""
    if isinstance(bands, BandTable):
        return with_overall_aqi(df, bands, name)
    aqi = banded_values(df, bands).groupBy(*RAW_KEY).agg(round_half_even(F.max("sub_index"), 2).alias(name))
    return df.join(aqi, list(RAW_KEY))


def day_of(ts: str = "reading_time"):
    """UTC date of a zone-less timestamp."""
    return F.to_date(F.col(ts))
