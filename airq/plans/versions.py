"""A store of the raw and the feature tables, by name and version."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.operators.cleaning import merge_history
from airq.plans.common import Inputs
from airq.plans.features import FEATURES_HELD, RAW_HELD, build_features_from
from airq.schemas import FEATURES, LABEL, RAW_KEY, READING_HISTORY
from airq.session import new_output_path
from airq.sources import store
from airq.sources.registry import Registry

FIRST_LOADS_END = "2024-07-01 00:00:00"


def refresh_tables(registry: Registry, loads: DataFrame, bands) -> None:
    """Bring the raw table and both feature tables up to date with a load history.

    Tables that don't exist are created first.  Version 2 of the features takes
    the AQI from the stricter band scheme.  A refreshed row replaces the stored
    one of its key; keys that the refresh lacks stay.
    """
    current = merge_history(loads)
    raw = registry.create("raw_readings", 1, READING_HISTORY, RAW_KEY, RAW_HELD, store.key_period())
    store.upsert(registry.spark, current, raw)
    for version, scheme in ((1, 1), (2, 2)):
        held = f"{FEATURES_HELD} (band scheme {scheme})"
        table = registry.create("features", version, FEATURES, ("id",), held, store.id_range())
        features, _ = build_features_from(current, bands.with_default(scheme))
        store.upsert(registry.spark, features, table)


def describe_tables(registry: Registry) -> DataFrame:
    """One row per stored table: its key, what it holds, its rows and their mean AQI, if it has one."""
    described = []
    for entry in registry.tables().select("name", "version").collect():
        table = registry.open(entry["name"], entry["version"])
        mean = F.avg(LABEL) if LABEL in table.columns else F.lit(None).cast("double")
        counted = store.read_table(registry.spark, table).agg(F.count(F.lit(1)).alias("rows"), mean.alias("mean_aqi"))
        described.append(counted.select(F.lit(entry["name"]).alias("name"), F.lit(entry["version"]).alias("version"), "rows", "mean_aqi"))
    counts = functools.reduce(DataFrame.union, described)
    return registry.tables().join(counts, ["name", "version"]).select(
        "name", "version", "primary_key", "description", "rows", "mean_aqi"
    )


def publish_table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tables as of the early loads, refresh them with all loads, and list the store."""
    inputs = Inputs(spark, tables_dir)
    registry = Registry(spark, new_output_path(spark, "store"))
    early = inputs.history.where(F.col("loaded_at") < F.lit(FIRST_LOADS_END).cast("timestamp_ntz"))
    for loads in (early, inputs.history):
        refresh_tables(registry, loads, inputs.compiled_bands)
    return describe_tables(registry)
