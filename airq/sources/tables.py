"""Declared-schema readers for the input tables.

A table is read with the schema declared in :mod:`airq.schemas`, never an
inferred one.  Because Spark silently fills a declared column that the files
lack with NULL, :func:`read_table` first compares the declaration with the
schema stored in the files and fails loudly on a missing or mistyped column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airq.operators.cleaning import normalize_names
from airq.schemas import TABLE_SCHEMAS

# Stored types that may be read as the declared type without loss.
_COMPATIBLE = {
    (T.TimestampType, T.TimestampNTZType),
    (T.TimestampNTZType, T.TimestampType),
    (T.IntegerType, T.LongType),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of input table ``name`` under ``base_dir`` (one parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, where: str = "") -> None:
    """Raise if a declared column is missing from ``stored`` or has another type."""
    fields = {f.name: f.dataType for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in fields]
    if missing:
        raise ValueError(f"declared columns missing from {where or 'table'}: {missing}")
    wrong = [
        (f.name, fields[f.name].simpleString(), f.dataType.simpleString())
        for f in declared.fields
        if fields[f.name] != f.dataType
        and (type(fields[f.name]), type(f.dataType)) not in _COMPATIBLE
    ]
    if wrong:
        raise ValueError(f"columns of {where or 'table'} have other types than declared: {wrong}")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Full scan of a stored table with its declared schema.

    The stored schema comes from the file footers (no data is sampled); the
    returned DataFrame is read with ``schema`` so column order and types are
    exactly the declared ones.  Stored names may differ from the declared ones
    in case and surrounding blanks; names that thereby collide are an error.
    """
    stored = spark.read.format(fmt).load(path)
    named = normalize_names(stored)
    check_schema(named.schema, schema, path)
    if named.columns != stored.columns:
        return named.select(*[named[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.format(fmt).schema(schema).load(path)


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base_dir`` with its declared schema."""
    return read_table(spark, table_path(base_dir, name), TABLE_SCHEMAS[name])


def reading_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "reading_history")


def api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "api_responses")


def stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "stations")


def aqi_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "aqi_bands")
