"""CSV export of a table to a folder of part files.

Every row is written once, each part file starts with a header line, NULL is
an empty field, and a field holding a comma or quote is quoted with doubled
quotes.  Doubles are written in Java's shortest round-trip form (``1.0E7``),
so reading the folder back with the same schema gives the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "", "emptyValue": '""'}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder at ``path``, replacing earlier output there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV folder back with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
