"""Keyed tables by name and version.

A registry is a small table in a store's folder.  It says, for each name and
version, where the table lies, what its key is and what it holds, so a job
needs nothing but the store's folder to open or refresh a table that another
job made.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.sources import store

ENTRY = "name string, version int, path string, primary_key array<string>, description string, columns string, partition string"


class Registry:
    """The tables of the store in folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._entries = store.KeyedTable(
            f"{self.root}/registry", T.DataType.fromDDL(ENTRY), ("name", "version"), description="Tables of this store"
        )

    def tables(self) -> DataFrame:
        """One row per registered table."""
        store.ensure_table(self.spark, self._entries)
        return store.read_table(self.spark, self._entries)

    def create(
        self, name: str, version: int, schema: T.StructType, key: tuple[str, ...], description: str, partition: str = "'all'"
    ) -> store.KeyedTable:
        """Register an empty table if the name has no such version yet, and open it.

        A registered table keeps its key, columns and description.
        """
        if not self._find(name, version):
            if not key or not description:
                raise ValueError("a table needs a key and a description")
            path = f"{self.root}/{name}/{version}"
            row = (name, version, path, list(key), description, schema.json(), partition)
            store.ensure_table(self.spark, store.KeyedTable(path, schema, key))
            store.upsert(self.spark, self.spark.createDataFrame([row], ENTRY), self._entries)
        return self.open(name, version)

    def open(self, name: str, version: int) -> store.KeyedTable:
        """The registered table, as it was created."""
        found = self._find(name, version)
        if not found:
            raise KeyError(f"no table {name!r} of version {version} in {self.root}")
        entry = found[0]
        schema = T.StructType.fromJson(json.loads(entry["columns"]))
        return store.KeyedTable(
            entry["path"], schema, tuple(entry["primary_key"]), partition=entry["partition"], description=entry["description"]
        )

    def _find(self, name: str, version: int) -> list:
        return self.tables().where((F.col("name") == name) & (F.col("version") == version)).collect()
