"""Keyed tables on parquet, with upserts that a stop can't damage.

A table is a folder of change sets and a log.  Each upsert writes one new
change set, reduced to one row per key, and then one log entry that lists the
valid sets.  Files are never changed in place: a write that is stopped midway
leaves a set that no entry lists, and readers keep seeing the table as it was.
Reading takes the winning row per key over the listed sets.

When several sets of like size have gathered they are merged into one, so a
small upsert rewrites no old data and a read never meets many sets.  Merged
sets stay on disk for readers that still use them.

One writer per table at a time is assumed.  Where Delta Lake or Apache Iceberg
is installed, its ``MERGE`` can take this module's place.
"""

from __future__ import annotations

import functools
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from airq.operators.cleaning import latest_per_key
from airq.schemas import schema_of

ORDER_COL = "_order"  # decides between rows of one key: the greatest wins
PART_COL = "_part"  # partition, derived from the key

MERGE_SETS = 8  # change sets of one size class that are merged into the next
FULL_CLASS = 3  # size class of a whole table written at once
LOG_SCHEMA = "entry bigint, sets array<struct<name: string, size_class: int>>"


@dataclass(frozen=True)
class KeyedTable:
    """Where a keyed table lives and how it is keyed and partitioned.

    ``partition`` is a SQL expression over the key columns.
    """

    path: str
    schema: T.StructType
    key: tuple[str, ...]
    order_type: str = "bigint"
    partition: str = "'all'"
    description: str = ""

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.key]

    @property
    def stored_schema(self) -> T.StructType:
        order = schema_of(f"{ORDER_COL} {self.order_type}").fields[0]
        return T.StructType([*self.schema.fields, order, T.StructField(PART_COL, T.StringType())])

    def part_expr(self) -> Column:
        return F.expr(self.partition).cast("string")


@dataclass(frozen=True)
class _State:
    """The latest log entry: its number and the valid change sets, oldest first."""

    entry: int
    sets: tuple[tuple[str, int], ...]


def _state(spark: SparkSession, table: KeyedTable) -> _State | None:
    """The state of the table, or None if it doesn't exist."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{table.path}/log")
    except AnalysisException:
        return None
    last = log.agg(F.max(F.struct("entry", "sets"))).first()[0]
    return None if last is None else _State(last["entry"], tuple((s["name"], s["size_class"]) for s in last["sets"]))


def _record(spark: SparkSession, table: KeyedTable, state: _State) -> None:
    """Make ``state`` the table's latest.  One file appears in the log, at once or not at all."""
    row = spark.createDataFrame([(state.entry, list(state.sets))], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{table.path}/log")


def _write_set(rows: DataFrame, table: KeyedTable) -> str:
    """Write rows (one per key) as a new change set and return its name.

    The rebalance hint lets adaptive execution split a large partition over
    several writers and merge small ones, instead of one task per partition.
    """
    name = uuid.uuid4().hex
    placed = rows.select(*table.columns, ORDER_COL).withColumn(PART_COL, table.part_expr())
    placed.hint("rebalance", PART_COL).write.partitionBy(PART_COL).parquet(f"{table.path}/sets/{name}")
    return name


def _read_sets(spark: SparkSession, table: KeyedTable, names: list[str]) -> DataFrame:
    """The winning row per key over some change sets."""
    sets = [spark.read.schema(table.stored_schema).parquet(f"{table.path}/sets/{name}") for name in names]
    if len(sets) == 1:
        return sets[0]
    # The partition follows from the key, so grouping by it too lets filters on it reach the scans.
    key = [*table.key, PART_COL]
    won = latest_per_key(functools.reduce(DataFrame.union, sets), key, [ORDER_COL], table.value_columns)
    return won.select(*table.stored_schema.fieldNames())


def ensure_table(spark: SparkSession, table: KeyedTable) -> None:
    """Create the table without rows if it does not exist yet; idempotent."""
    if _state(spark, table) is None:
        _record(spark, table, _State(0, ()))


def read_stored(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """All stored columns, hidden ones included."""
    state = _state(spark, table)
    if state is None:
        raise ValueError(f"no table at {table.path}")
    if not state.sets:
        return spark.createDataFrame([], table.stored_schema)
    return _read_sets(spark, table, [name for name, _ in state.sets])


def read_table(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The visible columns of a keyed table."""
    return read_stored(spark, table).select(*table.columns)


def read_table_parts(spark: SparkSession, table: KeyedTable, parts: list[str]) -> DataFrame:
    """The visible columns of some partitions; no others are read."""
    return read_stored(spark, table).where(F.col(PART_COL).isin(parts)).select(*table.columns)


def upsert(spark: SparkSession, updates: DataFrame, table: KeyedTable, order: Column | str | None = None) -> None:
    """Insert or replace rows by key; creates the table when it does not exist.

    Per key the greatest ``order`` wins, also against stored rows, and between
    equal ones the greatest values.  Repeating an upsert then changes nothing.
    Without ``order`` every upsert replaces the stored rows of its keys,
    whatever their values; all upserts of a table should agree on that.
    """
    state = _state(spark, table) or _State(0, ())
    entry = state.entry + 1
    by = F.lit(entry) if order is None else F.col(order) if isinstance(order, str) else order
    staged = updates.select(*table.columns, by.cast(table.order_type).alias(ORDER_COL))
    new = _write_set(latest_per_key(staged, table.key, [ORDER_COL], table.value_columns), table)
    state = _State(entry, (*state.sets, (new, 0 if state.sets else FULL_CLASS)))
    _record(spark, table, state)
    while len(tail := [s for s in state.sets[-MERGE_SETS:] if s[1] == state.sets[-1][1]]) == MERGE_SETS:
        merged = _write_set(_read_sets(spark, table, [name for name, _ in tail]), table)
        state = _State(state.entry + 1, (*state.sets[:-MERGE_SETS], (merged, tail[0][1] + 1)))
        _record(spark, table, state)


def overwrite(spark: SparkSession, rows: DataFrame, table: KeyedTable) -> None:
    """Replace the whole table with ``rows`` (which must hold one row per key)."""
    entry = (_state(spark, table) or _State(0, ())).entry + 1
    ordered = rows.select(*table.columns, F.lit(entry).cast(table.order_type).alias(ORDER_COL))
    _record(spark, table, _State(entry, ((_write_set(ordered, table), FULL_CLASS),)))


MONTH = 7  # leading characters of a full-form key that name its month (yyyy-MM)
DAY = 10  # ... and its day (yyyy-MM-dd)


def key_period(col: str = "timestamp_str", length: int = MONTH) -> str:
    """Partition by the month (or, with ``length=DAY``, the day) of a full-form time key.

    Month suits tables of a few million rows per month; choose days when a
    month of one table reaches many gigabytes.
    """
    return f"substring(cast({col} as string), 1, {length})"


def id_range(col: str = "id", width: int = 1_000_000) -> str:
    """Partition by ranges of a numeric id."""
    return f"cast(floor({col} / {width}) as bigint)"
