"""Helpers shared by the corpus operators: reading, written tables, checked broadcasts."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.session import new_output_path

# A word is a run of characters other than space, tab, newline, \v, \f and \r.
WORD = r"[^\x20\x09-\x0D]+"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` (a parquet file or folder) under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a setting of the session at ``value`` for the jobs that run inside."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and nondeterministic columns keep their values.  The files stay until the
    work folder is cleared, since the returned table is read lazily.  Spark drops
    the shuffle files of the write as soon as it ends, as nothing reads them again.
    """
    path = new_output_path(df.sparkSession, name)
    with setting(df.sparkSession, DROP_SHUFFLES, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of ``df`` only if it has at most ``max_rows`` narrow rows.

    ``df`` should be a written table, as it is counted.  A larger one is joined
    by whatever plan Spark picks.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def row_key() -> Column:
    """A hash that tells documents apart by id and text, also where ids are null or repeated."""
    return F.xxhash64("doc_id", "text")


def free_name(name: str, *tables: DataFrame) -> str:
    """``name``, made longer until no column of ``tables`` is called so."""
    taken = {c.lower() for table in tables for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hash_unit(*keys: Column) -> Column:
    """A number strictly between 0 and 1 drawn from a hash of ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(0.5)) / F.lit(float(2**53))


def dense_array(values: DataFrame, length: int, default: Column) -> DataFrame:
    """One row with one array: element i is ``value`` of the row with ``index`` i, else ``default``.

    ``values`` has the columns index (at most one row each) and value.  The
    array is meant for ``DataFrame.scalar``, so ``length`` bounds its size.
    """
    spark = values.sparkSession
    indexes = spark.range(length).withColumnRenamed("id", "index")
    filled = indexes.join(values, "index", "left").select(
        "index", F.coalesce("value", default).alias("value")
    )
    pairs = F.array_sort(F.collect_list(F.struct("index", "value")))
    return filled.agg(F.transform(pairs, lambda p: p["value"]).alias("values"))
