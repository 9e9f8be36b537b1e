"""Order-dependent operators that scale past one task.

A window over a whole table, or over one hot station, moves all of its rows to
one task.  The helpers here avoid that:

* :func:`global_row_number` gives gap-free positions 1..n in a total order.
  Rows are range-partitioned and sorted (Spark samples the key to balance the
  ranges), each partition is numbered locally, the result is written to the
  shared work dir so the numbering is fixed, and a per-partition offset table (one row per
  partition, so its size is bounded by the partition count) is broadcast back.
* :func:`previous_values` and :func:`running_max` work per series (e.g. per
  station) but window over (series, bucket), where the bucket is a coarse
  function of the order column that never decreases, such as the day.  A
  per-bucket summary carries the last value across bucket edges.  A station
  with a third of all rows is then spread over as many tasks as it has days.
  Where buckets hold many rows each, :func:`previous_values` can do without the
  summary and its join, and then shuffles the rows once instead of twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airq.session import new_output_path, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (unique per row) for the numbering to be
    repeatable.  The locally numbered rows are written once to the shared work
    dir, which fixes the numbering and cuts the lineage: a lost executor
    re-reads those files instead of re-running the range shuffle.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    keys = _cols(order)
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    path = new_output_path(spark, "numbered")
    ranged.withColumns(
        {"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
    ).write.parquet(path)
    tagged = spark.read.parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_part", "_mono", "_offset")


def _series_key(series: Sequence[str], bucket: str) -> Column:
    """Non-nullable key of one (series, bucket) run.

    Windows and the carry join both use this one struct, so the carry side
    needs no inferred ``IS NOT NULL`` filter and its plan stays identical to
    the main side up to the shared shuffle, which Spark then reuses.  A NULL
    series value forms its own series, as in ``groupBy``.
    """
    return F.struct(*[F.col(s) for s in series], F.col(bucket))


def _carried(
    d: DataFrame,
    series: Sequence[str],
    summary_cols: dict[str, Column],
    carry: dict[str, Callable[[WindowSpec], Column]],
) -> DataFrame:
    """Join per-bucket carry values onto ``d`` by ``_key``.

    ``summary_cols`` are read from the first row of every bucket (window
    values over the whole bucket), giving one small row per bucket; ``carry``
    maps output names to window expressions over the buckets of one series,
    given that series' window ordered by bucket.
    """
    by_series = Window.partitionBy(*[F.col("_key")[s] for s in series]).orderBy(F.col("_key")["_bucket"])
    summary = d.where(F.col("_rn") == F.lit(1)).select("_key", *[e.alias(n) for n, e in summary_cols.items()])
    carried = summary.select(
        F.col("_key").alias("_ckey"), *[make(by_series).alias(n) for n, make in carry.items()]
    )
    return d.join(carried, d["_key"] == carried["_ckey"], "left").drop("_ckey")


def previous_values(
    df: DataFrame,
    series: Sequence[str],
    order_col: str,
    bucket: Column,
    cols: Sequence[str],
    prefix: str = "prev_",
    full_buckets: bool = False,
) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` in the previous row of the same series.

    The previous row is taken by ``order_col`` (unique within a series) and is
    never skipped, even when its values are NULL.  The first row of a series
    gets NULL.  ``bucket`` must not decrease as ``order_col`` grows.

    Set ``full_buckets`` when most buckets hold many rows.  The first row of each
    bucket then goes to its series as a whole to find the one before it, which
    is cheaper than a join as long as these rows are few.
    """
    if full_buckets:
        return _previous_in_full_buckets(df, series, order_col, bucket, cols, prefix)
    base = df.withColumn("_bucket", bucket).withColumn("_key", _series_key(series, "_bucket"))
    w = Window.partitionBy("_key").orderBy(order_col)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = base.withColumn("_rn", F.row_number().over(w)).withColumns(
        {
            **{prefix + c: F.lag(c).over(w) for c in cols},
            "_last": F.last(F.struct(*cols)).over(whole),
        }
    )
    d = _carried(d, series, {"_last": F.col("_last")}, {"_carry": lambda ws: F.lag("_last").over(ws)})
    first = F.col("_rn") == F.lit(1)
    d = d.withColumns(
        {prefix + c: F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(prefix + c)) for c in cols}
    )
    return d.drop("_bucket", "_key", "_rn", "_last", "_carry")


def _previous_in_full_buckets(
    df: DataFrame, series: Sequence[str], order_col: str, bucket: Column, cols: Sequence[str], prefix: str
) -> DataFrame:
    w = Window.partitionBy(*series, "_bucket").orderBy(order_col)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = df.withColumn("_bucket", bucket).withColumns(
        {
            "_rn": F.row_number().over(w),
            **{prefix + c: F.lag(c).over(w) for c in cols},
            **{f"_last_{c}": F.last(c).over(whole) for c in cols},
        }
    )
    # Both parts need the same columns of the shuffled rows, so Spark shuffles them once and reads them for each.
    inner = placed.where(F.col("_rn") > F.lit(1))
    by_bucket = Window.partitionBy(*series).orderBy("_bucket")
    first = placed.where(F.col("_rn") == F.lit(1)).withColumns(
        {prefix + c: F.lag(f"_last_{c}").over(by_bucket) for c in cols}
    )
    return inner.union(first).drop("_bucket", "_rn", *[f"_last_{c}" for c in cols])


def running_max(
    df: DataFrame,
    series: Sequence[str],
    order_col: str,
    bucket: Column,
    value_col: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over the series' rows up to and including this one."""
    base = df.withColumn("_bucket", bucket).withColumn("_key", _series_key(series, "_bucket"))
    w = Window.partitionBy("_key").orderBy(order_col)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = base.withColumns(
        {
            "_rn": F.row_number().over(w),
            "_in_bucket": F.max(value_col).over(upto),
            "_bmax": F.max(value_col).over(whole),
        }
    )
    earlier = {"_carry": lambda ws: F.max("_bmax").over(ws.rowsBetween(Window.unboundedPreceding, -1))}
    d = _carried(d, series, {"_bmax": F.col("_bmax")}, earlier)
    d = d.withColumn(out, F.greatest(F.col("_in_bucket"), F.col("_carry")))
    return d.drop("_bucket", "_key", "_rn", "_in_bucket", "_bmax", "_carry")


def sort_by_time(df: DataFrame, time_col: str, series: Sequence[str] = ("station_id",), name: str = "position") -> DataFrame:
    """Number rows by time, series columns breaking ties, and return them in that order.

    The final ``orderBy`` is a range-partitioned sort, so the ordered output
    is spread over many tasks rather than gathered into one.
    """
    return global_row_number(df, [time_col, *series], name).orderBy(name)
