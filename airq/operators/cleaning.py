"""Cleaning transforms: status filter, typing, names, merges and de-duplication.

Each function takes and returns a DataFrame.  Reductions to one row per key use
``max`` over a struct whose first fields are the ordering columns, so the
winner is decided by a partial (map-side) aggregate: a hot key that holds a
large share of the rows is collapsed on every executor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.functions.numeric import nan_to_null
from airq.functions.timefns import normalize_key, parse_key, timestamp_key
from airq.schemas import CONCENTRATIONS, RAW_KEY, VALUE_COLUMNS


def keep_successful(responses: DataFrame, status_col: str = "status_code") -> DataFrame:
    """Only responses whose status is exactly 200; the filter reaches the parquet scan."""
    return responses.where(F.col(status_col) == F.lit(200))


def cast_readings(df: DataFrame) -> DataFrame:
    """Rating as bigint; concentrations as double with NaN turned into NULL."""
    exprs = {"aqi_index": F.col("aqi_index").cast("bigint")}
    for c in CONCENTRATIONS:
        exprs[c] = nan_to_null(F.col(c).cast("double"))
    return df.withColumns(exprs)


def normalize_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names; fail when two names collide."""
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    if names == df.columns:
        return df
    return df.toDF(*names)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ordered projection that fails on unknown names."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``drop`` that fails on unknown names instead of ignoring them."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Remaining ties are broken by the greatest ``values`` tuple, NULL lowest,
    so the result never depends on read order.  Returns ``key`` + ``values``
    plus any named ``order`` columns.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    winner = F.struct(
        *[c.alias(n) for c, n in zip(order_cols, order_names)],
        *[F.col(v) for v in values],
    )
    keep = [o for o in order if isinstance(o, str) and o not in values and o not in key]
    reduced = df.groupBy(*key).agg(F.max(winner).alias("_w"))
    out = [F.col(k) for k in key] + [F.col(f"_w.{v}").alias(v) for v in values]
    out += [F.col(f"_w.{n}").alias(o) for o, n in zip(order, order_names) if o in keep]
    return reduced.select(*out)


def merge_history(history: DataFrame) -> DataFrame:
    """Reduce the load history to the current raw table.

    Keys are (station_id, timestamp_str) with date-only keys normalized to
    midnight; NaN becomes NULL; the row with the latest ``loaded_at`` wins and
    ties go to the greatest value tuple.
    """
    typed = cast_readings(history).withColumn("timestamp_str", normalize_key("timestamp_str"))
    merged = latest_per_key(typed, RAW_KEY, ["loaded_at"], VALUE_COLUMNS)
    return merged.select(*RAW_KEY, *VALUE_COLUMNS, "loaded_at")


def dedup_readings(raw: DataFrame, time_col: str = "timestamp_str", series: Sequence[str] = ("station_id",)) -> DataFrame:
    """Drop readings that repeat another reading of the same series in every value.

    Rows equal in the series columns and all nine value columns (NULL equal to
    NULL) form one group, however far apart in time; the earliest time is kept,
    as a full-form key.  Times are compared as timestamps, which lets Spark
    aggregate by hash where strings would need a sort.  Keys that are no time
    are kept, each once for its values.
    """
    group = [*series, *VALUE_COLUMNS]
    time = parse_key(time_col)
    deduped = raw.groupBy(*group, F.when(time.isNull(), F.col(time_col)).alias("_no_time")).agg(F.min(time).alias("_time"))
    deduped = deduped.withColumn(time_col, F.coalesce(timestamp_key("_time"), F.col("_no_time")))
    return deduped.select(*[c for c in raw.columns if c in group or c == time_col])
