"""Fitted column transforms: ranges, min-max scaling, quantiles and capping.

Fitting is an aggregate whose single small result row (a few numbers per
column) comes back to the driver, like an MLlib estimator's ``fit``.  Applying
the fitted values is a narrow projection with literals, so the scaled table is
produced without a join and without another shuffle.

Exact quantiles come from zooming histograms: one aggregate counts the values
of each column in buckets between its minimum and maximum, the bucket that holds
a wanted rank is kept, and the zoom repeats inside it until one value is left.
Every pass is a partial aggregate whose result has at most a few thousand rows
per wanted rank, at any size of the table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.functions.numeric import clip

Ranges = dict[str, tuple[float | None, float | None]]


def range_aggregates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: min, max and non-NULL count of every column."""
    aggs = []
    for c in cols:
        aggs += [
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.count(c).alias(f"{c}__n"),
        ]
    return df.agg(*aggs)


def column_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column with min_value, max_value and non_null."""
    row = range_aggregates(df, cols)
    stacked = ", ".join(f"'{c}', `{c}__min`, `{c}__max`, `{c}__n`" for c in cols)
    return row.selectExpr(
        f"stack({len(cols)}, {stacked}) as (column_name, min_value, max_value, non_null)"
    )


def fit_ranges(df: DataFrame, cols: Sequence[str]) -> Ranges:
    """Min and max of each column, ignoring NULLs (one aggregate, one row)."""
    row = range_aggregates(df, cols).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols}


def minmax_scale(
    df: DataFrame, cols: Sequence[str], ranges: Ranges, suffix: str = "_scaled", drop: bool = True
) -> DataFrame:
    """(x - min) / (max - min) with fitted bounds; a constant column gives 0; NULL stays NULL.

    Scaled columns are appended after the untouched ones, and their inputs
    are dropped when ``drop`` is set.
    """
    exprs = {}
    for c in cols:
        lo, hi = ranges[c]
        if lo is None or hi is None:
            exprs[c + suffix] = F.lit(None).cast("double")
            continue
        span = hi - lo
        divisor = span if span != 0 else 1.0
        exprs[c + suffix] = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(divisor))
    keep = [c for c in df.columns if not (drop and c in cols)]
    return df.select(*keep, *[e.alias(n) for n, e in exprs.items()])


def _positions(m: int, p: float) -> tuple[int, int, float]:
    """0-based neighbouring order statistics and weight for quantile p of m values."""
    pos = (m - 1) * p
    lo = math.floor(pos)
    hi = math.ceil(pos)
    return lo, hi, pos - lo


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation written the way NumPy evaluates it, for bit-equal results."""
    if t == 0:
        return a
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


HISTOGRAM_BUCKETS = 4096


def _intervals(held: Sequence[tuple[str, float, float]]) -> Column:
    """The (column, low, high) of ``held`` that a row's ``name`` and ``value`` fall into, else NULL."""
    found = F.lit(None)
    for name, low, high in held:
        inside = (F.col("name") == name) & F.col("value").between(F.lit(low), F.lit(high))
        found = F.when(inside, F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))).otherwise(found)
    return found


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], buckets: int = HISTOGRAM_BUCKETS
) -> dict[str, list[float | None]]:
    """Exact quantiles of each column, linear between order statistics at (m - 1)p.

    NULL and NaN are ignored; a column without values gives NULL quantiles.
    ``df`` is read once per pass, so it should be a stored table.  The least and
    the greatest value of an interval always get buckets of their own, so every
    pass narrows the search; three or four passes are usual.
    """
    stacked = ", ".join(f"'{c}', nanvl(cast(`{c}` as double), null)" for c in cols)
    values = df.selectExpr(f"stack({len(cols)}, {stacked}) as (name, value)").where("value is not null")
    whole = values.groupBy("name").agg(F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    columns = {r["name"]: r for r in whole.collect()}

    # Per wanted (column, rank from 0): the interval that holds it and its rank in there.
    search = {}
    for c, r in columns.items():
        for p in probs:
            for rank in _positions(r["n"], p)[:2]:
                search[c, rank] = (r["low"], r["high"], rank)
    while held := sorted({(c, low, high) for (c, _), (low, high, _) in search.items() if low < high}):
        low, high = F.col("at.low"), F.col("at.high")
        share = (F.col("value") - low) / (high - low)
        inner = F.least(F.floor(share * (buckets - 2)), F.lit(buckets - 3)) + 1
        bucket = F.when(F.col("value") == low, 0).when(F.col("value") == high, buckets - 1).otherwise(inner)
        counted = (
            values.withColumn("at", _intervals(held)).where("at is not null")
            .groupBy("name", "at", bucket.alias("bucket"))
            .agg(F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        )
        histograms: dict[tuple, list] = {}
        for r in sorted(counted.collect(), key=lambda r: r["bucket"]):
            histograms.setdefault((r["name"], r["at"]["low"], r["at"]["high"]), []).append(r)
        for (c, rank), (lowest, highest, left) in search.items():
            for r in histograms.get((c, lowest, highest), []):
                if left < r["n"]:
                    search[c, rank] = (r["low"], r["high"], left)
                    break
                left -= r["n"]

    def quantile(c: str, p: float) -> float | None:
        if c not in columns:
            return None
        lower, upper, weight = _positions(columns[c]["n"], p)
        return _lerp(search[c, lower][0], search[c, upper][0], weight)

    return {c: [quantile(c, p) for p in probs] for c in cols}


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Approximate quantiles (each one of the column's values) in one aggregate.

    The rank error is at most about m / accuracy, so the default keeps it within
    0.01% of the row count; memory per column is bounded by ``accuracy``.
    """
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in cols]
    ).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in cols}


def winsorize(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Clip each column to its (lower, upper) bounds; rows and other columns are untouched."""
    exprs = {}
    for c, (lo, hi) in bounds.items():
        if lo is None or hi is None:
            continue
        exprs[c] = clip(F.col(c), F.lit(float(lo)), F.lit(float(hi)))
    return df.withColumns(exprs) if exprs else df
