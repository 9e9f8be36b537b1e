"""Nearest places on a sphere, without comparing every place with every other."""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airq.session import new_output_path

WIDEST = 2.0  # the longest chord of the unit sphere


def _distance(a: str, b: str) -> Column:
    """Chord between two places on the unit sphere, which orders pairs as the great circle does."""
    lat, lon = (F.radians(F.col(f"{b}.{c}") - F.col(f"{a}.{c}")) / 2 for c in ("lat", "lon"))
    across = F.cos(F.radians(f"{a}.lat")) * F.cos(F.radians(f"{b}.lat")) * F.sin(lon) * F.sin(lon)
    return 2 * F.sqrt(F.least(F.lit(1.0), F.sin(lat) * F.sin(lat) + across))


def _cell(size: float) -> list[Column]:
    """The cube of side ``size`` that holds a place."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis / F.lit(size)) for axis in axes]


def nearest_places(places: DataFrame, key: str, n: int) -> DataFrame:
    """Columns ``key`` and ``neighbour``: the ``n`` nearest other places of each, all others if there are fewer.

    ``places`` has a unique ``key``, and ``lat`` and ``lon`` in degrees.  Of
    equally far places the smaller key is nearer.  A place is compared with
    those in its own and the adjoining cells of a grid.  Whatever lies within
    a cell's width is among them, so places whose n-th neighbour is that near
    are done; the others go on with wider cells.
    """
    spark = places.sparkSession
    places = places.select(key, F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    # Of places at one point only the first few can be anyone's neighbour.
    at_point = F.row_number().over(Window.partitionBy("lat", "lon").orderBy(key))
    candidates = places.withColumn("_at", at_point).where(F.col("_at") <= n + 1).drop("_at")
    count = places.count()
    size, left, found = 4 * math.sqrt(n / max(count, n)), places, []
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while True:
        size = min(size, WIDEST)
        around = left.select(F.struct(key, "lat", "lon").alias("a"), *[c.alias(f"c{i}") for i, c in enumerate(_cell(size))])
        for i in range(3):
            around = around.withColumn("_step", F.explode(steps)).withColumn(f"c{i}", F.col(f"c{i}") + F.col("_step")).drop("_step")
        cells = candidates.select(F.struct(key, "lat", "lon").alias("b"), *[c.alias(f"c{i}") for i, c in enumerate(_cell(size))])
        pairs = around.join(cells, ["c0", "c1", "c2"]).where(F.col(f"a.{key}") != F.col(f"b.{key}"))
        order = Window.partitionBy(key).orderBy("distance", "neighbour")
        ranked = pairs.select(F.col(f"a.{key}").alias(key), F.col(f"b.{key}").alias("neighbour"), _distance("a", "b").alias("distance"))
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
        path = new_output_path(spark, "nearest_places")
        ranked.write.parquet(path)
        ranked = spark.read.parquet(path)
        if size >= WIDEST:
            found.append(ranked)
            break
        done = ranked.where((F.col("rank") == n) & (F.col("distance") <= size)).select(key)
        found.append(ranked.join(done, key, "left_semi"))
        left = left.join(done, key, "left_anti")
        if left.isEmpty():
            break
        size *= 4
    return functools.reduce(DataFrame.union, found).select(key, "neighbour")
