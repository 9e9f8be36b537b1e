"""Concentration bands as a range join, for band tables too large to compile into expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_bands(values: DataFrame, bands: DataFrame, key: Sequence[str]) -> DataFrame:
    """``values`` with the band that holds each concentration, and the sub-index in it.

    ``values`` has ``key`` (unique with the pollutant), ``pollutant`` and
    ``concentration``; ``bands`` are those of one scheme.  Both ends of a band
    belong to it, and where two hold a value the lower one counts.  Without a
    band, band_id and sub_index are NULL.

    Each pollutant's range is cut into as many bins as it has bands.  Values
    meet only the bands that reach into their bin.
    """
    bands = bands.select(F.lower(F.trim("pollutant")).alias("pollutant"), "band_id", "low", "high", "aqi_low", "aqi_high")
    width = (F.max("high") - F.min("low")) / F.count(F.lit(1))
    widths = bands.groupBy("pollutant").agg(F.when(width > 0, width).otherwise(F.lit(1.0)).alias("width"))
    # One row per pollutant, of which there are a handful.
    widths = F.broadcast(widths)

    binned = bands.join(widths, "pollutant").withColumn(
        "bin", F.explode(F.sequence(F.floor(F.col("low") / F.col("width")), F.floor(F.col("high") / F.col("width"))))
    )
    asked = values.where("concentration is not null").join(widths, "pollutant")
    asked = asked.withColumn("bin", F.floor(F.col("concentration") / F.col("width"))).drop("width")
    held = asked.join(binned, ["pollutant", "bin"]).where(F.col("concentration").between(F.col("low"), F.col("high")))
    slope = (F.col("aqi_high") - F.col("aqi_low")) / (F.col("high") - F.col("low"))
    sub_index = slope * (F.col("concentration") - F.col("low")) + F.col("aqi_low")
    columns = [*key, "pollutant", "concentration"]
    match = F.struct("low", "band_id", sub_index.cast("double").alias("sub_index")).alias("match")

    # Values without a band come in through the union, so no join has to keep them.
    matched = held.select(*columns, match)
    everything = matched.union(values.select(*columns, F.lit(None).cast(matched.schema["match"].dataType)))
    found = everything.groupBy(*key, "pollutant").agg(F.max("concentration").alias("concentration"), F.min("match").alias("match"))
    return found.select(*columns, "match.band_id", "match.sub_index")
