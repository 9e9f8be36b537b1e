"""Large band tables are joined and give what a search through the bands gives."""

from __future__ import annotations

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from airq.operators.bands import match_bands
from airq.plans import readings
from airq.schemas import AQI_BANDS

VALUES = "id long, pollutant string, concentration double"


def test_twenty_thousand_bands_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    edges = np.cumsum(rng.exponential(size=40_001)) - 50
    edges[20_000:] += 1e5  # one part of the range holds nothing
    bands = [(i, 1, " PM10", float(edges[2 * i]), float(edges[2 * i + 1]), i, i + 2) for i in range(20_000)]
    bands += [(50_000, 1, "pm10", float(edges[1]), float(edges[2]), 0, 1), (60_000, 1, "co", 0.0, 1.0, 0, 100)]
    asked = [*rng.uniform(-100, edges[-1] + 100, 3000).tolist(), *edges[:50].tolist(), *[0.0] * 500]
    rows = [(i, "pm10", x) for i, x in enumerate(asked)] + [(0, "co", 0.25), (1, "co", None), (2, "o3", 5.0)]
    found = match_bands(spark.createDataFrame(rows, VALUES), spark.createDataFrame(bands, AQI_BANDS), ["id"]).collect()
    assert len(found) == len(rows)
    found = {(r["id"], r["pollutant"]): (r["concentration"], r["band_id"], r["sub_index"]) for r in found}
    assert found[0, "co"] == (0.25, 60_000, 25.0) and found[1, "co"] == (None, None, None) and found[2, "o3"] == (5.0, None, None)
    by_low = sorted(bands[:-1], key=lambda b: b[3])
    lows, highs = np.array([b[3] for b in by_low]), np.array([b[4] for b in by_low])
    for i, x in enumerate(asked):
        hits = np.flatnonzero((lows <= x) & (x <= highs))
        band = by_low[hits[0]] if len(hits) else None
        index = None if band is None else pytest.approx((band[6] - band[5]) / (band[4] - band[3]) * (x - band[3]) + band[5])
        assert found[i, "pm10"] == (x, band and band[0], index)


def test_jobs_give_the_same_with_joined_bands(spark, small_dir, scratch):
    shutil.copy(f"{small_dir}/reading_history.parquet", f"{scratch}/reading_history.parquet")
    bands = spark.read.parquet(f"{small_dir}/aqi_bands.parquet")
    # Bands of other schemes make the table large without changing the default one.
    more = bands.where("scheme_id = 2").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(40))))
    more = more.withColumn("band_id", F.col("band_id") + 1000 * F.col("n")).withColumn("scheme_id", (F.col("n") + 2).cast("int")).drop("n")
    bands.union(more).write.parquet(f"{scratch}/aqi_bands.parquet")
    for job in (readings.band_lookup, readings.sub_index, readings.aqi_per_reading):
        want, found = (sorted(map(repr, job(spark, folder).collect())) for folder in (small_dir, scratch))
        assert want == found
    with pytest.raises(ValueError, match="at most"):
        readings.dominant_pollutant(spark, scratch)
