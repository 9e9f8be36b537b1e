"""Reports over current readings: daily and monthly AQI, rankings, gaps, coverage.

All aggregates are grouped by keys that include more than the station (day,
month, hour, ...) or are partial aggregates, so the hub station's large share
of rows is combined on each executor before any shuffle.  Per-station ordering
(gaps, rolling windows, top readings) windows over (station, day) buckets
instead of the whole station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airq.functions.aqi import AQI_CATEGORIES, BANDED_POLLUTANTS, BandTable, aqi_category, band_id, index_level, sub_index
from airq.functions.numeric import round_half_even
from airq.functions.timefns import epoch_seconds, month_label, parse_key, seconds_between, truncate_to_hour
from airq.operators import ordering
from airq.operators.cleaning import merge_history
from airq.operators.nearest import nearest_places
from airq.plans.common import Inputs, day_of, with_aqi
from airq.schemas import CONCENTRATIONS, RAW_KEY
from airq.session import new_output_path

WHITESPACE_EDGES = r"^\s+|\s+$"


def city_key(city) -> F.Column:
    """City name with outer white space removed and lower-cased; NULL stays NULL."""
    c = F.col(city) if isinstance(city, str) else city
    return F.lower(F.regexp_replace(c, WHITESPACE_EDGES, ""))


def daily_station_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day: readings, readings with an AQI, and mean/min/max AQI."""
    df = Inputs(spark, tables_dir).current_with_aqi()
    return df.groupBy("station_id", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("calculated_aqi").alias("aqi_readings"),
        F.avg("calculated_aqi").alias("mean_aqi"),
        F.min("calculated_aqi").alias("min_aqi"),
        F.max("calculated_aqi").alias("max_aqi"),
    )


def aqi_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month (yyyy-MM): readings, readings with an AQI, and readings per EPA category.

    One grouped aggregate with conditional counts, so each executor combines
    its rows (the hub station's included) before the shuffle.
    """
    df = Inputs(spark, tables_dir).current_with_aqi()
    category = aqi_category("calculated_aqi")
    return df.groupBy("station_id", month_label("reading_time").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("calculated_aqi").alias("aqi_readings"),
        *[F.count_if(category == F.lit(name)).alias(name) for name, _ in AQI_CATEGORIES],
    )

def monthly_pollutant_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month (yyyy-MM): readings and the mean of each concentration."""
    df = Inputs(spark, tables_dir).current_with_time()
    return df.groupBy("station_id", month_label("reading_time").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(c).alias(f"mean_{c}") for c in CONCENTRATIONS]
    )


def diurnal_aqi_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of day: readings, distinct stations and mean AQI over all days."""
    df = Inputs(spark, tables_dir).current_with_aqi()
    return df.groupBy(F.hour("reading_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.avg("calculated_aqi").alias("mean_aqi"),
    )


def city_monthly_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city (case and outer blanks ignored) and month: stations, readings and mean AQI."""
    inputs = Inputs(spark, tables_dir)
    cities = inputs.stations.select("station_id", city_key("city").alias("city"))
    df = inputs.current_with_aqi().join(cities, "station_id", "left")
    return df.groupBy("city", month_label("reading_time").alias("month")).agg(
        F.count_distinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("calculated_aqi").alias("mean_aqi"),
    )


def worst_readings_top10(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per station, the k readings with the highest AQI (earlier time first on ties).

    Two passes keep it exact without a per-station window over all rows: the
    top k of each (station, day) first, then the top k of those candidates.
    """
    df = Inputs(spark, tables_dir).current_with_aqi().where(F.col("calculated_aqi").isNotNull())
    order = [F.col("calculated_aqi").desc(), F.col("reading_time").asc()]
    per_day = Window.partitionBy("station_id", day_of()).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(per_day)).where(F.col("_r") <= k)
    per_station = Window.partitionBy("station_id").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(per_station)).where(F.col("rank") <= k)
    return ranked.select("station_id", "rank", "timestamp_str", "calculated_aqi")


def station_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, stations ranked by their highest AQI (ties share a rank), with mean AQI."""
    df = Inputs(spark, tables_dir).current_with_aqi().where(F.col("calculated_aqi").isNotNull())
    monthly = df.groupBy(month_label("reading_time").alias("month"), "station_id").agg(
        F.max("calculated_aqi").alias("max_aqi"),
        F.avg("calculated_aqi").alias("mean_aqi"),
        F.count(F.lit(1)).alias("readings"),
    )
    w = Window.partitionBy("month").orderBy(F.col("max_aqi").desc())
    return monthly.select(
        "month", "station_id", F.rank().over(w).alias("rank"), "max_aqi", "mean_aqi", "readings"
    )


def reading_gaps(spark: SparkSession, tables_dir: str, min_gap_seconds: int = 3600) -> DataFrame:
    """Per station, holes longer than ``min_gap_seconds`` between consecutive readings."""
    df = Inputs(spark, tables_dir).current_with_time().select("station_id", "reading_time")
    prev = ordering.previous_values(
        df, ["station_id"], "reading_time", day_of(), ["reading_time"], prefix="_prev_"
    )
    gaps = prev.where(F.col("_prev_reading_time").isNotNull()).select(
        "station_id",
        F.col("_prev_reading_time").alias("gap_start"),
        F.col("reading_time").alias("gap_end"),
        seconds_between("_prev_reading_time", "reading_time").alias("gap_seconds"),
    )
    return gaps.where(F.col("gap_seconds") > min_gap_seconds)


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: first and last reading, clock hours with a reading, hours spanned, coverage."""
    df = Inputs(spark, tables_dir).current_with_time()
    hours = df.groupBy("station_id", truncate_to_hour("reading_time").alias("_hour")).agg(
        F.min("reading_time").alias("_first"), F.max("reading_time").alias("_last")
    )
    per_station = hours.groupBy("station_id").agg(
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.count(F.lit(1)).alias("hours_with_reading"),
        F.min("_hour").alias("_h0"),
        F.max("_hour").alias("_h1"),
    )
    spanned = F.floor(seconds_between("_h0", "_h1") / F.lit(3600)).cast("bigint") + F.lit(1)
    return per_station.select(
        "station_id",
        "first_time",
        "last_time",
        "hours_with_reading",
        spanned.cast("bigint").alias("hours_spanned"),
        (F.col("hours_with_reading") / spanned).alias("coverage"),
    )


def readings_outside_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings from unknown stations or outside their station's service period."""
    inputs = Inputs(spark, tables_dir)
    service = inputs.stations.select(
        "station_id", "commissioned_at", "decommissioned_at", F.lit(True).alias("_known")
    )
    df = inputs.current_with_time().join(service, "station_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_station"))
        .when(F.col("reading_time") < F.col("commissioned_at"), F.lit("before_commissioning"))
        .when(
            F.col("decommissioned_at").isNotNull() & (F.col("reading_time") > F.col("decommissioned_at")),
            F.lit("after_decommissioning"),
        )
    )
    return df.select(*RAW_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def aqi_exceedance_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: readings, readings over AQI 100 and 200, and readings without AQI."""
    df = Inputs(spark, tables_dir).current_with_aqi()
    aqi = F.col("calculated_aqi")
    return df.groupBy("station_id", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(aqi > 100).alias("over_100"),
        F.count_if(aqi > 200).alias("over_200"),
        F.count_if(aqi.isNull()).alias("null_aqi"),
    )


def rolling_24h_aqi(spark: SparkSession, tables_dir: str, window_seconds: int = 86_400) -> DataFrame:
    """For each reading, mean and max AQI of the station's readings in (t - 24h, t].

    Each reading is windowed with its own day and copied once into the next
    day as context, so the windows run per (station, day) and a busy station
    is spread over many tasks; only a reading's own-day copy is kept.
    """
    df = Inputs(spark, tables_dir).current_with_aqi().select(
        *RAW_KEY, "calculated_aqi", "reading_time", epoch_seconds("reading_time").alias("_t")
    )
    days = (window_seconds + 86_399) // 86_400
    copies = df.withColumn(
        "_shift", F.explode(F.sequence(F.lit(0), F.lit(days)))
    ).withColumn("_bucket", F.date_add(F.to_date("reading_time"), F.col("_shift")))
    w = Window.partitionBy("station_id", "_bucket").orderBy("_t").rangeBetween(-(window_seconds - 1), 0)
    aqi = F.col("calculated_aqi")
    rolled = copies.select(
        *RAW_KEY,
        "_shift",
        F.avg(aqi).over(w).alias("mean_24h"),
        F.max(aqi).over(w).alias("max_24h"),
        F.count(F.lit(1)).over(w).alias("readings_24h"),
        F.count(aqi).over(w).alias("valid_24h"),
    )
    return rolled.where(F.col("_shift") == 0).drop("_shift")


def aqi_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month of year: mean AQI in 2023, in 2024, and the change."""
    df = Inputs(spark, tables_dir).current_with_aqi()
    year = F.year("reading_time")
    df = df.where(year.isin(2023, 2024))
    out = df.groupBy("station_id", F.month("reading_time").alias("month_of_year")).agg(
        F.avg(F.when(year == 2023, F.col("calculated_aqi"))).alias("mean_2023"),
        F.avg(F.when(year == 2024, F.col("calculated_aqi"))).alias("mean_2024"),
    )
    return out.withColumn("change", F.col("mean_2024") - F.col("mean_2023"))


def feed_rating_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and stations per (feed rating, computed AQI level) pair."""
    df = Inputs(spark, tables_dir).current_with_aqi()
    return df.groupBy("aqi_index", index_level("calculated_aqi").alias("computed_level")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("station_id").alias("stations")
    )


def band_gap_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pollutant and cause, the non-NULL concentrations that match no scheme-1 band."""
    inputs = Inputs(spark, tables_dir)
    scheme = inputs.compiled_bands.scheme(1)
    df = inputs.current
    entries = []
    for p in BANDED_POLLUTANTS:
        bands = scheme.get(p, [])
        top = max((b.high for b in bands), default=None)
        c = F.col(p)
        cause = F.when(c < 0, F.lit("negative"))
        if top is not None:
            cause = cause.when(c > F.lit(top), F.lit("above_top"))
        cause = cause.otherwise(F.lit("gap"))
        missed = c.isNotNull() & band_id(c, bands).isNull()
        entries.append(
            F.struct(F.lit(p).alias("pollutant"), F.when(missed, cause).alias("cause"), c.alias("value"))
        )
    long = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").where(F.col("cause").isNotNull())
    return long.groupBy("pollutant", "cause").agg(
        F.count(F.lit(1)).alias("values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def clean_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with a join-ready city key, a validated band scheme and service length in days."""
    inputs = Inputs(spark, tables_dir)
    known = inputs.compiled_bands.schemes
    valid = F.col("scheme_id").isin(known) & F.col("scheme_id").isNotNull()
    seconds = seconds_between("commissioned_at", "decommissioned_at")
    return inputs.stations.select(
        "station_id",
        "station_code",
        city_key("city").alias("city_key"),
        F.when(valid, F.col("scheme_id")).otherwise(F.lit(1)).cast("int").alias("scheme_id"),
        (~F.coalesce(valid, F.lit(False))).alias("scheme_defaulted"),
        F.when(F.col("decommissioned_at").isNotNull(), F.floor(seconds / F.lit(86_400))).cast("bigint").alias("in_service_days"),
    )


def approx_station_aqi_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: readings, readings with an AQI, approximate median and 95th percentile AQI."""
    df = Inputs(spark, tables_dir).current_with_aqi()
    out = df.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("calculated_aqi").alias("aqi_readings"),
        F.percentile_approx("calculated_aqi", [0.5, 0.95], 10_000).alias("_q"),
    )
    return out.select(
        "station_id", "readings", "aqi_readings",
        F.col("_q")[0].alias("median_aqi"), F.col("_q")[1].alias("p95_aqi"),
    )


def nowcast_pm25(spark: SparkSession, tables_dir: str, hours: int = 12) -> DataFrame:
    """Per station and clock hour with a reading, the NowCast of PM2.5.

    NowCast weights the mean PM2.5 of each of the last ``hours`` clock hours
    (the current one included) by ``w ** age_in_hours``, where the weight
    factor ``w`` is the smallest over the largest of those hourly means, but
    never below 0.5 (and 1 when the largest is not positive).  Hours without a
    valid PM2.5 value are left out; the NowCast is NULL unless at least two of
    the three most recent hours have one.  ``nowcast_aqi`` is the scheme-1
    PM2.5 sub-index of the NowCast truncated to 0.1 µg/m³, as the index is
    published, rounded like every AQI here.

    Readings are first reduced to hourly means (partial aggregation before the
    shuffle), so a busy station adds at most 24 rows a day.  Each hour is
    windowed within its own day and copied once into the next day as context,
    so the window work is spread over (station, day) tasks.
    """
    inputs = Inputs(spark, tables_dir)
    pm25_bands = inputs.compiled_bands.scheme(1).get("pm2_5", [])
    hourly = inputs.current_with_time().groupBy(
        "station_id", truncate_to_hour("reading_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("pm2_5").alias("hour_mean"))
    hourly = hourly.withColumn("_h", F.floor(epoch_seconds("hour") / F.lit(3600)).cast("bigint"))
    days = (hours - 1 + 23) // 24
    copies = hourly.withColumn("_shift", F.explode(F.sequence(F.lit(0), F.lit(days)))).withColumn(
        "_bucket", F.date_add(F.to_date("hour"), F.col("_shift"))
    )
    w = Window.partitionBy("station_id", "_bucket").orderBy("_h").rangeBetween(-(hours - 1), 0)
    valid = F.when(F.col("hour_mean").isNotNull(), F.struct(F.col("_h").alias("h"), F.col("hour_mean").alias("c")))
    windowed = copies.withColumn("_win", F.collect_list(valid).over(w)).where(F.col("_shift") == 0)

    win, h = F.col("_win"), F.col("_h")
    values = F.transform(win, lambda x: x["c"])
    cmin, cmax = F.array_min(values), F.array_max(values)
    factor = F.when(cmax > 0, F.greatest(cmin / cmax, F.lit(0.5))).when(cmax.isNotNull(), F.lit(1.0))
    recent = F.size(F.filter(win, lambda x: x["h"] >= h - 2))
    weighted = windowed.select(
        "station_id", "hour", "readings", "hour_mean",
        F.size(win).alias("hours_present"), recent.alias("_recent"), factor.alias("_w"), "_win", "_h",
    )
    wf = F.col("_w")
    num = F.aggregate("_win", F.lit(0.0), lambda acc, x: acc + F.pow(wf, h - x["h"]) * x["c"])
    den = F.aggregate("_win", F.lit(0.0), lambda acc, x: acc + F.pow(wf, h - x["h"]))
    enough = F.col("_recent") >= 2
    nowcast = weighted.select(
        "station_id",
        "hour",
        "readings",
        "hour_mean",
        "hours_present",
        F.when(enough, wf).alias("weight_factor"),
        F.when(enough, num / den).alias("nowcast"),
    )
    # Truncation to one decimal, tolerant of the binary error of values like 0.3.
    truncated = F.floor(F.col("nowcast") * 10 + F.lit(1e-9)) / 10
    return nowcast.withColumn("nowcast_aqi", round_half_even(sub_index(truncated, pm25_bands), 2))


def station_pollutant_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and pollutant, the least-squares slope of monthly mean concentration.

    Months are numbered consecutively (year * 12 + month), so the slope is the
    change per month; ``slope_per_year`` is twelve times that.  Only months
    with a mean (some non-NULL value) are fitted; the slope is NULL with fewer
    than two.  Readings are reduced to (station, month) means first, so the
    fit runs over a few rows per station whatever the raw volume.
    """
    df = Inputs(spark, tables_dir).current_with_time()
    month_no = F.year("reading_time") * 12 + F.month("reading_time") - 1
    monthly = df.groupBy("station_id", month_no.alias("_m")).agg(*[F.avg(c).alias(c) for c in CONCENTRATIONS])
    entries = [F.struct(F.lit(c).alias("pollutant"), F.col(c).alias("mean")) for c in CONCENTRATIONS]
    long = (
        monthly.select("station_id", "_m", F.explode(F.array(*entries)).alias("_e"))
        .select("station_id", "_m", "_e.*")
        .where(F.col("mean").isNotNull())
    )
    fitted = long.groupBy("station_id", "pollutant").agg(
        F.count(F.lit(1)).alias("months"),
        F.min("_m").alias("_first"),
        F.max("_m").alias("_last"),
        F.regr_slope("mean", "_m").alias("slope_per_month"),
        F.regr_r2("mean", "_m").alias("r2"),
    )

    def label(m: str) -> F.Column:
        return F.format_string("%04d-%02d", F.floor(F.col(m) / 12).cast("int"), (F.col(m) % 12 + 1).cast("int"))

    return fitted.select(
        "station_id",
        "pollutant",
        "months",
        label("_first").alias("first_month"),
        label("_last").alias("last_month"),
        "slope_per_month",
        (F.col("slope_per_month") * 12).alias("slope_per_year"),
        "r2",
    )


def aqi_episodes(
    spark: SparkSession, tables_dir: str, threshold: float = 100.0, max_gap_seconds: int = 3 * 3600
) -> DataFrame:
    """Per station, pollution episodes: runs of consecutive readings with AQI above ``threshold``.

    A run ends at a reading whose AQI is not above the threshold or is
    missing, and at a hole of more than ``max_gap_seconds`` between two
    consecutive readings.  Each run reports its first and last reading time,
    its length in hours, its readings, and its peak and mean AQI.

    A reading starts a run when it is high and its predecessor is not (or is
    too far back); every high reading belongs to the latest start at or before
    it.  Both the predecessor and that running latest start are windowed per
    (station, day) with carry-over, and the runs are combined by a partial
    aggregate, so one long episode of a busy station is still spread over
    many tasks.
    """
    df = Inputs(spark, tables_dir).current_with_aqi().select("station_id", "reading_time", "calculated_aqi")
    df = df.withColumn("_high", F.coalesce(F.col("calculated_aqi") > F.lit(threshold), F.lit(False)))
    prev = ordering.previous_values(
        df, ["station_id"], "reading_time", day_of(), ["reading_time", "_high"], prefix="_prev_"
    )
    gap = seconds_between("_prev_reading_time", "reading_time")
    starts = F.col("_high") & (~F.coalesce(F.col("_prev__high"), F.lit(False)) | (gap > F.lit(max_gap_seconds)))
    marked = prev.withColumn("_start", F.when(starts, F.col("reading_time")))
    runs = ordering.running_max(marked, ["station_id"], "reading_time", day_of(), "_start", "_run")
    episodes = runs.where(F.col("_high")).groupBy("station_id", "_run").agg(
        F.min("reading_time").alias("started_at"),
        F.max("reading_time").alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
        F.max("calculated_aqi").alias("peak_aqi"),
        F.avg("calculated_aqi").alias("mean_aqi"),
    )
    return episodes.select(
        "station_id",
        "started_at",
        "ended_at",
        (seconds_between("started_at", "ended_at") / F.lit(3600)).alias("hours"),
        "readings",
        "peak_aqi",
        "mean_aqi",
    )


def restated_months(history: DataFrame, bands: BandTable) -> DataFrame:
    """Mean AQI per station and month as known when the month ended, next to today's.

    The first view of a month merges only the loads made before the next month
    began.  ``restated`` tells whether any reading's AQI was added, removed or
    changed since.
    """
    month = F.trunc(F.to_date(parse_key("timestamp_str")), "month")
    in_time = F.col("loaded_at") < F.add_months(month, 1).cast("timestamp_ntz")

    def view(loads: DataFrame, aqi: str) -> DataFrame:
        return with_aqi(merge_history(loads), bands, aqi).select("station_id", "timestamp_str", aqi)

    first = view(history.where(in_time), "first_aqi").withColumn("known", F.lit(True))
    both = view(history, "current_aqi").join(first, ["station_id", "timestamp_str"], "left")
    differs = ~F.col("first_aqi").eqNullSafe(F.col("current_aqi"))
    return both.groupBy("station_id", month.alias("month")).agg(
        F.count("known").alias("first_readings"),
        F.count(F.lit(1)).alias("current_readings"),
        F.count_if(F.col("known") & differs).alias("corrected_readings"),
        F.avg("first_aqi").alias("first_mean_aqi"),
        F.avg("current_aqi").alias("current_mean_aqi"),
        F.bool_or(differs).alias("restated"),
    )


def restated_monthly_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and month, how late loads and corrections changed the mean AQI."""
    inputs = Inputs(spark, tables_dir)
    return restated_months(inputs.history, inputs.compiled_bands)


def station_neighbour_deviation(spark: SparkSession, tables_dir: str, neighbours: int = 5) -> DataFrame:
    """How far each station's daily AQI lies from the mean of its nearest stations'.

    A sensor that drifts stands out against its surroundings even while the
    air itself gets better or worse.
    """
    inputs = Inputs(spark, tables_dir)
    daily = inputs.current_with_aqi().groupBy("station_id", F.to_date("reading_time").alias("day"))
    daily = daily.agg(F.avg("calculated_aqi").alias("aqi")).where("aqi is not null")
    path = new_output_path(spark, "daily_aqi")
    daily.write.parquet(path)
    daily = spark.read.parquet(path)

    near = nearest_places(inputs.stations, "station_id", neighbours)
    around = near.join(daily.withColumnRenamed("station_id", "neighbour"), "neighbour")
    around = around.groupBy("station_id", "day").agg(F.avg("aqi").alias("around"))
    deviation = F.col("aqi") - F.col("around")
    compared = daily.join(around, ["station_id", "day"]).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days_compared"),
        F.avg(deviation).alias("mean_deviation"),
        F.avg(F.abs(deviation)).alias("mean_abs_deviation"),
    )
    return inputs.stations.select("station_id").join(compared, "station_id", "left").select(
        "station_id", F.coalesce("days_compared", F.lit(0)).alias("days_compared"), "mean_deviation", "mean_abs_deviation"
    )
