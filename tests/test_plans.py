"""Physical plans keep the work distributed and in the JVM.

The AQI runs as code-generated expressions (no Python evaluation), filters and
column pruning reach the parquet scan, and no window puts all data rows into a
single partition.
"""

from __future__ import annotations

from airq.plans import feed, features, readings, reports
from airq.plans.common import Inputs


def _current(spark, tables_dir):
    inputs = Inputs(spark, tables_dir)
    return inputs.current, inputs.bands


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aqi_has_no_python_evaluation(spark, small_dir):
    plan = _plan(readings.aqi_per_reading(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_aqi_compiles_to_methods_the_jvm_optimizes(spark, small_dir):
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    for df in (reports.daily_station_aqi(spark, small_dir), features.unscaled_features(*_current(spark, small_dir))):
        df.collect()
        stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
        assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000  # HotSpot's limit


def test_status_filter_and_pruning_reach_the_scan(spark, small_dir):
    plan = _plan(feed.parse_payloads(spark, small_dir))
    assert "EqualTo(status_code,200)" in plan
    assert "requested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_station_windows_are_not_single_partition(spark, small_dir):
    for df in (
        readings.aqi_change_rate(spark, small_dir),
        reports.rolling_24h_aqi(spark, small_dir),
        reports.reading_gaps(spark, small_dir),
        reports.aqi_episodes(spark, small_dir),
    ):
        plan = _plan(df)
        assert "Window" in plan
        assert "SinglePartition" not in plan


def test_change_rate_shuffles_the_ordered_readings_once(spark, small_dir):
    df = readings.aqi_change_rate(spark, small_dir)
    df.collect()
    plan = _plan(df)  # the one that ran
    assert "ReusedExchange" in plan and "Join" not in plan


def test_only_the_aqi_is_shuffled_for_the_range_of_its_change(spark, small_dir):
    ordered = [line for line in _plan(features.feature_range_drift(spark, small_dir)).split("\n") if "AS _bucket#" in line]
    assert ordered and not any("AS no_log#" in line for line in ordered)


def test_merge_combines_before_the_shuffle(spark, small_dir):
    assert "partial_max" in _plan(Inputs(spark, small_dir).current)


def test_nowcast_windows_per_station_day_after_hourly_partials(spark, small_dir):
    plan = _plan(reports.nowcast_pm25(spark, small_dir))
    window_lines = [line for line in plan.split("\n") if "Window [" in line]
    assert window_lines and all("_bucket" in line for line in window_lines)
    assert "partial_avg" in plan
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_monthly_reports_combine_before_the_shuffle(spark, small_dir):
    assert "partial_avg" in _plan(reports.station_pollutant_trend(spark, small_dir))
    assert "partial_count" in _plan(reports.aqi_category_counts(spark, small_dir))
