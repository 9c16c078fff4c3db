"""Plan shape: no Python in any job's plan, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from airshed.plans import checks, marts, operations, reports, silver
from tests.conftest import data_dir

LAZY_JOBS = [
    marts.mart_daily_aqi_all_stations, marts.mart_daily_aqi_calendar_frame, marts.pm_trend, marts.aqi_trend,
    reports.aqi_category_share_by_year, reports.city_daily_aqi, reports.unhealthy_streaks, reports.history_gaps,
    reports.dominant_pollutant, reports.sensor_agreement, reports.approx_distinct_sensors_per_day,
    operations.latest_reading_per_station, operations.late_arrival_report, operations.api_error_summary,
    silver.duplicate_readings_report, checks.check_unique_days,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_mart_reads_only_needed_hourly_columns(spark):
    plan = _plan(marts.mart_daily_aqi_all_stations(spark, data_dir("sf0.001")))
    hourly_scan = [line for line in plan.splitlines() if "hourly_readings" in line]
    assert hourly_scan
    assert all("pm10" not in line and "latitude" not in line for line in hourly_scan)


def test_null_filter_reaches_the_scan(spark):
    plan = _plan(silver.duplicate_readings_report(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(observed_at)]" in plan


@pytest.mark.parametrize(
    "job",
    [operations.latest_reading_per_station, operations.hourly_completeness, silver.duplicate_readings_report,
     reports.sensor_agreement, reports.hour_of_day_profile, marts.mart_daily_aqi_all_stations],
    ids=lambda j: j.__name__,
)
def test_reading_aggregates_are_partial_before_the_shuffle(spark, job):
    # A station holding most readings must reach the shuffle as one partial row per task.
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "partial_" in plan
    scan_side = plan[plan.rindex("Exchange"):]
    assert "HashAggregate" in scan_side or "ObjectHashAggregate" in scan_side or "SortAggregate" in scan_side


def test_partition_filter_prunes_statically(spark, scratch):
    from pyspark.sql import functions as F

    from airshed.operators.merge import partition_filter

    df = spark.createDataFrame(
        [(1, "2026-04-08"), (2, "2026-04-09"), (3, None)], "v long, d string"
    ).withColumn("date", F.to_date("d")).drop("d")
    df.write.partitionBy("date").parquet(f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    batch = spark.createDataFrame([(9, None)], "v long, date date").unionByName(
        spark.createDataFrame([(8,)], "v long").withColumn("date", F.to_date(F.lit("2026-04-09")))
    )
    pruned = table.where(partition_filter(batch, ["date"]))
    assert sorted(r.v for r in pruned.collect()) == [2, 3]
    assert "PartitionFilters: [" in _plan(pruned) and "concat_ws" in _plan(pruned)
    assert partition_filter(batch.where("false"), ["date"]) is None


def test_station_join_broadcasts_only_what_statistics_show_to_be_small(spark):
    from airshed.operators import joins

    facts = spark.range(100).withColumnRenamed("id", "station_id")
    dim = spark.range(10).withColumnRenamed("id", "station_id")
    assert "BroadcastHashJoin" in _plan(joins.attach(facts, dim))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(joins.attach(facts, dim))
        assert joins.attach(facts, dim).count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
