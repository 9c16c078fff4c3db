"""Streaming jobs on small files written by the tests (all rows invented or copied from tables)."""

from __future__ import annotations

from pyspark.sql import functions as F

from airshed.operators import aggregates as agg
from airshed.operators import cleaning
from airshed.plans import inputs
from airshed.schemas import SILVER_HOURLY_COLUMNS
from airshed.plans import reference_sql
from airshed.streaming import daily_station_rollup, ingest_hourly_incremental, stream_episodes, unhealthy_episodes
from airshed.streaming.ingest import ingest_batch, new_readings
from airshed.streaming.rollup import daily_rollup
from tests import golden
from tests.compare import assert_frames_close, assert_same, duck
from tests.conftest import data_dir


def _one_record_per_file(df, path):
    for i, row in enumerate(df.collect()):
        df.sparkSession.createDataFrame([row], df.schema).coalesce(1).write.json(f"{path}/file={i:03d}")


def test_file_gate_rejects_reading_without_aqi(spark, scratch):
    _one_record_per_file(golden.bronze_hourly(spark), f"{scratch}/bronze")
    silver = ingest_hourly_incremental(
        spark, f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/cp", f"{scratch}/rejects"
    )
    assert silver.count() == 5
    assert spark.read.parquet(f"{scratch}/rejects").count() == 1
    hist = cleaning.stage_historical(cleaning.history_to_silver(golden.history_text(spark)))
    mart = agg.mart_daily_aqi(hist, cleaning.stage_hourly_lenient(silver), ("station_id",))
    last = mart.orderBy(F.col("observed_at").desc()).first()
    assert str(last.observed_at) == "2026-04-10" and last.us_aqi_7d_avg == 97.2


def test_new_readings_need_one_shuffle_and_compare_null_keys(spark):
    silver = cleaning.hourly_to_silver(golden.bronze_hourly(spark), keys=("station_id", "sensor_id", "run_ts"))
    silver = silver.withColumnRenamed("run_ts", "_run_ts")
    untimed = silver.limit(1).withColumns({"sensor_id": F.lit(99).cast("long"), "timestamp": F.lit(None).cast("string")})
    every = silver.union(silver).union(untimed)
    found = new_readings(every, None)
    assert found.count() == silver.select("station_id", "sensor_id", "timestamp").distinct().count() + 1
    assert new_readings(every, silver).select("sensor_id", "timestamp").collect() == [(99, None)]
    plan = new_readings(silver, silver)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_restart_and_replay_add_nothing(spark, scratch):
    bronze = inputs.bronze_hourly(spark, data_dir("sf0.001"))
    a, b = bronze.where("run_ts < '2026-03-01'"), bronze.where("run_ts >= '2026-03-01'")
    a.write.json(f"{scratch}/bronze/load=0")
    args = (spark, f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/cp", f"{scratch}/rejects")
    ingest_hourly_incremental(*args, gate="record")
    first = ingest_hourly_incremental(*args, gate="record").count()  # restart with nothing new
    b.write.json(f"{scratch}/bronze/load=1")
    final = ingest_hourly_incremental(*args, gate="record")
    # A batch replayed after a failure is compared with silver and adds nothing.
    replay = spark.read.json(f"{scratch}/bronze/load=1", schema=bronze.schema).withColumn("_file", F.lit("x"))
    ingest_batch(spark, replay, f"{scratch}/silver", f"{scratch}/rejects", 99, gate="record")
    again = spark.read.parquet(f"{scratch}/silver").select(*SILVER_HOURLY_COLUMNS)
    key = ["station_id", "sensor_id", "timestamp"]
    assert final.count() == again.count()
    assert again.groupBy(*key).count().where("count > 1").count() == 0
    expected = (
        cleaning.hourly_to_silver(bronze).where(F.col("us_aqi").isNotNull()).select(*key).distinct().count()
    )
    assert again.count() == expected
    assert first <= expected


def test_rollup_matches_batch_computation(spark, scratch):
    bronze = inputs.bronze_hourly(spark, data_dir("odd"))
    parts = [bronze.where("run_ts < '2026-02-15'"), bronze.where("run_ts >= '2026-02-15' and run_ts < '2026-04-01'"),
             bronze.where("run_ts >= '2026-04-01'")]
    for i, part in enumerate(parts):
        part.repartition(2).write.json(f"{scratch}/bronze/load={i}")
        out = daily_station_rollup(spark, f"{scratch}/bronze", f"{scratch}/table", f"{scratch}/cp")
    assert_frames_close(out, daily_rollup(bronze).select(*out.columns))


def test_episodes_equal_a_batch_run_for_any_order_of_arrival(spark, scratch):
    bronze = inputs.bronze_hourly(spark, data_dir("odd"))
    whole = unhealthy_episodes(bronze)
    assert_same(whole, duck(data_dir("odd")).sql(reference_sql.UNHEALTHY_EPISODES_SQL))
    part = F.pmod(F.xxhash64("observed_at"), F.lit(3))
    for i in (2, 0, 1):  # hours arrive scattered, so later files join episodes; each run goes on from the last
        bronze.where(part == i).repartition(2).write.json(f"{scratch}/bronze/load={i}")
        out = stream_episodes(spark, f"{scratch}/bronze", f"{scratch}/table", f"{scratch}/cp", max_files_per_trigger=1)
    assert_frames_close(out, whole)
    again = stream_episodes(spark, f"{scratch}/bronze", f"{scratch}/table", f"{scratch}/cp")
    assert_frames_close(again, whole)


def test_late_reading_joins_two_episodes(spark, scratch):
    def land(load, *hours):
        rows = [(7, f"2026-01-31T{h}", 200 + i) for i, h in enumerate(hours)]
        spark.createDataFrame(rows, "station_id long, observed_at string, us_aqi long").write.json(f"{scratch}/bronze/load={load}")
        out = stream_episodes(spark, f"{scratch}/bronze", f"{scratch}/table", f"{scratch}/cp")
        return sorted((str(r.started_at)[11:16], str(r.ended_at)[11:16], r.readings, r.peak_us_aqi) for r in out.collect())

    assert land(0, "10:00", "14:00") == [("10:00", "10:00", 1, 200.0), ("14:00", "14:00", 1, 201.0)]
    assert land(1, "12:00", "12:00", "16:01") == [("10:00", "14:00", 4, 201.0), ("16:01", "16:01", 1, 202.0)]
    assert land(2, "09:00") == [("09:00", "14:00", 5, 201.0), ("16:01", "16:01", 1, 202.0)]
