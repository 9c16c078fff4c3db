"""The refresh run from raw files written by the test (the hand-made case)."""

from __future__ import annotations

import json
import os

from airshed.plans.pipeline import run_pipeline
from tests import golden

HEADER = ("station_id,date,pm10,pm2_5,carbon_monoxide,nitrogen_dioxide,sulphur_dioxide,ozone,"
          "aerosol_optical_depth,dust,uv_index,us_aqi,european_aqi")


def test_pipeline_from_raw_files(spark, scratch):
    # One indented JSON object per file under <run date>/<hour>/, as a poller lands them.
    for i, row in enumerate(golden.bronze_hourly(spark).collect()):
        record = row.asDict()
        record["run_ts"] = record["run_ts"].isoformat()
        folder = os.path.join(scratch, "bronze", "2026-04-10", f"{i:02d}")
        os.makedirs(folder)
        with open(os.path.join(folder, "air_quality.json"), "w") as f:
            json.dump(record, f, indent=2)
    with open(os.path.join(scratch, "history.csv"), "w") as f:
        f.write(HEADER + "\n")
        for line in golden.HISTORY_CSV.splitlines():
            f.write(f"{golden.STATION},{line}\n")
    stations = spark.createDataFrame([(golden.STATION,)], "station_id long")
    report = run_pipeline(
        spark, f"{scratch}/bronze/*/*/air_quality.json", f"{scratch}/history.csv", stations, f"{scratch}/out"
    )
    failing = {(r.table_name, r.check_name): r.failures for r in report.collect() if r.failures}
    assert failing == {
        ("mart_daily_aqi", "not_null"): 1,
        ("mart_daily_aqi", "accepted_values"): 1,
        ("mart_pollutants", "unique"): 1,
        ("mart_pollutants", "non_negative"): 1,
    }
    mart = spark.read.parquet(f"{scratch}/out/marts/daily_aqi").orderBy("observed_at")
    got = [(r.observed_at, r.us_aqi, r.european_aqi, r.us_aqi_7d_avg, r.aqi_category) for r in mart.collect()]
    assert got == golden.EXPECTED_DAILY_AQI
    assert os.path.isdir(f"{scratch}/out/checks/freshness")


def test_refresh_stops_before_hourly_writes_when_gated(spark, scratch):
    import pytest

    from airshed.operators.cleaning import GateError
    from airshed.plans.pipeline import refresh
    from pyspark.sql import functions as F

    bronze = golden.bronze_hourly(spark).withColumn("us_aqi", F.lit(None).cast("bigint"))
    stations = spark.createDataFrame([(golden.STATION,)], "station_id long")
    with pytest.raises(GateError):
        refresh(spark, bronze, golden.history_text(spark), stations, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out/silver/hourly")
    assert not os.path.exists(f"{scratch}/out/marts")


def test_pipeline_of_a_single_location_has_no_station_anywhere(spark, scratch):
    import glob

    folder = os.path.join(scratch, "bronze")
    os.makedirs(folder)
    for i, (time, aqi) in enumerate([("2026-04-08T12:00", 60.5), ("2026-04-09T12:00", None), ("2026-04-10T12:00", 80)]):
        with open(os.path.join(folder, f"{i}.json"), "w") as f:
            json.dump({"ingested_at": "2026-04-10T12:00:00+00:00", "observed_at": time, "pm10": 10, "pm2_5": 5.5, "us_aqi": aqi}, f, indent=2)
    with open(os.path.join(scratch, "history.csv"), "w") as f:
        f.write("\n".join([HEADER.removeprefix("station_id,"), "07-04-26,1,1,1,1,1,1,1,1,1,1e18,7", "08-04-26,1,1,1,1,1,1,1,1,1,60.3,7"]))
    report = run_pipeline(spark, f"{folder}/*.json", f"{scratch}/history.csv", None, f"{scratch}/out")
    assert report.count() == 10
    assert {r.column_name for r in report.where("check_name = 'unique'").collect()} == {"observed_at"}
    mart = spark.read.parquet(f"{scratch}/out/marts/daily_aqi").orderBy("observed_at").collect()
    assert [(r.us_aqi, r.us_aqi_7d_avg, r.aqi_category) for r in mart[:3]] == [
        (1e18, 1e18, "Hazardous"), (60.4, 5e17, "Moderate"), (None, 5e17, "Unknown")
    ]
    for path in glob.glob(f"{scratch}/out/*/*"):
        assert not {"station_id", "sensor_id"} & set(spark.read.parquet(path).columns)


def test_marts_build_with_absurd_values(spark):
    from airshed.operators import aggregates as agg

    rows = [(1, f"2026-01-{d:02d}", v) for d, v in enumerate([1e300, 1e18, 50.05, float("inf"), None], 1)]
    daily = spark.createDataFrame(rows, "station_id long, observed_at string, us_aqi double")
    got = agg.with_rolling_mean(daily, n=2, keys=("station_id",)).orderBy("observed_at").collect()
    assert [r.us_aqi_7d_avg for r in got] == [1e300, 5e299, 5e17, float("inf"), float("inf")]
