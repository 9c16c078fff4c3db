"""Readers of raw files, strict staging and the row gates (inputs invented for the tests)."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from airshed.operators import cleaning
from airshed.operators.quality import require_any_value, require_rows
from airshed.schemas import BRONZE_HOURLY
from airshed.sources import readers, sinks
from tests import golden


def test_history_csv_is_read_as_text(spark, scratch):
    path = os.path.join(scratch, "history.csv")
    with open(path, "w") as f:
        f.write("station_id,date,pm10,pm2_5,carbon_monoxide,nitrogen_dioxide,sulphur_dioxide,ozone,"
                "aerosol_optical_depth,dust,uv_index,us_aqi,european_aqi\n")
        f.write("7," + golden.HISTORY_CSV.splitlines()[0] + "\n")
        f.write("7,13-02-26,20.125,12,300,10,5,40,0.2,0,6,50.04,30\n")
    df = readers.read_historical_csv(spark, path)
    assert dict(df.dtypes)["pm10"] == "string" and dict(df.dtypes)["date"] == "string"
    silver = cleaning.history_to_silver(df)
    assert sorted(r.date for r in silver.collect()) == ["2026-02-09", "2026-02-13"]


def test_multiline_json_declares_doubles(spark, scratch):
    # Three one-object files whose pm10 is an integer, a decimal and null.
    for i, pm10 in enumerate([30, 30.5, None]):
        body = {"station_id": 1, "sensor_id": 2, "observed_at": "2026-04-08T12:00", "pm10": pm10, "us_aqi": 60}
        os.makedirs(f"{scratch}/bronze/{i:02d}", exist_ok=True)
        with open(f"{scratch}/bronze/{i:02d}/air_quality.json", "w") as f:
            json.dump(body, f, indent=2)
    df = readers.read_hourly_json(spark, f"{scratch}/bronze/*/air_quality.json", multiline=True)
    assert dict(df.dtypes)["pm10"] == "double"
    assert sorted((r.pm10 for r in df.collect()), key=lambda v: (v is None, v)) == [30.0, 30.5, None]


def test_scan_parquet_ignores_other_files(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    with open(f"{scratch}/t/notes.txt", "w") as f:
        f.write("not data")
    assert readers.scan_parquet(spark, f"{scratch}/t").count() == 3


def test_publish_table_reads_back_by_name(spark, scratch):
    t = sinks.publish_table(spark.range(4).withColumn("v", F.col("id") * 2), "golden_numbers", f"{scratch}/n")
    assert t.count() == 4 and spark.table("golden_numbers").count() == 4


def test_strict_staging_parses_clean_times(spark):
    silver = cleaning.hourly_to_silver(golden.bronze_hourly(spark))
    staged = cleaning.stage_hourly(silver)
    assert staged.count() == 5
    assert dict(staged.dtypes)["observed_at"] == "timestamp_ntz"


def test_strict_staging_fails_on_seconds(spark):
    rows = [(1, 1, golden.RUN, None, "2026-04-08T12:00:30", 0.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 60, 20)]
    silver = cleaning.hourly_to_silver(spark.createDataFrame(rows, BRONZE_HOURLY))
    assert cleaning.invalid_reading_times(silver).count() == 1
    with pytest.raises(Exception):
        cleaning.stage_hourly(silver).collect()


def test_row_gates(spark):
    with pytest.raises(cleaning.GateError):
        require_rows(spark.range(0))
    assert require_rows(spark.range(2)) == 2
    nulls = spark.createDataFrame([(None,), (None,)], "us_aqi double")
    with pytest.raises(cleaning.GateError):
        require_any_value(nulls)
    assert require_any_value(spark.createDataFrame([(None,), (5.0,)], "us_aqi double")) == 2
