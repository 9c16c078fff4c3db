"""Results stay exact when one station holds most of the rows."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from airshed.operators import aggregates as agg
from airshed.operators import cleaning
from airshed.operators.quality import split_by_group_gate
from airshed.plans import inputs
from airshed.plans import reference_sql as R
from tests.compare import assert_same
from tests.conftest import data_dir

HOT = 4100000000001


def _skewed(df):
    # Two thirds of the rows are moved onto one station (rows copied from the tables).
    return df.withColumn(
        "station_id", F.when(F.xxhash64(*df.columns) % 3 != 0, F.lit(HOT)).otherwise(F.col("station_id"))
    )


def test_marts_under_a_hot_station(spark, scratch):
    root = data_dir("odd")
    bronze = _skewed(inputs.bronze_hourly(spark, root))
    history = _skewed(inputs.history_text(spark, root))
    bronze.write.parquet(f"{scratch}/hourly_readings.parquet")
    history.write.parquet(f"{scratch}/daily_history.parquet")
    b = spark.read.parquet(f"{scratch}/hourly_readings.parquet")
    h = spark.read.parquet(f"{scratch}/daily_history.parquet")
    assert b.where(F.col("station_id") == HOT).count() > b.count() / 2

    con = duckdb.connect()
    con.execute(f"CREATE VIEW hourly_readings AS SELECT * FROM read_parquet('{scratch}/hourly_readings.parquet/*.parquet')")
    con.execute(f"CREATE VIEW daily_history AS SELECT * FROM read_parquet('{scratch}/daily_history.parquet/*.parquet')")

    staged_history = cleaning.stage_historical(cleaning.history_to_silver(h))
    staged_hourly = cleaning.stage_hourly_lenient(cleaning.hourly_to_silver(b))
    mart = agg.mart_daily_aqi(staged_history, staged_hourly, ("station_id",))
    assert_same(mart, con.sql(R.BUILD_MART_DAILY_AQI_SQL))
    pollutants = agg.mart_pollutants(staged_history, staged_hourly, ("station_id",))
    assert_same(pollutants, con.sql(R.BUILD_MART_POLLUTANTS_SQL))

    silver = cleaning.hourly_to_silver(b)
    ok, rejected = split_by_group_gate(silver, ["station_id", "date"])
    assert ok.count() + rejected.count() == silver.count()
    groups = rejected.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("rows"))
    assert_same(groups, con.sql(R.GATE_STATION_DAYS_WITHOUT_AQI_SQL))
