"""Gates write nothing on failure; sinks prune, replace slots and compact without loss."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airshed.operators import cleaning
from airshed.operators.quality import split_by_group_gate
from airshed.plans.silver import write_hourly_silver
from airshed.schemas import BRONZE_HOURLY, HISTORY_TEXT
from airshed.sources import readers, sinks
from tests import golden


def _bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_HOURLY)


def _row(obs, us, station=1, sensor=1, run=dt.datetime(2026, 4, 1, 0, 0, 1)):
    return (station, sensor, run, "2026-04-01T00:00:01+00:00", obs, 1.0, 2.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, us, 3)


def test_empty_hourly_batch_writes_nothing(spark, scratch):
    silver = cleaning.hourly_to_silver(_bronze(spark, []))
    with pytest.raises(cleaning.GateError):
        write_hourly_silver(silver, f"{scratch}/silver")
    assert not os.path.exists(f"{scratch}/silver")


def test_all_null_aqi_batch_writes_nothing(spark, scratch):
    silver = cleaning.hourly_to_silver(_bronze(spark, [_row("2026-04-01T00:00", None), _row(None, None)]))
    with pytest.raises(cleaning.GateError):
        write_hourly_silver(silver, f"{scratch}/silver")
    assert not os.path.exists(f"{scratch}/silver")


def test_some_null_aqi_passes_and_appends_twice(spark, scratch):
    silver = cleaning.hourly_to_silver(_bronze(spark, [_row("2026-04-01T00:00", 10), _row("2026-04-01T01:00", None)]))
    write_hourly_silver(silver, f"{scratch}/silver")
    write_hourly_silver(silver, f"{scratch}/silver")
    assert spark.read.parquet(f"{scratch}/silver").count() == 4  # appends never deduplicate


def test_blank_history_fails(spark):
    blank = spark.createDataFrame([(1, "01-01-26") + ("",) * 11, (1, "02-01-26") + (None,) * 11], HISTORY_TEXT)
    with pytest.raises(cleaning.GateError):
        cleaning.gate_history(blank)
    header_only = spark.createDataFrame([], HISTORY_TEXT)
    with pytest.raises(cleaning.GateError):
        cleaning.gate_history(header_only)


def test_nan_only_history_line_is_kept(spark):
    line = spark.createDataFrame([(1, "01-01-26", "NaN") + ("",) * 10], HISTORY_TEXT)
    assert cleaning.history_to_silver(line).count() == 1


def test_grouped_gate_keeps_good_groups(spark):
    rows = [_row("2026-04-01T00:00", None, station=1), _row("2026-04-01T01:00", None, station=1),
            _row("2026-04-01T00:00", 5, station=2), _row("2026-04-01T01:00", None, station=2)]
    silver = cleaning.hourly_to_silver(_bronze(spark, rows))
    ok, rejected = split_by_group_gate(silver, ["station_id", "date"])
    assert sorted(r.station_id for r in ok.collect()) == [2, 2]
    assert sorted(r.station_id for r in rejected.collect()) == [1, 1]


def test_scan_partitioned_prunes(spark, scratch):
    silver = cleaning.hourly_to_silver(golden.bronze_hourly(spark))
    sinks.append_partitioned(silver, f"{scratch}/silver")
    scan = readers.scan_partitioned(spark, f"{scratch}/silver", "2026-04-09", "2026-04-10")
    assert scan.count() == 2
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert readers.scan_partitioned(spark, f"{scratch}/silver").count() == 6


def test_land_bronze_replaces_only_its_slots(spark, scratch):
    a = _bronze(spark, [_row("2026-04-01T00:00", 1, run=dt.datetime(2026, 4, 1, 0, 0, 1)),
                        _row("2026-04-01T01:00", 2, run=dt.datetime(2026, 4, 1, 1, 0, 1))])
    sinks.land_bronze(a, f"{scratch}/bronze")
    b = _bronze(spark, [_row("2026-04-01T01:00", 7, run=dt.datetime(2026, 4, 1, 1, 0, 2))])
    sinks.land_bronze(b, f"{scratch}/bronze")
    back = readers.read_hourly_json(spark, f"{scratch}/bronze", multiline=False)
    assert sorted(r.us_aqi for r in back.collect()) == [1, 7]


def test_compaction_keeps_rows_and_partitions(spark, scratch):
    silver = cleaning.hourly_to_silver(golden.bronze_hourly(spark))
    path = f"{scratch}/silver"
    for _ in range(4):
        sinks.append_partitioned(silver.repartition(3), path, files_per_partition=2)
    before = sorted(map(str, spark.read.parquet(path).collect()))
    files_before = sum(len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(path))
    after_df = sinks.compact_partitions(spark, path)
    after = sorted(map(str, after_df.collect()))
    files_after = sum(len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(path))
    assert before == after
    assert files_after < files_before
    assert {r.date for r in after_df.select("date").distinct().collect()} == {
        r.date for r in silver.select("date").distinct().collect()
    }


def test_register_external_recovers_partitions(spark, scratch):
    silver = cleaning.hourly_to_silver(golden.bronze_hourly(spark))
    sinks.append_partitioned(silver, f"{scratch}/silver")
    table = sinks.register_external(spark, "golden_silver", f"{scratch}/silver", partition_by=("date",))
    assert table.count() == 6
    assert table.where(F.col("date").isNull()).count() == 1
    sinks.append_partitioned(silver, f"{scratch}/silver")
    assert sinks.refresh_external(spark, "golden_silver").count() == 12


def test_compaction_of_a_day_range_leaves_other_days(spark, scratch):
    silver = cleaning.hourly_to_silver(golden.bronze_hourly(spark))
    path = f"{scratch}/silver"
    for _ in range(3):
        sinks.append_partitioned(silver, path, files_per_partition=2)

    def files(day):
        folder = f"{path}/date={day}"
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    untouched = files("2026-04-10")
    sinks.compact_partitions(spark, path, start="2026-04-08", end="2026-04-09")
    assert files("2026-04-10") == untouched
    assert len(files("2026-04-08")) == 1
    assert spark.read.parquet(path).count() == 18


def test_compaction_switches_days_and_keeps_every_row_when_stopped(spark, scratch, monkeypatch):
    import pytest
    from pyspark.sql.catalog import Catalog

    days = F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 3).cast("int"))
    rows = spark.range(90).withColumn("date", F.when(F.col("id") < 80, days))
    rows.repartition(6).write.partitionBy("date").parquet(f"{scratch}/silver")
    spark.range(100, 110).withColumn("date", F.lit("2026-02-01").cast("date")).coalesce(1).write.mode("append").partitionBy("date").parquet(f"{scratch}/silver")
    table = sinks.register_external(spark, "scattered", f"{scratch}/silver", ("date",))
    before, single = sorted(table.collect(), key=str), table.where("date = '2026-02-01'").inputFiles()

    switched = []
    run = type(spark).sql

    def stops(self, query, *args, **kwargs):
        if "SET LOCATION" in query:
            switched.append(query)
            if len(switched) == 2:
                raise RuntimeError("stopped")
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stops)
    with pytest.raises(RuntimeError):
        sinks.compact_table(spark, "scattered")
    monkeypatch.undo()
    Catalog(spark).refreshTable("scattered")
    assert sorted(spark.table("scattered").collect(), key=str) == before
    done = sinks.compact_table(spark, "scattered")
    assert sorted(done.collect(), key=str) == before
    assert len(done.inputFiles()) == 5 and set(single) <= set(done.inputFiles())
    assert sorted(spark.read.parquet(f"{scratch}/silver").select("id").collect()) == sorted(table.sparkSession.createDataFrame([(r.id,) for r in before], "id long").collect())
