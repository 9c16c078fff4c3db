"""Upserts: batch order and replays do not change the result; the incremental mart equals a rebuild."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from airshed.operators import aggregates as agg
from airshed.operators import cleaning
from airshed.plans import inputs
from airshed.plans.merges import HOURLY_COLUMNS, merge_history, merge_history_exports, merge_history_revisions, merge_hourly, refresh_mart_daily_aqi, with_export_order
from airshed.plans.reference_sql import MERGE_HISTORY_EXPORTS_SQL
from airshed.plans.silver import write_hourly_silver
from airshed.schemas import HISTORY_TEXT, INDICES, POLLUTANTS
from tests import golden
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(map(str, df.select(*cols).collect()))


def _run_slices(df, n):
    b = df.agg(F.min("run_ts").alias("lo"), F.max("run_ts").alias("hi")).first()
    step = (b.hi - b.lo) / n
    edges = [b.lo + step * i for i in range(n)] + [b.hi + dt.timedelta(seconds=1)]
    return [df.where((F.col("run_ts") >= a) & (F.col("run_ts") < z)) for a, z in zip(edges[:-1], edges[1:])]


def test_hourly_merge_in_batches_equals_one_batch(spark, scratch):
    bronze = inputs.bronze_hourly(spark, data_dir("odd"))
    whole = merge_hourly(spark, f"{scratch}/one", bronze)
    for part in _run_slices(bronze, 3):
        merged = merge_hourly(spark, f"{scratch}/many", part)
    assert _rows(merged, HOURLY_COLUMNS) == _rows(whole, HOURLY_COLUMNS)
    again = merge_hourly(spark, f"{scratch}/many", bronze)
    assert _rows(again, HOURLY_COLUMNS) == _rows(whole, HOURLY_COLUMNS)
    keys = whole.groupBy("station_id", "sensor_id", "observed_at").count()
    assert keys.where("count > 1").count() == 0


def test_history_revision_replaces_earlier_line(spark, scratch):
    first = spark.createDataFrame([(1, "01-02-26", "10", "", "", "", "", "", "", "", "", "50", "20")], HISTORY_TEXT)
    revised = spark.createDataFrame([(1, "01-02-26", "10", "", "", "", "", "", "", "", "", "55", "20")], HISTORY_TEXT)
    merge_history(spark, f"{scratch}/h", first, load_seq=1)
    out = merge_history(spark, f"{scratch}/h", revised, load_seq=2).collect()
    assert len(out) == 1 and out[0].us_aqi == 55.0 and out[0].revisions == 2
    for load_seq, text in ((1, first), (2, revised)):  # repeated loads change nothing
        assert merge_history(spark, f"{scratch}/h", text, load_seq=load_seq).collect() == out


def test_later_line_of_an_export_wins_whatever_the_file_sizes(spark, scratch):
    def line(station, aqi):
        return (station, "01-02-26", "10", "", "", "", "", "", "", "", "", aqi, "20")

    files = {"a": [line(1, "50"), line(2, "60"), line(2, "65")], "b": [line(1, "55"), *(line(s, "70") for s in range(10, 3000))]}
    for name, lines in files.items():
        table = spark.createDataFrame(lines, HISTORY_TEXT).toPandas()
        os.makedirs(f"{scratch}/daily_history.parquet", exist_ok=True)
        table.to_parquet(f"{scratch}/daily_history.parquet/{name}.parquet", index=False)
    merged = merge_history_revisions(spark, scratch, f"{scratch}/merged").where("station_id < 10")
    assert {(r.station_id, r.us_aqi, r.revisions) for r in merged.collect()} == {(1, 55.0, 2), (2, 65.0, 2)}


def test_incremental_mart_equals_rebuild_golden(spark, scratch):
    hist_silver = cleaning.history_to_silver(golden.history_text(spark))
    hist_silver.write.parquet(f"{scratch}/silver_history")
    silver_history = spark.read.parquet(f"{scratch}/silver_history")
    refresh_mart_daily_aqi(spark, f"{scratch}/mart", f"{scratch}/silver_hourly", f"{scratch}/silver_history",
                           new_history=silver_history)
    hourly = cleaning.hourly_to_silver(golden.bronze_hourly(spark))
    # Two loads: 8 April, then the rest (9 April alone has no AQI and would be rejected).
    for batch in (hourly.where(F.col("date") == "2026-04-08"),
                  hourly.where((F.col("date") != "2026-04-08") | F.col("date").isNull())):
        write_hourly_silver(batch, f"{scratch}/silver_hourly")
        mart = refresh_mart_daily_aqi(spark, f"{scratch}/mart", f"{scratch}/silver_hourly",
                                      f"{scratch}/silver_history", new_hourly=batch)
    got = [(r.observed_at, r.us_aqi, r.european_aqi, r.us_aqi_7d_avg, r.aqi_category)
           for r in mart.orderBy("observed_at").collect()]
    assert got == golden.EXPECTED_DAILY_AQI
    # Refreshing with nothing new changes nothing.
    same = refresh_mart_daily_aqi(spark, f"{scratch}/mart", f"{scratch}/silver_hourly", f"{scratch}/silver_history")
    assert _rows(same, same.columns) == _rows(mart, mart.columns)


def test_incremental_mart_equals_rebuild_tables(spark, scratch):
    root = data_dir("sf0.001")
    now = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    hist = cleaning.history_to_silver(inputs.history_text(spark, root), now)
    hist.write.parquet(f"{scratch}/sh")
    refresh_mart_daily_aqi(spark, f"{scratch}/mart", f"{scratch}/sy", f"{scratch}/sh",
                           new_history=spark.read.parquet(f"{scratch}/sh"))
    for part in _run_slices(inputs.bronze_hourly(spark, root), 3):
        batch = cleaning.hourly_to_silver(part, now).checkpoint()
        write_hourly_silver(batch, f"{scratch}/sy")
        mart = refresh_mart_daily_aqi(spark, f"{scratch}/mart", f"{scratch}/sy", f"{scratch}/sh", new_hourly=batch)
    full = inputs.daily_aqi(spark, root)
    assert _rows(mart, full.columns) == _rows(full, full.columns)


def test_old_reading_rewrites_only_the_months_its_window_reaches(spark, scratch):
    from airshed.operators.merge import refresh_daily_aqi

    def staged(rows):
        columns = ", ".join(f"{c} double" for c in (*POLLUTANTS, *INDICES))
        return spark.createDataFrame([(s, d, *[None] * len(POLLUTANTS), v, v) for s, d, v in rows], f"station_id long, observed_at date, {columns}")

    first = dt.date(2024, 1, 1)
    old = [(s, first + dt.timedelta(days=5 * i), float(s * 10 + i % 7)) for s in (1, 2) for i in range(60)]
    none = staged([]).withColumn("observed_at", F.col("observed_at").cast("timestamp_ntz"))

    def refresh(history, touched):
        return refresh_daily_aqi(spark, f"{scratch}/mart", staged(history), none, staged(touched))

    def files():
        return {(d, f) for d in os.listdir(f"{scratch}/mart") if "=" in d for f in os.listdir(f"{scratch}/mart/{d}") if f.endswith(".parquet")}

    refresh(old, old)
    before = files()
    new = [(1, dt.date(1970, 1, 1), 99.0)]
    mart = refresh(old + new, new)
    # the six rows of the station that follow end on 26 January 2024
    assert {d for d, _ in files() ^ before} == {"month=1970-01-01", "month=2024-01-01"}
    want = agg.mart_daily_aqi(staged(old + new), none, ("station_id",))
    assert _rows(mart, want.columns) == _rows(want, want.columns)


def test_exports_merged_in_any_order_keep_the_latest_line(spark, scratch):
    root = data_dir("odd")
    whole = merge_history_exports(spark, root)
    lines = with_export_order(spark.read.parquet(f"{root}/history_exports.parquet"))
    for i in (1, 0, 1):
        merged = merge_history(spark, f"{scratch}/h", lines.where(F.pmod("export_id", F.lit(2)) == i))
    assert _rows(merged, whole.columns) == _rows(whole, whole.columns)
    assert_same(whole, duck(root).sql(MERGE_HISTORY_EXPORTS_SQL))
