"""Nowcast, forecast and dashboard on small invented series, against hand-worked or plain Python results."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.operators.forecast import SPANS, forecast_next_day
from airshed.operators.nowcast import nowcast, pm2_5_aqi
from airshed.plans.dashboard import refresh_dashboard
from airshed.plans.outlook import forecast_daily_aqi
from airshed.plans import inputs
from airshed.plans.recovery import backfill_hours, backfill_missing_hours, extend_history
from airshed.sources.sinks import publish_table
from tests.conftest import data_dir

DAY = dt.date(2026, 1, 1)


def readings(spark, values):
    """Readings of station 1: (hour of the day, minute, pm2_5)."""
    rows = [(1, dt.datetime(2026, 1, 1 + h // 24, h % 24, m), v) for h, m, v in values]
    return spark.createDataFrame(rows, "station_id long, observed_at timestamp_ntz, pm2_5 double")


def by_hour(frame):
    return {(r.observed_hour - dt.datetime(2026, 1, 1)).total_seconds() / 3600: (r.nowcast, r.us_aqi) for r in frame.collect()}


def test_nowcast_of_hand_worked_hours(spark):
    got = by_hour(nowcast(readings(spark, [(0, 0, 10.0), (1, 0, 20.0), (1, 30, 40.0), (2, 5, float("nan")), (2, 6, -1.0), (2, 7, None), (5, 0, 12.0), (17, 0, 0.0), (18, 0, 0.0)])))
    # hour 1 averages 30; a third of the range would weigh less than a half, so the weight is a half
    assert got == {
        1: (pytest.approx((30 + 10 / 2) / 1.5), 77),
        2: (pytest.approx((30 / 2 + 10 / 4) / 0.75), 77),
        18: (0.0, 0),
        19: (0.0, 0),
    }


def test_aqi_at_the_edges_of_its_bands(spark):
    edges = {0.0: 0, 9.0: 50, 9.09: 50, 9.1: 51, 35.4: 100, 35.5: 101, 55.4: 150, 55.5: 151, 125.4: 200, 125.5: 201, 225.4: 300, 225.5: 301, 325.4: 500, 325.5: 500, 1e300: 500, float("inf"): 500}
    rows = spark.createDataFrame([(c,) for c in [*edges, None]], "c double").select("c", pm2_5_aqi(F.col("c")).alias("aqi"))
    assert {r.c: r.aqi for r in rows.collect()} == {**edges, None: None}


def series(seed: int, n: int = 120):
    rng = random.Random(seed)
    return [(s, DAY + dt.timedelta(days=i), 60.0 + 10 * s + rng.gauss(0, 15)) for s in range(1, 5) for i in range(n) if rng.random() > 0.1]


def plain_forecast(rows, cutoff):
    """Station and day to (value, baseline, prediction), fitted with numpy on lists."""
    cases = []
    for s in {r[0] for r in rows}:
        own = sorted((d, v) for station, d, v in rows if station == s and v is not None and 0 <= v <= 500)
        for i, (d, v) in enumerate([*own, (own[-1][0] + dt.timedelta(days=1), None)] if own else []):
            if i:
                cases.append((s, d, v, [np.mean([x for _, x in own[max(0, i - n) : i]]) for n in SPANS] + [1.0]))
    past = [c for c in cases if c[1] < cutoff and c[2] is not None]
    weights = np.linalg.lstsq(np.array([c[3] for c in past]), np.array([c[2] for c in past]), rcond=None)[0]
    return {(s, d): (v, f[0], min(500.0, max(0.0, float(np.dot(f, weights))))) for s, d, v, f in cases if d >= cutoff}


def forecasts(spark, rows, cutoff):
    frame = spark.createDataFrame(rows, "station_id long, observed_at date, us_aqi double")
    return {(r.station_id, r.observed_at): (r.us_aqi, r.baseline, r.predicted) for r in forecast_next_day(frame, cutoff).collect()}


def test_forecast_equals_a_plain_fit_and_ignores_what_comes_later(spark):
    odd = [(1, DAY + dt.timedelta(days=200), float("nan")), (1, DAY + dt.timedelta(days=201), None), (1, DAY + dt.timedelta(days=202), 501.0), (9, DAY + dt.timedelta(days=100), 50.0)]
    rows, cutoff = series(1) + odd, DAY + dt.timedelta(days=80)
    got, want = forecasts(spark, rows, cutoff), plain_forecast(rows, cutoff)
    assert got.keys() == want.keys() and (9, DAY + dt.timedelta(days=101)) in got
    assert all(got[k][0] == want[k][0] and got[k][1:] == pytest.approx(want[k][1:], rel=1e-6) for k in want)
    later = DAY + dt.timedelta(days=100)
    changed = forecasts(spark, [(s, d, v if d < later or v is None else 500 - v) for s, d, v in rows], cutoff)
    assert all(changed[k][2] == got[k][2] for k in got if k[1] <= later)
    assert forecasts(spark, rows[:1], DAY) == {(1, rows[0][1] + dt.timedelta(days=1)): (None, rows[0][2], rows[0][2])}


def test_forecast_beats_the_latest_value(spark):
    known = forecast_daily_aqi(spark, data_dir("sf0.01")).where("us_aqi is not null")
    error = known.agg(F.count("*").alias("n"), F.avg(F.abs(F.col("predicted") - F.col("us_aqi"))).alias("own"), F.avg(F.abs(F.col("baseline") - F.col("us_aqi"))).alias("base")).first()
    assert error.n >= 100 and error.own < error.base


def test_dashboard_reads_the_stored_marts_alone(spark, scratch):
    days = [(1, DAY, 150.0), (1, DAY + dt.timedelta(days=30), None), (2, DAY, float("nan"))]
    publish_table(spark.createDataFrame(days, "station_id long, observed_at date, us_aqi double"), "small_aqi", f"{scratch}/aqi")
    pm = [(1, DAY + dt.timedelta(days=30), 16.0, 45.0), (1, DAY + dt.timedelta(days=30), 17.0, None), (3, DAY, None, float("nan"))]
    publish_table(spark.createDataFrame(pm, "station_id long, observed_at date, pm2_5 double, pm10 double"), "small_pm", f"{scratch}/pm")
    got = {r.station_id: tuple(r)[2:] for r in refresh_dashboard(spark, f"{scratch}/out", "small_aqi", "small_pm").collect()}
    nan = pytest.approx(float("nan"), nan_ok=True)
    assert got == {1: (2, 150.0, 1, 16.5, 45.0, 1, 0), 2: (1, nan, 1, None, None, 0, 0), 3: (0, None, 0, None, nan, 0, 1)}


def test_backfill_adds_nothing_when_run_again(spark, scratch):
    root, silver = data_dir("odd"), f"{scratch}/silver"
    first = sorted(backfill_missing_hours(spark, root, silver).collect(), key=str)
    again = sorted(backfill_missing_hours(spark, root, silver).collect(), key=str)
    assert first and again == first
    responses = spark.read.parquet(f"{root}/api_responses.parquet")
    nothing = spark.createDataFrame([], "station_id long, observed_at string")
    more = backfill_hours(spark, responses, nothing, silver)
    assert more.count() > len(first)
    assert more.groupBy("station_id", "timestamp").count().where("count > 1").count() == 0


def test_dominant_pollutant_is_the_one_furthest_above_its_guideline(spark, monkeypatch):
    from airshed.plans import reports
    from airshed.schemas import POLLUTANTS

    nan = float("nan")
    # pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, sulphur_dioxide, ozone; two rows of one day are averaged
    rows = [(1, 90.0, 15.0, 4000.0, 25.0, 40.0, 100.0), (2, 45.0, 15.0, 0.0, 0.0, 0.0, 0.0), (3, -1.0, nan, None, 5.0, 2.0, 19.0), (4, None, nan, -999.0, None, None, None), (5, 0.0, 0.0, 0.0, 0.0, 0.0, 100.0), (5, 135.0, 0.0, 0.0, 0.0, 0.0, 100.0)]
    mart = spark.createDataFrame([(s, DAY, *v) for s, *v in rows], f"station_id long, observed_at date, {', '.join(f'{c} double' for c in POLLUTANTS)}")
    monkeypatch.setattr(inputs, "daily_pollutants", lambda *_: mart)
    got = {r.station_id: r[2] for r in reports.dominant_pollutant(spark, "").collect()}
    assert got == {1: "pm10", 2: "pm10", 3: "nitrogen_dioxide", 4: None, 5: "pm10"}


def test_history_extended_once_is_complete(spark, scratch):
    hourly, history = inputs.staged_hourly(spark, data_dir("odd")), inputs.staged_history(spark, data_dir("odd"))
    new = extend_history(spark, hourly, history, f"{scratch}/export")
    assert new.count() > 0
    assert extend_history(spark, hourly, history.unionByName(new), f"{scratch}/again").count() == 0
