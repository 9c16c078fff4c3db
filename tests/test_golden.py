"""The marts and checks on the hand-made case."""

from __future__ import annotations

import pytest

from airshed.operators import aggregates as agg
from airshed.operators import cleaning
from airshed.plans.checks import quality_report_of
from tests import golden


@pytest.fixture(scope="module")
def staged(spark):
    hist = cleaning.stage_historical(cleaning.history_to_silver(golden.history_text(spark)))
    hourly = cleaning.stage_hourly_lenient(cleaning.hourly_to_silver(golden.bronze_hourly(spark)))
    return hist, hourly


def test_silver_and_staging_counts(spark, staged):
    silver_hist = cleaning.history_to_silver(golden.history_text(spark))
    assert silver_hist.count() == 11  # the blank line is dropped
    hist, hourly = staged
    assert hist.count() == 10  # 31 February has no valid day
    silver_hourly = cleaning.hourly_to_silver(golden.bronze_hourly(spark))
    assert silver_hourly.count() == 6
    assert hourly.count() == 5


def test_daily_aqi_mart(staged):
    hist, hourly = staged
    mart = agg.mart_daily_aqi(hist, hourly, ("station_id",)).orderBy("observed_at")
    got = [(r.observed_at, r.us_aqi, r.european_aqi, r.us_aqi_7d_avg, r.aqi_category) for r in mart.collect()]
    assert got == golden.EXPECTED_DAILY_AQI


def test_calendar_frame(staged):
    hist, hourly = staged
    mart = agg.mart_daily_aqi(hist, hourly, ("station_id",), frame="days").orderBy("observed_at")
    tail = [r.us_aqi_7d_avg for r in mart.collect()][-3:]
    assert tail == golden.EXPECTED_CALENDAR_TAIL


def test_pollutant_mart(staged):
    hist, hourly = staged
    mart = agg.mart_pollutants(hist, hourly, ("station_id",))
    assert mart.count() == 13
    rows = mart.collect()
    assert sum(1 for r in rows if str(r.observed_at) == "2026-04-08") == 2
    unrounded = [r.pm10 for r in rows if str(r.observed_at) == "2026-02-13"]
    assert unrounded == [20.125]
    hourly_rows = sorted(
        tuple(r)[1:]
        for r in agg.daily_pollutant_mean(hourly, ("station_id",)).collect()
    )
    assert hourly_rows == golden.EXPECTED_HOURLY_POLLUTANTS


def test_quality_report(staged):
    hist, hourly = staged
    keys = ("station_id",)
    report = quality_report_of(
        hourly, hist, agg.mart_daily_aqi(hist, hourly, keys), agg.mart_pollutants(hist, hourly, keys)
    )
    failing = {(r.table_name, r.check_name, r.column_name): r.failures for r in report.collect() if r.failures}
    assert failing == {
        ("mart_daily_aqi", "not_null", "us_aqi"): 1,
        ("mart_daily_aqi", "accepted_values", "aqi_category"): 1,
        ("mart_pollutants", "unique", "station_id,observed_at"): 1,
        ("mart_pollutants", "non_negative", "pm10,pm2_5,carbon_monoxide,nitrogen_dioxide,sulphur_dioxide,ozone"): 1,
    }
    assert report.count() == 10
