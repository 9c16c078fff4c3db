"""Scalar expressions on hand-picked odd values."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from airshed.functions import (
    aqi_category,
    normalize_date,
    parse_measure,
    parse_offset_instant,
    reading_date,
    reading_hour,
    strict_minute,
)


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_normalize_date(spark):
    got = _one(spark, normalize_date, ["31-02-25", "01-08-23", "1-8-23", "2024-05-01", " 01-08-23", "29-02-24", None])
    assert got == [None, "2023-08-01", None, None, None, "2024-02-29", None]


def test_parse_measure(spark):
    got = _one(spark, parse_measure, ["1.5", " 2 ", "NaN", "n/a", "", None, "-1", "1d", ".5", "abc"])
    assert got[:2] == [1.5, 2.0]
    assert math.isnan(got[2])
    assert got[3:] == [None, None, None, -1.0, None, 0.5, None]


def test_reading_date_and_hour(spark):
    values = ["2026-03-08T02:00", " 2026-03-08T05:30:15", "2026-02-30T01:00", "N/A", "", None, "1970-01-01T00:00", "2026-03-08T24:00"]
    assert _one(spark, reading_date, values) == [
        dt.date(2026, 3, 8), dt.date(2026, 3, 8), None, None, None, None, dt.date(1970, 1, 1), dt.date(2026, 3, 8)
    ]
    assert _one(spark, reading_hour, values) == [2, 5, None, None, None, None, 0, None]


def test_reading_hour_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:00 on this day does not exist on a New York clock; as wall-clock text it is hour 2.
        assert _one(spark, reading_hour, ["2026-03-08T02:00"]) == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strict_minute(spark):
    got = _one(spark, strict_minute, ["2026-03-08T02:00", "2026-03-08T02:00:00", " 2026-03-08T02:00", "2026-3-8T2:00", "2026-03-08T02:00\n"])
    assert got == [dt.datetime(2026, 3, 8, 2, 0), None, None, None, None]


@pytest.mark.parametrize(
    "value,label",
    [(None, "Unknown"), (-1.0, "Good"), (0.0, "Good"), (50.0, "Good"), (50.1, "Moderate"), (100.0, "Moderate"),
     (150.0, "Unhealthy for Sensitive Groups"), (200.0, "Unhealthy"), (300.0, "Very Unhealthy"),
     (300.1, "Hazardous"), (500.0, "Hazardous"), (501.0, "Hazardous"), (float("nan"), "Hazardous")],
)
def test_aqi_category(spark, value, label):
    assert _one(spark, aqi_category, [value], "double") == [label]


def test_offset_instant(spark):
    got = _one(spark, parse_offset_instant, ["2026-03-07T16:00:26.038669+00:00", "2026-03-07T16:00:26Z", "2026-03-07T16:00:26", None, "junk"])
    assert got == [dt.datetime(2026, 3, 7, 16, 0, 26, 38669), dt.datetime(2026, 3, 7, 16, 0, 26), None, None, None]
