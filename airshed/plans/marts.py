"""Mart jobs: build and store the daily AQI and pollutant marts, and their views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import aggregates as agg
from airshed.plans import inputs
from airshed.sources.sinks import publish_table
from airshed.sources.workspace import run_dir

MART_DAILY_AQI_COLUMNS = ("us_aqi", "european_aqi", "us_aqi_7d_avg", "aqi_category")


def build_mart_daily_aqi(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Rebuild the per-station daily AQI mart in full and return it sorted.

    The window leaves every task's rows clustered by station and sorted by
    day, so the files are written in that order without another shuffle; the
    table read back (which cuts lineage for whatever reads the mart next) is
    returned in station and day order.
    """
    dest = dest or run_dir(spark, "mart_daily_aqi")
    mart = inputs.daily_aqi(spark, root)
    stored = publish_table(mart, "mart_daily_aqi", dest, sort_by=["station_id", "observed_at"])
    return stored.orderBy("station_id", "observed_at")


def build_mart_pollutants(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Rebuild the per-station pollutant mart in full and return it sorted."""
    dest = dest or run_dir(spark, "mart_pollutants")
    mart = inputs.daily_pollutants(spark, root)
    stored = publish_table(mart, "mart_pollutants", dest, sort_by=["station_id", "observed_at"])
    return stored.orderBy("station_id", "observed_at")


def mart_daily_aqi_all_stations(spark: SparkSession, root: str) -> DataFrame:
    """The daily AQI mart as one pooled series: every station merged per day.

    The trailing window has no partition key, but it runs over one row per
    calendar day, so its single task is bounded by the time span.
    """
    mart = agg.mart_daily_aqi(inputs.staged_history(spark, root), inputs.staged_hourly(spark, root), ())
    return mart.orderBy("observed_at")


def mart_pollutants_all_stations(spark: SparkSession, root: str) -> DataFrame:
    """The pollutant mart as one pooled series: history lines plus one hourly row per day."""
    mart = agg.mart_pollutants(inputs.staged_history(spark, root), inputs.staged_hourly(spark, root), ())
    return mart.orderBy("observed_at")


def mart_daily_aqi_calendar_frame(spark: SparkSession, root: str) -> DataFrame:
    """Per-station daily AQI whose trailing mean spans seven calendar days."""
    return inputs.daily_aqi(spark, root, frame="days").orderBy("station_id", "observed_at")


def aqi_trend(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Daily AQI, trailing mean and category for a date range.

    The range filter is applied after the window, so the first days in range
    keep frames that reach back before ``start``.
    """
    mart = inputs.daily_aqi(spark, root)
    if start is not None:
        mart = mart.where(F.col("observed_at") >= F.lit(start).cast("date"))
    if end is not None:
        mart = mart.where(F.col("observed_at") <= F.lit(end).cast("date"))
    return mart.select("station_id", "observed_at", "us_aqi", "us_aqi_7d_avg", "aqi_category").orderBy(
        "station_id", "observed_at"
    )


def pm_flags(pollutants: DataFrame, pm2_5_limit: float = 15.0, pm10_limit: float = 45.0) -> DataFrame:
    """Daily PM2.5 and PM10 flagged strictly above their 24-hour guidelines.

    NULL stays NULL; NaN compares above every number and is flagged.
    """
    return pollutants.select(
        "station_id",
        "observed_at",
        "pm2_5",
        "pm10",
        (F.col("pm2_5") > F.lit(float(pm2_5_limit))).alias("pm2_5_above"),
        (F.col("pm10") > F.lit(float(pm10_limit))).alias("pm10_above"),
    )


def pm_trend(spark: SparkSession, root: str, pm2_5_limit: float = 15.0, pm10_limit: float = 45.0) -> DataFrame:
    """Per-station daily PM2.5 and PM10 from the pollutant mart, with guideline flags."""
    return pm_flags(inputs.daily_pollutants(spark, root), pm2_5_limit, pm10_limit)


def preview_daily_aqi(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n rows of the daily AQI mart by station and day (a top-n sort)."""
    return agg.preview(inputs.daily_aqi(spark, root), n, ["station_id", "observed_at"])
