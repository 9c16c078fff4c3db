"""The standard chain from the given tables to staging and the marts, kept lazy.

Every job below composes these, so Catalyst sees one plan from the Parquet scan
to the result and prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import aggregates as agg
from airshed.operators import cleaning
from airshed.sources.readers import read_table

STATION = ("station_id",)


def bronze_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Bronze hourly records (the ``hourly_readings`` table)."""
    return read_table(spark, root, "hourly_readings")


def history_text(spark: SparkSession, root: str) -> DataFrame:
    """The daily history export as text (the ``daily_history`` table)."""
    return read_table(spark, root, "daily_history")


def stations(spark: SparkSession, root: str) -> DataFrame:
    """Station reference data."""
    return read_table(spark, root, "stations")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stored poll responses."""
    return read_table(spark, root, "api_responses")


def silver_hourly(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return cleaning.hourly_to_silver(bronze_hourly(spark, root), now)


def silver_history(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return cleaning.history_to_silver(history_text(spark, root), now)


def staged_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Lenient staging of silver readings (what marts and reports read)."""
    return cleaning.stage_hourly_lenient(silver_hourly(spark, root))


def staged_history(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.stage_historical(silver_history(spark, root))


def daily_aqi(spark: SparkSession, root: str, keys=STATION, frame: str = "rows") -> DataFrame:
    """The daily AQI mart, unsorted and unstored."""
    return agg.mart_daily_aqi(staged_history(spark, root), staged_hourly(spark, root), keys, frame)


def daily_pollutants(spark: SparkSession, root: str, keys=STATION) -> DataFrame:
    """The pollutant mart, unsorted and unstored."""
    return agg.mart_pollutants(staged_history(spark, root), staged_hourly(spark, root), keys)
