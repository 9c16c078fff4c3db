"""The data-quality checks over staging and the marts, and the report of all ten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import aggregates as agg
from airshed.operators import quality as q
from airshed.plans import inputs
from airshed.schemas import POLLUTANTS
from airshed.sources.workspace import checkpointed

MART_KEY = ("station_id", "observed_at")


def check_null_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Station-days of the daily AQI mart without an AQI value."""
    mart = inputs.daily_aqi(spark, root)
    return q.check_not_null(mart, "us_aqi").select("station_id", "observed_at", "european_aqi", "aqi_category")


def check_unique_days(spark: SparkSession, root: str) -> DataFrame:
    """Station-days occurring more than once in the pollutant mart."""
    return q.check_unique(inputs.daily_pollutants(spark, root), MART_KEY)


def check_accepted_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category values outside the six accepted ones, with their row counts."""
    return q.check_accepted(inputs.daily_aqi(spark, root), "aqi_category")


def check_aqi_range(spark: SparkSession, root: str, lo: float = 0, hi: float = 500) -> DataFrame:
    """Station-days whose daily AQI lies outside [lo, hi] (NaN included)."""
    return q.check_range(inputs.daily_aqi(spark, root), "us_aqi", lo, hi).select(
        "station_id", "observed_at", "us_aqi"
    )


def check_pollutants_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Pollutant-mart rows with any negative pollutant."""
    return q.check_non_negative(inputs.daily_pollutants(spark, root), POLLUTANTS)


def ten_checks(keys: Sequence[str] = inputs.STATION) -> tuple[q.Check, ...]:
    """The ten checks, in report order, for marts of one row per series ``keys`` and day."""
    day = (*keys, "observed_at")
    return (
        q.not_null("stg_hourly", "observed_at"),
        q.not_null("stg_historical", "observed_at"),
        q.not_null("mart_daily_aqi", "observed_at"),
        q.not_null("mart_daily_aqi", "us_aqi"),
        q.unique("mart_daily_aqi", day),
        q.accepted_values("mart_daily_aqi", "aqi_category"),
        q.aqi_range("mart_daily_aqi", "us_aqi"),
        q.not_null("mart_pollutants", "observed_at"),
        q.unique("mart_pollutants", day),
        q.non_negative("mart_pollutants", POLLUTANTS),
    )


def undated_readings(daily: DataFrame) -> DataFrame:
    """One row per staged reading without a time, from the daily aggregate of all.

    Such readings form the group without a day, so the check for them needs no
    second scan of the readings.
    """
    return daily.where(F.col("observed_at").isNull()).select("observed_at", F.explode(F.sequence(F.lit(1), F.col("readings"))))


def quality_report_of(stg_hourly: DataFrame, stg_historical: DataFrame, mart_daily_aqi: DataFrame,
                      mart_pollutants: DataFrame, keys: Sequence[str] = inputs.STATION) -> DataFrame:
    """The ten checks over the given staging frames and marts."""
    tables = {
        "stg_hourly": stg_hourly,
        "stg_historical": stg_historical,
        "mart_daily_aqi": mart_daily_aqi,
        "mart_pollutants": mart_pollutants,
    }
    return q.quality_report(tables, ten_checks(keys))


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the ten checks over staging and freshly built marts.

    The hourly readings are scanned once: a single daily aggregate feeds both
    marts. Each mart is read by several checks, so it is checkpointed once (to
    the session's shared checkpoint folder) instead of being recomputed.
    """
    stg_hourly = inputs.staged_hourly(spark, root)
    stg_history = checkpointed(inputs.staged_history(spark, root))
    daily = checkpointed(agg.hourly_daily_means(stg_hourly, inputs.STATION))
    aqi = checkpointed(agg.mart_daily_aqi_from_daily(stg_history, daily, inputs.STATION))
    pollutants = agg.mart_pollutants_from_daily(stg_history, daily, inputs.STATION)
    return quality_report_of(undated_readings(daily), stg_history, aqi, pollutants)


def check_counts(report: DataFrame) -> DataFrame:
    """Only the failing checks of a report."""
    return report.where(F.col("status") == "fail")
