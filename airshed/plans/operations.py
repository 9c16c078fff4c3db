"""Operational reports: freshness, lateness, run slots, poll errors, station state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import parse_offset_instant, run_slot, strict_minute
from airshed.operators.joins import attach
from airshed.operators.quality import grade_freshness
from airshed.plans import inputs
from airshed.sources.payload import classify_responses

def utc_now() -> dt.datetime:
    """The current UTC time without zone (the convention of every stored time)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _readings(spark: SparkSession, root: str) -> DataFrame:
    """Bronze readings whose reading time is a strict minute, parsed as ``obs``."""
    bronze = inputs.bronze_hourly(spark, root)
    return bronze.withColumn("obs", strict_minute("observed_at")).where(F.col("obs").isNotNull())


def freshness(loads: DataFrame, now: dt.datetime, col: str = "max_loaded_at") -> DataFrame:
    """Grade newest-load times: error over six hours or none, warn over two, else pass."""
    return grade_freshness(loads, now, col=col)


def source_freshness(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Per station: newest hourly load time, its age at ``now`` and a pass/warn/error grade."""
    now = now or utc_now()
    loads = (
        inputs.bronze_hourly(spark, root)
        .select("station_id", parse_offset_instant("ingested_at").alias("loaded_at"))
        .groupBy("station_id")
        .agg(F.max("loaded_at").alias("max_loaded_at"))
    )
    every = inputs.stations(spark, root).select("station_id")
    per_station = every.join(loads, "station_id", "left")
    return freshness(per_station, now).select("station_id", "max_loaded_at", "age_s", "status")


def late_arrival_report(spark: SparkSession, root: str, threshold_s: int = 3600) -> DataFrame:
    """Per station: readings loaded more than ``threshold_s`` after their UTC reading time."""
    offsets = inputs.stations(spark, root).select("station_id", "utc_offset_minutes")
    readings = attach(_readings(spark, root).select("station_id", "obs", "run_ts"), offsets)
    utc = F.col("obs") - F.make_dt_interval(mins=F.col("utc_offset_minutes"))
    lateness = F.timestamp_diff("SECOND", utc, F.col("run_ts"))
    return (
        readings.withColumn("lateness_s", lateness)
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("lateness_s") > threshold_s).alias("late"),
            F.max("lateness_s").alias("max_lateness_s"),
        )
    )


def bronze_day_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per station: readings whose run day differs from the reading's local day."""
    readings = _readings(spark, root)
    differs = F.to_date("run_ts") != F.to_date("obs")
    return readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(differs).alias("mismatched")
    )


def latest_reading_per_station(spark: SparkSession, root: str) -> DataFrame:
    """The newest reading of each station: latest time, then latest run, then smallest sensor.

    A max over a struct ordered by those keys: partial-aggregated, so a dense
    station never becomes one large group.
    """
    readings = _readings(spark, root)
    best = F.max(
        F.struct(
            F.col("obs"),
            F.col("run_ts"),
            (-F.col("sensor_id")).alias("neg_sensor"),
            F.col("sensor_id"),
            F.col("pm2_5"),
            F.col("pm10"),
            F.col("us_aqi"),
        )
    ).alias("r")
    return readings.groupBy("station_id").agg(best).select(
        "station_id",
        F.col("r.sensor_id").alias("sensor_id"),
        F.col("r.obs").alias("observed_at"),
        F.col("r.pm2_5").alias("pm2_5"),
        F.col("r.pm10").alias("pm10"),
        F.col("r.us_aqi").alias("us_aqi"),
        F.col("r.run_ts").alias("run_ts"),
    )


def hourly_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per station and local day: how many of the 24 hours have a reading."""
    readings = _readings(spark, root)
    out = readings.groupBy("station_id", F.to_date("obs").alias("observed_at")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.hour("obs")).cast("int").alias("hours_reported"),
    )
    return out.withColumn("completeness", F.col("hours_reported") / F.lit(24.0))


def records_per_run_slot(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze slot (run day and hour): records, stations and records without AQI."""
    bronze = inputs.bronze_hourly(spark, root)
    day, hour = run_slot("run_ts")
    return bronze.groupBy(day.alias("run_date"), hour.alias("run_hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("station_id").alias("stations"),
        F.count_if(F.col("us_aqi").isNull()).alias("null_us_aqi"),
    )


def api_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station: poll responses that were usable, errors, or unusable bodies."""
    outcome = classify_responses(inputs.api_responses(spark, root)).select("station_id", "outcome")
    return outcome.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("outcome") == "usable").alias("usable"),
        F.count_if(F.col("outcome") == "error_status").alias("error_status"),
        F.count_if(F.col("outcome") == "unusable_body").alias("unusable_body"),
    )


def decommissioned_station_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stations still delivering readings dated after their decommissioning day."""
    retired = (
        inputs.stations(spark, root)
        .where(F.col("decommissioned_on").isNotNull())
        .select("station_id", "decommissioned_on")
    )
    readings = attach(_readings(spark, root).select("station_id", "obs"), retired)
    after = readings.withColumn("day", F.to_date("obs")).where(F.col("day") > F.col("decommissioned_on"))
    return after.groupBy("station_id", "decommissioned_on").agg(
        F.count(F.lit(1)).alias("readings_after"),
        F.min("day").alias("first_day_after"),
        F.max("day").alias("last_day_after"),
    )
