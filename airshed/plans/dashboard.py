"""Monthly figures for dashboards, from the stored marts alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans.marts import build_mart_daily_aqi, build_mart_pollutants
from airshed.sources.sinks import publish_table
from airshed.sources.workspace import run_dir

PM2_5_GUIDELINE, PM10_GUIDELINE, UNHEALTHY = 15.0, 45.0, 100.0


def monthly_figures(daily_aqi: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Per station and month the days, means and exceedances of both marts.

    Rows of both marts meet in one aggregation, so they are shuffled once, as
    partial sums. Days above a guideline are counted once each by a bit per day
    of the month, however often the pollutant mart repeats them.
    """
    none = F.lit(None).cast("double")
    rows = daily_aqi.select("station_id", "observed_at", F.lit(1).alias("aqi_row"), "us_aqi", none.alias("pm2_5"), none.alias("pm10")).unionByName(
        pollutants.select("station_id", "observed_at", F.lit(0).alias("aqi_row"), none.alias("us_aqi"), "pm2_5", "pm10")
    )
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("observed_at"))

    def days_above(c: str, limit: float):
        return F.coalesce(F.bit_count(F.bit_or(F.when(F.col(c) > limit, day))), F.lit(0)).cast("long").alias(f"{c}_days_above")

    return rows.groupBy("station_id", F.trunc("observed_at", "month").alias("month")).agg(
        F.sum("aqi_row").alias("days"),
        F.avg("us_aqi").alias("mean_us_aqi"),
        F.count_if(F.col("us_aqi") > UNHEALTHY).alias("unhealthy_days"),
        F.avg("pm2_5").alias("mean_pm2_5"),
        F.avg("pm10").alias("mean_pm10"),
        days_above("pm2_5", PM2_5_GUIDELINE),
        days_above("pm10", PM10_GUIDELINE),
    )


def refresh_dashboard(spark: SparkSession, out: str, daily_aqi: str = "mart_daily_aqi", pollutants: str = "mart_pollutants") -> DataFrame:
    """Rebuild the table ``dashboard_monthly`` at ``out`` from the stored marts of the given names."""
    return publish_table(monthly_figures(spark.table(daily_aqi), spark.table(pollutants)), "dashboard_monthly", out)


def dashboard_from_stored_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store both marts, then take the monthly dashboard from what is stored."""
    build_mart_daily_aqi(spark, root)
    build_mart_pollutants(spark, root)
    return refresh_dashboard(spark, out or run_dir(spark, "dashboard"))
