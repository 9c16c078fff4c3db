"""What the air is like now and will be tomorrow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.forecast import forecast_next_day
from airshed.operators.nowcast import nowcast
from airshed.plans import inputs


def nowcast_pm2_5_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Per station and hour the PM2.5 NowCast and its US AQI, also where the provider sent no index."""
    return nowcast(inputs.staged_hourly(spark, root))


def forecast_daily_aqi(spark: SparkSession, root: str, cutoff: dt.date | str = "2026-04-01") -> DataFrame:
    """Forecasts of each station's daily US AQI from ``cutoff`` on, one day ahead, beside what came and a baseline."""
    return forecast_next_day(inputs.daily_aqi(spark, root), cutoff)
