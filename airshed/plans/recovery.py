"""Close holes: hours recovered from stored responses, and history days from hourly readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import reading_date, reading_hour, strict_minute
from airshed.operators.aggregates import hourly_daily_means
from airshed.operators.cleaning import drop_all_null, history_to_silver, stage_historical
from airshed.operators.merge import partition_filter, read_if_exists
from airshed.plans import inputs
from airshed.schemas import HISTORY_TEXT, INDICES, MEASURES, POLLUTANTS
from airshed.sources.payload import flatten_payload
from airshed.sources.sinks import append_partitioned
from airshed.sources.workspace import checkpointed, run_dir

KEY = ("station_id", "timestamp")
RECOVERED_COLUMNS = (*KEY, "response_id", *POLLUTANTS, *INDICES, "date", "hour")


def recoverable_readings(responses: DataFrame) -> DataFrame:
    """One silver reading per station and reading time that usable responses hold.

    Responses without a US AQI or a strict reading time are passed over, as the
    hourly gate would reject them. The latest poll wins, then the greatest
    response id.
    """
    records = flatten_payload(responses, keep=("response_id", "station_id", "requested_at"))
    records = records.where(strict_minute("observed_at").isNotNull() & F.col("us_aqi").isNotNull())
    values = [c for c in ("response_id", *POLLUTANTS, *INDICES)]
    latest = records.groupBy("station_id", F.col("observed_at").alias("timestamp")).agg(F.max(F.struct("requested_at", *values)).alias("r"))
    return latest.select(
        *KEY, *[F.col(f"r.{c}").alias(c) for c in values], reading_date("timestamp").alias("date"), reading_hour("timestamp").alias("hour")
    )


def backfill_hours(spark: SparkSession, responses: DataFrame, loaded: DataFrame, silver: str) -> DataFrame:
    """Append to ``silver`` the readings of ``responses`` that neither it nor ``loaded`` has; return all recovered ones.

    ``loaded`` holds station_id and observed_at, the reading time as text.
    Readings are compared with the silver days they belong to, so a repeated
    run, or one after a stop, adds nothing twice. Recovered readings carry
    their response's id and no sensor.
    """
    found = checkpointed(recoverable_readings(responses))
    # the few readings in question decide what is kept of the many loaded ones
    have = loaded.select("station_id", F.col("observed_at").alias("timestamp")).join(found.select(*KEY), list(KEY), "left_semi").distinct()
    missing = found.join(have, list(KEY), "left_anti")
    held, days = read_if_exists(spark, silver), partition_filter(found, ["date"])
    if held is not None and days is not None:
        missing = missing.join(held.where(days).select(*KEY), list(KEY), "left_anti")
    missing = missing.withColumns({"sensor_id": F.lit(None).cast("bigint"), "ingested_at": F.current_timestamp()})
    append_partitioned(missing, silver)
    schema = missing.drop("date").schema.add(missing.schema["date"])
    return spark.read.schema(schema).parquet(silver).where(F.col("response_id").isNotNull()).select(*RECOVERED_COLUMNS)


def backfill_missing_hours(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Recover from the stored poll responses every reading whose hour was never loaded."""
    silver = silver or run_dir(spark, "backfill")
    return backfill_hours(spark, inputs.api_responses(spark, root), inputs.bronze_hourly(spark, root), silver)


def missing_history_lines(hourly: DataFrame, history: DataFrame) -> DataFrame:
    """Export lines, as text, for station-days that staged readings cover and staged history does not.

    Each station's latest day is left out, since it may not be over, and so are
    days whose year two digits cannot express and days without any value.
    """
    daily = checkpointed(hourly_daily_means(hourly, inputs.STATION).select("station_id", "observed_at", *POLLUTANTS, *INDICES))
    latest = daily.groupBy("station_id").agg(F.max("observed_at").alias("latest"))
    over = daily.join(latest, "station_id").where((F.col("observed_at") < F.col("latest")) & F.year("observed_at").between(2000, 2099))
    new = over.join(history.select("station_id", "observed_at").distinct(), ["station_id", "observed_at"], "left_anti")
    text = [F.col(c).cast("string").alias(c) if c in daily.columns else F.lit(None).cast("string").alias(c) for c in MEASURES]
    return drop_all_null(new, (*POLLUTANTS, *INDICES)).select("station_id", F.date_format("observed_at", "dd-MM-yy").alias("date"), *text)


def extend_history(spark: SparkSession, hourly: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Write the missing history days as a new CSV export at ``path``; return them as staging reads the file."""
    missing_history_lines(hourly, history).write.option("header", True).csv(path)
    lines = spark.read.schema(HISTORY_TEXT).option("header", True).csv(path)
    return stage_historical(history_to_silver(lines))


def extend_history_from_readings(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Complete the daily history with the days that only hourly readings cover."""
    path = path or run_dir(spark, "history_extension")
    return extend_history(spark, inputs.staged_hourly(spark, root), inputs.staged_history(spark, root), path)
