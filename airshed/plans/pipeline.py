"""One run from the raw sources to silver, staging, marts, freshness and quality."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import aggregates as agg
from airshed.operators import cleaning
from airshed.plans import inputs
from airshed.plans.checks import quality_report_of, undated_readings
from airshed.plans.operations import freshness
from airshed.plans.silver import read_silver_hourly
from airshed.functions import parse_offset_instant
from airshed.sources import sinks
from airshed.sources.readers import history_as_text, read_historical_csv, read_hourly_json
from airshed.sources.workspace import checkpointed, run_dir

log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    bronze_hourly: DataFrame,
    history_text: DataFrame,
    stations: DataFrame | None,
    out: str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Run every stage with its gates and return the quality report.

    Order: history silver (gated, overwritten), hourly silver (gated,
    appended), staging views, both marts rebuilt, freshness written, quality
    report written. A failing gate raises before any write that depends on it;
    earlier outputs stay as they are. Staging and marts are read from what was
    written, so nothing upstream is computed twice.

    Without ``stations`` all rows belong to one location. Time is then the only
    key: no output has a station or sensor column, and freshness is one row.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    keys = () if stations is None else inputs.STATION
    sensor = () if stations is None else cleaning.SENSOR
    history_counts = cleaning.gate_history(history_text)
    sinks.overwrite_parquet(cleaning.history_to_silver(history_text, now), f"{out}/silver/historical")

    # One pass over bronze yields both the gate counts and each station's newest
    # load (one small row per station, checkpointed); the write is the second pass.
    loads = checkpointed(
        bronze_hourly.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("us_aqi").isNull()).alias("null_us_aqi"),
            F.max(parse_offset_instant("ingested_at")).alias("max_loaded_at"),
        )
    )
    totals = loads.agg(F.sum("rows").alias("n"), F.sum("null_us_aqi").alias("nulls")).first()
    hourly_counts = cleaning.HourlyCounts(int(totals["n"] or 0), int(totals["nulls"] or 0))
    if hourly_counts.input_rows == 0:
        raise cleaning.GateError("no rows in the hourly batch; nothing written")
    if hourly_counts.null_us_aqi == hourly_counts.input_rows:
        raise cleaning.GateError(f"us_aqi is NULL in all {hourly_counts.input_rows} rows; nothing written")
    sinks.append_partitioned(cleaning.hourly_to_silver(bronze_hourly, now, sensor), f"{out}/silver/hourly")
    log.info("silver: %s %s", history_counts, hourly_counts)

    silver_hourly = read_silver_hourly(spark, f"{out}/silver/hourly", sensor)
    silver_history = spark.read.parquet(f"{out}/silver/historical")
    stg_hourly = sinks.publish_view(cleaning.stage_hourly_lenient(silver_hourly), "stg_hourly")
    stg_historical = sinks.publish_view(cleaning.stage_historical(silver_history, keys), "stg_historical")

    order = [*keys, "observed_at"]
    # One pass over the hourly silver feeds both marts.
    daily = checkpointed(agg.hourly_daily_means(stg_hourly, keys))
    aqi = sinks.publish_table(
        agg.mart_daily_aqi_from_daily(stg_historical, daily, keys),
        "mart_daily_aqi",
        f"{out}/marts/daily_aqi",
        sort_by=order,
    )
    pollutants = sinks.publish_table(
        agg.mart_pollutants_from_daily(stg_historical, daily, keys),
        "mart_pollutants",
        f"{out}/marts/pollutants",
        sort_by=order,
    )

    clock = now.astimezone(dt.timezone.utc).replace(tzinfo=None) if now.tzinfo else now
    newest = loads.select(*keys, "max_loaded_at")
    if stations is not None:
        newest = stations.select("station_id").join(newest, "station_id", "left")
    freshness(newest, clock).write.mode("overwrite").parquet(f"{out}/checks/freshness")

    report = quality_report_of(undated_readings(daily), stg_historical, aqi, pollutants, keys)
    report.write.mode("overwrite").parquet(f"{out}/checks/quality")
    return spark.read.parquet(f"{out}/checks/quality").orderBy(
        F.array_position(F.array(*[F.lit(t) for t in _TABLE_ORDER]), F.col("table_name")),
        "check_name",
        "column_name",
    )


_TABLE_ORDER = ("stg_hourly", "stg_historical", "mart_daily_aqi", "mart_pollutants")


def refresh_all(spark: SparkSession, root: str, now: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """The whole refresh over a folder of tables; returns the ten-row quality report."""
    out = out or run_dir(spark, "refresh_all")
    return refresh(
        spark,
        inputs.bronze_hourly(spark, root),
        inputs.history_text(spark, root),
        inputs.stations(spark, root),
        out,
        now,
    )


def run_pipeline(
    spark: SparkSession,
    bronze_path: str | list[str],
    history_csv: str | list[str],
    stations: DataFrame | None,
    out: str,
    now: dt.datetime | None = None,
    multiline: bool = True,
) -> DataFrame:
    """The whole refresh from raw files: bronze JSON records and the history CSV export.

    ``multiline=True`` reads indented one-object files, ``False`` JSON Lines.
    Pass no ``stations`` for the files of a single location, which name neither
    station nor sensor; see :func:`refresh`. Returns the quality report.
    """
    bronze = read_hourly_json(spark, bronze_path, multiline)
    history = history_as_text(read_historical_csv(spark, history_csv), () if stations is None else inputs.STATION)
    return refresh(spark, bronze, history, stations, out, now)


__all__ = ["refresh", "refresh_all", "run_pipeline"]
