"""Bronze to silver to staging: projections, casts, gates and strict parsing."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import (
    first_present,
    normalize_date,
    parse_iso_date,
    parse_measure,
    parse_observed_at,
    reading_date,
    reading_hour,
    strict_minute,
)
from airshed.schemas import INDICES, MEASURES, POLLUTANTS

#: The columns that tell series of readings apart.
SENSOR = ("station_id", "sensor_id")


class GateError(ValueError):
    """A validation gate rejected a batch; nothing was written."""

def stamp_ingested(df: DataFrame, now: dt.datetime | None = None, col: str = "ingested_at") -> DataFrame:
    """Add the load time: one value for the whole batch."""
    value = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn(col, value)

def project_hourly(df: DataFrame, keys: tuple[str, ...] = SENSOR) -> DataFrame:
    """Keep the reading columns, ``observed_at`` renamed to ``timestamp``."""
    present = [k for k in keys if k in df.columns]
    return df.select(
        *present,
        F.col("observed_at").cast("string").alias("timestamp"),
        *[F.col(c).cast("double").alias(c) for c in POLLUTANTS],
        *[F.col(c) for c in INDICES],
    )

def cast_measures(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Cast numeric columns to double in one projection."""
    return df.withColumns({c: F.col(c).cast("double") for c in cols})

def parse_text_measures(df: DataFrame, cols: tuple[str, ...] = MEASURES) -> DataFrame:
    """Text measures to doubles: decimals and NaN read, anything else NULL."""
    return df.withColumns({c: parse_measure(c) for c in cols})

def drop_all_null(df: DataFrame, cols: tuple[str, ...] = MEASURES) -> DataFrame:
    """Drop rows whose listed columns are all NULL (NaN counts as a value)."""
    return df.where(first_present(*cols).isNotNull())

def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is not NULL."""
    return df.where(F.col(col).isNotNull())

def hourly_to_silver(
    bronze: DataFrame, now: dt.datetime | None = None, keys: tuple[str, ...] = SENSOR
) -> DataFrame:
    """Silver readings: reading columns, indices as doubles, day and hour, load time.

    ``date`` and ``hour`` come from the local wall-clock text and are never
    shifted by a zone; junk gives NULL. Rows are not deduplicated.
    """
    df = cast_measures(project_hourly(bronze, keys), INDICES)
    df = df.withColumn("date", reading_date("timestamp")).withColumn("hour", reading_hour("timestamp"))
    return stamp_ingested(df, now)

@dataclass(frozen=True)
class HourlyCounts:
    input_rows: int
    null_us_aqi: int

def gate_hourly(silver: DataFrame, col: str = "us_aqi") -> HourlyCounts:
    """Fail an empty batch or one whose ``col`` is NULL in every row (one pass)."""
    row = silver.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(col).isNull()).alias("nulls")
    ).first()
    counts = HourlyCounts(int(row["n"]), int(row["nulls"]))
    if counts.input_rows == 0:
        raise GateError("no rows in the hourly batch; nothing written")
    if counts.null_us_aqi == counts.input_rows:
        raise GateError(f"{col} is NULL in all {counts.input_rows} rows; nothing written")
    return counts

def history_to_silver(text: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Silver history: ISO day text, eleven measures as doubles, load time.

    Lines whose measures are all NULL are dropped; repeats and revisions stay.
    Columns beyond the known ones pass through.
    """
    df = text.withColumn("date", normalize_date("date"))
    df = parse_text_measures(df, MEASURES)
    df = stamp_ingested(df, now)
    return drop_all_null(df, MEASURES)

@dataclass(frozen=True)
class HistoryCounts:
    input_rows: int
    all_null_measures: int

    @property
    def kept(self) -> int:
        return self.input_rows - self.all_null_measures

def gate_history(text: DataFrame) -> HistoryCounts:
    """Count input lines and lines without any measure; fail when none remains."""
    blank = first_present(*[parse_measure(c) for c in MEASURES]).isNull()
    row = text.agg(F.count(F.lit(1)).alias("n"), F.count_if(blank).alias("blank")).first()
    counts = HistoryCounts(int(row["n"]), int(row["blank"]))
    if counts.kept <= 0:
        raise GateError(
            f"history has {counts.input_rows} lines and none with a measure; silver left as it was"
        )
    return counts

def stage_hourly(silver: DataFrame) -> DataFrame:
    """Staged readings: rows with a reading time, parsed strictly (bad text raises)."""
    cols = [c for c in silver.columns if c != "timestamp"]
    df = silver.where(F.col("timestamp").isNotNull())
    return df.select(
        *[c for c in SENSOR if c in cols],
        parse_observed_at("timestamp").alias("observed_at"),
        *[c for c in cols if c not in SENSOR],
    )

def invalid_reading_times(silver: DataFrame) -> DataFrame:
    """Silver rows whose non-NULL reading time is not a strict minute."""
    t = F.col("timestamp")
    return silver.where(t.isNotNull() & strict_minute(t).isNull())

def stage_hourly_lenient(silver: DataFrame) -> DataFrame:
    """Staged readings that drops rows whose time is NULL or not a strict minute."""
    cols = [c for c in silver.columns if c != "timestamp"]
    df = silver.withColumn("observed_at", strict_minute("timestamp")).where(
        F.col("observed_at").isNotNull()
    )
    return df.select(
        *[c for c in SENSOR if c in cols],
        "observed_at",
        *[c for c in cols if c not in SENSOR],
    )

def stage_historical(silver: DataFrame, keys: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """Staged history: lines with a valid day, pollutants and indices only."""
    present = [k for k in keys if k in silver.columns]
    return silver.where(F.col("date").isNotNull()).select(
        *present,
        parse_iso_date("date").alias("observed_at"),
        *[F.col(c) for c in POLLUTANTS + INDICES],
    )
