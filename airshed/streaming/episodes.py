"""Streaming health alerts: episodes of unhealthy air per station, joined by late readings.

An alarm is a reading above a US AQI limit. Alarms of a station that follow one
another closely form an episode. The query keeps every station's episodes in
its state store, so a reading may arrive however late: it extends an episode,
starts one, or joins two. Each micro-batch emits only the episodes that it
changed or took away, and these are merged into a table. State and progress lie
in the query's checkpoint, and a batch that is repeated after a stop merges the
same rows again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airshed.functions import strict_minute
from airshed.operators.merge import read_if_exists, upsert_latest
from airshed.schemas import BRONZE_JSON
from airshed.streaming.runner import kept, run_until_drained

UNHEALTHY, HIGHEST = 150, 500
#: Minutes between two alarms of one episode at most.
GAP = 120
COLUMNS = ("station_id", "started_at", "ended_at", "readings", "peak_us_aqi")
_CHANGES = "station_id long, started long, ended long, readings long, peak double"
_STATE = "started array<long>, ended array<long>, readings array<long>, peak array<double>"


def _minute(t) -> object:
    return F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)


def _at(minute: str):
    days, rest = F.floor(F.col(minute) / 1440).cast("int"), F.pmod(minute, F.lit(1440)).cast("int")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), rest)


def alarms(readings: DataFrame) -> DataFrame:
    """Readings above the limit and within the valid range, with a strict reading time."""
    at = strict_minute("observed_at")
    wanted = at.isNotNull() & (F.col("us_aqi") > UNHEALTHY) & (F.col("us_aqi") <= HIGHEST)
    return readings.where(wanted).select("station_id", at.alias("observed_at"), F.col("us_aqi").cast("double").alias("us_aqi"))


def unhealthy_episodes(readings: DataFrame) -> DataFrame:
    """The episodes of a whole table at once; repeated readings count each."""
    minutes = alarms(readings).groupBy("station_id", "observed_at").agg(F.count("*").alias("n"), F.max("us_aqi").alias("peak"))
    series = Window.partitionBy("station_id").orderBy("observed_at")
    apart = F.timestamp_diff("MINUTE", F.lag("observed_at").over(series), F.col("observed_at")) > GAP
    numbered = minutes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("episode", F.sum("new").over(series))
    return numbered.groupBy("station_id", "episode").agg(
        F.min("observed_at").alias("started_at"), F.max("observed_at").alias("ended_at"), F.sum("n").alias("readings"), F.max("peak").alias("peak_us_aqi")
    ).select(*COLUMNS)


def join_intervals(started: np.ndarray, ended: np.ndarray, readings: np.ndarray, peak: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join intervals of minutes that lie at most ``GAP`` apart, adding readings and keeping the highest peak."""
    order = np.argsort(started, kind="stable")
    started, ended, readings, peak = started[order], np.maximum.accumulate(ended[order]), readings[order], peak[order]
    first = np.flatnonzero(np.concatenate([[True], started[1:] > ended[:-1] + GAP]))
    return started[first], np.maximum.reduceat(ended, first), np.add.reduceat(readings, first), np.maximum.reduceat(peak, first)


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the alarms of one station and minute before they are shuffled."""
    for rows in batches:
        yield rows.groupby(["station_id", "minute"], as_index=False).agg(readings=("readings", "sum"), peak=("peak", "max"))


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold new alarms into a station's episodes; emit those that changed, and with no readings those that are gone."""
    before = tuple(np.array(a) for a in state.get) if state.exists else (*(np.zeros(0, np.int64),) * 3, np.zeros(0))
    now = before
    for rows in batches:
        if len(rows):
            minute = rows["minute"].to_numpy()
            new = minute, minute, rows["readings"].to_numpy(), rows["peak"].to_numpy()
            now = join_intervals(*(np.concatenate(pair) for pair in zip(now, new, strict=True)))
    state.update(tuple(a.tolist() for a in now))
    old, held = set(zip(*(a.tolist() for a in before), strict=True)), list(zip(*(a.tolist() for a in now), strict=True))
    gone = {e[0] for e in old} - {e[0] for e in held}
    changes = [e for e in held if e not in old] + [(start, start, 0, 0.0) for start in sorted(gone)]
    if changes:
        yield pd.DataFrame([(key[0], *e) for e in changes], columns=["station_id", "started", "ended", "readings", "peak"])


def read_episodes(spark: SparkSession, table: str) -> DataFrame:
    """The episodes of the table so far; those joined into others are left out."""
    found = read_if_exists(spark, table)
    if found is None:
        return spark.createDataFrame([], "station_id long, started_at timestamp_ntz, ended_at timestamp_ntz, readings long, peak_us_aqi double")
    return found.where("readings > 0").select(*COLUMNS)


def stream_episodes(spark: SparkSession, src: str, table: str, checkpoint: str, multiline: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the episode table up to date with the bronze JSON files under ``src``; returns the episodes."""
    reader = spark.readStream.schema(BRONZE_JSON).option("multiLine", multiline)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    new = alarms(reader.json(src)).select("station_id", _minute(F.col("observed_at")).alias("minute"), F.lit(1).cast("long").alias("readings"), F.col("us_aqi").alias("peak"))
    new = new.where("station_id is not null").mapInPandas(_combine, new.schema)
    changes = new.groupBy("station_id").applyInPandasWithState(_update, _CHANGES, _STATE, "update", GroupStateTimeout.NoTimeout)

    def each(df: DataFrame, batch_id: int) -> None:
        rows = df.select("station_id", _at("started").alias("started_at"), _at("ended").alias("ended_at"), "readings", F.col("peak").alias("peak_us_aqi"))
        rows = rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "month": F.trunc("started_at", "month")})
        with kept(rows) as changed:
            upsert_latest(df.sparkSession, table, changed, ("station_id", "started_at"), ("batch_id",), ("month",))

    run_until_drained(changes.writeStream.outputMode("update").foreachBatch(each), checkpoint)
    return read_episodes(spark, table)
