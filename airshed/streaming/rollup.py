"""Streaming per-station daily rollup of hourly readings, late readings included.

The running aggregate lives in the query's state store (checkpointed), and
each micro-batch emits only the station-days it changed (update mode). Those
rows are upserted into a table partitioned by day: only the days a batch
touched are rewritten, and a station-day's newer version replaces the older
one, so the table always holds one current row per station-day and a replayed
batch writes the same values again. There is no watermark because a reading
is accepted however late it arrives; the state therefore holds one small row
per station-day ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import strict_minute
from airshed.operators.merge import upsert_latest
from airshed.schemas import BRONZE_JSON
from airshed.streaming.runner import kept, run_until_drained

ROLLUP_KEY = ("station_id", "observed_at")
ROLLUP_VALUES = ("readings", "us_aqi", "european_aqi", "pm2_5")


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Per station and local day: readings and mean indices and PM2.5 (NaN propagates)."""
    obs = strict_minute("observed_at")
    return (
        readings.withColumn("_obs", obs)
        .where(F.col("_obs").isNotNull())
        .groupBy("station_id", F.to_date("_obs").alias("observed_at"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("us_aqi").alias("us_aqi"),
            F.avg("european_aqi").alias("european_aqi"),
            F.avg("pm2_5").alias("pm2_5"),
        )
    )


def read_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The rollup table: one current row per station-day."""
    return spark.read.parquet(table).select(*ROLLUP_KEY, *ROLLUP_VALUES)


def daily_station_rollup(
    spark: SparkSession,
    src: str,
    table: str,
    checkpoint: str,
    multiline: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the daily rollup of the bronze JSON files under ``src`` up to date."""
    reader = spark.readStream.schema(BRONZE_JSON).option("multiLine", multiline)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rollup = daily_rollup(reader.json(src))

    def each(df: DataFrame, batch_id: int) -> None:
        updates = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        with kept(updates) as rows:
            upsert_latest(df.sparkSession, table, rows, ROLLUP_KEY, ("batch_id",), ("observed_at",))

    run_until_drained(rollup.writeStream.outputMode("update").foreachBatch(each), checkpoint)
    return read_rollup(spark, table)
