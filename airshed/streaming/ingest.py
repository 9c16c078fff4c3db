"""Incremental bronze-to-silver ingest, safe to retry and restart.

Each micro-batch: flatten to silver columns, gate each source file alone
(reject a file whose readings all lack a US AQI and set it aside), keep one
reading per (station, sensor, reading time) - the earliest run - and drop the
readings silver already holds, then append by day. Because the batch is
compared with silver itself, replaying a batch after a failure adds nothing.
No watermark: readings are accepted however late they arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.cleaning import hourly_to_silver
from airshed.operators.merge import partition_filter, read_if_exists
from airshed.schemas import BRONZE_JSON, SILVER_HOURLY, SILVER_HOURLY_COLUMNS
from airshed.sources.sinks import append_partitioned
from airshed.streaming.runner import kept, run_until_drained

KEY = ("station_id", "sensor_id", "timestamp")


def new_readings(accepted: DataFrame, held: DataFrame | None) -> DataFrame:
    """The earliest run's record of every reading that ``held`` lacks; null keys compare equal.

    Held readings enter the same grouping as keys without a record, so a batch
    is shuffled once for both steps.
    """
    keep = [c for c in SILVER_HOURLY_COLUMNS if c not in KEY]
    rows = accepted.select(*KEY, F.struct("_run_ts", *keep).alias("_r"))
    if held is not None:
        rows = rows.union(held.select(*KEY, F.lit(None).cast(rows.schema["_r"].dataType)))
    first = rows.groupBy(*KEY).agg(F.min("_r").alias("_r"), F.count_if(F.col("_r").isNull()).alias("_held"))
    return first.where("_held = 0").select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in keep]).select(*SILVER_HOURLY_COLUMNS)


def ingest_batch(
    spark: SparkSession,
    bronze: DataFrame,
    dest: str,
    rejects: str,
    batch_id: int,
    now: dt.datetime | None = None,
    gate: str = "file",
) -> None:
    """Ingest one batch of bronze records (with a ``_file`` column) into silver."""
    now = now or dt.datetime.now(dt.timezone.utc)
    tagged = bronze.withColumnRenamed("run_ts", "_run_ts")
    silver = hourly_to_silver(tagged, now, keys=("station_id", "sensor_id", "_file", "_run_ts"))
    if gate == "file":
        # One verdict per file, partially aggregated.
        verdicts = silver.groupBy("_file").agg(F.count("us_aqi").alias("_present"))
        flagged = silver.join(verdicts, "_file")
    elif gate == "record":
        flagged = silver.withColumn("_present", F.col("us_aqi").isNotNull().cast("long"))
    else:
        raise ValueError("gate must be 'file' or 'record'")
    with kept(flagged) as rows:
        _write_batch(spark, rows, dest, rejects, batch_id)


def _write_batch(spark: SparkSession, flagged: DataFrame, dest: str, rejects: str, batch_id: int) -> None:
    rejected = flagged.where(F.col("_present") == 0)
    rejected.drop("_present").write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")

    accepted = flagged.where(F.col("_present") > 0)
    touched = partition_filter(accepted, ["date"])
    if touched is None:
        return
    existing = read_if_exists(spark, dest)
    # Only the day partitions this batch writes can hold its readings.
    held = None if existing is None else existing.where(touched)
    append_partitioned(new_readings(accepted, held), dest, "date")


def ingest_hourly_incremental(
    spark: SparkSession,
    src: str,
    dest: str,
    checkpoint: str,
    rejects: str,
    multiline: bool = False,
    gate: str = "file",
    max_files_per_trigger: int = 10_000,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Load bronze JSON files not yet seen into day-partitioned silver; returns silver.

    ``gate="record"`` gates each record alone, for sources where every file
    holds one reading.
    """
    reader = spark.readStream.schema(BRONZE_JSON).option("multiLine", multiline)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.json(src).withColumn("_file", F.col("_metadata.file_path"))

    def each(df: DataFrame, batch_id: int) -> None:
        ingest_batch(df.sparkSession, df, dest, rejects, batch_id, now, gate)

    run_until_drained(stream.writeStream.foreachBatch(each), checkpoint)
    silver = read_if_exists(spark, dest)
    if silver is None:  # nothing accepted yet
        return spark.createDataFrame([], SILVER_HOURLY).select(*SILVER_HOURLY_COLUMNS)
    return silver.select(*SILVER_HOURLY_COLUMNS)
