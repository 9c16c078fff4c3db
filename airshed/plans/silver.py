"""Silver and staging jobs: clean, gate, write and validate the two sources."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.functions import parse_measure, strict_minute, first_present
from airshed.operators import cleaning
from airshed.operators import quality as q
from airshed.plans import inputs
from airshed.schemas import (
    BRONZE_HOURLY,
    BRONZE_RECORD,
    INDICES,
    MEASURES,
    POLLUTANTS,
    SILVER_HOURLY,
    SILVER_HOURLY_COLUMNS,
)
from airshed.sources import sinks
from airshed.sources.payload import flatten_payload, unusable_responses
from airshed.sources.workspace import checkpointed, run_dir

log = logging.getLogger(__name__)


def _load_time(now: dt.datetime | None) -> dt.datetime:
    return now or dt.datetime.now(dt.timezone.utc)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select a frame's columns in a declared schema's order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_silver_hourly(spark: SparkSession, path: str, keys: tuple[str, ...] = cleaning.SENSOR) -> DataFrame:
    """Silver hourly read back with its declared schema, columns in written order; ``keys`` name its series."""
    absent = set(cleaning.SENSOR) - set(keys)
    schema = StructType([f for f in SILVER_HOURLY if f.name not in absent])
    return spark.read.schema(schema).parquet(path).select(*[c for c in SILVER_HOURLY_COLUMNS if c not in absent])


def write_hourly_silver(silver: DataFrame, dest: str) -> cleaning.HourlyCounts:
    """Gate a silver batch and append it by day; nothing is written when a gate fails."""
    counts = cleaning.gate_hourly(silver)
    log.info("hourly silver: %d rows, %d without us_aqi", counts.input_rows, counts.null_us_aqi)
    sinks.append_partitioned(silver, dest, "date")
    return counts


def hourly_bronze_to_silver(
    spark: SparkSession, root: str, now: dt.datetime | None = None, dest: str | None = None
) -> DataFrame:
    """Bronze hourly records to silver readings, gated and appended by day."""
    dest = dest or run_dir(spark, "silver_hourly")
    bronze = conform(inputs.bronze_hourly(spark, root), BRONZE_HOURLY)
    write_hourly_silver(cleaning.hourly_to_silver(bronze, _load_time(now)), dest)
    return read_silver_hourly(spark, dest)


def historical_csv_to_silver(
    spark: SparkSession, root: str, now: dt.datetime | None = None, dest: str | None = None
) -> DataFrame:
    """The daily history export to silver: gated, then the whole silver replaced."""
    dest = dest or run_dir(spark, "silver_history")
    text = inputs.history_text(spark, root)
    counts = cleaning.gate_history(text)
    log.info("history silver: %d lines, %d with no measure", counts.input_rows, counts.all_null_measures)
    sinks.overwrite_parquet(cleaning.history_to_silver(text, _load_time(now)), dest)
    return spark.read.parquet(dest)


def stage_hourly(spark: SparkSession, root: str, view: str = "stg_hourly") -> DataFrame:
    """Strict staging view of silver readings; any malformed reading time fails the job.

    The check runs before the view is published, so a failure publishes nothing;
    the view itself also raises if bad text arrives later.
    """
    silver = inputs.silver_hourly(spark, root)
    bad = cleaning.invalid_reading_times(silver).select("timestamp").limit(5).collect()
    if bad:
        sample = ", ".join(repr(r["timestamp"]) for r in bad)
        raise cleaning.GateError(f"reading times not in yyyy-MM-ddTHH:mm form, e.g. {sample}")
    return sinks.publish_view(cleaning.stage_hourly(silver), view)


def stage_hourly_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Staging that drops readings whose time is NULL or not a strict minute."""
    return inputs.staged_hourly(spark, root)


def stage_historical(spark: SparkSession, root: str, view: str = "stg_historical") -> DataFrame:
    """Staging view of silver history: valid days, pollutants and indices only."""
    return sinks.publish_view(inputs.staged_history(spark, root), view)


def silver_validation_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts behind the silver gates for both sources, with their verdicts."""
    hourly = inputs.bronze_hourly(spark, root).agg(
        F.lit("hourly").alias("source"),
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("us_aqi").isNull()).alias("null_us_aqi"),
        F.lit(None).cast("bigint").alias("all_null_measures"),
    )
    hourly = hourly.withColumn(
        "passed", (F.col("input_rows") > 0) & (F.col("null_us_aqi") < F.col("input_rows"))
    )
    blank = first_present(*[parse_measure(c) for c in MEASURES]).isNull()
    history = inputs.history_text(spark, root).agg(
        F.lit("history").alias("source"),
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(parse_measure("us_aqi").isNull()).alias("null_us_aqi"),
        F.count_if(blank).alias("all_null_measures"),
    )
    history = history.withColumn("passed", F.col("input_rows") - F.col("all_null_measures") > 0)
    return hourly.unionByName(history)


def gate_station_days_without_aqi(
    spark: SparkSession, root: str, now: dt.datetime | None = None, dest: str | None = None
) -> DataFrame:
    """Grouped gate: reject station-days of silver with no US AQI at all, keep the rest.

    A NULL day is its own group. Passing rows are appended to silver and
    rejected rows set aside; the rejected groups are returned with their sizes.
    """
    dest = dest or run_dir(spark, "gate_station_days")
    silver = inputs.silver_hourly(spark, root, _load_time(now))
    by = ["station_id", "date"]
    groups = checkpointed(q.rejected_groups(silver, by))
    ok, rejected = q.split_by_group_gate(silver, by, rejected=groups)
    sinks.append_partitioned(ok, f"{dest}/silver")
    rejected.write.mode("overwrite").parquet(f"{dest}/rejected")
    return groups


def quarantine_reason(observed_at: str = "observed_at"):
    """First failing rule of a bronze reading, or NULL when it is valid."""
    t = F.col(observed_at)
    negative = F.least(*[F.col(c) for c in POLLUTANTS]) < 0
    nan = F.greatest(*[F.isnan(F.col(c)) for c in POLLUTANTS])
    aqi_bad = (F.col("us_aqi") < 0) | (F.col("european_aqi") < 0) | (F.col("us_aqi") > 500)
    return (
        F.when(t.isNull(), F.lit("missing_time"))
        .when(strict_minute(t).isNull(), F.lit("bad_time"))
        .when(negative, F.lit("negative_value"))
        .when(nan, F.lit("nan_value"))
        .when(aqi_bad, F.lit("aqi_out_of_range"))
    )


def quarantine_invalid_readings(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Split bronze readings into a quarantine (with reasons) and the valid remainder.

    Both sides are written; the quarantine is returned.
    """
    dest = dest or run_dir(spark, "quarantine")
    bronze = conform(inputs.bronze_hourly(spark, root), BRONZE_HOURLY)
    flagged = bronze.withColumn("reason", quarantine_reason())
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{dest}/quarantine")
    flagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{dest}/valid")
    return spark.read.parquet(f"{dest}/quarantine")


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings stored more than once: copies, distinct value versions, first and last run.

    Value sets compare NULL equal to NULL and NaN equal to NaN (Spark normalises
    NaN in grouping keys).
    """
    bronze = inputs.bronze_hourly(spark, root).where(F.col("observed_at").isNotNull())
    values = F.struct(*[F.col(c) for c in POLLUTANTS + INDICES])
    out = bronze.groupBy("station_id", "sensor_id", "observed_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(values).alias("versions"),
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
    )
    return out.where(F.col("copies") > 1)


def api_responses_to_bronze(
    spark: SparkSession, root: str, now: dt.datetime | None = None, dest: str | None = None
) -> DataFrame:
    """Flatten stored poll responses into bronze records landed under their run slot.

    Responses without a usable ``current`` object are set aside with their id.
    A rerun into the same folder replaces only the slots it writes.
    """
    dest = dest or run_dir(spark, "bronze_from_responses")
    responses = inputs.api_responses(spark, root)
    records = flatten_payload(responses, _load_time(now))
    sinks.land_bronze(records, f"{dest}/records")
    unusable_responses(responses).write.mode("overwrite").parquet(f"{dest}/rejected")
    return spark.read.schema(BRONZE_RECORD).json(f"{dest}/records")
