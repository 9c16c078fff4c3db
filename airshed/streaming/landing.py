"""Streaming landing of stored poll responses as bronze records under their run slot.

Each micro-batch flattens its usable responses and upserts them, keyed by
response id, into the JSON slot folders they belong to; only touched slots
are rewritten. A response seen again after a restart replaces its own record
instead of adding one. Responses without a usable ``current`` object are set
aside per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.merge import upsert_latest
from airshed.schemas import BRONZE_RECORD
from airshed.sources.payload import flatten_payload, unusable_responses
from airshed.streaming.runner import kept, run_until_drained


def land_batch(
    spark: SparkSession, responses: DataFrame, dest: str, rejects: str, batch_id: int,
    now: dt.datetime | None = None,
) -> None:
    """Land one batch of responses: records upserted by response id, rejects set aside."""
    now = now or dt.datetime.now(dt.timezone.utc)
    with kept(responses) as polls:
        records = flatten_payload(polls, now).select(*[f.name for f in BRONZE_RECORD.fields])
        upsert_latest(
            spark, dest, records, ("response_id",), ("ingested_at",), ("run_date", "run_hour"), fmt="json"
        )
        unusable_responses(polls).write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")


def stream_responses_to_bronze(
    spark: SparkSession,
    src: str,
    dest: str,
    checkpoint: str,
    rejects: str,
    schema,
    max_files_per_trigger: int | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Land the Parquet response files arriving under ``src``; returns the landed records."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(src)

    def each(df: DataFrame, batch_id: int) -> None:
        land_batch(df.sparkSession, df, dest, rejects, batch_id, now)

    run_until_drained(stream.writeStream.foreachBatch(each), checkpoint)
    return spark.read.schema(BRONZE_RECORD).json(dest)


__all__ = ["land_batch", "stream_responses_to_bronze"]
