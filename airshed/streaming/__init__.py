"""Structured Streaming jobs: incremental silver ingest, daily rollup, health alerts, response landing.

Each job reads new files only, records its progress in a checkpoint folder,
and writes each micro-batch idempotently, so a retried or restarted batch
neither loses nor doubles rows. ``run_until_drained`` runs a query with an
available-now trigger: it processes what is there and stops.
"""

from airshed.streaming.episodes import read_episodes, stream_episodes, unhealthy_episodes
from airshed.streaming.ingest import ingest_hourly_incremental
from airshed.streaming.landing import stream_responses_to_bronze
from airshed.streaming.rollup import daily_station_rollup, read_rollup

__all__ = [
    "daily_station_rollup",
    "ingest_hourly_incremental",
    "read_episodes",
    "read_rollup",
    "stream_episodes",
    "stream_responses_to_bronze",
    "unhealthy_episodes",
]
