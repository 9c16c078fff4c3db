"""Silver folder management: catalog registration, pruned scans and compaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airshed.plans.silver import historical_csv_to_silver, hourly_bronze_to_silver
from airshed.schemas import SILVER_HOURLY_COLUMNS
from airshed.sources import readers, sinks
from airshed.sources.workspace import run_dir

SILVER_READ_ORDER = tuple(c for c in SILVER_HOURLY_COLUMNS if c != "date") + ("date",)


def register_silver(spark: SparkSession, hourly_path: str, history_path: str, prefix: str = "silver") -> DataFrame:
    """Register silver hourly (day partitions recovered) and history as catalog tables."""
    sinks.register_external(spark, f"{prefix}_historical", history_path)
    return sinks.register_external(spark, f"{prefix}_hourly", hourly_path, partition_by=("date",))


def register_silver_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write silver from the tables, name both folders as tables, read hourly back by name."""
    out = out or run_dir(spark, "silver_tables")
    hourly_bronze_to_silver(spark, root, dest=f"{out}/hourly")
    historical_csv_to_silver(spark, root, dest=f"{out}/historical")
    return register_silver(spark, f"{out}/hourly", f"{out}/historical").select(*SILVER_READ_ORDER)


def scan_silver_date_range(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Silver readings for an inclusive day range, read only from partitions in range."""
    out = out or run_dir(spark, "silver_scan")
    hourly_bronze_to_silver(spark, root, dest=out)
    return readers.scan_partitioned(spark, out, start, end).select(*SILVER_READ_ORDER)


def compact_silver(spark: SparkSession, path: str, name: str = "silver_hourly_compact") -> DataFrame:
    """Register a day-partitioned silver folder as the table ``name`` and compact it there.

    Days are switched in the catalog one by one, so readers of the table never miss one.
    """
    sinks.register_external(spark, name, path, partition_by=("date",))
    return sinks.compact_table(spark, name, "date").select(*SILVER_READ_ORDER)
