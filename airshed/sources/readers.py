"""Scans: bronze JSON, the history CSV export, silver Parquet and given tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.schemas import BRONZE_JSON, MEASURES
from airshed.sources.workspace import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table from a folder of tables (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def read_hourly_json(
    spark: SparkSession,
    path: str | list[str],
    multiline: bool = True,
    schema: StructType = BRONZE_JSON,
) -> DataFrame:
    """Bronze hourly records with a declared schema (pollutants always doubles).

    ``multiline=True`` reads indented one-object files; ``False`` reads JSON Lines,
    as written by :func:`airshed.sources.sinks.land_bronze`.
    """
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def read_historical_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The daily history export: header names, every value kept as text."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = [F.col(c).cast("string") for c in df.columns]
    out = df.select(*cols)
    if "station_id" in out.columns:
        out = out.withColumn("station_id", F.col("station_id").try_cast("bigint"))
    return out


def scan_partitioned(
    spark: SparkSession,
    path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    by: str = "date",
) -> DataFrame:
    """Day-partitioned Parquet, pruned to ``start <= by <= end`` (either bound open).

    The filter sits on the partition column itself, so only folders in range are
    listed and read; rows with a NULL day drop out as soon as any bound is given.
    """
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where(F.col(by) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(by) <= F.lit(end).cast("date"))
    return df


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Unpartitioned Parquet files under a folder (other files ignored)."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(path)


def history_as_text(df: DataFrame, keys: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """Normalise a history frame to its text columns in export order, after the ``keys`` of its series."""
    cols = [*[F.col(k).cast("bigint").alias(k) for k in keys], F.col("date").cast("string")]
    cols += [F.col(c).cast("string").alias(c) for c in MEASURES]
    extra = [c for c in df.columns if c not in {*keys, "date", *MEASURES}]
    return df.select(*cols, *extra)
