"""Sinks: silver Parquet, bronze JSON slots, views, stored tables, compaction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from airshed.functions import run_slot
from airshed.sources.workspace import checkpointed


def _spread(df: DataFrame, by: str, files_per_partition: int | None) -> DataFrame:
    """Cluster rows by ``by`` so each value is written by at most k tasks.

    The salt is a hash of the row, so a retried task writes the same rows again.
    """
    if not files_per_partition:
        return df
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
    return df.repartition(F.col(by), salt)


def append_partitioned(
    df: DataFrame, path: str, by: str = "date", files_per_partition: int | None = None
) -> None:
    """Append Parquet partitioned by day; rows are never deduplicated.

    By default rows are rebalanced on the partition column: adaptive execution
    then packs small days into one task each and splits a very large day over
    several, so files stay near the advisory partition size either way.
    """
    out = _spread(df, by, files_per_partition) if files_per_partition else df.hint("rebalance", by)
    out.write.mode("append").partitionBy(by).parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the whole dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a query by name; it is evaluated each time the view is read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, name: str, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Rebuild a stored table in full at ``path`` and return it read by name."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def register_external(
    spark: SparkSession, name: str, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Name existing Parquet files as a table without copying them.

    Partitioned folders need their partitions recovered; call
    :func:`refresh_external` again after new partitions are appended.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def refresh_external(spark: SparkSession, name: str) -> DataFrame:
    """Pick up partitions and files appended since registration."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def land_bronze(df: DataFrame, path: str, run_col: str = "run_ts") -> None:
    """Store records as JSON Lines under the run's ``run_date``/``run_hour`` slot.

    A rerun replaces only the slots it writes (dynamic partition overwrite).
    Slot columns already present are kept as they are.
    """
    if "run_date" not in df.columns or "run_hour" not in df.columns:
        day, hour = run_slot(run_col)
        df = df.withColumn("run_date", day).withColumn("run_hour", hour)
    (
        df.hint("rebalance", "run_date", "run_hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "run_hour")
        .json(path)
    )


def compact_partitions(
    spark: SparkSession,
    path: str,
    by: str = "date",
    rows_per_file: int = 5_000_000,
    start=None,
    end=None,
) -> DataFrame:
    """Rewrite each partition's small files into few large ones, rows unchanged.

    ``start``/``end`` (inclusive, either open) limit the rewrite to a range of
    partition values, such as the last few days; other partitions are neither
    read nor touched. With no range every partition is compacted.

    The folder is read once and checkpointed (cutting the read from the write),
    each partition is spread over ``ceil(rows / rows_per_file)`` tasks so a huge
    day does not land on one task, and the result replaces partitions through a
    dynamic overwrite: new files are staged first and each partition is swapped
    at commit, so a stop before commit leaves the old files intact.
    """
    current = spark.read.parquet(path)
    if start is not None:
        current = current.where(F.col(by) >= F.lit(start).cast(current.schema[by].dataType))
    if end is not None:
        current = current.where(F.col(by) <= F.lit(end).cast(current.schema[by].dataType))
    data_cols = [c for c in current.columns if c != by]
    sizes = current.groupBy(by).agg(
        F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(rows_per_file))).cast("int").alias("_files")
    )
    # One row per partition value: bounded by the number of partitions.
    planned = current.join(F.broadcast(sizes), current[by].eqNullSafe(sizes[by]), "left").drop(
        sizes[by]
    )
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in data_cols]), F.col("_files"))
    staged = checkpointed(planned.repartition(F.col(by), salt).drop("_files"))
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(by)
        .parquet(path)
    )
    return spark.read.parquet(path)


def switch_partitions(spark: SparkSession, name: str, df: DataFrame, by: str) -> DataFrame:
    """Replace the partitions that ``df`` holds of a catalog table, without a moment in which one is missing.

    The new files go to a folder of their own beside the old ones. Then each
    partition's location in the catalog is switched to its new folder. Whoever
    reads the table sees every partition whole, old or new, also when the job
    stops midway; running it again finishes the work. Files that no partition
    points to any more stay until the storage is cleaned up.
    """
    base = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()["data_type"]
    version = f"{base.rstrip('/')}_versions/{uuid.uuid4().hex}"
    df.write.partitionBy(by).parquet(version)
    written = spark.read.parquet(version).select(F.col(by).cast("string").alias("value"), F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"))
    # one row per partition, such as a day: bounded by the calendar
    for row in written.distinct().collect():
        value = "null" if row.value is None else f"'{row.value}'"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({by}={value}) LOCATION '{row.folder}'")
        spark.sql(f"ALTER TABLE {name} PARTITION ({by}={value}) SET LOCATION '{row.folder}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def compact_table(spark: SparkSession, name: str, by: str = "date", file_bytes: int = 256 << 20) -> DataFrame:
    """Rewrite the partitions of a catalog table that have more files than their size calls for, rows unchanged.

    Partitions that are compact already are neither read nor touched. A large
    partition is spread over several tasks and files of about ``file_bytes``.
    """
    table = spark.table(name)
    files = table.select(by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    wanted = F.greatest(F.lit(1), F.ceil(F.sum("size") / file_bytes)).cast("int")
    scattered = files.groupBy(by).agg(F.count("*").alias("now"), wanted.alias("files")).where("now > files").collect()
    if not scattered:
        return table
    plan = spark.createDataFrame([(r[by], r.files) for r in scattered], StructType([table.schema[by], StructField("files", IntegerType())]))
    days = [r[by] for r in scattered if r[by] is not None]
    picked = F.col(by).isin(days) | (F.col(by).isNull() if len(days) < len(scattered) else F.lit(False))
    data = [c for c in table.columns if c != by]
    rows = table.where(picked).join(F.broadcast(plan).withColumnRenamed(by, "part"), F.col(by).eqNullSafe(F.col("part")))
    spread = rows.repartition(F.col(by), F.pmod(F.xxhash64(*data), F.col("files")))
    return switch_partitions(spark, name, spread.select(*data, by), by)
