"""Keyed upserts into plain Parquet tables, partition by partition.

Without a transactional table format, an upsert rewrites only the partitions
a batch touches (copy-on-write at partition grain): the old rows of those
partitions are read, combined with the batch, reduced to one row per key,
checkpointed (the job overwrites what it read) and written back through a
dynamic partition overwrite. New files are staged first and each touched
partition is swapped at commit: a job that stops before its commit leaves
the table as it was, readers see a partition's old or new files (during the
swap itself a partition can be absent for a moment), and untouched
partitions are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators import aggregates as agg
from airshed.functions import aqi_category
from airshed.sources.workspace import checkpointed


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolve now, so a missing path surfaces here
        return df
    except AnalysisException as error:
        return _none_if_missing(error)


def _none_if_missing(error: AnalysisException) -> None:
    """Only a folder that is missing or empty means that there is no table yet."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


_SEP = "\u0001"
_NULL = "\u0000"


def _partition_key(cols: Sequence[str]):
    return F.concat_ws(_SEP, *[F.coalesce(F.col(c).cast("string"), F.lit(_NULL)) for c in cols])


def partition_filter(batch: DataFrame, partition_by: Sequence[str]):
    """A predicate on the partition columns selecting exactly the partitions ``batch`` holds.

    The distinct partition values of a batch are few (days or run slots, bounded
    by the calendar, not by the data volume), so they are brought to the driver
    and written into the filter as literals. A literal filter on partition
    columns prunes the scan statically, which a join against the batch does not.
    Returns None when the batch is empty.
    """
    values = [r[0] for r in batch.select(_partition_key(partition_by).alias("k")).distinct().collect()]
    if not values:
        return None
    return _partition_key(partition_by).isin(values)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``.

    Rows are rebalanced on the partition columns, so adaptive execution splits
    a partition that holds a large share of the rows over several writers.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def _read(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame | None:
    if fmt == "parquet":
        return read_if_exists(spark, path)
    try:
        df = spark.read.schema(schema).format(fmt).load(path)
        df.schema
        return df
    except AnalysisException as error:
        return _none_if_missing(error)


def upsert_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str],
    accumulate: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Merge ``batch`` into the keyed table at ``path``; per key the greatest ``order_by`` wins.

    ``accumulate`` columns are summed over every merged version instead (for
    example a revision counter). Merging the same rows twice changes nothing
    unless they are accumulated. Returns the table read back.
    """
    cols = batch.columns
    current = _read(spark, path, fmt, batch.schema)
    combined = batch
    if current is not None:
        touched = partition_filter(batch, partition_by)
        if touched is None:
            return current
        combined = current.where(touched).select(*cols).unionByName(batch)
    payload = [c for c in cols if c not in keys and c not in accumulate]
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c).alias(f"_v_{c}") for c in payload]))
    merged = combined.groupBy(*keys).agg(best.alias("_best"), *[F.sum(c).alias(c) for c in accumulate])
    out = merged.select(
        *keys, *[F.col(f"_best._v_{c}").alias(c) for c in payload], *accumulate
    ).select(*cols)
    # When the write replaces partitions this plan reads, materialise it first.
    overwrite_partitions(checkpointed(out) if current is not None else out, path, partition_by, fmt)
    return _read(spark, path, fmt, batch.schema)


def refresh_daily_aqi(
    spark: SparkSession,
    mart_path: str,
    staged_history: DataFrame,
    staged_hourly: DataFrame,
    touched: DataFrame,
    keys: Sequence[str] = ("station_id",),
    n: int = 7,
) -> DataFrame:
    """Refresh a stored per-station daily AQI mart, partitioned by month, after a load.

    ``touched`` holds the (station_id, observed_at) days a load added to. Only
    those station-days are recomputed from staging (silver is read only for the
    touched days). A trailing mean changes on a touched day and on the n-1 rows
    of its station that follow, so only the months of those rows are rewritten,
    however far back the day lies. Rows of other stations in these months are
    copied. An empty ``touched`` changes nothing.
    """
    touched = touched.select(*keys, "observed_at").distinct()
    current = read_if_exists(spark, mart_path)
    if touched.isEmpty():
        return current.drop("month") if current is not None else None
    if "date" in staged_hourly.columns:
        # Silver is partitioned by reading day: read only the touched days.
        days = partition_filter(touched.select(F.col("observed_at").alias("date")), ["date"])
        staged_hourly = staged_hourly.where(days)
    hist = staged_history.join(touched, [*keys, "observed_at"], "left_semi")
    hourly = staged_hourly.withColumn("_day", F.to_date("observed_at")).join(
        touched.withColumnRenamed("observed_at", "_day"), [*keys, "_day"], "left_semi"
    ).drop("_day")
    fresh = agg.merge_daily(
        agg.union_sources(
            agg.history_index_parts(hist, keys),
            agg.hourly_index_parts(agg.hourly_daily_means(hourly, keys), keys),
        ),
        keys,
    )
    cols = [*keys, "observed_at", "us_aqi", "european_aqi"]
    series = fresh.select(*cols, F.lit(1).alias("_fresh"))
    stations = touched.select(*keys).distinct()
    if current is not None:
        kept = current.select(*cols, F.lit(0).alias("_fresh"))
        kept = kept.join(stations, list(keys), "left_semi") if keys else kept
        series = series.unionByName(kept.join(fresh.select(*keys, "observed_at"), [*keys, "observed_at"], "left_anti"))
    if keys:
        series = series.repartition(*keys)
    window = (Window.partitionBy(*keys) if keys else Window).orderBy("observed_at").rowsBetween(1 - n, 0)
    rolled = agg.with_rolling_mean(series, "us_aqi", n, keys, "rows").select(
        *cols,
        "us_aqi_7d_avg",
        aqi_category("us_aqi").alias("aqi_category"),
        F.trunc("observed_at", "month").alias("month"),
        (F.max("_fresh").over(window) == 1).alias("_changed"),
    )
    if current is None:
        overwrite_partitions(rolled.drop("_changed"), mart_path, ["month"])
        return spark.read.parquet(mart_path).drop("month")
    rolled = checkpointed(rolled)
    months = partition_filter(rolled.where("_changed"), ["month"])
    mart = rolled.where(months).drop("_changed")
    if keys:
        mart = mart.unionByName(current.where(months).join(stations, list(keys), "left_anti").select(*mart.columns))
    overwrite_partitions(checkpointed(mart), mart_path, ["month"])
    return spark.read.parquet(mart_path).drop("month")
