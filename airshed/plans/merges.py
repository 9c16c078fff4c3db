"""Keyed upserts of hourly readings and daily history lines, and the incremental mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions import normalize_date, parse_measure, strict_minute
from airshed.operators import cleaning
from airshed.operators.merge import read_if_exists, refresh_daily_aqi, upsert_latest
from airshed.plans import inputs
from airshed.plans.silver import read_silver_hourly
from airshed.schemas import INDICES, MEASURES, POLLUTANTS, SILVER_HOURLY, SILVER_HOURLY_COLUMNS
from airshed.sources.readers import read_table
from airshed.sources.workspace import run_dir

HOURLY_KEY = ("station_id", "sensor_id", "observed_at")
HOURLY_COLUMNS = ("station_id", "sensor_id", "observed_at", *POLLUTANTS, *INDICES, "run_ts")


def hourly_merge_rows(bronze: DataFrame) -> DataFrame:
    """Bronze readings with a strict reading time, shaped for the keyed hourly table."""
    obs = strict_minute("observed_at")
    return bronze.where(obs.isNotNull()).select(
        "station_id",
        "sensor_id",
        obs.alias("observed_at"),
        *[F.col(c).cast("double") for c in POLLUTANTS + INDICES],
        "run_ts",
        F.col("ingested_at").cast("string").alias("ingested_at"),
        F.to_date(obs).alias("date"),
    )


def merge_hourly(spark: SparkSession, path: str, bronze_batch: DataFrame) -> DataFrame:
    """Upsert a bronze batch into the keyed hourly table; the latest load of a reading wins.

    Latest is the greatest run_ts, then the greatest ingested_at text; rows
    still tied but differing are settled by their values (greatest first), so
    the result never depends on batch order. The table is partitioned by
    reading day, so a batch rewrites only its days.
    """
    rows = hourly_merge_rows(bronze_batch)
    return upsert_latest(spark, path, rows, HOURLY_KEY, ("run_ts", "ingested_at"), ("date",))


def merge_hourly_latest_wins(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the hourly table into a fresh keyed table and return its rows."""
    path = path or run_dir(spark, "hourly_latest")
    return merge_hourly(spark, path, inputs.bronze_hourly(spark, root)).select(*HOURLY_COLUMNS)


HISTORY_KEY = ("station_id", "observed_at")


def with_file_order(lines: DataFrame) -> DataFrame:
    """Lines read from Parquet files with the name of their file and their place in it.

    Spark reads large files first and splits them, so the order in which rows
    are read says nothing about which line is the later one.
    """
    return lines.withColumns({"line_file": F.col("_metadata.file_name"), "line_no": F.col("_metadata.row_index")})


def with_export_order(lines: DataFrame) -> DataFrame:
    """Lines of successive export files, ordered by export time, then by file and by line within it."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("exported_at"))
    return lines.withColumns({"load_seq": micros, "line_file": F.lpad(F.col("export_id").cast("string"), 20, "0")})


def history_merge_rows(text: DataFrame, load_seq: int | None = None) -> DataFrame:
    """History lines with a valid day: the last line of each station-day and file, and how many there were.

    Lines are ordered by the columns that ``with_file_order`` or
    ``with_export_order`` adds, or as they are read where ``text`` has none.
    ``load_seq`` orders loads; leave it out where ``text`` has it.
    """
    day = F.to_date(normalize_date("date"))
    if "line_no" not in text.columns:
        text = text.withColumns({"line_file": F.lit(""), "line_no": F.monotonically_increasing_id()})
    if load_seq is not None:
        text = text.withColumn("load_seq", F.lit(load_seq).cast("bigint"))
    values = [parse_measure(c).alias(c) for c in MEASURES]
    last = F.max(F.struct(F.col("line_no").cast("bigint").alias("line_no"), *values)).alias("last")
    lines = text.where(day.isNotNull()).groupBy("station_id", day.alias("observed_at"), "load_seq", "line_file")
    return lines.agg(last, F.count("*").alias("lines")).select(*HISTORY_KEY, "load_seq", "line_file", "last.*", "lines", F.year("observed_at").alias("year"))


def merge_history(spark: SparkSession, path: str, text_batch: DataFrame, load_seq: int | None = None) -> DataFrame:
    """Merge history lines into the table at ``path``; return its current line per station and day.

    The line of the latest load wins, within a load that of the last file and
    line. The table keeps one row per station-day and file, so a load merged
    again replaces itself, and loads may come in any order. ``revisions`` counts
    the lines merged into a station-day so far. Merge a file whole.
    """
    version = ("load_seq", "line_file")
    rows = history_merge_rows(text_batch, load_seq)
    kept = upsert_latest(spark, path, rows, (*HISTORY_KEY, *version), ("line_no",), ("year",))
    latest = F.max(F.struct(*version, *MEASURES)).alias("latest")
    return kept.groupBy(*HISTORY_KEY).agg(latest, F.sum("lines").alias("revisions")).select(*HISTORY_KEY, *[f"latest.{c}" for c in MEASURES], "revisions")


def merge_history_revisions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the daily history into a fresh table and return one row per station-day."""
    path = path or run_dir(spark, "history_latest")
    return merge_history(spark, path, with_file_order(inputs.history_text(spark, root)), load_seq=1)


def merge_history_exports(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the lines of all history export files, in whatever order the files arrived."""
    path = path or run_dir(spark, "history_exports")
    return merge_history(spark, path, with_export_order(read_table(spark, root, "history_exports")))


def touched_days(staged: DataFrame) -> DataFrame:
    """Station-days a staged batch adds to (its reading or history days)."""
    return staged.select("station_id", F.to_date("observed_at").alias("observed_at")).distinct()


def refresh_mart_daily_aqi(
    spark: SparkSession,
    mart_path: str,
    silver_hourly_path: str,
    silver_history_path: str,
    new_hourly: DataFrame | None = None,
    new_history: DataFrame | None = None,
) -> DataFrame:
    """Refresh the stored daily AQI mart after new silver readings or history arrived.

    ``new_hourly`` and ``new_history`` are the silver rows just written; only
    the station-days they touch are recomputed from all of silver.
    """
    silver_hourly = read_silver_hourly(spark, silver_hourly_path) if read_if_exists(
        spark, silver_hourly_path
    ) is not None else spark.createDataFrame([], SILVER_HOURLY).select(*SILVER_HOURLY_COLUMNS)
    staged_hourly = cleaning.stage_hourly_lenient(silver_hourly)
    staged_history = cleaning.stage_historical(spark.read.parquet(silver_history_path))
    parts = []
    if new_hourly is not None:
        parts.append(touched_days(cleaning.stage_hourly_lenient(new_hourly)))
    if new_history is not None:
        parts.append(touched_days(cleaning.stage_historical(new_history)))
    if not parts:
        return spark.read.parquet(mart_path).drop("month")
    touched = parts[0]
    for p in parts[1:]:
        touched = touched.unionByName(p)
    return refresh_daily_aqi(spark, mart_path, staged_history, staged_hourly, touched)
