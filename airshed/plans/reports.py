"""Analytical reports over staging and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators.joins import attach
from airshed.plans import inputs
from airshed.plans.marts import pm_flags
from airshed.functions import strict_minute
from airshed.schemas import POLLUTANTS


def _finite(c: str):
    v = F.col(c)
    return v.isNotNull() & ~F.isnan(v)


def aqi_category_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year: days in each health category and their share."""
    mart = inputs.daily_aqi(spark, root)
    counts = mart.groupBy("station_id", F.year("observed_at").alias("year"), "aqi_category").agg(
        F.count(F.lit(1)).alias("days")
    )
    # At most seven rows per station-year, so this window is tiny.
    total = F.sum("days").over(Window.partitionBy("station_id", "year"))
    return counts.select(
        "station_id", "year", "aqi_category", "days", (F.col("days") / total).alias("share")
    )


def monthly_aqi_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal profile: per station and month of year, mean daily US AQI over all years."""
    mart = inputs.daily_aqi(spark, root)
    return mart.groupBy("station_id", F.month("observed_at").alias("month")).agg(
        F.count("us_aqi").alias("days"), F.avg("us_aqi").alias("mean_us_aqi")
    )


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Diurnal profile: per station and local hour, mean US AQI of the readings."""
    staged = inputs.staged_hourly(spark, root)
    return staged.groupBy("station_id", F.hour("observed_at").alias("hour")).agg(
        F.count("us_aqi").alias("readings"), F.avg("us_aqi").alias("mean_us_aqi")
    )


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year: mean daily US AQI and its change from the year before."""
    mart = inputs.daily_aqi(spark, root)
    yearly = mart.groupBy("station_id", F.year("observed_at").alias("year")).agg(
        F.count("us_aqi").alias("days"), F.avg("us_aqi").alias("mean_us_aqi")
    )
    w = Window.partitionBy("station_id").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("mean_us_aqi").over(w))
    return yearly.withColumn("prev_mean_us_aqi", prev).withColumn(
        "change", F.col("mean_us_aqi") - F.col("prev_mean_us_aqi")
    )


def long_term_aqi_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per station the typical yearly change of its monthly mean AQI, negative where the air improves.

    Only like months of different years are compared, so neither seasons nor
    incomplete years mislead. The median over all such pairs is the Theil-Sen
    slope with seasons, which single bad months don't move.
    """
    days = inputs.daily_aqi(spark, root).where(F.col("us_aqi").between(0, 500))
    levels = days.groupBy("station_id", F.month("observed_at").alias("month"), F.year("observed_at").alias("year")).agg(F.avg("us_aqi").alias("level"))
    later = levels.select("station_id", "month", F.col("year").alias("later_year"), F.col("level").alias("later_level"))
    # a station has one level per month and year, so a month makes few pairs
    pairs = levels.join(later, ["station_id", "month"]).where("later_year > year")
    slope = (F.col("later_level") - F.col("level")) / (F.col("later_year") - F.col("year"))
    return pairs.groupBy("station_id").agg(F.count("*").alias("pairs"), F.median(slope).alias("change_per_year"))


# WHO 2021 air-quality guideline levels in µg/m³ (24-hour means; ozone is the
# 8-hour level), used to put the six pollutants on one scale.
GUIDELINES = {
    "pm10": 45.0,
    "pm2_5": 15.0,
    "carbon_monoxide": 4000.0,
    "nitrogen_dioxide": 25.0,
    "sulphur_dioxide": 40.0,
    "ozone": 100.0,
}


def dominant_pollutant(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, the pollutant furthest above (or nearest to) its guideline.

    Each pollutant's daily value is the mean of that day's pollutant-mart rows
    (history lines and the hourly daily mean alike), ignoring negative and NaN
    sensor faults. Its guideline ratio is value / guideline level; the largest
    ratio dominates, ties going to the pollutant listed first. Days without
    any usable pollutant give NULL.
    """
    mart = inputs.daily_pollutants(spark, root)
    clean = mart.select(
        "station_id",
        "observed_at",
        *[F.when(_finite(c) & (F.col(c) >= 0), F.col(c)).alias(c) for c in POLLUTANTS],
    )
    daily = clean.where(F.col("observed_at").isNotNull()).groupBy("station_id", "observed_at").agg(
        *[F.avg(c).alias(c) for c in POLLUTANTS]
    )
    ranked = [
        F.when(
            F.col(c).isNotNull(),
            F.struct(
                (F.col(c) / F.lit(GUIDELINES[c])).alias("ratio"),
                F.lit(-i).alias("order"),
                F.lit(c).alias("pollutant"),
            ),
        )
        for i, c in enumerate(POLLUTANTS)
    ]
    best = F.greatest(*ranked)
    return daily.select(
        "station_id",
        "observed_at",
        best["pollutant"].alias("dominant_pollutant"),
        best["ratio"].alias("guideline_ratio"),
        *[F.col(c).alias(f"{c}_mean") for c in POLLUTANTS],
    )


def _member_daily_aqi(spark: SparkSession, root: str, attr: str, normalise=None) -> DataFrame:
    mart = inputs.daily_aqi(spark, root).select("station_id", "observed_at", "us_aqi")
    value = F.col(attr) if normalise is None else normalise(F.col(attr))
    members = (
        inputs.stations(spark, root)
        .select("station_id", value.alias(attr))
        .where(F.col(attr).isNotNull())
    )
    joined = attach(mart, members)
    return joined.groupBy(attr, "observed_at").agg(
        F.count("us_aqi").alias("stations"), F.avg("us_aqi").alias("mean_us_aqi")
    )


def city_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day: mean of its stations' daily US AQI and how many reported.

    City names are compared trimmed and lower-cased.
    """
    return _member_daily_aqi(spark, root, "city", lambda c: F.lower(F.trim(c)))


def network_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Per monitoring network and day: mean of member stations' daily US AQI."""
    return _member_daily_aqi(spark, root, "network")


def pm_exceedance_days(spark: SparkSession, root: str, pm2_5_limit: float = 15.0, pm10_limit: float = 45.0) -> DataFrame:
    """Per station and year: pollutant-mart rows above the PM guidelines."""
    flags = pm_flags(inputs.daily_pollutants(spark, root), pm2_5_limit, pm10_limit)
    return flags.groupBy("station_id", F.year("observed_at").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pm2_5_above")).alias("pm2_5_above"),
        F.count_if(F.col("pm10_above")).alias("pm10_above"),
    )


def worst_days_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per station, the k days with the highest daily US AQI (NaN ranks first)."""
    mart = inputs.daily_aqi(spark, root).where(F.col("us_aqi").isNotNull())
    w = Window.partitionBy("station_id").orderBy(F.col("us_aqi").desc(), F.col("observed_at").asc())
    return (
        mart.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("station_id", "rank", "observed_at", "us_aqi", "aqi_category")
    )


def unhealthy_streaks(spark: SparkSession, root: str, above: float = 100.0) -> DataFrame:
    """Per station, the longest run of consecutive days with daily US AQI above 100.

    Gaps and islands in one pass over the mart: within a station's qualifying
    days (and separately its other days), day number minus row number is
    constant along a run of consecutive days. The window, the run grouping and
    the per-station pick all reuse the mart's partitioning by station, so no
    further shuffle happens; a station without a qualifying day gets 0.
    """
    mart = inputs.daily_aqi(spark, root).select("station_id", "observed_at", "us_aqi")
    flagged = mart.withColumn("hot", F.coalesce(F.col("us_aqi") > F.lit(above), F.lit(False)))
    w = Window.partitionBy("station_id", "hot").orderBy("observed_at")
    runs = (
        flagged.withColumn("island", F.unix_date("observed_at") - F.row_number().over(w))
        .groupBy("station_id", "hot", "island")
        .agg(
            F.count(F.lit(1)).cast("int").alias("days"),
            F.min("observed_at").alias("start"),
            F.max("observed_at").alias("end"),
        )
    )
    longest = F.struct("days", (-F.unix_date("start")).alias("neg_start"), "start", "end")
    best = runs.groupBy("station_id").agg(F.max(F.when(F.col("hot"), longest)).alias("b"))
    return best.select(
        "station_id",
        F.coalesce(F.col("b.days"), F.lit(0)).alias("longest_days"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
    )


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per station, every run of days missing from the history between its first and last day."""
    # De-duplicate first: copies of one station-day collapse map-side, so the
    # window then sees one row per station and day.
    days = inputs.staged_history(spark, root).select("station_id", "observed_at").distinct()
    w = Window.partitionBy("station_id").orderBy("observed_at")
    nxt = days.withColumn("next_day", F.lead("observed_at").over(w))
    gaps = nxt.where(F.datediff("next_day", "observed_at") > 1)
    return gaps.select(
        "station_id",
        F.date_add("observed_at", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.datediff("next_day", "observed_at") - 1).cast("int").alias("gap_days"),
    )


def source_overlap_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Station-days covered by both sources: history vs hourly daily US AQI."""
    hist = (
        inputs.staged_history(spark, root)
        .where(F.col("us_aqi").isNotNull())
        .groupBy("station_id", "observed_at")
        .agg(F.avg("us_aqi").alias("history_us_aqi"), F.count(F.lit(1)).alias("history_lines"))
    )
    hourly = (
        inputs.staged_hourly(spark, root)
        .where(F.col("us_aqi").isNotNull())
        .groupBy("station_id", F.to_date("observed_at").alias("observed_at"))
        .agg(F.avg("us_aqi").alias("hourly_us_aqi"), F.count(F.lit(1)).alias("hourly_readings"))
    )
    both = hist.join(hourly, ["station_id", "observed_at"])
    return both.select(
        "station_id",
        "observed_at",
        "history_us_aqi",
        "history_lines",
        "hourly_us_aqi",
        "hourly_readings",
        (F.col("hourly_us_aqi") - F.col("history_us_aqi")).alias("difference"),
    )


def source_gap_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Per station: last history day, first hourly day, and the gap (or overlap) between."""
    hist = inputs.staged_history(spark, root).groupBy("station_id").agg(
        F.max("observed_at").alias("last_history_day")
    )
    hourly = inputs.staged_hourly(spark, root).groupBy("station_id").agg(
        F.min("date").alias("first_hourly_day")
    )
    both = hist.join(hourly, "station_id", "full")
    return both.select(
        "station_id",
        "last_history_day",
        "first_hourly_day",
        (F.datediff("first_hourly_day", "last_history_day") - 1).cast("int").alias("gap_days"),
    )


def approx_pm25_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per station and month: approximate median and 95th percentile of hourly PM2.5.

    A mergeable quantile sketch per group; rank error is about ``1/accuracy``.
    """
    staged = inputs.staged_hourly(spark, root).where(_finite("pm2_5"))
    q = F.percentile_approx("pm2_5", [0.5, 0.95], accuracy)
    out = staged.groupBy(
        "station_id", F.trunc(F.to_date("observed_at"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return out.select("station_id", "month", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_distinct_sensors_per_day(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Per station and day: an approximate count of distinct sensors.

    HyperLogLog sketches merge across tasks; small sets are kept as exact
    coupon lists, so a few sensors are counted exactly.
    """
    staged = inputs.staged_hourly(spark, root)
    out = staged.groupBy("station_id", F.to_date("observed_at").alias("observed_at")).agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("sensor_id", lg_k).alias("sketch")
    )
    return out.select("station_id", "observed_at", "readings", F.hll_sketch_estimate("sketch").alias("sensors"))


def sensor_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per station and reading hour with two or more sensors: PM2.5 spread across sensors."""
    staged = inputs.staged_hourly(spark, root).where(_finite("pm2_5"))
    per_sensor = staged.groupBy("station_id", "observed_at", "sensor_id").agg(
        F.min("pm2_5").alias("lo"), F.max("pm2_5").alias("hi")
    )
    out = per_sensor.groupBy("station_id", "observed_at").agg(
        F.count(F.lit(1)).alias("sensors"), F.min("lo").alias("min_pm2_5"), F.max("hi").alias("max_pm2_5")
    )
    return out.where(F.col("sensors") >= 2).withColumn("spread", F.col("max_pm2_5") - F.col("min_pm2_5"))


def sensor_fault_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per station and sensor: how often its bronze readings carry fault signs.

    A reading shows a fault value when any pollutant is negative (sensor codes
    such as -1 and -999) or NaN. Also counted: readings without a US AQI,
    index values outside their valid range, and unusable reading times.
    ``fault_share`` is fault readings over all readings, for maintenance lists.
    """
    bronze = inputs.bronze_hourly(spark, root)
    fault = (F.least(*[F.col(c) for c in POLLUTANTS]) < 0) | F.greatest(*[F.isnan(c) for c in POLLUTANTS])
    bad_index = (F.col("us_aqi") < 0) | (F.col("us_aqi") > 500) | (F.col("european_aqi") < 0)
    out = bronze.groupBy("station_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.coalesce(fault, F.lit(False))).alias("fault_values"),
        F.count_if(F.col("us_aqi").isNull()).alias("missing_us_aqi"),
        F.count_if(F.coalesce(bad_index, F.lit(False))).alias("index_out_of_range"),
        F.count_if(strict_minute("observed_at").isNull()).alias("unusable_time"),
    )
    return out.withColumn("fault_share", F.col("fault_values") / F.col("readings"))


def weekday_aqi_profile(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cycle: per station and ISO weekday (1 Monday .. 7 Sunday), mean daily US AQI."""
    mart = inputs.daily_aqi(spark, root)
    weekday = (F.weekday("observed_at") + 1).cast("int")
    return mart.groupBy("station_id", weekday.alias("weekday")).agg(
        F.count("us_aqi").alias("days"), F.avg("us_aqi").alias("mean_us_aqi")
    )


def category_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per station, how often the health category moved from one value to another overnight.

    Only pairs of mart rows on consecutive calendar days count; the window
    runs over a station's daily rows, which the calendar bounds.
    """
    mart = inputs.daily_aqi(spark, root).select("station_id", "observed_at", "aqi_category")
    w = Window.partitionBy("station_id").orderBy("observed_at")
    pairs = mart.select(
        "station_id",
        F.col("aqi_category").alias("from_category"),
        F.lead("aqi_category").over(w).alias("to_category"),
        (F.datediff(F.lead("observed_at").over(w), F.col("observed_at")) == 1).alias("next_day"),
    )
    return (
        pairs.where(F.col("next_day"))
        .groupBy("station_id", "from_category", "to_category")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
