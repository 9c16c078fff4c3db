"""Current air quality from measured PM2.5 by the US EPA NowCast.

The NowCast is a weighted mean of up to twelve hours. The more the hours
differ, the more the latest ones count, so the value follows a smoke plume
within an hour or two and stays calm in steady air.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = 12
LEAST_WEIGHT = 0.5
#: US AQI bands of PM2.5 in tenths of µg/m³: lowest and highest concentration, lowest and highest index.
PM2_5_BANDS = (
    (0, 90, 0, 50),
    (91, 354, 51, 100),
    (355, 554, 101, 150),
    (555, 1254, 151, 200),
    (1255, 2254, 201, 300),
    (2255, 3254, 301, 500),
)
TOP_AQI = 500


def hour_number(t: Column) -> Column:
    """Whole hours from 1970 to a zoneless timestamp."""
    return F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t) / 60)


def hour_start(number: Column) -> Column:
    """The zoneless timestamp at which an hour of :func:`hour_number` begins."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), number.cast("int"))


def pm2_5_aqi(concentration: Column) -> Column:
    """US AQI of a PM2.5 concentration: cut to one decimal, then interpolated within its band and rounded."""
    # a mean of equal values can land a hair below them
    tenths = F.floor(F.least(concentration, F.lit(1e6)) * 10 + 1e-6)
    index = F.when(concentration.isNull(), F.lit(None).cast("int"))
    for low, high, least, most in PM2_5_BANDS:
        index = index.when(tenths <= high, F.round(least + (tenths - low) * ((most - least) / (high - low))).cast("int"))
    return index.otherwise(TOP_AQI)


def nowcast(staged: DataFrame, keys: Sequence[str] = ("station_id",), col: str = "pm2_5") -> DataFrame:
    """Per series and hour the NowCast of ``col`` and its US AQI.

    Readings that are missing, NaN or negative don't count; the others of a
    clock hour are averaged. An hour is returned when at least two of it and
    the two before have a value, so one missing hour leaves no hole.
    """
    value = F.col(col)
    hourly = (
        staged.where(value.isNotNull() & ~F.isnan(value) & (value >= 0))
        .groupBy(*keys, hour_number(F.col("observed_at")).alias("hour"))
        .agg(F.avg(value).alias("c"))
    )
    # an hour's value also lets the two hours after it appear, which may have none of their own
    later = F.transform(F.array(*map(F.lit, range(3))), lambda i: F.struct((F.col("hour") + i).alias("hour"), F.when(i == 0, F.col("c")).alias("c")))
    slots = hourly.select(*keys, F.inline(later)).groupBy(*keys, "hour").agg(F.max("c").alias("c"))
    series = Window.partitionBy(*keys).orderBy("hour")
    day, recent = series.rangeBetween(1 - HOURS, 0), series.rangeBetween(-2, 0)
    framed = slots.select(
        *keys,
        "hour",
        F.count("c").over(recent).alias("recent"),
        F.min("c").over(day).alias("least"),
        F.max("c").over(day).alias("most"),
        F.collect_list(F.when(F.col("c").isNotNull(), F.struct("hour", "c"))).over(day).alias("values"),
    ).where(F.col("recent") >= 2)
    weight = F.when(F.col("most") > 0, F.greatest(F.col("least") / F.col("most"), F.lit(LEAST_WEIGHT))).otherwise(1.0)
    weighed = framed.withColumn("weights", F.transform("values", lambda v: F.pow(weight, F.col("hour") - v["hour"])))
    total = F.aggregate(F.zip_with("values", "weights", lambda v, w: v["c"] * w), F.lit(0.0), lambda a, x: a + x)
    mean = total / F.aggregate("weights", F.lit(0.0), lambda a, x: a + x)
    return weighed.select(*keys, hour_start(F.col("hour")).alias("observed_hour"), mean.alias("nowcast")).withColumn("us_aqi", pm2_5_aqi(F.col("nowcast")))
