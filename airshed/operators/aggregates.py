"""Counts, daily means, the source merge, the rolling mean and the two marts.

Every aggregate here is partial-aggregated on the map side, so a station that
holds a large share of all readings adds rows to its tasks' inputs but never
turns into one oversized shuffle group: each map task sends one partial row per
(station, day). Windows only ever run over daily mart rows, whose number per
station is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import aqi_category, first_present
from airshed.functions.exact import SCALED, exact_mean, exact_sum, finish_mean, non_finite, rounded_mean
from airshed.schemas import INDICES, MEASURES, POLLUTANTS

Keys = Sequence[str]

#: Daily values below this are averaged exactly, as whole tenths.
TENTHS = 1e15

_X = "__exact"  # suffix of a measure's exact mean in millionths


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def null_count(df: DataFrame, col: str = "us_aqi") -> DataFrame:
    """One row: how many rows have ``col`` NULL."""
    return df.agg(F.count_if(F.col(col).isNull()).alias("n"))


def all_null_count(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """One row: how many rows have every listed column NULL."""
    return df.agg(F.count_if(first_present(*cols).isNull()).alias("n"))


def _day_groups(staged: DataFrame, keys: Keys) -> list[Column]:
    return [F.col(k) for k in keys] + [F.to_date("observed_at").alias("observed_at")]


def hourly_daily_means(hourly_staged: DataFrame, keys: Keys = (), pollutant_digits: int = 2) -> DataFrame:
    """Hourly readings to one row per series and day, for both marts at once.

    Both indices are unrounded means (NULLs skipped, every reading counts) and
    carry exact decimal twins for rounding after the source merge; the six
    pollutants are means rounded half away from zero; readings counts the rows.
    Jobs that need only one mart get only its columns: Catalyst prunes the
    unused aggregates.
    """
    aggs = [F.count(F.lit(1)).alias("readings")]
    for c in INDICES:
        aggs += [F.avg(c).alias(c), exact_mean(c).alias(c + _X)]
    aggs += [rounded_mean(c, pollutant_digits).alias(c) for c in POLLUTANTS]
    return hourly_staged.groupBy(*_day_groups(hourly_staged, keys)).agg(*aggs)


def daily_aqi_mean(hourly_staged: DataFrame, keys: Keys = ()) -> DataFrame:
    """Hourly readings to daily means of both indices (with exact twins), unrounded."""
    cols = [*keys, "observed_at"] + [x for c in INDICES for x in (c, c + _X)]
    return hourly_daily_means(hourly_staged, keys).select(*cols)


def daily_pollutant_mean(hourly_staged: DataFrame, keys: Keys = (), digits: int = 2) -> DataFrame:
    """Hourly readings to daily pollutant means rounded half away from zero."""
    return hourly_daily_means(hourly_staged, keys, digits).select(*keys, "observed_at", *POLLUTANTS)


def union_sources(historical: DataFrame, hourly_daily: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return historical.unionByName(hourly_daily)


def merge_daily(combined: DataFrame, keys: Keys = (), digits: int = 1) -> DataFrame:
    """Collapse unioned daily parts to one row per day: unweighted mean, rounded.

    Each part carries, per index, an exact sum in millionths (``__sum``), a
    count of values (``__n``) and a plain double sum (``__dsum``, which turns
    NaN or infinite when a value is). One history line weighs as much as a
    whole day of hourly readings.
    """
    aggs = []
    for c in INDICES:
        n = F.sum(c + "__n")
        plain = F.sum(c + "__dsum") / n
        inexact = F.count(F.when(F.col(c + "__sum").isNull() & (F.col(c + "__n") > 0), 1))
        exact = F.when(inexact == 0, F.sum(c + "__sum") / n)
        aggs.append(finish_mean(plain, exact, digits).alias(c))
    return combined.groupBy(*[F.col(k) for k in keys], "observed_at").agg(*aggs)


def _parts(c: str, exact: Column, count: Column, plain: Column) -> list[Column]:
    return [exact.cast(SCALED).alias(c + "__sum"), count.alias(c + "__n"), plain.alias(c + "__dsum")]


def history_index_parts(historical_staged: DataFrame, keys: Keys = ()) -> DataFrame:
    """History lines with a US AQI (NaN kept), pre-summed per series and day.

    Summing before the shuffle keeps many copies of one station-day from
    reaching a single task.
    """
    aggs = []
    for c in INDICES:
        aggs += _parts(c, exact_sum(c), F.count(c), F.sum(c))
    return (
        historical_staged.where(F.col("us_aqi").isNotNull())
        .groupBy(*[F.col(k) for k in keys], "observed_at")
        .agg(*aggs)
    )


def hourly_index_parts(hourly_daily: DataFrame, keys: Keys = ()) -> DataFrame:
    """The hourly daily means as one part each: the day's mean counts as one value."""
    cols = [F.col(k) for k in keys] + [F.col("observed_at")]
    for c in INDICES:
        present = F.col(c).isNotNull().cast("long")
        cols += _parts(c, F.col(c + _X), present, F.col(c))
    return hourly_daily.select(*cols)


def _rolling_window(keys: Keys, frame: str, n: int):
    w = Window.partitionBy(*keys) if keys else Window
    if frame == "rows":
        return w.orderBy("observed_at").rowsBetween(-(n - 1), 0)
    if frame == "days":
        return w.orderBy(F.unix_date("observed_at")).rangeBetween(-(n - 1), 0)
    raise ValueError(f"frame must be 'rows' or 'days', not {frame!r}")


def with_rolling_mean(
    daily: DataFrame,
    col: str = "us_aqi",
    n: int = 7,
    keys: Keys = (),
    frame: str = "rows",
    out: str = "us_aqi_7d_avg",
) -> DataFrame:
    """Add the mean of an already rounded (one decimal) daily value over a trailing frame.

    ``frame="rows"`` takes this row and the n-1 before it whatever their dates;
    ``"days"`` takes the rows dated within n-1 days before. NULLs hold a slot
    but are not averaged. Values are summed as integer tenths, so the half-away
    rounding of the mean is exact. A frame that holds NaN, an infinity or a
    value too large for tenths takes the double mean. Each frame aggregate is
    computed once.
    """
    w = _rolling_window(keys, frame, n)
    v = F.col(col)
    small = F.abs(v) < TENTHS
    framed = daily.withColumns(
        {
            "_s": F.sum(F.when(small, F.round(v * 10).cast("long"))).over(w),
            "_c": F.count(F.when(small, v)).over(w),
            "_n": F.count(v).over(w),
            "_p": F.avg(v).over(w),
        }
    )
    s, c, plain = F.col("_s"), F.col("_c"), F.col("_p")
    exact = F.signum(s) * F.floor((F.abs(s) * 2 + c) / (c * 2)) / F.lit(10.0)
    value = F.when(c == F.col("_n"), exact).when(non_finite(plain), plain).otherwise(F.round(plain, 1))
    return framed.withColumn(out, value).drop("_s", "_c", "_n", "_p")


def mart_daily_aqi(
    historical_staged: DataFrame,
    hourly_staged: DataFrame,
    keys: Keys = (),
    frame: str = "rows",
    n: int = 7,
) -> DataFrame:
    """Daily AQI mart: merged daily indices, trailing mean and health category."""
    return mart_daily_aqi_from_daily(
        historical_staged, hourly_daily_means(hourly_staged, keys), keys, frame, n
    )


def mart_daily_aqi_from_daily(
    historical_staged: DataFrame,
    hourly_daily: DataFrame,
    keys: Keys = (),
    frame: str = "rows",
    n: int = 7,
) -> DataFrame:
    """The daily AQI mart from staged history and :func:`hourly_daily_means`.

    The category and the trailing mean both read the rounded daily value. With
    series keys, the merged daily rows are hash-partitioned by those keys once,
    and both the merge and the window reuse that partitioning; a series holds
    at most one row per calendar day, so no partition grows with the data.
    """
    combined = union_sources(
        history_index_parts(historical_staged, keys), hourly_index_parts(hourly_daily, keys)
    )
    if keys:
        # At most two rows per series and day: safe to cluster by series alone.
        combined = combined.repartition(*keys)
    daily = merge_daily(combined, keys)
    rolled = with_rolling_mean(daily, "us_aqi", n, keys, frame)
    return rolled.select(
        *keys,
        "observed_at",
        "us_aqi",
        "european_aqi",
        "us_aqi_7d_avg",
        aqi_category("us_aqi").alias("aqi_category"),
    )


def mart_pollutants(historical_staged: DataFrame, hourly_staged: DataFrame, keys: Keys = ()) -> DataFrame:
    """Pollutant mart: history lines as they are plus rounded hourly daily means."""
    return mart_pollutants_from_daily(historical_staged, hourly_daily_means(hourly_staged, keys), keys)


def mart_pollutants_from_daily(historical_staged: DataFrame, hourly_daily: DataFrame, keys: Keys = ()) -> DataFrame:
    """The pollutant mart from staged history and :func:`hourly_daily_means`.

    Nothing is merged, so a day in both sources (or in repeated lines) repeats.
    """
    cols = [*keys, "observed_at", *POLLUTANTS]
    return union_sources(historical_staged.select(*cols), hourly_daily.select(*cols))


def order_by_time(df: DataFrame, keys: Keys = ()) -> DataFrame:
    """Sort by series keys then day, ascending."""
    return df.orderBy(*keys, "observed_at")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows in the given order (any n rows when no order is given)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
