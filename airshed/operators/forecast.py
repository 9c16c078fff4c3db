"""One-day-ahead forecasts of a daily index by a linear model over trailing means."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.sources.workspace import checkpointed

#: The model weighs the means of a series' latest 1, 3, 7, 14 and 60 values.
SPANS = (1, 3, 7, 14, 60)
FEATURES = tuple(f"mean_{n}" for n in SPANS)


def fit_weights(rows: DataFrame, target: str, features: Sequence[str] = FEATURES) -> list[float]:
    """Least-squares weights of ``features`` and a constant.

    Spark sums the products of all columns; only those few sums are solved on
    the driver, so the number of rows doesn't matter. Without rows the first
    feature is taken as it is.
    """
    terms = [*map(F.col, features), F.lit(1.0)]
    products = [F.sum(a * b) for i, a in enumerate(terms) for b in terms[i:]] + [F.sum(a * F.col(target)) for a in terms]
    sums = list(rows.agg(*products).first())
    if sums[0] is None:
        return [1.0] + [0.0] * len(features)
    n = len(terms)
    square = np.zeros((n, n))
    square[np.triu_indices(n)] = sums[: -n]
    square += np.triu(square, 1).T
    return np.linalg.lstsq(square, np.array(sums[-n:]), rcond=None)[0].tolist()


def forecast_next_day(daily: DataFrame, cutoff: dt.date | str, keys: Sequence[str] = ("station_id",), col: str = "us_aqi", low: float = 0, high: float = 500) -> DataFrame:
    """Forecast each series' value of every day from ``cutoff`` on, and of the day after its last.

    ``daily`` holds one row per series and day. Values outside ``low`` to
    ``high``, NaN included, are left out. The weights come from days before
    ``cutoff`` alone, and a forecast reads only days before its own. Returned
    with the true value (NULL for the day after the last) and, as a baseline,
    the latest value before. Days without an earlier one have no forecast.
    """
    known = daily.where(F.col(col).between(low, high)).select(*keys, "observed_at", col)
    following = known.groupBy(*keys).agg(F.date_add(F.max("observed_at"), 1).alias("observed_at")).withColumn(col, F.lit(None).cast("double"))
    before = Window.partitionBy(*keys).orderBy("observed_at")
    means = {name: F.avg(col).over(before.rowsBetween(-n, -1)) for name, n in zip(FEATURES, SPANS, strict=True)}
    rows = checkpointed(known.unionByName(following).withColumns(means).where(F.col(FEATURES[0]).isNotNull()))
    cut = F.lit(cutoff).cast("date")
    *weights, constant = fit_weights(rows.where((F.col("observed_at") < cut) & F.col(col).isNotNull()), col)
    predicted = sum((F.col(f) * w for f, w in zip(FEATURES, weights, strict=True)), F.lit(constant))
    return rows.where(F.col("observed_at") >= cut).select(
        *keys, "observed_at", col, F.col(FEATURES[0]).alias("baseline"), F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), predicted)).alias("predicted")
    )
