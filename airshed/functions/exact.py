"""Means rounded on their exact value.

A double ``avg`` can land a hair below a true half (225.25 -> 225.2499...), and
rounding then goes the wrong way. These aggregates sum the decimal numbers
that the values stand for. Values with at most six decimals, nearly all of
them, are summed as whole millionths in ``long`` arithmetic; only the others take
a decimal sum. The finishing step - one row per group - divides in
decimal and rounds half away from zero on the exact mean. Groups holding NaN,
an infinity or a value of ``LARGE`` or more take the double mean, so NaN still
propagates and an absurd value never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SCALE_DIGITS = 6
SCALE = 10**SCALE_DIGITS
# A mean in millionths with ten more decimals: exact enough to decide any tie.
SCALED = DecimalType(38, 10)
LARGE = 1e9
_HALF = 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_finite(d: Column) -> Column:
    return F.isnan(d) | (F.abs(d) == F.lit(float("inf")))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: the sum of ``c`` in millionths, as a decimal.

    NULL when there is no value, or one that has no exact form here.
    """
    c = _col(c).cast("double")
    usable = F.abs(c) < LARGE
    millionths = F.rint(F.when(usable, c) * F.lit(float(SCALE))).cast("long")
    short = millionths / F.lit(float(SCALE)) == c
    # in two halves, so that no sum of longs can overflow
    high = F.sum(F.when(short, F.shiftright(millionths, _HALF)))
    low = F.sum(F.when(short, millionths.bitwiseAND(F.lit((1 << _HALF) - 1))))
    rest = F.sum(F.when(~short, ((c.cast("decimal(25,16)")) * F.lit(SCALE).cast("decimal(7,0)")).cast("decimal(25,10)")))
    none = F.lit(0).cast("decimal(20,0)")
    whole = F.coalesce(high, F.lit(0)).cast("decimal(20,0)") * F.lit(1 << _HALF).cast("decimal(8,0)") + F.coalesce(low, F.lit(0)).cast("decimal(20,0)")
    total = whole.cast(SCALED) + F.coalesce(rest, none).cast(SCALED)
    return F.when((F.count(c) > 0) & (F.count(c) == F.count(millionths)), total.cast(SCALED))


def exact_mean(c: Column | str) -> Column:
    """Aggregate: the mean of ``c`` in millionths, as a decimal; NULL where :func:`exact_sum` is.

    Pair it with ``F.avg`` of the same column; see :func:`finish_mean`.
    """
    return (exact_sum(c).cast("decimal(35,7)") / F.count(_col(c))).cast(SCALED)


def finish_mean(double_mean: Column, scaled_mean: Column, digits: int) -> Column:
    """One double from a double mean and its exact twin in millionths, rounded to ``digits``."""
    exact = F.round(scaled_mean, digits - SCALE_DIGITS).cast("double") / F.lit(float(SCALE))
    return F.when(non_finite(double_mean), double_mean).otherwise(F.coalesce(exact, F.round(double_mean, digits)))


def rounded_mean(c: Column | str, digits: int) -> Column:
    """Aggregate: mean of ``c`` rounded half away from zero on the exact mean."""
    c = _col(c)
    return finish_mean(F.avg(c), exact_mean(c), digits)
