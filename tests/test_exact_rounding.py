"""Exact half-away-from-zero means against rational arithmetic on random groups."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from airshed.functions import rounded_mean


def _half_away(q: Fraction, digits: int) -> float:
    scaled = q * 10**digits
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return float((whole if scaled >= 0 else -whole)) / 10**digits


def test_rounded_mean_matches_fractions(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    ties = 0
    for g in range(600):
        if g % 2:
            values = [Fraction(rng.randint(-50000, 500000), 1000) for _ in range(rng.randint(1, 9))]
        else:
            # A pair whose mean lies exactly on a rounding boundary (…x5 or …xx5).
            if rng.random() < 0.5:
                target = Fraction(rng.randint(-500, 5000), 10) + Fraction(5, 100)
            else:
                target = Fraction(rng.randint(-5000, 50000), 100) + Fraction(5, 1000)
            a = Fraction(rng.randint(-50000, 500000), 1000)
            values = [a, 2 * target - a]
        mean = sum(values) / len(values)
        ties += (mean * 100).denominator == 2 or (mean * 10).denominator == 2
        expected[g] = (_half_away(mean, 1), _half_away(mean, 2))
        rows += [(g, float(v)) for v in values]
    assert ties >= 250
    df = spark.createDataFrame(rows, "g int, v double")
    got = df.groupBy("g").agg(rounded_mean("v", 1).alias("r1"), rounded_mean("v", 2).alias("r2")).collect()
    assert {r.g: (r.r1, r.r2) for r in got} == expected


def test_nan_and_null_in_a_group(spark):
    df = spark.createDataFrame([(1, 1.0), (1, float("nan")), (2, None), (3, 2.25), (3, None)], "g int, v double")
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean("v", 1).alias("m")).collect()}
    assert got[1] != got[1]  # NaN propagates
    assert got[2] is None
    assert got[3] == 2.3  # 2.25 rounds away from zero
    neg = spark.createDataFrame([(1, -2.25)], "g int, v double").groupBy("g").agg(rounded_mean("v", 1).alias("m"))
    assert neg.first().m == -2.3


def test_many_decimals_large_values_and_large_sums(spark):
    rows = [(1, 10.0549999996), (2, 1e15), (2, 1.0), (3, 1e300), (4, -0.1), (4, -0.2)] + [(5, 999_999_999.25)] * 20_000
    got = {r.g: r.m for r in spark.createDataFrame(rows, "g int, v double").groupBy("g").agg(rounded_mean("v", 2).alias("m")).collect()}
    assert got == {1: 10.05, 2: 500000000000000.5, 3: 1e300, 4: -0.15, 5: 999_999_999.25}


def test_run_slots_do_not_depend_on_the_session_zone(spark):
    from airshed.functions import run_slot

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2026-03-08 02:30:00' ts").select(*run_slot("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2026-03-08", "02")
