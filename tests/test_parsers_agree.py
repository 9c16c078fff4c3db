"""The Spark parsers and their SQL statements agree on generated odd text."""

from __future__ import annotations

import math
import random

import duckdb

from airshed.functions import normalize_date, parse_measure, reading_date, reading_hour, strict_minute
from airshed.plans import reference_sql as R

PIECES = ["0", "1", "2", "3", "5", "9", "12", "29", "31", "2026", "-", "-", ":", "T", " ", ".", "e", "+", "N", "a", "NaN", "n/a"]


def _texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    out = ["", " ", "NaN", "nan", "-1", "1.5", " 2 ", "1e3", "1d", "31-02-25", "01-08-23", "2026-03-08T02:00",
           " 2026-03-08T02:00", "2026-03-08T02:00:30", "2026-02-30T01:00", "2026-03-08T24:00", "1970-01-01T00:00"]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 8))))
    def d(k: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(k))

    # Near-valid shapes with random digits.
    for _ in range(n):
        out.append(rng.choice([f"{d(2)}-{d(2)}-{d(2)}", f"{d(4)}-{d(2)}-{d(2)}T{d(2)}:{d(2)}",
                               f"{d(4)}-{d(2)}-{d(2)}T{d(2)}:{d(2)}:{d(2)}", f"{d(3)}.{d(2)}"]))
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_parsers_match_sql(spark):
    texts = _texts(11, 1500)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {
        r.i: r
        for r in df.select(
            "i",
            normalize_date("v").alias("day_first"),
            parse_measure("v").alias("measure"),
            strict_minute("v").alias("minute"),
            reading_date("v").alias("rdate"),
            reading_hour("v").alias("rhour"),
        ).collect()
    }
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(texts)))
    strict = R._STRICT.replace("observed_at", "v")
    sql = f"""
        SELECT i,
               strftime({R._ISO_FROM_DAY_FIRST.replace('date', 'v')}, '%Y-%m-%d') AS day_first,
               {R._num('v')} AS measure,
               CASE WHEN {strict} THEN try_strptime(v, '%Y-%m-%dT%H:%M') END AS minute,
               {R._LENIENT_DATE.replace('observed_at', 'v')} AS rdate,
               {R._LENIENT_HOUR.replace('observed_at', 'v')} AS rhour
        FROM t"""
    for i, day_first, measure, minute, rdate, rhour in con.sql(sql).fetchall():
        r = got[i]
        assert r.day_first == day_first, (texts[i], r.day_first, day_first)
        assert _same(r.measure, measure), (texts[i], r.measure, measure)
        assert r.minute == minute, (texts[i], r.minute, minute)
        assert r.rdate == rdate, (texts[i], r.rdate, rdate)
        assert r.rhour == rhour, (texts[i], r.rhour, rhour)
