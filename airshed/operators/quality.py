"""Data-quality gates and checks.

Gates raise before anything is written. Checks return the offending rows (or
values) and pass when they return none. :func:`quality_report` folds a set of
checks into one table of failure counts, one aggregate pass per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions import parse_offset_instant
from airshed.operators.cleaning import GateError
from airshed.schemas import ACCEPTED_CATEGORIES, POLLUTANTS


def require_rows(df: DataFrame) -> int:
    """Raise on an empty input; return the row count."""
    n = df.count()
    if n == 0:
        raise GateError("input has no rows")
    return n


def require_any_value(df: DataFrame, col: str = "us_aqi") -> int:
    """Raise when ``col`` is NULL in every row (an empty input fails too)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count(col).alias("present")).first()
    if row["n"] == 0 or row["present"] == 0:
        raise GateError(f"{col} is NULL in every one of {row['n']} rows")
    return int(row["n"])


def split_by_group_gate(
    df: DataFrame, by: Sequence[str], col: str = "us_aqi", rejected: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Grouped gate: (passing rows, rejected rows), rejecting groups where ``col`` is all NULL.

    ``rejected`` saves working out :func:`rejected_groups` again. Groups are compared null-safely (a NULL key is a group of its own). They are
    few beside the rows, so Spark broadcasts them when they are small, and
    otherwise splits a group that holds a large share of the rows.
    """
    rejected = rejected_groups(df, by, col) if rejected is None else rejected
    groups = rejected.select(*[F.col(k).alias(f"_g_{k}") for k in by])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in by])
    return df.join(groups, same, "left_anti"), df.join(groups, same, "left_semi")


def rejected_groups(df: DataFrame, by: Sequence[str], col: str = "us_aqi") -> DataFrame:
    """Groups in which every row has ``col`` NULL, with their row counts."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.count(col).alias("_present"))
    return counts.where(F.col("_present") == 0).drop("_present")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str], not_null: str | None = None) -> DataFrame:
    """Key values seen more than once (``n`` copies), NULL keys left out."""
    nn = not_null or cols[-1]
    return (
        df.where(F.col(nn).isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted(df: DataFrame, col: str, values: Sequence[str] = ACCEPTED_CATEGORIES) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row counts."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def out_of_range(col: str, lo: float, hi: float) -> Column:
    """Not NULL and outside [lo, hi]; NaN is outside."""
    c = F.col(col)
    return c.isNotNull() & ~c.between(lo, hi)


def check_range(df: DataFrame, col: str = "us_aqi", lo: float = 0, hi: float = 500) -> DataFrame:
    """Rows whose value lies outside the inclusive range; NULL passes."""
    return df.where(out_of_range(col, lo, hi))


def any_negative(cols: Sequence[str] = POLLUTANTS) -> Column:
    """Any column below zero; NULL and NaN are not negative."""
    return F.least(*[F.col(c) for c in cols]) < 0


def check_non_negative(df: DataFrame, cols: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Rows in which any listed column is negative."""
    return df.where(any_negative(cols))


TWO_HOURS = dt.timedelta(hours=2)
SIX_HOURS = dt.timedelta(hours=6)


def ntz(value: dt.datetime | str) -> Column:
    """A zoneless timestamp literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def grade_freshness(
    loads: DataFrame,
    now: dt.datetime,
    warn_after: dt.timedelta = TWO_HOURS,
    error_after: dt.timedelta = SIX_HOURS,
    col: str = "max_loaded_at",
) -> DataFrame:
    """Add ``age_s`` (whole seconds, truncated) and ``status`` to newest-load times.

    error when there is no load or it is older than ``error_after``; warn when
    older than ``warn_after``; else pass. A load after ``now`` has a negative
    age and passes.
    """
    age = F.timestamp_diff("SECOND", F.col(col), ntz(now))
    graded = loads.withColumn("age_s", age)
    status = (
        F.when(F.col(col).isNull(), F.lit("error"))
        .when(F.col("age_s") > int(error_after.total_seconds()), F.lit("error"))
        .when(F.col("age_s") > int(warn_after.total_seconds()), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return graded.withColumn("status", status)


def check_freshness(
    df: DataFrame,
    now: dt.datetime,
    col: str = "ingested_at",
    keys: Sequence[str] = (),
    warn_after: dt.timedelta = TWO_HOURS,
    error_after: dt.timedelta = SIX_HOURS,
) -> DataFrame:
    """Age of the newest load (per series with ``keys``) graded pass, warn or error.

    ``col`` holds ISO instants with a UTC offset as text, or timestamps;
    unparseable values are ignored. ``now`` is a zoneless UTC time.
    """
    t = F.col(col)
    loaded = parse_offset_instant(t) if dict(df.dtypes)[col] == "string" else t.cast("timestamp_ntz")
    newest = df.groupBy(*keys).agg(F.max(loaded).alias("max_loaded_at"))
    return grade_freshness(newest, now, warn_after, error_after)


@dataclass(frozen=True)
class Check:
    """One row of the quality report."""

    table: str
    check: str
    column: str
    kind: str  # "rows" (count_if of a predicate), "unique" or "accepted"
    predicate: Callable[[], Column] | None = None  # built when the report runs
    keys: tuple[str, ...] = ()


def not_null(table: str, col: str) -> Check:
    return Check(table, "not_null", col, "rows", lambda: F.col(col).isNull())


def unique(table: str, keys: Sequence[str]) -> Check:
    return Check(table, "unique", ",".join(keys), "unique", keys=tuple(keys))


def accepted_values(table: str, col: str) -> Check:
    return Check(table, "accepted_values", col, "accepted")


def aqi_range(table: str, col: str = "us_aqi", lo: float = 0, hi: float = 500) -> Check:
    return Check(table, "aqi_range", col, "rows", lambda: out_of_range(col, lo, hi))


def non_negative(table: str, cols: Sequence[str] = POLLUTANTS) -> Check:
    return Check(table, "non_negative", ",".join(cols), "rows", lambda: any_negative(cols))


def _result(table: str, check: str, column: str, failures: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        failures.cast("bigint").alias("failures"),
    )


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failure count and pass/fail verdict of each check, in the order given.

    Row-level checks on a table share one aggregate pass; uniqueness and
    accepted-value checks are grouped aggregations.
    """
    parts: list[DataFrame] = []
    order = {(c.table, c.check, c.column): i for i, c in enumerate(checks)}
    for name, df in tables.items():
        row_checks = [c for c in checks if c.table == name and c.kind == "rows"]
        if row_checks:
            structs = [
                _result(c.table, c.check, c.column, F.count_if(c.predicate())) for c in row_checks
            ]
            parts.append(df.agg(F.array(*structs).alias("r")).select(F.inline("r")))
        for c in checks:
            if c.table != name or c.kind == "rows":
                continue
            if c.kind == "unique":
                dupes = check_unique(df, c.keys)
                parts.append(dupes.agg(_result(c.table, c.check, c.column, F.count(F.lit(1))).alias("r")).select("r.*"))
            elif c.kind == "accepted":
                bad = check_accepted(df, c.column)
                parts.append(bad.agg(_result(c.table, c.check, c.column, F.count(F.lit(1))).alias("r")).select("r.*"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    rank = F.create_map(*[x for k, i in order.items() for x in (F.lit("|".join(k)), F.lit(i))])
    key = F.concat_ws("|", "table_name", "check_name", "column_name")
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return report.withColumn("status", status).orderBy(rank[key]).select(
        "table_name", "check_name", "column_name", "failures", "status"
    )
