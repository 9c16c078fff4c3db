"""Jobs whose rows carry a load time, run with a fixed clock against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from airshed.plans import operations, silver
from airshed.plans import reference_sql as R
from tests.compare import assert_same, duck
from tests.conftest import data_dir

NOW = dt.datetime(2026, 5, 1, 6, 30, 0)
NOW_AWARE = NOW.replace(tzinfo=dt.timezone.utc)
NOW_TEXT = NOW.isoformat(sep=" ")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_silver(spark, scratch, folder):
    root = data_dir(folder)
    got = silver.hourly_bronze_to_silver(spark, root, now=NOW_AWARE, dest=f"{scratch}/silver")
    expected = duck(root).sql(R.HOURLY_BRONZE_TO_SILVER_SQL.format(now=NOW_TEXT))
    assert_same(got, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_silver(spark, scratch, folder):
    root = data_dir(folder)
    got = silver.historical_csv_to_silver(spark, root, now=NOW_AWARE, dest=f"{scratch}/silver")
    expected = duck(root).sql(R.HISTORICAL_CSV_TO_SILVER_SQL.format(now=NOW_TEXT))
    assert_same(got, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_response_landing(spark, scratch, folder):
    root = data_dir(folder)
    got = silver.api_responses_to_bronze(spark, root, now=NOW_AWARE, dest=scratch)
    expected = duck(root).sql(R.API_RESPONSES_TO_BRONZE_SQL.format(now=NOW_TEXT))
    assert_same(got, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_freshness(spark, folder):
    root = data_dir(folder)
    got = operations.source_freshness(spark, root, now=NOW)
    expected = duck(root).sql(R.SOURCE_FRESHNESS_SQL.format(now=NOW_TEXT))
    assert_same(got, expected)


def test_freshness_grades_at_the_edges(spark):
    base = dt.datetime(2026, 4, 30, 12, 0, 0)
    ages = [0, 7200, 7201, 21600, 21601, -30]
    loads = spark.createDataFrame(
        [(i, base - dt.timedelta(seconds=a)) for i, a in enumerate(ages)] + [(99, None)],
        "station_id long, max_loaded_at timestamp_ntz",
    )
    got = {r.station_id: (r.age_s, r.status) for r in operations.freshness(loads, base).collect()}
    assert got == {
        0: (0, "pass"), 1: (7200, "pass"), 2: (7201, "warn"), 3: (21600, "warn"),
        4: (21601, "error"), 5: (-30, "pass"), 99: (None, "error"),
    }


def test_check_freshness_on_raw_loads(spark):
    from airshed.operators.quality import check_freshness
    from airshed.plans import inputs

    root = data_dir("sf0.001")
    graded = check_freshness(inputs.bronze_hourly(spark, root), NOW, keys=["station_id"])
    per_station = {r.station_id: (r.age_s, r.status) for r in graded.collect()}
    report = {r.station_id: (r.age_s, r.status) for r in operations.source_freshness(spark, root, now=NOW).collect()}
    assert per_station == {k: v for k, v in report.items() if k in per_station}
    overall = check_freshness(inputs.bronze_hourly(spark, root), NOW).collect()
    assert len(overall) == 1 and overall[0].age_s == min(a for a, _ in per_station.values() if a is not None)
