"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from airshed.plans import inputs, reports
from tests.conftest import data_dir


def test_percentiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    got = {(r.station_id, r.month): r for r in reports.approx_pm25_percentiles(spark, root).collect()}
    staged = inputs.staged_hourly(spark, root).where(F.col("pm2_5").isNotNull() & ~F.isnan("pm2_5"))
    groups = staged.groupBy("station_id", F.trunc(F.to_date("observed_at"), "month").alias("month")).agg(
        F.sort_array(F.collect_list("pm2_5")).alias("v")
    )
    for g in groups.collect():
        r = got[(g.station_id, g.month)]
        n = len(g.v)
        assert r.readings == n
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == value]
            assert ranks, "the estimate must be a value of the group"
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_sensors_exact_for_small_sets(spark):
    root = data_dir("sf0.01")
    got = reports.approx_distinct_sensors_per_day(spark, root)
    exact = inputs.staged_hourly(spark, root).groupBy(
        "station_id", F.to_date("observed_at").alias("observed_at")
    ).agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("sensor_id").alias("exact"))
    joined = got.join(exact, ["station_id", "observed_at"]).collect()
    assert len(joined) == got.count() == exact.count()
    for r in joined:
        if r.exact <= 100:
            assert r.sensors == r.exact
        else:
            assert abs(r.sensors - r.exact) <= round(0.05 * r.exact)
