"""A small hand-made case with known results (all values invented for tests).

History lines for one station cover 9-18 February and 8 April 2026, with a
blank line, an extras-only line, a line without AQI, an impossible day and
ties at 50.05 and 10.125; hourly readings cover 8-10 April, one without a
reading time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import BRONZE_HOURLY, HISTORY_TEXT

STATION = 7

HISTORY_CSV = """\
09-02-26,90,70,900,40,20,80,0.5,1,7,301,110
10-02-26,88,68,880,39,19,79,0.5,1,7,300,105
11-02-26,70,55,700,30,15,70,0.4,1,7,200,90
12-02-26,50,35,500,25,12,65,0.3,1,7,100,60
13-02-26,20.125,12,300,10,5,40,0.2,0,6,50.04,30
14-02-26,21,13,310,11,-1,41,0.2,0,6,50.05,31
15-02-26,n/a,45,600,28,14,68,0.4,1,7,150,75
16-02-26,,,,,,,,,,,
17-02-26,,,,,,,,,7,,
18-02-26,52,28,440,24,14,64,0.3,1,7,,70
31-02-26,50,25,400,20,10,60,0.3,1,7,99,50
08-04-26,48,33,480,24,11,63,0.3,1,7,100,40"""

# observed_at, pm10, pm2_5, us_aqi, european_aqi; CO 300, NO2 10, SO2 5, O3 40.
HOURLY = [
    ("2026-04-08T12:00", 10.0, 5.0, 60, 20),
    ("2026-04-08T13:00", 10.25, 6.0, 80, 30),
    ("2026-04-08T14:00", None, 8.0, 100, None),
    ("2026-04-09T00:00", 12.0, 7.0, None, 22),
    ("2026-04-10T00:00", 14.0, 9.0, 40, 18),
    (None, 99.0, 99.0, 99, 99),
]

D = dt.date

EXPECTED_DAILY_AQI = [
    (D(2026, 2, 9), 301.0, 110.0, 301.0, "Hazardous"),
    (D(2026, 2, 10), 300.0, 105.0, 300.5, "Very Unhealthy"),
    (D(2026, 2, 11), 200.0, 90.0, 267.0, "Unhealthy"),
    (D(2026, 2, 12), 100.0, 60.0, 225.3, "Moderate"),
    (D(2026, 2, 13), 50.0, 30.0, 190.2, "Good"),
    (D(2026, 2, 14), 50.1, 31.0, 166.9, "Moderate"),
    (D(2026, 2, 15), 150.0, 75.0, 164.4, "Unhealthy for Sensitive Groups"),
    (D(2026, 4, 8), 90.0, 32.5, 134.3, "Moderate"),
    (D(2026, 4, 9), None, 22.0, 106.7, "Unknown"),
    (D(2026, 4, 10), 40.0, 18.0, 80.0, "Good"),
]

# Trailing means with a seven-calendar-day frame on the last three days.
EXPECTED_CALENDAR_TAIL = [90.0, 90.0, 65.0]

EXPECTED_HOURLY_POLLUTANTS = [
    (D(2026, 4, 8), 10.13, 6.33, 300.0, 10.0, 5.0, 40.0),
    (D(2026, 4, 9), 12.0, 7.0, 300.0, 10.0, 5.0, 40.0),
    (D(2026, 4, 10), 14.0, 9.0, 300.0, 10.0, 5.0, 40.0),
]

RUN = dt.datetime(2026, 4, 10, 1, 0, 5)


def history_text(spark: SparkSession) -> DataFrame:
    rows = []
    for line in HISTORY_CSV.splitlines():
        values = [v if v != "" else "" for v in line.split(",")]
        rows.append((STATION, *values))
    return spark.createDataFrame(rows, HISTORY_TEXT)


def bronze_hourly(spark: SparkSession) -> DataFrame:
    rows = [
        (STATION, 70, RUN, "2026-04-10T01:00:05+00:00", obs, 10.8, 106.6, pm10, pm25, 300.0, 10.0, 5.0, 40.0, us, eu)
        for obs, pm10, pm25, us, eu in HOURLY
    ]
    return spark.createDataFrame(rows, BRONZE_HOURLY)
