"""Reference SQL (DuckDB dialect) for the jobs, used to test them.

Each constant states, over the raw tables registered as views under their own
names (``stations``, ``api_responses``, ``hourly_readings``, ``daily_history``),
what the job of the same name returns. Rounding is done in integer arithmetic
on measures scaled by 10^6, so half-away-from-zero ties are decided on exact
means, as the Spark jobs do with decimals.
"""

from __future__ import annotations

from airshed.schemas import INDICES, MEASURES, POLLUTANTS

_SCALE = "1000000"
_STRICT = r"regexp_full_match(observed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}') AND try_strptime(observed_at, '%Y-%m-%dT%H:%M') IS NOT NULL"


def _num(c: str) -> str:
    """History text to double: trimmed decimal text or NaN, else NULL."""
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
        f"OR lower({t}) = 'nan' THEN CAST({t} AS DOUBLE) END"
    )


_POLL = ", ".join(POLLUTANTS)

STAGED_HOURLY_CTE = f"""
staged_hourly AS (
  SELECT station_id, sensor_id,
         try_strptime(observed_at, '%Y-%m-%dT%H:%M') AS observed_at,
         {_POLL},
         CAST(us_aqi AS DOUBLE) AS us_aqi, CAST(european_aqi AS DOUBLE) AS european_aqi,
         run_ts
  FROM hourly_readings
  WHERE {_STRICT}
)"""

_HISTORY_PARSED = ",\n         ".join(f"{_num(m)} AS {m}" for m in MEASURES)
_ISO_FROM_DAY_FIRST = (
    r"CASE WHEN regexp_full_match(date, '\d{2}-\d{2}-\d{2}') THEN "
    r"CAST(try_strptime('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2), '%Y-%m-%d') AS DATE) END"
)

SILVER_HISTORY_CTE = f"""
silver_history AS (
  SELECT * FROM (
    SELECT station_id, {_ISO_FROM_DAY_FIRST} AS day,
         {_HISTORY_PARSED}
    FROM daily_history
  ) WHERE coalesce({", ".join(MEASURES)}) IS NOT NULL
)"""

STAGED_HISTORY_CTE = f"""
staged_history AS (
  SELECT station_id, day AS observed_at, {_POLL}, us_aqi, european_aqi
  FROM silver_history WHERE day IS NOT NULL
)"""

BASE = f"WITH {STAGED_HOURLY_CTE},{SILVER_HISTORY_CTE},{STAGED_HISTORY_CTE}"


def _scaled(c: str) -> str:
    return f"CAST(round({c} * {_SCALE}) AS HUGEINT)"


def _round_ratio(num: str, den: str, places: int) -> str:
    """round(num / den, places), halves away from zero, for integer num and positive den."""
    k = 10**places
    return f"(sign({num}) * ((2 * {k} * abs({num}) + ({den})) // (2 * ({den}))) / {float(k)})"


def _daily_aqi_ctes(keys: bool, frame: str) -> str:
    k = "station_id, " if keys else ""
    part = "PARTITION BY station_id " if keys else ""
    if frame == "rows":
        window = f"({part}ORDER BY observed_at ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    else:
        window = f"({part}ORDER BY observed_at RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"
    sides = []
    for c in INDICES:
        sides.append(
            f"""
hist_{c} AS (
  SELECT {k}observed_at,
         sum(CASE WHEN NOT isnan({c}) THEN {_scaled(c)} END) AS s, count({c}) AS n,
         max(CASE WHEN isnan({c}) THEN 1 ELSE 0 END) AS nan
  FROM staged_history WHERE us_aqi IS NOT NULL GROUP BY ALL
),
hour_{c} AS (
  SELECT {k}CAST(observed_at AS DATE) AS observed_at,
         sum(CASE WHEN NOT isnan({c}) THEN {_scaled(c)} END) AS s, count({c}) AS n,
         max(CASE WHEN isnan({c}) THEN 1 ELSE 0 END) AS nan
  FROM staged_hourly GROUP BY ALL
),
merged_{c} AS (
  SELECT {k.replace("station_id", "coalesce(h.station_id, r.station_id) AS station_id")}
         coalesce(h.observed_at, r.observed_at) AS observed_at,
         coalesce(h.nan, 0) + coalesce(r.nan, 0) AS nan,
         coalesce(h.n, 0) + CASE WHEN coalesce(r.n, 0) > 0 THEN 1 ELSE 0 END AS k,
         CASE WHEN coalesce(r.n, 0) > 0
              THEN coalesce(h.s, 0) * r.n + coalesce(r.s, 0) ELSE coalesce(h.s, 0) END AS num,
         CASE WHEN coalesce(r.n, 0) > 0 THEN r.n ELSE 1 END AS den
  FROM hist_{c} h FULL JOIN hour_{c} r
    ON {"h.station_id = r.station_id AND " if keys else ""}h.observed_at = r.observed_at
),
value_{c} AS (
  SELECT {k}observed_at,
         CASE WHEN nan > 0 THEN 'nan'::DOUBLE
              WHEN k = 0 THEN NULL
              ELSE {_round_ratio("num", f"den * k * {_SCALE}", 1)} END AS {c}
  FROM merged_{c}
)"""
        )
    join_on = "USING (station_id, observed_at)" if keys else "USING (observed_at)"
    return (
        ",".join(sides)
        + f""",
daily AS (
  SELECT * FROM value_us_aqi FULL JOIN value_european_aqi {join_on}
),
tenths AS (
  SELECT *, CASE WHEN NOT isnan(us_aqi) THEN CAST(round(us_aqi * 10) AS HUGEINT) END AS t,
         CASE WHEN isnan(us_aqi) THEN 1 ELSE 0 END AS t_nan
  FROM daily
),
mart_daily_aqi AS (
  SELECT {k}observed_at, us_aqi, european_aqi,
         CASE WHEN max(t_nan) OVER w > 0 THEN 'nan'::DOUBLE
              WHEN count(t) OVER w = 0 THEN NULL
              ELSE {_round_ratio("sum(t) OVER w", "count(t) OVER w", 0)} / 10.0 END AS us_aqi_7d_avg,
         CASE WHEN us_aqi IS NULL THEN 'Unknown'
              WHEN us_aqi <= 50 THEN 'Good'
              WHEN us_aqi <= 100 THEN 'Moderate'
              WHEN us_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
              WHEN us_aqi <= 200 THEN 'Unhealthy'
              WHEN us_aqi <= 300 THEN 'Very Unhealthy'
              ELSE 'Hazardous' END AS aqi_category
  FROM tenths
  WINDOW w AS {window}
)"""
    )


def _pollutant_ctes(keys: bool) -> str:
    k = "station_id, " if keys else ""
    means = ",\n         ".join(
        f"CASE WHEN max(CASE WHEN isnan({c}) THEN 1 ELSE 0 END) > 0 THEN 'nan'::DOUBLE "
        f"WHEN count({c}) = 0 THEN NULL "
        f"ELSE {_round_ratio(f'sum(CASE WHEN NOT isnan({c}) THEN {_scaled(c)} END)', f'count({c}) * {_SCALE}', 2)} END AS {c}"
        for c in POLLUTANTS
    )
    return f"""
hourly_pollutants AS (
  SELECT {k}CAST(observed_at AS DATE) AS observed_at,
         {means}
  FROM staged_hourly GROUP BY ALL
),
mart_pollutants AS (
  SELECT {k}observed_at, {_POLL} FROM staged_history
  UNION ALL
  SELECT {k}observed_at, {_POLL} FROM hourly_pollutants
)"""


MART = f"{BASE},{_daily_aqi_ctes(True, 'rows')}"
MART_CAL = f"{BASE},{_daily_aqi_ctes(True, 'days')}"
MART_POOLED = f"{BASE},{_daily_aqi_ctes(False, 'rows')}"
PMART = f"{BASE},{_pollutant_ctes(True)}"
PMART_POOLED = f"{BASE},{_pollutant_ctes(False)}"

BUILD_MART_DAILY_AQI_SQL = f"{MART}\nSELECT * FROM mart_daily_aqi ORDER BY station_id, observed_at"
MART_DAILY_AQI_CALENDAR_FRAME_SQL = f"{MART_CAL}\nSELECT * FROM mart_daily_aqi ORDER BY station_id, observed_at"
MART_DAILY_AQI_ALL_STATIONS_SQL = f"{MART_POOLED}\nSELECT * FROM mart_daily_aqi ORDER BY observed_at"
BUILD_MART_POLLUTANTS_SQL = f"{PMART}\nSELECT * FROM mart_pollutants ORDER BY station_id, observed_at"
MART_POLLUTANTS_ALL_STATIONS_SQL = f"{PMART_POOLED}\nSELECT * FROM mart_pollutants ORDER BY observed_at"

AQI_TREND_SQL = f"""{MART}
SELECT station_id, observed_at, us_aqi, us_aqi_7d_avg, aqi_category FROM mart_daily_aqi
ORDER BY station_id, observed_at"""

PM_TREND_SQL = f"""{PMART}
SELECT station_id, observed_at, pm2_5, pm10, pm2_5 > 15.0 AS pm2_5_above, pm10 > 45.0 AS pm10_above
FROM mart_pollutants"""

PREVIEW_DAILY_AQI_SQL = f"{MART}\nSELECT * FROM mart_daily_aqi ORDER BY station_id, observed_at LIMIT 5"

AQI_CATEGORY_SHARE_BY_YEAR_SQL = f"""{MART}
SELECT station_id, CAST(year(observed_at) AS INTEGER) AS year, aqi_category, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id, year(observed_at)) AS share
FROM mart_daily_aqi GROUP BY station_id, year(observed_at), aqi_category"""

MONTHLY_AQI_PROFILE_SQL = f"""{MART}
SELECT station_id, CAST(month(observed_at) AS INTEGER) AS month, count(us_aqi) AS days, avg(us_aqi) AS mean_us_aqi
FROM mart_daily_aqi GROUP BY station_id, month(observed_at)"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""{MART},
yearly AS (
  SELECT station_id, CAST(year(observed_at) AS INTEGER) AS year, count(us_aqi) AS days, avg(us_aqi) AS mean_us_aqi
  FROM mart_daily_aqi GROUP BY station_id, year(observed_at)
)
SELECT y.station_id, y.year, y.days, y.mean_us_aqi, p.mean_us_aqi AS prev_mean_us_aqi,
       y.mean_us_aqi - p.mean_us_aqi AS change
FROM yearly y LEFT JOIN yearly p ON p.station_id = y.station_id AND p.year = y.year - 1"""

LONG_TERM_AQI_TREND_SQL = f"""{MART},
levels AS (
  SELECT station_id, month(observed_at) AS m, year(observed_at) AS y, avg(us_aqi) AS level
  FROM mart_daily_aqi WHERE us_aqi BETWEEN 0 AND 500 GROUP BY ALL
)
SELECT a.station_id, count(*) AS pairs, median((b.level - a.level) / (b.y - a.y)) AS change_per_year
FROM levels a JOIN levels b ON a.station_id = b.station_id AND a.m = b.m AND b.y > a.y GROUP BY a.station_id"""

EXTEND_HISTORY_SQL = f"""{PMART},
indices AS (
  SELECT station_id, CAST(observed_at AS DATE) AS observed_at, avg(us_aqi) AS us_aqi, avg(european_aqi) AS european_aqi
  FROM staged_hourly GROUP BY ALL
),
days AS (SELECT *, max(observed_at) OVER (PARTITION BY station_id) AS latest FROM hourly_pollutants JOIN indices USING (station_id, observed_at))
SELECT station_id, observed_at, {_POLL}, us_aqi, european_aqi FROM days d
WHERE observed_at < latest AND year(observed_at) BETWEEN 2000 AND 2099 AND coalesce({_POLL}, us_aqi, european_aqi) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staged_history h WHERE h.station_id = d.station_id AND h.observed_at = d.observed_at)"""

HOUR_OF_DAY_PROFILE_SQL = f"""{BASE}
SELECT station_id, CAST(hour(observed_at) AS INTEGER) AS hour, count(us_aqi) AS readings, avg(us_aqi) AS mean_us_aqi
FROM staged_hourly GROUP BY station_id, hour(observed_at)"""

CITY_DAILY_AQI_SQL = f"""{MART}
SELECT lower(trim(s.city)) AS city, m.observed_at, count(m.us_aqi) AS stations, avg(m.us_aqi) AS mean_us_aqi
FROM mart_daily_aqi m JOIN stations s USING (station_id)
WHERE s.city IS NOT NULL
GROUP BY lower(trim(s.city)), m.observed_at"""

NETWORK_DAILY_AQI_SQL = f"""{MART}
SELECT s.network, m.observed_at, count(m.us_aqi) AS stations, avg(m.us_aqi) AS mean_us_aqi
FROM mart_daily_aqi m JOIN stations s USING (station_id)
WHERE s.network IS NOT NULL
GROUP BY s.network, m.observed_at"""

PM_EXCEEDANCE_DAYS_SQL = f"""{PMART}
SELECT station_id, CAST(year(observed_at) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE pm2_5 > 15.0) AS pm2_5_above,
       count(*) FILTER (WHERE pm10 > 45.0) AS pm10_above
FROM mart_pollutants GROUP BY station_id, year(observed_at)"""

WORST_DAYS_TOP_K_SQL = f"""{MART},
ranked AS (
  SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY us_aqi DESC, observed_at) AS INTEGER) AS rank,
         observed_at, us_aqi, aqi_category
  FROM mart_daily_aqi WHERE us_aqi IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10"""

UNHEALTHY_STREAKS_SQL = f"""{MART},
hot AS (
  SELECT station_id, observed_at,
         date_diff('day', DATE '1970-01-01', observed_at) - row_number() OVER (PARTITION BY station_id ORDER BY observed_at) AS island
  FROM mart_daily_aqi WHERE us_aqi > 100
),
runs AS (
  SELECT station_id, CAST(count(*) AS INTEGER) AS days, min(observed_at) AS s, max(observed_at) AS e
  FROM hot GROUP BY station_id, island
),
best AS (
  SELECT station_id, days, s, e,
         row_number() OVER (PARTITION BY station_id ORDER BY days DESC, s) AS rn
  FROM runs
)
SELECT a.station_id, CAST(coalesce(b.days, 0) AS INTEGER) AS longest_days, b.s AS streak_start, b.e AS streak_end
FROM (SELECT DISTINCT station_id FROM mart_daily_aqi) a
LEFT JOIN best b ON b.station_id = a.station_id AND b.rn = 1"""

HISTORY_GAPS_SQL = f"""{BASE},
days AS (SELECT DISTINCT station_id, observed_at FROM staged_history),
nxt AS (SELECT station_id, observed_at, lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS next_day FROM days)
SELECT station_id, CAST(observed_at + 1 AS DATE) AS gap_start, CAST(next_day - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', observed_at, next_day) - 1 AS INTEGER) AS gap_days
FROM nxt WHERE date_diff('day', observed_at, next_day) > 1"""

SOURCE_OVERLAP_COMPARISON_SQL = f"""{BASE},
h AS (
  SELECT station_id, observed_at, avg(us_aqi) AS history_us_aqi, count(*) AS history_lines
  FROM staged_history WHERE us_aqi IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT station_id, CAST(observed_at AS DATE) AS observed_at, avg(us_aqi) AS hourly_us_aqi, count(*) AS hourly_readings
  FROM staged_hourly WHERE us_aqi IS NOT NULL GROUP BY ALL
)
SELECT station_id, observed_at, history_us_aqi, history_lines, hourly_us_aqi, hourly_readings,
       hourly_us_aqi - history_us_aqi AS difference
FROM h JOIN r USING (station_id, observed_at)"""

SOURCE_GAP_PER_STATION_SQL = f"""{BASE},
h AS (SELECT station_id, max(observed_at) AS last_history_day FROM staged_history GROUP BY ALL),
r AS (SELECT station_id, min(CAST(observed_at AS DATE)) AS first_hourly_day FROM staged_hourly GROUP BY ALL)
SELECT station_id, last_history_day, first_hourly_day,
       CAST(date_diff('day', last_history_day, first_hourly_day) - 1 AS INTEGER) AS gap_days
FROM h FULL JOIN r USING (station_id)"""

SENSOR_AGREEMENT_SQL = f"""{BASE},
v AS (SELECT * FROM staged_hourly WHERE pm2_5 IS NOT NULL AND NOT isnan(pm2_5))
SELECT station_id, observed_at, count(DISTINCT sensor_id) AS sensors,
       min(pm2_5) AS min_pm2_5, max(pm2_5) AS max_pm2_5, max(pm2_5) - min(pm2_5) AS spread
FROM v GROUP BY station_id, observed_at HAVING count(DISTINCT sensor_id) >= 2"""

HOURLY_COMPLETENESS_SQL = f"""{BASE}
SELECT station_id, CAST(observed_at AS DATE) AS observed_at, count(*) AS readings,
       CAST(count(DISTINCT hour(observed_at)) AS INTEGER) AS hours_reported,
       count(DISTINCT hour(observed_at)) / 24.0 AS completeness
FROM staged_hourly GROUP BY station_id, CAST(observed_at AS DATE)"""

BRONZE_DAY_MISMATCH_SQL = f"""{BASE}
SELECT station_id, count(*) AS readings,
       count(*) FILTER (WHERE CAST(run_ts AS DATE) <> CAST(observed_at AS DATE)) AS mismatched
FROM staged_hourly GROUP BY station_id"""

LATEST_READING_PER_STATION_SQL = f"""{BASE},
b AS (
  SELECT station_id, sensor_id, try_strptime(observed_at, '%Y-%m-%dT%H:%M') AS observed_at, pm2_5, pm10, us_aqi, run_ts,
         row_number() OVER (PARTITION BY station_id
                            ORDER BY try_strptime(observed_at, '%Y-%m-%dT%H:%M') DESC, run_ts DESC, sensor_id) AS rn
  FROM hourly_readings WHERE {_STRICT}
)
SELECT station_id, sensor_id, observed_at, pm2_5, pm10, us_aqi, run_ts FROM b WHERE rn = 1"""

LATE_ARRIVAL_REPORT_SQL = f"""{BASE},
l AS (
  SELECT h.station_id,
         (epoch_us(h.run_ts) - epoch_us(h.observed_at - to_minutes(s.utc_offset_minutes))) // 1000000 AS lateness_s
  FROM staged_hourly h JOIN stations s USING (station_id)
)
SELECT station_id, count(*) AS readings, count(*) FILTER (WHERE lateness_s > 3600) AS late,
       CAST(max(lateness_s) AS BIGINT) AS max_lateness_s
FROM l GROUP BY station_id"""

RECORDS_PER_RUN_SLOT_SQL = """
SELECT strftime(run_ts, '%Y-%m-%d') AS run_date, strftime(run_ts, '%H') AS run_hour,
       count(*) AS records, count(DISTINCT station_id) AS stations,
       count(*) FILTER (WHERE us_aqi IS NULL) AS null_us_aqi
FROM hourly_readings GROUP BY 1, 2"""

DECOMMISSIONED_STATION_READINGS_SQL = f"""{BASE}
SELECT s.station_id, s.decommissioned_on, count(*) AS readings_after,
       min(CAST(h.observed_at AS DATE)) AS first_day_after, max(CAST(h.observed_at AS DATE)) AS last_day_after
FROM staged_hourly h JOIN stations s USING (station_id)
WHERE s.decommissioned_on IS NOT NULL AND CAST(h.observed_at AS DATE) > s.decommissioned_on
GROUP BY s.station_id, s.decommissioned_on"""

DUPLICATE_READINGS_REPORT_SQL = f"""
WITH k AS (
  SELECT station_id, sensor_id, observed_at, count(*) AS copies, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts
  FROM hourly_readings WHERE observed_at IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
v AS (
  SELECT station_id, sensor_id, observed_at, count(*) AS versions FROM (
    SELECT DISTINCT station_id, sensor_id, observed_at, {_POLL}, us_aqi, european_aqi
    FROM hourly_readings WHERE observed_at IS NOT NULL
  ) GROUP BY ALL
)
SELECT k.station_id, k.sensor_id, k.observed_at, k.copies, v.versions, k.first_run_ts, k.last_run_ts
FROM k JOIN v USING (station_id, sensor_id, observed_at)"""

QUARANTINE_INVALID_READINGS_SQL = f"""
SELECT *, CASE
  WHEN observed_at IS NULL THEN 'missing_time'
  WHEN NOT ({_STRICT}) THEN 'bad_time'
  WHEN least({_POLL}) < 0 THEN 'negative_value'
  WHEN {" OR ".join(f"isnan({c})" for c in POLLUTANTS)} THEN 'nan_value'
  WHEN us_aqi < 0 OR european_aqi < 0 OR us_aqi > 500 THEN 'aqi_out_of_range'
END AS reason
FROM hourly_readings
WHERE reason IS NOT NULL"""

_BLANK = f"coalesce({', '.join(_num(m) for m in MEASURES)}) IS NULL"

SILVER_VALIDATION_COUNTS_SQL = f"""
SELECT 'hourly' AS source, count(*) AS input_rows, count(*) FILTER (WHERE us_aqi IS NULL) AS null_us_aqi,
       CAST(NULL AS BIGINT) AS all_null_measures,
       count(*) > 0 AND count(*) FILTER (WHERE us_aqi IS NULL) < count(*) AS passed
FROM hourly_readings
UNION ALL
SELECT 'history', count(*), count(*) FILTER (WHERE {_num("us_aqi")} IS NULL),
       count(*) FILTER (WHERE {_BLANK}),
       count(*) - count(*) FILTER (WHERE {_BLANK}) > 0
FROM daily_history"""

_LENIENT_DATE = (
    r"CASE WHEN regexp_matches(trim(observed_at), '^\d{4}-\d{2}-\d{2}') "
    r"THEN CAST(try_strptime(substr(trim(observed_at), 1, 10), '%Y-%m-%d') AS DATE) END"
)

GATE_STATION_DAYS_WITHOUT_AQI_SQL = f"""
SELECT station_id, {_LENIENT_DATE} AS date, count(*) AS rows
FROM hourly_readings GROUP BY 1, 2 HAVING count(us_aqi) = 0"""

CHECK_NULL_DAILY_AQI_SQL = f"""{MART}
SELECT station_id, observed_at, european_aqi, aqi_category FROM mart_daily_aqi WHERE us_aqi IS NULL"""

CHECK_UNIQUE_DAYS_SQL = f"""{PMART}
SELECT station_id, observed_at, count(*) AS n FROM mart_pollutants
WHERE observed_at IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

_ACCEPTED = "('Good', 'Moderate', 'Unhealthy for Sensitive Groups', 'Unhealthy', 'Very Unhealthy', 'Hazardous')"

CHECK_ACCEPTED_CATEGORIES_SQL = f"""{MART}
SELECT aqi_category, count(*) AS n FROM mart_daily_aqi
WHERE aqi_category IS NOT NULL AND aqi_category NOT IN {_ACCEPTED} GROUP BY ALL"""

CHECK_AQI_RANGE_SQL = f"""{MART}
SELECT station_id, observed_at, us_aqi FROM mart_daily_aqi
WHERE us_aqi IS NOT NULL AND NOT (us_aqi BETWEEN 0 AND 500)"""

CHECK_POLLUTANTS_NON_NEGATIVE_SQL = f"""{PMART}
SELECT * FROM mart_pollutants WHERE least({_POLL}) < 0"""

_BOTH = f"{BASE},{_daily_aqi_ctes(True, 'rows')},{_pollutant_ctes(True)}"


def _report_row(table: str, check: str, column: str, failures: str, source: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name, "
        f"CAST(({failures}) AS BIGINT) AS failures FROM {source}"
    )


def _report(ctes: str, keys: tuple[str, ...]) -> str:
    """The ten checks over the CTEs of staging and both marts, whose rows ``keys`` identify."""
    day = ", ".join(keys)
    repeated = "(SELECT 1 FROM {} WHERE observed_at IS NOT NULL GROUP BY " + day + " HAVING count(*) > 1)"
    missing = "count(*) FILTER (WHERE observed_at IS NULL)"
    rows = [
        _report_row("stg_hourly", "not_null", "observed_at", missing, "staged_hourly"),
        _report_row("stg_historical", "not_null", "observed_at", missing, "staged_history"),
        _report_row("mart_daily_aqi", "not_null", "observed_at", missing, "mart_daily_aqi"),
        _report_row("mart_daily_aqi", "not_null", "us_aqi", "count(*) FILTER (WHERE us_aqi IS NULL)", "mart_daily_aqi"),
        _report_row("mart_daily_aqi", "unique", ",".join(keys), "count(*)", repeated.format("mart_daily_aqi")),
        _report_row("mart_daily_aqi", "accepted_values", "aqi_category", "count(DISTINCT aqi_category)",
                    f"mart_daily_aqi WHERE aqi_category IS NOT NULL AND aqi_category NOT IN {_ACCEPTED}"),
        _report_row("mart_daily_aqi", "aqi_range", "us_aqi",
                    "count(*) FILTER (WHERE us_aqi IS NOT NULL AND NOT (us_aqi BETWEEN 0 AND 500))", "mart_daily_aqi"),
        _report_row("mart_pollutants", "not_null", "observed_at", missing, "mart_pollutants"),
        _report_row("mart_pollutants", "unique", ",".join(keys), "count(*)", repeated.format("mart_pollutants")),
        _report_row("mart_pollutants", "non_negative", ",".join(POLLUTANTS),
                    f"count(*) FILTER (WHERE least({_POLL}) < 0)", "mart_pollutants"),
    ]
    union = "\nUNION ALL\n".join(rows)
    return f"{ctes},\nreport AS (\n{union}\n)\nSELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM report"


RUN_QUALITY_REPORT_SQL = _report(_BOTH, ("station_id", "observed_at"))
SINGLE_LOCATION_REPORT_SQL = _report(f"{BASE},{_daily_aqi_ctes(False, 'rows')},{_pollutant_ctes(False)}", ("observed_at",))

DASHBOARD_SQL = f"""{_BOTH},
aqi AS (
  SELECT station_id, CAST(date_trunc('month', observed_at) AS DATE) AS month, count(*) AS days, avg(us_aqi) AS mean_us_aqi,
         count(*) FILTER (WHERE us_aqi > 100) AS unhealthy_days
  FROM mart_daily_aqi GROUP BY ALL
),
pm AS (
  SELECT station_id, CAST(date_trunc('month', observed_at) AS DATE) AS month, avg(pm2_5) AS mean_pm2_5, avg(pm10) AS mean_pm10,
         count(DISTINCT observed_at) FILTER (WHERE pm2_5 > 15) AS pm2_5_days_above,
         count(DISTINCT observed_at) FILTER (WHERE pm10 > 45) AS pm10_days_above
  FROM mart_pollutants GROUP BY ALL
)
SELECT station_id, month, coalesce(days, 0) AS days, mean_us_aqi, coalesce(unhealthy_days, 0) AS unhealthy_days,
       mean_pm2_5, mean_pm10, coalesce(pm2_5_days_above, 0) AS pm2_5_days_above, coalesce(pm10_days_above, 0) AS pm10_days_above
FROM aqi FULL JOIN pm USING (station_id, month)"""

NOWCAST_SQL = f"""{BASE},
hourly AS (
  SELECT station_id, date_trunc('hour', observed_at) AS h, avg(pm2_5) AS c
  FROM staged_hourly WHERE pm2_5 >= 0 AND NOT isnan(pm2_5) GROUP BY ALL
),
slots AS (SELECT DISTINCT station_id, h + to_hours(CAST(i AS INTEGER)) AS h FROM hourly, range(3) t(i)),
near AS (
  SELECT s.station_id, s.h, date_diff('hour', x.h, s.h) AS i, x.c
  FROM slots s JOIN hourly x ON s.station_id = x.station_id AND x.h BETWEEN s.h - INTERVAL 11 HOUR AND s.h
),
weights AS (
  SELECT station_id, h, CASE WHEN max(c) = 0 THEN 1 ELSE greatest(min(c) / max(c), 0.5) END AS w
  FROM near GROUP BY ALL HAVING count(*) FILTER (WHERE i <= 2) >= 2
),
cast_ AS (SELECT station_id, h, sum(pow(w, i) * c) / sum(pow(w, i)) AS nowcast FROM near JOIN weights USING (station_id, h) GROUP BY ALL),
cut AS (SELECT *, floor(nowcast * 10 + 1e-6) / 10 AS x FROM cast_)
SELECT station_id, h AS observed_hour, nowcast,
       CAST(round(CASE WHEN x <= 9.0 THEN x * 50 / 9.0
                       WHEN x <= 35.4 THEN 51 + (x - 9.1) * 49 / 26.3
                       WHEN x <= 55.4 THEN 101 + (x - 35.5) * 49 / 19.9
                       WHEN x <= 125.4 THEN 151 + (x - 55.5) * 49 / 69.9
                       WHEN x <= 225.4 THEN 201 + (x - 125.5) * 99 / 99.9
                       WHEN x <= 325.4 THEN 301 + (x - 225.5) * 199 / 99.9
                       ELSE 500 END) AS INTEGER) AS us_aqi
FROM cut"""

UNHEALTHY_EPISODES_SQL = f"""{BASE},
alarms AS (SELECT station_id, observed_at, us_aqi FROM staged_hourly WHERE us_aqi > 150 AND us_aqi <= 500),
marked AS (
  SELECT *, CASE WHEN observed_at <= lag(observed_at) OVER w + INTERVAL 2 HOUR THEN 0 ELSE 1 END AS new
  FROM alarms WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY station_id ORDER BY observed_at ROWS UNBOUNDED PRECEDING) AS episode FROM marked)
SELECT station_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS readings, max(us_aqi) AS peak_us_aqi
FROM numbered GROUP BY station_id, episode"""

BACKFILL_SQL = f"""
WITH records AS (
  SELECT station_id, body ->> '$.current.time' AS timestamp, response_id, requested_at,
         {", ".join(f"TRY_CAST(body ->> '$.current.{c}' AS DOUBLE) AS {c}" for c in POLLUTANTS + INDICES)}
  FROM api_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT'
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, timestamp ORDER BY requested_at DESC, response_id DESC) AS rn
  FROM records WHERE us_aqi IS NOT NULL AND {_STRICT.replace("observed_at", "timestamp")}
)
SELECT station_id, timestamp, response_id, {_POLL}, us_aqi, european_aqi,
       CAST(substr(timestamp, 1, 10) AS DATE) AS date, CAST(substr(timestamp, 12, 2) AS INTEGER) AS hour
FROM latest l
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM hourly_readings h WHERE h.station_id = l.station_id AND h.observed_at = l.timestamp)"""

API_ERROR_SUMMARY_SQL = """
WITH c AS (
  SELECT station_id,
         CASE WHEN status_code <> 200 THEN 'error_status'
              WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.current') = 'OBJECT'
              THEN 'usable' ELSE 'unusable_body' END AS outcome
  FROM api_responses
)
SELECT station_id, count(*) AS responses,
       count(*) FILTER (WHERE outcome = 'usable') AS usable,
       count(*) FILTER (WHERE outcome = 'error_status') AS error_status,
       count(*) FILTER (WHERE outcome = 'unusable_body') AS unusable_body
FROM c GROUP BY station_id"""

MERGE_HOURLY_LATEST_WINS_SQL = f"""
WITH b AS (
  SELECT station_id, sensor_id, try_strptime(observed_at, '%Y-%m-%dT%H:%M') AS observed_at, {_POLL},
         CAST(us_aqi AS DOUBLE) AS us_aqi, CAST(european_aqi AS DOUBLE) AS european_aqi, run_ts,
         row_number() OVER (PARTITION BY station_id, sensor_id, observed_at
                            ORDER BY run_ts DESC, ingested_at DESC NULLS LAST,
                                     {", ".join(f"{c} DESC NULLS LAST" for c in POLLUTANTS + INDICES)}) AS rn
  FROM hourly_readings WHERE {_STRICT}
)
SELECT station_id, sensor_id, observed_at, {_POLL}, us_aqi, european_aqi, run_ts FROM b WHERE rn = 1"""

MERGE_HISTORY_EXPORTS_SQL = f"""
WITH lines AS (
  SELECT station_id, {_ISO_FROM_DAY_FIRST} AS observed_at, {_HISTORY_PARSED}, exported_at, export_id, line_no FROM history_exports
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY station_id, observed_at) AS revisions,
         row_number() OVER (PARTITION BY station_id, observed_at ORDER BY exported_at DESC, export_id DESC, line_no DESC) AS rn
  FROM lines WHERE observed_at IS NOT NULL
)
SELECT station_id, observed_at, {", ".join(MEASURES)}, revisions FROM ranked WHERE rn = 1"""

STREAM_DAILY_STATION_AQI_SQL = f"""{BASE}
SELECT station_id, CAST(observed_at AS DATE) AS observed_at, count(*) AS readings,
       avg(us_aqi) AS us_aqi, avg(european_aqi) AS european_aqi, avg(pm2_5) AS pm2_5
FROM staged_hourly GROUP BY station_id, CAST(observed_at AS DATE)"""


SENSOR_FAULT_RATES_SQL = f"""
SELECT station_id, sensor_id, count(*) AS readings,
       count(*) FILTER (WHERE least({_POLL}) < 0 OR {" OR ".join(f"isnan({c})" for c in POLLUTANTS)}) AS fault_values,
       count(*) FILTER (WHERE us_aqi IS NULL) AS missing_us_aqi,
       count(*) FILTER (WHERE us_aqi < 0 OR us_aqi > 500 OR european_aqi < 0) AS index_out_of_range,
       count(*) FILTER (WHERE observed_at IS NULL OR NOT ({_STRICT})) AS unusable_time,
       count(*) FILTER (WHERE least({_POLL}) < 0 OR {" OR ".join(f"isnan({c})" for c in POLLUTANTS)}) / count(*) AS fault_share
FROM hourly_readings GROUP BY station_id, sensor_id"""

WEEKDAY_AQI_PROFILE_SQL = f"""{MART}
SELECT station_id, CAST(isodow(observed_at) AS INTEGER) AS weekday, count(us_aqi) AS days, avg(us_aqi) AS mean_us_aqi
FROM mart_daily_aqi GROUP BY station_id, isodow(observed_at)"""

CATEGORY_TRANSITIONS_SQL = f"""{MART},
p AS (
  SELECT station_id, aqi_category AS from_category,
         lead(aqi_category) OVER (PARTITION BY station_id ORDER BY observed_at) AS to_category,
         lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS next_day, observed_at
  FROM mart_daily_aqi
)
SELECT station_id, from_category, to_category, count(*) AS transitions
FROM p WHERE date_diff('day', observed_at, next_day) = 1
GROUP BY ALL"""

# The templates below take the load time as ``{now}`` (UTC text, "YYYY-MM-DD HH:MM:SS").

_LENIENT_HOUR = (
    r"CASE WHEN regexp_full_match(trim(observed_at), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?') THEN "
    r"CAST(hour(coalesce(try_strptime(trim(observed_at), '%Y-%m-%dT%H:%M:%S'), "
    r"try_strptime(trim(observed_at), '%Y-%m-%dT%H:%M'))) AS INTEGER) END"
)

HOURLY_BRONZE_TO_SILVER_SQL = (
    "SELECT station_id, sensor_id, observed_at AS timestamp, " + _POLL + ", "
    "CAST(us_aqi AS DOUBLE) AS us_aqi, CAST(european_aqi AS DOUBLE) AS european_aqi, "
    + _LENIENT_DATE.replace("{", "{{").replace("}", "}}") + " AS date, "
    + _LENIENT_HOUR.replace("{", "{{").replace("}", "}}") + " AS hour, "
    "TIMESTAMP '{now}' AS ingested_at FROM hourly_readings"
)

HISTORICAL_CSV_TO_SILVER_SQL = (
    "WITH " + SILVER_HISTORY_CTE.replace("{", "{{").replace("}", "}}") + "\n"
    "SELECT station_id, strftime(day, '%Y-%m-%d') AS date, " + ", ".join(MEASURES) + ", "
    "TIMESTAMP '{now}' AS ingested_at FROM silver_history"
)

_CUR = ", ".join(f"CAST(json_extract(body, '$.current.{c}') AS DOUBLE) AS {c}" for c in POLLUTANTS + INDICES)

API_RESPONSES_TO_BRONZE_SQL = (
    "SELECT response_id, station_id, TIMESTAMP '{now}' AS ingested_at, "
    "json_extract_string(body, '$.current.time') AS observed_at, "
    "CAST(json_extract(body, '$.latitude') AS DOUBLE) AS latitude, "
    "CAST(json_extract(body, '$.longitude') AS DOUBLE) AS longitude, "
    + _CUR.replace("{", "{{").replace("}", "}}") + ", "
    "strftime(requested_at, '%Y-%m-%d') AS run_date, strftime(requested_at, '%H') AS run_hour "
    "FROM api_responses WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' "
    "AND json_type(body, '$.current') = 'OBJECT'"
)

SOURCE_FRESHNESS_SQL = r"""
WITH loads AS (
  SELECT station_id,
         max(CASE WHEN regexp_full_match(ingested_at, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|\+00:00)')
             THEN CAST(regexp_replace(ingested_at, '(Z|\+00:00)$', '') AS TIMESTAMP) END) AS max_loaded_at
  FROM hourly_readings GROUP BY station_id
)
SELECT s.station_id, l.max_loaded_at,
       (epoch_us(TIMESTAMP '{now}') - epoch_us(l.max_loaded_at)) // 1000000 AS age_s,
       CASE WHEN l.max_loaded_at IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMP '{now}') - epoch_us(l.max_loaded_at)) // 1000000 > 21600 THEN 'error'
            WHEN (epoch_us(TIMESTAMP '{now}') - epoch_us(l.max_loaded_at)) // 1000000 > 7200 THEN 'warn'
            ELSE 'pass' END AS status
FROM stations s LEFT JOIN loads l USING (station_id)"""

__all__ = [name for name in dir() if name.endswith("_SQL")]
