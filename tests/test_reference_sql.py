"""Each job against its reference SQL, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from airshed.plans import checks, dashboard, marts, merges, operations, outlook, pipeline, recovery, reports, silver
from airshed.plans import reference_sql as R
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "build_mart_daily_aqi": (marts.build_mart_daily_aqi, R.BUILD_MART_DAILY_AQI_SQL),
    "build_mart_pollutants": (marts.build_mart_pollutants, R.BUILD_MART_POLLUTANTS_SQL),
    "mart_daily_aqi_all_stations": (marts.mart_daily_aqi_all_stations, R.MART_DAILY_AQI_ALL_STATIONS_SQL),
    "mart_pollutants_all_stations": (marts.mart_pollutants_all_stations, R.MART_POLLUTANTS_ALL_STATIONS_SQL),
    "mart_daily_aqi_calendar_frame": (marts.mart_daily_aqi_calendar_frame, R.MART_DAILY_AQI_CALENDAR_FRAME_SQL),
    "aqi_trend": (marts.aqi_trend, R.AQI_TREND_SQL),
    "pm_trend": (marts.pm_trend, R.PM_TREND_SQL),
    "preview_daily_aqi": (marts.preview_daily_aqi, R.PREVIEW_DAILY_AQI_SQL),
    "aqi_category_share_by_year": (reports.aqi_category_share_by_year, R.AQI_CATEGORY_SHARE_BY_YEAR_SQL),
    "monthly_aqi_profile": (reports.monthly_aqi_profile, R.MONTHLY_AQI_PROFILE_SQL),
    "hour_of_day_profile": (reports.hour_of_day_profile, R.HOUR_OF_DAY_PROFILE_SQL),
    "year_over_year_change": (reports.year_over_year_change, R.YEAR_OVER_YEAR_CHANGE_SQL),
    "long_term_aqi_trend": (reports.long_term_aqi_trend, R.LONG_TERM_AQI_TREND_SQL),
    "extend_history_from_readings": (recovery.extend_history_from_readings, R.EXTEND_HISTORY_SQL),
    "city_daily_aqi": (reports.city_daily_aqi, R.CITY_DAILY_AQI_SQL),
    "network_daily_aqi": (reports.network_daily_aqi, R.NETWORK_DAILY_AQI_SQL),
    "pm_exceedance_days": (reports.pm_exceedance_days, R.PM_EXCEEDANCE_DAYS_SQL),
    "worst_days_top_k": (reports.worst_days_top_k, R.WORST_DAYS_TOP_K_SQL),
    "unhealthy_streaks": (reports.unhealthy_streaks, R.UNHEALTHY_STREAKS_SQL),
    "history_gaps": (reports.history_gaps, R.HISTORY_GAPS_SQL),
    "source_overlap_comparison": (reports.source_overlap_comparison, R.SOURCE_OVERLAP_COMPARISON_SQL),
    "source_gap_per_station": (reports.source_gap_per_station, R.SOURCE_GAP_PER_STATION_SQL),
    "sensor_agreement": (reports.sensor_agreement, R.SENSOR_AGREEMENT_SQL),
    "hourly_completeness": (operations.hourly_completeness, R.HOURLY_COMPLETENESS_SQL),
    "bronze_day_mismatch": (operations.bronze_day_mismatch, R.BRONZE_DAY_MISMATCH_SQL),
    "latest_reading_per_station": (operations.latest_reading_per_station, R.LATEST_READING_PER_STATION_SQL),
    "late_arrival_report": (operations.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
    "records_per_run_slot": (operations.records_per_run_slot, R.RECORDS_PER_RUN_SLOT_SQL),
    "decommissioned_station_readings": (
        operations.decommissioned_station_readings,
        R.DECOMMISSIONED_STATION_READINGS_SQL,
    ),
    "api_error_summary": (operations.api_error_summary, R.API_ERROR_SUMMARY_SQL),
    "duplicate_readings_report": (silver.duplicate_readings_report, R.DUPLICATE_READINGS_REPORT_SQL),
    "quarantine_invalid_readings": (silver.quarantine_invalid_readings, R.QUARANTINE_INVALID_READINGS_SQL),
    "silver_validation_counts": (silver.silver_validation_counts, R.SILVER_VALIDATION_COUNTS_SQL),
    "gate_station_days_without_aqi": (silver.gate_station_days_without_aqi, R.GATE_STATION_DAYS_WITHOUT_AQI_SQL),
    "check_null_daily_aqi": (checks.check_null_daily_aqi, R.CHECK_NULL_DAILY_AQI_SQL),
    "check_unique_days": (checks.check_unique_days, R.CHECK_UNIQUE_DAYS_SQL),
    "check_accepted_categories": (checks.check_accepted_categories, R.CHECK_ACCEPTED_CATEGORIES_SQL),
    "check_aqi_range": (checks.check_aqi_range, R.CHECK_AQI_RANGE_SQL),
    "check_pollutants_non_negative": (checks.check_pollutants_non_negative, R.CHECK_POLLUTANTS_NON_NEGATIVE_SQL),
    "run_quality_report": (checks.run_quality_report, R.RUN_QUALITY_REPORT_SQL),
    "refresh_all": (pipeline.refresh_all, R.RUN_QUALITY_REPORT_SQL),
    "merge_hourly_latest_wins": (merges.merge_hourly_latest_wins, R.MERGE_HOURLY_LATEST_WINS_SQL),
    "sensor_fault_rates": (reports.sensor_fault_rates, R.SENSOR_FAULT_RATES_SQL),
    "weekday_aqi_profile": (reports.weekday_aqi_profile, R.WEEKDAY_AQI_PROFILE_SQL),
    "nowcast_pm2_5_aqi": (outlook.nowcast_pm2_5_aqi, R.NOWCAST_SQL),
    "dashboard_from_stored_marts": (dashboard.dashboard_from_stored_marts, R.DASHBOARD_SQL),
    "backfill_missing_hours": (recovery.backfill_missing_hours, R.BACKFILL_SQL),
    "category_transitions": (reports.category_transitions, R.CATEGORY_TRANSITIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    expected = duck(root).sql(sql)
    assert_same(job(spark, root), expected)
