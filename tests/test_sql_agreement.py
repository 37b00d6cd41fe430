"""Every query with a SQL statement of its result agrees with that statement on the shared tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same
from vitals import jobs
from vitals.operators import comparisons, context, exports, insights, labs, records, reports, series, sessions
from vitals.plans import publish, views

CASES = {
    "usable_exports": exports.USABLE_EXPORTS_SQL,
    "export_status": exports.EXPORT_STATUS_SQL,
    "workout_weekly_load": series.WORKOUT_WEEKLY_LOAD_SQL,
    "merged_sleep_sessions": sessions.MERGED_SLEEP_SESSIONS_SQL,
    "workout_heart_zones": sessions.WORKOUT_HEART_ZONES_SQL,
    "peer_comparison": comparisons.PEER_COMPARISON_SQL,
    "export_changes": comparisons.EXPORT_CHANGES_SQL,
    "activity_counted_once": sessions.ACTIVITY_COUNTED_ONCE_SQL,
    "baseline_deviation": context.BASELINE_DEVIATION_SQL,
    "labs_in_context": context.LABS_IN_CONTEXT_SQL,
    "filtered_load": records.FILTERED_LOAD_SQL,
    "erase_subjects": records.ERASE_SUBJECTS_SQL,
    "withdraw_exports": records.WITHDRAW_EXPORTS_SQL,
    "publish_reports": publish.PUBLISH_REPORTS_SQL,
    "typed_records": records.TYPED_RECORDS_SQL,
    "record_rejects": records.RECORD_REJECTS_SQL,
    "ingest_counts": records.INGEST_COUNTS_SQL,
    "selective_load": records.selective_load_sql("2024-07-01", ["step_counts", "sleep_sessions", "activity_summary"]),
    "typed_workouts": records.TYPED_WORKOUTS_SQL,
    "typed_activity_summary": records.TYPED_ACTIVITY_SUMMARY_SQL,
    "stored_samples": records.LOAD_EXPORTS_SQL,
    **series.SERIES_SQL,
    "local_day_steps": series.LOCAL_DAY_STEPS_SQL,
    "load_labs": labs.LOAD_LABS_SQL,
    "lab_rejects": labs.LAB_REJECTS_SQL,
    "sql_over_views": views.SQL_OVER_VIEWS_SQL,
    "lab_panels": labs.LAB_PANELS_SQL,
    "lab_status": labs.LAB_STATUS_SQL,
    "lab_results": labs.LAB_RESULTS_SQL,
    "lab_status_counts": labs.LAB_STATUS_COUNTS_SQL,
    "lab_history": labs.LAB_HISTORY_SQL,
    "dashboard_labs": labs.DASHBOARD_LABS_SQL,
    "latest_reading": reports.LATEST_READING_SQL,
    "recent_exercise_avg": reports.RECENT_EXERCISE_AVG_SQL,
    "sleep_nights": reports.SLEEP_NIGHTS_SQL,
    "health_summary": reports.HEALTH_SUMMARY_SQL,
    "sleep_analysis": reports.SLEEP_ANALYSIS_SQL,
    "cardio_trends": reports.CARDIO_TRENDS_SQL,
    "body_composition": reports.BODY_COMPOSITION_SQL,
    "target_attainment": reports.TARGET_ATTAINMENT_SQL,
    "spo2_desaturation_days": reports.SPO2_DESATURATION_DAYS_SQL,
    "metric_snapshot": insights.METRIC_SNAPSHOT_SQL,
    "trend_stats": insights.TREND_STATS_SQL,
    "gait_stats": insights.GAIT_STATS_SQL,
    "rhr_hrv_pairs": insights.RHR_HRV_PAIRS_SQL,
    "sleep_stage_pct_rolling": insights.SLEEP_STAGE_PCT_ROLLING_SQL,
    "sleep_period_averages": insights.SLEEP_PERIOD_AVERAGES_SQL,
    "vo2_year_end_projection": insights.VO2_YEAR_END_PROJECTION_SQL,
    "walking_speed_histogram": insights.WALKING_SPEED_HISTOGRAM_SQL,
    "steps_speed_correlation": insights.STEPS_SPEED_CORRELATION_SQL,
    "sleep_timing": insights.SLEEP_TIMING_SQL,
    "steps_monthly": insights.STEPS_MONTHLY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_agrees_with_sql(spark, small, name):
    assert_same(getattr(jobs, name)(spark, small), CASES[name], small)


@pytest.mark.parametrize("name", sorted(CASES))
def test_agrees_on_dirty_tables(spark, data_root, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    assert_same(getattr(jobs, name)(spark, odd), CASES[name], odd)
