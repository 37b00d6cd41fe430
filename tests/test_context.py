"""Overlapping activity, personal baselines and the days before a blood draw, on a few rows made up for these tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from vitals.operators import context, sessions

SAMPLES = "subject_id string, table_name string, unit string, value double, start_date timestamp, end_date timestamp"


def _steps(start: str, end: str, value: float, table: str = "step_counts", unit: str = "count"):
    return ("a", table, unit, value, datetime.fromisoformat(start), datetime.fromisoformat(end))


def test_overlapping_activity_counts_once(spark):
    rows = [
        _steps("2024-03-01 10:00", "2024-03-01 10:10", 100.0),  # 10 a minute
        _steps("2024-03-01 10:05", "2024-03-01 10:15", 60.0),  # 6 a minute, alone for 5 minutes
        _steps("2024-03-01 10:05", "2024-03-01 10:15", 60.0),
        _steps("2024-03-01 23:50", "2024-03-02 00:10", 40.0),
        _steps("2024-03-03 08:00", "2024-03-03 08:00", 7.0),
        _steps("2024-03-03 08:00", "2024-03-03 08:00", 9.0),
        _steps("2024-03-04 08:00", "2024-03-04 09:00", 0.0),
        _steps("2024-03-05 08:00", "2024-03-05 07:00", 5.0),
        _steps("2024-03-05 08:00", "2024-03-05 09:00", -5.0),
        _steps("2024-03-01 10:00", "2024-03-01 12:00", 2.0, "distance_walking_running", "mi"),
    ]
    got = {(r.table_name, r.date.day): r.amount for r in sessions.activity_counted_once(spark.createDataFrame(rows, SAMPLES)).collect()}
    assert got == {
        ("step_counts", 1): pytest.approx(150), ("step_counts", 2): pytest.approx(20), ("step_counts", 3): 9,
        ("step_counts", 4): 0, ("distance_walking_running", 1): pytest.approx(3.218688),
    }


def test_baseline_is_the_calendar_days_before(spark):
    first = datetime(2024, 1, 1, 12)
    days = [0, *range(10, 16), 31]
    rows = [("a", "hrv_samples", "ms", float(50 + d % 2), first + timedelta(d), first + timedelta(d)) for d in days]
    got = {(r.date - date(2024, 1, 1)).days: r for r in context.baseline_deviation(spark.createDataFrame(rows, SAMPLES)).collect()}
    assert (got[0].baseline_days, got[0].baseline_mean, got[0].deviation) == (0, None, None)
    assert (got[13].baseline_days, got[13].deviation) == (4, None)
    last = got[31]  # the first day is too long ago
    assert (last.baseline_days, last.baseline_mean) == (6, 50.5)
    assert last.deviation == pytest.approx(0.5 / 0.3**0.5)


def test_lab_results_keep_their_rows_and_leave_out_the_day_itself(spark):
    drawn = date(2024, 2, 1)
    labs = spark.createDataFrame(
        [("a", 1, drawn, "LDL", 90.0, "mg/dL")] * 2 + [("b", 2, drawn, "LDL", 80.0, "mg/dL")],
        "subject_id string, upload_id long, date date, test string, value double, unit string",
    )
    card = spark.createDataFrame(
        [("a", drawn - timedelta(n), steps, None, 60.0, None) for n, steps in ((0, 1.0), (1, 100.0), (30, None), (31, 5.0))],
        "subject_id string, date date, steps double, sleep double, hr double, hrv double",
    )
    got = sorted((r.subject_id, r.data_points, r.steps, r.sleep, r.hr) for r in context.labs_in_context(labs, card).collect())
    assert got == [("a", 2, 100.0, None, 60.0)] * 2 + [("b", 0, None, None, None)]
