"""Results worked out by hand for one small export.

The export is made up for these tests.  Its owner lives at +02:00 and wears a watch beside a phone, so that
local and UTC days differ, two devices add up, and weeks begin on a Monday within the data.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from vitals.operators import insights, labs, reports, series
from vitals.operators.records import Ingest
from vitals.sources.tables import RAW_SCHEMAS

OWNER = "subj-north"
SUNDAY, MONDAY = dt.date(2023, 6, 4), dt.date(2023, 6, 5)


def _at(day: int, time: str) -> str:
    return f"2023-06-{day:02} {time}:00 +0200"


def _quantity(kind: str, value: str, day: int, time: str, unit: str = "count", source: str = "Watch") -> dict:
    at = _at(day, time)
    return dict(type=f"HKQuantityTypeIdentifier{kind}", value=value, unit=unit, source_name=source, start_date=at, end_date=at)


def _sleep(stage: str, start: str, end: str) -> dict:
    return dict(type="HKCategoryTypeIdentifierSleepAnalysis", value=f"HKCategoryValueSleepAnalysis{stage}",
                source_name="Watch", start_date=start, end_date=end)


RECORDS = [
    _quantity("StepCount", "1200", 4, "10:00"), _quantity("StepCount", "300", 4, "10:00", source="Phone"),
    _quantity("StepCount", "2500", 5, "00:30"),  # still Sunday in UTC
    _quantity("StepCount", "800", 5, "09:00"), _quantity("StepCount", "n/a", 5, "09:10"),
    *(_quantity("HeartRate", v, 5, "11:00") for v in ("61", "95", "84")),
    *(_quantity("HeartRateVariabilitySDNN", v, d, "07:00") for v, d in (("30", 4), ("50", 4), ("61", 5))),
    _quantity("BasalEnergyBurned", "1500", 4, "12:00"), _quantity("ActiveEnergyBurned", "410", 4, "12:00"),
    _quantity("ActiveEnergyBurned", "90", 4, "18:00"),
    _quantity("OxygenSaturation", "0.5", 5, "04:00"), _quantity("OxygenSaturation", "0.75", 5, "04:30"),
    _quantity("BodyMass", "70", 5, "08:00", unit="kg"),
    _quantity("WalkingSpeed", "4.25", 5, "09:00"), _quantity("WalkingSpeed", "4.75", 5, "17:00"),
    _quantity("FlightsClimbed", "6", 5, "17:05"),  # of no known table
    _sleep("InBed", _at(4, "22:00"), _at(5, "06:30")), _sleep("AsleepCore", _at(4, "22:30"), _at(5, "02:00")),
    _sleep("AsleepREM", _at(5, "02:00"), _at(5, "03:00")),
]


def _frame(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([Row(**{f.name: r.get(f.name) for f in schema.fields}) for r in rows], schema)


def _ingest(spark, records, workouts=(), summaries=()) -> Ingest:
    base = dict(export_id=31, subject_id=OWNER)
    manifest = dict(base, file_path=f"incoming/2023/06/{OWNER}/export.xml", export_date=_at(7, "20:00"),
                    received_at=dt.datetime(2023, 6, 8), size_bytes=4321, tail_text="</HealthData>")
    return Ingest(*(
        _frame(spark, name, [base | r for r in rows])
        for name, rows in (("exports", [manifest]), ("health_records", records), ("workout_elements", workouts),
                           ("activity_summaries", summaries))
    ))


@pytest.fixture(scope="module")
def ingest(spark):
    ride = dict(workout_activity_type="HKWorkoutActivityTypeCycling", duration="90", duration_unit="min", source_name="Watch",
                start_date=_at(5, "16:00"), end_date=_at(5, "17:30"))
    rings = [dict(date_components=f"2023-06-{d:02}", apple_exercise_time=m) for d, m in ((4, "20"), (5, "35"), (6, "40"))]
    return _ingest(spark, RECORDS, [ride], rings)


@pytest.fixture(scope="module")
def samples(ingest):
    return ingest.typed_records(current=True)


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.drop("subject_id").collect())


def test_every_element_is_counted_once(ingest):
    counts = {}
    for r in ingest.counts().collect():
        counts[r.outcome] = counts.get(r.outcome, 0) + r.n
    assert counts == {"accepted": 25, "rejected": 1, "skipped": 1}


def test_since_compares_the_raw_text(ingest):
    assert ingest.selective("2023-06-05", ["step_counts"]).count() == 2
    assert ingest.selective("", ["step_counts"]).count() == 4


def test_daily_series(samples):
    assert _rows(series.dashboard_steps(samples)) == [(SUNDAY, 4000.0, 4000.0, 4000.0), (MONDAY, 800.0, 2400.0, 2400.0)]
    assert _rows(series.daily_heart_rate(samples)) == [(MONDAY, 61.0, 80.0, 95.0, 3)]
    assert _rows(series.hrv_trends(samples)) == [(SUNDAY, 40.0, 40.0, 40.0), (MONDAY, 61.0, 50.5, 50.5)]
    assert _rows(series.daily_energy(samples)) == [(SUNDAY, 500.0, 1500.0)]
    assert _rows(series.dashboard_spo2(samples)) == [(MONDAY, 50.0, 62.5)]
    assert _rows(series.dashboard_walking_speed(samples)) == [(MONDAY, 4.5)]
    assert series.dashboard_weight(samples).first().v == pytest.approx(154.32, abs=0.01)
    assert series.dashboard_bodyfat(samples).count() == 0


def test_sleep_belongs_to_the_day_on_which_a_segment_starts(samples):
    first, second = sorted(series.sleep_sessions_summary(samples).collect(), key=lambda r: r.night_of)
    assert (first.night_of, first.sleep_onset, first.wake_time) == (SUNDAY, dt.datetime(2023, 6, 4, 20), dt.datetime(2023, 6, 5, 4, 30))
    assert (first.total_sleep_seconds, first.total_in_bed_seconds, first.rem_seconds) == (12600.0, 30600.0, None)
    assert (second.night_of, second.total_sleep_seconds, second.rem_seconds) == (MONDAY, 3600.0, 3600.0)
    local = series.dashboard_sleep(samples, tz="+02:00").collect()
    assert {r.date: r.total for r in local} == {SUNDAY: 3.5, MONDAY: 1.0}


def test_weeks_begin_on_monday(ingest):
    assert _rows(series.dashboard_exercise(ingest.typed_activity_summary())) == [(dt.date(2023, 5, 29), 20.0), (MONDAY, 75.0)]
    zones = series.dashboard_hrzones(ingest.typed_workouts()).first()
    assert (zones.date, zones.z2, zones.z4) == (MONDAY, pytest.approx(0.6), pytest.approx(0.15))


def test_health_summary(ingest, samples):
    weekly = reports.recent_exercise_avg(series.dashboard_exercise(ingest.typed_activity_summary()))
    report = reports.health_summary(series.daily_wide(samples, with_readings=True), weekly, "2023-06-10", 14)
    got = {r.metric: r.value for r in report.collect()}
    assert got["daily_steps"] == 2400.0 and got["vo2_max"] is None and got["resting_hr_bpm"] is None
    assert insights.steps_speed_correlation(samples).count() == 0  # one shared day is too few


def test_rolling_means_count_rows_not_days(spark):
    days = [1, 2, 4, 8, 16, 17, 29, 30]
    rows = [("p", dt.datetime(2023, 4, d, 6), float(2**i)) for i, d in enumerate(days)]
    frame = spark.createDataFrame(rows, "subject_id string, start_date timestamp, value double").selectExpr(
        "subject_id", "'step_counts' AS table_name", "CAST(NULL AS STRING) AS kind", "start_date", "value"
    )
    last = max(series.dashboard_steps(frame).collect(), key=lambda r: r.date)
    assert (last.r7, last.r30) == (pytest.approx(254 / 7), 255 / 8)


def test_lab_rows(spark):
    raw = spark.createDataFrame(
        [(5, "p", "2023-02-28", "Ferritin", "150", "ng/mL", "30", "140", None, "60-140"),
         (5, "p", "2023-02-28", "ALT", "22", "U/L", "7", "41", None, "<24"),
         (5, "p", "2023-02-29", "ALT", "22", "U/L", "7", "41", None, "<24"),
         (6, "p", "2023-03-01", "ALT", "see note", "U/L", "7", "41", None, "<24")],
        "upload_id long, subject_id string, date string, test string, value string, unit string, ref_low string, "
        "ref_high string, longevity_target string, optimal string",
    )
    typed = labs.load_labs(raw)
    assert typed.count() == 2
    assert {r.test: r.range_position for r in labs.lab_history(typed).collect()} == {"Ferritin": "above", "ALT": "within"}
    assert {r.test: r.status for r in labs.lab_status(typed).collect()}["ALT"] == "green"


def test_rows_naming_another_person_stay_out_of_that_persons_tables(spark):
    ingest = _ingest(spark, [RECORDS[0], RECORDS[1] | {"subject_id": "subj-other"}])
    assert ingest.typed_records().count() == 2
    assert [r.subject_id for r in ingest.typed_records(current=True).collect()] == [OWNER]
    assert [(r.subject_id, r.outcome, r.n) for r in ingest.counts().collect()] == [(OWNER, "accepted", 2)]
