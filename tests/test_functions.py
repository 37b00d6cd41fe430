"""Scalar expressions: number and time reading, rounding, workout names, lab grading."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitals.functions import local_date, round_half_even_exact, to_instant, to_number, to_real_date, utc_date
from vitals.operators.labs import grade
from vitals.operators.records import snake_case_workout


def _one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("72", 72.0), (" 72 ", 72.0), ("\t5\n", 5.0), ("+5", 5.0), ("5.", 5.0), (".5", 0.5), ("-0.5e3", -500.0),
     ("1e400", None), ("NaN", None), ("inf", None), ("1,5", None), ("--", None), ("n/a", None), ("", None),
     ("1 200", None), (None, None)],
)
def test_to_number(spark, text, expected):
    assert _one(spark, text, to_number("s")) == expected


@pytest.mark.parametrize(
    "text,expected_utc",
    [("2024-03-15 08:30:00 -0600", dt.datetime(2024, 3, 15, 14, 30)),
     ("2024-03-15 08:30:00-0600", dt.datetime(2024, 3, 15, 14, 30)),
     ("2024-03-15 08:30:00 +0530", dt.datetime(2024, 3, 15, 3, 0)),
     ("2024-02-30 08:30:00 +0000", None), ("2024-03-15 24:00:00 +0000", None), ("2024-03-10 02:30", None),
     ("2024-03-15 08:30:00", None), ("yesterday", None), ("", None), (None, None)],
)
def test_to_instant(spark, text, expected_utc):
    got = _one(spark, text, F.date_format(to_instant("s"), "yyyy-MM-dd HH:mm:ss"))
    assert got == (expected_utc.strftime("%Y-%m-%d %H:%M:%S") if expected_utc else None)


def test_days_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-03-15 20:30:00 -0600",)], "s string").select(to_instant("s").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date("t").alias("u"), local_date("t", "America/Chicago").alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.u == dt.date(2024, 3, 16)
    assert row.c == dt.date(2024, 3, 15)


def test_local_date_follows_daylight_time(spark):
    # 2024-03-10 07:30 UTC is 01:30 CST (before the change), 2024-03-11 04:30 UTC is 23:30 CDT on the 10th.
    rows = spark.createDataFrame(
        [("2024-03-10 07:30:00 +0000",), ("2024-03-11 04:30:00 +0000",)], "s string"
    ).select(local_date(to_instant("s"), "America/Chicago").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 3, 10), dt.date(2024, 3, 10)]


@pytest.mark.parametrize("text,expected", [("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None),
                                           ("2024-3-1", None), ("", None)])
def test_to_real_date(spark, text, expected):
    assert _one(spark, text, to_real_date("s")) == expected


@pytest.mark.parametrize(
    "value,digits,expected",
    [(2.675, 2, 2.67), (0.125, 2, 0.12), (0.375, 2, 0.38), (-2.675, 2, -2.67), (1234567.125, 2, 1234567.12),
     (2.5, 0, 2.0), (3.5, 0, 4.0), (72.25, 1, 72.2), (72.35, 1, 72.3), (None, 2, None)],
)
def test_round_half_even_exact_matches_python(spark, value, digits, expected):
    got = _one(spark, value, round_half_even_exact("x", digits), "x double")
    assert got == expected
    if value is not None:
        assert got == round(value, digits)


@pytest.mark.parametrize(
    "raw,expected",
    [("HKWorkoutActivityTypeHighIntensityIntervalTraining", "high_intensity_interval_training"),
     ("HKWorkoutActivityTypeRunning", "running"), ("HKWorkoutActivityTypeMixedCardio", "mixed_cardio"),
     ("Yoga2Go", "yoga2_go"), ("HKWorkoutActivityTypeABC", "abc")],
)
def test_snake_case_workout(spark, raw, expected):
    assert _one(spark, raw, snake_case_workout("s")) == expected


@pytest.mark.parametrize(
    "value,optimal,status",
    [(79.0, "72-85", "green"), (25.0, "<20", "red"), (24.0, "<20", "amber"), (20.0, "<20", "green"),
     (20.004, "<20", "amber"), (40.0, ">50", "amber"), (39.0, ">50", "red"), (50.0, ">50", "green"),
     (1.0, None, "green"), (1.0, "", "green"), (1.0, "--", "green"), (1.0, "None", "green"),
     (5.0, "<=5", None), (5.0, "> 4", "green"), (9.0, "4.6-5.4%", "green"), (9.0, "-1-4", "green"),
     (9.0, "high", "green"), (86.0, "72-85", "amber"), (87.5, "72-85", "amber"), (87.7, "72-85", "red"),
     (69.5, "72-85", "amber"), (69.3, "72-85", "red")],
)
def test_grade(spark, value, optimal, status):
    df = spark.createDataFrame([(value, optimal)], "v double, o string")
    assert df.select(grade("v", "o").alias("s")).first()["s"] == status
