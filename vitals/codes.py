"""Code lists, lab panels and metric targets of the health data model.

These values define the data model: they must match the identifiers written by
the health app and the panel and target conventions of the reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_PREFIX = "HKQuantityTypeIdentifier"
SLEEP_TYPE = "HKCategoryTypeIdentifierSleepAnalysis"
SLEEP_VALUE_PREFIX = "HKCategoryValueSleepAnalysis"
WORKOUT_TYPE_PREFIX = "HKWorkoutActivityType"

# Quantity record type suffix -> (stored table, kind within that table).
QUANTITY_TYPES: dict[str, tuple[str, str | None]] = {
    "StepCount": ("step_counts", None),
    "HeartRate": ("heart_rate_samples", None),
    "RestingHeartRate": ("resting_heart_rate", None),
    "HeartRateVariabilitySDNN": ("hrv_samples", None),
    "VO2Max": ("vo2_max", None),
    "ActiveEnergyBurned": ("active_energy", None),
    "BasalEnergyBurned": ("basal_energy", None),
    "DistanceWalkingRunning": ("distance_walking_running", None),
    "RespiratoryRate": ("respiratory_rate", None),
    "OxygenSaturation": ("oxygen_saturation", None),
    "BodyMass": ("body_measurements", "body_mass"),
    "Height": ("body_measurements", "height"),
    "BodyFatPercentage": ("body_measurements", "body_fat"),
    "WalkingSpeed": ("walking_metrics", "speed"),
    "WalkingStepLength": ("walking_metrics", "step_length"),
    "WalkingDoubleSupportPercentage": ("walking_metrics", "double_support"),
    "WalkingAsymmetryPercentage": ("walking_metrics", "asymmetry"),
}

# Sleep stage code suffix -> stage name.  Other codes are kept verbatim.
SLEEP_STAGES: dict[str, str] = {
    "InBed": "in_bed",
    "AsleepUnspecified": "asleep",
    "AsleepCore": "core",
    "AsleepDeep": "deep",
    "AsleepREM": "rem",
    "Awake": "awake",
}

SAMPLE_TABLES = sorted({t for t, _ in QUANTITY_TYPES.values()} | {"sleep_sessions"})
WORKOUTS_TABLE = "workouts"
ACTIVITY_TABLE = "activity_summary"
ALL_TABLES = SAMPLE_TABLES + [WORKOUTS_TABLE, ACTIVITY_TABLE]

# Lab panels and their tests, matched by exact name; anything else is "Other".
LAB_PANELS: dict[str, list[str]] = {
    "Metabolic Panel": [
        "Glucose", "ALT", "AST", "Albumin", "Alkaline phosphatase", "BUN", "Creatinine",
        "Total bilirubin", "Potassium", "Sodium", "eGFR creat (CKD-EPI 2021)",
    ],
    "Lipid Panel": [
        "Cholesterol, total", "HDL cholesterol", "LDL cholesterol calculated", "Non-HDL cholesterol",
        "Triglycerides", "Cholesterol/HDL ratio",
    ],
    "Hematology": ["WBC", "HGB", "HCT", "Platelet count", "Hemoglobin A1C"],
    "Thyroid": ["TSH"],
}
OTHER_PANEL = "Other"

# Scorecard metrics: (metric, target, lower_is_better).
SCORECARD_TARGETS: list[tuple[str, float, bool]] = [
    ("daily_steps", 10000.0, False),
    ("sleep_hours", 7.5, False),
    ("deep_sleep_hours", 1.5, False),
    ("rem_sleep_hours", 1.5, False),
    ("resting_hr_bpm", 65.0, True),
    ("hrv_ms", 50.0, False),
    ("spo2_min_pct", 90.0, False),
    ("vo2_max", 40.0, False),
    ("body_fat_pct", 25.0, True),
    ("exercise_min_per_week", 150.0, False),
]
VO2_FIRST_YEAR_TARGET = 35.0
SLEEP_TARGET_HOURS = 7.5
WALKING_SPEED_TARGET = 3.0
WALKING_ASYMMETRY_TARGET = 10.0
KG_TO_LB = 2.20462


def literal_map(pairs: dict) -> Column:
    """A constant MapType column built from a Python dict (evaluated on the JVM)."""
    items: list[Column] = []
    for k, v in pairs.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def record_table_map() -> Column:
    m = {QUANTITY_PREFIX + suffix: table for suffix, (table, _) in QUANTITY_TYPES.items()}
    m[SLEEP_TYPE] = "sleep_sessions"
    return literal_map(m)


def record_kind_map() -> Column:
    return literal_map({QUANTITY_PREFIX + s: kind for s, (_, kind) in QUANTITY_TYPES.items() if kind})


def sleep_stage_map() -> Column:
    return literal_map({SLEEP_VALUE_PREFIX + s: stage for s, stage in SLEEP_STAGES.items()})


def lab_panel_map() -> Column:
    return literal_map({test: panel for panel, tests in LAB_PANELS.items() for test in tests})
