"""Readers for the raw ingest tables, with explicit schemas.

The raw tables hold what an ingest job receives: the manifest of uploaded export
files (``exports``), the attributes of every ``Record``, ``Workout`` and
``ActivitySummary`` element inside them (all as text), uploaded lab CSV lines
(``lab_rows``) and the list of people (``subjects``).  They are stored as Parquet
under one root folder, one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, L, TS = StringType(), LongType(), TimestampType()

SUBJECTS_SCHEMA = _schema(
    ("subject_id", S), ("time_zone", S), ("enrolled_at", TS), ("birth_year", IntegerType()), ("sex", S)
)
EXPORTS_SCHEMA = _schema(
    ("export_id", L), ("subject_id", S), ("file_path", S), ("archive_member", S), ("export_date", S),
    ("received_at", TS), ("size_bytes", L), ("tail_text", S),
)
HEALTH_RECORDS_SCHEMA = _schema(
    ("export_id", L), ("subject_id", S), ("parent_tag", S), ("type", S), ("source_name", S),
    ("source_version", S), ("device", S), ("unit", S), ("value", S), ("creation_date", S),
    ("start_date", S), ("end_date", S),
)
WORKOUT_ELEMENTS_SCHEMA = _schema(
    ("export_id", L), ("subject_id", S), ("workout_activity_type", S), ("duration", S), ("duration_unit", S),
    ("total_distance", S), ("total_distance_unit", S), ("total_energy_burned", S),
    ("total_energy_burned_unit", S), ("source_name", S), ("source_version", S), ("creation_date", S),
    ("start_date", S), ("end_date", S),
)
ACTIVITY_SUMMARIES_SCHEMA = _schema(
    ("export_id", L), ("subject_id", S), ("date_components", S), ("active_energy_burned", S),
    ("active_energy_burned_goal", S), ("active_energy_burned_unit", S), ("apple_exercise_time", S),
    ("apple_exercise_time_goal", S), ("apple_stand_hours", S), ("apple_stand_hours_goal", S),
)
LAB_ROWS_SCHEMA = _schema(
    ("upload_id", L), ("subject_id", S), ("received_at", TS), ("date", S), ("test", S), ("value", S),
    ("unit", S), ("ref_low", S), ("ref_high", S), ("longevity_target", S), ("optimal", S),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "subjects": SUBJECTS_SCHEMA,
    "exports": EXPORTS_SCHEMA,
    "health_records": HEALTH_RECORDS_SCHEMA,
    "workout_elements": WORKOUT_ELEMENTS_SCHEMA,
    "activity_summaries": ACTIVITY_SUMMARIES_SCHEMA,
    "lab_rows": LAB_ROWS_SCHEMA,
}


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy handles on the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)
