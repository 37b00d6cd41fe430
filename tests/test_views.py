"""Ad-hoc SQL over every table and view: names are registered, only one SELECT runs."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, ParseException

from vitals import codes
from vitals.operators.series import SERIES_COLUMNS
from vitals.plans import views


def test_every_table_and_view_is_registered(spark, small):
    names = set(views.register_views(spark, small))
    assert set(SERIES_COLUMNS) <= names
    assert {"samples", "workouts", "activity_summary", "clinical_labs", "record_rejects", "ingest_counts",
            "exports", "health_records", "lab_results", "sleep_nights"} <= names
    assert set(codes.SAMPLE_TABLES) <= names
    steps = views.read_only_sql(spark, "SELECT sum(value) AS n FROM step_counts").first().n
    assert steps == spark.table("samples").where("table_name = 'step_counts'").agg({"value": "sum"}).first()[0]
    got = views.read_only_sql(spark, "SELECT count(*) AS n FROM dashboard_scorecard").first().n
    assert got == spark.table("dashboard_scorecard").count()


def test_common_table_expressions_are_allowed(spark, small):
    views.register_views(spark, small)
    sql = "WITH s AS (SELECT subject_id, total_steps FROM daily_steps) SELECT count(DISTINCT subject_id) AS n FROM s"
    assert views.read_only_sql(spark, sql).first().n > 0


@pytest.mark.parametrize(
    "text",
    ["DROP VIEW daily_steps", "SELECT 1; SELECT 2", "INSERT INTO samples SELECT * FROM samples",
     "CREATE TABLE t AS SELECT 1"],
)
def test_statements_other_than_one_select_are_refused(spark, small, text):
    views.register_views(spark, small)
    with pytest.raises((ParseException, AnalysisException)):
        views.read_only_sql(spark, text).collect()
