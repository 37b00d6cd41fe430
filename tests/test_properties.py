"""A person's results do not depend on other people, on row order or on partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from vitals.operators import insights, reports, series
from vitals.operators.records import Ingest
from vitals.sources.tables import RawTables


def _ingest(raw: dict) -> Ingest:
    return Ingest(raw["exports"], raw["health_records"], raw["workout_elements"], raw["activity_summaries"])


def _jobs(ingest: Ingest) -> dict:
    samples = ingest.typed_records(current=True)
    activity = ingest.typed_activity_summary()
    return {
        "dashboard_steps": series.dashboard_steps(samples),
        "sleep_sessions_summary": series.sleep_sessions_summary(samples),
        "body_composition_trend": series.body_composition_trend(samples),
        "health_summary": reports.health_summary(
            series.daily_wide(samples, with_readings=True),
            reports.recent_exercise_avg(series.dashboard_exercise(activity)), "2024-12-31", 30,
        ),
        "sleep_timing": insights.sleep_timing(samples),
        "rejects": ingest.rejects(),
        "counts": ingest.counts(),
    }


@pytest.fixture(scope="module")
def raw(spark, data_root):
    tables = RawTables(spark, os.path.join(data_root, "sf0.01"))
    return {n: getattr(tables, n) for n in ["exports", "health_records", "workout_elements", "activity_summaries"]}


def test_results_of_a_person_do_not_depend_on_others(spark, raw):
    people = [r.subject_id for r in raw["exports"].select("subject_id").distinct().orderBy("subject_id").limit(3).collect()]
    whole = _jobs(_ingest(raw))
    alone = _jobs(_ingest({k: v.where(F.col("subject_id").isin(people)) for k, v in raw.items()}))
    for name in whole:
        mine = whole[name].where(F.col("subject_id").isin(people))
        assert rows_of(mine.collect()) == rows_of(alone[name].collect()), name


def test_results_do_not_depend_on_row_order_or_partitioning(spark, raw):
    shuffled = {k: v.withColumn("_r", F.rand(7)).repartition(13).orderBy("_r").drop("_r") for k, v in raw.items()}
    a, b = _jobs(_ingest(raw)), _jobs(_ingest(shuffled))
    for name in a:
        assert rows_of(a[name].collect()) == rows_of(b[name].collect()), name


def test_every_scanned_element_is_accounted_for(spark, raw):
    ingest = _ingest(raw)
    usable = ingest.usable_ids()
    scanned = sum(raw[t].join(usable, "export_id", "left_semi").count()
                  for t in ["health_records", "workout_elements", "activity_summaries"])
    counted = ingest.counts().agg(F.sum("n")).first()[0]
    assert counted == scanned


def test_defining_a_query_runs_nothing(spark, small):
    from vitals import jobs

    spark.sparkContext.setJobGroup("definition", "queries that nobody reads")
    try:
        for query in (jobs.daily_steps, jobs.health_summary, jobs.metric_snapshot):
            query(spark, small)
        started = spark.sparkContext.statusTracker().getJobIdsForGroup("definition")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not started
