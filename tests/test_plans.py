"""Plan shape: filters reach the scan, no per-row Python, windows are per person, few exchanges."""

from __future__ import annotations

import contextlib
import io

import pytest

from vitals import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["daily_steps", "dashboard_scorecard", "health_summary", "metric_snapshot",
                                  "typed_records", "record_rejects", "lab_groups", "export_bundle_json"])
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_type_filter_and_columns_reach_the_scan(spark, small):
    text = _formatted(jobs.daily_steps(spark, small))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,HKQuantityTypeIdentifierStepCount)" in text
    scan = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "device" not in scan and "parent_tag" not in scan


def test_daily_series_aggregate_partially_before_one_exchange(spark, small):
    text = _formatted(jobs.daily_steps(spark, small))
    assert text.count("HashAggregate") >= 2
    # One exchange for the export ranking, one for the daily aggregate; the export ids are broadcast.
    assert text.count("Exchange hashpartitioning") + text.count("Exchange (") <= 4


def test_scorecard_is_one_aggregation_not_a_join_chain(spark, small):
    text = _formatted(jobs.dashboard_scorecard(spark, small))
    assert "FullOuter" not in text and "SortMergeJoin" not in text


def test_windows_are_partitioned_by_person(spark, small):
    for name in ["hrv_trends", "dashboard_steps", "body_composition_trend", "sleep_stage_pct_rolling",
                 "metric_snapshot", "rhr_hrv_pairs", "lab_history"]:
        plan = _plan(getattr(jobs, name)(spark, small))
        for line in plan.splitlines():
            if "Window [" in line and "windowspecdefinition" in line:
                spec = line.split("windowspecdefinition(")[1]
                assert spec.startswith("subject_id"), (name, line)


def test_multi_series_jobs_scan_the_samples_once(spark, small):
    for job in (jobs.metric_snapshot, jobs.trend_stats, jobs.health_summary, jobs.target_attainment):
        assert _formatted(job(spark, small)).count("health_records.parquet]") == 1, job
