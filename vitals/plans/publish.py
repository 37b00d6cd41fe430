"""Publish the five health reports from the stored tables.

Each report is a table of the store with all its columns, and a person's rows are replaced as a whole.  Raw
exports are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.operators import labs as labs_ops
from vitals.operators import reports, series
from vitals.operators.labs import LAB_RESULTS_SQL
from vitals.operators.reports import BODY_COMPOSITION_SQL, CARDIO_TRENDS_SQL, HEALTH_SUMMARY_SQL, SLEEP_ANALYSIS_SQL
from vitals.plans.store import REPORT_SCHEMAS, Store


def build_reports(
    samples: DataFrame, activity: DataFrame, labs: DataFrame, as_of: str, days: int = 30, trend_days: int = 90
) -> dict[str, DataFrame]:
    """The reports of everybody in the given tables."""
    exercise = reports.recent_exercise_avg(series.dashboard_exercise(activity))
    nights = reports.sleep_nights(series.dashboard_sleep(samples), as_of, days)
    return {
        "health_summary": reports.health_summary(series.daily_wide(samples, with_readings=True), exercise, as_of, days),
        "sleep_analysis": reports.sleep_analysis(nights, days),
        "cardio_trends": reports.cardio_trends(
            series.dashboard_vo2(samples), series.dashboard_rhr(samples), series.dashboard_hrv(samples), as_of, trend_days
        ),
        "body_composition": reports.body_composition(
            series.dashboard_bodyfat(samples), series.dashboard_weight(samples), as_of, trend_days
        ),
        "lab_results": labs_ops.lab_results(labs),
    }


def publish_reports(store: Store, as_of: str, people: DataFrame | None = None) -> None:
    """Replace the published reports of ``people``, or of everybody who has data or earlier reports.

    Reports become visible one after the other, each for all people at once.  After a stop, publish again.
    """
    load_id = store.next_load_id()
    samples, activity, labs = store.read("samples"), store.read("activity_summary"), store.read_labs()
    if people is not None:
        samples, activity, labs = (t.join(people, "subject_id", "left_semi") for t in (samples, activity, labs))
    for name, report in build_reports(samples, activity, labs, as_of).items():
        table = f"report_{name}"
        store.append_derived(table, report.select(*REPORT_SCHEMAS[name].fieldNames()), load_id)
        replaced = people
        if replaced is None:
            known = store.current_loads().select("subject_id").unionByName(store.lab_uploads().select("subject_id"))
            replaced = known.unionByName(store.derived_people(table)).distinct()
        store.commit_derived(table, replaced, load_id)


def published_values(store: Store) -> DataFrame:
    """All published reports as one row per reported value (``report``, ``metric``, ``date``, ``value``)."""
    def rows(report: str, metric: str, date: str, value: str) -> DataFrame:
        return store.read_derived(f"report_{report}").selectExpr(
            "subject_id", f"'{report}' AS report", f"{metric} AS metric", f"CAST({date} AS DATE) AS date", f"{value} AS value"
        )

    sleep = store.read_derived("report_sleep_analysis").select(
        "subject_id", F.lit("sleep_analysis").alias("report"),
        F.expr("stack(4, 'nights_recorded', CAST(nights_recorded AS DOUBLE), 'total_hours', total_hours, "
               "'deep_hours', deep_hours, 'rem_hours', rem_hours) AS (metric, value)"),
    ).select("subject_id", "report", "metric", F.lit(None).cast("date").alias("date"), "value")
    return (
        rows("health_summary", "metric", "NULL", "value").unionByName(sleep)
        .unionByName(rows("cardio_trends", "metric", "d", "v")).unionByName(rows("body_composition", "metric", "d", "v"))
        .unionByName(rows("lab_results", "test", "date", "value"))
    )


PUBLISH_REPORTS_SQL = f"""
SELECT subject_id, 'health_summary' AS report, metric, CAST(NULL AS DATE) AS date, value FROM ({HEALTH_SUMMARY_SQL})
UNION ALL SELECT subject_id, 'sleep_analysis', unnest(['nights_recorded', 'total_hours', 'deep_hours', 'rem_hours']), NULL,
  unnest([nights_recorded::DOUBLE, total_hours, deep_hours, rem_hours]) FROM ({SLEEP_ANALYSIS_SQL})
UNION ALL SELECT subject_id, 'cardio_trends', metric, d, v FROM ({CARDIO_TRENDS_SQL})
UNION ALL SELECT subject_id, 'body_composition', metric, d, v FROM ({BODY_COMPOSITION_SQL})
UNION ALL SELECT subject_id, 'lab_results', test, date, value FROM ({LAB_RESULTS_SQL})"""
