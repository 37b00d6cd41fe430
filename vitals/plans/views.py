"""Every stored table and derived view, queryable by name in ad-hoc read-only SQL.

``register_views`` registers temporary views over a store (or, lazily, over a
folder of raw tables): the typed tables, the daily and weekly series and the
reports.  ``read_only_sql`` runs one SELECT (CTEs allowed) across all people.
Wrapping the text as a subquery makes Spark's parser reject DDL, DML and a second
statement; it is a guard against mistakes, not a sandbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals import codes
from vitals.operators import labs as L
from vitals.operators import reports as R
from vitals.operators import series as S
from vitals.operators.labs import LABS_CTE_SQL
from vitals.operators.records import INGEST_CTES_SQL, Ingest
from vitals.operators.series import SERIES_CTES_SQL
from vitals.sources.tables import RAW_SCHEMAS, RawTables


def derived_views(samples: DataFrame, workouts: DataFrame, activity: DataFrame, labs: DataFrame,
                  as_of: str, days: int = 30) -> dict[str, DataFrame]:
    views: dict[str, DataFrame] = {}
    for name in S.SERIES_COLUMNS:
        if name == "dashboard_exercise":
            views[name] = S.dashboard_exercise(activity)
        elif name == "dashboard_hrzones":
            views[name] = S.dashboard_hrzones(workouts)
        else:
            views[name] = getattr(S, name)(samples)
    views["dashboard_labs"] = L.dashboard_labs(labs)
    views["lab_results"] = L.lab_results(labs)
    views["sleep_nights"] = R.sleep_nights(views["dashboard_sleep"], as_of, days)
    return views


def register_views(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> list[str]:
    """Register raw tables, typed tables and derived views of the raw folder ``root``; returns the names."""
    raw = RawTables(spark, root)
    ingest = Ingest(raw.exports, raw.health_records, raw.workout_elements, raw.activity_summaries)
    tables: dict[str, DataFrame] = {name: getattr(raw, name) for name in RAW_SCHEMAS}
    samples = ingest.typed_records(current=True)
    workouts = ingest.typed_workouts()
    activity = ingest.typed_activity_summary()
    labs = L.load_labs(raw.lab_rows)
    tables.update({
        "samples": samples, "workouts": workouts, "activity_summary": activity, "clinical_labs": labs,
        "record_rejects": ingest.rejects(), "ingest_counts": ingest.counts(),
    })
    for name in codes.SAMPLE_TABLES:
        tables[name] = samples.where(F.col("table_name") == name).drop("table_name")
    tables.update(derived_views(samples, workouts, activity, labs, as_of))
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def read_only_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run one SELECT statement over the registered views."""
    body = text.strip().rstrip(";")
    return spark.sql(f"SELECT * FROM (\n{body}\n) AS ad_hoc", args=args)


EXAMPLE_QUERY = """
SELECT c.subject_id, count(*) AS scorecard_days, avg(c.steps) AS mean_steps, max(l.n_labs) AS lab_results
FROM dashboard_scorecard c
LEFT JOIN (SELECT subject_id, count(*) AS n_labs FROM clinical_labs GROUP BY subject_id) l USING (subject_id)
GROUP BY c.subject_id
"""

# The example query, stated over the raw tables for DuckDB.
SQL_OVER_VIEWS_SQL = "WITH " + INGEST_CTES_SQL + SERIES_CTES_SQL + ", " + LABS_CTE_SQL + """
SELECT c.subject_id, count(*) AS scorecard_days, avg(c.steps) AS mean_steps, max(l.n_labs) AS lab_results
FROM dashboard_scorecard c
LEFT JOIN (SELECT subject_id, count(*) AS n_labs FROM labs GROUP BY subject_id) l USING (subject_id)
GROUP BY c.subject_id"""
