"""Clinical lab results: typing uploaded CSV lines, panels, grading and report shapes.

Grading compares a result with its ``optimal`` text, tried in order:

* NULL, empty, ``--`` or ``None``: green.
* ``<t``: green when v <= t, amber when v <= 1.2 t, else red.
* ``>t``: green when v >= t, amber when v >= 0.8 t, else red.
  For both, an unreadable threshold (``<=5``) gives no status.
* ``lo-hi`` (exactly two parts, both numbers): green inside, amber within a
  margin of 20 % of the range width on either side, else red.  Two parts with an
  unreadable side (``4.6-5.4%``) are green.
* Anything else (``-1-4``, free text): green.

All of it is column expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals import codes
from vitals.functions import round_half_even_exact, to_number, to_real_date

LAB_COLUMNS = [
    "subject_id", "upload_id", "date", "test", "value", "unit", "ref_low", "ref_high", "longevity_target", "optimal",
]


def classify_lab_rows(lab_rows: DataFrame) -> DataFrame:
    """Typed lab rows plus ``reason`` (NULL for accepted rows)."""
    date = to_real_date("date")
    value = to_number("value")
    reason = F.when(date.isNull(), F.lit("bad_date")).when(value.isNull(), F.lit("bad_number"))
    return lab_rows.select(
        "subject_id",
        "upload_id",
        date.alias("date"),
        "test",
        value.alias("value"),
        "unit",
        to_number("ref_low").alias("ref_low"),
        to_number("ref_high").alias("ref_high"),
        "longevity_target",
        "optimal",
        reason.alias("reason"),
        F.col("date").alias("date_text"),
        F.col("value").alias("value_text"),
    )


def load_labs(lab_rows: DataFrame) -> DataFrame:
    """Accepted lab rows; every upload is kept, so a file sent twice gives its rows twice."""
    return classify_lab_rows(lab_rows).where(F.col("reason").isNull()).select(*LAB_COLUMNS)


def lab_rejects(lab_rows: DataFrame) -> DataFrame:
    return classify_lab_rows(lab_rows).where(F.col("reason").isNotNull()).select(
        "subject_id", "upload_id", "date_text", "test", "value_text", "reason"
    )


def panel_of(test: Column | str) -> Column:
    test = F.col(test) if isinstance(test, str) else test
    return F.coalesce(F.try_element_at(codes.lab_panel_map(), test), F.lit(codes.OTHER_PANEL))


def lab_panels(labs: DataFrame) -> DataFrame:
    return labs.withColumn("panel", panel_of("test"))


def grade(value: Column | str, optimal: Column | str) -> Column:
    """Status of ``value`` against an ``optimal`` text: green, amber, red or NULL."""
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(optimal) if isinstance(optimal, str) else optimal
    rest = F.substring(o, 2, 1 << 20)
    t = to_number(rest)
    parts = F.split(o, "-")
    lo = to_number(F.get(parts, 0))
    hi = to_number(F.get(parts, 1))
    m = (hi - lo) * 0.2
    below = (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(v <= t, F.lit("green")).when(v <= t * 1.2, F.lit("amber")).otherwise(F.lit("red"))
    )
    above = (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(v >= t, F.lit("green")).when(v >= t * 0.8, F.lit("amber")).otherwise(F.lit("red"))
    )
    ranged = (
        F.when(lo.isNull() | hi.isNull(), F.lit("green"))
        .when((v >= lo) & (v <= hi), F.lit("green"))
        .when((v >= lo - m) & (v <= hi + m), F.lit("amber"))
        .otherwise(F.lit("red"))
    )
    return (
        F.when(o.isNull() | o.isin("", "--", "None"), F.lit("green"))
        .when(o.startswith("<"), below)
        .when(o.startswith(">"), above)
        .when(F.size(parts) == 2, ranged)
        .otherwise(F.lit("green"))
    )


def lab_status(labs: DataFrame) -> DataFrame:
    return labs.select(
        "subject_id", "upload_id", "date", "test", "value", "optimal", grade("value", "optimal").alias("status")
    )


def dashboard_labs(labs: DataFrame) -> DataFrame:
    """All results without the reference range, newest first within a person, then by test."""
    return labs.select("subject_id", "date", "test", "value", "unit", "longevity_target", "optimal").orderBy(
        "subject_id", F.col("date").desc(), "test"
    )


def lab_results(labs: DataFrame) -> DataFrame:
    """Every result by panel with its status and one header date per person.

    The header date is that of the person's first row by test name, then newest
    date; it is found with a per-person aggregate joined back, not a sort of
    the person's rows.
    """
    header = labs.groupBy("subject_id").agg(
        F.min_by(F.col("date"), F.struct(F.col("test"), -F.unix_date("date"))).alias("report_date")
    )
    return labs.join(header, "subject_id").select(
        "subject_id",
        "report_date",
        panel_of("test").alias("panel"),
        "test",
        "date",
        "value",
        "unit",
        F.col("optimal").alias("optimal_range"),
        "longevity_target",
        grade("value", "optimal").alias("status"),
    )


def _entries(labs: DataFrame) -> DataFrame:
    """Export-form lab entries: value rounded to two places and graded on the rounded value."""
    rounded = round_half_even_exact("value", 2)
    return labs.select(
        "subject_id",
        "date",
        panel_of("test").alias("panel"),
        "test",
        rounded.alias("value"),
        "unit",
        "optimal",
        grade(rounded, F.col("optimal")).alias("status"),
    )


def lab_groups(subjects: DataFrame, labs: DataFrame) -> DataFrame:
    """Per person: newest lab date, an empty source, and results grouped by panel.

    Within a panel, results are ordered newest first, then by test.  People
    without labs get an empty date and an empty map.
    """
    e = _entries(labs)
    entry = F.struct(
        F.col("test"), F.col("value"), F.col("unit"), F.col("optimal"), F.col("status")
    )
    sort_key = F.struct(
        (-F.unix_date("date")).alias("k"), F.col("test"), F.col("value"), F.col("unit"), F.col("optimal"),
        F.col("status"),
    )
    per_panel = e.groupBy("subject_id", "panel").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(sort_key.alias("key"), entry.alias("entry")))),
            lambda x: x["entry"],
        ).alias("rows"),
        F.max("date").alias("newest"),
    )
    per_subject = per_panel.groupBy("subject_id").agg(
        F.map_from_entries(F.collect_list(F.struct("panel", "rows"))).alias("groups"),
        F.max("newest").alias("newest"),
    )
    people = subjects.select("subject_id").unionByName(labs.select("subject_id")).distinct()
    empty = F.create_map().cast("map<string,array<struct<test:string,value:double,unit:string,optimal:string,"
                                 "status:string>>>")
    return people.join(per_subject, "subject_id", "left").select(
        "subject_id",
        F.coalesce(F.date_format("newest", "yyyy-MM-dd"), F.lit("")).alias("date"),
        F.lit("").alias("source"),
        F.coalesce(F.col("groups"), empty).alias("groups"),
    )


def lab_status_counts(labs: DataFrame) -> DataFrame:
    """Green, amber and red counts per person and panel, graded on the rounded values."""
    e = _entries(labs)
    s = F.col("status")
    return e.groupBy("subject_id", "panel").agg(
        F.count_if(s == "green").alias("green"),
        F.count_if(s == "amber").alias("amber"),
        F.count_if(s == "red").alias("red"),
    )


def lab_history(labs: DataFrame) -> DataFrame:
    """Each result with its sequence number per test, status, and position against the reference range."""
    w = Window.partitionBy("subject_id", "test").orderBy("date", "value", "upload_id")
    v, lo, hi = F.col("value"), F.col("ref_low"), F.col("ref_high")
    position = (
        F.when(lo.isNotNull() & (v < lo), F.lit("below"))
        .when(hi.isNotNull() & (v > hi), F.lit("above"))
        .when(lo.isNull() & hi.isNull(), F.lit(None).cast("string"))
        .otherwise(F.lit("within"))
    )
    return labs.select(
        "subject_id",
        "test",
        F.row_number().over(w).alias("seq"),
        "date",
        "value",
        grade("value", "optimal").alias("status"),
        position.alias("range_position"),
    )


# ---------------------------------------------------------------------------
# SQL statements of the same results, for DuckDB over the raw ``lab_rows``.
# ---------------------------------------------------------------------------

_NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _num(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '{_NUM_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) " \
        f"THEN TRY_CAST({t} AS DOUBLE) END)"


def _grade_sql(v: str, o: str) -> str:
    t = _num(f"substr({o}, 2)")
    lo = _num(f"split_part({o}, '-', 1)")
    hi = _num(f"split_part({o}, '-', 2)")
    return f"""(CASE
  WHEN {o} IS NULL OR {o} IN ('', '--', 'None') THEN 'green'
  WHEN starts_with({o}, '<') THEN CASE WHEN {t} IS NULL THEN NULL WHEN {v} <= {t} THEN 'green'
    WHEN {v} <= {t} * 1.2 THEN 'amber' ELSE 'red' END
  WHEN starts_with({o}, '>') THEN CASE WHEN {t} IS NULL THEN NULL WHEN {v} >= {t} THEN 'green'
    WHEN {v} >= {t} * 0.8 THEN 'amber' ELSE 'red' END
  WHEN len(string_split({o}, '-')) = 2 THEN CASE WHEN {lo} IS NULL OR {hi} IS NULL THEN 'green'
    WHEN {v} >= {lo} AND {v} <= {hi} THEN 'green'
    WHEN {v} >= {lo} - ({hi} - {lo}) * 0.2 AND {v} <= {hi} + ({hi} - {lo}) * 0.2 THEN 'amber' ELSE 'red' END
  ELSE 'green' END)"""


_PANEL_SQL = "(CASE test " + " ".join(
    f"WHEN '{t}' THEN '{p}'" for p, tests in codes.LAB_PANELS.items() for t in tests
) + f" ELSE '{codes.OTHER_PANEL}' END)"

LABS_CTE_SQL = f"""labs AS (
  SELECT subject_id, upload_id,
    CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, test, {_num('value')} AS value, unit,
    {_num('ref_low')} AS ref_low, {_num('ref_high')} AS ref_high, longevity_target, optimal
  FROM lab_rows
  WHERE regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
    AND {_num('value')} IS NOT NULL
)"""

LOAD_LABS_SQL = "WITH " + LABS_CTE_SQL + " SELECT * FROM labs"
LAB_PANELS_SQL = "WITH " + LABS_CTE_SQL + f" SELECT *, {_PANEL_SQL} AS panel FROM labs"
LAB_STATUS_SQL = (
    "WITH " + LABS_CTE_SQL
    + f" SELECT subject_id, upload_id, date, test, value, optimal, {_grade_sql('value', 'optimal')} AS status FROM labs"
)
DASHBOARD_LABS_SQL = (
    "WITH " + LABS_CTE_SQL
    + " SELECT subject_id, date, test, value, unit, longevity_target, optimal FROM labs"
    " ORDER BY subject_id, date DESC, test"
)
LAB_RESULTS_SQL = (
    "WITH " + LABS_CTE_SQL
    + f""", hdr AS (SELECT subject_id, arg_min(date, (test, -(date - DATE '1970-01-01'))) AS report_date
  FROM labs GROUP BY 1)
SELECT l.subject_id, h.report_date, {_PANEL_SQL} AS panel, test, date, value, unit, optimal AS optimal_range,
  longevity_target, {_grade_sql('value', 'optimal')} AS status
FROM labs l JOIN hdr h USING (subject_id)"""
)
LAB_STATUS_COUNTS_SQL = (
    "WITH " + LABS_CTE_SQL
    + f""", e AS (SELECT subject_id, {_PANEL_SQL} AS panel, {_grade_sql('round(value, 2)', 'optimal')} AS status
  FROM labs)
SELECT subject_id, panel, count(*) FILTER (WHERE status = 'green') AS green,
  count(*) FILTER (WHERE status = 'amber') AS amber, count(*) FILTER (WHERE status = 'red') AS red
FROM e GROUP BY 1, 2"""
)
LAB_HISTORY_SQL = (
    "WITH " + LABS_CTE_SQL
    + f""" SELECT subject_id, test,
  CAST(row_number() OVER (PARTITION BY subject_id, test ORDER BY date, value, upload_id) AS INTEGER) AS seq,
  date, value, {_grade_sql('value', 'optimal')} AS status,
  CASE WHEN ref_low IS NOT NULL AND value < ref_low THEN 'below'
       WHEN ref_high IS NOT NULL AND value > ref_high THEN 'above'
       WHEN ref_low IS NULL AND ref_high IS NULL THEN NULL ELSE 'within' END AS range_position
FROM labs"""
)
LAB_REJECTS_SQL = f"""
SELECT subject_id, upload_id, date AS date_text, test, value AS value_text,
  CASE WHEN NOT coalesce(regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'), false)
         OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date' ELSE 'bad_number' END AS reason
FROM lab_rows
WHERE NOT coalesce(regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'), false)
  OR try_strptime(date, '%Y-%m-%d') IS NULL OR {_num('value')} IS NULL
"""
