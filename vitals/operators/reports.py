"""Per-person reports over the derived series: scorecard summary, sleep, cardio, body.

Reports take a lookback of ``days`` days ending at ``as_of``: rows dated on or
after ``as_of - days`` (so ``days + 1`` dates) with no upper bound.  Rolling
means are computed over the whole history before the cut.  A person without
data in the lookback gets no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals import codes
from vitals.functions import lookback_start, round_half_even_exact
from vitals.operators.records import INGEST_CTES_SQL
from vitals.operators.series import SERIES_CTES_SQL, in_scorecard


def lookback(df: DataFrame, as_of: str, days: int, col: str = "date") -> DataFrame:
    return df.where(F.col(col) >= lookback_start(as_of, days))


def sleep_nights(dashboard_sleep: DataFrame, as_of: str, days: int) -> DataFrame:
    """Nights over half an hour in the lookback, with light sleep = total - deep - REM."""
    nights = lookback(dashboard_sleep, as_of, days).where(F.col("total") > 0.5)
    return nights.select(
        "subject_id", "date", "total", "deep", "rem", (F.col("total") - F.col("deep") - F.col("rem")).alias("light")
    )


def latest_reading(vo2: DataFrame, bodyfat: DataFrame) -> DataFrame:
    """Newest VO2 max and body-fat reading per person (latest start, then greatest value)."""
    readings = vo2.select("subject_id", F.lit("vo2_max").alias("metric"), "date", "start_date", "v").unionByName(
        bodyfat.select("subject_id", F.lit("body_fat").alias("metric"), "date", "start_date", "v")
    )
    newest = F.max_by(F.struct("date", "v"), F.struct("start_date", "v"))
    return (
        readings.groupBy("subject_id", "metric")
        .agg(newest.alias("n"))
        .select("subject_id", "metric", F.col("n.date").alias("date"), F.col("n.v").alias("value"))
    )


def recent_exercise_avg(dashboard_exercise: DataFrame) -> DataFrame:
    """Mean of the four newest weekly exercise rows per person, rounded to a whole number."""
    w = Window.partitionBy("subject_id").orderBy(F.col("date").desc())
    top = dashboard_exercise.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 4)
    return top.groupBy("subject_id").agg(round_half_even_exact(F.avg("v"), 0).alias("avg_v"))


def health_summary(daily: DataFrame, exercise_avg: DataFrame, as_of: str, days: int) -> DataFrame:
    """Ten scorecard metrics per person over the lookback, each with its target.

    Seven are lookback means of the scorecard columns (one decimal); VO2 max and
    body fat are the newest readings over all history (latest start, then greatest
    value); exercise is the recent weekly average.  ``daily`` is the wide daily frame
    with readings, so one pass over it gives all of a person's values but the last.
    """
    look = F.col("date") >= lookback_start(as_of, days)

    def newest(reading: str) -> Column:
        return F.max(F.when(F.col("reading") == reading, F.struct("start_date", "v")))["v"]

    means = daily.groupBy("subject_id").agg(
        F.count_if(look & in_scorecard()).alias("data_points"),
        newest("vo2_max").alias("vo2_max"),
        newest("body_fat").alias("body_fat_pct"),
        *[
            round_half_even_exact(F.avg(F.when(look, F.col(c))), 1).alias(m)
            for m, c in [
                ("daily_steps", "steps"), ("sleep_hours", "sleep"), ("deep_sleep_hours", "deep"),
                ("rem_sleep_hours", "rem"), ("resting_hr_bpm", "hr"), ("hrv_ms", "hrv"), ("spo2_min_pct", "spo2_min"),
            ]
        ],
    ).where("data_points > 0")
    wide = means.join(exercise_avg.withColumnRenamed("avg_v", "exercise_min_per_week"), "subject_id", "left")
    stack_args = ", ".join(
        f"'{m}', CAST(`{m}` AS DOUBLE), CAST({t} AS DOUBLE), {str(lower).lower()}"
        for m, t, lower in codes.SCORECARD_TARGETS
    )
    return wide.select(
        "subject_id",
        F.lit(days).cast("int").alias("period_days"),
        "data_points",
        F.expr(f"stack({len(codes.SCORECARD_TARGETS)}, {stack_args}) AS (metric, value, target, lower_is_better)"),
    )


def sleep_analysis(nights: DataFrame, days: int) -> DataFrame:
    """Nights recorded and mean total, deep and REM hours (two decimals) with the 7.5 h target."""
    return nights.groupBy("subject_id").agg(
        F.lit(days).cast("int").alias("period_days"),
        F.count(F.lit(1)).alias("nights_recorded"),
        round_half_even_exact(F.avg("total"), 2).alias("total_hours"),
        round_half_even_exact(F.avg("deep"), 2).alias("deep_hours"),
        round_half_even_exact(F.avg("rem"), 2).alias("rem_hours"),
        F.lit(codes.SLEEP_TARGET_HOURS).alias("target_hours"),
    )


def cardio_trends(vo2: DataFrame, rhr: DataFrame, hrv: DataFrame, as_of: str, days: int) -> DataFrame:
    """VO2 max readings, daily resting HR and HRV with its rolling means, in the lookback, with targets."""
    null = F.lit(None).cast("double")
    parts = [
        lookback(vo2, as_of, days).select(
            "subject_id", F.lit("vo2_max").alias("metric"), F.col("date").alias("d"), "v",
            null.alias("r7"), null.alias("r30"), F.lit(40.0).alias("target"),
            F.lit(codes.VO2_FIRST_YEAR_TARGET).alias("first_year_target"), F.lit(False).alias("lower_is_better"),
        ),
        lookback(rhr, as_of, days).select(
            "subject_id", F.lit("resting_hr").alias("metric"), F.col("date").alias("d"), "v",
            null.alias("r7"), null.alias("r30"), F.lit(65.0).alias("target"), null.alias("first_year_target"),
            F.lit(True).alias("lower_is_better"),
        ),
        lookback(hrv, as_of, days).select(
            "subject_id", F.lit("hrv").alias("metric"), F.col("date").alias("d"), "v", "r7", "r30",
            F.lit(50.0).alias("target"), null.alias("first_year_target"), F.lit(False).alias("lower_is_better"),
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def body_composition(bodyfat: DataFrame, weight: DataFrame, as_of: str, days: int) -> DataFrame:
    """Body-fat readings with their target and weight readings without one, in the lookback."""
    fat = lookback(bodyfat, as_of, days).select(
        "subject_id", F.lit("body_fat_pct").alias("metric"), F.col("date").alias("d"), "v",
        F.lit(25.0).alias("target"), F.lit(True).alias("lower_is_better"),
    )
    lbs = lookback(weight, as_of, days).select(
        "subject_id", F.lit("weight_lbs").alias("metric"), F.col("date").alias("d"), "v",
        F.lit(None).cast("double").alias("target"), F.lit(None).cast("boolean").alias("lower_is_better"),
    )
    return fat.unionByName(lbs)


def target_attainment(summary: DataFrame) -> DataFrame:
    """Each summary metric against its target: ratio and a met flag that respects direction."""
    v, t, lower = F.col("value"), F.col("target"), F.col("lower_is_better")
    return summary.select(
        "subject_id", "metric", "value", "target", "lower_is_better",
        F.when(v.isNotNull(), F.try_divide(v, t)).alias("ratio"),
        F.when(v.isNull(), F.lit(None).cast("boolean")).when(lower, v <= t).otherwise(v >= t).alias("met"),
    )


def spo2_desaturation_days(spo2: DataFrame, sleep: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Days whose lowest scaled SpO2 is below ``threshold``, beside that day's sleep."""
    low = spo2.where(F.col("min") < threshold).select(
        "subject_id", "date", F.col("min").alias("spo2_min"), F.col("avg").alias("spo2_avg")
    )
    night = sleep.select(
        "subject_id", "date", F.col("total").alias("sleep_total"), F.col("deep").alias("sleep_deep"),
        F.col("rem").alias("sleep_rem"),
    )
    return low.join(night, ["subject_id", "date"], "left")


# ---------------------------------------------------------------------------
# SQL statements of the same reports, for DuckDB; they extend the series CTEs.
# ---------------------------------------------------------------------------

_BASE = "WITH " + INGEST_CTES_SQL + SERIES_CTES_SQL


def _since(as_of: str, days: int) -> str:
    return f"(DATE '{as_of}' - INTERVAL {days} DAY)"


REPORT_CTES_SQL = """,
latest_reading AS (
  SELECT subject_id, metric, arg_max(date, (start_date, v)) AS date, arg_max(v, (start_date, v)) AS value FROM (
    SELECT subject_id, 'vo2_max' AS metric, date, start_date, v FROM dashboard_vo2
    UNION ALL SELECT subject_id, 'body_fat', date, start_date, v FROM dashboard_bodyfat) GROUP BY 1, 2),
recent_exercise_avg AS (
  SELECT subject_id, round_even(avg(v), 0) AS avg_v FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY date DESC) AS rn FROM dashboard_exercise)
  WHERE rn <= 4 GROUP BY 1)
"""


def sleep_nights_sql(as_of: str = "2024-12-31", days: int = 30) -> str:
    return _BASE + f""" SELECT subject_id, date, total, deep, rem, total - deep - rem AS light FROM dashboard_sleep
WHERE date >= {_since(as_of, days)} AND total > 0.5"""


def health_summary_cte_sql(as_of: str = "2024-12-31", days: int = 30) -> str:
    metrics = [("daily_steps", "steps"), ("sleep_hours", "sleep"), ("deep_sleep_hours", "deep"),
               ("rem_sleep_hours", "rem"), ("resting_hr_bpm", "hr"), ("hrv_ms", "hrv"), ("spo2_min_pct", "spo2_min")]
    means = ", ".join(f"round_even(avg({c}), 1) AS {m}" for m, c in metrics)
    rows = " UNION ALL ".join(
        f"SELECT subject_id, data_points, '{m}' AS metric, CAST({m} AS DOUBLE) AS value, "
        f"CAST({t} AS DOUBLE) AS target, {str(lower).lower()} AS lower_is_better FROM wide"
        for m, t, lower in codes.SCORECARD_TARGETS
    )
    return REPORT_CTES_SQL + f""",
means AS (SELECT subject_id, count(*) AS data_points, {means} FROM dashboard_scorecard
  WHERE date >= {_since(as_of, days)} GROUP BY 1),
wide AS (SELECT m.*, (SELECT value FROM latest_reading l WHERE l.subject_id = m.subject_id AND metric = 'vo2_max')
    AS vo2_max,
  (SELECT value FROM latest_reading l WHERE l.subject_id = m.subject_id AND metric = 'body_fat') AS body_fat_pct,
  e.avg_v AS exercise_min_per_week
  FROM means m LEFT JOIN recent_exercise_avg e USING (subject_id)),
health_summary AS (SELECT subject_id, CAST({days} AS INTEGER) AS period_days, data_points, metric, value, target,
  lower_is_better FROM ({rows}))
"""


LATEST_READING_SQL = _BASE + REPORT_CTES_SQL + " SELECT subject_id, metric, date, value FROM latest_reading"
RECENT_EXERCISE_AVG_SQL = _BASE + REPORT_CTES_SQL + " SELECT subject_id, avg_v FROM recent_exercise_avg"
HEALTH_SUMMARY_SQL = _BASE + health_summary_cte_sql() + " SELECT * FROM health_summary"
TARGET_ATTAINMENT_SQL = _BASE + health_summary_cte_sql() + """ SELECT subject_id, metric, value, target,
  lower_is_better, CASE WHEN value IS NOT NULL THEN value / target END AS ratio,
  CASE WHEN value IS NULL THEN NULL WHEN lower_is_better THEN value <= target ELSE value >= target END AS met
FROM health_summary"""


def sleep_analysis_sql(as_of: str = "2024-12-31", days: int = 30) -> str:
    return _BASE + f""" SELECT subject_id, CAST({days} AS INTEGER) AS period_days, count(*) AS nights_recorded,
  round_even(avg(total), 2) AS total_hours, round_even(avg(deep), 2) AS deep_hours,
  round_even(avg(rem), 2) AS rem_hours, 7.5 AS target_hours
FROM dashboard_sleep WHERE date >= {_since(as_of, days)} AND total > 0.5 GROUP BY 1"""


def cardio_trends_sql(as_of: str = "2024-12-31", days: int = 90) -> str:
    since = _since(as_of, days)
    return _BASE + f"""
SELECT subject_id, 'vo2_max' AS metric, date AS d, v, CAST(NULL AS DOUBLE) AS r7, CAST(NULL AS DOUBLE) AS r30,
  40.0 AS target, 35.0 AS first_year_target, false AS lower_is_better FROM dashboard_vo2 WHERE date >= {since}
UNION ALL SELECT subject_id, 'resting_hr', date, v, NULL, NULL, 65.0, NULL, true FROM dashboard_rhr
  WHERE date >= {since}
UNION ALL SELECT subject_id, 'hrv', date, v, r7, r30, 50.0, NULL, false FROM dashboard_hrv WHERE date >= {since}"""


def body_composition_sql(as_of: str = "2024-12-31", days: int = 90) -> str:
    since = _since(as_of, days)
    return _BASE + f"""
SELECT subject_id, 'body_fat_pct' AS metric, date AS d, v, 25.0 AS target, true AS lower_is_better
FROM dashboard_bodyfat WHERE date >= {since}
UNION ALL SELECT subject_id, 'weight_lbs', date, v, NULL, NULL FROM dashboard_weight WHERE date >= {since}"""


def spo2_desaturation_days_sql(threshold: float = 90.0) -> str:
    return _BASE + f"""
SELECT o.subject_id, o.date, o.min AS spo2_min, o.avg AS spo2_avg, s.total AS sleep_total, s.deep AS sleep_deep,
  s.rem AS sleep_rem
FROM dashboard_spo2 o LEFT JOIN dashboard_sleep s USING (subject_id, date) WHERE o.min < {threshold}"""


SLEEP_NIGHTS_SQL = sleep_nights_sql()
SLEEP_ANALYSIS_SQL = sleep_analysis_sql()
CARDIO_TRENDS_SQL = cardio_trends_sql()
BODY_COMPOSITION_SQL = body_composition_sql()
SPO2_DESATURATION_DAYS_SQL = spo2_desaturation_days_sql()
