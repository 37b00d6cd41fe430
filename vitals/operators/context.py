"""Measurements set against a person's own days before: unusual readings, and what surrounded a blood draw.

Both look back over calendar days, so a day without data adds nothing and no older day takes its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitals.functions import utc_date
from vitals.operators.labs import LABS_CTE_SQL
from vitals.operators.series import SERIES_SQL

#: Series with a personal baseline: the table of each, and how its samples of a day become one value.
BASELINE_SERIES = {
    "resting_hr": ("resting_heart_rate", "min"),
    "hrv": ("hrv_samples", "avg"),
    "respiratory_rate": ("respiratory_rate", "avg"),
}
BASELINE_TABLES = [table for table, _ in BASELINE_SERIES.values()]
MIN_BASELINE_DAYS = 5
CONTEXT_COLUMNS = ["steps", "sleep", "hr", "hrv"]


def baseline_deviation(samples: DataFrame, days: int = 30) -> DataFrame:
    """How far each day's resting heart rate, HRV and respiratory rate are from the person's last ``days`` days.

    ``deviation`` is in sample standard deviations of the baseline, which doesn't include the day itself.  It is
    NULL with fewer than five baseline days or when all of them have the same value.
    """
    metric, value = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, (table, daily) in BASELINE_SERIES.items():
        own = F.col("table_name") == table
        metric = F.when(own, name).otherwise(metric)
        value = F.when(F.col("metric") == name, F.col(daily)).otherwise(value)
    points = (
        samples.where(F.col("table_name").isin(BASELINE_TABLES))
        .groupBy("subject_id", metric.alias("metric"), utc_date("start_date").alias("date"))
        .agg(F.min("value").alias("min"), F.avg("value").alias("avg"))
        .select("subject_id", "metric", "date", value.alias("value"))
    )
    before = Window.partitionBy("subject_id", "metric").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    count, mean = F.count(F.lit(1)).over(before), F.avg("value").over(before)
    varied = (count >= MIN_BASELINE_DAYS) & (F.min("value").over(before) < F.max("value").over(before))
    return points.select(
        "*", count.alias("baseline_days"), mean.alias("baseline_mean"),
        F.when(varied, (F.col("value") - mean) / F.stddev_samp("value").over(before)).alias("deviation"),
    )


def labs_in_context(labs: DataFrame, scorecard: DataFrame, days: int = 30) -> DataFrame:
    """Each lab result beside the person's mean steps, sleep, heart rate and HRV of the ``days`` days before it.

    Results and days meet by person and date, so no result is compared with a person's whole history.  Results
    without health data stay, with ``data_points`` 0.
    """
    draws = labs.select("subject_id", F.col("date").alias("drawn")).distinct()
    wanted = draws.withColumn("date", F.explode(F.sequence(F.date_sub("drawn", days), F.date_sub("drawn", 1))))
    context = (
        wanted.join(scorecard, ["subject_id", "date"])
        .groupBy("subject_id", F.col("drawn").alias("date"))
        .agg(F.count(F.lit(1)).alias("data_points"), *[F.avg(c).alias(c) for c in CONTEXT_COLUMNS])
    )
    return labs.join(context, ["subject_id", "date"], "left").select(
        "subject_id", "upload_id", "date", "test", "value", "unit",
        F.coalesce("data_points", F.lit(0)).alias("data_points"), *CONTEXT_COLUMNS,
    )


BASELINE_DEVIATION_SQL = f"""WITH p AS (
  SELECT subject_id, 'resting_hr' AS metric, date, v AS value FROM ({SERIES_SQL["dashboard_rhr"]})
  UNION ALL SELECT subject_id, 'hrv', date, v FROM ({SERIES_SQL["dashboard_hrv"]})
  UNION ALL SELECT subject_id, 'respiratory_rate', date, v FROM ({SERIES_SQL["dashboard_respiratory_rate"]})
)
SELECT a.subject_id, a.metric, a.date, a.value, count(b.value) AS baseline_days, avg(b.value) AS baseline_mean,
  CASE WHEN count(b.value) >= 5 AND min(b.value) < max(b.value) THEN (a.value - avg(b.value)) / stddev_samp(b.value) END AS deviation
FROM p a LEFT JOIN p b ON a.subject_id = b.subject_id AND a.metric = b.metric AND b.date BETWEEN a.date - 30 AND a.date - 1
GROUP BY a.subject_id, a.metric, a.date, a.value"""

LABS_IN_CONTEXT_SQL = "WITH " + LABS_CTE_SQL + f""", card AS ({SERIES_SQL["dashboard_scorecard"]}), numbered AS (
  SELECT row_number() OVER () AS id, * FROM labs
)
SELECT l.subject_id, upload_id, l.date, test, value, unit, count(c.date) AS data_points,
  avg(c.steps) AS steps, avg(c.sleep) AS sleep, avg(c.hr) AS hr, avg(c.hrv) AS hrv
FROM numbered l LEFT JOIN card c ON c.subject_id = l.subject_id AND c.date BETWEEN l.date - 30 AND l.date - 1
GROUP BY id, l.subject_id, upload_id, l.date, test, value, unit"""
