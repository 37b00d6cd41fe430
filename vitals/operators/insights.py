"""Dashboard analytics over the derived series: snapshots, trend statistics and distributions.

Each function takes finished series (see ``series``) and returns one small table
per person.  Windows are partitioned by person and run over daily rows or
readings, so a frame never spans more than one person's history; where only
the newest values matter, ``row_number`` filters let Spark keep just that many
rows per group before sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals import codes
from vitals.functions import utc_date
from vitals.operators.records import INGEST_CTES_SQL
from vitals.operators import series as S
from vitals.operators.reports import lookback
from vitals.operators.series import SERIES_CTES_SQL



def _points(df: DataFrame, name: str, value: Column | str, name_col: str = "metric") -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    start = F.col("start_date") if "start_date" in df.columns else F.lit(None).cast("timestamp")
    return df.select("subject_id", F.lit(name).alias(name_col), "date", start.alias("start_date"), v.alias("v"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def snapshot_points(wide: DataFrame) -> DataFrame:
    """Seven daily scorecard values and two kinds of readings in long form."""
    c = F.col
    night = c("n_sleep") > 0
    long_night = night & (c("sleep") > 0.5)
    return S.daily_long(wide, {
        "daily_steps": (S.in_scorecard(), c("steps")),
        "sleep_hours": (long_night, c("sleep")),
        "deep_sleep_hours": (long_night, c("deep")),
        "rem_sleep_hours": (long_night, c("rem")),
        "resting_hr_bpm": (c("hr").isNotNull(), c("hr")),
        "hrv_ms": (c("hrv").isNotNull(), c("hrv")),
        "spo2_min_pct": (c("spo2_min").isNotNull(), c("spo2_min")),
        "vo2_max": (c("reading") == "vo2_max", c("v")),
        "body_fat_pct": (c("reading") == "body_fat", c("v")),
    })


def metric_snapshot(points: DataFrame, exercise: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Latest positive value, means of the last 7 and 30 values, and the last 90 values per metric.

    ``points`` is ``snapshot_points`` of the wide daily frame with readings.  Only the
    90 newest values per person and metric are kept before collecting, so the
    collected list is bounded whatever the history length.
    """
    long = _union([
        points.withColumnRenamed("name", "metric").select("subject_id", "metric", "date", "start_date", "v"),
        _points(exercise, "exercise_min_per_week", "v"),
    ])
    kept = lookback(long, as_of, days).where(F.col("v").isNotNull() & (F.col("v") > 0))
    w = Window.partitionBy("subject_id", "metric").orderBy(
        F.col("date").desc(), F.col("start_date").desc(), F.col("v").desc()
    )
    newest = kept.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 90)
    return newest.groupBy("subject_id", "metric").agg(
        F.min_by("v", "rn").alias("current"),
        F.avg(F.when(F.col("rn") <= 7, F.col("v"))).alias("avg7"),
        F.avg(F.when(F.col("rn") <= 30, F.col("v"))).alias("avg30"),
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("rn"), F.col("v"))), asc=False), lambda x: x["v"]
        ).alias("recent"),
    )


def _stats(points: DataFrame, key: str) -> DataFrame:
    """n, min, max, mean and last value (by date, start, value) per person and series; two points at least."""
    return (
        points.where(F.col("v").isNotNull())
        .groupBy("subject_id", key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("v").alias("min_v"),
            F.max("v").alias("max_v"),
            F.avg("v").alias("mean_v"),
            F.max_by("v", F.struct("date", "start_date", "v")).alias("last_v"),
        )
        .where(F.col("n") >= 2)
    )


def trend_points(wide_rolling: DataFrame) -> DataFrame:
    """The eight series of the trend statistics in long form (rolling means already taken)."""
    c = F.col
    hrv_value = F.when(c("hrv_r30").isNull() | (c("hrv_r30") == 0), c("hrv")).otherwise(c("hrv_r30"))
    return S.daily_long(wide_rolling, {
        "steps": (c("steps").isNotNull(), c("steps_r30")),
        "sleep": ((c("n_sleep") > 0) & (c("sleep") > 0.5), c("sleep")),
        "resting_hr": (c("hr").isNotNull(), c("hr")),
        "hrv": (c("hrv").isNotNull(), hrv_value),
        "spo2_min": (c("spo2_min").isNotNull(), c("spo2_min")),
        "respiratory_rate": (c("respiratory_rate").isNotNull(), c("respiratory_rate")),
        "body_fat": (c("reading") == "body_fat", c("v")),
        "weight": (c("reading") == "body_mass", c("v")),
    })


def trend_stats(points: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Min, max, mean and last value of eight series over the lookback (rolling means taken first)."""
    return _stats(lookback(points.withColumnRenamed("name", "series"), as_of, days), "series")


def gait_daily_points(wide: DataFrame) -> DataFrame:
    c = F.col
    return S.daily_long(wide, {
        "walking_speed": (c("walking_speed").isNotNull(), c("walking_speed")),
        "walking_asymmetry": (c("walking_asymmetry").isNotNull(), c("walking_asymmetry")),
        "daily_steps": (c("steps").isNotNull(), c("steps")),
    })


def gait_stats(daily_points: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """The same statistics for walking speed, walking asymmetry and unsmoothed daily steps, with targets."""
    stats = _stats(lookback(daily_points.withColumnRenamed("name", "series"), as_of, days), "series")
    s = F.col("series")
    return stats.select(
        "*",
        F.when(s == "walking_speed", F.lit(codes.WALKING_SPEED_TARGET))
        .when(s == "walking_asymmetry", F.lit(codes.WALKING_ASYMMETRY_TARGET))
        .otherwise(F.lit(10000.0)).alias("target"),
        (s == "walking_asymmetry").alias("lower_is_better"),
    )


def rhr_hrv_pairs(rhr: DataFrame, hrv: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Same-day resting HR and HRV pairs with a recency weight from 0.15 (first) to 0.8 (last)."""
    pairs = (
        lookback(rhr, as_of, days).select("subject_id", "date", F.col("v").alias("rhr"))
        .join(hrv.select("subject_id", "date", F.col("v").alias("hrv")), ["subject_id", "date"])
        .where((F.col("rhr") > 0) & (F.col("hrv") > 0))
    )
    w = Window.partitionBy("subject_id")
    d = F.unix_date("date")
    first, last = F.min(d).over(w), F.max(d).over(w)
    return (
        pairs.withColumn("n", F.count(F.lit(1)).over(w))
        .where(F.col("n") >= 3)
        .select(
            "subject_id", "date", "rhr", "hrv",
            (F.lit(0.15) + F.lit(0.65) * (d - first) / (last - first)).alias("recency"),
        )
    )


def sleep_nights_year(sleep: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Nights over half an hour with NULL stages as 0 and light sleep floored at 0; two nights at least."""
    nights = lookback(sleep, as_of, days).where(F.col("total") > 0.5).select(
        "subject_id", "date", "total",
        F.coalesce("deep", F.lit(0.0)).alias("deep"),
        F.coalesce("rem", F.lit(0.0)).alias("rem"),
    )
    nights = nights.withColumn("light", F.greatest(F.lit(0.0), F.col("total") - F.col("deep") - F.col("rem")))
    return nights.withColumn("nights", F.count(F.lit(1)).over(Window.partitionBy("subject_id"))).where(
        F.col("nights") >= 2
    )


def sleep_stage_pct_rolling(sleep: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Per night, 7-night rolling means of deep, REM and light percentages of total sleep."""
    nights = sleep_nights_year(sleep, as_of, days)
    w = Window.partitionBy("subject_id").orderBy("date").rowsBetween(-6, 0)
    pct = {s: F.col(s) / F.col("total") * 100 for s in ("deep", "rem", "light")}
    return nights.select(
        "subject_id", "date", *[F.avg(p).over(w).alias(f"{s}_pct") for s, p in pct.items()]
    )


def sleep_period_averages(sleep: DataFrame, as_of: str, days: int = 365) -> DataFrame:
    """Mean total, deep and REM hours and mean deep and REM percentages (a mean of ratios)."""
    nights = sleep_nights_year(sleep, as_of, days)
    return nights.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("nights"),
        F.avg("total").alias("avg_total"),
        F.avg("deep").alias("avg_deep"),
        F.avg("rem").alias("avg_rem"),
        F.avg(F.col("deep") / F.col("total") * 100).alias("avg_deep_pct"),
        F.avg(F.col("rem") / F.col("total") * 100).alias("avg_rem_pct"),
    )


def vo2_year_end_projection(vo2: DataFrame, as_of: str) -> DataFrame:
    """Least-squares VO2 max line over all readings, read at 31 December of ``as_of``'s year."""
    x = F.unix_date("date").cast("double")
    year_end = F.unix_date(F.make_date(F.year(F.lit(as_of).cast("date")), F.lit(12), F.lit(31))).cast("double")
    fit = vo2.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("date").alias("dates"),
        F.regr_slope(F.col("v"), x).alias("slope_per_day"),
        F.regr_intercept(F.col("v"), x).alias("intercept"),
    )
    return fit.where(F.col("dates") >= 2).select(
        "subject_id", "n_points", "slope_per_day",
        (F.col("intercept") + F.col("slope_per_day") * year_end).alias("projected"),
    )


def walking_speed_histogram(speed: DataFrame, width: float = 0.25) -> DataFrame:
    """Days per person in fixed-width bins of daily mean walking speed."""
    bin_start = F.floor(F.col("v") / width) * width
    return speed.where(F.col("v").isNotNull()).groupBy("subject_id", bin_start.cast("double").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n")
    )


def steps_speed_correlation(samples: DataFrame) -> DataFrame:
    """Pearson correlation of same-day step totals and mean walking speed; three pairs at least.

    Both daily values come from one conditional aggregation over the samples, so
    pairing needs no join.  A constant series gives NULL, not an error.
    """
    t, k = F.col("table_name"), F.col("kind")
    daily = (
        samples.where((t == "step_counts") | ((t == "walking_metrics") & (k == "speed")))
        .groupBy("subject_id", utc_date("start_date").alias("date"))
        .agg(
            F.sum(F.when(t == "step_counts", F.col("value"))).alias("steps"),
            F.avg(F.when(t == "walking_metrics", F.col("value"))).alias("speed"),
            F.count_if(t == "step_counts").alias("n_steps"),
            F.count_if(t == "walking_metrics").alias("n_speed"),
        )
        .where((F.col("n_steps") > 0) & (F.col("n_speed") > 0))
    )
    agg = daily.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_samp("steps", "speed").alias("cov"),
        F.stddev_samp("steps").alias("sx"),
        F.stddev_samp("speed").alias("sy"),
    )
    return agg.where(F.col("n_pairs") >= 3).select(
        "subject_id", "n_pairs",
        F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy"))).alias("r"),
    )


def sleep_timing(samples: DataFrame) -> DataFrame:
    """Bedtime and wake consistency from noon-to-noon nights (UTC), in minutes after noon."""
    seg = samples.where(F.col("table_name") == "sleep_sessions").select(
        "subject_id", "start_date", "end_date",
        utc_date(F.col("start_date") - F.expr("INTERVAL 12 HOURS")).alias("night"),
    )
    noon_seconds = F.unix_date("night").cast("long") * 86400 + 43200
    nights = seg.groupBy("subject_id", "night").agg(
        F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end")
    ).select(
        "subject_id",
        ((F.unix_seconds("first_start") - noon_seconds) / 60.0).alias("bedtime"),
        ((F.unix_seconds("last_end") - noon_seconds) / 60.0).alias("wake"),
    )
    return nights.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("nights"),
        F.avg("bedtime").alias("bedtime_mean"),
        F.stddev_samp("bedtime").alias("bedtime_sd"),
        F.avg("wake").alias("wake_mean"),
        F.stddev_samp("wake").alias("wake_sd"),
    ).select(
        "subject_id", "nights", "bedtime_mean",
        F.when(F.col("nights") >= 2, F.col("bedtime_sd")).alias("bedtime_sd"),
        "wake_mean",
        F.when(F.col("nights") >= 2, F.col("wake_sd")).alias("wake_sd"),
    )


def steps_monthly(daily_steps: DataFrame) -> DataFrame:
    """Monthly mean and median of daily step totals (days without rows are not zeros)."""
    return daily_steps.groupBy("subject_id", F.trunc("date", "month").alias("month")).agg(
        F.avg("total_steps").alias("avg"), F.median("total_steps").alias("med")
    )


# ---------------------------------------------------------------------------
# SQL statements of the same analytics, for DuckDB; they extend the series CTEs.
# ---------------------------------------------------------------------------

_BASE = "WITH " + INGEST_CTES_SQL + SERIES_CTES_SQL


def _since(as_of: str, days: int) -> str:
    return f"(DATE '{as_of}' - INTERVAL {days} DAY)"


def metric_snapshot_sql(as_of: str = "2024-12-31", days: int = 365) -> str:
    return _BASE + f""",
pts AS (
  SELECT subject_id, 'daily_steps' AS metric, date, NULL::TIMESTAMPTZ AS start_date, steps AS v FROM dashboard_scorecard
  UNION ALL SELECT subject_id, 'sleep_hours', date, NULL, total FROM dashboard_sleep WHERE total > 0.5
  UNION ALL SELECT subject_id, 'deep_sleep_hours', date, NULL, deep FROM dashboard_sleep WHERE total > 0.5
  UNION ALL SELECT subject_id, 'rem_sleep_hours', date, NULL, rem FROM dashboard_sleep WHERE total > 0.5
  UNION ALL SELECT subject_id, 'resting_hr_bpm', date, NULL, v FROM dashboard_rhr
  UNION ALL SELECT subject_id, 'hrv_ms', date, NULL, v FROM dashboard_hrv
  UNION ALL SELECT subject_id, 'spo2_min_pct', date, NULL, min FROM dashboard_spo2
  UNION ALL SELECT subject_id, 'vo2_max', date, start_date, v FROM dashboard_vo2
  UNION ALL SELECT subject_id, 'body_fat_pct', date, start_date, v FROM dashboard_bodyfat
  UNION ALL SELECT subject_id, 'exercise_min_per_week', date, NULL, v FROM dashboard_exercise),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subject_id, metric
    ORDER BY date DESC, start_date DESC NULLS LAST, v DESC) AS rn
  FROM pts WHERE date >= {_since(as_of, days)} AND v IS NOT NULL AND v > 0)
SELECT subject_id, metric, arg_min(v, rn) AS current, avg(v) FILTER (WHERE rn <= 7) AS avg7,
  avg(v) FILTER (WHERE rn <= 30) AS avg30, list(v ORDER BY rn DESC) FILTER (WHERE rn <= 90) AS recent
FROM ranked GROUP BY 1, 2"""


def _stats_sql(pts: str, key: str, extra: str = "") -> str:
    return f"""SELECT subject_id, {key}, count(*) AS n, min(v) AS min_v, max(v) AS max_v, avg(v) AS mean_v,
  arg_max(v, (date, start_date, v)) AS last_v {extra}
FROM ({pts}) WHERE v IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""


def trend_stats_sql(as_of: str = "2024-12-31", days: int = 365) -> str:
    pts = f"""SELECT * FROM (
  SELECT subject_id, 'steps' AS series, date, NULL::TIMESTAMPTZ AS start_date, r30 AS v FROM dashboard_steps
  UNION ALL SELECT subject_id, 'sleep', date, NULL, total FROM dashboard_sleep WHERE total > 0.5
  UNION ALL SELECT subject_id, 'resting_hr', date, NULL, v FROM dashboard_rhr
  UNION ALL SELECT subject_id, 'hrv', date, NULL, CASE WHEN r30 IS NULL OR r30 = 0 THEN v ELSE r30 END FROM dashboard_hrv
  UNION ALL SELECT subject_id, 'spo2_min', date, NULL, min FROM dashboard_spo2
  UNION ALL SELECT subject_id, 'body_fat', date, start_date, v FROM dashboard_bodyfat
  UNION ALL SELECT subject_id, 'weight', date, start_date, v FROM dashboard_weight
  UNION ALL SELECT subject_id, 'respiratory_rate', date, NULL, v FROM dashboard_respiratory_rate)
  WHERE date >= {_since(as_of, days)}"""
    return _BASE + " " + _stats_sql(pts, "series")


def gait_stats_sql(as_of: str = "2024-12-31", days: int = 365) -> str:
    pts = f"""SELECT * FROM (
  SELECT subject_id, 'walking_speed' AS series, date, NULL::TIMESTAMPTZ AS start_date, v FROM dashboard_walking_speed
  UNION ALL SELECT subject_id, 'walking_asymmetry', date, NULL, v FROM dashboard_walking_asymmetry
  UNION ALL SELECT subject_id, 'daily_steps', date, NULL, total_steps FROM dashboard_steps)
  WHERE date >= {_since(as_of, days)}"""
    extra = """, CASE series WHEN 'walking_speed' THEN 3.0 WHEN 'walking_asymmetry' THEN 10.0 ELSE 10000.0 END
  AS target, series = 'walking_asymmetry' AS lower_is_better"""
    return _BASE + " " + _stats_sql(pts, "series", extra)


def rhr_hrv_pairs_sql(as_of: str = "2024-12-31", days: int = 365) -> str:
    return _BASE + f""",
p AS (SELECT r.subject_id, r.date, r.v AS rhr, h.v AS hrv FROM dashboard_rhr r JOIN dashboard_hrv h USING (subject_id, date)
  WHERE r.date >= {_since(as_of, days)} AND r.v > 0 AND h.v > 0),
q AS (SELECT *, count(*) OVER w AS n, min(date) OVER w AS f, max(date) OVER w AS l FROM p
  WINDOW w AS (PARTITION BY subject_id))
SELECT subject_id, date, rhr, hrv, 0.15 + 0.65 * (date - f) / (l - f) AS recency FROM q WHERE n >= 3"""


def _nights_sql(as_of: str, days: int) -> str:
    return f""",
n0 AS (SELECT subject_id, date, total, coalesce(deep, 0) AS deep, coalesce(rem, 0) AS rem FROM dashboard_sleep
  WHERE date >= {_since(as_of, days)} AND total > 0.5),
nights AS (SELECT *, greatest(0, total - deep - rem) AS light, count(*) OVER (PARTITION BY subject_id) AS cnt FROM n0)
"""


def sleep_stage_pct_rolling_sql(as_of: str = "2024-12-31", days: int = 365) -> str:
    w = "OVER (PARTITION BY subject_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return _BASE + _nights_sql(as_of, days) + f"""
SELECT subject_id, date, avg(deep / total * 100) {w} AS deep_pct, avg(rem / total * 100) {w} AS rem_pct,
  avg(light / total * 100) {w} AS light_pct FROM nights WHERE cnt >= 2"""


def sleep_period_averages_sql(as_of: str = "2024-12-31", days: int = 365) -> str:
    return _BASE + _nights_sql(as_of, days) + """
SELECT subject_id, count(*) AS nights, avg(total) AS avg_total, avg(deep) AS avg_deep, avg(rem) AS avg_rem,
  avg(deep / total * 100) AS avg_deep_pct, avg(rem / total * 100) AS avg_rem_pct
FROM nights WHERE cnt >= 2 GROUP BY 1"""


def vo2_year_end_projection_sql(as_of: str = "2024-12-31") -> str:
    x = "CAST(date - DATE '1970-01-01' AS DOUBLE)"
    ye = f"CAST(make_date(year(DATE '{as_of}'), 12, 31) - DATE '1970-01-01' AS DOUBLE)"
    return _BASE + f"""
SELECT subject_id, count(*) AS n_points, regr_slope(v, {x}) AS slope_per_day,
  regr_intercept(v, {x}) + regr_slope(v, {x}) * {ye} AS projected
FROM dashboard_vo2 GROUP BY 1 HAVING count(DISTINCT date) >= 2"""


def walking_speed_histogram_sql(width: float = 0.25) -> str:
    return _BASE + f"""
SELECT subject_id, CAST(floor(v / {width}) * {width} AS DOUBLE) AS bin_start, count(*) AS n
FROM dashboard_walking_speed WHERE v IS NOT NULL GROUP BY 1, 2"""


STEPS_SPEED_CORRELATION_SQL = _BASE + """,
p AS (SELECT d.subject_id, d.total_steps AS x, w.v AS y FROM daily_steps d JOIN dashboard_walking_speed w
  USING (subject_id, date)),
a AS (SELECT subject_id, count(*) AS n_pairs, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy
  FROM p GROUP BY 1)
SELECT subject_id, n_pairs, CASE WHEN sx > 0 AND sy > 0 THEN c / (sx * sy) END AS r FROM a WHERE n_pairs >= 3"""

SLEEP_TIMING_SQL = _BASE + """,
seg AS (SELECT subject_id, start_date, end_date,
  CAST(timezone('UTC', start_date - INTERVAL 12 HOUR) AS DATE) AS night FROM s WHERE table_name = 'sleep_sessions'),
n AS (SELECT subject_id, night,
  (epoch(min(start_date)) - (epoch(CAST(night AS TIMESTAMP)) + 43200)) / 60.0 AS bedtime,
  (epoch(max(end_date)) - (epoch(CAST(night AS TIMESTAMP)) + 43200)) / 60.0 AS wake
  FROM seg GROUP BY 1, 2)
SELECT subject_id, count(*) AS nights, avg(bedtime) AS bedtime_mean, stddev_samp(bedtime) AS bedtime_sd,
  avg(wake) AS wake_mean, stddev_samp(wake) AS wake_sd FROM n GROUP BY 1"""

STEPS_MONTHLY_SQL = _BASE + """
SELECT subject_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(total_steps) AS avg,
  median(total_steps) AS med FROM daily_steps GROUP BY 1, 2"""

METRIC_SNAPSHOT_SQL = metric_snapshot_sql()
TREND_STATS_SQL = trend_stats_sql()
GAIT_STATS_SQL = gait_stats_sql()
RHR_HRV_PAIRS_SQL = rhr_hrv_pairs_sql()
SLEEP_STAGE_PCT_ROLLING_SQL = sleep_stage_pct_rolling_sql()
SLEEP_PERIOD_AVERAGES_SQL = sleep_period_averages_sql()
VO2_YEAR_END_PROJECTION_SQL = vo2_year_end_projection_sql()
WALKING_SPEED_HISTOGRAM_SQL = walking_speed_histogram_sql()
