"""Daily, weekly and per-reading series derived from the stored tables.

Inputs are the stored sample table (long form: ``subject_id, export_id,
table_name, kind, source_name, source_version, unit, value, start_date,
end_date, creation_date``), the typed workouts and the typed activity summaries.
Every series is keyed by ``subject_id``.  A day is the UTC calendar date of a
sample's start, or its date in the reporting zone ``tz`` when one is given; a
whole interval belongs to its start day.

Plan shape: each daily series is one ``groupBy(subject_id, date)`` whose partial
aggregation runs before the shuffle, so one very active person sends only one
row per day and task.  Rolling means are row frames over a person's daily rows,
which are bounded by the number of days of history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals import codes
from vitals.functions import local_date, seconds_between, utc_date, week_start
from vitals.operators.records import INGEST_CTES_SQL


def _table(samples: DataFrame, table: str, kind: str | None = None) -> DataFrame:
    out = samples.where(F.col("table_name") == table)
    if kind is not None:
        out = out.where(F.col("kind") == kind)
    return out


def day_of(ts: Column | str, tz: str | None = None) -> Column:
    """The reporting day of an instant: its UTC date, or its date in the IANA zone ``tz``."""
    return utc_date(ts) if tz in (None, "UTC") else local_date(ts, tz)


def _daily(samples: DataFrame, *aggs: Column, tz: str | None = None) -> DataFrame:
    return samples.groupBy("subject_id", day_of("start_date", tz).alias("date")).agg(*aggs)


def _rolling(df: DataFrame, col: str, rows: int, order: str = "date") -> Column:
    w = Window.partitionBy("subject_id").orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return F.avg(col).over(w)


# -- daily series ------------------------------------------------------------


def daily_steps(samples: DataFrame, tz: str | None = None) -> DataFrame:
    """Daily step total per person, over all sources and repeats."""
    return _daily(_table(samples, "step_counts"), F.sum("value").alias("total_steps"), tz=tz)


def local_day_steps(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Daily step totals with days cut in each person's home time zone (UTC when unknown).

    Samples are first summed per person and 15-minute UTC slot.  Every zone
    offset and daylight-time change falls on a 15-minute boundary, so a slot never
    straddles two local days; the slot sums are what crosses the shuffle and the
    join with the person table, not the raw samples.
    """
    slot_seconds = 900
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("start_date") / slot_seconds) * slot_seconds)
    slots = (
        _table(samples, "step_counts")
        .groupBy("subject_id", slot.alias("slot"))
        .agg(F.sum("value").alias("steps"))
    )
    # One zone per person; should a person be listed twice, the smallest zone name is used.
    zones = subjects.groupBy("subject_id").agg(F.min("time_zone").alias("time_zone"))
    joined = slots.join(zones, "subject_id", "left")
    zone = F.coalesce(F.col("time_zone"), F.lit("UTC"))
    return joined.groupBy("subject_id", local_date("slot", zone).alias("date")).agg(
        F.sum("steps").alias("total_steps")
    )


def daily_heart_rate(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return _daily(
        _table(samples, "heart_rate_samples"),
        F.min("value").alias("min_bpm"),
        F.avg("value").alias("avg_bpm"),
        F.max("value").alias("max_bpm"),
        F.count(F.lit(1)).alias("sample_count"),
        tz=tz,
    )


def hrv_trends(samples: DataFrame, tz: str | None = None) -> DataFrame:
    """Daily mean HRV with means of the last 7 and 30 daily rows (rows, not calendar days)."""
    daily = _daily(_table(samples, "hrv_samples"), F.avg("value").alias("daily_avg_ms"), tz=tz)
    return daily.select(
        "subject_id",
        "date",
        "daily_avg_ms",
        _rolling(daily, "daily_avg_ms", 7).alias("rolling_7d"),
        _rolling(daily, "daily_avg_ms", 30).alias("rolling_30d"),
    )


def _segments(samples: DataFrame) -> DataFrame:
    return _table(samples, "sleep_sessions").select(
        "subject_id",
        F.col("kind").alias("stage"),
        "start_date",
        "end_date",
        seconds_between("start_date", "end_date").alias("seconds"),
    )


def sleep_sessions_summary(samples: DataFrame, tz: str | None = None) -> DataFrame:
    """Per person and start day of sleep segments: first start, last end and stage seconds.

    Segments are not merged: overlaps add up and a night that crosses midnight
    gives two rows.  Only ``in_bed`` is left out of the sleep total.
    """
    seg = _segments(samples)
    stage = F.col("stage")
    return seg.groupBy("subject_id", day_of("start_date", tz).alias("night_of")).agg(
        F.min("start_date").alias("sleep_onset"),
        F.max("end_date").alias("wake_time"),
        F.sum(F.when(stage != "in_bed", F.col("seconds"))).alias("total_sleep_seconds"),
        F.sum(F.when(stage == "in_bed", F.col("seconds"))).alias("total_in_bed_seconds"),
        F.sum(F.when(stage == "deep", F.col("seconds"))).alias("deep_seconds"),
        F.sum(F.when(stage == "rem", F.col("seconds"))).alias("rem_seconds"),
    )


def daily_sleep(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return _segments(samples).groupBy("subject_id", day_of("start_date", tz).alias("date"), "stage").agg(
        F.sum("seconds").alias("total_seconds")
    )


def daily_energy(samples: DataFrame, tz: str | None = None) -> DataFrame:
    """Daily active and basal sums in one aggregation; a side without samples is NULL."""
    energy = samples.where(F.col("table_name").isin("active_energy", "basal_energy"))
    t = F.col("table_name")
    return _daily(
        energy,
        F.sum(F.when(t == "active_energy", F.col("value"))).alias("active_kcal"),
        F.sum(F.when(t == "basal_energy", F.col("value"))).alias("basal_kcal"),
        tz=tz,
    )


def daily_distance(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return _daily(
        _table(samples, "distance_walking_running"),
        F.sum("value").alias("total_distance"),
        F.min("unit").alias("unit"),
        tz=tz,
    )


def _readings(samples: DataFrame, table: str, kind: str | None = None, tz: str | None = None) -> DataFrame:
    """Individual readings with their day, start instant and value."""
    return _table(samples, table, kind).select(
        "subject_id", day_of("start_date", tz).alias("date"), "start_date", "unit", "value"
    )


def vo2_max_trend(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return _readings(samples, "vo2_max", tz=tz).select("subject_id", "date", F.col("value").alias("vo2_max"))


def body_composition_trend(samples: DataFrame, tz: str | None = None) -> DataFrame:
    """Each body reading with the mean of the last 7 readings of its measurement.

    Months are averaged on their own, so that one person's readings can be spread over tasks.  Only the six
    readings at either end of a month then meet, for the means that reach back into earlier months.
    """
    body = _table(samples, "body_measurements").select(
        "subject_id", day_of("start_date", tz).alias("date"), F.col("kind").alias("measurement"),
        "start_date", "value", F.date_trunc("month", "start_date").alias("month"),
    )
    in_month = Window.partitionBy("subject_id", "measurement", "month").orderBy("start_date", "value")
    placed = body.select(
        "*", F.row_number().over(in_month).alias("nth"), F.lead(F.lit(1), 6).over(in_month).isNull().alias("at_end"),
        F.avg("value").over(in_month.rowsBetween(-6, 0)).alias("rolling_7d_avg"),
    )
    across = Window.partitionBy("subject_id", "measurement").orderBy("start_date", "value", "nth").rowsBetween(-6, 0)
    at_start = placed.where("nth <= 6 OR at_end").withColumn("rolling_7d_avg", F.avg("value").over(across)).where("nth <= 6")
    return placed.where("nth > 6").unionAll(at_start).select("subject_id", "date", "measurement", "value", "rolling_7d_avg")


# -- dashboard series --------------------------------------------------------


def dashboard_steps(samples: DataFrame, tz: str | None = None) -> DataFrame:
    daily = daily_steps(samples, tz=tz)
    return daily.select(
        "subject_id",
        "date",
        "total_steps",
        _rolling(daily, "total_steps", 7).alias("r7"),
        _rolling(daily, "total_steps", 30).alias("r30"),
    )


def dashboard_sleep(samples: DataFrame, tz: str | None = None) -> DataFrame:
    s = sleep_sessions_summary(samples, tz=tz)
    return s.select(
        "subject_id",
        F.col("night_of").alias("date"),
        (F.col("total_sleep_seconds") / 3600.0).alias("total"),
        (F.col("deep_seconds") / 3600.0).alias("deep"),
        (F.col("rem_seconds") / 3600.0).alias("rem"),
    )


def dashboard_rhr(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return _daily(_table(samples, "resting_heart_rate"), F.min("value").alias("v"), tz=tz)


def dashboard_hrv(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return hrv_trends(samples, tz=tz).select(
        "subject_id", "date", F.col("daily_avg_ms").alias("v"), F.col("rolling_7d").alias("r7"),
        F.col("rolling_30d").alias("r30"),
    )


def dashboard_spo2(samples: DataFrame, tz: str | None = None) -> DataFrame:
    """Daily min and mean of oxygen saturation times 100, whatever the stored scale."""
    scaled = F.col("value") * 100
    return _daily(
        _table(samples, "oxygen_saturation"), F.min(scaled).alias("min"), F.avg(scaled).alias("avg"), tz=tz
    )


def vo2_readings(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return _readings(samples, "vo2_max", tz=tz).select("subject_id", "date", "start_date", F.col("value").alias("v"))


def dashboard_vo2(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return vo2_readings(samples, tz=tz).select("subject_id", "date", "v")


def bodyfat_readings(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return _readings(samples, "body_measurements", "body_fat", tz=tz).select(
        "subject_id", "date", "start_date", F.col("value").alias("v")
    )


def dashboard_bodyfat(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return bodyfat_readings(samples, tz=tz).select("subject_id", "date", "v")


def weight_readings(samples: DataFrame, tz: str | None = None) -> DataFrame:
    """Body-mass readings in pounds where the unit is exactly ``kg``; other units unchanged."""
    r = _readings(samples, "body_measurements", "body_mass", tz=tz)
    v = F.when(F.col("unit") == "kg", F.col("value") * codes.KG_TO_LB).otherwise(F.col("value"))
    return r.select("subject_id", "date", "start_date", v.alias("v"))


def dashboard_weight(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return weight_readings(samples, tz=tz).select("subject_id", "date", "v")


def dashboard_exercise(activity: DataFrame) -> DataFrame:
    """Weekly exercise minutes (Monday-dated) from daily activity summaries; an all-NULL week is NULL."""
    return activity.groupBy("subject_id", week_start("date").alias("date")).agg(
        F.sum("exercise_minutes").alias("v")
    )


def dashboard_hrzones(workouts: DataFrame, tz: str | None = None) -> DataFrame:
    """Weekly zone-2 and zone-4 estimates as fixed shares of workout duration / 60."""
    hours = F.col("duration") / 60
    return workouts.groupBy("subject_id", week_start(day_of("start_date", tz)).alias("date")).agg(
        F.sum(hours * 0.4).alias("z2"), F.sum(hours * 0.1).alias("z4")
    )


def workout_weekly_load(workouts: DataFrame, tz: str | None = None) -> DataFrame:
    """Workouts, minutes and energy per person, week (Monday-dated) and activity type; all-NULL sums are NULL."""
    return workouts.groupBy("subject_id", week_start(day_of("start_date", tz)).alias("date"), "workout_type").agg(
        F.count(F.lit(1)).alias("workouts"), F.sum("duration").alias("minutes"), F.sum("total_energy").alias("energy")
    )


def dashboard_scorecard(samples: DataFrame, tz: str | None = None) -> DataFrame:
    """One row per person and date present in any of the five scorecard series.

    Equivalent to full outer joins of the daily step, sleep, resting heart rate,
    HRV and SpO2 series on date, computed as one conditional aggregation so the
    samples cross a single shuffle.
    """
    src = samples.where(F.col("table_name").isin(SCORECARD_TABLES)).select(
        "subject_id",
        day_of("start_date", tz).alias("date"),
        "table_name",
        "kind",
        "value",
        F.when(F.col("table_name") == "sleep_sessions", seconds_between("start_date", "end_date")).alias("seconds"),
    )
    t, k = F.col("table_name"), F.col("kind")
    sleep = t == "sleep_sessions"
    return src.groupBy("subject_id", "date").agg(
        F.sum(F.when(t == "step_counts", F.col("value"))).alias("steps"),
        (F.sum(F.when(sleep & (k != "in_bed"), F.col("seconds"))) / 3600.0).alias("sleep"),
        (F.sum(F.when(sleep & (k == "deep"), F.col("seconds"))) / 3600.0).alias("deep"),
        (F.sum(F.when(sleep & (k == "rem"), F.col("seconds"))) / 3600.0).alias("rem"),
        F.min(F.when(t == "resting_heart_rate", F.col("value"))).alias("hr"),
        F.avg(F.when(t == "hrv_samples", F.col("value"))).alias("hrv"),
        F.min(F.when(t == "oxygen_saturation", F.col("value") * 100)).alias("spo2_min"),
        F.avg(F.when(t == "oxygen_saturation", F.col("value") * 100)).alias("spo2_avg"),
    )


# -- one wide daily aggregate for jobs that need many series -------------------

SCORECARD_TABLES = ["step_counts", "sleep_sessions", "resting_heart_rate", "hrv_samples", "oxygen_saturation"]
WIDE_TABLES = [*SCORECARD_TABLES, "walking_metrics", "respiratory_rate"]
READING_TABLES = ["vo2_max", "body_measurements"]


def _reading_name() -> Column:
    t, k = F.col("table_name"), F.col("kind")
    body = t == "body_measurements"
    return F.when(t == "vo2_max", "vo2_max").when(body & (k == "body_fat"), "body_fat").when(body & (k == "body_mass"), "body_mass")


def daily_wide(samples: DataFrame, tz: str | None = None, with_readings: bool = False) -> DataFrame:
    """All daily dashboard values of a person and day in one conditional aggregation.

    Jobs that need several daily series take them from this one frame, so the
    samples are scanned, typed and shuffled once and every series reuses that
    exchange.  ``n_*`` columns count the samples behind each series, so a series
    keeps exactly the days on which it has samples.

    With readings, VO2 max, body-fat and weight readings come from the same scan as rows of their own:
    ``reading`` names them, ``v`` is the value (kg in pounds) and ``n_equal`` counts equal ones.
    """
    wanted, keys, name = F.col("table_name").isin(WIDE_TABLES), [], _reading_name()
    if with_readings:
        wanted |= name.isNotNull()
        pounds = F.when((name == "body_mass") & (F.col("unit") == "kg"), F.col("value") * codes.KG_TO_LB).otherwise(F.col("value"))
        keys = [name.alias("reading"), F.when(name.isNotNull(), F.col("start_date")).alias("start_date"), F.when(name.isNotNull(), pounds).alias("v")]
    src = samples.where(wanted).select(
        "subject_id",
        day_of("start_date", tz).alias("date"),
        "table_name",
        "kind",
        "value",
        F.when(F.col("table_name") == "sleep_sessions", seconds_between("start_date", "end_date")).alias("seconds"),
        *keys,
    )
    t, k, v = F.col("table_name"), F.col("kind"), F.col("value")
    sleep = t == "sleep_sessions"
    speed = (t == "walking_metrics") & (k == "speed")
    asym = (t == "walking_metrics") & (k == "asymmetry")
    return src.groupBy("subject_id", "date", *(["reading", "start_date", "v"] if with_readings else [])).agg(
        *([F.count("reading").alias("n_equal")] if with_readings else []),
        F.sum(F.when(t == "step_counts", v)).alias("steps"),
        F.count_if(sleep).alias("n_sleep"),
        (F.sum(F.when(sleep & (k != "in_bed"), F.col("seconds"))) / 3600.0).alias("sleep"),
        (F.sum(F.when(sleep & (k == "deep"), F.col("seconds"))) / 3600.0).alias("deep"),
        (F.sum(F.when(sleep & (k == "rem"), F.col("seconds"))) / 3600.0).alias("rem"),
        F.min(F.when(t == "resting_heart_rate", v)).alias("hr"),
        F.avg(F.when(t == "hrv_samples", v)).alias("hrv"),
        F.min(F.when(t == "oxygen_saturation", v * 100)).alias("spo2_min"),
        F.avg(F.when(t == "oxygen_saturation", v * 100)).alias("spo2_avg"),
        F.avg(F.when(speed, v)).alias("walking_speed"),
        F.avg(F.when(asym, v)).alias("walking_asymmetry"),
        F.avg(F.when(t == "respiratory_rate", v)).alias("respiratory_rate"),
    )


def _rolling_over_present(col: str, rows: int) -> Column:
    """Mean of ``col`` over this row and up to ``rows - 1`` earlier rows of the person that have ``col``.

    Partitioning by presence puts the rows with a value in their own frame
    sequence, which is the same as windowing the filtered series.
    """
    w = (
        Window.partitionBy("subject_id", F.col(col).isNotNull())
        .orderBy("date")
        .rowsBetween(-(rows - 1), Window.currentRow)
    )
    return F.when(F.col(col).isNotNull(), F.avg(col).over(w))


def daily_long(wide: DataFrame, points: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Turn the wide daily frame into ``subject_id, name, date, v`` rows in one pass.

    ``points`` maps a name to (condition for the row to exist, value).  All names
    come out of one ``explode``, so every series shares the single aggregation
    (and its one scan) instead of re-deriving it per series.  Equal readings each give a row, with
    their ``start_date``.
    """
    entries = [
        F.when(cond, F.struct(F.lit(name).alias("name"), value.cast("double").alias("v")))
        for name, (cond, value) in points.items()
    ]
    found = F.filter(F.array(*entries), lambda x: x.isNotNull())
    start = F.lit(None).cast("timestamp").alias("start_date")
    if "reading" in wide.columns:
        found = F.flatten(F.array_repeat(found, F.greatest("n_equal", F.lit(1)).cast("int")))
        start = F.col("start_date")
    exploded = wide.select("subject_id", "date", start, F.explode(found).alias("p"))
    return exploded.select("subject_id", F.col("p.name").alias("name"), "date", "start_date", F.col("p.v").alias("v"))


def in_scorecard() -> Column:
    """Whether a row of the wide daily frame has samples of any scorecard series."""
    c = F.col
    return (c("n_sleep") > 0) | F.coalesce("steps", "hr", "hrv", "spo2_min").isNotNull()


def with_rolling(wide: DataFrame) -> DataFrame:
    """The wide daily frame plus the 7- and 30-row rolling means of steps and HRV."""
    return wide.select(
        "*",
        _rolling_over_present("steps", 7).alias("steps_r7"),
        _rolling_over_present("steps", 30).alias("steps_r30"),
        _rolling_over_present("hrv", 7).alias("hrv_r7"),
        _rolling_over_present("hrv", 30).alias("hrv_r30"),
    )


def readings(samples: DataFrame, tz: str | None = None) -> DataFrame:
    """VO2 max, body-fat and body-mass readings in one frame, with ``metric`` naming each."""
    is_vo2 = F.col("table_name") == "vo2_max"
    is_body = F.col("table_name") == "body_measurements"
    metric = (
        F.when(is_vo2, F.lit("vo2_max"))
        .when(is_body & (F.col("kind") == "body_fat"), F.lit("body_fat"))
        .when(is_body & (F.col("kind") == "body_mass"), F.lit("body_mass"))
    )
    r = samples.where(is_vo2 | is_body).select(
        "subject_id", metric.alias("metric"), day_of("start_date", tz).alias("date"), "start_date", "unit", "value"
    )
    return r.where(F.col("metric").isNotNull())


def split_readings(r: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(vo2, bodyfat, weight) reading series with ``date, start_date, v``."""
    vo2 = r.where(F.col("metric") == "vo2_max").select("subject_id", "date", "start_date", F.col("value").alias("v"))
    fat = r.where(F.col("metric") == "body_fat").select("subject_id", "date", "start_date", F.col("value").alias("v"))
    lbs = F.when(F.col("unit") == "kg", F.col("value") * codes.KG_TO_LB).otherwise(F.col("value"))
    weight = r.where(F.col("metric") == "body_mass").select("subject_id", "date", "start_date", lbs.alias("v"))
    return vo2, fat, weight


def dashboard_walking_speed(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return _daily(_table(samples, "walking_metrics", "speed"), F.avg("value").alias("v"), tz=tz)


def dashboard_walking_asymmetry(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return _daily(_table(samples, "walking_metrics", "asymmetry"), F.avg("value").alias("v"), tz=tz)


def dashboard_respiratory_rate(samples: DataFrame, tz: str | None = None) -> DataFrame:
    return _daily(_table(samples, "respiratory_rate"), F.avg("value").alias("v"), tz=tz)


# ---------------------------------------------------------------------------
# SQL statements of the same series, for DuckDB; they extend the ingest CTEs.
# ---------------------------------------------------------------------------

SERIES_CTES_SQL = """,
s AS (SELECT *, CAST(timezone('UTC', start_date) AS DATE) AS day,
        epoch(end_date) - epoch(start_date) AS seconds FROM samples),
daily_steps AS (SELECT subject_id, day AS date, sum(value) AS total_steps FROM s
  WHERE table_name = 'step_counts' GROUP BY 1, 2),
daily_heart_rate AS (SELECT subject_id, day AS date, min(value) AS min_bpm, avg(value) AS avg_bpm,
  max(value) AS max_bpm, count(*) AS sample_count FROM s WHERE table_name = 'heart_rate_samples' GROUP BY 1, 2),
hrv_daily AS (SELECT subject_id, day AS date, avg(value) AS daily_avg_ms FROM s
  WHERE table_name = 'hrv_samples' GROUP BY 1, 2),
hrv_trends AS (SELECT subject_id, date, daily_avg_ms,
  avg(daily_avg_ms) OVER (PARTITION BY subject_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d,
  avg(daily_avg_ms) OVER (PARTITION BY subject_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
    AS rolling_30d FROM hrv_daily),
sleep_sessions_summary AS (SELECT subject_id, day AS night_of, min(start_date) AS sleep_onset,
  max(end_date) AS wake_time,
  sum(seconds) FILTER (WHERE kind <> 'in_bed') AS total_sleep_seconds,
  sum(seconds) FILTER (WHERE kind = 'in_bed') AS total_in_bed_seconds,
  sum(seconds) FILTER (WHERE kind = 'deep') AS deep_seconds,
  sum(seconds) FILTER (WHERE kind = 'rem') AS rem_seconds
  FROM s WHERE table_name = 'sleep_sessions' GROUP BY 1, 2),
daily_sleep AS (SELECT subject_id, day AS date, kind AS stage, sum(seconds) AS total_seconds FROM s
  WHERE table_name = 'sleep_sessions' GROUP BY 1, 2, 3),
daily_energy AS (SELECT subject_id, day AS date,
  sum(value) FILTER (WHERE table_name = 'active_energy') AS active_kcal,
  sum(value) FILTER (WHERE table_name = 'basal_energy') AS basal_kcal
  FROM s WHERE table_name IN ('active_energy', 'basal_energy') GROUP BY 1, 2),
daily_distance AS (SELECT subject_id, day AS date, sum(value) AS total_distance, min(unit) AS unit FROM s
  WHERE table_name = 'distance_walking_running' GROUP BY 1, 2),
vo2_max_trend AS (SELECT subject_id, day AS date, value AS vo2_max, start_date FROM s WHERE table_name = 'vo2_max'),
body_composition_trend AS (SELECT subject_id, day AS date, kind AS measurement, value,
  avg(value) OVER (PARTITION BY subject_id, kind ORDER BY start_date, value
    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg
  FROM s WHERE table_name = 'body_measurements'),
dashboard_steps AS (SELECT subject_id, date, total_steps,
  avg(total_steps) OVER (PARTITION BY subject_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS r7,
  avg(total_steps) OVER (PARTITION BY subject_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS r30
  FROM daily_steps),
dashboard_sleep AS (SELECT subject_id, night_of AS date, total_sleep_seconds / 3600.0 AS total,
  deep_seconds / 3600.0 AS deep, rem_seconds / 3600.0 AS rem FROM sleep_sessions_summary),
dashboard_rhr AS (SELECT subject_id, day AS date, min(value) AS v FROM s
  WHERE table_name = 'resting_heart_rate' GROUP BY 1, 2),
dashboard_hrv AS (SELECT subject_id, date, daily_avg_ms AS v, rolling_7d AS r7, rolling_30d AS r30 FROM hrv_trends),
dashboard_spo2 AS (SELECT subject_id, day AS date, min(value * 100) AS min, avg(value * 100) AS avg FROM s
  WHERE table_name = 'oxygen_saturation' GROUP BY 1, 2),
dashboard_vo2 AS (SELECT subject_id, date, vo2_max AS v, start_date FROM vo2_max_trend),
dashboard_bodyfat AS (SELECT subject_id, day AS date, value AS v, start_date FROM s
  WHERE table_name = 'body_measurements' AND kind = 'body_fat'),
dashboard_weight AS (SELECT subject_id, day AS date,
  CASE WHEN unit = 'kg' THEN value * 2.20462 ELSE value END AS v, start_date FROM s
  WHERE table_name = 'body_measurements' AND kind = 'body_mass'),
activity AS (SELECT subject_id, date, exercise_minutes FROM summaries_all WHERE is_current AND reason IS NULL),
dashboard_exercise AS (SELECT subject_id, CAST(date_trunc('week', date) AS DATE) AS date, sum(exercise_minutes) AS v
  FROM activity GROUP BY 1, 2),
wk AS (SELECT subject_id, start_date, duration FROM workouts_all WHERE is_current AND reason IS NULL),
dashboard_hrzones AS (SELECT subject_id, CAST(date_trunc('week', CAST(timezone('UTC', start_date) AS DATE)) AS DATE)
  AS date, sum(duration / 60 * 0.4) AS z2, sum(duration / 60 * 0.1) AS z4 FROM wk GROUP BY 1, 2),
score_keys AS (SELECT subject_id, date FROM dashboard_steps UNION SELECT subject_id, date FROM dashboard_sleep
  UNION SELECT subject_id, date FROM dashboard_rhr UNION SELECT subject_id, date FROM dashboard_hrv
  UNION SELECT subject_id, date FROM dashboard_spo2),
dashboard_scorecard AS (SELECT k.subject_id, k.date, st.total_steps AS steps, sl.total AS sleep, sl.deep, sl.rem,
  r.v AS hr, h.v AS hrv, o.min AS spo2_min, o.avg AS spo2_avg
  FROM score_keys k
  LEFT JOIN dashboard_steps st USING (subject_id, date) LEFT JOIN dashboard_sleep sl USING (subject_id, date)
  LEFT JOIN dashboard_rhr r USING (subject_id, date) LEFT JOIN dashboard_hrv h USING (subject_id, date)
  LEFT JOIN dashboard_spo2 o USING (subject_id, date)),
dashboard_walking_speed AS (SELECT subject_id, day AS date, avg(value) AS v FROM s
  WHERE table_name = 'walking_metrics' AND kind = 'speed' GROUP BY 1, 2),
dashboard_walking_asymmetry AS (SELECT subject_id, day AS date, avg(value) AS v FROM s
  WHERE table_name = 'walking_metrics' AND kind = 'asymmetry' GROUP BY 1, 2),
dashboard_respiratory_rate AS (SELECT subject_id, day AS date, avg(value) AS v FROM s
  WHERE table_name = 'respiratory_rate' GROUP BY 1, 2)
"""

# Columns each series exposes, in order.
SERIES_COLUMNS: dict[str, str] = {
    "daily_steps": "subject_id, date, total_steps",
    "daily_heart_rate": "subject_id, date, min_bpm, avg_bpm, max_bpm, sample_count",
    "hrv_trends": "subject_id, date, daily_avg_ms, rolling_7d, rolling_30d",
    "sleep_sessions_summary": "subject_id, night_of, sleep_onset, wake_time, total_sleep_seconds, "
    "total_in_bed_seconds, deep_seconds, rem_seconds",
    "daily_sleep": "subject_id, date, stage, total_seconds",
    "daily_energy": "subject_id, date, active_kcal, basal_kcal",
    "daily_distance": "subject_id, date, total_distance, unit",
    "vo2_max_trend": "subject_id, date, vo2_max",
    "body_composition_trend": "subject_id, date, measurement, value, rolling_7d_avg",
    "dashboard_steps": "subject_id, date, total_steps, r7, r30",
    "dashboard_sleep": "subject_id, date, total, deep, rem",
    "dashboard_rhr": "subject_id, date, v",
    "dashboard_hrv": "subject_id, date, v, r7, r30",
    "dashboard_spo2": "subject_id, date, min, avg",
    "dashboard_vo2": "subject_id, date, v",
    "dashboard_bodyfat": "subject_id, date, v",
    "dashboard_weight": "subject_id, date, v",
    "dashboard_exercise": "subject_id, date, v",
    "dashboard_hrzones": "subject_id, date, z2, z4",
    "dashboard_scorecard": "subject_id, date, steps, sleep, deep, rem, hr, hrv, spo2_min, spo2_avg",
    "dashboard_walking_speed": "subject_id, date, v",
    "dashboard_walking_asymmetry": "subject_id, date, v",
    "dashboard_respiratory_rate": "subject_id, date, v",
}


def _series_sql(name: str) -> str:
    return "WITH " + INGEST_CTES_SQL + SERIES_CTES_SQL + f"SELECT {SERIES_COLUMNS[name]} FROM {name}"


# One statement per series, keyed by the series name.
SERIES_SQL: dict[str, str] = {name: _series_sql(name) for name in SERIES_COLUMNS}

LOCAL_DAY_STEPS_SQL = (
    "WITH " + INGEST_CTES_SQL + SERIES_CTES_SQL
    + """, zones AS (SELECT subject_id, min(time_zone) AS time_zone FROM subjects GROUP BY 1)
SELECT s.subject_id, CAST(timezone(coalesce(z.time_zone, 'UTC'), s.start_date) AS DATE) AS date,
  sum(s.value) AS total_steps
FROM s LEFT JOIN zones z USING (subject_id) WHERE s.table_name = 'step_counts' GROUP BY 1, 2"""
)

WORKOUT_WEEKLY_LOAD_SQL = "WITH " + INGEST_CTES_SQL + """
SELECT subject_id, CAST(date_trunc('week', start_date AT TIME ZONE 'UTC') AS DATE) AS date, workout_type_1 AS workout_type,
  count(*) AS workouts, sum(duration) AS minutes, sum(total_energy) AS energy
FROM workouts_all WHERE is_current AND reason IS NULL GROUP BY ALL"""
