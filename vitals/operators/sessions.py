"""What happened within longer intervals: merged sleep sessions, heart rate during workouts, and activity that
several devices recorded at once.

All work on a person's samples in slices of time, so a person with an extreme number of samples is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals.functions import seconds_between, utc_date
from vitals.operators.records import INGEST_CTES_SQL

GAP_MINUTES = 60
SLOT_SECONDS = 3600
SLICE_SECONDS = 30 * 86400
ACTIVITY_TABLES = ["step_counts", "distance_walking_running"]
ACTIVITY_SLOT_MICROS = 900_000_000  # a quarter of an hour, so slots never cross midnight
KM_PER_MILE = 1.609344


def _greatest_so_far(rows: DataFrame, values: dict[str, Column], own_row: bool) -> DataFrame:
    """Add the greatest value of each expression among a person's earlier rows in order of start.

    ``own_row`` includes the row itself.  Rows are ordered within slices of time only; what comes before a slice
    is known from one row for each earlier slice.
    """
    earlier = Window.partitionBy("subject_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("subject_id", "slice").agg(*[F.max(v).alias(n) for n, v in values.items()])
    slices = slices.select("subject_id", "slice", *[F.max(n).over(earlier).alias(f"before_{n}") for n in values])
    order = Window.partitionBy("subject_id", "slice").orderBy("start_date", "end_date", "asleep")
    within = order.rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
    found = rows.select("*", *[F.max(v).over(within).alias(n) for n, v in values.items()]).join(slices, ["subject_id", "slice"])
    return found.withColumns({n: F.greatest(n, f"before_{n}") for n in values}).drop(*[f"before_{n}" for n in values])


def merged_sleep_sessions(samples: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sleep sessions: segments that overlap or follow each other within ``gap_minutes``, merged.

    Segments of all stages and devices take part, also across midnight.  ``asleep_seconds`` counts time covered
    by any segment other than ``in_bed`` once; it is NULL when a session has no such segment.  Segments that end
    before they start are left out.
    """
    segments = (
        samples.where((F.col("table_name") == "sleep_sessions") & (F.col("end_date") >= F.col("start_date")))
        .groupBy("subject_id", "start_date", "end_date", (F.col("kind") != "in_bed").alias("asleep"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("slice", F.floor(F.unix_seconds("start_date") / SLICE_SECONDS))
    )
    asleep_end = F.when(F.col("asleep"), F.col("end_date"))
    known = _greatest_so_far(segments, {"last_end": F.col("end_date"), "last_asleep": asleep_end}, own_row=False)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    opens = F.col("last_end").isNull() | (F.col("start_date") > F.col("last_end") + gap)
    uncovered = F.greatest(seconds_between(F.greatest("start_date", "last_asleep"), "end_date"), F.lit(0.0))
    parts = known.withColumns({"opening": F.when(opens, F.col("start_date")), "seconds": F.when(F.col("asleep"), uncovered)})
    sessions = _greatest_so_far(parts, {"sleep_onset": F.col("opening")}, own_row=True)
    return sessions.groupBy("subject_id", "sleep_onset").agg(
        F.max("end_date").alias("wake_time"), F.sum("n").alias("segments"), F.sum("seconds").alias("asleep_seconds")
    )


def workout_heart_zones(workouts: DataFrame, samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Heart rate measured during each workout, with the samples in zones 2 and 4 of the person's maximum.

    Workouts and samples meet by person and hour, so a sample is only compared with workouts of its own hour.
    The maximum is 220 less the age in the workout's year; without a birth year the zones are NULL.  Repeated
    workouts stay, and a sample counts in every workout that covers it.
    """
    born = subjects.groupBy("subject_id").agg(F.min("birth_year").alias("birth_year"))
    interval = ["subject_id", "start_date", "end_date"]
    bounds = workouts.select(*interval).distinct().join(born, "subject_id", "left")

    def slot(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / SLOT_SECONDS)

    slots = bounds.where(F.col("end_date") >= F.col("start_date")).withColumn(
        "slot", F.explode(F.sequence(slot("start_date"), slot("end_date")))
    )
    beats = samples.where(F.col("table_name") == "heart_rate_samples").select(
        "subject_id", F.col("start_date").alias("at"), slot("start_date").alias("slot"), "value"
    )
    most = 220 - (F.year(utc_date("start_date")) - F.col("birth_year"))

    def zone(low: int) -> Column:
        return F.count_if((most * low <= F.col("value") * 10) & (F.col("value") * 10 < most * (low + 1)))

    measured = (
        slots.join(beats, ["subject_id", "slot"])
        .where(F.col("at").between(F.col("start_date"), F.col("end_date")))
        .groupBy(*interval)
        .agg(F.count(F.lit(1)).alias("samples"), F.avg("value").alias("avg_bpm"), F.max("value").alias("max_bpm"),
             zone(6).alias("z2"), zone(8).alias("z4"))
    )
    known = bounds.join(measured, interval, "left")

    def in_zone(name: str) -> Column:
        return F.when(F.col("birth_year").isNotNull(), F.coalesce(name, F.lit(0))).alias(name)

    stats = known.select(*interval, F.coalesce("samples", F.lit(0)).alias("samples"), "avg_bpm", "max_bpm", in_zone("z2"), in_zone("z4"))
    return workouts.select("subject_id", "workout_type", "start_date", "end_date").join(stats, interval).select(
        "subject_id", "workout_type", "start_date", "end_date", "samples", "avg_bpm", "max_bpm", "z2", "z4"
    )


def activity_counted_once(samples: DataFrame) -> DataFrame:
    """Daily steps and distance (km) with overlapping recordings counted once, whatever their source.

    A sample's value is spread evenly over its time, and at each moment only the highest rate counts.  Of samples
    without duration the greatest at each instant is added whole.  Samples below 0 or ending before they start are
    left out.  Samples meet by person and quarter of an hour only, with repeats and equal intervals merged before.
    """
    keys = ["subject_id", "table_name", "slot"]
    miles = (F.col("table_name") == "distance_walking_running") & (F.col("unit") == "mi")
    used = samples.where(F.col("table_name").isin(ACTIVITY_TABLES) & (F.col("value") >= 0) & (F.col("end_date") >= F.col("start_date"))).select(
        "subject_id", "table_name", F.unix_micros("start_date").alias("begin"), F.unix_micros("end_date").alias("end"),
        F.when(miles, F.col("value") * KM_PER_MILE).otherwise(F.col("value")).alias("value"),
    )

    def slot(micros: Column) -> Column:
        return F.floor(micros / ACTIVITY_SLOT_MICROS)

    instants = (
        used.where("begin = end").groupBy("subject_id", "table_name", "begin").agg(F.max("value").alias("amount"))
        .select("subject_id", "table_name", slot(F.col("begin")).alias("slot"), "amount")
    )
    spans = (
        used.where("begin < end")
        .withColumn("rate", F.col("value") / (F.col("end") - F.col("begin")))
        .withColumn("slot", F.explode(F.sequence(slot(F.col("begin")), slot(F.col("end") - 1))))
        .groupBy(
            *keys, F.greatest("begin", F.col("slot") * ACTIVITY_SLOT_MICROS).alias("begin"),
            F.least("end", (F.col("slot") + 1) * ACTIVITY_SLOT_MICROS).alias("end"),
        )
        .agg(F.max("rate").alias("rate"))
    )
    # Between two neighbouring edges of a slot the same samples run all the time.
    edges = spans.select(*keys, F.explode(F.array("begin", "end")).alias("from")).distinct()
    parts = edges.withColumn("to", F.lead("from").over(Window.partitionBy(*keys).orderBy("from"))).where("to IS NOT NULL")
    moving = (
        parts.join(spans, keys).where("begin <= from AND end >= to").groupBy(*keys, "from", "to").agg(F.max("rate").alias("rate"))
        .select(*keys, (F.col("rate") * (F.col("to") - F.col("from"))).alias("amount"))
    )
    date = utc_date(F.timestamp_micros(F.col("slot") * ACTIVITY_SLOT_MICROS))
    return moving.unionByName(instants).groupBy("subject_id", "table_name", date.alias("date")).agg(F.sum("amount").alias("amount"))


MERGED_SLEEP_SESSIONS_SQL = "WITH " + INGEST_CTES_SQL + """, seg AS (
  SELECT row_number() OVER () AS id, subject_id, start_date s, end_date e, kind <> 'in_bed' AS asleep FROM samples
  WHERE table_name = 'sleep_sessions' AND end_date >= start_date
), marked AS (
  SELECT *, max(e) OVER w AS last_end, max(CASE WHEN asleep THEN e END) OVER w AS last_asleep FROM seg
  WINDOW w AS (PARTITION BY subject_id ORDER BY s, e, asleep, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
  SELECT *, sum(CASE WHEN last_end IS NULL OR s > last_end + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY subject_id ORDER BY s, e, asleep, id ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT subject_id, min(s) AS sleep_onset, max(e) AS wake_time, count(*) AS segments,
  sum(CASE WHEN asleep THEN greatest(0, epoch_us(e) - epoch_us(greatest(s, coalesce(last_asleep, s)))) / 1e6 END) AS asleep_seconds
FROM numbered GROUP BY subject_id, session"""

WORKOUT_HEART_ZONES_SQL = "WITH " + INGEST_CTES_SQL + """, w AS (
  SELECT row_number() OVER () AS id, subject_id, workout_type_1 AS workout_type, start_date, end_date
  FROM workouts_all WHERE is_current AND reason IS NULL
), m AS (
  SELECT w.*, 220 - (year(start_date AT TIME ZONE 'UTC') - birth_year) AS m FROM w LEFT JOIN subjects USING (subject_id)
)
SELECT m.subject_id, workout_type, m.start_date, m.end_date, count(h.value) AS samples, avg(h.value) AS avg_bpm,
  max(h.value) AS max_bpm,
  CASE WHEN m IS NOT NULL THEN count(*) FILTER (6 * m <= 10 * h.value AND 10 * h.value < 7 * m) END AS z2,
  CASE WHEN m IS NOT NULL THEN count(*) FILTER (8 * m <= 10 * h.value AND 10 * h.value < 9 * m) END AS z4
FROM m LEFT JOIN samples h ON h.table_name = 'heart_rate_samples' AND h.subject_id = m.subject_id
  AND h.start_date BETWEEN m.start_date AND m.end_date
GROUP BY id, m.subject_id, workout_type, m.start_date, m.end_date, m"""

ACTIVITY_COUNTED_ONCE_SQL = "WITH " + INGEST_CTES_SQL + """, a AS (
  SELECT DISTINCT subject_id, table_name, epoch_us(start_date) AS s, epoch_us(end_date) AS e,
    value * CASE WHEN table_name = 'distance_walking_running' AND unit = 'mi' THEN 1.609344::DOUBLE ELSE 1 END AS value
  FROM samples WHERE table_name IN ('step_counts', 'distance_walking_running') AND value >= 0 AND end_date >= start_date
), days AS (
  SELECT subject_id, table_name, d, greatest(s, d * 86400000000) AS s, least(e, (d + 1) * 86400000000) AS e, value / (e - s) AS rate
  FROM (SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM a WHERE e > s)
), edges AS (
  SELECT *, lead(t) OVER (PARTITION BY subject_id, table_name, d ORDER BY t) AS u
  FROM (SELECT subject_id, table_name, d, s AS t FROM days UNION SELECT subject_id, table_name, d, e FROM days)
), amounts AS (
  SELECT subject_id, table_name, d, max(rate) * (u - t) AS amount
  FROM edges JOIN days USING (subject_id, table_name, d) WHERE s <= t AND e >= u GROUP BY subject_id, table_name, d, t, u
  UNION ALL SELECT subject_id, table_name, s // 86400000000, max(value) FROM a WHERE s = e GROUP BY subject_id, table_name, s
)
SELECT subject_id, table_name, DATE '1970-01-01' + d::INTEGER AS date, sum(amount) AS amount FROM amounts GROUP BY ALL"""
