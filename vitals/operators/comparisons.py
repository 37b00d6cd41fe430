"""Comparisons: people with their peers, and each person's newest export with the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitals.operators.exports import export_precedence
from vitals.operators.records import INGEST_CTES_SQL, SAMPLE_COLUMNS
from vitals.operators.reports import HEALTH_SUMMARY_SQL


def peer_comparison(summary: DataFrame, subjects: DataFrame) -> DataFrame:
    """Each summary value with the number, median and share of the person's peers.

    Peers have the same sex and birth decade (unknown ones are peers of each other) and a value for the metric.
    ``share`` is the part of them, the person included, whose value isn't greater.  A group of peers can hold a
    large part of all people, so it is first reduced to counts per value, and these are added up within ranges
    of values that many tasks share.
    """
    sex = F.when(F.col("sex") == "F", F.lit("female")).otherwise(F.col("sex"))
    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("int")
    people = subjects.groupBy("subject_id").agg(F.min(F.struct(sex.alias("sex"), decade.alias("birth_decade"))).alias("p"))
    known = summary.where(F.col("value").isNotNull()).select("subject_id", "metric", "value").join(people, "subject_id", "left")
    # A text that tells unknown from any known value, since NULL keys never join.
    group = F.to_json(F.struct("metric", "p.sex", "p.birth_decade"))
    rows = known.select("subject_id", "metric", "p.sex", "p.birth_decade", "value", group.alias("peer_group"))

    counts = rows.groupBy("peer_group", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.floor("value"))
    until = (Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("peer_group")
    ranges = counts.groupBy("peer_group", "range").agg(F.sum("n").alias("in_range")).select(
        "peer_group", "range", F.sum("in_range").over(whole).alias("peers"),
        (F.sum("in_range").over(whole.orderBy("range").rowsBetween(*until)) - F.col("in_range")).alias("below"),
    )
    within = Window.partitionBy("peer_group", "range").orderBy("value").rowsBetween(*until)
    placed = counts.join(ranges, ["peer_group", "range"]).withColumn("up_to", F.col("below") + F.sum("n").over(within))

    def value_at(place: str):
        at = F.expr(place)
        return F.max(F.when((F.col("up_to") - F.col("n") < at) & (at <= F.col("up_to")), F.col("value")))

    medians = placed.groupBy("peer_group").agg(((value_at("(peers + 1) div 2") + value_at("(peers + 2) div 2")) / 2).alias("median"))
    shares = placed.select("peer_group", "value", "peers", (F.col("up_to") / F.col("peers")).alias("share"))
    return rows.join(shares, ["peer_group", "value"]).join(medians, "peer_group").select(
        "subject_id", "metric", "sex", "birth_decade", "value", "peers", "median", "share"
    )


def export_changes(status: DataFrame, typed_records: DataFrame) -> DataFrame:
    """Per person and table: samples that the current export keeps, adds and loses against the one before it.

    ``status`` is the result of ``usable_exports``.  Samples are compared as multisets by all columns but the
    export, so repeated samples pair one to one.  One row for each distinct sample crosses the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy("subject_id").orderBy(*export_precedence()))
    newest = status.where("usable").select("subject_id", "export_id", rank.alias("rank")).where("rank <= 2")
    pairs = newest.groupBy("subject_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("export_id"))).alias("current"),
        F.max(F.when(F.col("rank") == 2, F.col("export_id"))).alias("previous"),
    ).where("previous is not null")
    compared = pairs.select("subject_id", "current", "previous", F.explode(F.array("current", "previous")).alias("export_id"))
    sample = [c for c in SAMPLE_COLUMNS if c != "export_id"]
    now = F.col("export_id") == F.col("current")
    counts = (
        typed_records.join(compared, ["subject_id", "export_id"])
        .groupBy(*sample, "current", "previous")
        .agg(F.count_if(now).alias("now"), F.count_if(~now).alias("before"))
    )
    kept = F.least("now", "before")
    return counts.groupBy("subject_id", "table_name", F.col("current").alias("export_id"), F.col("previous").alias("previous_export_id")).agg(
        F.sum(kept).alias("kept"), F.sum(F.col("now") - kept).alias("added"), F.sum(F.col("before") - kept).alias("removed")
    )


PEER_COMPARISON_SQL = f"""WITH s AS ({HEALTH_SUMMARY_SQL}), v AS (
  SELECT s.subject_id, metric, CASE WHEN sex = 'F' THEN 'female' ELSE sex END AS sex,
    CAST(birth_year // 10 * 10 AS INTEGER) AS birth_decade, value
  FROM s LEFT JOIN subjects USING (subject_id) WHERE value IS NOT NULL
)
SELECT *, count(*) OVER g AS peers, median(value) OVER g AS median,
  cume_dist() OVER (PARTITION BY metric, sex, birth_decade ORDER BY value) AS share
FROM v WINDOW g AS (PARTITION BY metric, sex, birth_decade)"""

_SAMPLE = ", ".join(c for c in SAMPLE_COLUMNS if c != "export_id")
EXPORT_CHANGES_SQL = "WITH " + INGEST_CTES_SQL + f""", ranked AS (
  SELECT subject_id, export_id, row_number() OVER (PARTITION BY subject_id
    ORDER BY export_instant DESC NULLS LAST, received_at DESC NULLS LAST, export_id DESC) AS rn
  FROM status WHERE usable
), pairs AS (
  SELECT a.subject_id, a.export_id, b.export_id AS previous_export_id
  FROM ranked a JOIN ranked b ON a.subject_id = b.subject_id AND a.rn = 1 AND b.rn = 2
), counts AS (
  SELECT {_SAMPLE}, p.export_id, previous_export_id,
    count(*) FILTER (r.export_id = p.export_id) AS a, count(*) FILTER (r.export_id = previous_export_id) AS b
  FROM (SELECT {_SAMPLE}, export_id FROM records WHERE table_name IS NOT NULL AND reason IS NULL) r
  JOIN pairs p USING (subject_id) WHERE r.export_id IN (p.export_id, previous_export_id) GROUP BY ALL
)
SELECT subject_id, table_name, export_id, previous_export_id, sum(least(a, b))::BIGINT AS kept,
  sum(a - least(a, b))::BIGINT AS added, sum(b - least(a, b))::BIGINT AS removed
FROM counts GROUP BY ALL"""
