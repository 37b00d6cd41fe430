"""One dashboard JSON document per person: fourteen date-ordered series and the grouped labs.

Each series becomes an array of objects with ``d`` (ISO date) first and its
values rounded to two places (exact binary value, ties to even); NULLs are kept
and a person without rows in a series gets ``[]``, so every document has all
fifteen keys.  Series items are gathered per person with ``collect_list`` over
daily or per-reading rows, which a person's history bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.functions import round_half_even_exact
from vitals.operators import series as S
from vitals.operators.labs import lab_groups
from vitals.plans.store import bucket_of

# Document key -> (fields after ``d``, taken from the series' columns in this order).
SERIES_FIELDS: dict[str, list[tuple[str, str]]] = {
    "scorecard": [(f, f) for f in ["steps", "sleep", "deep", "rem", "hr", "hrv", "spo2_min", "spo2_avg"]],
    "steps": [("v", "total_steps"), ("r7", "r7"), ("r30", "r30")],
    "sleep": [("total", "total"), ("deep", "deep"), ("rem", "rem")],
    "hrv": [("v", "v"), ("r7", "r7"), ("r30", "r30")],
    "rhr": [("v", "v")],
    "spo2": [("min", "min"), ("avg", "avg")],
    "vo2": [("v", "v")],
    "bodyfat": [("v", "v")],
    "weight": [("v", "v")],
    "exercise": [("v", "v")],
    "hrzones": [("z2", "z2"), ("z4", "z4")],
    "walking_speed": [("v", "v")],
    "walking_asymmetry": [("v", "v")],
    "respiratory_rate": [("v", "v")],
}


def _json_item(fields: list[tuple[str, Column]]) -> Column:
    item = F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("d"),
        *[round_half_even_exact(expr.cast("double"), 2).alias(name) for name, expr in fields],
    )
    return F.to_json(item, {"ignoreNullFields": "false"})


def daily_items(wide_rolling: DataFrame) -> DataFrame:
    """The nine daily series of a document as (subject, key, date, JSON item), from one explode."""
    c = F.col
    scorecard = c("steps").isNotNull() | (c("n_sleep") > 0) | c("hr").isNotNull() | c("hrv").isNotNull() | c(
        "spo2_min"
    ).isNotNull()
    spec: dict[str, tuple[Column, list[tuple[str, Column]]]] = {
        "scorecard": (scorecard, [(f, c(f)) for f, _ in SERIES_FIELDS["scorecard"]]),
        "steps": (c("steps").isNotNull(), [("v", c("steps")), ("r7", c("steps_r7")), ("r30", c("steps_r30"))]),
        "sleep": (c("n_sleep") > 0, [("total", c("sleep")), ("deep", c("deep")), ("rem", c("rem"))]),
        "hrv": (c("hrv").isNotNull(), [("v", c("hrv")), ("r7", c("hrv_r7")), ("r30", c("hrv_r30"))]),
        "rhr": (c("hr").isNotNull(), [("v", c("hr"))]),
        "spo2": (c("spo2_min").isNotNull(), [("min", c("spo2_min")), ("avg", c("spo2_avg"))]),
        "walking_speed": (c("walking_speed").isNotNull(), [("v", c("walking_speed"))]),
        "walking_asymmetry": (c("walking_asymmetry").isNotNull(), [("v", c("walking_asymmetry"))]),
        "respiratory_rate": (c("respiratory_rate").isNotNull(), [("v", c("respiratory_rate"))]),
    }
    entries = [
        F.when(cond, F.struct(F.lit(key).alias("key"), _json_item(fields).alias("item")))
        for key, (cond, fields) in spec.items()
    ]
    exploded = wide_rolling.select(
        "subject_id", "date", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("e")
    )
    return exploded.select(
        "subject_id", F.col("e.key").alias("key"), "date", F.lit(None).cast("timestamp").alias("start_date"),
        F.col("e.item").alias("item"),
    )


def other_series(samples: DataFrame, workouts: DataFrame, activity: DataFrame) -> dict[str, DataFrame]:
    """The reading, weekly exercise and heart-rate-zone series of a document."""
    vo2, fat, weight = S.split_readings(S.readings(samples))
    return {
        "vo2": vo2,
        "bodyfat": fat,
        "weight": weight,
        "exercise": S.dashboard_exercise(activity),
        "hrzones": S.dashboard_hrzones(workouts),
    }


def _items(df: DataFrame, key: str) -> DataFrame:
    """Series rows as (subject, key, order, JSON item); values rounded to two places."""
    fields = SERIES_FIELDS[key]
    start = F.col("start_date") if "start_date" in df.columns else F.lit(None).cast("timestamp")
    item = F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("d"),
        *[round_half_even_exact(F.col(src).cast("double"), 2).alias(name) for name, src in fields],
    )
    return df.select(
        "subject_id", F.lit(key).alias("key"), "date", start.alias("start_date"),
        F.to_json(item, {"ignoreNullFields": "false"}).alias("item"),
    )


def bundles(
    people: DataFrame, samples: DataFrame, workouts: DataFrame, activity: DataFrame, labs: DataFrame,
    subjects: DataFrame | None = None,
) -> DataFrame:
    """``subject_id`` and ``document`` (JSON text) for every person in ``people``.

    All series rows are serialised and unioned, so the fourteen series cost one
    shuffle of daily rows (arrays per person and key) and one small shuffle of
    finished arrays, instead of fourteen aggregations and fourteen joins.
    """
    ids = people.select("subject_id").distinct()
    parts = [daily_items(S.with_rolling(S.daily_wide(samples)))]
    parts += [_items(df, key) for key, df in other_series(samples, workouts, activity).items()]
    items = parts[0]
    for p in parts[1:]:
        items = items.unionByName(p)
    # One JSON array per person and key (these run in parallel over keys), then one small map per person.
    arrays = items.groupBy("subject_id", "key").agg(
        F.concat(
            F.lit("["),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("date", "start_date", "item"))), lambda x: x["item"]),
                ",",
            ),
            F.lit("]"),
        ).alias("array")
    )
    gathered = arrays.groupBy("subject_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "array"))).alias("arrays")
    )
    lab_people = subjects if subjects is not None else ids
    groups = lab_groups(lab_people.select("subject_id"), labs).select(
        "subject_id", F.to_json(F.struct("date", "source", "groups"), {"ignoreNullFields": "false"}).alias("labs")
    )
    doc = ids.join(gathered, "subject_id", "left").join(groups, "subject_id", "left")
    empty_labs = '{"date":"","source":"","groups":{}}'
    pieces: list[Column] = [F.lit("{")]
    for i, key in enumerate(SERIES_FIELDS):
        array = F.coalesce(F.try_element_at(F.col("arrays"), F.lit(key)), F.lit("[]"))
        pieces += [F.lit(("," if i else "") + f'"{key}":'), array]
    pieces += [F.lit(',"labs":'), F.coalesce(F.col("labs"), F.lit(empty_labs)), F.lit("}")]
    return doc.select("subject_id", F.concat(*pieces).alias("document"))


def write_bundles(docs: DataFrame, path: str, buckets: int = 16) -> None:
    """Write documents as JSON lines, one line per person, grouped into ``buckets`` folders."""
    out = docs.withColumn("bucket", bucket_of(F.col("subject_id"), buckets))
    out.hint("rebalance", "bucket").select("bucket", "document").write.mode("errorifexists").partitionBy("bucket").text(path)
