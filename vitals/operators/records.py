"""Route, validate and type the elements of usable exports.

Each raw element row is classified in one projection: the table it is bound for,
its kind (stage, metric or measurement), and the first rule it breaks, if any.
Accepted elements become typed rows; the others go to a quarantine with one
reason; records of unknown types are skipped.  Apart from the one-summary-per-date
rule, which needs a small window per export and date, everything here is a narrow
per-row transformation, so it runs in the scan's stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals import codes
from vitals.functions import is_number, to_instant, to_number, to_real_date
from vitals.operators.exports import usable_exports

SUMMARY_NUMBER_COLUMNS = [
    ("active_energy_burned", "active_energy"),
    ("active_energy_burned_goal", "active_energy_goal"),
    ("apple_exercise_time", "exercise_minutes"),
    ("apple_exercise_time_goal", "exercise_goal"),
    ("apple_stand_hours", "stand_hours"),
    ("apple_stand_hours_goal", "stand_goal"),
]
# Texts after the date, in column order; they pick which repeated summary is kept.
SUMMARY_VALUE_TEXTS = [
    "active_energy_burned",
    "active_energy_burned_goal",
    "active_energy_burned_unit",
    "apple_exercise_time",
    "apple_exercise_time_goal",
    "apple_stand_hours",
    "apple_stand_hours_goal",
]
WORKOUT_NUMBER_COLUMNS = [
    ("duration", "duration"),
    ("total_distance", "total_distance"),
    ("total_energy_burned", "total_energy"),
]

SAMPLE_COLUMNS = [
    "subject_id", "export_id", "table_name", "kind", "source_name", "source_version", "unit", "value",
    "start_date", "end_date", "creation_date",
]
WORKOUT_COLUMNS = [
    "subject_id", "export_id", "workout_type", "source_name", "source_version", "duration", "total_distance",
    "total_energy", "start_date", "end_date", "creation_date",
]
ACTIVITY_COLUMNS = [
    "subject_id", "date", "active_energy", "active_energy_goal", "exercise_minutes", "exercise_goal",
    "stand_hours", "stand_goal",
]
REJECT_COLUMNS = ["element", "export_id", "subject_id", "reason", "label"]


def _bad_time(*cols: str, optional: Iterable[str] = ()) -> Column:
    bad = F.lit(False)
    for c in cols:
        bad = bad | to_instant(c).isNull()
    for c in optional:
        bad = bad | (F.col(c).isNotNull() & to_instant(c).isNull())
    return bad


def _any_null(*cols: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def record_types_for(tables: Iterable[str]) -> list[str]:
    """Raw type identifiers that route to the given tables (used to push filters into the scan)."""
    wanted = set(tables)
    types = [codes.QUANTITY_PREFIX + s for s, (t, _) in codes.QUANTITY_TYPES.items() if t in wanted]
    if "sleep_sessions" in wanted:
        types.append(codes.SLEEP_TYPE)
    return types


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``table_name``, ``kind``, typed columns and ``reason`` to raw record rows.

    ``table_name`` is NULL for missing or unknown types (skipped); ``reason`` is NULL
    for accepted rows.
    """
    table = F.try_element_at(codes.record_table_map(), F.col("type"))
    is_sleep = F.col("type") == F.lit(codes.SLEEP_TYPE)
    is_quantity = table.isNotNull() & ~is_sleep
    kind = F.when(is_sleep, F.coalesce(F.try_element_at(codes.sleep_stage_map(), F.col("value")), F.col("value"))) \
        .otherwise(F.try_element_at(codes.record_kind_map(), F.col("type")))
    missing = _any_null("source_name", "start_date", "end_date", "value") | (is_quantity & F.col("unit").isNull())
    bad_time = _bad_time("start_date", "end_date", optional=["creation_date"])
    bad_number = is_quantity & ~is_number("value")
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_number, F.lit("bad_number"))
    )
    return records.select(
        "subject_id",
        "export_id",
        F.col("type").alias("raw_type"),
        F.col("start_date").alias("start_text"),
        table.alias("table_name"),
        kind.alias("kind"),
        "source_name",
        "source_version",
        "unit",
        F.when(is_quantity, to_number("value")).alias("value"),
        to_instant("start_date").alias("start_date"),
        to_instant("end_date").alias("end_date"),
        to_instant("creation_date").alias("creation_date"),
        F.when(table.isNotNull(), reason).alias("reason"),
    )


def snake_case_workout(c: Column | str) -> Column:
    """``HKWorkoutActivityTypeHighIntensityIntervalTraining`` -> ``high_intensity_interval_training``."""
    c = F.col(c) if isinstance(c, str) else c
    name = F.regexp_replace(c, "^" + codes.WORKOUT_TYPE_PREFIX, "")
    return F.lower(F.regexp_replace(name, r"(?<=[a-z0-9])([A-Z])", "_$1"))


def classify_workouts(workouts: DataFrame) -> DataFrame:
    missing = _any_null("workout_activity_type", "source_name", "start_date", "end_date")
    bad_time = _bad_time("start_date", "end_date", optional=["creation_date"])
    bad_number = F.lit(False)
    for raw, _ in WORKOUT_NUMBER_COLUMNS:
        bad_number = bad_number | (F.col(raw).isNotNull() & ~is_number(raw))
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_number, F.lit("bad_number"))
    )
    return workouts.select(
        "subject_id",
        "export_id",
        F.col("workout_activity_type").alias("raw_type"),
        F.col("start_date").alias("start_text"),
        snake_case_workout("workout_activity_type").alias("workout_type"),
        "source_name",
        "source_version",
        *[to_number(raw).alias(name) for raw, name in WORKOUT_NUMBER_COLUMNS],
        to_instant("start_date").alias("start_date"),
        to_instant("end_date").alias("end_date"),
        to_instant("creation_date").alias("creation_date"),
        reason.alias("reason"),
    )


def classify_summaries(summaries: DataFrame) -> DataFrame:
    """Validate activity summaries; all but one valid summary per person, export and date are repeats.

    The window is keyed by export and date, so even a very large export spreads
    over many small groups.
    """
    bad_number = F.lit(False)
    for raw, _ in SUMMARY_NUMBER_COLUMNS:
        bad_number = bad_number | (F.col(raw).isNotNull() & ~is_number(raw))
    date = to_real_date("date_components")
    first_reason = (
        F.when(F.col("date_components").isNull(), F.lit("missing_field"))
        .when(bad_number, F.lit("bad_number"))
        .when(date.isNull(), F.lit("bad_date"))
    )
    checked = summaries.select(
        "subject_id",
        "export_id",
        "date_components",
        *SUMMARY_VALUE_TEXTS,
        date.alias("date"),
        first_reason.alias("first_reason"),
    )
    w = Window.partitionBy("subject_id", "export_id", "date", F.col("first_reason").isNull()).orderBy(
        *[F.col(c).asc_nulls_first() for c in SUMMARY_VALUE_TEXTS]
    )
    ranked = checked.withColumn(
        "reason",
        F.when(F.col("first_reason").isNotNull(), F.col("first_reason")).when(
            F.row_number().over(w) > 1, F.lit("repeated_date")
        ),
    )
    return ranked.select(
        "subject_id",
        "export_id",
        F.col("date_components").alias("raw_type"),
        F.col("date_components").alias("start_text"),
        "date",
        *[to_number(raw).alias(name) for raw, name in SUMMARY_NUMBER_COLUMNS],
        "reason",
    )


class Ingest:
    """Classified elements of usable exports, derived lazily from the raw tables.

    ``exports`` is the export manifest; the element tables hold the attribute texts.
    ``record_tables`` optionally narrows the records read to those bound for the
    given tables; the narrowing is a filter on the raw type that reaches the scan.
    ``status`` may be given instead of ``exports`` when the usability decisions
    were already made (see ``usable_exports``).
    """

    def __init__(
        self,
        exports: DataFrame,
        health_records: DataFrame | None = None,
        workout_elements: DataFrame | None = None,
        activity_summaries: DataFrame | None = None,
        record_tables: Iterable[str] | None = None,
        status: DataFrame | None = None,
    ):
        self.status = status if status is not None else usable_exports(exports)
        self._records = health_records
        self._workouts = workout_elements
        self._summaries = activity_summaries
        self._record_types = record_types_for(record_tables) if record_tables is not None else None

    # -- export selection -------------------------------------------------
    def usable_ids(self) -> DataFrame:
        return self.status.where("usable").select("export_id")

    def current_ids(self) -> DataFrame:
        """Current exports with their owner: a row belongs to a current export only under its owner."""
        return self.status.where("is_current").select("export_id", "subject_id")

    def _in(self, df: DataFrame, current: bool) -> DataFrame:
        if current:
            return df.join(self.current_ids(), ["export_id", "subject_id"], "left_semi")
        return df.join(self.usable_ids(), "export_id", "left_semi")

    # -- classified elements ---------------------------------------------
    def records(self, current: bool = False) -> DataFrame:
        raw = self._records
        if self._record_types is not None:
            raw = raw.where(F.col("type").isin(self._record_types))
        return classify_records(self._in(raw, current))

    def workouts(self, current: bool = False) -> DataFrame:
        return classify_workouts(self._in(self._workouts, current))

    def summaries(self, current: bool = False) -> DataFrame:
        return classify_summaries(self._in(self._summaries, current))

    # -- typed tables -----------------------------------------------------
    def typed_records(self, current: bool = False) -> DataFrame:
        r = self.records(current)
        return r.where(F.col("table_name").isNotNull() & F.col("reason").isNull()).select(*SAMPLE_COLUMNS)

    def typed_workouts(self) -> DataFrame:
        return self.workouts(current=True).where(F.col("reason").isNull()).select(*WORKOUT_COLUMNS)

    def typed_activity_summary(self) -> DataFrame:
        return self.summaries(current=True).where(F.col("reason").isNull()).select(*ACTIVITY_COLUMNS)

    # -- quarantine and accounting ---------------------------------------
    def _tagged(self) -> DataFrame:
        """Every element of usable exports with its element kind, bound table and reason."""
        recs = self.records().select(
            F.lit("Record").alias("element"), "export_id", "subject_id", "table_name", "reason",
            "raw_type", "start_text",
        )
        wos = self.workouts().select(
            F.lit("Workout").alias("element"), "export_id", "subject_id",
            F.lit(codes.WORKOUTS_TABLE).alias("table_name"), "reason", "raw_type", "start_text",
        )
        sums = self.summaries().select(
            F.lit("ActivitySummary").alias("element"), "export_id", "subject_id",
            F.lit(codes.ACTIVITY_TABLE).alias("table_name"), "reason", "raw_type", "start_text",
        )
        return recs.unionByName(wos).unionByName(sums)

    def rejects(self) -> DataFrame:
        return self._tagged().where(F.col("reason").isNotNull() & F.col("table_name").isNotNull()).select(
            "element", "export_id", "subject_id", "reason", F.col("raw_type").alias("label")
        )

    def counts(self) -> DataFrame:
        """Per export, outcome and table: elements accepted, rejected and skipped.

        Partial aggregation runs before the shuffle, so a huge export sends only a
        few rows per task.
        """
        outcome = (
            F.when(F.col("table_name").isNull(), F.lit("skipped"))
            .when(F.col("reason").isNotNull(), F.lit("rejected"))
            .otherwise(F.lit("accepted"))
        )
        counts = (
            self._tagged()
            .select("export_id", outcome.alias("outcome"), "table_name")
            .groupBy("export_id", "outcome", "table_name")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        owners = self.status.select("export_id", "subject_id")
        return counts.join(owners, "export_id").select("export_id", "subject_id", "outcome", "table_name", "n")

    def selective(self, since: str, tables: Iterable[str] | None) -> DataFrame:
        """Elements dated on or after ``since`` (raw text) and bound for ``tables``.

        An empty or missing ``tables`` keeps every table; an unknown name is an error.
        """
        chosen = list(tables or [])
        unknown = sorted(set(chosen) - set(codes.ALL_TABLES))
        if unknown:
            raise ValueError(f"unknown table names: {unknown}")
        kept = self._tagged().where(
            F.col("table_name").isNotNull()
            & F.col("reason").isNull()
            & (F.col("start_text") >= F.lit(since))
        )
        if chosen:
            kept = kept.where(F.col("table_name").isin(chosen))
        return kept.select("element", "export_id", "subject_id", "table_name", "start_text")


class ClassifiedIngest(Ingest):
    """An ``Ingest`` over element frames that are already classified (for example staged on disk).

    ``records``, ``workouts`` and ``summaries`` are the outputs of ``classify_records``,
    ``classify_workouts`` and ``classify_summaries`` for the usable exports of ``status``.
    """

    def __init__(self, status: DataFrame, records: DataFrame, workouts: DataFrame, summaries: DataFrame):
        self.status = status
        self._classified = {"records": records, "workouts": workouts, "summaries": summaries}

    def _pick(self, kind: str, current: bool) -> DataFrame:
        df = self._classified[kind]
        if not current:
            return df
        return df.join(self.current_ids(), ["export_id", "subject_id"], "left_semi")

    def records(self, current: bool = False) -> DataFrame:
        return self._pick("records", current)

    def workouts(self, current: bool = False) -> DataFrame:
        return self._pick("workouts", current)

    def summaries(self, current: bool = False) -> DataFrame:
        return self._pick("summaries", current)


def current_samples(ingest: Ingest) -> DataFrame:
    """Typed samples of every person's current export: the stored sample table."""
    return ingest.typed_records(current=True)


# ---------------------------------------------------------------------------
# SQL statements of the same results, for DuckDB over the raw tables.
# ---------------------------------------------------------------------------

NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ?[+-][0-9]{4}$"


def _sql_num(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_matches({t}, '{NUMBER_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _sql_time(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({c}, '{TIME_RE}') THEN "
        f"try_strptime(regexp_replace({c}, ' ?([+-][0-9]{{4}})$', ' \\1'), '%Y-%m-%d %H:%M:%S %z') END)"
    )


def _sql_map_case(col: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {col} {whens} END)"


_TABLE_CASE = _sql_map_case(
    "type",
    {**{codes.QUANTITY_PREFIX + s: t for s, (t, _) in codes.QUANTITY_TYPES.items()}, codes.SLEEP_TYPE: "sleep_sessions"},
)
_KIND_CASE = _sql_map_case("type", {codes.QUANTITY_PREFIX + s: k for s, (_, k) in codes.QUANTITY_TYPES.items() if k})
_STAGE_CASE = _sql_map_case("value", {codes.SLEEP_VALUE_PREFIX + s: v for s, v in codes.SLEEP_STAGES.items()})

# CTEs over the raw tables: export status, classified records, workouts and summaries.
INGEST_CTES_SQL = f"""
status AS (
  SELECT export_id, subject_id, received_at, reason IS NULL AS usable, reason, export_instant,
    (reason IS NULL AND row_number() OVER (PARTITION BY subject_id, reason IS NULL
       ORDER BY export_instant DESC NULLS LAST, received_at DESC NULLS LAST, export_id DESC) = 1) AS is_current
  FROM (
    SELECT export_id, subject_id, received_at,
      CASE
        WHEN NOT ((archive_member IS NULL AND coalesce(ends_with(file_path, '.xml'), false))
                  OR coalesce(ends_with(archive_member, 'export.xml'), false)) THEN 'no_export_member'
        WHEN NOT coalesce(ends_with(regexp_replace(tail_text, '\\s+$', ''), '</HealthData>'), false) THEN 'truncated'
      END AS reason,
      {_sql_time('export_date')} AS export_instant
    FROM exports)
),
rec AS (
  SELECT r.subject_id, r.export_id, r.type AS raw_type, r.start_date AS start_text,
    {_TABLE_CASE.replace('type', 'r.type', 1)} AS table_name,
    CASE WHEN r.type = '{codes.SLEEP_TYPE}' THEN coalesce({_STAGE_CASE.replace('value', 'r.value', 1)}, r.value)
         ELSE {_KIND_CASE.replace('type', 'r.type', 1)} END AS kind,
    r.source_name, r.source_version, r.unit, r.value AS value_text, r.end_date AS end_text,
    {_sql_time('r.start_date')} AS start_ts, {_sql_time('r.end_date')} AS end_ts,
    {_sql_time('r.creation_date')} AS creation_ts, r.creation_date AS creation_text,
    s.is_current AND r.subject_id = s.subject_id AS is_current, s.subject_id AS owner
  FROM health_records r JOIN status s ON r.export_id = s.export_id AND s.usable
),
rec_c AS (
  SELECT *, table_name IS NOT NULL AND raw_type <> '{codes.SLEEP_TYPE}' AS is_quantity FROM rec
),
records AS (
  SELECT subject_id, export_id, raw_type, start_text, table_name, kind, source_name, source_version, unit,
    CASE WHEN is_quantity THEN {_sql_num('value_text')} END AS value,
    start_ts AS start_date, end_ts AS end_date, creation_ts AS creation_date, is_current, owner,
    CASE WHEN table_name IS NULL THEN NULL
      WHEN source_name IS NULL OR start_text IS NULL OR end_text IS NULL OR value_text IS NULL
        OR (is_quantity AND unit IS NULL) THEN 'missing_field'
      WHEN start_ts IS NULL OR end_ts IS NULL OR (creation_text IS NOT NULL AND creation_ts IS NULL) THEN 'bad_time'
      WHEN is_quantity AND {_sql_num('value_text')} IS NULL THEN 'bad_number'
    END AS reason
  FROM rec_c
),
samples AS (
  SELECT subject_id, export_id, table_name, kind, source_name, source_version, unit, value,
    start_date, end_date, creation_date
  FROM records WHERE is_current AND table_name IS NOT NULL AND reason IS NULL
),
wo AS (
  SELECT w.*, s.is_current AND w.subject_id = s.subject_id AS is_current, s.subject_id AS owner,
    {_sql_time('w.start_date')} AS start_ts, {_sql_time('w.end_date')} AS end_ts,
    {_sql_time('w.creation_date')} AS creation_ts
  FROM workout_elements w JOIN status s ON w.export_id = s.export_id AND s.usable
),
workouts_all AS (
  SELECT subject_id, export_id, workout_activity_type AS raw_type, start_date AS start_text, is_current, owner,
    lower(regexp_replace(regexp_replace(workout_activity_type, '^{codes.WORKOUT_TYPE_PREFIX}', ''),
      '([a-z0-9])([A-Z])', '\\1_\\2', 'g')) AS workout_type_1,
    source_name, source_version,
    {_sql_num('duration')} AS duration, {_sql_num('total_distance')} AS total_distance,
    {_sql_num('total_energy_burned')} AS total_energy,
    start_ts AS start_date, end_ts AS end_date, creation_ts AS creation_date,
    CASE
      WHEN workout_activity_type IS NULL OR source_name IS NULL OR start_date IS NULL OR end_date IS NULL
        THEN 'missing_field'
      WHEN start_ts IS NULL OR end_ts IS NULL OR (creation_date IS NOT NULL AND creation_ts IS NULL) THEN 'bad_time'
      WHEN (duration IS NOT NULL AND {_sql_num('duration')} IS NULL)
        OR (total_distance IS NOT NULL AND {_sql_num('total_distance')} IS NULL)
        OR (total_energy_burned IS NOT NULL AND {_sql_num('total_energy_burned')} IS NULL) THEN 'bad_number'
    END AS reason
  FROM wo
),
summ AS (
  SELECT a.*, s.is_current AND a.subject_id = s.subject_id AS is_current, s.subject_id AS owner,
    CASE WHEN regexp_matches(a.date_components, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
      THEN CAST(try_strptime(a.date_components, '%Y-%m-%d') AS DATE) END AS date,
    CASE
      WHEN a.date_components IS NULL THEN 'missing_field'
      WHEN {' OR '.join(f"(a.{c} IS NOT NULL AND {_sql_num('a.' + c)} IS NULL)" for c, _ in SUMMARY_NUMBER_COLUMNS)}
        THEN 'bad_number'
    END AS r1
  FROM activity_summaries a JOIN status s ON a.export_id = s.export_id AND s.usable
),
summaries_all AS (
  SELECT subject_id, export_id, date_components AS raw_type, date_components AS start_text, is_current, owner,
    date,
    {', '.join(f"{_sql_num(c)} AS {n}" for c, n in SUMMARY_NUMBER_COLUMNS)},
    CASE WHEN r1 IS NOT NULL THEN r1
      WHEN date IS NULL THEN 'bad_date'
      WHEN row_number() OVER (PARTITION BY subject_id, export_id, date, (r1 IS NULL AND date IS NOT NULL)
        ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in SUMMARY_VALUE_TEXTS)}) > 1 THEN 'repeated_date'
    END AS reason
  FROM summ
),
tagged AS (
  SELECT 'Record' AS element, export_id, subject_id, owner, table_name, reason, raw_type, start_text FROM records
  UNION ALL
  SELECT 'Workout', export_id, subject_id, owner, 'workouts', reason, raw_type, start_text FROM workouts_all
  UNION ALL
  SELECT 'ActivitySummary', export_id, subject_id, owner, 'activity_summary', reason, raw_type, start_text
  FROM summaries_all
)
"""

TYPED_RECORDS_SQL = (
    "WITH " + INGEST_CTES_SQL
    + "SELECT subject_id, export_id, table_name, kind, source_name, source_version, unit, value, start_date, "
    "end_date, creation_date FROM records WHERE table_name IS NOT NULL AND reason IS NULL"
)
LOAD_EXPORTS_SQL = "WITH " + INGEST_CTES_SQL + "SELECT * FROM samples"
RECORD_REJECTS_SQL = (
    "WITH " + INGEST_CTES_SQL
    + "SELECT element, export_id, subject_id, reason, raw_type AS label FROM tagged "
    "WHERE reason IS NOT NULL AND table_name IS NOT NULL"
)
INGEST_COUNTS_SQL = (
    "WITH " + INGEST_CTES_SQL
    + """SELECT export_id, owner AS subject_id,
  CASE WHEN table_name IS NULL THEN 'skipped' WHEN reason IS NOT NULL THEN 'rejected' ELSE 'accepted' END AS outcome,
  table_name, count(*) AS n
FROM tagged GROUP BY ALL"""
)
TYPED_WORKOUTS_SQL = (
    "WITH " + INGEST_CTES_SQL
    + """SELECT subject_id, export_id, lower(workout_type_1) AS workout_type, source_name, source_version,
  duration, total_distance, total_energy, start_date, end_date, creation_date
FROM workouts_all WHERE is_current AND reason IS NULL"""
)
TYPED_ACTIVITY_SUMMARY_SQL = (
    "WITH " + INGEST_CTES_SQL
    + f"SELECT subject_id, date, {', '.join(n for _, n in SUMMARY_NUMBER_COLUMNS)} "
    "FROM summaries_all WHERE is_current AND reason IS NULL"
)


def selective_load_sql(since: str, tables: list[str]) -> str:
    table_filter = ("AND table_name IN (" + ", ".join(f"'{t}'" for t in tables) + ")") if tables else ""
    return (
        "WITH " + INGEST_CTES_SQL
        + f"""SELECT element, export_id, subject_id, table_name, start_text FROM tagged
WHERE table_name IS NOT NULL AND reason IS NULL AND start_text >= '{since}' {table_filter}"""
    )


FILTERED_LOAD_SQL = "WITH " + INGEST_CTES_SQL + """SELECT subject_id, export_id, table_name, kind, source_name, source_version,
  unit, value, start_date, end_date, creation_date
FROM records WHERE is_current AND reason IS NULL AND start_text >= '2024-07-01'
  AND table_name IN ('step_counts', 'heart_rate_samples', 'sleep_sessions')"""
WITHDRAW_EXPORTS_SQL = LOAD_EXPORTS_SQL.replace("FROM exports", """FROM (SELECT * FROM exports
  WHERE NOT coalesce(received_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00', false)
) AS exports""")
ERASE_SUBJECTS_SQL = LOAD_EXPORTS_SQL + " WHERE subject_id NOT IN ('subj-000000000', 'subj-000000007')"
SELECTIVE_LOAD_SQL = selective_load_sql("2024-07-01", ["step_counts", "sleep_sessions", "activity_summary"])
