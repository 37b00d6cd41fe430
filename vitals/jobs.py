"""Runnable jobs over a folder of raw ingest tables.

Every function here takes a ``SparkSession`` and the folder that holds the raw
tables (``exports``, ``health_records``, ``workout_elements``,
``activity_summaries``, ``lab_rows``, ``subjects``; one Parquet dataset each) and
returns a lazy ``DataFrame``.  They wire the raw readers to the operators; the
operators themselves take and return DataFrames and can be reused on stored
tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.operators import exports as exports_ops
from vitals.operators import labs as labs_ops
from vitals.operators import comparisons, context, insights, reports, series, sessions
from vitals.operators.records import Ingest, current_samples
from vitals.plans import bundle, erase, publish, refresh, views, withdraw
from vitals.plans import ingest as ingest_plan
from vitals.plans.store import Store, default_root
from vitals.sources.tables import RawTables
from vitals.streaming import stream_ingest

# Default report parameters; every job accepts its own values.
AS_OF = "2024-12-31"


def ingest_for(spark: SparkSession, root: str, record_tables=None) -> Ingest:
    raw = RawTables(spark, root)
    return Ingest(
        raw.exports,
        raw.health_records,
        raw.workout_elements,
        raw.activity_summaries,
        record_tables=record_tables,
    )


def samples_for(spark: SparkSession, root: str, tables) -> DataFrame:
    """Stored-sample rows (current exports) bound for ``tables``, read lazily from the raw tables."""
    return current_samples(ingest_for(spark, root, record_tables=tables)).where(F.col("table_name").isin(list(tables)))


# -- ingest ----------------------------------------------------------------


def usable_exports(spark: SparkSession, root: str) -> DataFrame:
    """Whether each received export can be loaded, and each person's current export."""
    return exports_ops.usable_exports(RawTables(spark, root).exports).select(
        "export_id", "subject_id", "usable", "reason", "export_instant", "is_current"
    )


def typed_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every usable export, routed to its table and typed."""
    return ingest_for(spark, root).typed_records(current=False)


def record_rejects(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load every received export, then return the quarantine: elements that break a rule, with the first reason."""
    store = _store(spark, store_root)
    load_exports(spark, root, store_root=store.root)
    return store.read("record_rejects")


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per usable export: elements accepted per table, rejected and skipped."""
    return ingest_for(spark, root).counts()


def selective_load(
    spark: SparkSession, root: str, since: str = "2024-07-01",
    tables=("step_counts", "sleep_sessions", "activity_summary"),
) -> DataFrame:
    """Elements dated on or after ``since`` (raw text) that are bound for ``tables``."""
    return ingest_for(spark, root).selective(since, tables)


def typed_workouts(spark: SparkSession, root: str) -> DataFrame:
    """Typed workouts of each person's current export."""
    return ingest_for(spark, root).typed_workouts()


def typed_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One typed activity-ring row per person and date, from the current export."""
    return ingest_for(spark, root).typed_activity_summary()


def stored_samples(spark: SparkSession, root: str) -> DataFrame:
    """The sample table a full load stores, computed lazily without writing."""
    return current_samples(ingest_for(spark, root))


# -- derived series ----------------------------------------------------------

def daily_steps(spark: SparkSession, root: str) -> DataFrame:
    """Daily step total per person, over all sources and repeats."""
    return series.daily_steps(samples_for(spark, root, ["step_counts"]))


def daily_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily minimum, mean, maximum and count of heart-rate samples."""
    return series.daily_heart_rate(samples_for(spark, root, ["heart_rate_samples"]))


def hrv_trends(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean HRV with means of the last 7 and 30 daily rows."""
    return series.hrv_trends(samples_for(spark, root, ["hrv_samples"]))


def sleep_sessions_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per person and start day: first start, last end and stage seconds."""
    return series.sleep_sessions_summary(samples_for(spark, root, ["sleep_sessions"]))


def daily_sleep(spark: SparkSession, root: str) -> DataFrame:
    """Seconds per person, day and sleep stage."""
    return series.daily_sleep(samples_for(spark, root, ["sleep_sessions"]))


def daily_energy(spark: SparkSession, root: str) -> DataFrame:
    """Daily active and basal energy sums."""
    return series.daily_energy(samples_for(spark, root, ["active_energy", "basal_energy"]))


def daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Daily walking and running distance, labelled with one unit."""
    return series.daily_distance(samples_for(spark, root, ["distance_walking_running"]))


def vo2_max_trend(spark: SparkSession, root: str) -> DataFrame:
    """Every VO2 max reading with its day."""
    return series.vo2_max_trend(samples_for(spark, root, ["vo2_max"]))


def body_composition_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each body reading with the mean of the last 7 readings."""
    return series.body_composition_trend(samples_for(spark, root, ["body_measurements"]))


def dashboard_steps(spark: SparkSession, root: str) -> DataFrame:
    """Daily steps with 7- and 30-row rolling means."""
    return series.dashboard_steps(samples_for(spark, root, ["step_counts"]))


def dashboard_sleep(spark: SparkSession, root: str) -> DataFrame:
    """Hours asleep, deep and REM per person and sleep day."""
    return series.dashboard_sleep(samples_for(spark, root, ["sleep_sessions"]))


def dashboard_rhr(spark: SparkSession, root: str) -> DataFrame:
    """Daily lowest resting heart rate."""
    return series.dashboard_rhr(samples_for(spark, root, ["resting_heart_rate"]))


def dashboard_hrv(spark: SparkSession, root: str) -> DataFrame:
    """Daily HRV with its rolling means, under dashboard names."""
    return series.dashboard_hrv(samples_for(spark, root, ["hrv_samples"]))


def dashboard_spo2(spark: SparkSession, root: str) -> DataFrame:
    """Daily minimum and mean oxygen saturation times 100."""
    return series.dashboard_spo2(samples_for(spark, root, ["oxygen_saturation"]))


def dashboard_vo2(spark: SparkSession, root: str) -> DataFrame:
    """Every VO2 max reading as a dashboard point."""
    return series.dashboard_vo2(samples_for(spark, root, ["vo2_max"]))


def dashboard_bodyfat(spark: SparkSession, root: str) -> DataFrame:
    """Every body-fat reading, unscaled."""
    return series.dashboard_bodyfat(samples_for(spark, root, ["body_measurements"]))


def dashboard_weight(spark: SparkSession, root: str) -> DataFrame:
    """Every body-mass reading, in pounds where the unit is kg."""
    return series.dashboard_weight(samples_for(spark, root, ["body_measurements"]))


def dashboard_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard row per person and date found in any of five daily series."""
    return series.dashboard_scorecard(
        samples_for(
            spark, root, ["step_counts", "sleep_sessions", "resting_heart_rate", "hrv_samples", "oxygen_saturation"]
        )
    )


def dashboard_walking_speed(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean walking speed."""
    return series.dashboard_walking_speed(samples_for(spark, root, ["walking_metrics"]))


def dashboard_walking_asymmetry(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean walking asymmetry."""
    return series.dashboard_walking_asymmetry(samples_for(spark, root, ["walking_metrics"]))


def dashboard_respiratory_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean respiratory rate."""
    return series.dashboard_respiratory_rate(samples_for(spark, root, ["respiratory_rate"]))


def local_day_steps(spark: SparkSession, root: str) -> DataFrame:
    """Daily step totals with days cut in each person's home time zone."""
    return series.local_day_steps(samples_for(spark, root, ["step_counts"]), RawTables(spark, root).subjects)


def dashboard_exercise(spark: SparkSession, root: str) -> DataFrame:
    """Weekly exercise minutes from the current export's activity summaries."""
    return series.dashboard_exercise(ingest_for(spark, root).typed_activity_summary())


def dashboard_hrzones(spark: SparkSession, root: str) -> DataFrame:
    """Weekly heart-rate zone estimates from the current export's workouts."""
    return series.dashboard_hrzones(ingest_for(spark, root).typed_workouts())


def workout_weekly_load(spark: SparkSession, root: str) -> DataFrame:
    """Weekly workouts, minutes and energy per person and activity type."""
    return series.workout_weekly_load(ingest_for(spark, root).typed_workouts())


def merged_sleep_sessions(spark: SparkSession, root: str, gap_minutes: int = sessions.GAP_MINUTES) -> DataFrame:
    """True sleep sessions across midnight and devices, with time asleep counted once."""
    return sessions.merged_sleep_sessions(samples_for(spark, root, ["sleep_sessions"]), gap_minutes)


def workout_heart_zones(spark: SparkSession, root: str) -> DataFrame:
    """Heart rate measured during each workout."""
    return sessions.workout_heart_zones(
        ingest_for(spark, root).typed_workouts(), samples_for(spark, root, ["heart_rate_samples"]), RawTables(spark, root).subjects
    )


def activity_counted_once(spark: SparkSession, root: str) -> DataFrame:
    """Daily steps and distance with overlapping recordings of several devices counted once."""
    return sessions.activity_counted_once(samples_for(spark, root, sessions.ACTIVITY_TABLES))


def baseline_deviation(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Each day's resting heart rate, HRV and respiratory rate against the person's own last days."""
    return context.baseline_deviation(samples_for(spark, root, context.BASELINE_TABLES), days)


def export_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each person's current export keeps, adds and loses against the one before it."""
    ingest = ingest_for(spark, root)
    return comparisons.export_changes(ingest.status, ingest.typed_records())


# -- labs --------------------------------------------------------------------


def _labs(spark: SparkSession, root: str) -> DataFrame:
    return labs_ops.load_labs(RawTables(spark, root).lab_rows)


def load_labs(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Append all new lab uploads to the store and return its typed results; unreadable lines go to quarantine."""
    store = _store(spark, store_root)
    refresh.append_labs(store, RawTables(spark, root).lab_rows, store.next_load_id())
    return store.read_labs()


def lab_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lab lines that cannot be typed (no real date, or no finite number), with their reason."""
    return labs_ops.lab_rejects(RawTables(spark, root).lab_rows)


def lab_panels(spark: SparkSession, root: str) -> DataFrame:
    return labs_ops.lab_panels(_labs(spark, root))


def lab_status(spark: SparkSession, root: str) -> DataFrame:
    return labs_ops.lab_status(_labs(spark, root))


def lab_results(spark: SparkSession, root: str) -> DataFrame:
    return labs_ops.lab_results(_labs(spark, root))


def lab_groups(spark: SparkSession, root: str) -> DataFrame:
    return labs_ops.lab_groups(RawTables(spark, root).subjects, _labs(spark, root))


def lab_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return labs_ops.lab_status_counts(_labs(spark, root))


def lab_history(spark: SparkSession, root: str) -> DataFrame:
    return labs_ops.lab_history(_labs(spark, root))


def labs_in_context(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Each lab result beside the person's steps, sleep, heart rate and HRV of the days before."""
    return context.labs_in_context(_labs(spark, root), dashboard_scorecard(spark, root), days)


def dashboard_labs(spark: SparkSession, root: str) -> DataFrame:
    return labs_ops.dashboard_labs(_labs(spark, root))


# -- reports -----------------------------------------------------------------


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Newest VO2 max and body-fat reading per person over all history."""
    s = samples_for(spark, root, ["vo2_max", "body_measurements"])
    return reports.latest_reading(series.vo2_readings(s), series.bodyfat_readings(s))


def recent_exercise_avg(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_exercise_avg(dashboard_exercise(spark, root))


def sleep_nights(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    return reports.sleep_nights(dashboard_sleep(spark, root), as_of, days)


def health_summary(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Scorecard report: ten metrics per person over the lookback, with targets."""
    return reports.health_summary(
        _wide_with_readings(spark, root, series.SCORECARD_TABLES), recent_exercise_avg(spark, root), as_of, days
    )


def sleep_analysis(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    return reports.sleep_analysis(sleep_nights(spark, root, as_of, days), days)


def cardio_trends(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    s = samples_for(spark, root, ["vo2_max", "resting_heart_rate", "hrv_samples"])
    return reports.cardio_trends(
        series.dashboard_vo2(s), series.dashboard_rhr(s), series.dashboard_hrv(s), as_of, days
    )


def body_composition(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    s = samples_for(spark, root, ["body_measurements"])
    return reports.body_composition(series.dashboard_bodyfat(s), series.dashboard_weight(s), as_of, days)


def target_attainment(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    return reports.target_attainment(health_summary(spark, root, as_of, days))


def peer_comparison(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Each person's summary metrics among people of the same sex and birth decade."""
    return comparisons.peer_comparison(health_summary(spark, root, as_of, days), RawTables(spark, root).subjects)


def spo2_desaturation_days(spark: SparkSession, root: str, threshold: float = 90.0) -> DataFrame:
    s = samples_for(spark, root, ["oxygen_saturation", "sleep_sessions"])
    return reports.spo2_desaturation_days(series.dashboard_spo2(s), series.dashboard_sleep(s), threshold)


# -- dashboard analytics -----------------------------------------------------


def _wide_with_readings(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """The wide daily frame and the readings, from one scan of the records."""
    return series.daily_wide(samples_for(spark, root, [*tables, *series.READING_TABLES]), with_readings=True)


def metric_snapshot(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    """Latest value, short and long means and the recent values of the ten scorecard metrics."""
    points = insights.snapshot_points(_wide_with_readings(spark, root, series.SCORECARD_TABLES))
    return insights.metric_snapshot(points, dashboard_exercise(spark, root), as_of, days)


def trend_stats(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    """Min, max, mean and last value of eight health series over the last year."""
    wide = _wide_with_readings(spark, root, series.WIDE_TABLES)
    return insights.trend_stats(insights.trend_points(series.with_rolling(wide)), as_of, days)


def gait_stats(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    wide = series.daily_wide(samples_for(spark, root, ["walking_metrics", "step_counts"]))
    return insights.gait_stats(insights.gait_daily_points(wide), as_of, days)


def rhr_hrv_pairs(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    s = samples_for(spark, root, ["resting_heart_rate", "hrv_samples"])
    return insights.rhr_hrv_pairs(series.dashboard_rhr(s), series.dashboard_hrv(s), as_of, days)


def sleep_stage_pct_rolling(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    return insights.sleep_stage_pct_rolling(dashboard_sleep(spark, root), as_of, days)


def sleep_period_averages(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    return insights.sleep_period_averages(dashboard_sleep(spark, root), as_of, days)


def vo2_year_end_projection(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return insights.vo2_year_end_projection(dashboard_vo2(spark, root), as_of)


def walking_speed_histogram(spark: SparkSession, root: str, width: float = 0.25) -> DataFrame:
    return insights.walking_speed_histogram(dashboard_walking_speed(spark, root), width)


def steps_speed_correlation(spark: SparkSession, root: str) -> DataFrame:
    return insights.steps_speed_correlation(samples_for(spark, root, ["step_counts", "walking_metrics"]))


def sleep_timing(spark: SparkSession, root: str) -> DataFrame:
    return insights.sleep_timing(samples_for(spark, root, ["sleep_sessions"]))


def steps_monthly(spark: SparkSession, root: str) -> DataFrame:
    return insights.steps_monthly(daily_steps(spark, root))


# -- stored ingest ------------------------------------------------------------

# Exports received before this instant form the stored state that a reload batch is merged into.
RELOAD_CUTOFF_UTC = datetime(2024, 7, 1, tzinfo=timezone.utc)


def _store(spark: SparkSession, store_root: str | None) -> Store:
    return Store(spark, store_root or default_root(spark))


def load_exports(
    spark: SparkSession, root: str, store_root: str | None = None, strict: bool = False
) -> DataFrame:
    """Whole ingest: load every received export into a store and return the stored samples.

    Without ``store_root`` a fresh store is made under the session's shared checkpoint folder.
    With ``strict`` the load fails before writing when any element would be rejected.
    """
    raw = RawTables(spark, root)
    store = _store(spark, store_root)
    return ingest_plan.load_exports(
        spark, store, raw.exports, raw.health_records, raw.workout_elements, raw.activity_summaries, strict=strict
    )


def export_status(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load every received export, then return the stored decision about each: usable, or the reason why not."""
    store = _store(spark, store_root)
    load_exports(spark, root, store_root=store.root)
    return store.read("export_status").select("export_id", "subject_id", "usable", "reason")


def _full_store(spark: SparkSession, root: str, store_root: str | None) -> Store:
    """The store at ``store_root``, or a new one that holds all exports and lab uploads."""
    store = _store(spark, store_root)
    if store_root is None:
        load_exports(spark, root, store_root=store.root)
        load_labs(spark, root, store_root=store.root)
    return store


def filtered_load(
    spark: SparkSession, root: str, since: str = "2024-07-01",
    tables=("step_counts", "heart_rate_samples", "sleep_sessions", "workouts", "activity_summary"),
    store_root: str | None = None,
) -> DataFrame:
    """Load all exports anew, storing only what starts on or after ``since`` and is bound for ``tables``.

    Everything else that the store holds of these people disappears, in all tables.  An unknown table name is
    an error and changes nothing.  Returns the stored samples.
    """
    ingest_plan.check_tables(tables)
    store = _full_store(spark, root, store_root)
    raw = RawTables(spark, root)
    ingest_plan.merge_batch(
        store, raw.exports, raw.health_records, raw.workout_elements, raw.activity_summaries, since=since, tables=tables,
        replace=True,
    )
    return store.read("samples")


def erase_subjects(
    spark: SparkSession, root: str, people=("subj-000000000", "subj-000000007"), store_root: str | None = None,
    new_root: str | None = None,
) -> DataFrame:
    """Erase ``people`` into a new store, load everything again, and return its samples: those of everybody else."""
    store = _full_store(spark, root, store_root)
    new = erase.erase_subjects(store, people, new_root or default_root(spark))
    load_exports(spark, root, store_root=new.root)
    load_labs(spark, root, store_root=new.root)
    return new.read("samples")


def withdraw_exports(
    spark: SparkSession, root: str, received_from: datetime = datetime(2024, 12, 1, tzinfo=timezone.utc),
    received_before: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc), store_root: str | None = None,
) -> DataFrame:
    """Take back all exports received in a period; returns the stored samples, as if those had never arrived."""
    store = _full_store(spark, root, store_root)
    raw = RawTables(spark, root)
    start, end = (F.timestamp_seconds(F.lit(int(t.timestamp()))) for t in (received_from, received_before))
    wrong = raw.exports.where((F.col("received_at") >= start) & (F.col("received_at") < end))
    withdraw.withdraw_exports(store, wrong, raw.exports, raw.health_records, raw.workout_elements, raw.activity_summaries)
    return store.read("samples")


def publish_reports(spark: SparkSession, root: str, as_of: str = AS_OF, store_root: str | None = None) -> DataFrame:
    """Publish the five health reports from the stored tables; returns one row per reported value."""
    store = _full_store(spark, root, store_root)
    publish.publish_reports(store, as_of)
    return publish.published_values(store)


def reload_subjects(
    spark: SparkSession, root: str, cutoff: datetime = RELOAD_CUTOFF_UTC, store_root: str | None = None
) -> DataFrame:
    """Load exports received before ``cutoff``, then upsert the later ones as one batch.

    Only people whose batch export should be current over their stored one are
    replaced; everyone else keeps their stored rows.  Returns the stored samples.
    """
    raw = RawTables(spark, root)
    store = _store(spark, store_root)
    at = F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    exports = raw.exports
    elements = (raw.health_records, raw.workout_elements, raw.activity_summaries)
    ingest_plan.merge_batch(store, exports.where(F.col("received_at") < at), *elements)
    ingest_plan.merge_batch(store, exports.where(F.col("received_at") >= at), *elements)
    return store.read("samples")


def resume_ingest(
    spark: SparkSession, root: str, store_root: str | None = None
) -> DataFrame:
    """Restartable ingest in arrival order, in a few batches; returns the stored samples.

    Run it again with the same ``store_root`` after a stop: processed exports are skipped.
    """
    raw = RawTables(spark, root)
    store = _store(spark, store_root)
    ingest_plan.resume_ingest(
        store, raw.exports, raw.health_records, raw.workout_elements, raw.activity_summaries
    )
    return store.read("samples")


# -- streaming ----------------------------------------------------------------


def _stream_store(spark: SparkSession, root: str, store_root: str | None, incoming: str | None) -> Store:
    """Stream the export manifest into a store.

    ``incoming`` is a folder that receives manifest files; by default the raw
    folder's ``exports`` dataset is the stream's source.
    """
    raw = RawTables(spark, root)
    store = _store(spark, store_root)
    # The pattern makes the dataset one entry of the source, be it a file or a folder of part files.
    source = incoming or f"{root}/[e]xports.parquet"
    stream_ingest.run_export_stream(
        spark, source, store, raw.health_records, raw.workout_elements, raw.activity_summaries
    )
    return store


def stream_ingest_exports(
    spark: SparkSession, root: str, store_root: str | None = None, incoming: str | None = None
) -> DataFrame:
    """Continuous ingest of arriving exports; returns the stored samples once the stream is drained."""
    return _stream_store(spark, root, store_root, incoming).read("samples")


def stream_daily_steps(
    spark: SparkSession, root: str, store_root: str | None = None, incoming: str | None = None
) -> DataFrame:
    """Daily step totals kept current by the ingest stream, including corrections from replacements."""
    return stream_ingest.stored_daily_steps(_stream_store(spark, root, store_root, incoming))


# -- documents, ad-hoc SQL and the nightly refresh ----------------------------


def export_bundle_json(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """One dashboard JSON document per person: everyone in ``subjects``, with a usable export or with labs.

    People come from the small tables (people, export manifest, labs), so the
    element tables are read only for the series themselves.  With ``out_path``
    the documents are also written there as JSON lines.
    """
    raw = RawTables(spark, root)
    ingest = ingest_for(spark, root)
    samples = ingest.typed_records(current=True)
    workouts = ingest.typed_workouts()
    activity = ingest.typed_activity_summary()
    labs = labs_ops.load_labs(raw.lab_rows)
    people = (
        raw.subjects.select("subject_id")
        .unionByName(ingest.status.where("is_current").select("subject_id"))
        .unionByName(labs.select("subject_id"))
    )
    docs = bundle.bundles(people, samples, workouts, activity, labs)
    if out_path:
        bundle.write_bundles(docs, out_path)
    return docs


def sql_over_views(spark: SparkSession, root: str, text: str = views.EXAMPLE_QUERY) -> DataFrame:
    """Register every table and view of ``root`` by name and run one read-only SELECT over them."""
    views.register_views(spark, root)
    return views.read_only_sql(spark, text)


# Arrivals on or after this instant are "today's" in the nightly refresh job.
REFRESH_DAY_UTC = datetime(2024, 12, 1, tzinfo=timezone.utc)


def nightly_refresh(
    spark: SparkSession, root: str, day: datetime = REFRESH_DAY_UTC, store_root: str | None = None,
    out_path: str | None = None, as_of: str = AS_OF,
) -> DataFrame:
    """Bring a store up to ``day``, then refresh with everything that arrived from ``day`` on.

    Returns the rebuilt documents of the people whose samples or labs changed.
    """
    raw = RawTables(spark, root)
    store = _store(spark, store_root)
    at = F.timestamp_seconds(F.lit(int(day.timestamp())))
    elements = (raw.health_records, raw.workout_elements, raw.activity_summaries)
    earlier, earlier_labs = (t.where(F.col("received_at") < at) for t in (raw.exports, raw.lab_rows))
    refresh.nightly_refresh(store, earlier, *elements, earlier_labs, as_of)
    return refresh.nightly_refresh(store, raw.exports, *elements, raw.lab_rows, as_of, out_path=out_path)
