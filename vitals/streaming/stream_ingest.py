"""Continuous ingest: received exports as a stream of uploads, merged into the store per micro-batch.

The export manifest is read with Structured Streaming as files arrive.  Each
micro-batch is merged exactly like a batch upsert, so the stored samples stay
equal to a full load over everything received so far, whatever way the stream is
cut into batches.  An export carries a person's whole history at once, so there is
no event-time watermark (one would drop old samples of a new export); progress is
tracked by the stream checkpoint and, for replays after a failure, by the store's
processed-export log, which makes a replayed batch a no-op.

``stream_daily_steps`` keeps daily step totals current on the way: after each
batch it recomputes the totals of everybody whose samples are newer, from
their stored samples, and commits them as that person's new version, so days that
lost all samples disappear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitals.operators import series
from vitals.plans import ingest as ingest_plan
from vitals.plans.store import Store, short_list
from vitals.sources.tables import EXPORTS_SCHEMA


def refresh_daily_steps(store: Store, people: DataFrame, load_id: int) -> None:
    """Recompute and commit the daily step totals of ``people`` from their stored samples."""
    samples = store.read("samples").join(short_list(people.select("subject_id")), "subject_id", "left_semi")
    store.append_derived("daily_steps", series.daily_steps(samples), load_id)
    store.commit_derived("daily_steps", people, load_id)


def stored_daily_steps(store: Store) -> DataFrame:
    return store.read_derived("daily_steps")


def start_export_stream(
    spark: SparkSession,
    incoming: str,
    store: Store,
    health_records: DataFrame,
    workout_elements: DataFrame,
    activity_summaries: DataFrame,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    keep_daily_steps: bool = True,
):
    """Start the ingest stream over manifest files under ``incoming``; returns the ``StreamingQuery``.

    Runs with ``availableNow``: everything that has arrived is processed and the
    query stops; schedule it again (or use a processing-time trigger) for new files.
    """
    manifest = spark.readStream.schema(EXPORTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(incoming)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        pending = ingest_plan.pending_exports(store, batch)
        load_id, _ = ingest_plan.merge_batch(
            store, pending, health_records, workout_elements, activity_summaries
        )
        if keep_daily_steps:
            # Also finds people whose samples were stored before a stop, but not their totals.
            refresh_daily_steps(store, store.outdated("daily_steps"), load_id)

    return (
        manifest.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint or store.path("stream_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def run_export_stream(spark: SparkSession, incoming: str, store: Store, health_records: DataFrame,
                      workout_elements: DataFrame, activity_summaries: DataFrame, **options) -> Store:
    query = start_export_stream(
        spark, incoming, store, health_records, workout_elements, activity_summaries, **options
    )
    query.awaitTermination()
    return store
