"""Take back exports that were uploaded by mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.plans.ingest import merge_batch
from vitals.plans.store import Store


def withdraw_exports(
    store: Store, withdrawn: DataFrame, exports: DataFrame, health_records: DataFrame, workout_elements: DataFrame,
    activity_summaries: DataFrame,
) -> None:
    """Let everybody whose stored export is ``withdrawn`` (``export_id``) fall back to their best other one.

    The exports are first put on the store's durable list, which hides their rows at once and which every later load
    respects.  Then the other exports of the people concerned are loaded again, also where the store still holds an
    older load, so that reports made from the withdrawn data count as outdated.  Nobody else's rows are touched.
    After a stop, calling this again completes the withdrawal; once complete, it changes nothing.
    """
    store.add_withdrawn(withdrawn)
    people = store.people_to_restore()
    if people.isEmpty():
        return
    load_id, _ = merge_batch(
        store, exports.join(people, "subject_id", "left_semi"), health_records, workout_elements, activity_summaries,
        replace=True,
    )
    # Whoever has no usable export left gets an empty load.
    empty = store.people_to_restore().select(
        "subject_id", F.lit(None).cast("long").alias("export_id"),
        *[F.lit(None).cast("timestamp").alias(c) for c in ("export_instant", "received_at")],
    )
    store.commit(empty, store.processed().limit(0), load_id)
