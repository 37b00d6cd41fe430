"""Laws of the stored ingest: replacing, merging twice, stopping and restarting, streaming."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from vitals import jobs
from vitals.plans import erase
from vitals.plans.store import Store
from vitals.sources.tables import RawTables


@pytest.fixture(scope="module")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def expected(spark, tiny):
    return rows_of(jobs.stored_samples(spark, tiny).collect())


def _elements(raw):
    return raw.health_records, raw.workout_elements, raw.activity_summaries


def test_full_load_equals_lazy_samples_and_is_idempotent(spark, tiny, scratch, expected):
    store_root = f"{scratch}/store"
    assert rows_of(jobs.load_exports(spark, tiny, store_root=store_root).collect()) == expected
    assert rows_of(jobs.load_exports(spark, tiny, store_root=store_root).collect()) == expected


def test_stream_in_several_batches_equals_full_load(spark, tiny, scratch, expected):
    incoming = f"{scratch}/incoming"
    spark.read.parquet(f"{tiny}/exports.parquet").repartitionByRange(4, "received_at").write.parquet(incoming)
    got = rows_of(jobs.stream_ingest_exports(spark, tiny, store_root=f"{scratch}/s1", incoming=incoming).collect())
    assert got == expected
    steps = rows_of(jobs.stream_daily_steps(spark, tiny, store_root=f"{scratch}/s2", incoming=incoming).collect())
    assert steps == rows_of(jobs.daily_steps(spark, tiny).collect())


def test_strict_load_fails_before_writing(spark, tiny, scratch):
    store_root = f"{scratch}/strict"
    with pytest.raises(ValueError, match="rejected elements"):
        jobs.load_exports(spark, tiny, store_root=store_root, strict=True)
    assert Store(spark, store_root).read("samples").count() == 0


def test_compaction_keeps_exactly_the_visible_rows(spark, tiny, scratch, expected):
    store_root = f"{scratch}/store"
    jobs.reload_subjects(spark, tiny, store_root=store_root)
    old = Store(spark, store_root)
    new = old.compact_into(f"{scratch}/compacted")
    assert rows_of(new.read("samples").collect()) == expected
    for name in ["workouts", "activity_summary", "record_rejects", "ingest_counts"]:
        assert rows_of(new.read(name).collect()) == rows_of(old.read(name).collect()), name


def test_stream_over_a_folder_keeps_totals_through_a_stop_and_a_compaction(spark, tiny, scratch, monkeypatch):
    import shutil

    from vitals.streaming import stream_ingest

    root, store_root = f"{scratch}/raw", f"{scratch}/store"
    shutil.copytree(tiny, root, ignore=shutil.ignore_patterns("exports.parquet"))
    os.chmod(root, 0o755)  # the copy of a read-only folder is read-only too
    spark.read.parquet(f"{tiny}/exports.parquet").repartition(3).write.parquet(f"{root}/exports.parquet")

    def stop(*args):
        raise RuntimeError("stopped between the samples and the totals")

    with monkeypatch.context() as patch:
        patch.setattr(stream_ingest, "refresh_daily_steps", stop)
        with pytest.raises(Exception, match="stopped"):
            jobs.stream_daily_steps(spark, root, store_root=store_root)
    expected = rows_of(jobs.daily_steps(spark, tiny).collect())
    assert rows_of(jobs.stream_daily_steps(spark, root, store_root=store_root).collect()) == expected
    compact = Store(spark, store_root).compact_into(f"{scratch}/compact")
    assert rows_of(stream_ingest.stored_daily_steps(compact).collect()) == expected


def test_a_filtered_load_refuses_unknown_tables_and_changes_nothing_when_repeated(spark, tiny, scratch, expected):
    store = Store(spark, f"{scratch}/store")
    jobs.load_exports(spark, tiny, store_root=store.root)
    with pytest.raises(ValueError, match="unknown table names"):
        jobs.filtered_load(spark, tiny, tables=["step_counts", "moods"], store_root=store.root)
    assert rows_of(store.read("samples").collect()) == expected
    once = rows_of(jobs.filtered_load(spark, tiny, tables=["step_counts"], store_root=store.root).collect())
    assert once and store.read("workouts").isEmpty() and store.read("activity_summary").isEmpty()
    assert rows_of(jobs.filtered_load(spark, tiny, tables=["step_counts"], store_root=store.root).collect()) == once


def test_no_file_of_the_new_store_holds_erased_people(spark, tiny, scratch, monkeypatch):
    old, gone = Store(spark, f"{scratch}/old"), "subj-000000000"
    jobs.load_exports(spark, tiny, store_root=old.root)
    jobs.load_labs(spark, tiny, store_root=old.root)
    jobs.publish_reports(spark, tiny, store_root=old.root)

    def stop(*args):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(Store, "commit", stop)
        with pytest.raises(RuntimeError):
            erase.erase_subjects(old, [gone, "nobody"], f"{scratch}/new")
    new = erase.erase_subjects(old, [gone, "nobody"], f"{scratch}/new")
    exports = [r.export_id for r in RawTables(spark, tiny).exports.where(F.col("subject_id") == gone).collect()]
    for name in os.listdir(new.root):
        if name != "erased":
            files = spark.read.schema("subject_id string, export_id long").parquet(f"{new.root}/{name}")
            assert files.where((F.col("subject_id") == gone) | F.col("export_id").isin(exports)).isEmpty(), name
    others = rows_of(old.read("samples").where(F.col("subject_id") != gone).collect())
    assert rows_of(jobs.load_exports(spark, tiny, store_root=new.root).collect()) == others
    assert new.read_lab_rejects().count() == old.read_lab_rejects().where(F.col("subject_id") != gone).count()


def test_lists_that_were_never_written_cost_no_shuffle(spark, scratch):
    store = Store(spark, f"{scratch}/new")
    elements = spark.range(10).selectExpr("id AS export_id", "CAST(id AS STRING) AS subject_id")
    kept = elements.join(store.erased(), "subject_id", "left_anti").join(store.withdrawn(), "export_id", "left_anti")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert kept.count() == 10 and store.loads().count() == 0
