"""The whole way from received files to the store: XML and zipped exports and lab CSV files in, typed tables out.

Every file is opened once, whatever tables it fills.  What is wrong with a file is stored as the reason why its
export can't be used, and what is wrong with single elements or lab lines goes to quarantine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vitals.plans.ingest import merge_batch
from vitals.plans.refresh import append_labs
from vitals.plans.store import Store
from vitals.sources.exports_zip import ELEMENT_ROW_SCHEMA, split_tables, unpack
from vitals.sources.labs_csv import unpack_lab_files

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _write_opened(files: DataFrame, folder: str) -> None:
    """Write the elements of all files.  A file is one row, so Python tasks get them one by one: many would fill the memory."""
    spark = files.sparkSession
    before = spark.conf.get(ROWS_PER_BATCH)
    spark.conf.set(ROWS_PER_BATCH, "1")
    try:
        unpack(files).write.partitionBy("table").parquet(folder)
    finally:
        spark.conf.set(ROWS_PER_BATCH, before)


def import_files(store: Store, export_files: DataFrame, lab_files: DataFrame) -> DataFrame:
    """Import files into ``store`` and return its samples.

    ``export_files`` has ``export_id``, ``subject_id``, ``file_path``, ``received_at``, ``size_bytes`` and
    ``content`` (see ``exports_zip.received_files``); ``lab_files`` has ``upload_id``, ``subject_id``,
    ``received_at`` and ``content``.  Exports and uploads that the store knows are not opened, so importing the
    same files again changes nothing.
    """
    new = export_files.join(store.processed().select("export_id"), "export_id", "left_anti")
    opened = f"{store.path('staging')}/files-{uuid.uuid4().hex}"
    _write_opened(new, opened)
    raw = split_tables(store.spark.read.schema(ELEMENT_ROW_SCHEMA).parquet(opened))
    load_id, _ = merge_batch(store, raw["exports"], raw["health_records"], raw["workout_elements"], raw["activity_summaries"])
    new_labs = lab_files.join(store.lab_uploads().select("upload_id"), "upload_id", "left_anti")
    append_labs(store, unpack_lab_files(new_labs), load_id)
    return store.read("samples")
