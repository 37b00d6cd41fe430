"""A person-keyed Parquet store with append-only data files and a commit log.

Layout under one root folder (on shared storage)::

    samples/            typed samples       partitioned by table_name, bucket
    workouts/           typed workouts      partitioned by bucket
    activity_summary/   typed summaries     partitioned by bucket
    record_rejects/     quarantined elements
    ingest_counts/      per-export element counts
    export_status/      usability decision for every processed export
    clinical_labs/, lab_rejects/   typed and quarantined lab lines
    daily_steps/, documents/, report_*/   tables derived per person, each with its own log
    erased/             people whose data must never be stored again
    withdrawn/          exports that were taken back and must never be loaded again
    loads/              commit log: which load holds each person's current export
    processed/          commit log: which exports have been processed, by which load

Every data row carries the ``load_id`` that wrote it.  A load first appends its
data files, then appends its rows to ``loads`` and ``processed``; only rows whose
load is named there are visible.  So a load that stops half-way leaves nothing
visible, re-running a load is harmless, and replacing a person's rows never
deletes or rewrites anyone else's files: readers take, per person, the load whose
export should be current (newest export date, then arrival, then id, then the
latest load).  Old data files stay until ``compact_into`` copies the live rows
to a new store root; nothing here deletes anything.

``bucket`` is a stable hash of ``subject_id`` so one person's rows sit together
and readers that want one person can prune partitions.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vitals.operators.records import ACTIVITY_COLUMNS, REJECT_COLUMNS, SAMPLE_COLUMNS, WORKOUT_COLUMNS

DEFAULT_BUCKETS = 16
# Lists of exports or people up to this many rows are sent to the elements they pick.
SHORT_LIST_ROWS = 1_000_000

S, L, D, TS, DT = StringType(), LongType(), DoubleType(), TimestampType(), DateType()


def _fields(*cols: tuple[str, object]) -> list[StructField]:
    return [StructField(n, t, True) for n, t in cols]


_TYPES = {
    "subject_id": S, "export_id": L, "table_name": S, "kind": S, "source_name": S, "source_version": S,
    "unit": S, "value": D, "start_date": TS, "end_date": TS, "creation_date": TS, "workout_type": S,
    "duration": D, "total_distance": D, "total_energy": D, "date": DT, "active_energy": D,
    "active_energy_goal": D, "exercise_minutes": D, "exercise_goal": D, "stand_hours": D, "stand_goal": D,
    "element": S, "reason": S, "label": S, "outcome": S, "n": L, "usable": BooleanType(),
    "export_instant": TS, "is_current": BooleanType(), "received_at": TS,
}

TABLE_COLUMNS: dict[str, list[str]] = {
    "samples": SAMPLE_COLUMNS,
    "workouts": WORKOUT_COLUMNS,
    "activity_summary": ACTIVITY_COLUMNS,
    "record_rejects": REJECT_COLUMNS,
    "ingest_counts": ["export_id", "subject_id", "outcome", "table_name", "n"],
    "export_status": ["export_id", "subject_id", "usable", "reason", "export_instant", "received_at"],
}
# Tables whose rows belong to a person's current export; the others belong to each processed export.
PERSON_TABLES = ("samples", "workouts", "activity_summary")
EXPORT_TABLES = ("record_rejects", "ingest_counts", "export_status")

LOADS_SCHEMA = StructType(_fields(
    ("subject_id", S), ("export_id", L), ("export_instant", TS), ("received_at", TS), ("load_id", L),
))
PROCESSED_SCHEMA = StructType(_fields(("export_id", L), ("subject_id", S), ("load_id", L)))
UPLOADS_SCHEMA = StructType(_fields(("upload_id", L), ("subject_id", S), ("load_id", L)))
LAB_SCHEMA = StructType(_fields(
    ("subject_id", S), ("upload_id", L), ("date", DT), ("test", S), ("value", D), ("unit", S), ("ref_low", D),
    ("ref_high", D), ("longevity_target", S), ("optimal", S),
))


def _table_schema(name: str) -> StructType:
    cols = [StructField(c, _TYPES[c], True) for c in TABLE_COLUMNS[name]]
    cols.append(StructField("load_id", L, True))
    cols.append(StructField("bucket", IntegerType(), True))
    return StructType(cols)


LAB_REJECTS_SCHEMA = StructType(_fields(
    ("subject_id", S), ("upload_id", L), ("date_text", S), ("test", S), ("value_text", S), ("reason", S),
))
ERASED_SCHEMA = StructType(_fields(("subject_id", S)))
WITHDRAWN_SCHEMA = StructType(_fields(("export_id", L)))
DAILY_STEPS_SCHEMA = StructType(_fields(("subject_id", S), ("date", DateType()), ("total_steps", DoubleType())))

INT, FLAG = IntegerType(), BooleanType()
# The published reports, with all their columns.
REPORT_SCHEMAS: dict[str, StructType] = {
    "health_summary": StructType(_fields(
        ("subject_id", S), ("period_days", INT), ("data_points", L), ("metric", S), ("value", D), ("target", D),
        ("lower_is_better", FLAG),
    )),
    "sleep_analysis": StructType(_fields(
        ("subject_id", S), ("period_days", INT), ("nights_recorded", L), ("total_hours", D), ("deep_hours", D),
        ("rem_hours", D), ("target_hours", D),
    )),
    "cardio_trends": StructType(_fields(
        ("subject_id", S), ("metric", S), ("d", DT), ("v", D), ("r7", D), ("r30", D), ("target", D),
        ("first_year_target", D), ("lower_is_better", FLAG),
    )),
    "body_composition": StructType(_fields(
        ("subject_id", S), ("metric", S), ("d", DT), ("v", D), ("target", D), ("lower_is_better", FLAG),
    )),
    "lab_results": StructType(_fields(
        ("subject_id", S), ("report_date", DT), ("panel", S), ("test", S), ("date", DT), ("value", D), ("unit", S),
        ("optimal_range", S), ("longevity_target", S), ("status", S),
    )),
}
# Tables that are derived per person from the stored ones.
DERIVED_SCHEMAS: dict[str, StructType] = {
    "daily_steps": DAILY_STEPS_SCHEMA,
    "documents": StructType(_fields(("subject_id", S), ("document", S))),
    **{f"report_{name}": schema for name, schema in REPORT_SCHEMAS.items()},
}


def bucket_of(subject: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(subject), F.lit(buckets)).cast("int")


def short_list(rows: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """``rows``, a list of exports or people, marked for broadcast in joins unless it is very long.

    An export has thousands of elements, so sending the list to them is far cheaper than shuffling all of
    them once per batch.  Spark picks the join for longer lists.  ``log`` is counted instead of ``rows`` when given:
    the rows that the list is made from, never fewer.
    """
    return F.broadcast(rows) if (rows if log is None else log).count() <= SHORT_LIST_ROWS else rows


def default_root(spark: SparkSession) -> str:
    """A fresh store folder under the session's shared checkpoint folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``.  Without it there is no
    folder that all executors are known to share, so a store needs an explicit root.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("name a store root, or set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/vitals-store-{uuid.uuid4().hex}"


class Store:
    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- raw access ---------------------------------------------------------
    def _read(self, name: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                # Known to be empty when a query is planned, so joins with it vanish instead of shuffling the other side.
                return self.spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
            raise

    def loads(self) -> DataFrame:
        return self._read("loads", LOADS_SCHEMA)

    def processed(self) -> DataFrame:
        return self._read("processed", PROCESSED_SCHEMA)

    def next_load_id(self) -> int:
        """A new load id: the current time in microseconds, and above every committed id.

        Ids of loads that stopped before committing are never handed out again,
        so their data files stay invisible for good.
        """
        row = self.loads().select("load_id").unionByName(self.processed().select("load_id")).agg(
            F.max("load_id")
        ).first()
        return max((row[0] or 0) + 1, time.time_ns() // 1000)

    # -- writing ------------------------------------------------------------
    def append(self, name: str, df: DataFrame, load_id: int) -> None:
        """Append data rows of one load.  They stay invisible until the load is committed."""
        out = df.select(*TABLE_COLUMNS[name]).withColumn("load_id", F.lit(load_id).cast("long")).withColumn(
            "bucket", bucket_of(F.col("subject_id"), self.buckets)
        )
        parts = ["table_name", "bucket"] if name == "samples" else ["bucket"]
        # ``rebalance`` clusters rows by folder but lets adaptive execution split a folder that holds a
        # very large person's rows over several tasks and merge small ones, so no write task is skewed.
        out.hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(self.path(name))

    def commit(self, loads: DataFrame, processed: DataFrame, load_id: int) -> None:
        """Make a load visible: first the person log, then the processed-export log."""
        lid = F.lit(load_id).cast("long")
        loads.select("subject_id", "export_id", "export_instant", "received_at", lid.alias("load_id")).hint(
            "rebalance"
        ).write.mode("append").parquet(self.path("loads"))
        processed.select("export_id", "subject_id", lid.alias("load_id")).hint("rebalance").write.mode(
            "append"
        ).parquet(self.path("processed"))

    # -- reading ------------------------------------------------------------
    def current_loads(self) -> DataFrame:
        """Per person, the committed load holding the export that should be current."""
        rank = F.struct("export_instant", "received_at", "export_id", "load_id")
        return self.loads().join(self.withdrawn(), "export_id", "left_anti").groupBy("subject_id").agg(
            F.max_by(F.struct("export_id", "export_instant", "received_at", "load_id"), rank).alias("c")
        ).select("subject_id", "c.export_id", "c.export_instant", "c.received_at", "c.load_id")

    def read(self, name: str) -> DataFrame:
        """Visible rows of a stored table, in its own columns."""
        data = self._read(name, _table_schema(name))
        if name in PERSON_TABLES:
            live = short_list(self.current_loads().select("subject_id", "load_id"), self.loads())
            return data.join(live, ["subject_id", "load_id"], "left_semi").select(*TABLE_COLUMNS[name])
        kept = self.processed().join(self.withdrawn(), "export_id", "left_anti")
        live = short_list(kept.groupBy("export_id").agg(F.max("load_id").alias("load_id")), self.processed())
        return data.join(live, ["export_id", "load_id"], "left_semi").select(*TABLE_COLUMNS[name])

    # -- derived per-person tables -------------------------------------------
    def append_derived(self, name: str, df: DataFrame, load_id: int) -> None:
        """Append rows of a table derived per person (e.g. daily totals); invisible until committed."""
        out = df.withColumn("load_id", F.lit(load_id).cast("long")).withColumn(
            "bucket", bucket_of(F.col("subject_id"), self.buckets)
        )
        out.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(self.path(name))

    def commit_derived(self, name: str, subjects: DataFrame, load_id: int) -> None:
        """Make a derived load visible for ``subjects``; their earlier rows stop being visible."""
        subjects.select("subject_id", F.lit(load_id).cast("long").alias("load_id")).hint("rebalance").write.mode(
            "append"
        ).parquet(self.path(f"{name}_log"))

    def _derived_log(self, name: str) -> DataFrame:
        return self._read(f"{name}_log", StructType(_fields(("subject_id", S), ("load_id", L))))

    def _derived_loads(self, name: str) -> DataFrame:
        return self._derived_log(name).groupBy("subject_id").agg(F.max("load_id").alias("load_id"))

    def derived_people(self, name: str) -> DataFrame:
        """Everybody who ever had rows in a derived table, or was committed without any."""
        return self._derived_loads(name).select("subject_id")

    def outdated(self, name: str, labs: bool = False) -> DataFrame:
        """People whose stored samples (or also ``labs``) are newer than their rows of a derived table."""
        stored = self.current_loads().select("subject_id", "load_id")
        if labs:
            uploads = self.lab_uploads().select("subject_id", "load_id")
            stored = stored.unionByName(uploads).groupBy("subject_id").agg(F.max("load_id").alias("load_id"))
        derived = self._derived_loads(name).withColumnRenamed("load_id", "derived")
        newer = F.col("derived").isNull() | (F.col("derived") < F.col("load_id"))
        return stored.join(derived, "subject_id", "left").where(newer).select("subject_id")

    def read_derived(self, name: str) -> DataFrame:
        schema = DERIVED_SCHEMAS[name]
        full = StructType(schema.fields + [StructField("load_id", L, True), StructField("bucket", IntegerType(), True)])
        live = short_list(self._derived_loads(name), self._derived_log(name))
        data = self._read(name, full)
        return data.join(live, ["subject_id", "load_id"], "left_semi").select(*schema.fieldNames())

    # -- lab uploads --------------------------------------------------------
    def lab_uploads(self) -> DataFrame:
        return self._read("lab_uploads", UPLOADS_SCHEMA)

    def commit_uploads(self, uploads: DataFrame, load_id: int) -> None:
        """Make appended lab rows of ``uploads`` visible; an upload loaded again replaces its earlier copy."""
        uploads.select("upload_id", "subject_id", F.lit(load_id).cast("long").alias("load_id")).hint(
            "rebalance"
        ).write.mode("append").parquet(self.path("lab_uploads"))

    def read_labs(self) -> DataFrame:
        """Visible typed lab rows: every committed upload once, each at its latest load."""
        return self._read_uploads("clinical_labs", LAB_SCHEMA)

    def read_lab_rejects(self) -> DataFrame:
        """Visible lab lines that could not be typed, with their reason."""
        return self._read_uploads("lab_rejects", LAB_REJECTS_SCHEMA)

    def _read_uploads(self, name: str, schema: StructType) -> DataFrame:
        full = StructType(schema.fields + [StructField("load_id", L, True), StructField("bucket", IntegerType(), True)])
        live = self.lab_uploads().groupBy("upload_id").agg(F.max("load_id").alias("load_id"))
        return self._read(name, full).join(live, ["upload_id", "load_id"], "left_semi").select(*schema.fieldNames())

    # -- erasure ------------------------------------------------------------
    def erased(self) -> DataFrame:
        """People whose data must not be stored."""
        return self._read("erased", ERASED_SCHEMA).distinct()

    def add_erased(self, people: DataFrame) -> None:
        people.select(F.col("subject_id").cast("string")).write.mode("append").parquet(self.path("erased"))

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """Rows that name no erased person and come from no export of one that this store has processed."""
        gone = self.erased()
        kept = rows.join(gone, "subject_id", "left_anti")
        if "export_id" in rows.columns:
            owned = self.processed().join(gone, "subject_id", "left_semi").select("export_id").distinct()
            kept = kept.join(owned, "export_id", "left_anti")
        return kept.select(*rows.columns)

    # -- withdrawal ---------------------------------------------------------
    def withdrawn(self) -> DataFrame:
        """Exports whose rows must not be read or loaded."""
        return self._read("withdrawn", WITHDRAWN_SCHEMA).distinct()

    def add_withdrawn(self, exports: DataFrame) -> None:
        exports.select(F.col("export_id").cast("long")).hint("rebalance").write.mode("append").parquet(self.path("withdrawn"))

    def people_to_restore(self) -> DataFrame:
        """People whose newest load is of a withdrawn export, so that nothing was loaded in its place yet."""
        gone = self.loads().join(self.withdrawn(), "export_id", "left_semi")
        gone = gone.groupBy("subject_id").agg(F.max("load_id").alias("gone"))
        kept = self.current_loads().select("subject_id", "load_id")
        return gone.join(kept, "subject_id", "left").where("load_id IS NULL OR load_id < gone").select("subject_id")

    # -- maintenance --------------------------------------------------------
    def compact_into(self, new_root: str) -> "Store":
        """Copy only the visible rows into a fresh store at ``new_root`` under one load; returns it.

        Superseded loads, uncommitted files and staging folders are left behind in
        this store, which can then be retired as a whole; nothing is deleted here.
        Erased people are left behind too, and the lists of them and of withdrawn exports are copied first.  If
        the copy stops half-way, run it again with the same ``new_root``.
        """
        new = Store(self.spark, new_root, self.buckets)
        load_id = self.next_load_id()
        new.add_erased(self.erased())
        new.add_withdrawn(self.withdrawn())
        kept = self.without_erased
        for name in TABLE_COLUMNS:
            new.append(name, kept(self.read(name)), load_id)
        for name in DERIVED_SCHEMAS:
            new.append_derived(name, kept(self.read_derived(name)), load_id)
            # People whose derived rows were out of date stay so: they are not committed.
            current = self.derived_people(name).join(self.outdated(name), "subject_id", "left_anti")
            new.commit_derived(name, kept(current), load_id)
        new.append_derived("clinical_labs", kept(self.read_labs()), load_id)
        new.append_derived("lab_rejects", kept(self.read_lab_rejects()), load_id)
        new.commit_uploads(kept(self.lab_uploads().select("upload_id", "subject_id").distinct()), load_id)
        new.commit(
            kept(self.current_loads()),
            kept(self.processed().select("export_id", "subject_id").distinct()),
            load_id,
        )
        return new

    def register_views(self) -> list[str]:
        """Register every stored table as a temporary view named after it."""
        names = list(TABLE_COLUMNS)
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names
