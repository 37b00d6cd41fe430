from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["subjects", "exports", "health_records", "workout_elements", "activity_summaries", "lab_rows"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("vitals-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitals-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="vitals-test-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        s = v.isoformat()
        if hasattr(v, "utcoffset") and v.utcoffset() is not None:
            s = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None).isoformat()
        return s
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(df, sql: str, root: str) -> int:
    """Compare a Spark result with a SQL statement over the same raw tables, as multisets of rows."""
    got = rows_of(df.collect())
    cur = duck(root).execute(sql)
    cols = [d[0] for d in cur.description]
    assert cols == df.columns, (cols, df.columns)
    want = rows_of(cur.fetchall())
    assert len(got) == len(want)
    assert got == want
    return len(got)
