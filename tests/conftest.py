"""Shared fixtures: one local Spark session and a DuckDB runner for reference SQL.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from leadpulse.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="leadpulse-test-")
    session = build_session(
        "local[4]", app_name="leadpulse-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": checkpoint,
               "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"


TABLES = ("campaign_activities", "sequence_actions", "outreach_sequences", "campaigns")


def duckdb_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def spark_rows(df):
    return [d for d in df.columns], normalize(df.collect())


def assert_same_rows(df, tables_dir: str, sql: str):
    cols, got = spark_rows(df)
    ref_cols, ref = duckdb_rows(tables_dir, sql)
    assert cols == ref_cols
    ref = normalize(ref)
    assert len(got) == len(ref)
    assert got == ref
