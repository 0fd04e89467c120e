"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) and the small ``odd`` copy comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("units", "primary_person", "charges", "damages", "endorsements", "restrictions")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="crashlens-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = SparkSession.builder
    if SparkSession.getActiveSession() is None:
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session = (
        builder.master("local[8]")
        .appName("crashlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    return (v is None, "" if v is None else (type(v).__name__, v))


def as_bag(rows) -> list[tuple]:
    """Rows as a sorted list of tuples, NULLs ordered last, for order-free comparison."""
    tuples = [tuple(r) for r in rows]
    return sorted(tuples, key=lambda t: tuple(_key(v) for v in t))
