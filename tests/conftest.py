"""Shared fixtures: one local Spark session, private store and checkpoint folders, test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "lexicon_sources",
    "entry_feed",
    "theme_groups",
    "glossary_pages",
    "compound_candidates",
    "raw_entry_lines",
)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lexispark-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lexispark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.lexispark.store", f"{scratch}/store")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def store_root(spark, tmp_path) -> str:
    """A fresh store folder for one test."""
    return str(tmp_path / "store")


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    """DuckDB with the lexicon tables of ``folder`` registered as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(value):
    """Comparable form of a collected value: floats rounded, rows and lists as tuples."""
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    out = [normalise(tuple(r)) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, type(x).__name__, str(x)) for x in r))
