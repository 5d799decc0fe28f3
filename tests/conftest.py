"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from etalage.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="etalage-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="etalage-test-ckpt-"))
    session.conf.set("etalage.output.dir", tempfile.mkdtemp(prefix="etalage-test-out-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of the folder as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in sorted(os.listdir(tables_dir)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, file)}')")
    return con
