"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from caudal.session import OUTPUT_ROOT_CONF, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "caudal-tests", master="local[8]", conf={"spark.sql.shuffle.partitions": "8"}
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set(OUTPUT_ROOT_CONF, str(tmp_path_factory.mktemp("outputs")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the ledger tables of a folder as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for table in ("productos", "productos_vigencia", "movimientos", "movimientos_crudos"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con
