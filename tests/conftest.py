"""Shared fixtures: one local Spark session, DuckDB views over the stored tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from casegrain.session import build_session

TABLE_NAMES = ("case_base", "static_0", "static_cb_0", "person_1", "applprev_1", "other_1",
               "deposit_1", "debitcard_1", "credit_bureau_a_1", "credit_bureau_b_1",
               "credit_bureau_b_2", "tax_registry_a_1")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="casegrain-test-")
    session = build_session("local[4]", "casegrain-tests", 8, {
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
        "spark.casegrain.outputDir": os.path.join(work, "outputs"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_views(tables_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_views(tables_dir("odd"))
