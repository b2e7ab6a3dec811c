"""Shared fixtures: one local Spark session and DuckDB views over the landed test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from kissa.session import build_session

FEED_TABLES = ["stores", "drink_orders", "hosted_events", "meetup_reservations", "meetup_exclusions",
               "clubs", "view_counts", "brochure_actions", "daily_targets", "monthly_targets",
               "form_items", "form_responses"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the landed tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="kissa-test-checkpoint-")
    session = build_session("kissa-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoint,
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duckdb.connect()
    for table in FEED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf001}/{table}.parquet')")
    yield con
    con.close()
