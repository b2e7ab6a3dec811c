"""Each job against its reference SQL, run by DuckDB over the same landed tables.

Both the sf0.01 tables and the odd tables (nulls, repeated rows and keys) are checked.
"""

from __future__ import annotations

import duckdb
import pytest

from kissa import jobs
from kissa.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import FEED_TABLES, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    root = data_dir(request.param)
    con = duckdb.connect()
    for table in FEED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, landed, name):
    root, con = landed
    df = getattr(jobs, name)(spark, root)
    rows = con.execute(reference_sql(name)).fetchall()
    assert [d[0] for d in con.description] == df.columns
    assert_same_rows(df, rows)


@pytest.mark.parametrize("name", ["order_table", "meetup_table", "event_table", "shift_report_table",
                                  "daily_store_mart", "monthly_store_mart", "user_profile",
                                  "store_report_export", "period_close_status", "staff_shift_summary"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, duck_sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(jobs, name)(spark, sf001)
        assert_same_rows(df, duck_sf001.execute(reference_sql(name)).fetchall())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
