"""Every job runs on the odd tables (nulls, repeated rows and keys); invariants hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kissa import jobs
from kissa.plans.reference_sql import available
from tests.conftest import data_dir

EXTRA = ["approx_monthly_person_days", "approx_daily_visit_quantiles", "approx_store_reach",
         "person_identity_links", "visit_forecast"]


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.mark.parametrize("name", available() + EXTRA)
def test_job_runs_on_odd_rows(spark, odd, name):
    getattr(jobs, name)(spark, odd).write.format("noop").mode("overwrite").save()


def test_monthly_person_days_equal_sum_of_daily(spark, odd):
    monthly = jobs.monthly_person_days(spark, odd)
    daily = (jobs.daily_visits(spark, odd).groupBy(F.trunc("date", "month").cast("timestamp_ntz").alias("month"),
                                                   "store_code").agg(F.sum("visit_du").alias("DU")))
    assert monthly.exceptAll(daily.select(*monthly.columns)).count() == 0


def test_flags_and_points(spark, odd):
    m = jobs.meetup_table(spark, odd)
    assert m.where("attendance + planned_attendance + cancell + no_show > 1").count() == 0
    p = jobs.monthly_attendance_points(spark, odd)
    assert p.where("attendance_point < attendance_count or attendance_point > 2 * attendance_count").count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    a = jobs.user_profile(spark, odd)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.user_profile(spark, odd)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
