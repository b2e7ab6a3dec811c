"""Strict checks, sinks and periods of the refresh and the period close."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from kissa import jobs
from kissa.jobs import Workspace
from kissa.plans import refresh
from kissa.session import scratch_path


def test_preview_names_the_table_that_it_leaves_out(spark, sf001, monkeypatch, caplog):
    def build(ws, as_of):
        return {"mcs": lambda: spark.range(2), "event": lambda: spark.range(1).select(F.raise_error(F.lit("broken")))}
    monkeypatch.setattr(refresh, "build_tables", build)
    monkeypatch.setattr(refresh, "TABLES", ["mcs", "event"])
    with caplog.at_level(logging.WARNING):
        written = refresh.preview_snapshot(Workspace(spark, sf001), scratch_path(spark, "preview"))
    assert written == [("mcs", 2, 1)] and "event" in caplog.text


@pytest.mark.parametrize(("start", "end"), [("202501", None), (None, "202501"), ("garbage", "202501"), ("202513", "202601"),
                                            ("2025-1", "202502"), ("202502", "202501"), ("", "")])
def test_malformed_periods_are_rejected(spark, sf001, start, end):
    for job in (jobs.pending_by_store, jobs.period_close_status):
        with pytest.raises(ValueError):
            job(spark, sf001, start, end)
