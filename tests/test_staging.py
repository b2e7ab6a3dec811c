"""Staged tables are built in small pieces, and the marts don't number orders."""

from __future__ import annotations

from kissa import jobs
from kissa.plans import refresh


def test_a_task_reads_a_small_piece_of_a_feed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "rows")
    spark.range(200_000).coalesce(1).write.option("parquet.block.size", 100_000).parquet(path)
    monkeypatch.setattr(jobs, "PIECE", "200k")
    before = spark.conf.get(jobs.PIECE_SIZE)
    table = jobs.Workspace(spark, str(tmp_path), stage=True)._staged(spark.read.parquet(path))
    assert len(table.inputFiles()) > 1 and table.count() == 200_000
    assert spark.conf.get(jobs.PIECE_SIZE) == before


def test_marts_and_profile_are_built_without_order_numbers(spark, sf001, monkeypatch):
    ws = jobs.Workspace(spark, sf001)
    monkeypatch.setattr(jobs.orders, "order_wide", lambda orders: None)
    tables = refresh.build_tables(ws)
    assert all(tables[name]().columns for name in ("daily", "monthly", "user"))


def test_snapshot_reads_its_own_tables_back(spark, sf001, tmp_path):
    ws = jobs.Workspace(spark, sf001, stage=True)
    refresh.preview_snapshot(ws, str(tmp_path))
    assert all(f"{tmp_path}/{name}/" in ws.built[name].inputFiles()[0] for name in refresh.TABLES)
