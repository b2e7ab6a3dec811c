"""Streamed daily visits keep the copy that arrived first, whatever file is read first."""

from __future__ import annotations

import os

from kissa.operators.stores import StoreDim
from kissa.streaming.order_stream import stream_daily_visits
from tests.rows import STORES, feed


def test_copies_are_chosen_by_arrival_and_not_by_file_time(spark, tmp_path):
    # Made-up orders: the sheet and a later archive file repeat an order under another store.
    order = dict(order_id=1, connected_id="p", registered_at="2024-05-03 10:00:00")
    copies = [order | dict(store="Abroad", source="sheet", line_no=1), order | dict(store="Bank店", source="archive", file_name="b", line_no=1),
              order | dict(store="Alpha店", source="archive", file_name="a", line_no=9),
              dict(order_id=2, connected_id="p", store="Alpha店", registered_at="2024/5/3 9:00", source="sheet", line_no=2)]
    stores = StoreDim(feed(spark, "stores", STORES))
    for turn in range(3):
        landing, state = tmp_path / f"landing-{turn}", tmp_path / f"state-{turn}"
        for row in copies[turn:] + copies[:turn]:
            feed(spark, "drink_orders", [row]).coalesce(1).write.mode("append").parquet(str(landing))
        for age, file in enumerate(sorted(landing.glob("part-*.parquet"))):
            os.utime(file, (1_700_000_000 + age, 1_700_000_000 + age))
        for _ in range(2):  # a second run finds nothing new
            got = stream_daily_visits(spark, str(landing), str(state), str(tmp_path / f"progress-{turn}"), stores, files_per_batch=2)
            assert [tuple(r)[1:] for r in got.collect()] == [(101, 2, 1)]


def test_no_order_is_held_between_micro_batches(spark, tmp_path):
    landing, progress = tmp_path / "landing", tmp_path / "progress"
    rows = [dict(order_id=i, connected_id="p", registered_at="2024-05-03 10:00:00", store="Alpha店", source="sheet", line_no=i)
            for i in range(4)]
    for row in rows:
        feed(spark, "drink_orders", [row]).coalesce(1).write.mode("append").parquet(str(landing))
    got = stream_daily_visits(spark, str(landing), str(tmp_path / "state"), str(progress), StoreDim(feed(spark, "stores", STORES)))
    assert [tuple(r)[1:] for r in got.collect()] == [(101, 4, 1)]
    assert len(list((progress / "commits").glob("[0-9]*"))) == 4 and not (progress / "state").exists()
