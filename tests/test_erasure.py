"""Erasure of persons from feeds, on rows made up for the tests."""

from __future__ import annotations

import pytest

from kissa.plans import erasure
from kissa.session import scratch_path
from tests.rows import feed


class MadeUpFeeds:
    """Made-up rows: A and B share member 1; C has member 2; one row knows A's member only."""

    def __init__(self, spark):
        place = {"source": "archive", "file_name": "a.csv"}
        people = [("A", 1), ("B", 1), ("B", 3), ("C", 2), (None, 3), (None, None), ("a", 4), ("A ", 5)]
        self.meetup_reservations = feed(spark, "meetup_reservations", [
            {"connected_id": p, "member_id": m, "event_id": 1, "line_no": i, **place} for i, (p, m) in enumerate(people)])
        self.drink_orders = feed(spark, "drink_orders", [
            {"connected_id": p, "order_id": i, "line_no": i, **place} for i, p in enumerate(["A", "A", "C", None, "D", "B"])])
        self.brochure_actions = feed(spark, "brochure_actions", [
            {"member_id": m, "sheet_row": i} for i, m in enumerate([1, 2, 3, None, 3])])


def lines(rows) -> dict[str, list[int]]:
    found: dict[str, list[int]] = {}
    for row in rows.collect():
        found.setdefault(row.feed, []).append(row.line_no)
    return {name: sorted(numbers) for name, numbers in found.items()}


def test_all_ids_of_a_person_go_and_a_second_run_finds_nothing(spark):
    feeds, kept = MadeUpFeeds(spark), scratch_path(spark, "kept")
    requests = spark.createDataFrame([("A",), ("D",), ("A",), (None,)], "connected_id string")
    ids = erasure.erased_ids(requests, feeds.meetup_reservations)
    erased = erasure.erase_rows(feeds, ids, kept)
    assert lines(erased) == {"meetup": [0, 1, 2, 4], "order": [0, 1, 4, 5], "shiruru": [0, 2, 4]}
    assert {(r.source, r.file_name) for r in erased.where("feed = 'shiruru'").collect()} == {("sheet", None)}

    left = erasure.KeptFeeds(spark, "no-folder", kept)
    tables = {name: getattr(left, name) for name in erasure.HOLDERS}
    erasure.require_erased(ids, tables)
    for name, table in tables.items():
        raw = getattr(feeds, name)
        assert table.columns == raw.columns and table.exceptAll(raw).count() == 0
    assert [tables[name].count() for name in erasure.HOLDERS] == [2, 4, 2]
    again = erasure.erased_ids(requests, left.meetup_reservations)
    assert erasure.erase_rows(left, again, scratch_path(spark, "kept")).count() == 0


def test_ids_that_are_left_are_reported(spark):
    feeds = MadeUpFeeds(spark)
    ids = erasure.erased_ids(spark.createDataFrame([("C",)], "connected_id string"), feeds.meetup_reservations)
    with pytest.raises(erasure.ErasedIdsLeft, match="drink_orders"):
        erasure.require_erased(ids, {"drink_orders": feeds.drink_orders, "meetup_reservations": feeds.meetup_reservations})


def test_without_requests_nothing_goes(spark):
    feeds = MadeUpFeeds(spark)
    ids = erasure.erased_ids(spark.createDataFrame([], "connected_id string"), feeds.meetup_reservations)
    assert erasure.erase_rows(feeds, ids, scratch_path(spark, "kept")).count() == 0
