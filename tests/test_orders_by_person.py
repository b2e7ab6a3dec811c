"""Orders laid out by person equal those of the plain de-duplication and numbering, and move once."""

from __future__ import annotations

import pytest

from kissa.jobs import Workspace
from kissa.operators.stores import StoreDim
from kissa.plans import orders, profiles
from tests.rows import STORES, feed


def made_up(spark):
    """Made-up orders of four persons and of nobody: copies, days with several orders, missing times and stores."""
    rows = [{"connected_id": [None, "A", "A", "B", "C", "D"][i % 6], "order_id": i % 50, "store": ["Alpha店", "Abroad", None][i % 3],
             "registered_at": None if i % 50 == 7 else f"2024-05-{i % 50 % 4 + 1:02d} 10:00", "drink": f"tea {i}", "grade": f"g{i}",
             "source": "sheet" if i >= 90 else "archive", "file_name": None if i >= 90 else f"f{i // 30}.csv", "line_no": i}
            for i in range(120)]
    return feed(spark, "drink_orders", rows), StoreDim(feed(spark, "stores", STORES))


@pytest.mark.parametrize("busy_rows", [1000, 20])
def test_same_tables_as_from_distinct_orders(spark, busy_rows):
    raw, stores = made_up(spark)
    plain = orders.distinct_orders(raw, stores)
    by_person = orders.with_person_day(orders.orders_by_person(raw, stores, busy_rows))
    for build in (lambda rows: orders.order_wide(rows).select(*orders.ORDER_COLUMNS), orders.daily_visits,
                  orders.monthly_person_days, profiles.user_visit_profile):
        want, got = build(plain), build(by_person)
        assert want.count() > 0 and got.dtypes == want.dtypes
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_whole_orders_are_shuffled_once(spark, sf001, capsys):
    ws = Workspace(spark, sf001)
    orders.orders_by_person(ws.feeds.drink_orders, ws.stores).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2  # the orders, and the number of orders of each person


def test_marked_person_days_need_no_shuffle_of_persons(spark, capsys):
    raw, stores = made_up(spark)
    rows = orders.with_person_day(orders.orders_by_person(raw, stores).localCheckpoint())
    for build in (orders.daily_visits, orders.monthly_person_days, profiles.user_visit_profile):
        build(rows).explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
