"""Award periods closed in one run, fates of loaded rows, and the return model."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kissa.jobs import Workspace
from kissa.operators.stores import StoreDim
from kissa.plans.lineage import order_fates
from kissa.plans.returns import return_prediction
from tests.rows import STORES, feed


def test_copies_name_the_first_to_arrive(spark):
    row = dict(order_id=1, connected_id="p", store="Alpha店", registered_at="2024-05-03 10:00:00")
    archive = dict(source="archive", file_name="a.csv")
    rows = [row | archive | dict(line_no=n) for n in (5, 5, 40, 70)]  # one of them landed twice
    rows += [row | dict(source="sheet", line_no=1, registered_at="2024/5/3 10:00"),
             row | archive | dict(line_no=6, order_id=2, store="Abroad"), row | archive | dict(line_no=7, order_id=3, store="?")]
    got = order_fates(feed(spark, "drink_orders", rows), StoreDim(feed(spark, "stores", STORES)))
    kept = ("archive", "a.csv", 5)
    assert sorted((tuple(r)[2:] for r in got.collect()), key=str) == sorted([
        ("a.csv", 5, "published", None, None, None), ("a.csv", 5, "duplicate", *kept), ("a.csv", 40, "duplicate", *kept),
        ("a.csv", 70, "duplicate", *kept), (None, 1, "duplicate", *kept),
        ("a.csv", 6, "out_of_scope", None, None, None), ("a.csv", 7, "unmapped_store", None, None, None)], key=str)


def made_up_orders(spark):
    """Persons who order every 20 days until the end, and persons who stopped long before."""
    end, rows = datetime(2025, 6, 30), []
    for person in range(60):
        stopped = person % 2 * 150
        rows += [(f"p{person}", end - timedelta(days=back)) for back in range(person % 19 + stopped, 400, 20)]
    return spark.createDataFrame(rows, "connected_id string, ordered_at timestamp_ntz")


def test_returns_are_learned_from_the_past_alone(spark):
    orders, cutoff = made_up_orders(spark), date(2025, 5, 1)
    got = {r.connected_id: r for r in return_prediction(orders, cutoff).collect()}
    assert len(got) == 60 and all(r.returned == (r.probability > 0.5) for r in got.values())
    later = orders.where(F.col("ordered_at") < F.lit(datetime(2025, 5, 2)))
    blind = {r.connected_id: r for r in return_prediction(later, cutoff).collect()}
    assert not any(r.returned for r in blind.values())
    assert {p: r.probability for p, r in blind.items()} == pytest.approx({p: r.probability for p, r in got.items()}, abs=1e-9)
    assert {r.probability for r in return_prediction(orders, date(2024, 6, 20)).collect()} == {0.5}  # no history yet
