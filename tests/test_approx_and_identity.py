"""Approximate queries stay within their tolerance; identity groups match union-find."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from kissa.functions.datetime import fiscal_year
from kissa.jobs import Workspace
from kissa.plans import analytics, orders
from kissa.plans.identity import components, person_identity_links


def test_approx_person_days_within_five_percent(spark, sf001):
    ws = Workspace(spark, sf001)
    exact = {(r.month, r.store_code): r.DU for r in ws.monthly_person_days.collect()}
    approx = {(r.month, r.store_code): r.DU_approx
              for r in orders.approx_monthly_person_days(orders.person_day_sketches(ws.distinct_orders)).collect()}
    assert exact.keys() == approx.keys()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= math.ceil(0.05 * value), key


def test_approx_reach_within_five_percent(spark, sf001):
    ws = Workspace(spark, sf001)
    fy = fiscal_year
    both = (ws.orders_wide.select(fy("ordered_at").alias("fy"), "store_code", "connected_id")
            .unionByName(ws.meetup_table.select(fy("start_at").alias("fy"), "store_code", "connected_id"))
            .where("fy is not null and store_code is not null and connected_id is not null"))
    exact = {(r.fy, r.store_code): r.n for r in
             both.groupBy("fy", "store_code").agg(F.count_distinct("connected_id").alias("n")).collect()}
    approx = {(r.fiscal_year, r.store_code): r.persons_approx for r in
              analytics.approx_store_reach(ws.orders_wide, ws.meetup_table).collect()}
    assert exact.keys() == approx.keys()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= math.ceil(0.05 * value), key


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    ws = Workspace(spark, sf001)
    per_store: dict[int, list[int]] = {}
    for r in ws.daily_visits.collect():
        per_store.setdefault(r.store_code, []).append(r.visit_total)
    for r in orders.approx_daily_visit_quantiles(ws.daily_visits).collect():
        values = sorted(per_store[r.store_code])
        n = len(values)
        assert r.days == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # A long chain (a diameter far above the round count of naive propagation) plus random edges.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    edges += [(f"x{rng.randint(0, 40):03d}", f"x{rng.randint(0, 40):03d}") for _ in range(30)]
    got = {r.node: r.component for r in
           components(spark.createDataFrame(edges, "u string, v string")).collect()}
    assert got == _union_find(edges)


def test_identity_links_on_made_up_reservations(spark):
    from tests.rows import feed
    rows = [("p1", 1), ("p2", 1), ("p2", 2), ("p3", 2), ("p4", 3), (None, 3), ("p5", None)]
    df = feed(spark, "meetup_reservations",
              [{"connected_id": c, "member_id": m, "event_id": 1, "source": "archive", "line_no": i}
               for i, (c, m) in enumerate(rows)])
    got = {r.connected_id: (r.group_id, r.member_ids, r.persons) for r in person_identity_links(df).collect()}
    assert got == {"p1": ("p1", 2, 3), "p2": ("p1", 2, 3), "p3": ("p1", 2, 3), "p4": ("p4", 1, 1)}
