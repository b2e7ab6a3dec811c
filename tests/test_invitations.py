"""Invitations against scores of every pair of a person and an event, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from kissa.plans import invitations

CUTOFF = dt.date(2024, 6, 30)


def made_up_tables(spark, later: bool = True, seed: int = 3):
    """Made-up orders, reservations and events; ``later`` adds reservations after the cutoff."""
    rng = random.Random(seed)
    persons, stores = [f"p{i:02d}" for i in range(40)], ["A", "B", "C", None]

    def day() -> dt.date:
        return CUTOFF - dt.timedelta(days=rng.randint(0, 200))
    orders = [(rng.choice([*persons, None]), rng.choice(stores), dt.datetime.combine(day(), dt.time(12))) for _ in range(300)]
    booked = [(rng.randint(1, 6), persons[min(39, int(rng.expovariate(0.1)))], rng.choice(stores), day().strftime("%Y/%m/%d"))
              for _ in range(200)] + [(1, None, "A", "2024/06/01"), (2, "p01", "A", None)]
    if later:
        booked += [(2, f"p{i}", "B", "2024/07/05") for i in range(30, 40)]
    made, start = dt.datetime(2024, 5, 1), dt.datetime(2024, 7, 20, 18)
    events = [(1, "A", start, made, None), (2, "B", start, made, None), (2, "B", start, made, None), (3, None, start, made, None),
              (4, "A", start, made, dt.datetime(2024, 6, 1)), (5, "A", start, dt.datetime(2024, 7, 1), None), (6, "C", made, made, None),
              (7, "new", start, made, dt.datetime(2024, 7, 1)), (None, "A", start, made, None)]
    return (spark.createDataFrame(orders, "connected_id string, store string, ordered_at timestamp_ntz"),
            spark.createDataFrame(booked, "event_id long, connected_id string, store string, reservation_day string"),
            spark.createDataFrame(events, "event_id long, store string, start_at timestamp_ntz, created_at timestamp_ntz, "
                                          "canceled_at timestamp_ntz"))


def test_lists_equal_scores_of_all_pairs(spark):
    orders, booked, events = made_up_tables(spark)
    got = invitations.event_invitations(orders, booked, events, CUTOFF, n=12).collect()
    known = [r for r in booked.collect() if r.connected_id and r.reservation_day and r.reservation_day <= "2024/06/30"]
    visits = {(r.connected_id, r.store or "", r.ordered_at.date()) for r in orders.collect() if r.connected_id}
    seats = [(r.connected_id, r.store or "", dt.datetime.strptime(r.reservation_day, "%Y/%m/%d").date()) for r in known]
    people = sorted({v[0] for v in visits} | {s[0] for s in seats})
    stores = sorted({v[1] for v in visits} | {s[1] for s in seats})

    def measures(person: str, store: str, until: dt.date) -> list[int]:
        return [sum(x[0] == person and x[2] <= until and (where is None or x[1] == where) for x in rows)
                for where in (None, store) for rows in (seats, visits)]
    split = CUTOFF - dt.timedelta(days=invitations.HORIZON)
    pairs = [(p, s) for p in people for s in stores]
    x = np.array([measures(p, s, split) for p, s in pairs], float)
    y = np.array([sum(r[:2] == (p, s) and r[2] > split for r in seats) for p, s in pairs], float)
    weights = invitations.non_negative_fit(x.T @ x, x.T @ y)
    assert weights.any()

    assert {r.event_id for r in got} == {1, 2, 3, 7}
    for event, store in ((1, "A"), (2, "B"), (3, ""), (7, "new")):
        free = [p for p in people if not any(r.event_id == event and r.connected_id == p for r in known)]
        best = sorted(((-float(np.dot(weights, measures(p, store, CUTOFF))), p) for p in free))[:12]
        mine = sorted((r.rank, r.connected_id, r.score) for r in got if r.event_id == event)
        assert [r[0] for r in mine] == list(range(1, 13)) and len({r[1] for r in mine} & set(free)) == 12
        assert np.allclose([r[2] for r in mine], [-score for score, _ in best])


def test_later_reservations_change_nothing(spark):
    with_later, without = (sorted(map(tuple, invitations.event_invitations(*made_up_tables(spark, later), CUTOFF, n=5).collect()))
                           for later in (True, False))
    assert with_later == without


def test_empty_tables_give_no_invitations(spark):
    tables = [table.limit(0) for table in made_up_tables(spark)]
    assert invitations.event_invitations(*tables, CUTOFF).count() == 0
