"""The no-show model on held-out rows, and the visit forecast against a naive baseline."""

from __future__ import annotations

import datetime as dt
import random

from kissa.jobs import Workspace
from kissa.operators.stores import StoreDim
from kissa.plans import forecast, prediction


def _made_up_reservations(spark, n=1500, seed=1):
    # Made-up reservations: online events and late bookings are far likelier to be missed.
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2024, 4, 1, 18)
    for i in range(n):
        online = rng.random() < 0.5
        start = base + dt.timedelta(days=rng.randint(0, 300))
        bad = rng.random() < (0.6 if online else 0.1)
        planned = i % 10 == 0
        rows.append((f"r{i}", i % 40, f"c{i % 300}", start, 101,
                     "オンライン" if online else "対面", "学部1年", "女性" if i % 2 else "男性", "文系", "Web",
                     (start - dt.timedelta(days=rng.randint(1, 20))).strftime("%Y/%m/%d"),
                     0 if planned or bad else 1, 1 if planned else 0, 1 if (bad and not planned) else 0, 0,
                     i % 3 == 0 and 1 or 0))
    return spark.createDataFrame(rows, "reservation_id string, event_id long, connected_id string, "
                                       "start_at timestamp_ntz, store_code long, meetup_type string, grade string, "
                                       "gender string, bunri string, reservation_way string, reservation_day string, "
                                       "attendance long, planned_attendance long, cancell long, no_show long, "
                                       "pickup_flag long")


def test_no_show_model_ranks_held_out_rows(spark):
    prepared = prediction.prepare(_made_up_reservations(spark))
    model = prediction.fit(prepared, holdout_fraction=0.3)
    assert model.holdout_auc > 0.75
    scores = prediction.score_planned(model, prepared).collect()
    assert len(scores) == 150 and all(0.0 <= s.risk <= 1.0 for s in scores)


def test_past_record_counts_earlier_days_only(spark):
    # Made-up reservations of one person: missed, attended twice on the next day, then planned.
    day = dt.datetime(2024, 4, 1, 18)
    template = _made_up_reservations(spark, n=1)
    first = template.first().asDict()
    outcomes = [("a", 0, 1, 0, 0), ("b", 1, 0, 1, 0), ("c", 1, 0, 1, 0), ("d", 2, 0, 0, 1)]
    rows = [first | {"reservation_id": i, "start_at": day + dt.timedelta(days=d), "no_show": missed, "attendance": came,
                     "planned_attendance": planned, "cancell": 0} for i, d, missed, came, planned in outcomes]
    prepared = prediction.prepare(spark.createDataFrame(rows, template.schema))
    got = {r.reservation_id: (r.prior_count, r.prior_rate) for r in prepared.collect()}
    assert got == {"a": (0, 1 / 2), "b": (1, 2 / 3), "c": (1, 2 / 3), "d": (3, 2 / 5)}


def test_forecast_beats_last_week(spark, sf001):
    ws = Workspace(spark, sf001)
    result = forecast.backtest(ws.daily_visits, ws.daily_goal_table, ws.stores, ws.latest_day).first()
    assert result.forecast_mae <= result.naive_mae
    future = forecast.visit_forecast(ws.daily_visits, ws.daily_goal_table, ws.stores, ws.latest_day)
    days = {r.date for r in future.select("date").distinct().collect()}
    assert len(days) == forecast.HORIZON_DAYS and min(days) == ws.latest_day + dt.timedelta(days=1)


def test_old_seasons_change_the_forecast(spark):
    stores = StoreDim(spark.createDataFrame([("A", 7)], "store string, store_code long"))
    goals = spark.createDataFrame([], "target_day date, store_code long, DU_goal long")
    last = dt.date(2025, 6, 30)
    days = [last - dt.timedelta(days=i) for i in range(700)]

    def july(visits_in_july: int) -> float:
        daily = spark.createDataFrame([(d, 7, visits_in_july if d.month == 7 else 10) for d in days],
                                      "date date, store_code long, visit_du long")
        return forecast.visit_forecast(daily, goals, stores, last).agg({"forecast_du": "avg"}).first()[0]

    assert july(40) > 1.5 * july(10) and abs(july(10) - 10) < 0.01
