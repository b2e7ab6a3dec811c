"""Hand-worked cases of the order, reservation, mart, profile, close and report jobs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from kissa.operators.stores import StoreDim
from kissa.plans import marts, meetups, orders, profiles, reports
from tests.rows import STORES, feed

T = dt.datetime


@pytest.fixture(scope="module")
def stores(spark):
    return StoreDim(feed(spark, "stores", STORES))


def _order(person, oid, store, when, source="archive", line=1, file_name="orders_a.csv"):
    return {"connected_id": person, "order_id": oid, "store": store, "registered_at": when,
            "source": source, "file_name": file_name if source == "archive" else None, "line_no": line}


@pytest.fixture(scope="module")
def orders_wide(spark, stores):
    raw = feed(spark, "drink_orders", [
        _order("u1", 1, "Alpha店", "2025-04-02 10:00:00", line=1),
        _order("u1", 2, "Alpha店", "2025/04/01 09:00", line=2),
        _order("u1", 3, "Alpha店", "2025-04-02 15:00:00", line=3),
        _order("u2", 4, "Alpha店", "2025-04-02 11:00:00", line=4),
        _order("u2", 5, "Abroad", "2025-04-03 11:00:00", line=5),
        _order("u3", 6, "Nowhere", "2025-04-02 12:00:00", line=6),
        _order("u4", 7, "Bank店", "2025-03-31 12:00:00", line=7),
        _order("u1", 1, "Alpha店", "2025/4/2 10:00:00", source="sheet", line=1),
    ])
    return orders.order_wide(orders.distinct_orders(raw, stores))


def _reservation(event, day, person, status, note, priority):
    return {"event_id": event, "event_day": day, "event_time": "13:00:00～14:00:00", "connected_id": person,
            "member_id": 1000 + int(person[1:]), "store": "Alpha店", "status": status, "cancel_note": note,
            "pickup": "注力している" if priority else "通常", "source": "archive", "file_name": "m.csv",
            "line_no": event * 10 + int(person[1:])}


@pytest.fixture(scope="module")
def meetup_wide(spark, stores):
    raw = feed(spark, "meetup_reservations", [
        _reservation(10, "2025-04-02", "u1", "参加", None, True),
        _reservation(10, "2025-04-02", "u2", "参加予定", "キャンセル", True),
        _reservation(11, "2025-04-20", "u5", "参加予定", None, False),
        _reservation(11, "2025-04-20", "u2", "参加予定", "無断欠席", False),
    ])
    return meetups.meetup_wide(raw, feed(spark, "meetup_exclusions", []), feed(spark, "clubs", []), stores)


def test_visit_numbers_follow_arrival_not_time(orders_wide):
    got = {(r.connected_id, r.order_id): r.visit_count for r in orders_wide.collect()}
    assert got == {("u1", 1): 1, ("u1", 2): 2, ("u1", 3): 3, ("u2", 4): 1, ("u2", 5): 2,
                   ("u3", 6): 1, ("u4", 7): 1}


def test_published_orders_keep_codes_below_500(orders_wide):
    assert sorted(r.order_id for r in orders.order_table(orders_wide).collect()) == [1, 2, 3, 4, 7]


def test_status_flags(meetup_wide):
    got = {(r.event_id, r.connected_id): (r.attendance, r.planned_attendance, r.cancell, r.no_show)
           for r in meetup_wide.collect()}
    assert got == {(10, "u1"): (1, 0, 0, 0), (10, "u2"): (0, 0, 1, 0),
                   (11, "u5"): (0, 1, 0, 0), (11, "u2"): (0, 0, 0, 1)}


def test_daily_mart(orders_wide, meetup_wide, stores):
    daily = marts.daily_store_mart(orders_wide, meetups.meetup_table(meetup_wide), stores)
    got = {r.date.isoformat(): (r.visit_total, r.visit_du, r.attendance, r.planned_attendance, r.cancell)
           for r in daily.where("store_code = 101").collect()}
    assert got == {"2025-04-01": (1, 1, 0, 0, 0), "2025-04-02": (3, 2, 1, 0, 2),
                   "2025-04-20": (0, 0, 0, 1, 2)}
    assert daily.where("store_code in (117, 901)").count() == 0


def test_daily_attendance_with_real_cancel_flag(meetup_wide):
    got = {r.date.isoformat(): r.cancell for r in
           meetups.daily_attendance(meetups.meetup_table(meetup_wide), flag_cancel=True).collect()}
    assert got == {"2025-04-02": 1, "2025-04-20": 0}


def test_monthly_mart(orders_wide, meetup_wide, stores):
    rows = marts.monthly_store_mart(orders_wide, meetups.meetup_table(meetup_wide), stores).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.month, r.store_code, r.DU, r.attendance_count, r.planned_attendance_count,
            r.attendance_point, r.planned_attendance_point) == (T(2025, 4, 1), 101, 3, 1, 1, 2, 1)


def test_user_profile(orders_wide, meetup_wide, stores):
    got = {r.connected_id: (r.visit, r.last_ordered_at, r.visit_since_april, r.attendance, r.cancel,
                            r.attendance_since_april, r.store_code)
           for r in profiles.user_profile(orders_wide, meetup_wide, stores, dt.date(2025, 6, 1)).collect()}
    assert got == {
        "u1": (2, T(2025, 4, 2, 10), 2, 1, 0, 1, 101),
        "u2": (2, T(2025, 4, 3, 11), 2, 0, 2, 0, 101),
        "u3": (1, T(2025, 4, 2, 12), 1, 0, 0, None, 0),
        "u4": (1, T(2025, 3, 31, 12), 0, 0, 0, None, 117),
        "u5": (0, None, None, 0, 0, 0, 101),
    }


COMMON = [("q_store", "店舗名（シフトインした店舗）"), ("q_no", "スタッフナンバー（7桁）"),
          ("q_name", "スタッフ名（フルネーム）"), ("q_shift", "シフトイン日時"), ("q_cust", "接客数"),
          ("q_target", "対象数"), ("q_non", "未告知数"), ("q_inv", "誘致数")]


@pytest.fixture(scope="module")
def form_items(spark):
    items = [{"position": i, "title": t, "kind": "question", "question_id": q} for i, (q, t) in enumerate(COMMON)]
    n = len(items)
    items += [{"position": n, "title": "101 Alpha", "kind": "page_break"},
              {"position": n + 1, "title": "在庫", "kind": "question", "question_id": "q2"},
              {"position": n + 2, "title": "１１７", "kind": "page_break"},
              {"position": n + 3, "title": "メモ", "kind": "question", "question_id": "q3"},
              {"position": n + 4, "title": "注意", "kind": "text"},
              {"position": n + 5, "title": "End", "kind": "page_break"},
              {"position": n + 6, "title": "備考", "kind": "question", "question_id": "q4"}]
    return feed(spark, "form_items", items)


def test_form_sections(form_items):
    got = {r.question_id: r.section for r in reports.form_sections(form_items).collect()}
    assert {k: got[k] for k in ("q_store", "q2", "q3", "q4")} == {"q_store": 0, "q2": 101, "q3": 117, "q4": 0}


def _response(rid, created, shift, name="山田　 太郎", number="0000123", customers="12.7", invite="なし"):
    values = {"q_store": "Alpha店", "q_no": number, "q_name": name, "q_shift": shift, "q_cust": customers,
              "q_target": "3", "q_non": "1.0", "q_inv": invite}
    answers = [{"question_id": q, "text_values": [v]} for q, v in values.items() if v is not None]
    answers.append({"question_id": "q2", "text_values": None})
    return {"response_id": rid, "create_time": created, "answers": answers, "page": 0}


def test_shift_reports(spark, form_items, stores):
    responses = feed(spark, "form_responses", [
        _response("r1", "2025-04-01T03:00:00.500Z", "04-01 09:00"),
        _response("r2", "2025-04-01T04:00:00Z", "2025-04-01 09:00"),
        _response("r3", "2024-12-31T15:30:00Z", "12-31 18:00"),
        _response("r4", "2025-03-01T00:00:00Z", "02-29 10:00"),
        _response("r5", "2025-03-02T00:00:00Z", "03-02 08:00:00"),
    ])
    wide = reports.shift_reports_wide(responses, form_items, stores)
    kept = reports.shift_report_table(wide).collect()
    assert [(r.responseId, r.timestamp, r["shift-in_at"], r.staff_number, r.staff_name, r.customer_count,
             r.invitation, r["non-announcement"], r.store_code) for r in kept] == [
        ("r2", T(2025, 4, 1, 13), T(2025, 4, 1, 9), 123, "山田太郎", 12, 0, 1, 101)]
    answers = {r.response_id: (r.store, r.shift_in) for r in reports.pivot_answers(responses, form_items).collect()}
    assert answers["r1"] == ("Alpha店", "04-01 09:00")


def test_shift_report_fails_on_junk_count(spark, form_items, stores):
    responses = feed(spark, "form_responses", [_response("r1", "2025-04-01T04:00:00Z", "2025-04-01 09:00",
                                                         customers="many")])
    with pytest.raises(Exception, match="customer count"):
        reports.shift_report_table(reports.shift_reports_wide(responses, form_items, stores)).collect()


def test_store_export_long_form(spark, form_items, stores):
    responses = feed(spark, "form_responses", [_response("r2", "2025-04-01T04:00:00Z", "2025-04-01 09:00")])
    kept = reports.shift_report_table(reports.shift_reports_wide(responses, form_items, stores))
    rows = reports.store_report_export(kept, responses, form_items).collect()
    headers = [(r.header, r.question_id, r.value) for r in rows]
    assert ("店舗番号", None, "101") in headers and ("シフトイン日時", None, "2025-04-01 09:00:00") in headers
    assert ("在庫", "q2", "") in headers
    assert not [h for h in headers if h[1] == "q3"]
    assert not reports.store_report_export(kept, responses, form_items, start="2025-04-01 13:00:00").collect()
