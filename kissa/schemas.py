"""Declared schemas of the raw feeds as they land.

Values are mostly text, as read from archive files and live sheets.  Every
feed is read against its declared schema so that a changed upstream layout
fails at the scan instead of silently shifting columns.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D = StringType(), LongType(), DoubleType()

STORES = _schema(("store", S), ("store_code", L))

DRINK_ORDERS = _schema(
    ("order_id", L), ("connected_id", S), ("store", S), ("group_label", S), ("university", S),
    ("grade", S), ("graduation_year", S), ("faculty", S), ("type", S), ("registered_at", S),
    ("drink", S), ("source", S), ("file_name", S), ("line_no", L))

HOSTED_EVENTS = _schema(
    ("event_id", L), ("event_day", S), ("start_time", S), ("end_time", S), ("company", S),
    ("store", S), ("status", S), ("event_type", S), ("company_attendance", L),
    ("student_attendance_max", L), ("target", S), ("meetup_type", S), ("student_reserved", L),
    ("student_attendance", L), ("created_at", S), ("canceled_at", S), ("pickup", S),
    ("source", S), ("file_name", S), ("line_no", L))

MEETUP_RESERVATIONS = _schema(
    ("event_id", L), ("event_day", S), ("event_time", S), ("connected_id", S), ("member_id", L),
    ("store", S), ("company", S), ("meetup_type", S), ("status", S), ("cancel_note", S),
    ("reservation_reason", S), ("grade", S), ("enrollment_year_month", S), ("reservation_day", S),
    ("graduation_year_month", S), ("university", S), ("bunri", S), ("faculty", S), ("major", S),
    ("gender", S), ("hometown", S), ("satisfaction", S), ("reservation_way", S), ("pickup", S),
    ("bukatsu_id", S), ("source", S), ("file_name", S), ("line_no", L))

MEETUP_EXCLUSIONS = _schema(("meetup_id", L), ("memo", S))

CLUBS = _schema(("bukatsu_id", D), ("bukatsu", S), ("goal_attendance", D), ("sheet_row", L))

VIEW_COUNTS = _schema(
    ("date", S), ("viewing", L), ("store", S), ("store_code", L), ("grad_year", S), ("content", S),
    ("a", S), ("b", L), ("c", S), ("store_label", S), ("month_factor", D), ("sheet_row", L))

BROCHURE_ACTIONS = _schema(
    ("action", S), ("member_id", L), ("company", S), ("store", S), ("university", S),
    ("faculty", S), ("grade", S), ("gender", S), ("acted_at", S), ("bunri", S), ("sheet_row", L))

DAILY_TARGETS = _schema(
    ("store", S), ("store_code", L), ("target_month", S), ("connection_key", S),
    ("connection_number", S), ("target_day", S), ("day", S), ("total_goal", L), ("du_goal", D),
    ("meetup_goal", D), ("shiruru_goal", D), ("mcs_goal", D), ("holiday", S), ("day_off", S),
    ("tab", L), ("sheet_row", L))

MONTHLY_TARGETS = _schema(
    ("target_month", S), ("store_code", L), ("store", S), ("kpi_order", D), ("kpi_du", D),
    ("kpi_meetup", D), ("kpi_shiruru", D), ("kpi_mcs", D), ("sheet_row", L))

FORM_ITEMS = _schema(("position", L), ("title", S), ("kind", S), ("question_id", S))

ANSWER = StructType([StructField("question_id", S, True),
                     StructField("text_values", ArrayType(S, True), True)])

FORM_RESPONSES = _schema(
    ("response_id", S), ("create_time", S), ("answers", ArrayType(ANSWER, True)), ("page", L))

FEEDS: dict[str, StructType] = {
    "stores": STORES,
    "drink_orders": DRINK_ORDERS,
    "hosted_events": HOSTED_EVENTS,
    "meetup_reservations": MEETUP_RESERVATIONS,
    "meetup_exclusions": MEETUP_EXCLUSIONS,
    "clubs": CLUBS,
    "view_counts": VIEW_COUNTS,
    "brochure_actions": BROCHURE_ACTIONS,
    "daily_targets": DAILY_TARGETS,
    "monthly_targets": MONTHLY_TARGETS,
    "form_items": FORM_ITEMS,
    "form_responses": FORM_RESPONSES,
}
