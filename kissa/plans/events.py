"""Company-hosted events: the typed event table and event-level checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kissa.functions.datetime import (month_date, parse_clock_on, parse_local_date,
                                      parse_local_datetime, strict)
from kissa.functions.numeric import ratio, require_not_null
from kissa.operators.ordering import ARRIVAL, keep_first, with_arrival
from kissa.operators.stores import StoreDim
from kissa.plans.meetups import recode

# Event format labels shortened for reporting (this feed spells the online format in full).
EVENT_FORMAT_LABELS = {"オンラインMeetup (自宅から参加)": "オンライン", "Meetup (店舗開催)": "対面"}
# Status of an event that took place.
HELD = "開催済み"

EVENT_COLUMNS = ["event_id", "company", "store", "status", "event_type", "company_attendance",
                 "student_attendance_max", "target", "meetup_type", "student_reserved",
                 "student_attendance", "created_at", "canceled_at", "pickup", "start_at", "end_at"]
_DEDUP_EXCLUDED = {"source", "file_name", "line_no", "_src", "_file"}


def lacks_id() -> Column:
    """Whether a row with its arrival position is a sheet row without an event id."""
    return (F.col("_src") == 1) & F.col("event_id").isNull()


def identity_columns(candidates: DataFrame) -> list[str]:
    """The columns in which copies of one event row are equal."""
    return [c for c in candidates.columns if c not in _DEDUP_EXCLUDED]


def event_candidates(events_raw: DataFrame) -> DataFrame:
    """Archive and sheet events without sheet rows lacking an id, event day read as a date."""
    df = with_arrival(events_raw).where(~lacks_id())
    return df.withColumn("event_day", strict(parse_local_date("event_day"), "event_day", "event day"))


def event_deduplicated(candidates: DataFrame) -> DataFrame:
    """One row per event row equal in all but landing position; start and end derived before the shuffle."""
    keys = identity_columns(candidates)
    timed = (candidates
             .withColumn("start_at", parse_clock_on(F.col("event_day"), F.col("start_time")))
             .withColumn("_end", parse_clock_on(F.col("event_day"), F.col("end_time"))))
    return keep_first(timed, keys, ARRIVAL)


def event_table(events_raw: DataFrame) -> DataFrame:
    """Merged, de-duplicated events with start and end times and a short format label.

    Rows without a readable start are dropped; a missing or unreadable end is
    the start plus one hour, with no rollover past midnight.
    """
    df = event_deduplicated(event_candidates(events_raw))
    df = (df.where(F.col("start_at").isNotNull())
            .withColumn("end_at", F.coalesce("_end", F.col("start_at") + F.expr("INTERVAL 1 HOUR")))
            .withColumn("created_at", parse_local_datetime("created_at"))
            .withColumn("canceled_at", parse_local_datetime("canceled_at"))
            .withColumn("meetup_type", recode(F.col("meetup_type"), EVENT_FORMAT_LABELS)))
    for c in ("company_attendance", "student_attendance_max", "student_attendance"):
        df = df.withColumn(c, require_not_null(F.col(c), c))
    return df.select(*EVENT_COLUMNS)


def event_fill_rate(events: DataFrame, stores: StoreDim) -> DataFrame:
    """Capacity, reservations and attendance of held events per store and month."""
    held = stores.code_of(events.where(F.col("status") == HELD), "store").where(
        F.col("store_code").isNotNull())
    return (held.groupBy(month_date("start_at").alias("month"), "store_code")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("student_attendance_max").alias("capacity"),
                 F.sum(F.coalesce("student_reserved", F.lit(0))).alias("reserved"),
                 F.sum("student_attendance").alias("attended"))
            .withColumn("fill_rate", ratio("attended", "capacity")))


def reservation_event_reconciliation(events: DataFrame, meetups: DataFrame) -> DataFrame:
    """Each event's reported attendance against its attended reservations."""
    reported = events.groupBy("event_id").agg(F.max("student_attendance").alias("event_attendance"))
    booked = meetups.groupBy("event_id").agg(F.sum("attendance").alias("reservation_attendance"))
    return (reported.join(booked, on="event_id", how="full")
            .withColumn("diff", F.col("event_attendance") - F.col("reservation_attendance")))
