"""Event reservations (meetups): the typed reservation table and its marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kissa.functions.datetime import (fiscal_year, month_start, parse_clock_on, parse_local_date,
                                      render_datetime, strict)
from kissa.functions.numeric import ratio, require_not_null
from kissa.functions.text import integer_id_text
from kissa.operators.ordering import ARRIVAL, keep_first, keep_last, with_arrival
from kissa.operators.stores import StoreDim

# Reservation status values and cancellation notes as the feed writes them.
ATTENDED, PLANNED, CANCELLED, NO_SHOW = "参加", "参加予定", "キャンセル", "無断欠席"
# The priority marker of an event.
PRIORITY = "注力している"
# Event format labels shortened for reporting.
MEETUP_FORMAT_LABELS = {"オンラインMeetup": "オンライン", "Meetup (店舗開催)": "対面"}
# The first HH:MM:SS in an event time range.
START_CLOCK = r"(\d{2}:\d{2}:\d{2})"

MEETUP_COLUMNS = [
    "reservation_id", "start_at", "end_at", "event_id", "connected_id", "member_id", "store_code",
    "store", "company", "meetup_type", "attendance", "planned_attendance", "cancell", "no_show",
    "reservation_reason", "grade", "enrollment_year_month", "reservation_day",
    "graduation_year_month", "university", "bunri", "faculty", "major", "gender", "hometown",
    "satisfaction", "reservation_way", "pickup_flag", "bukatsu_id", "bukatsu", "goal_attendance"]
# Columns compared when dropping repeated reservation rows (all but the landing position).
_DEDUP_EXCLUDED = {"source", "file_name", "line_no", "_src", "_file"}


def recode(col: Column, mapping: dict[str, str]) -> Column:
    """Whole-value replacement; values not in ``mapping`` pass through."""
    out = col
    for old, new in mapping.items():
        out = F.when(col == old, F.lit(new)).otherwise(out)
    return out


def status_flags(status: Column, note: Column) -> dict[str, Column]:
    """Attendance, planned, cancellation and no-show flags (0/1) from status and note.

    A planned reservation whose note says cancelled or no-show counts as that;
    any other status gives four zeros.
    """
    planned = status == PLANNED
    note_text = F.coalesce(note, F.lit(""))
    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("long")

    return {
        "attendance": flag(status == ATTENDED),
        "planned_attendance": flag(planned & ~note_text.isin(CANCELLED, NO_SHOW)),
        "cancell": flag((status == CANCELLED) | (planned & (note_text == CANCELLED))),
        "no_show": flag((status == NO_SHOW) | (planned & (note_text == NO_SHOW))),
    }


def club_master(clubs: DataFrame) -> DataFrame:
    """Club id (integer text), name and attendance target; the last sheet row per id wins."""
    df = clubs.where(F.col("bukatsu_id").isNotNull()).withColumn(
        "bukatsu_id", F.col("bukatsu_id").cast("long").cast("string"))
    return keep_last(df, ["bukatsu_id"], ["sheet_row"]).select("bukatsu_id", "bukatsu", "goal_attendance")


def excluded_events(exclusions: DataFrame) -> DataFrame:
    """Distinct ids of events whose sheet reservations must not count, as ``_excluded_id``."""
    return exclusions.where(F.col("meetup_id").isNotNull()).select(F.col("meetup_id").alias("_excluded_id")).distinct()


def after_exclusions(reservations: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Reservations without the sheet rows of excluded events; archive rows always stay."""
    df = with_arrival(reservations)
    excluded = excluded_events(exclusions)
    return df.join(excluded, (df["event_id"] == excluded["_excluded_id"]) & (df["_src"] == 1), "left_anti")


def dated(reservations: DataFrame) -> DataFrame:
    """The event day read as a date, so that different spellings of one day are equal."""
    return reservations.withColumn("event_day", strict(parse_local_date("event_day"), "event_day", "event day"))


def identity_columns(reservations: DataFrame) -> list[str]:
    """The columns in which copies of one reservation are equal."""
    return [c for c in reservations.columns if c not in _DEDUP_EXCLUDED]


def meetup_wide(reservations: DataFrame, exclusions: DataFrame, clubs: DataFrame,
                stores: StoreDim) -> DataFrame:
    """All reservations, typed and de-duplicated, with notes and arrival columns kept.

    Sheet rows of events on the exclusion list are dropped (archive rows never
    are).  Rows equal in every column but their landing position, with the
    event day read as a date, are one reservation; the first in arrival order
    stays.
    """
    df = dated(after_exclusions(reservations, exclusions))
    keys = identity_columns(df)
    # The start is derived before the de-duplication shuffle, so it crosses the
    # exchange as a plain column instead of being re-derived by later filters.
    start_clock = F.regexp_extract(F.col("event_time"), START_CLOCK, 1)
    df = df.withColumn("start_at", parse_clock_on(F.col("event_day"), start_clock, seconds=True))
    # Copies have the same event. Shuffled side by side, the reservations of an event compress better.
    df = keep_first(df.sortWithinPartitions("event_id").repartition("event_id"), keys, ARRIVAL)

    flags = status_flags(F.col("status"), F.col("cancel_note"))
    df = (df.withColumn("end_at", F.col("start_at") + F.expr("INTERVAL 1 HOUR"))
            .withColumn("event_id", require_not_null(F.col("event_id"), "event_id"))
            .withColumn("member_id", require_not_null(F.col("member_id"), "member_id"))
            .withColumns(flags)
            .withColumn("meetup_type", recode(F.col("meetup_type"), MEETUP_FORMAT_LABELS))
            .withColumn("reservation_id", F.concat(render_datetime("start_at", "NaT"), F.lit("_"),
                                                   F.col("event_id").cast("string"), F.lit("_"),
                                                   F.coalesce(F.col("connected_id"), F.lit("nan"))))
            .withColumn("pickup_flag", F.coalesce(F.col("pickup") == PRIORITY, F.lit(False)).cast("long"))
            .withColumn("bukatsu_id", integer_id_text("bukatsu_id")))
    df = stores.code_of(df, "store")
    master = club_master(clubs)
    return df.join(master, on="bukatsu_id", how="left")


def meetup_table(wide: DataFrame) -> DataFrame:
    """The published reservation table (no store filter)."""
    return wide.select(*MEETUP_COLUMNS)


def daily_attendance(meetups: DataFrame, flag_cancel: bool = False) -> DataFrame:
    """Attended, planned and cancelled reservations per day and store.

    ``cancell`` counts every reservation of the day, as the published mart
    always has; ``flag_cancel=True`` sums the real cancellation flag instead.
    """
    cancel = F.sum("cancell") if flag_cancel else F.count(F.lit(1))
    return (meetups.where(F.col("start_at").isNotNull() & F.col("store_code").isNotNull())
            .groupBy(F.to_date("start_at").alias("date"), "store_code")
            .agg(F.sum("attendance").alias("attendance"),
                 F.sum("planned_attendance").alias("planned_attendance"),
                 cancel.cast("long").alias("cancell")))


def monthly_attendance_points(meetups: DataFrame) -> DataFrame:
    """Monthly attended and planned counts, and the same weighted double for priority events."""
    weight = F.col("pickup_flag") + 1
    return (meetups.where(F.col("start_at").isNotNull() & F.col("store_code").isNotNull())
            .groupBy(month_start("start_at").alias("month"), "store_code")
            .agg(F.sum("attendance").alias("attendance_count"),
                 F.sum("planned_attendance").alias("planned_attendance_count"),
                 F.sum(F.col("attendance") * weight).alias("attendance_point"),
                 F.sum(F.col("planned_attendance") * weight).alias("planned_attendance_point")))


def no_show_rate_by_segment(meetups: DataFrame) -> DataFrame:
    return (meetups.groupBy("grade", "gender", "meetup_type")
            .agg(F.count(F.lit(1)).alias("reservations"), F.sum("cancell").alias("cancels"),
                 F.sum("no_show").alias("no_shows"))
            .withColumn("no_show_rate", F.col("no_shows") / F.col("reservations")))


def club_goal_progress(meetups: DataFrame) -> DataFrame:
    """Attended reservations per club and fiscal year against the club's target."""
    rows = meetups.where(F.col("bukatsu").isNotNull() & F.col("start_at").isNotNull())
    return (rows.groupBy("bukatsu_id", fiscal_year("start_at").alias("fiscal_year"))
            .agg(F.first("bukatsu").alias("bukatsu"), F.sum("attendance").alias("attended"),
                 F.first("goal_attendance").alias("goal_attendance"))
            .withColumn("progress", ratio("attended", "goal_attendance"))
            .select("bukatsu_id", "bukatsu", "fiscal_year", "attended", "goal_attendance", "progress"))
