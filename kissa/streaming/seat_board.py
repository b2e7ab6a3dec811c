"""Free seats at events open for booking, kept while reservations and cancellations stream in.

Two streaming queries keep the latest row of each reservation and of each event, latest by
arrival (archive files by name, then the live sheet) and not by the time it was read. So the board
is the same however the streams are cut, and a restart counts no seat twice.

The board joins the latest states that both folders hold. It can be read at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kissa import schemas
from kissa.operators.ordering import ARRIVAL, with_arrival
from kissa.plans.meetups import excluded_events, status_flags
from kissa.streaming.keyed_state import current, follow

# Status of an event that takes reservations.
OPEN = "予約受付中"

BOOKING_STATE = "event_id bigint, member_id bigint, latest struct<_src:int,_file:string,line_no:bigint,taken:bigint>"
EVENT_STATE = ("event_id bigint, latest struct<_src:int,_file:string,line_no:bigint,status:string,company:string,"
               "store:string,capacity:bigint>")


def _latest(*values: Column) -> Column:
    """The values of the row that arrived last."""
    return F.max(F.struct(*ARRIVAL, *values)).alias("latest")


def booking_states(reservations: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Per event and member, whether the latest reservation row takes a seat."""
    rows = with_arrival(reservations)
    excluded = excluded_events(exclusions)
    rows = rows.join(excluded, (rows["event_id"] == excluded["_excluded_id"]) & (rows["_src"] == 1), "left_anti")
    flags = status_flags(F.col("status"), F.col("cancel_note"))
    taken = (flags["attendance"] + flags["planned_attendance"]).alias("taken")
    return rows.groupBy("event_id", "member_id").agg(_latest(taken))


def event_states(events: DataFrame) -> DataFrame:
    """Per event, its latest row."""
    return (with_arrival(events.where(F.col("event_id").isNotNull())).groupBy("event_id")
            .agg(_latest(F.col("status"), F.col("company"), F.col("store"), F.col("student_attendance_max").alias("capacity"))))


def follow_bookings(spark: SparkSession, landing: str, exclusions: DataFrame, root: str, files_per_batch: int = 100) -> None:
    """Bring the reservations' states under ``root`` up to date with the files in ``landing``."""
    stream = (spark.readStream.schema(schemas.MEETUP_RESERVATIONS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    follow(stream, lambda rows: booking_states(rows, exclusions), f"{root}/bookings", f"{root}/_progress/bookings")


def follow_events(spark: SparkSession, landing: str, root: str, files_per_batch: int = 100) -> None:
    """Bring the events' states under ``root`` up to date with the files in ``landing``."""
    stream = (spark.readStream.schema(schemas.HOSTED_EVENTS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    follow(stream, event_states, f"{root}/events", f"{root}/_progress/events")


def board(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Capacity, taken and free seats of each event whose latest row is open for booking."""
    taken = bookings.groupBy("event_id").agg(F.sum("latest.taken").alias("taken"))
    return (events.where(F.col("latest.status") == OPEN).join(taken, "event_id", "left")
            .select("event_id", "latest.company", "latest.store", "latest.capacity",
                    F.coalesce("taken", F.lit(0)).alias("taken"))
            .withColumn("free", F.col("capacity") - F.col("taken")))


def seat_board(spark: SparkSession, root: str) -> DataFrame:
    """The board as of the last micro-batches written under ``root``."""
    latest = F.max("latest").alias("latest")
    return board(current(spark, f"{root}/bookings", BOOKING_STATE, ["event_id", "member_id"], latest),
                 current(spark, f"{root}/events", EVENT_STATE, ["event_id"], latest))
