"""Per-person profiles across orders and reservations.

All aggregations are keyed by person and run with partial aggregation, so a
shared walk-in account holding a large share of all rows is combined map-side
instead of landing whole in one task.  First and last values in arrival order
use ``min_by``/``max_by`` over the arrival columns, which need no sort of a
person's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kissa.functions.datetime import april_anchor
from kissa.operators.combine import merge_on_keys
from kissa.operators.ordering import ARRIVAL, arrival_key, keep_first
from kissa.operators.stores import PUBLISHED_MAX_CODE, StoreDim
from kissa.plans.orders import FIRST_OF_DAY

ATTRIBUTES = ["university", "faculty", "grade"]


def first_non_null(col: str) -> Column:
    """The first non-null value of ``col`` in arrival order."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), arrival_key()))


def last_non_null(col: str) -> Column:
    """The last non-null value of ``col`` in arrival order."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), arrival_key()))


def _anchor(as_of) -> Column:
    return april_anchor(F.lit(as_of).cast("date"))


def user_visit_profile(orders_wide: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Per person, over each person-day's first order: days, first/last time, first store, attributes.

    With ``anchor``, also counts the person-days on or after it.  All orders of
    a person-day share its date and the anchor is a midnight, so counting first
    rows equals counting distinct person-days over all rows, in the same pass.
    """
    known = orders_wide.where(F.col("connected_id").isNotNull())
    firsts = known.where(FIRST_OF_DAY) if FIRST_OF_DAY in known.columns else keep_first(known, ["DU_id"], ARRIVAL)
    since = ([F.count(F.when(F.col("ordered_at") >= anchor, F.col("DU_id"))).alias("visit_since_april")]
             if anchor is not None else [])
    return (firsts.groupBy("connected_id")
            .agg(F.count("DU_id").alias("visit"),
                 F.min("ordered_at").alias("first_ordered_at"),
                 F.max("ordered_at").alias("last_ordered_at"),
                 first_non_null("store_code").alias("store_code"),
                 *[last_non_null(c).alias(c) for c in ("grade", "university", "faculty")],
                 *since))


def user_attendance_profile(meetups_wide: DataFrame) -> DataFrame:
    """Per person over all reservations: attendance, notes, event span, usual store, attributes."""
    return (meetups_wide.where(F.col("connected_id").isNotNull())
            .groupBy("connected_id")
            .agg(F.sum("attendance").alias("attendance"),
                 F.count("cancel_note").alias("cancel"),
                 F.min("start_at").alias("first_event_datetime"),
                 F.max("start_at").alias("last_event_datetime"),
                 F.mode("store_code", True).alias("store_code"),
                 *[last_non_null(c).alias(c) for c in ATTRIBUTES]))


def since_april_totals(orders_wide: DataFrame, meetups: DataFrame, as_of) -> DataFrame:
    """Person-days and attendance from April 1 of ``as_of``'s year, 0 when none."""
    anchor = _anchor(as_of)
    visits = (orders_wide.where(F.col("connected_id").isNotNull())
              .groupBy("connected_id")
              .agg(F.count_distinct(F.when(F.col("ordered_at") >= anchor, F.col("DU_id")))
                   .alias("visit_since_april")))
    attendance = (meetups.where(F.col("connected_id").isNotNull())
                  .groupBy("connected_id")
                  .agg(F.sum(F.when(F.col("start_at") >= anchor, F.col("attendance")).otherwise(0))
                       .alias("attendance_since_april")))
    merged = merge_on_keys([visits, attendance], ["connected_id"])
    return merged.select("connected_id",
                         F.coalesce("visit_since_april", F.lit(0)).cast("long").alias("visit_since_april"),
                         F.coalesce("attendance_since_april", F.lit(0)).cast("long")
                         .alias("attendance_since_april"))


def home_store(meetups: DataFrame) -> DataFrame:
    """Each person's most frequent reservation store (smallest on a tie) and its row count."""
    people = meetups.where(F.col("connected_id").isNotNull())
    per_store = (people.where(F.col("store_code").isNotNull())
                 .groupBy("connected_id", "store_code").agg(F.count(F.lit(1)).alias("n")))
    best = (per_store.groupBy("connected_id")
            .agg(F.max(F.struct(F.col("n"), (-F.col("store_code")).alias("neg"))).alias("_b"))
            .select("connected_id", (-F.col("_b.neg")).alias("store_code"),
                    F.col("_b.n").alias("reservations")))
    everyone = people.select("connected_id").distinct()
    return (everyone.join(best, on="connected_id", how="left")
            .select("connected_id", "store_code",
                    F.coalesce("reservations", F.lit(0)).cast("long").alias("reservations")))


def user_profile(orders_wide: DataFrame, meetups_wide: DataFrame, stores: StoreDim, as_of) -> DataFrame:
    """One row per person across orders and reservations, for home stores below 500.

    Reservation attributes and the usual reservation store win; order values
    fill their gaps.  Counts missing on one side are 0, but the since-April
    columns stay null for a person absent from that side.
    """
    anchor = _anchor(as_of)
    visit_side = user_visit_profile(orders_wide, anchor)
    meet_side = (meetups_wide.where(F.col("connected_id").isNotNull()).groupBy("connected_id")
                 .agg(F.sum("attendance").alias("attendance"),
                      F.count("cancel_note").alias("cancel"),
                      F.min("start_at").alias("first_event_datetime"),
                      F.max("start_at").alias("last_event_datetime"),
                      F.sum(F.when(F.col("start_at") >= anchor, F.col("attendance")).otherwise(0))
                      .alias("attendance_since_april"),
                      F.mode("store_code", True).alias("m_store_code"),
                      *[last_non_null(c).alias(f"m_{c}") for c in ATTRIBUTES]))
    v = visit_side.select("connected_id", "visit", "first_ordered_at", "last_ordered_at",
                          "visit_since_april", F.col("store_code").alias("o_store_code"),
                          *[F.col(c).alias(f"o_{c}") for c in ATTRIBUTES], F.lit(True).alias("_o"))
    m = meet_side.withColumn("_m", F.lit(True))
    both = merge_on_keys([v, m], ["connected_id"])
    out = both.select(
        "connected_id",
        F.coalesce("visit", F.lit(0)).cast("long").alias("visit"),
        "first_ordered_at", "last_ordered_at",
        F.when(F.col("_o"), F.coalesce("visit_since_april", F.lit(0))).cast("long").alias("visit_since_april"),
        F.coalesce("attendance", F.lit(0)).cast("long").alias("attendance"),
        F.coalesce("cancel", F.lit(0)).cast("long").alias("cancel"),
        "first_event_datetime", "last_event_datetime",
        F.when(F.col("_m"), F.coalesce("attendance_since_april", F.lit(0))).cast("long")
        .alias("attendance_since_april"),
        *[F.coalesce(f"m_{c}", f"o_{c}").alias(c) for c in ATTRIBUTES],
        F.coalesce("m_store_code", "o_store_code", F.lit(0)).cast("long").alias("store_code"))
    out = stores.name_of(out, "store_code", out="store")
    return out.where(F.col("store_code") < PUBLISHED_MAX_CODE)


def person_funnel(orders_wide: DataFrame, meetups: DataFrame, brochures: DataFrame) -> DataFrame:
    """Brochure requests, reservations, attendance and person-days per person in one row.

    A person's brochure requests are those made under any member id seen on
    the person's reservations.  Requests are counted per member id first, so
    the join fans out only over a person's distinct member ids.
    """
    per_member = brochures.groupBy("member_id").agg(F.count(F.lit(1)).alias("_requests"))
    links = (meetups.where(F.col("connected_id").isNotNull())
             .select("connected_id", "member_id").distinct())
    brochure_side = (links.join(per_member, on="member_id", how="inner")
                     .groupBy("connected_id").agg(F.sum("_requests").alias("brochures")))
    meet_side = (meetups.where(F.col("connected_id").isNotNull()).groupBy("connected_id")
                 .agg(F.count(F.lit(1)).alias("reservations"), F.sum("attendance").alias("attended")))
    order_side = (orders_wide.where(F.col("connected_id").isNotNull()).groupBy("connected_id")
                  .agg(F.count_distinct("DU_id").alias("person_days")))
    merged = merge_on_keys([order_side, meet_side, brochure_side], ["connected_id"])
    return merged.select("connected_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                           for c in ("brochures", "reservations", "attended",
                                                     "person_days")])
