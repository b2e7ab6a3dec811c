"""Daily and monthly store marts: visits, attendance, views, brochures and targets.

Each fact feed is reduced to the (day or month, store) grain first, with
partial aggregation, and the reduced inputs are combined by one union and
aggregation.  Targets are then joined unaggregated, so a repeated target row
repeats its mart row.  The store scope is applied to every input before it is
aggregated, which is equivalent to filtering the combined rows because the
scope only reads the store code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kissa.functions.numeric import ratio
from kissa.operators.combine import merge_on_keys
from kissa.operators.stores import StoreDim, in_mart_scope
from kissa.plans import meetups as meetup_plan
from kissa.plans import orders as order_plan
from kissa.plans import sheets

DAILY_GOALS = ["total_goal", "DU_goal", "Meetup_goal", "SHIRURU_goal", "MCS_goal"]
MONTHLY_GOALS = ["kpi_du", "kpi_meetup", "kpi_shiruru", "kpi_mcs"]


def _scoped(df: DataFrame) -> DataFrame:
    return df.where(in_mart_scope("store_code"))


def _with_targets(actuals: DataFrame, targets: DataFrame | None, keys: list[str],
                  goal_cols: list[str]) -> DataFrame:
    if targets is None:
        return actuals
    return actuals.join(targets.select(*keys, *goal_cols), on=keys, how="full")


def daily_store_mart(orders_wide: DataFrame, meetups: DataFrame, stores: StoreDim,
                     views: DataFrame | None = None, goals: DataFrame | None = None) -> DataFrame:
    """Visits, person-days, attendance, views and targets per day and in-scope store.

    ``views`` and ``goals`` are optional; without them their columns are left out.
    """
    keys = ["date", "store_code"]
    parts = [order_plan.daily_visits(_scoped(orders_wide)),
             meetup_plan.daily_attendance(_scoped(meetups))]
    counts = ["visit_total", "visit_du", "attendance", "planned_attendance", "cancell"]
    if views is not None:
        parts.append(sheets.daily_views(_scoped(views)))
        counts.append("viewing")
    actuals = merge_on_keys(parts, keys)
    scoped_goals = None
    if goals is not None:
        scoped_goals = _scoped(goals).withColumnRenamed("target_day", "date")
    df = _with_targets(actuals, scoped_goals, keys, DAILY_GOALS)
    df = df.select(*keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                   *([F.coalesce(c, F.lit(0.0)).cast("double").alias(c) for c in DAILY_GOALS]
                     if goals is not None else []))
    df = stores.name_of(df, "store_code", out="store")
    goal_out = DAILY_GOALS if goals is not None else []
    return df.select("date", "store_code", "store", *counts, *goal_out)


def monthly_store_mart(orders_wide: DataFrame, meetups: DataFrame, stores: StoreDim,
                       goals: DataFrame | None = None, views: DataFrame | None = None,
                       brochures: DataFrame | None = None) -> DataFrame:
    """Person-days, attendance, priority points, targets, views and brochures per month and store.

    ``goals``, ``views`` and ``brochures`` are optional; without them their
    columns are left out.  The order target is not published.
    """
    keys = ["month", "store_code"]
    parts = [order_plan.monthly_person_days(_scoped(orders_wide)),
             meetup_plan.monthly_attendance_points(_scoped(meetups))]
    counts = ["DU", "attendance_count", "planned_attendance_count", "attendance_point",
              "planned_attendance_point"]
    tail_counts = []
    if views is not None:
        parts.append(sheets.monthly_views(_scoped(views)))
        tail_counts.append("viewing")
    if brochures is not None:
        parts.append(sheets.monthly_brochures(_scoped(brochures)))
        tail_counts.append("shiruru_distribution")
    actuals = merge_on_keys(parts, keys)
    scoped_goals = None
    if goals is not None:
        scoped_goals = _scoped(goals).withColumnRenamed("target_month", "month")
    df = _with_targets(actuals, scoped_goals, keys, MONTHLY_GOALS)
    goal_out = MONTHLY_GOALS if goals is not None else []
    df = df.select(*keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts + tail_counts],
                   *[F.coalesce(c, F.lit(0.0)).cast("double").alias(c) for c in goal_out])
    df = stores.name_of(df, "store_code", out="store")
    return df.select("month", "store_code", "store", *counts, *goal_out, *tail_counts)


def store_month_scorecard(monthly: DataFrame) -> DataFrame:
    """Monthly actuals against their targets; a rate is null when its target is 0."""
    return monthly.select(
        "month", "store_code",
        ratio("DU", "kpi_du").alias("du_rate"),
        ratio("attendance_point", "kpi_meetup").alias("meetup_rate"),
        ratio("shiruru_distribution", "kpi_shiruru").alias("shiruru_rate"),
        ratio("viewing", "kpi_mcs").alias("mcs_rate"))


def daily_target_gap(daily_visits: DataFrame, goals: DataFrame) -> DataFrame:
    """Month-to-date person-days against month-to-date daily targets per in-scope store."""
    actual = _scoped(daily_visits).select("date", "store_code", F.col("visit_du").alias("_du"))
    target = (_scoped(goals).groupBy(F.col("target_day").alias("date"), "store_code")
              .agg(F.sum(F.coalesce("DU_goal", F.lit(0.0))).alias("_goal")))
    days = merge_on_keys([actual, target], ["date", "store_code"])
    w = (Window.partitionBy("store_code", F.trunc("date", "month")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (days.select("date", "store_code",
                        F.sum(F.coalesce("_du", F.lit(0))).over(w).cast("long").alias("mtd_visit_du"),
                        F.sum(F.coalesce("_goal", F.lit(0.0))).over(w).cast("double").alias("mtd_du_goal"))
            .withColumn("gap", F.col("mtd_du_goal") - F.col("mtd_visit_du")))
