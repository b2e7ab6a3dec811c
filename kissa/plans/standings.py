"""Stores ranked for every award period in one run, with the ranks that pending reservations could change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kissa.operators.stores import in_mart_scope
from kissa.plans.close import by_period, final_feeds, planned_by_month

PERIOD = ["period_start", "period_end"]
# Each feed and its monthly figure.
FIGURES = {"orders": "DU", "reservations": "attendance_point", "views": "viewing"}


def _count_above(rows: DataFrame, counted: Column, value: Column, into: str) -> DataFrame:
    """How many rows of the same period and feed have ``counted`` above this row's ``value``; both are whole numbers.

    Each row is placed by either number. A window over the places counts those further up, so no
    store is paired with any other.
    """
    places = F.array(F.struct(counted.alias("at"), F.lit(1).alias("counts")), F.struct(value.alias("at"), F.lit(0).alias("counts")))
    above = Window.partitionBy(*PERIOD, "feed").orderBy(F.col("_place.at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_place", F.explode(places))
            .withColumn(into, F.coalesce(F.sum("_place.counts").over(above), F.lit(0)))
            .where(F.col("_place.counts") == 0).drop("_place"))


def award_standings(monthly: dict[str, DataFrame], orders: DataFrame, meetups: DataFrame, views: DataFrame,
                    stores: DataFrame, periods: DataFrame) -> DataFrame:
    """Points, pending points and ranks of each in-scope store per period and feed.

    monthly: the monthly figures of each feed in FIGURES. periods: from ``close.periods_table``.
    """
    planned = planned_by_month(meetups)
    facts = [monthly[feed].select("month", "store_code", F.lit(feed).alias("feed"), F.col(figure).alias("points"),
                                  F.lit(0).alias("pending")) for feed, figure in FIGURES.items()]
    facts.append(planned.select(F.col("month").cast("timestamp_ntz").alias("month"), "store_code",
                                F.lit("reservations").alias("feed"), F.lit(0).alias("points"), "pending"))
    sums = (by_period(reduce(DataFrame.unionByName, facts), periods).groupBy(*PERIOD, "feed", "store_code")
            .agg(F.sum("points").alias("points"), F.sum("pending").alias("pending")))
    # Every store of a feed appears in every period, whether it has a figure or not.
    ranked = (stores.where(in_mart_scope("store_code")).select("store_code").distinct()
              .withColumn("feed", F.explode(F.array(*map(F.lit, FIGURES)))))
    rows = (final_feeds(orders, planned, views, periods).join(ranked, "feed")
            .join(sums, [*PERIOD, "feed", "store_code"], "left").fillna(0, ["points", "pending"]))
    points, most = F.col("points"), F.col("points") + F.col("pending")
    rows = _count_above(_count_above(_count_above(rows, points, points, "_rank"), points, most, "_best"), most, points, "_worst")
    itself = (F.col("pending") > 0).cast("long")
    return rows.select(*PERIOD, "feed", "store_code", "points", "pending", "is_final", (1 + F.col("_rank")).alias("rank"),
                       (1 + F.col("_best")).alias("best_rank"), (1 + F.col("_worst") - itself).alias("worst_rank"))
