"""Stretches of open days on which a store delivered no data, to be noticed before figures are used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kissa.functions.datetime import parse_local_date, strict
from kissa.operators.stores import StoreDim, in_mart_scope
from kissa.plans.sheets import daily_goal_resolved
from kissa.session import staged


def open_days(targets: DataFrame, stores: StoreDim) -> DataFrame:
    """(store_code, date) of the days with a target on which the store was neither on holiday nor closed."""
    closed = F.col("holiday").isNotNull() | F.col("day_off").isNotNull()
    return (daily_goal_resolved(targets, stores)
            .select("store_code", strict(parse_local_date("target_day"), "target_day", "target day").alias("date"), closed.alias("closed"))
            .where(in_mart_scope("store_code") & F.col("date").isNotNull())
            .groupBy("store_code", "date").agg(F.bool_or("closed").alias("closed"))
            .where(~F.col("closed")).drop("closed"))


def feed_gaps(delivered: dict[str, DataFrame], opened: DataFrame) -> DataFrame:
    """One row per feed, store and longest run of open days without data, with no day of data in between.

    delivered: (date, store_code) of the days with data, by the feed's name.
    opened: (store_code, date) of the open days.
    Days after a feed's latest date over all stores in scope aren't missing yet.
    """
    data = staged(reduce(DataFrame.unionByName, [
        days.where(in_mart_scope("store_code") & F.col("date").isNotNull())
        .select(F.lit(feed).alias("feed"), "store_code", "date").distinct()
        for feed, days in delivered.items()]), "delivered-days")
    latest = data.groupBy("feed").agg(F.max("date").alias("latest"))
    due = (opened.withColumn("feed", F.explode(F.array(*map(F.lit, delivered)))).join(latest, "feed")
           .where(F.col("date") <= F.col("latest")).select("feed", "store_code", "date"))
    days = (data.withColumn("has_data", F.lit(1)).unionByName(due.withColumn("has_data", F.lit(0)))
            .groupBy("feed", "store_code", "date").agg(F.max("has_data").alias("has_data")))
    # Silent days with equally many days of data before them have none in between.
    before = F.sum("has_data").over(Window.partitionBy("feed", "store_code").orderBy("date"))
    return (days.withColumn("before", before).where(F.col("has_data") == 0)
            .groupBy("feed", "store_code", "before")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("open_days"))
            .select("feed", "store_code", "first_day", "last_day", "open_days"))
