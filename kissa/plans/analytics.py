"""Cross-feed analyses: retention, conversion, visit gaps, reach.

"Followed within N days" questions are answered without pairing every event
with every order of the same person: the later feed is first reduced to one
row per (key, day), and a window over a key's days finds the next day that has
a row.  It holds at most one row per calendar day, however many rows one
person has, and no event is copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kissa.functions.datetime import fiscal_year, month_date


def followed_within(events: DataFrame, later: DataFrame, keys: list[str], event_time: str,
                    later_time: str, days: int) -> DataFrame:
    """Add ``followed``: a ``later`` row with equal ``keys`` and time in (t, t + days].

    ``events`` should already be reduced to distinct (keys, time) with a count.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    t = F.col(event_time)
    event_days = events.select(*keys, F.to_date(t).alias("_day")).distinct()
    per_day = (later.where(F.col(later_time).isNotNull())
               .select(*keys, F.to_date(later_time).alias("_day"), F.col(later_time).alias("_at"))
               .unionByName(event_days, allowMissingColumns=True)
               .groupBy(*keys, "_day").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")))
    after = Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    around = per_day.select(*keys, "_day", "_last", F.min("_first").over(after).alias("_next"))
    hit = (F.col("_last") > t) | (F.col("_next") <= t + F.make_interval(days=F.lit(days)))
    return (events.withColumn("_day", F.to_date(t)).join(around, on=[*keys, "_day"], how="left")
            .select(*events.columns, F.coalesce(hit, F.lit(False)).alias("followed")))


def event_to_visit_conversion(orders_wide: DataFrame, meetups: DataFrame, days: int = 30) -> DataFrame:
    """Attended reservations per month and store, and how many saw an order there within ``days``."""
    keys = ["connected_id", "store_code"]
    attended = (meetups.where((F.col("attendance") == 1) & F.col("connected_id").isNotNull()
                              & F.col("start_at").isNotNull() & F.col("store_code").isNotNull())
                .groupBy(*keys, "start_at").agg(F.count(F.lit(1)).alias("_n")))
    orders = orders_wide.where(F.col("connected_id").isNotNull() & F.col("store_code").isNotNull())
    marked = followed_within(attended, orders, keys, "start_at", "ordered_at", days)
    return (marked.groupBy(month_date("start_at").alias("month"), "store_code")
            .agg(F.sum("_n").alias("attended"),
                 F.sum(F.when(F.col("followed"), F.col("_n")).otherwise(0)).alias("converted")))


def brochure_to_reservation(brochures: DataFrame, meetups: DataFrame, days: int = 60) -> DataFrame:
    """Brochure requests per month, and how many the same member followed with a reservation."""
    requests = (brochures.where((F.col("member_id") != 0) & F.col("date").isNotNull())
                .groupBy("member_id", "date").agg(F.count(F.lit(1)).alias("_n")))
    marked = followed_within(requests, meetups, ["member_id"], "date", "start_at", days)
    return (marked.groupBy(month_date("date").alias("month"))
            .agg(F.sum("_n").alias("requests"),
                 F.sum(F.when(F.col("followed"), F.col("_n")).otherwise(0)).alias("followed")))


def visit_gap_distribution(orders_wide: DataFrame) -> DataFrame:
    """How many days lie between a person's consecutive visit days, over all persons.

    Orders are first reduced to distinct (person, day), so a person's window
    holds at most one row per calendar day.
    """
    days = (orders_wide.where(F.col("connected_id").isNotNull() & F.col("ordered_at").isNotNull())
            .select("connected_id", F.to_date("ordered_at").alias("d")).distinct())
    w = Window.partitionBy("connected_id").orderBy("d")
    gaps = days.withColumn("gap_days", F.datediff("d", F.lag("d").over(w)).cast("long"))
    return (gaps.where(F.col("gap_days").isNotNull()).groupBy("gap_days")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def retention_cohort(orders_wide: DataFrame) -> DataFrame:
    """Persons of each first-order month who order again k months later."""
    months = (orders_wide.where(F.col("connected_id").isNotNull() & F.col("ordered_at").isNotNull())
              .select("connected_id", month_date("ordered_at").alias("m")).distinct())
    firsts = months.groupBy("connected_id").agg(F.min("m").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(firsts, on="connected_id")
              .withColumn("month_offset", F.months_between("m", "cohort_month").cast("long"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_persons")))
    return (active.join(sizes, on="cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_persons"))


def university_reach(orders_wide: DataFrame) -> DataFrame:
    """Distinct persons and orders per fiscal year, store and university."""
    return (orders_wide.where(F.col("store_code").isNotNull() & F.col("ordered_at").isNotNull())
            .groupBy(fiscal_year("ordered_at").alias("fiscal_year"), "store_code", "university")
            .agg(F.count_distinct("connected_id").alias("persons"), F.count(F.lit(1)).alias("orders")))


def approx_store_reach(orders_wide: DataFrame, meetups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per fiscal year and store over orders and reservations."""
    def people(df: DataFrame, ts: str) -> DataFrame:
        return (df.where(F.col("connected_id").isNotNull() & F.col("store_code").isNotNull()
                         & F.col(ts).isNotNull())
                .select(fiscal_year(ts).alias("fiscal_year"), "store_code", "connected_id"))
    both = people(orders_wide, "ordered_at").unionByName(people(meetups, "start_at"))
    return (both.groupBy("fiscal_year", "store_code")
            .agg(F.approx_count_distinct("connected_id", rsd).cast("long").alias("persons_approx")))
