"""Drink orders: the cleaned order table and the order-level marts built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kissa.functions.datetime import month_date, month_start, parse_local_datetime, render_date, strict
from kissa.functions.numeric import require_not_null
from kissa.functions.text import clean_university
from kissa.operators.ordering import ARRIVAL, keep_first, running_number, with_arrival
from kissa.operators.stores import PUBLISHED_MAX_CODE, StoreDim, in_mart_scope

ORDER_COLUMNS = ["order_id", "ordered_at", "store_code", "store", "connected_id", "visit_count",
                 "group", "grade", "graduation_year", "university", "faculty", "type", "DU_id",
                 "drink"]
# Keys that identify one order across the archive and the live sheet.
ORDER_KEY = ["connected_id", "order_id", "ordered_at"]
# Persons with more rows than this, like a shared account, are spread over tasks by day.
BUSY_ROWS = 100_000
# What an order says about its person. Rows that are equal in them take less room side by side.
PERSON_TEXTS = ["university", "faculty", "grade", "graduation_year", "group", "type"]
# Marks the first order of a person-day, where orders were laid out by person.
FIRST_OF_DAY = "_first_of_day"


def person_day_key(ordered_at, connected_id, store_code) -> "F.Column":
    """``yyyy-MM-dd_person_code``: one person at one store on one day.

    Null when the person is null; a missing time or code prints as ``NaT`` or ``nan``.
    """
    day = render_date(ordered_at, "NaT")
    code = F.coalesce(store_code.cast("string"), F.lit("nan"))
    return F.concat(day, F.lit("_"), connected_id, F.lit("_"), code)


def typed_orders(orders_raw: DataFrame) -> DataFrame:
    """All order rows, copies included, with their time read and their arrival position."""
    return with_arrival(orders_raw).select(
        require_not_null(F.col("order_id"), "order_id").alias("order_id"),
        "connected_id", "store", F.col("group_label").alias("group"), "university", "grade",
        "graduation_year", "faculty", "type", "drink",
        strict(parse_local_datetime("registered_at"), "registered_at", "order time").alias("ordered_at"),
        *ARRIVAL)


def distinct_orders(orders_raw: DataFrame, stores: StoreDim) -> DataFrame:
    """All de-duplicated orders, before any store filter, with arrival columns kept.

    Archive files and the live sheet are stacked; the first row in arrival
    order of each (person, order id, parsed time) survives, so a sheet copy of
    an archived order never counts twice.  Adds the store code and the
    person-day key.
    """
    df = keep_first(typed_orders(orders_raw), ORDER_KEY, ARRIVAL)
    df = stores.code_of(df, "store")
    return with_person_day(df.withColumn("university", clean_university("university")))


def with_person_day(orders: DataFrame) -> DataFrame:
    return orders.withColumn("DU_id", person_day_key(F.col("ordered_at"), F.col("connected_id"), F.col("store_code")))


def orders_by_person(orders_raw: DataFrame, stores: StoreDim, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """The orders of :func:`distinct_orders` without their person-day key, laid out by person in one shuffle.

    A person's orders meet in one task, which drops the copies, marks the first order of each
    person-day and numbers the orders. Those of a busy person, and those without a person, meet by day
    (``_spread``) instead, so their ``visit_count`` stays null until :func:`order_wide` fills it.
    """
    busy = (orders_raw.where(F.col("connected_id").isNotNull()).groupBy("connected_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > busy_rows).select("connected_id", F.lit(True).alias("_busy")))
    # At most one row for every ``busy_rows`` orders, so it fits into every task.
    rows = typed_orders(orders_raw).join(F.broadcast(busy), "connected_id", "left")
    day = F.coalesce(F.to_date("ordered_at"), F.lit("0001-01-01").cast("date"))
    rows = rows.withColumn("_spread", F.when(F.col("_busy") | F.col("connected_id").isNull(), day))

    place = ["connected_id", "_spread"]
    # Orders that are alike are shuffled side by side, and their texts too, as they then compress better.
    rows = rows.select("order_id", "ordered_at", "line_no", *place, *PERSON_TEXTS, "_src", "_file", "store", "drink")
    alike = rows.sortWithinPartitions(*PERSON_TEXTS, "connected_id")
    rows = keep_first(alike.repartition(*place), place + ORDER_KEY[1:], ARRIVAL)
    rows = stores.code_of(rows, "store").withColumn("university", clean_university("university"))
    same_day = Window.partitionBy(*place, F.to_date("ordered_at"), "store_code").orderBy(*ARRIVAL)
    rows = rows.withColumn(FIRST_OF_DAY, F.row_number().over(same_day) == 1)
    number = F.row_number().over(Window.partitionBy(*place).orderBy(*ARRIVAL))
    return rows.withColumn("visit_count", number).withColumn(
        "visit_count", F.when(F.col("_spread").isNull(), F.col("visit_count").cast("long")))


def order_wide(orders: DataFrame) -> DataFrame:
    """Add each person's running order number in arrival order to the distinct orders.

    Numbering reads them twice, so they should be staged where the number is used. Orders laid out by
    person have their numbers already, but for those of busy persons. The person-day key repeats other
    columns, so it is made again and not shuffled.
    """
    orders = orders.drop("DU_id")
    if "_spread" not in orders.columns:
        return with_person_day(running_number(orders, "connected_id", ARRIVAL, out="visit_count"))
    left = F.col("_spread").isNotNull() & F.col("connected_id").isNotNull()
    numbered = running_number(orders.where(left).drop("visit_count"), "connected_id", ARRIVAL, out="visit_count")
    return with_person_day(orders.where(~left).unionByName(numbered))


def distinct_person_days(orders: DataFrame, key: str) -> Column:
    """How many values of ``key`` a group has, if it differs between the person-days of the group and is equal within them."""
    return F.count(F.when(F.col(FIRST_OF_DAY), F.col(key))) if FIRST_OF_DAY in orders.columns else F.count_distinct(key)


def order_table(orders_wide: DataFrame) -> DataFrame:
    """The published order table: orders of stores with codes below 500."""
    return orders_wide.where(F.col("store_code") < PUBLISHED_MAX_CODE).select(*ORDER_COLUMNS)


def visit_sequence(orders_wide: DataFrame) -> DataFrame:
    return orders_wide.select("connected_id", "order_id", "ordered_at", "visit_count")


def daily_visits(orders_wide: DataFrame) -> DataFrame:
    """Orders with a person (visit_total) and distinct persons (visit_du) per day and store."""
    return (orders_wide.where(F.col("ordered_at").isNotNull() & F.col("store_code").isNotNull())
            .groupBy(F.to_date("ordered_at").alias("date"), "store_code")
            .agg(F.count("connected_id").alias("visit_total"),
                 distinct_person_days(orders_wide, "connected_id").alias("visit_du")))


def monthly_person_days(orders_wide: DataFrame) -> DataFrame:
    """Distinct person-days (DU) per month and store."""
    return (orders_wide.where(F.col("ordered_at").isNotNull() & F.col("store_code").isNotNull())
            .groupBy(month_start("ordered_at").alias("month"), "store_code")
            .agg(distinct_person_days(orders_wide, "DU_id").alias("DU")))


def person_day_sketches(orders_wide: DataFrame, precision: int = 14) -> DataFrame:
    """A distinct-count sketch of the person-days of each day and store, to be stored and merged later.

    precision: a sketch has at most 2**precision registers, which here means an error below 1 %.
    """
    return (orders_wide.where(F.col("ordered_at").isNotNull() & F.col("store_code").isNotNull())
            .groupBy(F.to_date("ordered_at").alias("date"), "store_code")
            .agg(F.hll_sketch_agg("DU_id", precision).alias("person_days")))


def approx_monthly_person_days(sketches: DataFrame) -> DataFrame:
    """Person-days per month and store from the days' sketches alone, without reading an order."""
    return (sketches.groupBy(month_start("date").alias("month"), "store_code")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("person_days")).alias("DU_approx")))


def approx_daily_visit_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of a store's daily order counts, from a quantile sketch."""
    q = F.percentile_approx("visit_total", [0.5, 0.9], accuracy)
    return (daily.groupBy("store_code")
            .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("store_code", "days", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def store_ranking_monthly(person_days: DataFrame, top: int = 5) -> DataFrame:
    """Top ``top`` in-scope stores by person-days each month; ties by smaller code."""
    w = Window.partitionBy("month").orderBy(F.col("DU").desc(), F.col("store_code"))
    return (person_days.where(in_mart_scope("store_code"))
            .withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= top)
            .select("month", "rank", "store_code", "DU"))


def drink_mix_monthly(orders_wide: DataFrame) -> DataFrame:
    """Orders per drink, store and month, with the drink's share of the store-month."""
    counts = (orders_wide.where(F.col("store_code").isNotNull() & F.col("ordered_at").isNotNull())
              .groupBy(month_date("ordered_at").alias("month"), "store_code", "drink")
              .agg(F.count(F.lit(1)).alias("orders")))
    w = Window.partitionBy("month", "store_code")
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(w))


def hourly_order_profile(orders_wide: DataFrame) -> DataFrame:
    """Orders per store by weekday (1 Monday .. 7 Sunday) and hour of day."""
    return (orders_wide.where(F.col("store_code").isNotNull() & F.col("ordered_at").isNotNull())
            .groupBy("store_code",
                     (F.weekday("ordered_at") + 1).cast("long").alias("weekday"),
                     F.hour("ordered_at").cast("long").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders")))
