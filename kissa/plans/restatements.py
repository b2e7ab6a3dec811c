"""Which monthly store figures each newly loaded batch changed.

A batch is one archive file, and the live sheet is the last. Loading a batch never takes anything
back: of equal rows the first to arrive counts. So each person-day and each reservation belongs to
the batch that brought it first, and a figure after a batch is a running sum over batches. One
pass gives the figures after every load, without building the tables again for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kissa.functions.datetime import month_start

BATCH = ["_src", "_file"]  # in order of arrival


def running_figures(feed: str, gained: DataFrame) -> DataFrame:
    """Figures before and after each batch, from what it added per ``month`` and ``store_code`` (``gain``).

    A window holds one store's month: as many rows as batches that changed it.
    """
    per_batch = gained.groupBy("month", "store_code", *BATCH).agg(F.sum("gain").alias("gain")).where(F.col("gain") > 0)
    upto = Window.partitionBy("month", "store_code").orderBy(*BATCH).rowsBetween(Window.unboundedPreceding, 0)
    after = F.sum("gain").over(upto)
    return per_batch.select(
        F.lit(feed).alias("feed"), F.when(F.col("_src") == 1, "sheet").otherwise(F.col("_file")).alias("batch"),
        "month", "store_code", (after - F.col("gain")).alias("value_before"), after.alias("value_after"))


def restated_figures(orders: DataFrame, meetups: DataFrame) -> DataFrame:
    """Person-days (feed order) and attendance points (feed meetup) that each batch changed.

    ``orders`` and ``meetups`` are the distinct rows with their arrival position.
    """
    days = (orders.where(F.col("ordered_at").isNotNull() & F.col("store_code").isNotNull() & F.col("DU_id").isNotNull())
            .groupBy(month_start("ordered_at").alias("month"), "store_code", "DU_id")
            .agg(F.min(F.struct(*BATCH)).alias("first")))
    points = meetups.where(F.col("start_at").isNotNull() & F.col("store_code").isNotNull())
    return running_figures("order", days.select("month", "store_code", "first.*", F.lit(1).alias("gain"))).unionByName(
        running_figures("meetup", points.select(month_start("start_at").alias("month"), "store_code", *BATCH,
                                                (F.col("attendance") * (F.col("pickup_flag") + 1)).alias("gain"))))
