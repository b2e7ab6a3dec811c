"""Daily person-day forecast per in-scope store for the coming weeks.

The forecast of a day blends two estimates: the store's mean person-days on
the same weekday, and the day's person-day target scaled by how much of its
targets the store has reached. Both means run over the whole order history, with a
day's weight halved every ``HALF_LIFE`` days of age (days without orders count as
zero). Before the weekday mean is taken, each day is divided by its month's
seasonal factor, and the forecast is multiplied by that of its own month.
Without a target only the weekday mean is used. Everything is an aggregation over
(store, day) rows, so its size is stores x days whatever the order volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.operators.stores import StoreDim, in_mart_scope

HALF_LIFE = 14
SEASON_PRIOR = 30  # days of average level that each month's factor starts from
HORIZON_DAYS = 28


def _calendar(stores: StoreDim, first: date, last: date) -> DataFrame:
    return (stores.df.where(in_mart_scope("store_code")).select("store_code")
            .withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last)))))


def visit_forecast(daily_visits: DataFrame, goals: DataFrame, stores: StoreDim, last_day: date,
                   horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """(store_code, date, forecast_du, du_goal) for the ``horizon_days`` after ``last_day``."""
    first = daily_visits.agg(F.min("date")).first()[0] or last_day
    day_goal = (goals.where(in_mart_scope("store_code"))
                .groupBy(F.col("target_day").alias("date"), "store_code")
                .agg(F.sum("DU_goal").alias("du_goal")))
    history = (_calendar(stores, first, last_day)
               .join(daily_visits.select("date", "store_code", "visit_du"), on=["date", "store_code"],
                     how="left")
               .join(day_goal, on=["date", "store_code"], how="left")
               .withColumn("visit_du", F.coalesce("visit_du", F.lit(0))))
    month = F.month("date").alias("month")
    level = history.groupBy("store_code").agg(F.avg("visit_du").alias("level"))
    usual = SEASON_PRIOR * F.col("level")
    season = (history.groupBy("store_code", month)
              .agg(F.sum("visit_du").alias("total"), F.count(F.lit(1)).alias("days")).join(level, "store_code")
              .select("store_code", "month", F.coalesce(F.try_divide(
                  F.col("total") + usual, (F.col("days") + SEASON_PRIOR) * F.col("level")), F.lit(1.0)).alias("factor")))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last_day), "date") / HALF_LIFE)
    weighted = history.withColumns({"month": F.month("date"), "weight": weight}).join(season, ["store_code", "month"])
    weekday = (weighted.groupBy("store_code", F.dayofweek("date").alias("wd"))
               .agg((F.sum(F.col("weight") * F.col("visit_du") / F.col("factor")) / F.sum("weight")).alias("weekday_mean")))
    attainment = (weighted.where(F.col("du_goal") > 0).groupBy("store_code")
                  .agg((F.sum(F.col("weight") * F.col("visit_du")) / F.sum(F.col("weight") * F.col("du_goal")))
                       .alias("attainment")))
    future = (_calendar(stores, last_day + timedelta(days=1), last_day + timedelta(days=horizon_days))
              .withColumns({"wd": F.dayofweek("date"), "month": F.month("date")})
              .join(weekday, on=["store_code", "wd"], how="left")
              .join(season, on=["store_code", "month"], how="left")
              .join(attainment, on="store_code", how="left")
              .join(day_goal, on=["date", "store_code"], how="left"))
    by_target = F.col("du_goal") * F.col("attainment")
    mean = F.coalesce(F.col("weekday_mean") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    forecast = F.when(by_target.isNotNull(), (mean + by_target) / 2).otherwise(mean)
    return future.select("store_code", "date", forecast.cast("double").alias("forecast_du"),
                         F.col("du_goal").cast("double").alias("du_goal"))


def backtest(daily_visits: DataFrame, goals: DataFrame, stores: StoreDim, last_day: date,
             horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Mean absolute error of the forecast and of a same-weekday-last-week baseline.

    The forecast is made as of ``horizon_days`` before ``last_day`` and compared
    with the person-days that followed.
    """
    cut = last_day - timedelta(days=horizon_days)
    predicted = visit_forecast(daily_visits.where(F.col("date") <= F.lit(cut)), goals, stores, cut,
                               horizon_days=horizon_days)
    actual = (_calendar(stores, cut + timedelta(days=1), last_day)
              .join(daily_visits.select("date", "store_code", "visit_du"), on=["date", "store_code"],
                    how="left").withColumn("visit_du", F.coalesce("visit_du", F.lit(0))))
    last_week = (_calendar(stores, cut - timedelta(days=6), cut)
                 .join(daily_visits.select("date", "store_code", "visit_du"), on=["date", "store_code"],
                       how="left")
                 .select("store_code", F.dayofweek("date").alias("wd"),
                         F.coalesce("visit_du", F.lit(0)).alias("naive")))
    both = (actual.join(predicted, on=["date", "store_code"])
            .withColumn("wd", F.dayofweek("date")).join(last_week, on=["store_code", "wd"]))
    return both.agg(F.avg(F.abs(F.col("forecast_du") - F.col("visit_du"))).alias("forecast_mae"),
                    F.avg(F.abs(F.col("naive") - F.col("visit_du"))).alias("naive_mae"))
