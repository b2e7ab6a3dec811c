"""Whom stores should invite to each upcoming event: the students most likely to reserve a seat.

A person's score for an event is the number of seats that they are expected to reserve at the event's
store within 60 days: a weighted sum of their reservations and visit days, everywhere and at that store.
The weights are those that would have served best 60 days before the cutoff. They fit all pairs of a
person and a store by least squares, yet only pairs with a past are built: the others add to the sums
in a known way.

No weight is negative, so a past at the event's store never lowers a score. The best persons of a store
are thus found among the best of those with a past there and the best by their past everywhere. Persons
and events are never paired beyond that.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kissa.functions.datetime import parse_local_date
from kissa.session import staged

HORIZON = 60
INVITED = 50


def known_reservations(meetups: DataFrame, cutoff: date) -> DataFrame:
    """(event_id, connected_id, store, day) of the reservations made up to ``cutoff`` by a known person."""
    day = parse_local_date("reservation_day")
    return (meetups.select("event_id", "connected_id", "store", day.alias("day"))
            .where(F.col("connected_id").isNotNull() & (F.col("day") <= F.lit(cutoff))))


def past_days(orders: DataFrame, reservations: DataFrame, cutoff: date) -> DataFrame:
    """Per person, store and day up to ``cutoff``: seats reserved, and whether there was an order (1 or 0)."""
    visits = orders.select("connected_id", "store", F.to_date("ordered_at").alias("day"), F.lit(0).alias("booked"), F.lit(1).alias("visited"))
    bookings = reservations.select("connected_id", "store", "day", F.lit(1).alias("booked"), F.lit(0).alias("visited"))
    return (visits.where(F.col("connected_id").isNotNull() & (F.col("day") <= F.lit(cutoff))).unionByName(bookings)
            .groupBy("connected_id", F.coalesce("store", F.lit("")).alias("store"), "day")
            .agg(F.sum("booked").alias("booked"), F.max("visited").alias("visited")))


def seat_weights(days: DataFrame, cutoff: date) -> list[float]:
    """Weights of reservations and visit days everywhere, then of those at the store.

    They predict the seats reserved in the last 60 days up to ``cutoff`` from the days before. Where
    nothing can be learned, persons count by their reservations.
    """
    past = F.col("day") <= F.lit(cutoff - timedelta(days=HORIZON))
    pairs = days.groupBy("connected_id", "store").agg(
        *[F.sum(F.when(past, F.col(c)).otherwise(0)).cast("double").alias(c) for c in ("booked", "visited")],
        F.sum(F.when(past, 0).otherwise(F.col("booked"))).cast("double").alias("next"))
    pairs = staged(pairs, "seats-by-store")
    people = pairs.groupBy("connected_id").agg(*[F.sum(c).alias(c) for c in ("booked", "visited", "next")])

    def products(rows: DataFrame) -> np.ndarray:
        """Sums of the products of each measure with each measure and with the seats to predict."""
        sums = rows.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
                          for a in ("booked", "visited") for b in ("booked", "visited", "next")]).first()
        return np.array(sums).reshape(2, 3)

    everywhere, here = products(people), products(pairs)
    stores = pairs.select("store").distinct().count()
    # A person's total stands beside each store, and their measures at all stores add up to it.
    square = np.block([[stores * everywhere[:, :2], everywhere[:, :2]], [everywhere[:, :2], here[:, :2]]])
    weights = non_negative_fit(square, np.concatenate([everywhere[:, 2], here[:, 2]]))
    return weights.tolist() if weights.any() else [1.0, 0.0, 0.0, 0.0]


def non_negative_fit(square: np.ndarray, target: np.ndarray, passes: int = 2000) -> np.ndarray:
    """Least squares without negative weights, from the sums of products, one weight at a time."""
    weights = np.zeros(len(target))
    for _ in range(passes):
        for i in np.flatnonzero(square.diagonal()):
            weights[i] = max(0.0, weights[i] + (target[i] - square[i] @ weights) / square[i, i])
    return weights


def upcoming_events(events: DataFrame, cutoff: date) -> DataFrame:
    """(event_id, store) of the events after ``cutoff`` that were planned, and not yet cancelled, by then."""
    def after(column: str) -> Column:
        return F.to_date(column) > F.lit(cutoff)
    return (events.where(F.col("event_id").isNotNull() & after("start_at") & ~after("created_at")
                         & (F.col("canceled_at").isNull() | after("canceled_at")))
            .groupBy("event_id").agg(F.coalesce(F.min("store"), F.lit("")).alias("store")))


def event_invitations(orders: DataFrame, meetups: DataFrame, events: DataFrame, cutoff: date, n: int = INVITED) -> DataFrame:
    """(event_id, rank, connected_id, score): up to ``n`` persons for each upcoming event, likeliest first.

    Only what was known at ``cutoff`` counts. Persons who had reserved a seat at the event by then are
    left out; therefore the lists of a store are as much longer as its fullest event has reservations.
    """
    reservations = staged(known_reservations(meetups, cutoff), "known-reservations")
    days = staged(past_days(orders, reservations, cutoff), "past-days")
    all_booked, all_visited, booked, visited = seat_weights(days, cutoff)

    upcoming = upcoming_events(events, cutoff)
    taken = reservations.select("event_id", "connected_id").distinct()
    sizes = taken.groupBy("event_id").agg(F.count(F.lit(1)).alias("taken"))
    upcoming = staged(upcoming.join(sizes, "event_id", "left").select(
        "event_id", "store", (F.coalesce("taken", F.lit(0)) + n).cast("int").alias("depth")), "upcoming-events")
    longest = upcoming.agg(F.max("depth")).first()[0] or n

    pairs = days.groupBy("connected_id", "store").agg(F.sum("booked").alias("booked"), F.sum("visited").alias("visited"))
    people = pairs.groupBy("connected_id").agg(
        (F.sum("booked") * all_booked + F.sum("visited") * all_visited).alias("general"))
    there = (pairs.join(upcoming.select("store").distinct(), "store", "left_semi").join(people, "connected_id")
             .select("store", "connected_id", (F.col("general") + F.col("booked") * booked + F.col("visited") * visited).alias("score")))
    anywhere = people.select(F.lit(None).cast("string").alias("store"), "connected_id", F.col("general").alias("score"))

    best_first = [F.col("score").desc(), F.col("connected_id")]
    place = F.row_number().over(Window.partitionBy("store").orderBy(*best_first))
    lists = staged(there.unionByName(anywhere).withColumn("place", place).where(F.col("place") <= longest), "best-by-store")
    places = upcoming.withColumn("place", F.explode(F.sequence(F.lit(1), "depth")))
    of_store = places.join(lists, ["store", "place"])
    of_all = places.drop("store").join(lists.where(F.col("store").isNull()), "place")
    columns = ["event_id", "connected_id", "score"]
    rank = F.row_number().over(Window.partitionBy("event_id").orderBy(*best_first))
    return (of_store.select(*columns).unionByName(of_all.select(*columns))
            .groupBy("event_id", "connected_id").agg(F.max("score").alias("score"))
            .join(taken, ["event_id", "connected_id"], "left_anti")
            .withColumn("rank", rank.cast("long")).where(F.col("rank") <= n)
            .select("event_id", "rank", "connected_id", "score"))
