"""Skew-safe operators against straightforward versions over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kissa.operators.combine import merge_on_keys
from kissa.operators.ordering import keep_first, running_number
from kissa.plans.analytics import followed_within


def test_running_number_matches_one_window(spark):
    rng = random.Random(3)
    rows = []
    for f in range(4):
        for line in range(1, 60):
            person = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", None])
            rows.append((person, 1 if rng.random() < 0.2 else 0, f"f{f}", line))
    df = spark.createDataFrame(rows, "person string, _src int, _file string, line_no long")
    got = running_number(df, "person", ["_src", "_file", "line_no"], out="n", block_lines=7)
    w = Window.partitionBy("person").orderBy("_src", "_file", "line_no")
    want = df.withColumn("n", F.when(F.col("person").isNotNull(), F.row_number().over(w).cast("long")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_keep_first_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, 1, 2), (None, 1, 1), ("a", 1, 3)], "k string, j int, pos int")
    got = {(r.k, r.pos) for r in keep_first(df, ["k", "j"], ["pos"]).collect()}
    assert got == {(None, 1), ("a", 3)}


def test_merge_on_keys_equals_full_outer_joins(spark):
    a = spark.createDataFrame([(1, 10), (2, 20)], "k int, x int")
    b = spark.createDataFrame([(2, 200), (3, 300)], "k int, y int")
    got = sorted(tuple(r) for r in merge_on_keys([a, b], ["k"]).select("k", "x", "y").collect())
    assert got == [(1, 10, None), (2, 20, 200), (3, None, 300)]


def test_followed_within_matches_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    events = [(rng.choice("abc"), base + dt.timedelta(hours=rng.randint(0, 24 * 90))) for _ in range(120)]
    later = [(rng.choice("abc"), base + dt.timedelta(hours=rng.randint(0, 24 * 120))) for _ in range(200)]
    # Some later rows exactly at the event time or exactly at the window's end.
    later += [(k, t) for k, t in events[:5]] + [(k, t + dt.timedelta(days=30)) for k, t in events[5:10]]
    ev = (spark.createDataFrame(events, "k string, t timestamp_ntz")
          .groupBy("k", "t").agg(F.count(F.lit(1)).alias("_n")))
    lt = spark.createDataFrame(later, "k string, u timestamp_ntz")
    got = {(r.k, r.t): r.followed for r in followed_within(ev, lt, ["k"], "t", "u", 30).collect()}
    for (k, t) in set(events):
        want = any(k2 == k and t < u <= t + dt.timedelta(days=30) for k2, u in later)
        assert got[(k, t)] == want, (k, t)
