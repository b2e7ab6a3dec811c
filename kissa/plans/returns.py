"""How likely each person is to order again within 60 days, so that stores can win back those drifting away.

Everything is taken as of a cutoff day. To learn, the same measures are taken as of 60 days
earlier, from where it is known by the cutoff who came back. So orders after the cutoff serve only
to tell who really returned, and change no chance.

Orders are first reduced to one row per person and day. A shared account with a large share of all
orders thus has as many rows as there are days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.session import staged

HORIZON = 60
RECENT = (30, 90, 180)  # days before the cutoff in which visits are counted besides the total
FEATURES = ["visits", "per_month", "since_last", "since_first", "due", *[f"last_{days}" for days in RECENT]]


def visit_days(orders: DataFrame) -> DataFrame:
    """The days on which each person ordered."""
    return (orders.where(F.col("connected_id").isNotNull() & F.col("ordered_at").isNotNull())
            .select("connected_id", F.to_date("ordered_at").alias("day")).distinct())


def measures(days: DataFrame, cutoff: date) -> DataFrame:
    """Per person with a visit up to ``cutoff``: measures of the visits until then, and whether one follows in time.

    returned: whether there is a visit after the cutoff and at most HORIZON days after it.
    """
    age = F.datediff(F.lit(cutoff), "day")
    seen = age >= 0
    visits, first, last = F.count_if(seen), F.max(F.when(seen, age)), F.min(F.when(seen, age))
    people = days.where(age >= -HORIZON).groupBy("connected_id").agg(
        visits.alias("n"), first.alias("first"), last.alias("last"), F.coalesce(F.bool_or(~seen), F.lit(False)).alias("returned"),
        *[F.log1p(F.count_if(seen & (age < recent))).alias(f"last_{recent}") for recent in RECENT])
    gap = (F.col("first") - F.col("last")) / F.greatest(F.col("n") - 1, F.lit(1))
    return people.where(F.col("n") > 0).select(
        "connected_id", "returned", F.log1p("n").alias("visits"), (F.col("n") * 30 / (F.col("first") + 30)).alias("per_month"),
        F.log1p("last").alias("since_last"), F.log1p("first").alias("since_first"),
        (F.log1p("last") - F.log1p(gap)).alias("due"), *[f"last_{recent}" for recent in RECENT])


def return_prediction(orders: DataFrame, cutoff: date) -> DataFrame:
    """(connected_id, returned, probability) of each person who ordered up to ``cutoff``.

    Where the earlier cutoff knows only persons who all returned, or none who did, everyone gets
    the share of those who did, drawn towards a half.
    """
    days = staged(visit_days(orders), "visit-days")
    known = staged(measures(days.where(F.col("day") <= F.lit(cutoff)), cutoff - timedelta(days=HORIZON)), "return-history")
    people = measures(days, cutoff)
    total, back = known.agg(F.count(F.lit(1)), F.count_if("returned")).first()
    if not 0 < back < total:
        return people.select("connected_id", "returned", F.lit((back + 1) / (total + 2)).alias("probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(labelCol="label", maxIter=50, regParam=1e-3)])
    fitted = model.fit(known.withColumn("label", F.col("returned").cast("double")))
    return fitted.transform(people).select("connected_id", "returned", vector_to_array("probability")[1].alias("probability"))
