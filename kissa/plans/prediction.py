"""No-show prediction: score planned reservations by their risk of ending in a no-show or cancellation.

Reservations whose outcome is known (attended, cancelled or no-show) train a
logistic regression with Spark ML; planned reservations are scored.  Features
describe the event (format, store, priority, weekday and hour), the person
(grade, gender, field of study, booking channel), the booking lead time and
the person's own past record.  The past record counts only outcomes of earlier
days.  It is summed over one row per person and day, so a person with many
reservations is combined map-side rather than ordered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kissa.functions.datetime import parse_local_date
from kissa.session import ensure_checkpoint_dir

CATEGORICAL = ["meetup_type", "grade", "gender", "bunri", "reservation_way", "store_text", "weekday",
               "hour"]
NUMERIC = ["pickup_flag", "lead_days", "prior_rate", "prior_count"]
OUTPUT = ["reservation_id", "event_id", "connected_id", "start_at", "store_code"]


def _features(meetups: DataFrame) -> DataFrame:
    booked = parse_local_date("reservation_day")
    return meetups.select(
        *OUTPUT, "meetup_type", "grade", "gender", "bunri", "reservation_way", "pickup_flag", "planned_attendance",
        F.to_date("start_at").alias("day"),
        F.coalesce(F.col("store_code").cast("string"), F.lit("none")).alias("store_text"),
        F.dayofweek("start_at").cast("string").alias("weekday"),
        F.hour("start_at").cast("string").alias("hour"),
        F.coalesce(F.datediff(F.to_date("start_at"), booked), F.lit(0)).cast("double").alias("lead_days"),
        (F.col("no_show") + F.col("cancell") > 0).cast("double").alias("label"),
        ((F.col("attendance") + F.col("no_show") + F.col("cancell")) > 0).alias("known"))


def _with_history(rows: DataFrame) -> DataFrame:
    """Add how many outcomes each person had on earlier days, and the share of bad ones, smoothed towards a half."""
    bad = F.when(F.col("known"), F.col("label")).otherwise(0.0)
    per_day = (rows.where(F.col("connected_id").isNotNull()).groupBy("connected_id", "day")
               .agg(F.count_if("known").alias("_n"), F.sum(bad).alias("_bad")))
    earlier = Window.partitionBy("connected_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = per_day.select("connected_id", "day", F.sum("_n").over(earlier).alias("_n"),
                            F.sum("_bad").over(earlier).alias("_bad"))
    n, bad = F.coalesce("_n", F.lit(0)), F.coalesce("_bad", F.lit(0.0))
    return (rows.join(record, on=["connected_id", "day"], how="left")
            .withColumn("prior_count", n.cast("double"))
            .withColumn("prior_rate", (bad + 1) / (n + 2)).drop("_n", "_bad"))


def _pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


@dataclass
class NoShowModel:
    model: PipelineModel
    holdout_auc: float | None


def prepare(meetups: DataFrame) -> DataFrame:
    """Feature rows of every reservation with a start, checkpointed for the fitting passes.

    Model fitting reads its input many times; the checkpoint to the shared
    checkpoint folder makes those reads cheap and cuts the lineage back to the
    raw feeds.
    """
    ensure_checkpoint_dir(meetups.sparkSession)
    rows = _features(meetups.where(F.col("start_at").isNotNull()))
    return _with_history(rows).fillna("none", subset=CATEGORICAL).checkpoint(eager=True)


def fit(prepared: DataFrame, holdout_fraction: float = 0.2) -> NoShowModel:
    """Fit on known outcomes; the AUC is measured on about this share of them, the latest, by a model of the others."""
    known = prepared.where("known")
    auc = None
    if holdout_fraction > 0:
        day = F.unix_date("day")
        last = known.agg(F.percentile_approx(day, 1 - holdout_fraction)).first()[0]
        scored = _pipeline().fit(known.where(day <= last)).transform(known.where(day > last))
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(scored)
    return NoShowModel(_pipeline().fit(known), auc)


def score_planned(model: NoShowModel, prepared: DataFrame) -> DataFrame:
    """Risk score (probability of a no-show or cancellation) of every planned reservation."""
    planned = prepared.where(F.col("planned_attendance") == 1)
    scored = model.model.transform(planned)
    return scored.select(*OUTPUT, vector_to_array("probability")[1].alias("risk"))


def no_show_prediction(meetups: DataFrame) -> DataFrame:
    prepared = prepare(meetups)
    return score_planned(fit(prepared, holdout_fraction=0.0), prepared)
