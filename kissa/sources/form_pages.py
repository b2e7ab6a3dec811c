"""Read landed pages of form responses and the form's item list, as the form service returns them.

Each page is one JSON document ``{"responses": [...], "nextPageToken": ...}``
of at most a few thousand responses; a page may hold none.  Answers are a map
from question id to the answer, whose text values sit under
``textAnswers.answers``.

The item list is one JSON document ``{"items": [...]}`` in the form's order. An item is a
question, a page break or plain text, by which of their fields it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, MapType, StringType, StructField, StructType)

TEXT_ANSWER = StructType([StructField("value", StringType(), True)])
ANSWER = StructType([
    StructField("questionId", StringType(), True),
    StructField("textAnswers", StructType([StructField("answers", ArrayType(TEXT_ANSWER), True)]), True),
])
RESPONSE = StructType([
    StructField("responseId", StringType(), True),
    StructField("createTime", StringType(), True),
    StructField("answers", MapType(StringType(), ANSWER), True),
])
PAGE = StructType([StructField("responses", ArrayType(RESPONSE), True),
                   StructField("nextPageToken", StringType(), True)])
ITEM = ("struct<title:string, pageBreakItem:map<string,string>, "
        "questionItem:struct<question:struct<questionId:string>>>")


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """(position, title, kind, question_id) of the form's items; positions count from 0."""
    form = spark.read.schema(f"items array<{ITEM}>").option("multiLine", True).json(path)
    items = form.select(F.posexplode("items").alias("position", "item"))
    kind = (F.when(F.col("item.questionItem").isNotNull(), "question")
            .when(F.col("item.pageBreakItem").isNotNull(), "page_break").otherwise("text"))
    return items.select(F.col("position").cast("long").alias("position"), "item.title", kind.alias("kind"),
                        F.col("item.questionItem.question.questionId").alias("question_id"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response over every page file in ``folder``; empty pages add nothing."""
    pages = spark.read.schema(PAGE).option("multiLine", True).json(folder)
    return pages.select(F.explode("responses").alias("r")).select("r.*")


def response_answers(responses: DataFrame) -> DataFrame:
    """Long form: (response, answered question, first text value).

    A non-text answer gives ''; a response without answers gives one row with
    null question and value.
    """
    exploded = responses.select(F.col("responseId").alias("response_id"),
                                F.col("createTime").alias("create_time"),
                                F.explode_outer("answers").alias("question_id", "a"))
    first = F.try_element_at(F.col("a.textAnswers.answers"), F.lit(1))["value"]
    return exploded.select("response_id", "create_time", "question_id",
                           F.when(F.col("question_id").isNotNull(), F.coalesce(first, F.lit("")))
                           .alias("value"))


def as_response_table(responses: DataFrame) -> DataFrame:
    """Responses in the landed table layout: answers as (question id, text values) pairs.

    A non-text answer keeps null text values, as the shift-report job expects.
    """
    entries = F.map_entries(F.col("answers"))
    answers = F.transform(entries, lambda e: F.struct(
        e["key"].alias("question_id"),
        F.transform(e["value"]["textAnswers"]["answers"], lambda v: v["value"]).alias("text_values")))
    return responses.select(F.col("responseId").alias("response_id"),
                            F.col("createTime").alias("create_time"), answers.alias("answers"))
