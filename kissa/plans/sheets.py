"""Spreadsheet feeds: completed views, brochure requests, daily and monthly targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.functions.datetime import (month_start, parse_local_date, parse_local_datetime,
                                      parse_year_month, strict)
from kissa.functions.text import strip_edges
from kissa.operators.stores import StoreDim

# Helper columns of the view sheet that must exist and are not published.
VIEW_HELPER_COLUMNS = ["a", "b", "c", "grad_year", "store_label", "month_factor"]
# The action of a brochure request.
BROCHURE_REQUEST = "パンフレットがほしい"
# The suffix ending most store names.
STORE_SUFFIX = "店"

BROCHURE_COLUMNS = ["member_id", "company", "store_code", "store", "university", "faculty", "grade",
                    "gender", "date", "bunri"]
DAILY_GOAL_COLUMNS = ["store", "store_code", "target_month", "connection_key", "connection_number",
                      "target_day", "day", "total_goal", "DU_goal", "Meetup_goal", "SHIRURU_goal",
                      "MCS_goal"]
MONTHLY_GOAL_COLUMNS = ["target_month", "store_code", "store", "kpi_order", "kpi_du", "kpi_meetup",
                        "kpi_shiruru", "kpi_mcs"]


class MissingColumn(ValueError):
    """A sheet lacks a column the job requires."""


def views_table(views_raw: DataFrame) -> DataFrame:
    """Typed completed-view rows: date parsed, counts and codes zero-filled, helpers dropped.

    The store code comes from the sheet itself, not from a lookup.
    """
    missing = [c for c in VIEW_HELPER_COLUMNS if c not in views_raw.columns]
    if missing:
        raise MissingColumn(f"view sheet lacks {missing}")
    return views_raw.select(
        strict(parse_local_date("date"), "date", "view date").alias("date"),
        F.coalesce("viewing", F.lit(0)).cast("long").alias("viewing"),
        "store",
        F.coalesce("store_code", F.lit(0)).cast("long").alias("store_code"),
        "content")


def daily_views(views: DataFrame) -> DataFrame:
    return (views.where(F.col("date").isNotNull()).groupBy("date", "store_code")
            .agg(F.sum("viewing").alias("viewing")))


def monthly_views(views: DataFrame) -> DataFrame:
    return (views.where(F.col("date").isNotNull())
            .groupBy(month_start("date").alias("month"), "store_code")
            .agg(F.sum("viewing").alias("viewing")))


def brochure_requests(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("action") == BROCHURE_REQUEST)


def brochure_table(actions: DataFrame, stores: StoreDim) -> DataFrame:
    """Brochure requests with store codes (unmapped is 0), members (missing is 0) and times.

    Times are read per row; text that is not a date (words, Japanese date
    text) becomes null.  Identical requests all stay.
    """
    df = stores.code_of(brochure_requests(actions), "store")
    return df.select(
        F.coalesce("member_id", F.lit(0)).cast("long").alias("member_id"), "company",
        F.coalesce("store_code", F.lit(0)).cast("long").alias("store_code"), "store",
        "university", "faculty", "grade", "gender",
        parse_local_datetime("acted_at").alias("date"), "bunri")


def monthly_brochures(brochures: DataFrame) -> DataFrame:
    return (brochures.where(F.col("date").isNotNull())
            .groupBy(month_start("date").alias("month"), "store_code")
            .agg(F.count(F.lit(1)).alias("shiruru_distribution")))


def daily_goal_resolved(targets: DataFrame, stores: StoreDim) -> DataFrame:
    """Both target tabs, de-duplicated, with store codes resolved but names as given.

    Rows equal in every column but tab and sheet row are one target.  When the
    sheet carries codes, a missing code is filled by the trimmed store name;
    when it carries none, the trimmed name is tried with the suffix added or
    removed as well.  Codes still missing are null here.
    """
    keys = [c for c in targets.columns if c not in ("tab", "sheet_row")]
    df = targets.dropDuplicates(keys).withColumn("_name", strip_edges("store"))
    has_codes = df.where(F.col("store_code").isNotNull()).limit(1).count() > 0
    df = stores.code_of(df, "_name", out="_by_name")
    if has_codes:
        code = F.coalesce("store_code", "_by_name")
        df = df.withColumn("store_code", code)
    else:
        toggled = F.when(F.col("_name").endswith(STORE_SUFFIX),
                         F.expr(f"substring(_name, 1, char_length(_name) - {len(STORE_SUFFIX)})")
                         ).otherwise(F.concat("_name", F.lit(STORE_SUFFIX)))
        df = stores.code_of(df.withColumn("_toggled", toggled), "_toggled", out="_by_toggled")
        df = df.withColumn("store_code", F.coalesce("_by_name", "_by_toggled"))
    return df


def daily_goal_table(targets: DataFrame, stores: StoreDim) -> DataFrame:
    """Typed daily targets per store; rows without a target day are dropped."""
    df = daily_goal_resolved(targets, stores)
    return df.select(
        "store",
        F.coalesce("store_code", F.lit(0)).cast("long").alias("store_code"),
        strict(parse_year_month("target_month"), "target_month", "target month").alias("target_month"),
        "connection_key", "connection_number",
        strict(parse_local_date("target_day"), "target_day", "target day").alias("target_day"),
        "day",
        F.coalesce("total_goal", F.lit(0)).cast("long").alias("total_goal"),
        F.col("du_goal").cast("double").alias("DU_goal"),
        F.col("meetup_goal").cast("double").alias("Meetup_goal"),
        F.col("shiruru_goal").cast("double").alias("SHIRURU_goal"),
        F.col("mcs_goal").cast("double").alias("MCS_goal"),
    ).where(F.col("target_day").isNotNull())


def monthly_goal_table(targets: DataFrame) -> DataFrame:
    """Monthly targets with a readable month (kept as written, not truncated)."""
    return (targets.select(
        parse_local_datetime("target_month").alias("target_month"),
        F.coalesce("store_code", F.lit(0)).cast("long").alias("store_code"), "store",
        *[F.col(c).cast("double").alias(c) for c in MONTHLY_GOAL_COLUMNS[3:]])
        .where(F.col("target_month").isNotNull()))
