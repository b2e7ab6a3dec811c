"""What a host company's events and brochures reached per fiscal year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kissa.functions.datetime import fiscal_year
from kissa.plans.events import HELD

# A brochure request without a member has this id.
NO_MEMBER = 0


def company_report(events: DataFrame, meetups: DataFrame, brochures: DataFrame) -> DataFrame:
    """Events held, attendances and brochure requests per company and fiscal year, and who responded to both.

    Rows are first counted per company, year and person (or event), where it shows who is in both
    groups. These counts are then added up, so a company with a large share of all rows is spread
    over its persons, and no distinct count needs a shuffle of its own.
    """
    def rows(df: DataFrame, when: str, kind: str, subject: str) -> DataFrame:
        return df.select("company", fiscal_year(when).alias("fiscal_year"), F.lit(kind == "event").alias("is_event"),
                         F.col(subject).alias("subject"), F.lit(int(kind == "attended")).alias("attended"),
                         F.lit(int(kind == "brochure")).alias("brochure"))

    facts = reduce(DataFrame.unionByName, [
        rows(events.where(F.col("status") == HELD), "start_at", "event", "event_id"),
        rows(meetups.where(F.col("attendance") == 1), "start_at", "attended", "member_id"),
        rows(brochures, "date", "brochure", "member_id")])
    subjects = (facts.where(F.col("company").isNotNull() & F.col("fiscal_year").isNotNull())
                .groupBy("company", "fiscal_year", "is_event", "subject")
                .agg(F.sum("attended").alias("attended"), F.sum("brochure").alias("brochure")))
    known, member = F.col("subject").isNotNull(), F.col("subject") != NO_MEMBER
    attended, asked = F.col("attended") > 0, (F.col("brochure") > 0) & member
    return subjects.groupBy("company", "fiscal_year").agg(
        F.count_if(F.col("is_event") & known).alias("events"),
        F.sum("attended").alias("attended"), F.count_if(attended & known).alias("attendees"),
        F.sum("brochure").alias("brochures"), F.count_if(asked).alias("requesters"),
        F.count_if(attended & asked).alias("responded_to_both"))
