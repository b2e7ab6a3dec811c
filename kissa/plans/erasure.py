"""Erase persons who ask for it from every feed that holds them.

A person may have several ids: reservations tie ids together through shared member ids. All ids of
such a group are erased, and rows that know the person only by a member id as well.

The feeds given are never changed. What is left of them is written as a new version beside them, which
counts only once it is complete. A run that was stopped is thus simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kissa.plans.identity import person_identity_links
from kissa.session import staged
from kissa.sources.feeds import Feeds, conform
from kissa import schemas
from kissa.sources.published import new_run_id, publish, read_published

PERSON, MEMBER = "connected_id", "member_id"
# Feeds with ids of persons: the name in reports, and the columns with ids.
HOLDERS = {"drink_orders": ("order", [PERSON]), "meetup_reservations": ("meetup", [PERSON, MEMBER]),
           "brochure_actions": ("shiruru", [MEMBER])}
NO_MEMBER = 0  # stands for a missing member in the published brochure requests


class ErasedIdsLeft(RuntimeError):
    """An erased id is still in a feed or a published table."""


class KeptFeeds(Feeds):
    """The feeds of a folder, with those that hold persons as an erasure left them in ``kept``."""

    def __init__(self, spark: SparkSession, root: str, kept: str):
        super().__init__(spark, root)
        self.kept = kept

    def read(self, name: str) -> DataFrame:
        if name not in HOLDERS:
            return super().read(name)
        return conform(read_published(self.spark, self.kept, name), schemas.FEEDS[name], name)


def erased_ids(requests: DataFrame, reservations: DataFrame) -> dict[str, DataFrame]:
    """The distinct ids to erase, by the name of their column, from the ``connected_id`` of each request."""
    asked = requests.select(PERSON).where(F.col(PERSON).isNotNull()).distinct()
    groups = staged(person_identity_links(reservations).select(PERSON, "group_id"), "identity-groups")
    hit = groups.join(asked, PERSON, "left_semi").select("group_id").distinct()
    persons = staged(groups.join(hit, "group_id", "left_semi").select(PERSON).unionByName(asked).distinct(), "erased-persons")
    members = reservations.where(F.col(MEMBER).isNotNull()).join(persons, PERSON, "left_semi").select(MEMBER).distinct()
    return {PERSON: persons, MEMBER: staged(members, "erased-members")}


def marked(rows: DataFrame, ids: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Add ``_erased``: whether a row has an erased id in one of ``columns``."""
    for column in columns:
        rows = rows.join(ids[column].withColumn(f"_in_{column}", F.lit(True)), column, "left")
    hit = F.coalesce(*[F.col(f"_in_{column}") for column in columns], F.lit(False))
    return rows.withColumn("_erased", hit).drop(*[f"_in_{column}" for column in columns])


def erase_rows(feeds: Feeds, ids: dict[str, DataFrame], kept: str) -> DataFrame:
    """Write the feeds without the rows of erased ids under ``kept``; return the addresses of those rows.

    Returns (feed, source, file_name, line_no); a sheet that has no archive is its own source.
    """
    run, addresses = new_run_id(), []
    for name, (label, columns) in HOLDERS.items():
        feed = getattr(feeds, name)
        rows = marked(feed, ids, columns)
        publish(rows.where(~F.col("_erased")).select(*feed.columns), kept, name, run)
        if "line_no" not in feed.columns:
            rows = rows.withColumns({"source": F.lit("sheet"), "file_name": F.lit(None).cast("string"), "line_no": F.col("sheet_row")})
        addresses.append(rows.where("_erased").select(F.lit(label).alias("feed"), "source", "file_name", "line_no"))
    return staged(reduce(DataFrame.unionByName, addresses), "erased-rows")


def require_erased(ids: dict[str, DataFrame], tables: dict[str, DataFrame]) -> None:
    """Fail if one of ``tables`` still has an erased id."""
    for column, erased in ids.items():
        holding = [table.select(F.lit(name).alias("table"), column) for name, table in tables.items() if column in table.columns]
        found = reduce(DataFrame.unionByName, holding).join(erased, column, "left_semi").select("table").distinct().collect()
        if found:
            raise ErasedIdsLeft(f"{column} still in {sorted(row.table for row in found)}")
