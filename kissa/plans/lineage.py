"""Where every raw row went: published, or the reason why it is missing there.

Copies of one row are told by a digest of the columns that make rows equal. The first copy in
arrival order is found by partial aggregation, and its address is joined back to the others.
A row that was repeated millions of times would meet its address in one task, so the addresses of
repeated rows exist once for each of a few salts, over which the copies are spread by line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kissa.operators.ordering import ARRIVAL, with_arrival
from kissa.operators.stores import PUBLISHED_MAX_CODE, StoreDim
from kissa.functions.datetime import parse_clock_on, parse_local_date, strict
from kissa.plans import events, meetups, orders

SALTS = 32


def _digest(columns: list[str]) -> Column:
    """Equal exactly for rows that are equal in these columns, nulls included."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))


def row_fates(feed: str, rows: DataFrame, dropped: Column, left_out: Column) -> DataFrame:
    """The fate of each of ``rows``, which have an arrival position and the digest ``same``.

    dropped: reason why a row goes before copies are compared, or null.
    left_out: reason why a kept row isn't published, or null.
    """
    # The row number tells rows apart that repeat even their address; copies of them are interchangeable.
    rows = (rows.withColumn("early", dropped).withColumn("late", left_out)
            .select(*ARRIVAL, "same", "early", "late", F.monotonically_increasing_id().alias("row")))
    place = F.struct(*ARRIVAL, "row")
    kept = (rows.where(F.col("early").isNull()).groupBy("same").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("same", "kept", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    traced = rows.withColumn("salt", F.pmod("line_no", F.lit(SALTS)).cast("int")).join(kept, ["same", "salt"], "left")
    copy = F.col("early").isNull() & (F.col("kept") != place)
    source = F.when(F.col("kept._src") == 1, "sheet").otherwise("archive")
    return traced.select(
        F.lit(feed).alias("feed"), F.when(F.col("_src") == 1, "sheet").otherwise("archive").alias("source"),
        F.nullif("_file", F.lit("")).alias("file_name"), "line_no",
        F.coalesce("early", F.when(copy, "duplicate"), "late", F.lit("published")).alias("fate"),
        F.when(copy, source).alias("kept_source"),
        F.when(copy, F.nullif("kept._file", F.lit(""))).alias("kept_file_name"),
        F.when(copy, F.col("kept.line_no")).alias("kept_line_no"))


def order_fates(raw: DataFrame, stores: StoreDim) -> DataFrame:
    rows = orders.typed_orders(raw).select(*ARRIVAL, "store", _digest(orders.ORDER_KEY).alias("same"))
    code = F.col("store_code")
    return row_fates("order", stores.code_of(rows, "store"), F.lit(None).cast("string"),
                     F.when(code.isNull(), "unmapped_store").when(code >= PUBLISHED_MAX_CODE, "out_of_scope"))


def meetup_fates(raw: DataFrame, exclusions: DataFrame) -> DataFrame:
    rows = meetups.dated(with_arrival(raw))
    rows = rows.select("event_id", *ARRIVAL, _digest(meetups.identity_columns(rows)).alias("same"))
    rows = rows.join(meetups.excluded_events(exclusions), F.col("event_id") == F.col("_excluded_id"), "left")
    return row_fates("meetup", rows, F.when((F.col("_src") == 1) & F.col("_excluded_id").isNotNull(), "excluded"),
                     F.lit(None).cast("string"))


def event_fates(raw: DataFrame) -> DataFrame:
    rows = with_arrival(raw)
    day = strict(parse_local_date("event_day"), "event_day", "event day")
    rows = rows.withColumn("event_day", F.when(~events.lacks_id(), day))
    rows = rows.select("event_id", *ARRIVAL, _digest(events.identity_columns(rows)).alias("same"),
                       parse_clock_on(F.col("event_day"), F.col("start_time")).alias("start_at"))
    return row_fates("event", rows, F.when(events.lacks_id(), "no_id"), F.when(F.col("start_at").isNull(), "no_start"))


def feed_row_fate(feeds, stores: StoreDim) -> DataFrame:
    """One row for each raw order, reservation and event row, with its address and its fate."""
    return reduce(DataFrame.unionByName, [
        order_fates(feeds.drink_orders, stores),
        meetup_fates(feeds.meetup_reservations, feeds.meetup_exclusions),
        event_fates(feeds.hosted_events)])
