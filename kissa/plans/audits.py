"""Data-quality audits: de-duplication counts, date layouts, unmapped stores, the store table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kissa.functions.datetime import CLOCK_HM_PATTERN, parse_local_datetime
from kissa.operators.combine import merge_on_keys
from kissa.operators.stores import StoreDim


def _count_as(df: DataFrame, feed: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(feed).alias("feed"), name)


def dedup_audit(stages: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows before and after each feed's de-duplication, one row per feed."""
    ins = [_count_as(before, feed, "rows_in") for feed, (before, _) in stages.items()]
    outs = [_count_as(after, feed, "rows_out") for feed, (_, after) in stages.items()]
    return merge_on_keys(ins + outs, ["feed"]).select("feed", "rows_in", "rows_out")


def _readable_datetime(c: Column) -> Column:
    return parse_local_datetime(c).isNotNull()


def _readable_clock(c: Column) -> Column:
    hour = F.regexp_extract(c, CLOCK_HM_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(c, CLOCK_HM_PATTERN, 2).try_cast("int")
    return F.coalesce(c.rlike(CLOCK_HM_PATTERN) & (hour < 24) & (minute < 60), F.lit(False))


# Date-text columns audited per feed, with how each is read.
DATE_COLUMNS = {
    "drink_orders": {"registered_at": _readable_datetime},
    "meetup_reservations": {"event_day": _readable_datetime},
    "hosted_events": {"event_day": _readable_datetime, "end_time": _readable_clock,
                      "created_at": _readable_datetime},
    "view_counts": {"date": _readable_datetime},
    "brochure_actions": {"acted_at": _readable_datetime},
    "daily_targets": {"target_day": _readable_datetime},
    "monthly_targets": {"target_month": _readable_datetime},
}


def datetime_layout_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Total, null and unreadable values per date-text column; one scan per table."""
    rows = []
    for table, columns in DATE_COLUMNS.items():
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        for col, readable in columns.items():
            c = F.col(col)
            aggs += [F.count_if(c.isNull()).alias(f"{col}__null"),
                     F.count_if(c.isNotNull() & ~readable(c)).alias(f"{col}__bad")]
        summary = df.agg(*aggs)
        per_col = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(f"{col}__null").alias("null_rows"),
                     F.col(f"{col}__bad").alias("unreadable_rows")) for col in columns]))
        rows.append(summary.select(F.lit(table).alias("table_name"), "total_rows", per_col.alias("_c"))
                    .select("table_name", "_c.column_name", "total_rows", "_c.null_rows",
                            "_c.unreadable_rows"))
    return reduce(DataFrame.unionByName, rows)


def unmapped_store_audit(named: dict[str, DataFrame], stores: StoreDim) -> DataFrame:
    """Distinct non-null store names per feed with no exact match in the store table.

    ``named`` maps a feed name to a DataFrame with a ``store`` column; the goal
    feed passes only the rows its tolerant lookup left without a code.
    """
    parts = [stores.unmapped(df, "store").select(F.lit(feed).alias("feed"), "store")
             for feed, df in named.items()]
    return reduce(DataFrame.unionByName, parts)


def store_dimension_check(stores: DataFrame) -> DataFrame:
    """Names or codes that repeat or are null; empty when the table maps one to one."""
    def offenders(col: str) -> DataFrame:
        return (stores.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
                .where((F.col("occurrences") > 1) | F.col(col).isNull())
                .select(F.lit(col).alias("kind"), F.col(col).cast("string").alias("value"),
                        "occurrences"))
    return offenders("store").unionByName(offenders("store_code"))
