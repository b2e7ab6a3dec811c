"""Arrival order and order-dependent operators.

Feeds arrive as archive files followed by a live sheet; that arrival order,
not time order, decides which copy of a row survives and how a person's
orders are numbered.  It is carried as explicit columns from the scan on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival order of archive-plus-sheet feeds: archive first, then files by name, then line.
ARRIVAL = ["_src", "_file", "line_no"]
# Lines per block when a running number is split for hot keys.
BLOCK_LINES = 100_000


def with_arrival(df: DataFrame, source_col: str = "source", file_col: str = "file_name") -> DataFrame:
    """Add ``_src`` (0 archive, 1 sheet) and ``_file`` (file name, '' for the sheet)."""
    return (df.withColumn("_src", F.when(F.col(source_col) == "sheet", 1).otherwise(0))
              .withColumn("_file", F.coalesce(F.col(file_col), F.lit(""))))


def arrival_key(cols: list[str] = ARRIVAL) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def keep_first(df: DataFrame, keys: list[str], order: list[str], descending: bool = False) -> DataFrame:
    """One row per ``keys`` (nulls equal): the first (or last) in ``order``.

    ``row_number() == 1`` is planned as a window group limit, so each task keeps
    only its first row per key before the shuffle; a key repeated by millions of
    copies does not reach one task whole.
    """
    ordering = [F.col(c).desc() for c in order] if descending else [F.col(c) for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return keep_first(df, keys, order, descending=True)


def running_number(df: DataFrame, key: str, order: list[str] = ARRIVAL, out: str = "visit_count",
                   block_lines: int = BLOCK_LINES) -> DataFrame:
    """1-based position of each row among rows of its ``key`` in ``order``; null for a null key.

    A single window over ``key`` would put a hot key (a shared account holding
    a large share of all rows) into one task.  Instead rows are cut into
    blocks of consecutive arrival positions; each block's row count gives an
    offset through a small window over block counts, and rows are numbered
    within their block.  The result is exact and no task holds more than one
    block of one key.
    """
    *outer, line = order
    block_cols = outer + ["_blk"]
    blocked = df.withColumn("_blk", F.floor(F.col(line) / F.lit(block_lines)))
    counts = (blocked.where(F.col(key).isNotNull())
              .groupBy(key, *block_cols).agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(key).orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(key, *block_cols).orderBy(*[F.col(c) for c in order])
    # Numbered before the join, which can then use the order that the window has sorted the rows in.
    numbered = (blocked.withColumn(out, F.row_number().over(within)).join(offsets, on=[key] + block_cols, how="left")
                .withColumn(out, F.when(F.col(key).isNotNull(), (F.col(out) + F.col("_off")).cast("long"))))
    return numbered.drop("_blk", "_off")
