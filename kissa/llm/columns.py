"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as the operators see it: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the fast built-in."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def fresh(taken: DataFrame | Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column has it (columns compare without case)."""
    columns = taken.columns if isinstance(taken, DataFrame) else taken
    used = {c.lower() for c in columns}
    while name.lower() in used:
        name += "_"
    return name


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter by computed columns without having them computed again inside the filter.

    The optimizer moves a filter below the columns that it reads and repeats their
    expressions there. It does not do so across a column that is not deterministic.
    """
    row = fresh(df, "_row")
    return df.withColumn(row, F.monotonically_increasing_id()).where((F.col(row) >= 0) & condition).drop(row)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)), F.array().cast("array<string>"))


def portions(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` has about ``size`` bytes at most, or a single row."""
    for batch in batches:
        ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 1) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables of at least ``rows`` rows that never end within a key."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows and len(batch):
            table = pa.Table.from_batches(waiting)
            keys = table[key].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if whole:
                yield table.slice(0, whole)
                waiting = table.slice(whole).combine_chunks().to_batches()
    if any(map(len, waiting)):
        yield pa.Table.from_batches(waiting)
