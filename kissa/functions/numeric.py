"""Numeric casts with the strictness each feed needs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncating_long(text) -> Column:
    """Number text (``12``, ``12.0``, ``12.7``) to a long, fraction truncated; junk gives null.

    Goes through decimal, so large ids do not lose digits as they would through double.
    """
    return _col(text).try_cast("decimal(38,9)").try_cast("long")


def strict_long(text, what: str) -> Column:
    """Like :func:`truncating_long` but null or non-numeric input fails the job."""
    t = _col(text)
    value = truncating_long(t)
    return F.when(value.isNull(), F.raise_error(F.concat(F.lit(f"not a number in {what}: "),
                                                         F.coalesce(t, F.lit("null"))))).otherwise(value)


def lenient_long(text) -> Column:
    """Non-numeric or missing gives 0; fractions are truncated."""
    return F.coalesce(truncating_long(text), F.lit(0).cast("long"))


def require_not_null(col, what: str) -> Column:
    """Pass a value through, failing the job on null."""
    c = _col(col)
    return F.when(c.isNull(), F.raise_error(F.lit(f"null {what}"))).otherwise(c)


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    d = _col(denominator)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        _col(numerator).cast("double") / d.cast("double"))
