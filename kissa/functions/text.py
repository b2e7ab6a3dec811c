"""Text cleaning of names, university labels and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed university label repairs, applied literally and in this order.
UNIVERSITY_REPAIRS = [(" /", ""), ("大学 ", "大学"), ("その他 ", "その他")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_university(text) -> Column:
    out = _col(text)
    for old, new in UNIVERSITY_REPAIRS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def strip_edges(text) -> Column:
    """Trim ASCII white space and ideographic spaces (U+3000) at both ends."""
    return F.regexp_replace(_col(text), r"^[\s\x{3000}]+|[\s\x{3000}]+$", "")


def remove_spaces(text) -> Column:
    """Remove every ASCII and full-width space."""
    return F.regexp_replace(_col(text), "[ 　]+", "")


def integer_id_text(text) -> Column:
    """Integer-like id text without a trailing ``.0`` (``12.0`` -> ``12``); other text as is."""
    return F.regexp_replace(_col(text), r"^(\d+)\.0+$", "$1")


def first_digits(text) -> Column:
    """The first run of digits as a long (full-width digits count), or 0."""
    ascii_digits = F.translate(_col(text), "０１２３４５６７８９", "0123456789")
    return F.coalesce(F.regexp_substr(ascii_digits, F.lit(r"\d+")).try_cast("long"), F.lit(0).cast("long"))
