"""Parsing of date and time text in the layouts the feeds use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with '-' or '/', month and day with or without a leading zero,
# optionally followed by a space or 'T' and H:mm or H:mm:ss.
DATE_TIME_PATTERN = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
# A clock time H:mm or H:mm:ss.
CLOCK_PATTERN = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"
# A clock time H:mm with nothing after it.
CLOCK_HM_PATTERN = r"^(\d{1,2}):(\d{2})$"
# A year and month, yyyy/M or yyyy-M.
YEAR_MONTH_PATTERN = r"^(\d{4})[-/](\d{1,2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(text: Column, pattern: str) -> Column:
    """The numeric fields of text matching ``pattern``, as an array of strings; null otherwise.

    Separators are unified to '-' and split on that single character, so one
    regular-expression match validates the layout and no regex extracts the
    fields.  The split appears as one repeated subexpression, which Spark
    evaluates once per row.
    """
    valid = F.when(text.rlike(pattern), text)
    return F.split(F.translate(valid, "/T: ", "----"), "-")


def _field(parts: Column, idx: int, default: int | None = None) -> Column:
    value = F.try_element_at(parts, F.lit(idx)).try_cast("int")
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_local_datetime(text) -> Column:
    """Wall-clock date or date-time text to ``timestamp_ntz``; unreadable gives null.

    Missing time parts are zero, and impossible dates such as February 30 give null.
    """
    p = _parts(_col(text), DATE_TIME_PATTERN)
    return F.try_make_timestamp_ntz(_field(p, 1), _field(p, 2), _field(p, 3),
                                    _field(p, 4, 0), _field(p, 5, 0), _field(p, 6, 0))


def parse_local_date(text) -> Column:
    """Date text (any time part ignored) to ``date``; unreadable gives null."""
    return F.to_date(parse_local_datetime(text))


def parse_clock_on(day, clock, seconds: bool = False) -> Column:
    """A date plus clock text (H:mm, or H:mm[:ss] with ``seconds``) to ``timestamp_ntz``.

    Unreadable text gives null.  No rollover: 24:00 or 25:30 are not clock
    times and give null.
    """
    d = _col(day)
    p = _parts(_col(clock), CLOCK_PATTERN if seconds else CLOCK_HM_PATTERN)
    return F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                    _field(p, 1), _field(p, 2), _field(p, 3, 0))


# A full shift start, Y-M-D H:mm and nothing else.
SHIFT_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})$"


def parse_ymd_hm(text) -> Column:
    """``Y-M-D H:mm`` text to ``timestamp_ntz``; any other layout (seconds included) gives null."""
    p = _parts(_col(text), SHIFT_PATTERN)
    return F.try_make_timestamp_ntz(_field(p, 1), _field(p, 2), _field(p, 3),
                                    _field(p, 4), _field(p, 5), F.lit(0))


def parse_year_month(text) -> Column:
    """``yyyy/M`` text to the first of that month at midnight; unreadable gives null."""
    p = _parts(_col(text), YEAR_MONTH_PATTERN)
    return F.try_make_timestamp_ntz(_field(p, 1), _field(p, 2), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def strict(parsed: Column, raw, what: str) -> Column:
    """Fail the job when non-null text does not parse; null text stays null.

    The parsed value is referenced once, so an expensive parse is not repeated.
    """
    r = _col(raw)
    return F.coalesce(parsed, F.when(r.isNotNull(), F.raise_error(
        F.concat(F.lit(f"unreadable {what}: "), r))))


def utc_text_to_local(text, zone: str = "Asia/Tokyo") -> Column:
    """ISO UTC text (``...Z``, optional fraction) to local wall time in ``zone``.

    The text is read as a UTC wall time without going through the session
    time zone, so the result does not depend on the session's settings.
    """
    utc_wall = F.regexp_replace(_col(text), "Z$", "").try_cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def month_start(ts) -> Column:
    """First day of the month at midnight, as ``timestamp_ntz``."""
    return F.trunc(_col(ts), "month").cast("timestamp_ntz")


def month_date(ts) -> Column:
    """First day of the month, as ``date``."""
    return F.trunc(_col(ts), "month")


def fiscal_year(ts) -> Column:
    """April-to-March year, named by the calendar year it starts in."""
    t = _col(ts)
    return (F.year(t) - F.when(F.month(t) < 4, 1).otherwise(0)).cast("long")


def april_anchor(as_of) -> Column:
    """April 1 of the calendar year of ``as_of`` at midnight (in January to March: the future)."""
    return F.make_timestamp_ntz(F.year(_col(as_of)), F.lit(4), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def render_datetime(ts, placeholder: str | None = None) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text; null renders as ``placeholder`` when given.

    A cast of the zone-less value, so a wall time that does not exist in the
    session's time zone (a daylight-saving gap) still renders as written.
    """
    out = truncate_to_second(ts).cast("string")
    return out if placeholder is None else F.coalesce(out, F.lit(placeholder))


def render_date(ts, placeholder: str | None = None) -> Column:
    """``yyyy-MM-dd`` text of a date or timestamp; null renders as ``placeholder`` when given."""
    out = F.to_date(_col(ts)).cast("string")
    return out if placeholder is None else F.coalesce(out, F.lit(placeholder))


def truncate_to_second(ts) -> Column:
    """Drop the fraction of a second, without passing through the session time zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t))
