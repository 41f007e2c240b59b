"""Date and time parsing and arithmetic as Column expressions.

All parsers are pattern based and zone free: the digits written in the text
become the wall-clock fields of a ``timestamp_ntz``, so results do not depend
on the session time zone.  Anything that does not match, or names an
impossible calendar date, gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ._util import as_col, trimmed

# d/M/yyyy, optionally followed by H:mm or H:mm:ss.
DAYFIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):([0-5]\d)(?::([0-5]\d))?)?$"
# ISO-8601 local date-time: yyyy-MM-ddTHH:mm:ss with optional fraction and optional trailing Z.
ISO_LOCAL_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):([0-5]\d):([0-5]\d)(?:\.(\d+))?Z?$"
# ISO-8601 instant: as above, with Z or a numeric offset.
ISO_INSTANT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?(Z|[+-]\d{2}:?\d{2})?$"
)
ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"
DAYFIRST_DATE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})$"


def _int_group(s: Column, pattern: str, idx: int, default: int | None = 0) -> Column:
    g = F.regexp_extract(s, pattern, idx)
    value = g.try_cast("int")
    return value if default is None else F.coalesce(value, F.lit(default))


def _valid(s: Column, pattern: str) -> Column:
    """The text where it matches ``pattern``, else NULL.

    What is made of it outside of conditions, Spark evaluates once per row.
    """
    return F.when(s.rlike(pattern), s)


def parse_dayfirst(col) -> Column:
    """Parse order times as typed: day-first ``d/M/yyyy[ H:mm[:ss]]`` or ISO-8601 local date-time.

    Surrounding white space is ignored.  The ISO form may carry a fraction and a
    trailing ``Z``; it is read as wall-clock.  Other text, impossible dates,
    empty text and NULL give NULL.
    """
    s = _valid(trimmed(col), f"{DAYFIRST_PATTERN}|{ISO_LOCAL_PATTERN}")
    return F.regexp_replace(s, r"^(\d+)/(\d+)/(\d+)\s*", "$3-$2-$1 ").try_cast("timestamp_ntz")


def parse_monthfirst(col) -> Column:
    """Like :func:`parse_dayfirst`, but dates with slashes are written ``M/d/yyyy``."""
    return parse_dayfirst(F.regexp_replace(trimmed(col), r"^(\d{1,2})/(\d{1,2})/", "$2/$1/"))


def parse_iso_local(col) -> Column:
    """Parse an ISO-8601 local date-time (optional fraction and ``Z``) as wall-clock."""
    return _valid(trimmed(col), ISO_LOCAL_PATTERN).try_cast("timestamp_ntz")


def parse_iso_instant(col) -> Column:
    """Parse an ISO-8601 instant and return it as UTC wall-clock ``timestamp_ntz``.

    ``Z`` or no designator means UTC; a ``+hh:mm``/``-hh:mm`` offset is removed,
    so values with different offsets compare as instants.
    """
    s = _valid(trimmed(col), ISO_INSTANT_PATTERN)
    zone = F.regexp_extract(s, r"(Z|[+-]\d{2}:?\d{2})$", 0)
    local = F.substring(s, F.lit(1), F.length(s) - F.length(zone)).try_cast("timestamp_ntz")
    digits = F.translate(zone, "+-:", "")
    minutes = F.substring(digits, 1, 2).try_cast("int") * 60 + F.substring(digits, 3, 2).try_cast("int")
    to_utc = F.when(zone.startswith("-"), minutes).otherwise(-minutes)
    return F.when(F.length(zone) > 1, F.timestamp_add("MINUTE", to_utc, local)).otherwise(local)


def parse_birth_date(col) -> Column:
    """Parse a date of birth written ``yyyy-MM-dd`` or ``dd/MM/yyyy``; anything else gives NULL."""
    s = trimmed(col)
    iso = F.try_make_timestamp_ntz(
        _int_group(s, ISO_DATE_PATTERN, 1, None),
        _int_group(s, ISO_DATE_PATTERN, 2, None),
        _int_group(s, ISO_DATE_PATTERN, 3, None),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    )
    dayfirst = F.try_make_timestamp_ntz(
        _int_group(s, DAYFIRST_DATE_PATTERN, 3, None),
        _int_group(s, DAYFIRST_DATE_PATTERN, 2, None),
        _int_group(s, DAYFIRST_DATE_PATTERN, 1, None),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    )
    ts = F.when(s.rlike(ISO_DATE_PATTERN), iso).when(s.rlike(DAYFIRST_DATE_PATTERN), dayfirst)
    return F.to_date(ts)


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 next day is 0)."""
    return F.timestamp_diff("DAY", as_col(start), as_col(end))


def completed_years(birth, as_of) -> Column:
    """Age in completed years from ``birth`` to ``as_of``; a birthday counts once reached."""
    b = as_col(birth).cast("timestamp_ntz")
    return F.timestamp_diff("YEAR", b, as_col(as_of).cast("timestamp_ntz")).cast("int")


def weekday_monday0(col) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(as_col(col))


def month_start(col) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(as_col(col)), "month")
