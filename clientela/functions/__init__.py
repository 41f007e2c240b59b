"""Column -> Column functions built from Spark's built-in expressions."""

from ._util import trimmed
from .dates import (
    completed_years,
    elapsed_days,
    month_start,
    parse_birth_date,
    parse_dayfirst,
    parse_iso_instant,
    parse_iso_local,
    parse_monthfirst,
    weekday_monday0,
)
from .numbers import (
    coerce_numeric,
    fixed_bins,
    flag_equal,
    format_brl,
    format_count,
    format_percent,
    map_codes,
    parse_currency,
)
from .text import format_phone_br, normalize_label

__all__ = [
    "completed_years", "elapsed_days", "month_start", "parse_birth_date", "parse_dayfirst",
    "parse_iso_instant", "parse_iso_local", "parse_monthfirst", "weekday_monday0", "coerce_numeric", "format_brl",
    "format_count", "format_percent", "map_codes", "parse_currency", "fixed_bins", "flag_equal", "format_phone_br", "normalize_label", "trimmed",
]
