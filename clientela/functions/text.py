"""Text formatting as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ._util import as_col, trimmed


def format_phone_br(col) -> Column:
    """Format a Brazilian phone number for display.

    NULL gives ``''``.  Non-digits are removed; while more than 11 digits remain
    and they start with the country code 55, it is dropped; the last 11 digits
    are kept.  Then by length: 11 -> ``+55 (AA) NNNNN-NNNN``, 10 ->
    ``+55 (AA) NNNN-NNNN``, 9 -> ``+55 NNNNN-NNNN``, 8 -> ``+55 NNNN-NNNN``;
    any other length is returned as the digits.
    """
    c = as_col(col)
    digits = F.regexp_replace(c.cast("string"), r"\D", "")
    # Greedy removal of leading 55 pairs that leaves at least 10 digits is the
    # same as removing one pair at a time while more than 11 digits remain.
    stripped = F.regexp_replace(digits, r"^(?:55)+(\d{10,})$", "$1")
    d = F.when(F.length(stripped) > 11, F.substring(stripped, -11, 11)).otherwise(stripped)
    n = F.length(d)
    out = (
        F.when(n == 11, F.concat(F.lit("+55 ("), F.substring(d, 1, 2), F.lit(") "), F.substring(d, 3, 5), F.lit("-"), F.substring(d, 8, 4)))
        .when(n == 10, F.concat(F.lit("+55 ("), F.substring(d, 1, 2), F.lit(") "), F.substring(d, 3, 4), F.lit("-"), F.substring(d, 7, 4)))
        .when(n == 9, F.concat(F.lit("+55 "), F.substring(d, 1, 5), F.lit("-"), F.substring(d, 6, 4)))
        .when(n == 8, F.concat(F.lit("+55 "), F.substring(d, 1, 4), F.lit("-"), F.substring(d, 5, 4)))
        .otherwise(d)
    )
    return F.when(c.isNull(), F.lit("")).otherwise(out)


def normalize_label(col) -> Column:
    """Trim and lower-case a category label."""
    return F.lower(trimmed(col))
