"""Numeric parsing and formatting as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ._util import as_col, trimmed

# An optional minus sign, digits, and an optional dot followed by digits.
PLAIN_NUMBER_PATTERN = r"^-?\d+(\.\d+)?$"
# What remains of a money text after currency marks, spaces and commas are removed.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def coerce_numeric(col) -> Column:
    """Parse plain decimal text to double after trimming; other text (``55,90``, ``R$ 5``, ``NaN``) gives NULL."""
    s = trimmed(as_col(col).cast("string"))
    return F.when(s.rlike(PLAIN_NUMBER_PATTERN), s.try_cast("double"))


def parse_currency(col, decimal: str = ".") -> Column:
    """Parse money text such as ``R$1,200`` or ``R$ 1,200``.

    Every ``R``, ``$``, white-space character and thousands separator is removed
    and the rest read as a decimal number; other text gives NULL.  With
    ``decimal=','`` the text is read in the Brazilian convention
    (``1.234,56``): dots are thousands separators and the comma is the decimal mark.
    """
    s = as_col(col).cast("string")
    if decimal == ",":
        cleaned = F.regexp_replace(F.regexp_replace(s, r"[R$\s\u00a0\u202f.]", ""), ",", ".")
    else:
        cleaned = F.regexp_replace(s, r"[R$\s\u00a0\u202f,]", "")
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))


def format_count(col) -> Column:
    """Render a count with comma thousands separators: ``1,234``."""
    return F.format_number(as_col(col).cast("double"), 0)


def format_brl(col) -> Column:
    """Render money as ``R$ 1,234.50``: rounded half-up to 2 places, comma thousands separators."""
    c = as_col(col)
    rounded = F.round(c.cast("decimal(38,10)"), 2)
    return F.when(c.isNotNull(), F.concat(F.lit("R$ "), F.format_number(rounded, 2)))


def format_percent(col, digits: int = 1) -> Column:
    """Render a ratio as a percentage, ``0.123`` -> ``12.3%``."""
    c = as_col(col)
    return F.when(c.isNotNull(), F.concat(F.format_number(F.round(c * 100, digits), digits), F.lit("%")))


def map_codes(col, mapping: dict, default: int = 0) -> Column:
    """Map values to fixed codes by exact match; unknown values and NULL give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, as_col(col)), F.lit(default)).cast("int")


def fixed_bins(col, edges: list, labels: list) -> Column:
    """Label right-closed intervals ``(edges[i], edges[i+1]]`` with ``labels[i]``; NULL outside them."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    c = as_col(col)
    out = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        out = F.when(cond, F.lit(lab)) if out is None else out.when(cond, F.lit(lab))
    return out


def flag_equal(col, value) -> Column:
    """1 where the column equals ``value`` exactly (NULL counts as different), else 0."""
    return as_col(col).eqNullSafe(F.lit(value)).cast("int")
