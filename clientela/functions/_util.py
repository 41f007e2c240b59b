from __future__ import annotations

from pyspark.sql import Column, functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


#: ASCII white space, no-break spaces and the other Unicode space characters.
WHITE_SPACE = " \t\n\r\x0b\x0c\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000\ufeff" + "".join(map(chr, range(0x2000, 0x200B)))


def trimmed(c) -> Column:
    """Text without the white space around it; every parser uses this one rule."""
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))
