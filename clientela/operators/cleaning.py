"""Header normalisation, projection and null handling."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, functions as F, types as T


def _rename_all(df: DataFrame, names: list[str]) -> DataFrame:
    seen = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name; two names that collide raise an error."""
    return _rename_all(df, [c.strip().lower() for c in df.columns])


def slug_header(name: str) -> str:
    """``'rent amount (R$)'`` -> ``'rent_amount'``: lower-case, trim, spaces to ``_``, drop ``(r$)`` and parentheses, drop trailing ``_``."""
    s = name.strip().lower().replace(" ", "_")
    s = s.replace("(r$)", "")
    s = re.sub(r"[()]", "", s)
    return s.rstrip("_")


def slug_headers(df: DataFrame) -> DataFrame:
    """Apply :func:`slug_header` to every column name."""
    return _rename_all(df, [slug_header(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that exist and ignore the rest."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_columns(df: DataFrame, cols: list[str], strict: bool = True) -> DataFrame:
    """Project ``cols``; when not strict, keep only those present."""
    if strict:
        return df.select(*cols)
    return df.select(*[c for c in cols if c in df.columns])


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the listed columns that exist."""
    return df.drop(*[c for c in cols if c in df.columns])


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating-point columns in table order (not booleans, dates or text)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    """Text columns in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the numeric (``kind='number'``) or text (``kind='string'``) columns."""
    cols = numeric_columns(df) if kind == "number" else string_columns(df)
    return df.select(*cols)


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=cols)


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULL in the given columns with constants."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def sort_rows(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """Sort by ``col`` with missing values last in both directions."""
    c = F.col(col)
    return df.orderBy(c.desc_nulls_last() if descending else c.asc_nulls_last())
