"""Keeping the current version of keyed records.

The current version of a key is the row with the greatest ordering tuple.  It
is computed as ``max(struct(ordering..., payload...))`` per key: an
associative, commutative aggregate, so Spark combines it map-side before the
shuffle, and merging batches in any order or split gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: list[Column | str],
    payload: list[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per non-NULL-or-NULL ``key``: the payload of the row with the greatest ``order_by`` tuple.

    Ties on ``order_by`` are broken by the payload values themselves, so the
    choice is deterministic.  ``count_as`` adds the number of rows per key.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)], *[F.col(p) for p in payload])
    aggs = [F.max(packed).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_latest.{p}").alias(p) for p in payload if p != key]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def merge_latest(
    state: DataFrame,
    batch: DataFrame,
    key: str,
    order_by: list[str],
    payload: list[str],
    count_col: str | None = None,
) -> DataFrame:
    """Merge a batch of already-reduced rows into a reduced state table.

    Both inputs hold one row per key with the ``order_by`` columns among the
    payload and, optionally, a per-key row count.  The result keeps, per key,
    the row with the greatest ``order_by`` tuple and the summed counts.
    """
    cols = list(dict.fromkeys([key] + order_by + payload + ([count_col] if count_col else [])))
    both = state.select(*cols).unionByName(batch.select(*cols))
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(p) for p in payload if p not in order_by])
    aggs = [F.max(packed).alias("_latest")]
    if count_col:
        aggs.append(F.sum(count_col).alias(count_col))
    out = both.groupBy(key).agg(*aggs)
    sel = [F.col(key)] + [F.col(f"_latest.{c}").alias(c) for c in cols if c not in (key, count_col)]
    if count_col:
        sel.append(F.col(count_col).cast("bigint"))
    return out.select(*sel)
