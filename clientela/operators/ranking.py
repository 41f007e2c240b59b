"""Global ranking and quantile binning without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  Instead,
:func:`global_positions` range-partitions the rows on the full ordering key,
sorts each partition, and materialises that layout in a reliable checkpoint
(the range boundaries are sampled, so a recomputed partition could otherwise
receive different rows).  The rows of partition ``p`` then take positions
``offset[p] + i``, where the offsets are running sums of the per-partition
counts - a table with one row per partition, broadcast to every task.

Because the range key ends with columns that separate tied values, a value
held by a third of all rows is still spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import reliable_checkpoint, shuffle_partitions
from .joins import attach_stats

_PART = "_rank_part"
_LOCAL = "_rank_local"


def _cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def row_hash(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """A 64-bit hash of a row's values, used to order otherwise tied rows reproducibly."""
    return F.xxhash64(*[F.col(c) for c in df.columns if c not in exclude])


def global_positions(
    df: DataFrame,
    order_by: list[Column | str],
    out: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row in the global order ``order_by``.

    Rows that tie on every ordering column take distinct, arbitrary positions;
    give a unique last key when the order among them matters.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    order = _cols(order_by)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: the broadcast side is bounded by the partition count.
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(out, F.col("_offset") + F.col(_LOCAL) + 1)
        .drop(_PART, _LOCAL, "_offset")
    )


def rank_average(
    df: DataFrame,
    value: str,
    descending: bool = True,
    out: str = "rank",
    tiebreak: list[Column | str] | None = None,
) -> DataFrame:
    """Add ``out`` = rank of ``value`` with tied rows sharing the mean of their positions, as a double.

    Rank 1 is the highest value when ``descending``.  NULL values get a NULL rank
    and take no position.
    """
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    tb = _cols(tiebreak) if tiebreak else [row_hash(df)]
    # The positions stand beside stored rows, so values are worked out once and equal themselves in the join.
    positioned = global_positions(df, [key, *tb], out="_pos")
    per_value = positioned.where(F.col(value).isNotNull()).groupBy(value).agg(
        ((F.min("_pos") + F.max("_pos")) / 2.0).alias(out)
    )
    return positioned.join(per_value, value, "left").select(*df.columns, out)


def quantile_bin_positions(position: Column | str, n: Column | str, q: int = 5) -> Column:
    """Quantile bin 0..q-1 of 1-based position ``r`` among ``n`` rows.

    The bin is the number of k in 1..q-1 with ``1 + k (n - 1) / q < r``; seven
    rows in five bins give 0, 0, 1, 2, 3, 4, 4.  One row gives 0.
    """
    r = F.col(position) if isinstance(position, str) else position
    cnt = F.col(n) if isinstance(n, str) else n
    a = F.lit(q) * (r - 1)
    b = cnt - 1
    ceil_ratio = F.when(b > 0, F.floor((a + b - 1) / b))
    return F.coalesce(F.least(F.lit(q - 1), F.greatest(F.lit(0), ceil_ratio - 1)), F.lit(0)).cast("int")


def quantile_edges(df: DataFrame, value: str, q: int = 5, scale: int = 9) -> DataFrame:
    """One-row table with ``edges``: the exact 0, 1/q, ..., 1 percentiles of ``value``.

    Percentiles interpolate linearly between order statistics and are rounded
    to ``scale`` places; repeated edges are removed.
    """
    probs = [i / q for i in range(q + 1)]
    return df.agg(
        F.array_distinct(F.transform(F.percentile(F.col(value), probs), lambda e: F.round(e, scale))).alias("edges")
    )


def quantile_bin_values(df: DataFrame, value: str, out: str, q: int = 5) -> DataFrame:
    """Add ``out`` = right-closed quantile bin of ``value`` (0-based).

    The bin is the number of inner edges strictly below the value; duplicate
    edges merge, so there may be fewer than ``q`` bins, and constant input
    gives 0.
    """
    edges = quantile_edges(df, value, q)
    # A single row of statistics joins every row without a shuffle.
    joined = attach_stats(df, edges)
    inner = F.slice(F.col("edges"), 2, F.greatest(F.size("edges") - 2, F.lit(0)))
    return joined.withColumn(
        out, F.size(F.filter(inner, lambda e: e < F.col(value))).cast("int")
    ).drop("edges")


def top_positions(df: DataFrame, score: str, key: str, out: str = "position") -> DataFrame:
    """Positions by descending ``score``, ties to the smaller ``key``, then by row hash."""
    return global_positions(df, [F.col(score).desc_nulls_last(), F.col(key).asc_nulls_last(), row_hash(df)], out=out)
