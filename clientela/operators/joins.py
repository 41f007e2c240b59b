"""Join helpers with explicit NULL and name-clash rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def attach_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Put the columns of a one-row statistics table (a global aggregate) on every row.

    The statistics are packed into one scalar subquery, which Spark evaluates
    once and inlines as a constant, so no join is planned.  An empty statistics
    table gives NULLs.
    """
    packed = stats.select(F.struct(*[F.col(f"`{c}`") for c in stats.columns]).alias("_s")).scalar()
    return df.withColumn("_stats", packed).select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.col("_stats")[c].alias(c) for c in stats.columns]
    )


def left_join_suffixed(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"), keep_right_key: bool = False,
) -> DataFrame:
    """Left equi-join; columns present on both sides get ``suffixes``; NULL keys never match.

    With ``right_on`` equal to ``left_on`` the key appears once, otherwise both
    keys are kept (the right one only if ``keep_right_key``).
    """
    right_on = right_on or left_on
    same_key = right_on == left_on
    clash = (set(left.columns) & set(right.columns)) - ({left_on} if same_key else set())
    l = left.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns])
    r_cols = [c for c in right.columns if not (same_key and c == right_on)]
    r = right.select(
        F.col(right_on).alias("_jk"),
        *[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in r_cols],
    )
    lk = left_on + suffixes[0] if left_on in clash else left_on
    out = l.join(r, l[lk] == r["_jk"], "left").drop("_jk")
    if not same_key and not keep_right_key:
        rk = right_on + suffixes[1] if right_on in clash else right_on
        out = out.drop(rk)
    return out


def flag_membership(df: DataFrame, members: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out`` = 1 if the row's ``key`` is in ``members[key]``, else 0 (a semi-join kept as a flag)."""
    m = members.select(F.col(key).alias("_member")).distinct().withColumn("_hit", F.lit(1))
    return df.join(m, df[key] == m["_member"], "left").select(
        *[df[c] for c in df.columns], F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias(out)
    )
