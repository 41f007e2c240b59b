"""Linear algebra on long tables.

A vector is a table of ``(label, value)`` rows and a matrix a table of
``(row, col, value)`` rows, so sizes are bounded by the data, not by driver
memory.  Every operation is a join, a group-by or a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .joins import attach_stats


def stack_vectors(named: dict[str, DataFrame], label: str = "label", value: str = "value",
                  row: str = "row", col: str = "col") -> DataFrame:
    """Long matrix from named vectors: one row label per vector, its labels as columns."""
    parts = [v.select(F.lit(name).alias(row), F.col(label).alias(col), F.col(value).alias("value")) for name, v in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vector_subtract(a: DataFrame, b: DataFrame, keys: list[str], a_val: str, b_val: str, out: str) -> DataFrame:
    """``a - b`` label by label; a label present on one side only gives NULL."""
    return a.select(*keys, F.col(a_val).alias("_a")).join(b.select(*keys, F.col(b_val).alias("_b")), keys, "full_outer").select(
        *keys, (F.col("_a") - F.col("_b")).alias(out)
    )


def transpose(m: DataFrame, row: str = "row", col: str = "col", value: str = "value") -> DataFrame:
    """Swap row and column labels; absent cells stay absent."""
    return m.select(F.col(col).alias(row), F.col(row).alias(col), F.col(value))


def row_sums(m: DataFrame, row: str, values: list[str]) -> DataFrame:
    """Sum of each value column per row label, NULLs skipped, 0 if all are NULL."""
    return m.groupBy(row).agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values])


def column_sums(m: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Sum of each value column per column label, NULLs skipped, 0 if all are NULL."""
    return m.groupBy(col).agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values])


def select_rows(m: DataFrame, row: str, labels: list[str]) -> DataFrame:
    """Rows whose label is among ``labels``."""
    return m.where(F.col(row).isin(labels))


def scale(m: DataFrame, value: str, k: float, out: str) -> DataFrame:
    """Multiply a value column by a scalar, as a double."""
    return m.withColumn(out, F.col(value).cast("double") * F.lit(float(k)))


def dot_by(m: DataFrame, group: str, a: str, b: str, out: str) -> DataFrame:
    """Inner product of two value columns per group, skipping entries where either is NULL; 0 if none."""
    prod = F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.col(a) * F.col(b))
    return m.groupBy(group).agg(F.coalesce(F.sum(prod), F.lit(0)).alias(out))


def dot_product(a: DataFrame, b: DataFrame, label: str = "label", value: str = "value") -> DataFrame:
    """One row ``dot`` = sum over shared labels of a x b."""
    j = a.select(label, F.col(value).alias("_a")).join(b.select(label, F.col(value).alias("_b")), label)
    return j.agg(F.coalesce(F.sum(F.col("_a") * F.col("_b")), F.lit(0)).alias("dot"))


def ols_fit(df: DataFrame, x: str, y: str, group: str | None = None) -> DataFrame:
    """Least-squares intercept and slope of ``y`` on ``x`` (per group), from sufficient statistics.

    ``regr_slope``/``regr_intercept`` use the rows where both are present;
    both are NULL with fewer than two points or a constant ``x``.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"),
        F.var_pop(F.col(x).cast("double")).alias("_vx"),
    ]
    g = both.groupBy(group).agg(*aggs) if group else both.agg(*aggs)
    ok = (F.col("points") >= 2) & (F.col("_vx") > 0)
    return g.withColumns({
        "slope": F.when(ok, F.col("slope")), "intercept": F.when(ok, F.col("intercept")),
    }).drop("_vx")


def ols_predict(df: DataFrame, fit: DataFrame, x: str, out: str = "predicted") -> DataFrame:
    """``intercept + slope * x`` with a one-row fit."""
    j = attach_stats(df, fit.select("slope", "intercept"))
    return j.withColumn(out, F.col("intercept") + F.col("slope") * F.col(x).cast("double")).drop("slope", "intercept")
