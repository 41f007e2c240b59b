"""Table profiling: column profiles, descriptive statistics, histograms,
kernel density and correlation matrices.

Each profile is one aggregate pass (or a few) over the table; results are
small tables with one row per column, bin, point or column pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F, types as T

from .joins import attach_stats
from .selection import exact_percentiles


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type name, non-NULL and NULL counts, and the row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("type"), F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return one.select(F.inline(rows), F.col("_rows").alias("rows")).select(
        "position", "column_name", "type", "non_null", (F.col("rows") - F.col("non_null")).alias("nulls"), "rows"
    )


def describe_numeric(df: DataFrame, cols: list[str] | None = None, exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each numeric column.

    ``exact`` finds exact percentiles in a few passes over the table; otherwise one
    pass gives those of a bounded sketch.
    """
    cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    quartiles = exact_percentiles(df, {c: [0.25, 0.5, 0.75] for c in cols}) if exact else {}
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("double")
        q = F.array(*map(F.lit, quartiles[c])) if exact else F.percentile_approx(v, [0.25, 0.5, 0.75], 10000)
        aggs += [
            F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), q.alias(f"q{i}"), F.max(v).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"), F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
            F.col(f"q{i}")[0].cast("double").alias("q25"), F.col(f"q{i}")[1].cast("double").alias("q50"),
            F.col(f"q{i}")[2].cast("double").alias("q75"), F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ])
    return one.select(F.inline(rows))


def histogram(df: DataFrame, col: str, bins: int = 50, count_as: str = "count") -> DataFrame:
    """Equal-width bins from min to max, the last bin closed; every bin present.

    When min equals max the range is widened by 0.5 on each side.
    """
    v = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_v"))
    bounds = v.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    w = (F.col("_hi") - F.col("_lo")) / bins
    binned = attach_stats(v, bounds).select(
        F.least(F.floor((F.col("_v") - F.col("_lo")) / w).cast("int") + 1, F.lit(bins)).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_as))
    grid = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_lo", "_hi")
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * (F.col("_hi") - F.col("_lo")) / bins).alias("lower"),
        (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / bins).alias("upper"),
        F.coalesce(F.col(count_as), F.lit(0)).cast("bigint").alias(count_as),
    )


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced values from min to max (Scott bandwidth).

    Values are first reduced to (distinct value, count); each distinct value
    then adds its weighted kernel at every grid point, and only per-point
    partial sums are shuffled.  The work grows with the distinct values, not
    the rows.  Needs at least two values, not all equal; otherwise empty.
    """
    v = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_v"))
    st = v.agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    ).where((F.col("_n") >= 2) & (F.col("_hi") > F.col("_lo")))
    weighted = attach_stats(v.groupBy("_v").agg(F.count(F.lit(1)).alias("_w")), st).where(F.col("_n").isNotNull())
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)
    inv_sqrt_2pi = 1.0 / math.sqrt(2 * math.pi)

    def grid_x(k):
        return F.col("_lo") + k * (F.col("_hi") - F.col("_lo")) / (points - 1)

    contrib = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda k: F.col("_w") * F.exp(-F.pow((grid_x(k) - F.col("_v")) / h, 2) / 2) * inv_sqrt_2pi,
    )
    exploded = weighted.select("_n", h.alias("_h"), "_lo", "_hi", F.posexplode(contrib).alias("_k", "_c"))
    sums = exploded.groupBy("_k").agg(
        F.sum("_c").alias("_sum"), F.first("_n").alias("_n"), F.first("_h").alias("_h"),
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
    )
    return sums.select(
        (F.col("_k") + 1).cast("int").alias("point"),
        grid_x(F.col("_k")).alias("x"),
        (F.col("_sum") / (F.col("_n") * F.col("_h"))).alias("density"),
    )


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present, diagonal included.

    NULL when fewer than two such rows or either column is constant on them.
    All pair statistics are computed in one aggregate pass.
    """
    cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    aggs = []
    idx = {}
    k = 0
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            both = F.col(f"`{x}`").isNotNull() & F.col(f"`{y}`").isNotNull()
            xv = F.when(both, F.col(f"`{x}`").cast("double"))
            yv = F.when(both, F.col(f"`{y}`").cast("double"))
            aggs += [
                F.covar_samp(xv, yv).alias(f"cv{k}"), F.stddev_samp(xv).alias(f"sx{k}"),
                F.stddev_samp(yv).alias(f"sy{k}"), F.count(xv).alias(f"n{k}"),
            ]
            idx[(i, j)] = k
            k += 1
    one = df.agg(*aggs)
    structs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            kk = idx[(min(i, j), max(i, j))]
            r = F.when(
                (F.col(f"n{kk}") >= 2) & (F.col(f"sx{kk}") > 0) & (F.col(f"sy{kk}") > 0),
                F.try_divide(F.col(f"cv{kk}"), F.col(f"sx{kk}") * F.col(f"sy{kk}")),
            )
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            structs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.cast("double").alias("correlation")))
    return one.select(F.inline(F.array(*structs)))


def group_mean_ranked(df: DataFrame, key: str, value: str, count_as: str, mean_as: str) -> DataFrame:
    """Mean of ``value`` per group with a position, highest mean first, ties to the smaller key.

    The ranking window runs over the aggregated groups only.
    """
    from pyspark.sql import Window

    g = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_as), F.avg(value).alias(mean_as)
    )
    return g.select(
        F.row_number().over(Window.orderBy(F.col(mean_as).desc(), F.col(key).asc())).cast("int").alias("position"),
        key, count_as, mean_as,
    )
