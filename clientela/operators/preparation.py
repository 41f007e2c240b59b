"""Preparing tables for Spark ML: feature vectors, splits, weights and scaling.

Split sizes are computed in exact decimal arithmetic (0.2 x 35 is 7, not
7.000000000000001).  Splits are reproducible whatever the partitioning: each row gets an md5 draw
from the seed, its key and its content (plus a copy number for exact
repeats), and the first rows in draw order become the test part.  Positions
come from :func:`clientela.operators.ranking.global_positions`, so the split
is exact in size and never gathers rows in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from .cleaning import numeric_columns
from .joins import attach_stats
from .ranking import global_positions, row_hash


def feature_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    """Integer and floating-point columns in table order, minus ``exclude``."""
    return [c for c in numeric_columns(df) if c not in set(exclude)]


def feature_matrix(df: DataFrame, label: str, key: str, exclude: list[str]) -> DataFrame:
    """``key``, ``label`` and an ``array<double>`` of the numeric features (NULL as 0.0) with their names.

    Raises if the label column is absent.
    """
    if label not in df.columns:
        raise ValueError(f"label column {label!r} is missing")
    cols = feature_columns(df, [key, label, *exclude])
    feats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]) if cols else F.array().cast("array<double>")
    names = F.array(*[F.lit(c) for c in cols]) if cols else F.array().cast("array<string>")
    return df.select(
        F.col(key), F.col(label).cast("int").alias("label"), feats.alias("features"), names.alias("feature_names")
    )


def _draw(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add ``_draw``: a reproducible pseudo-random sort key from seed, key, exact row content and copy number.

    Computed numbers are left out of the hash: the last digits of a sum depend on
    the order in which its rows were added.  Rounded, they only order rows that
    are otherwise equal.
    """
    computed = {f.name: "double" in f.dataType.simpleString() or "float" in f.dataType.simpleString() for f in df.schema}
    rounded = []
    for c in (c for c, inexact in computed.items() if inexact):
        kind = df.schema[c].dataType.simpleString()
        if kind in ("double", "float"):
            rounded.append(F.round(c, 4))
        elif kind in ("array<double>", "array<float>"):
            rounded.append(F.transform(c, lambda x: F.round(x, 4)))
    with_uid = df.withColumn("_uid", row_hash(df, exclude=tuple(c for c, inexact in computed.items() if inexact)))
    copy_no = F.row_number().over(Window.partitionBy("_uid").orderBy("_uid", *rounded))
    with_copy = with_uid.withColumn("_copy", copy_no)
    draw = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"), F.col("_uid").cast("string"), F.col("_copy").cast("string")))
    return with_copy.withColumn("_draw", draw)


def stratified_split(df: DataFrame, label: str, key: str, test_fraction: float = 0.25, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Add ``out`` = 'test' for exactly round(test_fraction x c) rows of each label class of c rows, else 'train'."""
    d = _draw(df, key, seed)
    pos = global_positions(d, [F.col(label), F.col("_draw"), F.col("_uid")], out="_pos")
    counts = d.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        label, "_c",
        F.coalesce(F.sum("_c").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    # One row per label value.
    j = pos.join(F.broadcast(offsets), label)
    n_test = F.round(F.lit(Decimal(str(test_fraction))) * F.col("_c").cast("decimal(20,0)"), 0)
    return j.withColumn(
        out, F.when(F.col("_pos") - F.col("_off") <= n_test, "test").otherwise("train")
    ).drop("_pos", "_c", "_off", "_draw", "_uid", "_copy")


def random_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42, out: str = "split") -> DataFrame:
    """Add ``out`` = 'test' for exactly ceil(test_fraction x n) rows, else 'train'."""
    d = _draw(df, key, seed)
    pos = global_positions(d, [F.col("_draw"), F.col("_uid"), F.col("_copy")], out="_pos")
    n = d.agg(F.count(F.lit(1)).alias("_n"))
    j = attach_stats(pos, n)
    n_test = F.ceil(F.lit(Decimal(str(test_fraction))) * F.col("_n").cast("decimal(20,0)"))
    return j.withColumn(out, F.when(F.col("_pos") <= n_test, "test").otherwise("train")).drop(
        "_pos", "_n", "_draw", "_uid", "_copy"
    )


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Per label value: ``rows`` and ``weight`` = n / (k x rows), k the number of label values present."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return attach_stats(counts, tot).select(
        F.col(label), "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight")
    )


def attach_weights(df: DataFrame, weights: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Put each row's class weight on it; the weights table has one row per class."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(out))), label, "left")


def scaling_stats(train: DataFrame, features: str, size: int) -> DataFrame:
    """One row: arrays ``_mean`` and ``_std`` (population) of each feature position over ``train``."""
    means = [F.avg(F.col(features)[j]) for j in range(size)]
    stds = [F.stddev_pop(F.col(features)[j]) for j in range(size)]
    return train.agg(
        F.array(*means).alias("_mean") if size else F.array().cast("array<double>").alias("_mean"),
        F.array(*stds).alias("_std") if size else F.array().cast("array<double>").alias("_std"),
    )


def standard_scale(df: DataFrame, stats: DataFrame, features: str, out: str = "scaled") -> DataFrame:
    """``(x - mean) / std`` per position, or ``x - mean`` where the training deviation is 0."""
    j = attach_stats(df, stats)
    scaled = F.transform(
        F.col(features),
        lambda x, i: F.when(F.col("_std")[i] == 0, x - F.col("_mean")[i]).otherwise(
            (x - F.col("_mean")[i]) / F.col("_std")[i]
        ),
    )
    return j.withColumn(out, scaled).drop("_mean", "_std")


def category_lists(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with ``_cats_<col>``: the sorted distinct non-NULL values of each column (binary order)."""
    return df.agg(*[F.sort_array(F.collect_set(F.col(c))).alias(f"_cats_{c}") for c in cols])


def one_hot(df: DataFrame, cols: list[str], key: str, out: str = "indicators", names_out: str = "category_names") -> DataFrame:
    """One indicator per distinct value of each column, in column order then ascending value order.

    The category lists are one aggregate row (bounded by the distinct values,
    not the rows) broadcast to every task; NULL gives all zeros for its column.
    """
    cats = category_lists(df, cols)
    j = attach_stats(df, cats)
    def indicator(c):
        return lambda v: F.when(F.col(c) == v, 1.0).otherwise(0.0)

    def label(c):
        return lambda v: F.concat(F.lit(f"{c}="), v)

    parts = [F.transform(F.col(f"_cats_{c}"), indicator(c)) for c in cols]
    names = [F.transform(F.col(f"_cats_{c}"), label(c)) for c in cols]
    return j.select(
        F.col(key), F.concat(*parts).alias(out), F.concat(*names).alias(names_out)
    )


def label_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each text column by its 0-based position among the column's sorted distinct values; NULL stays NULL."""
    cats = category_lists(df, cols)
    j = attach_stats(df, cats)
    coded = {
        f"{c}_code": F.when(F.col(c).isNotNull(), (F.array_position(F.col(f"_cats_{c}"), F.col(c)) - 1).cast("int"))
        for c in cols
    }
    return j.withColumns(coded).drop(*[f"_cats_{c}" for c in cols])


def array_to_columns(df: DataFrame, array_col: str, names: list[str]) -> DataFrame:
    """Expand a fixed-size array column into named double columns."""
    return df.select("*", *[F.col(array_col)[i].alias(n) for i, n in enumerate(names)])


ARRAY_DOUBLE = T.ArrayType(T.DoubleType())
