"""Model evaluation on tables of labels, predictions and scores.

Every metric is an aggregate, so it runs where the predictions are.  The
exact AUC ranks scores with :func:`global_positions` and gives tied scores
the mean of their positions (ties count half).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, functions as F

from .joins import attach_stats
from .ranking import global_positions, row_hash, top_positions


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Counts per (actual, predicted) in {0, 1} x {0, 1}, zero cells included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(pred).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )


def _counts_row(cm: DataFrame, count_col: str = "orders") -> DataFrame:
    def cell(a, p):
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col(count_col)).otherwise(0))

    return cm.agg(cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def binary_metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1 (0 on a zero denominator) from tn, fp, fn, tp."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        "*",
        _ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def binary_metrics(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp, accuracy, precision, recall, f1."""
    return binary_metrics_from_counts(_counts_row(confusion_matrix(df, label, pred)))


def classification_report(cm: DataFrame, count_col: str = "orders") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    c = _counts_row(cm, count_col)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * tp, 2 * tp + fp + fn), _ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    total = tn + fp + fn + tp
    def row(cls, p, r, f, sup):
        return F.struct(
            F.lit(cls).alias("class"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), sup.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", none, none, _ratio(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, total), _ratio(r0 * s0 + r1 * s1, total),
            _ratio(f1_0 * s0 + f1_1 * s1, total), total),
    )
    return c.select(F.inline(rows)).select(
        "class", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row ``auc``: the exact area under the ROC curve, tied scores counting half.

    Mann-Whitney form: the mean ascending rank of the positives, with tied
    scores sharing the mean of their positions.  NULL when a class is absent.
    """
    d = df.select(F.col(label).cast("int").alias("_y"), F.col(score).cast("double").alias("_s"))
    d = d.withColumn("_h", row_hash(d))
    pos = global_positions(d, [F.col("_s"), F.col("_h")], out="_pos")
    per_score = pos.groupBy("_s").agg(
        ((F.min("_pos") + F.max("_pos")) / 2.0).alias("_avg_rank"),
        F.sum("_y").alias("_p"),
        F.count(F.lit(1)).alias("_n"),
    )
    tot = per_score.agg(
        F.sum(F.col("_avg_rank") * F.col("_p")).alias("_rank_sum"),
        F.sum("_p").alias("P"),
        (F.sum("_n") - F.sum("_p")).alias("N"),
    )
    return tot.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               (F.col("_rank_sum") - F.col("P") * (F.col("P") + 1) / 2.0) / (F.col("P") * F.col("N"))).alias("auc")
    )


def top_fraction(df: DataFrame, score: str, key: str, fraction: float = 0.10) -> DataFrame:
    """The floor(n x fraction) rows with the highest score, ties to the smaller key."""
    pos = top_positions(df, score, key, out="_pos")
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    limit = F.floor(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(fraction))))
    return attach_stats(pos, n).where(F.col("_pos") <= limit).drop("_pos", "_n")


def top_decile_rate(df: DataFrame, label: str, score: str, key: str, fraction: float = 0.10) -> DataFrame:
    """One row ``top_decile_rate``: mean label of the top fraction by score; NULL when that is empty."""
    top = top_fraction(df, score, key, fraction)
    return top.agg(F.avg(F.col(label).cast("double")).alias("top_decile_rate"))


def regression_metrics(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """One row: MAE, MSE and R^2 = 1 - MSE / population variance of the labels."""
    err = F.col(pred) - F.col(label)
    m = df.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    return m.select("mae", "mse", F.when(F.col("_var") != 0, 1 - F.col("mse") / F.col("_var")).alias("r2"))


def combine_rows(*rows: DataFrame) -> DataFrame:
    """Put the columns of several one-row tables side by side."""
    out = rows[0]
    for r in rows[1:]:
        out = attach_stats(out, r)
    return out


def metrics_long(row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row metrics table into ``(metric, value)`` rows in the order of ``names``."""
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names
    ])))
