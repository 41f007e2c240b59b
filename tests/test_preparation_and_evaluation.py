"""Splits, weights, scaling, encodings and metrics against brute-force statements."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from clientela.operators import evaluation as ev
from clientela.operators.preparation import (
    balanced_weights,
    label_codes,
    one_hot,
    random_split,
    scaling_stats,
    standard_scale,
    stratified_split,
)


def labelled(spark, n=1000, seed=1, dup=True):
    rnd = random.Random(seed)
    rows = [(f"c{i:04d}", int(rnd.random() < 0.3), rnd.random()) for i in range(n)]
    if dup:
        rows += rows[:25]  # exact repeats
    return spark.createDataFrame(rows, "key string, label int, x double")


def test_stratified_split_exact_and_stable(spark):
    df = labelled(spark)
    a = stratified_split(df, "label", "key")
    counts = {(r.label, r.split): r["count"] for r in a.groupBy("label", "split").count().collect()}
    for lab in (0, 1):
        c = counts.get((lab, "test"), 0) + counts.get((lab, "train"), 0)
        assert counts.get((lab, "test"), 0) == math.floor(0.25 * c + 0.5)
    b = stratified_split(df.repartition(5), "label", "key")
    assert sorted(map(tuple, a.select("key", "label", "x", "split").collect())) == sorted(
        map(tuple, b.select("key", "label", "x", "split").collect())
    )


def test_random_split_size_and_stability(spark):
    from fractions import Fraction

    for size in (10, 35, 70):  # sizes where 0.2 x n is a whole number
        small = labelled(spark, size, dup=False)
        assert random_split(small, "key", 0.2).where(F.col("split") == "test").count() == size // 5
    df = labelled(spark, 333)
    a = random_split(df, "key", 0.2)
    n = df.count()
    assert a.where(F.col("split") == "test").count() == math.ceil(Fraction(1, 5) * n)
    b = random_split(df.repartition(3), "key", 0.2)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))


def test_balanced_weights_law(spark):
    df = labelled(spark)
    w = balanced_weights(df, "label").collect()
    n = df.count()
    assert abs(sum(r.weight * r.rows for r in w) - n) < 1e-6
    assert all(abs(r.weight - n / (2 * r.rows)) < 1e-12 for r in w)


def test_standard_scale_law(spark):
    rows = [(i, [float(i), 5.0, float(i % 7)], "train" if i < 80 else "test") for i in range(100)]
    df = spark.createDataFrame(rows, "i int, f array<double>, split string")
    stats = scaling_stats(df.where("split = 'train'"), "f", 3)
    out = standard_scale(df, stats, "f", "s")
    train = out.where("split = 'train'").select([F.col("s")[j].alias(f"s{j}") for j in range(3)])
    agg = train.agg(*[F.avg(f"s{j}") for j in range(3)], *[F.stddev_pop(f"s{j}") for j in range(3)]).first()
    assert all(abs(agg[j]) < 1e-9 for j in range(3))
    assert abs(agg[3] - 1) < 1e-9 and agg[4] == 0 and abs(agg[5] - 1) < 1e-9


def test_one_hot_and_label_codes(spark):
    # Category text is made up for the test.
    df = spark.createDataFrame(
        [("a", "Zeta", None), ("b", "alpha", "x"), ("c", None, "x"), ("d", "Zeta", "y")], "k string, c1 string, c2 string"
    )
    oh = {r.k: (r.indicators, r.category_names) for r in one_hot(df, ["c1", "c2"], "k").collect()}
    assert oh["a"][1] == ["c1=Zeta", "c1=alpha", "c2=x", "c2=y"]
    assert oh["a"][0] == [1.0, 0.0, 0.0, 0.0] and oh["c"][0] == [0.0, 0.0, 1.0, 0.0]
    codes = {r.k: (r.c1_code, r.c2_code) for r in label_codes(df, ["c1", "c2"]).collect()}
    assert codes == {"a": (0, None), "b": (1, 0), "c": (None, 0), "d": (0, 1)}


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    tot = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return tot / (len(pos) * len(neg))


def test_roc_auc_with_ties(spark):
    rnd = random.Random(9)
    pairs = [(int(rnd.random() < 0.4), round(rnd.random(), 1)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "label int, score double")
    got = ev.roc_auc(df, "label", "score").first().auc
    assert abs(got - brute_auc(pairs)) < 1e-12


def test_report_from_counts(spark):
    df = spark.createDataFrame([(0, 0)] * 50 + [(0, 1)] * 10 + [(1, 0)] * 5 + [(1, 1)] * 35, "label int, prediction int")
    cm = ev.confusion_matrix(df)
    rep = {r["class"]: r for r in ev.classification_report(cm).collect()}
    assert rep["1"].precision == 35 / 45 and rep["1"].recall == 35 / 40 and rep["1"].support == 40
    assert rep["0"].precision == 50 / 55 and rep["0"].support == 60
    assert abs(rep["accuracy"].f1 - 0.85) < 1e-12 and rep["accuracy"].precision is None
    assert abs(rep["macro avg"].recall - (50 / 60 + 35 / 40) / 2) < 1e-12
    bm = ev.binary_metrics(df).first()
    assert (bm.tn, bm.fp, bm.fn, bm.tp) == (50, 10, 5, 35)


def test_zero_cells_and_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0)] * 4, "label int, prediction int")
    assert sorted(tuple(r) for r in ev.confusion_matrix(df).collect()) == [(0, 0, 4), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
    bm = ev.binary_metrics(df).first()
    assert bm.precision == 0.0 and bm.recall == 0.0 and bm.f1 == 0.0 and bm.accuracy == 1.0


def test_top_fraction_and_regression_metrics(spark):
    df = spark.createDataFrame([(f"c{i:02d}", i / 10.0, i % 2) for i in range(25)], "k string, s double, y int")
    top = sorted(r.k for r in ev.top_fraction(df, "s", "k").collect())
    assert top == ["c23", "c24"]
    small = spark.createDataFrame([(f"c{i}", 0.5, 1) for i in range(9)], "k string, s double, y int")
    assert ev.top_decile_rate(small, "y", "s", "k").first()[0] is None
    reg = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    m = ev.regression_metrics(reg).first()
    assert abs(m.mae - 1.0) < 1e-12 and abs(m.mse - 5 / 3) < 1e-12 and abs(m.r2 - (1 - (5 / 3) / (2 / 3))) < 1e-12
