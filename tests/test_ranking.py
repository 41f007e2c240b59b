"""Global ranking and quantile bins against brute-force statements, on skewed input."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clientela.operators.ranking import (
    global_positions,
    quantile_bin_positions,
    quantile_bin_values,
    rank_average,
)


def skewed_rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of all rows share one value; the rest are spread out with ties.
        v = 1 if i % 3 == 0 else rnd.randint(0, 200)
        rows.append((f"k{i:05d}", v, rnd.random()))
    return rows


def test_global_positions_match_sorted_order(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "key string, v int, x double").repartition(7)
    got = global_positions(df, ["v", "key"], out="pos").select("key", "pos").collect()
    expected = {k: i + 1 for i, (k, _, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.key: r.pos for r in got} == expected


def test_global_positions_spread_a_hot_value(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "key string, v int, x double")
    ranged = df.repartitionByRange(8, "v", "key").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in ranged) < len(rows) / 3


def qcut_positions(n, q=5):
    """Bin of position r among n rows as pandas' quantile cut of the ranks does it."""
    if n == 1:
        return [0]
    ranks = pd.Series(np.arange(1, n + 1))
    return pd.qcut(ranks, q, labels=False, duplicates="drop").tolist()


def test_quantile_bin_positions_match_qcut(spark):
    cases = [(n, r) for n in range(1, 60) for r in range(1, n + 1)] + [(3001, r) for r in range(1, 3002, 37)]
    df = spark.createDataFrame(cases, "n long, r long")
    got = {(row.n, row.r): row.b for row in df.select("n", "r", quantile_bin_positions("r", "n").alias("b")).collect()}
    for n in sorted({c[0] for c in cases}):
        exp = qcut_positions(n)
        for (nn, r), b in got.items():
            if nn == n:
                assert b == exp[r - 1], (n, r)


def test_seven_rows_example(spark):
    df = spark.createDataFrame([(7, r) for r in range(1, 8)], "n long, r long")
    assert [x.b for x in df.select(quantile_bin_positions("r", "n").alias("b")).orderBy("r").collect()] == [0, 0, 1, 2, 3, 4, 4]


def test_quantile_bin_values_match_qcut(spark):
    rnd = random.Random(11)
    for trial in range(6):
        vals = [rnd.choice([0, 1, 1, 2, 5, 9999, rnd.randint(0, 40)]) for _ in range(rnd.randint(1, 80))]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v long")
        got = [r.b for r in quantile_bin_values(df, "v", "b").orderBy("i").collect()]
        s = pd.Series(vals, dtype=float)
        if s.nunique() == 1:
            exp = [0] * len(vals)
        else:
            edges = np.unique(np.round(np.quantile(s, np.linspace(0, 1, 6)), 9))
            exp = [int(np.sum(edges[1:-1] < v)) for v in vals]
        assert got == exp, trial


def test_rank_average_matches_pandas(spark):
    rnd = random.Random(5)
    vals = [rnd.choice([0.1, 0.5, 0.5, 0.9, None, rnd.random()]) for _ in range(500)]
    df = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(vals)], "c string, p double").repartition(5)
    got = {r.c: r.rank for r in rank_average(df, "p").collect()}
    exp = pd.Series(vals, dtype=float).rank(method="average", ascending=False)
    for i, e in enumerate(exp):
        g = got[f"c{i}"]
        assert (g is None and np.isnan(e)) or abs(g - e) < 1e-9
