"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from clientela.plans import orders


def test_amount_quantiles_rank_bound(spark, data_root):
    cur = orders.load_current_orders(spark, f"{data_root}/sf0.01", extra=("store_id",))
    got = orders.approx_order_amount_quantiles(cur).collect()
    values = defaultdict(list)
    for r in cur.where(F.col("order_amount").isNotNull() & F.col("store_id").isNotNull()).collect():
        values[r.store_id].append(r.order_amount)
    by_store = defaultdict(list)
    for r in got:
        vs = sorted(values[r.store_id])
        n = len(vs)
        assert r.amount in vs
        lo = sum(v < r.amount for v in vs)
        hi = sum(v <= r.amount for v in vs)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n + 1
        by_store[r.store_id].append((r.p, r.amount))
    for pairs in by_store.values():
        amounts = [a for _, a in sorted(pairs)]
        assert amounts == sorted(amounts)


def test_distinct_customers_within_five_percent(spark, data_root):
    cur = orders.load_current_orders(spark, f"{data_root}/sf0.01")
    approx = {r.month: r.customers for r in orders.approx_distinct_customers_by_month(cur).collect()}
    exact = {
        r.month: r.n
        for r in orders.real_orders(cur).where(F.col("order_date").isNotNull())
        .groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
