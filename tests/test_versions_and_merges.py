"""Current versions: batch merges in any split or order equal the one-shot result."""

from __future__ import annotations

from pyspark.sql import functions as F

from clientela.operators.versions import merge_latest
from clientela.plans import customers as cust
from clientela.plans import orders
from clientela.sources import read_export
from clientela.streaming import order_feed

from .helpers import spark_rows


def test_order_batches_in_any_order(spark, data_root):
    raw = read_export(spark, f"{data_root}/odd", "raw_orders")
    whole = orders.current_orders(raw)
    cut1, cut2 = "2024-09-01", "2025-06-01"
    parts = [
        raw.where(F.col("receivedAt") < cut1),
        raw.where((F.col("receivedAt") >= cut1) & (F.col("receivedAt") < cut2)),
        raw.where(F.col("receivedAt") >= cut2),
    ]
    for order in ([0, 1, 2], [2, 0, 1]):
        state = None
        for i in order:
            state = order_feed.merge_current(state, orders.order_versions(parts[i]).select(
                "order_id", "customer_id", "status", "order_date", "channel", "order_amount", "updated_at", "received_at"))
        assert spark_rows(state, whole.columns) == spark_rows(whole, whole.columns)


def test_customer_batches_and_rerun(spark, data_root):
    raw = read_export(spark, f"{data_root}/odd", "customer_records")
    whole = cust.clean_customer_records(raw)
    late = raw.where(F.col("updatedAt") >= "2025-01-01")
    early = raw.where(F.col("updatedAt") < "2025-01-01")
    state = cust.merge_customer_batch(None, late)
    state = cust.merge_customer_batch(state, early)  # older records arrive after newer ones
    state = cust.merge_customer_batch(state, early)  # the same batch again
    assert spark_rows(state, whole.columns) == spark_rows(whole, whole.columns)


def test_stored_customers_take_batches(spark, data_root, scratch_dir):
    raw = read_export(spark, f"{data_root}/odd", "customer_records")
    late, early = raw.where(F.col("updatedAt") >= "2025-01-01"), raw.where(F.col("updatedAt") < "2025-01-01")
    for batch in (late, early, early):
        stored = cust.merge_into_table(batch, scratch_dir)
    whole = cust.clean_customer_records(raw)
    assert spark_rows(stored, whole.columns) == spark_rows(whole, whole.columns)


def test_merge_latest_sums_counts(spark):
    a = spark.createDataFrame([("x", 1, "old", 2), ("y", 5, "y1", 1)], "k string, t int, v string, n bigint")
    b = spark.createDataFrame([("x", 3, "new", 1)], "k string, t int, v string, n bigint")
    got = sorted(tuple(r) for r in merge_latest(a, b, "k", ["t"], ["v"], "n").collect())
    assert got == [("x", 3, "new", 3), ("y", 5, "y1", 1)]
