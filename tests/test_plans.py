"""Plan properties that matter at scale, and results that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from clientela.plans import customers, orders
from clientela.sources import read_export

from .helpers import spark_rows


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_reads_only_used_columns(spark, data_root):
    plan = executed(orders.run_clean_order_feed(spark, f"{data_root}/sf0.001"))
    schema_line = next(line for line in plan.split("\n") if "ReadSchema" in line)
    assert "extraInfo" not in schema_line and "displayId" not in schema_line
    assert "createdAt" in schema_line and "totalAmount" in schema_line


def test_filters_reach_the_scan(spark, data_root):
    raw = read_export(spark, f"{data_root}/sf0.001", "raw_orders").where(F.col("status") == "CANCELED")
    plan = executed(orders.clean_order_feed(raw))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,CANCELED)" in plan


def test_metrics_independent_of_partitioning(spark, data_root):
    raw = read_export(spark, f"{data_root}/odd", "raw_orders")
    a = orders.customer_order_metrics(orders.current_orders(raw))
    b = orders.customer_order_metrics(orders.current_orders(raw.repartition(5, "customer")))
    assert spark_rows(a, a.columns) == spark_rows(b, a.columns)


def test_rfm_scores_independent_of_partitioning(spark, data_root):
    folder = f"{data_root}/odd"
    training = customers.load_training_set(spark, folder)
    a = customers.rfm_scores(customers.rfm_base(training)).select("customer_id", "recency_score", "frequency_score", "monetary_score")
    b = customers.rfm_scores(customers.rfm_base(training.repartition(3))).select(*a.columns)
    assert spark_rows(a, a.columns) == spark_rows(b, a.columns)
