"""Order reports on hand-worked rows, splits of computed features, and reuse of earlier results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clientela.operators import models
from clientela.operators.preparation import stratified_split
from clientela.plans import orders, tracks
from clientela.session import input_state


def current(spark, rows):
    return spark.createDataFrame(
        [(f"o{i}", *r) for i, r in enumerate(rows)],
        "order_id string, customer_id string, status string, order_date timestamp_ntz, channel string, order_amount double, store_id string",
    )


def test_store_channel_mix(spark):
    table = current(spark, [
        ("c", "CANCELED", None, " whatsapp", 10.0, "s"), ("c", "CONCLUDED", None, "WHATSAPP\t", None, "s"),
        (None, "CONCLUDED", None, " ", 5.0, "s"), ("c", "CONCLUDED", None, None, None, "s"), ("c", "PLACED", None, "PHONE", 1.0, "unknown"),
    ])
    stores = spark.createDataFrame([("s", "Loja")], "store_id string, name string")
    got = {tuple(r) for r in orders.store_channel_mix(table, stores).collect()}
    assert got == {("s", "Loja", "WHATSAPP", 2, 10.0, 0.5, 0.5), ("s", "Loja", None, 2, 5.0, 0.0, 0.5)}


def test_cohort_retention_lists_empty_months(spark):
    def order(customer, month):
        return (customer, "PLACED", dt.datetime(2024, month, 31 if month in (1, 3) else 2), "X", 1.0, "s")

    table = current(spark, [order("a", 1), order("a", 3), order("a", 3), order("b", 1), order("c", 2), order(None, 4)])
    got = sorted(tuple(r) for r in orders.cohort_retention(table).collect())
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    assert got == [(jan, feb, 2, 0, 0.0), (jan, mar, 2, 1, 0.5), (feb, mar, 1, 0, 0.0)]


def test_stacked_vectors(spark):
    sums = spark.createDataFrame([("infra", 9, 4, 5), ("mobile", 0, 0, 0)], "track string, applicants bigint, passed bigint, failed bigint")
    got = {tuple(r) for r in tracks.stacked_vectors(sums).collect()}
    assert got == {(v, t, n) for t, ns in (("infra", (9, 4, 5)), ("mobile", (0, 0, 0))) for v, n in zip(("total", "passed", "failed"), ns)}


def test_split_ignores_the_last_digits_of_sums(spark):
    table = spark.range(200).select(F.col("id").alias("key"), (F.col("id") % 2).alias("label"), F.array(F.col("id") / 7).alias("features"))
    noisy = table.withColumn("features", F.transform("features", lambda x: x * (1 + 1e-15)))
    a, b = ({(r.key, r.split) for r in stratified_split(t, "label", "key").collect()} for t in (table, noisy.repartition(9)))
    assert a == b


def test_landed_files_change_the_place_of_results(spark, scratch_dir):
    spark.range(5).write.parquet(f"{scratch_dir}/in/t.parquet")
    before, place = input_state(spark, f"{scratch_dir}/in"), models.model_path(spark, "m", f"{scratch_dir}/in|3")
    assert models.model_path(spark, "m", f"{scratch_dir}/in|3") == place
    spark.range(1).write.mode("append").parquet(f"{scratch_dir}/in/t.parquet")
    assert input_state(spark, f"{scratch_dir}/in") != before
    assert models.model_path(spark, "m", f"{scratch_dir}/in|3") != place
