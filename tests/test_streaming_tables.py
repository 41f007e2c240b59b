"""Micro-batch table updates are exactly once, and the product run resumes."""

from __future__ import annotations

from pyspark.sql import functions as F

from clientela.plans import documents, orders, product
from clientela.sources import read_export
from clientela.streaming import documents as doc_stream, order_feed, tables

from .helpers import spark_rows


def test_replayed_epoch_changes_nothing(spark, data_root, scratch_dir):
    raw = read_export(spark, f"{data_root}/odd", "raw_orders")
    first = order_feed.version_rows(raw.where(F.col("receivedAt") < "2025-01-01").withColumn("input_file", F.lit("first")))
    second = order_feed.version_rows(raw.where(F.col("receivedAt") >= "2025-01-01").withColumn("input_file", F.lit("second")))
    root = f"{scratch_dir}/tables"
    write = order_feed.current_orders_writer(root)
    write(first, 0)
    write(second, 1)
    write(second, 1)  # a replay after a failure
    write(first, 0)
    assert tables.last_committed(spark, root) == 1
    got = order_feed.read_current_orders(spark, root)
    want = orders.current_orders(raw)
    assert spark_rows(got, want.columns[:9]) == spark_rows(want.select(*want.columns[:9]), want.columns[:9])
    metrics = order_feed.read_customer_metrics(spark, root)
    want_m = orders.customer_order_metrics(want)
    assert spark_rows(metrics, want_m.columns) == spark_rows(want_m, want_m.columns)


def test_new_checkpoint_loses_and_repeats_nothing(spark, data_root, scratch_dir):
    raw, sent = read_export(spark, f"{data_root}/odd", "raw_orders"), read_export(spark, f"{data_root}/odd", "order_docs")
    parts = [raw.where(F.col("receivedAt") < "2025-01-01"), raw.where(F.col("receivedAt") >= "2025-01-01")]
    bodies = [sent.where(F.col("received_at") < "2025-01-01"), sent.where(F.col("received_at") >= "2025-01-01")]
    for i in range(2):
        parts[i].coalesce(1).write.parquet(f"{scratch_dir}/orders/{i}")
        bodies[i].coalesce(1).write.parquet(f"{scratch_dir}/docs/{i}")
        # Each start has a checkpoint of its own and reads the first files again.
        order_feed.start_current_orders(spark, f"{scratch_dir}/orders/*", f"{scratch_dir}/tables", f"{scratch_dir}/c{i}").awaitTermination()
        doc_stream.start_order_documents(
            spark, f"{scratch_dir}/docs/*", f"{scratch_dir}/doc-tables", f"{scratch_dir}/bad", f"{scratch_dir}/d{i}"
        ).awaitTermination()
    want = orders.current_orders(raw)
    assert spark_rows(order_feed.read_current_orders(spark, f"{scratch_dir}/tables"), want.columns) == spark_rows(want, want.columns)
    flat = documents.run_ingest_order_documents(spark, f"{data_root}/odd")
    assert spark_rows(doc_stream.read_documents(spark, f"{scratch_dir}/doc-tables"), flat.columns) == spark_rows(flat, flat.columns)
    bad = documents.run_order_document_quarantine(spark, f"{data_root}/odd")
    assert spark_rows(doc_stream.read_quarantine(spark, f"{scratch_dir}/bad"), bad.columns) == spark_rows(bad, bad.columns)


def test_product_run_resumes(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    root = f"{scratch_dir}/product"
    first = product.customer_product(spark, folder, root, num_trees=10)
    cols = first.columns
    a = spark_rows(first, cols)
    # A second run finds every stage complete and reads the written tables.
    again = product.customer_product(spark, folder, root, num_trees=10)
    assert spark_rows(again, cols) == a
    assert len(a) == spark.read.parquet(f"{root}/features").count()


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, data_root, scratch_dir):
    raw = read_export(spark, f"{data_root}/odd", "raw_orders")
    write = order_feed.current_orders_writer(scratch_dir, buckets=8)
    write(order_feed.version_rows(raw.withColumn("input_file", F.lit("all"))), 0)
    # The largest order of a customer is replaced by a later version of another customer without an amount.
    row = orders.current_orders(raw).where("customer_id is not null").orderBy(F.desc("order_amount")).first()
    newer = raw.where(F.col("id") == row["order_id"]).limit(1).withColumns({
        "customer": F.lit("someone else"), "totalAmount": F.lit(None).cast("string"), "updatedAt": F.lit("2099-01-01T00:00:00Z"),
    })
    write(order_feed.version_rows(newer.withColumn("input_file", F.lit("one"))), 1)
    update = tables.Update(spark, scratch_dir)
    for table in (order_feed.CURRENT_TABLE, order_feed.METRICS_TABLE, order_feed.MONTHLY_TABLE):
        assert sorted(v for (t, _), v in update.parts.items() if t == table) == [0] * 7 + [1]
    want = orders.current_orders(raw.unionByName(newer))
    pairs = [
        (order_feed.read_current_orders(spark, scratch_dir), want),
        (order_feed.read_customer_metrics(spark, scratch_dir), orders.customer_order_metrics(want)),
        (order_feed.read_monthly_revenue(spark, scratch_dir), orders.monthly_revenue(want)),
    ]
    for got, batch_job in pairs:
        assert got.dtypes == batch_job.dtypes
        assert spark_rows(got, batch_job.columns) == spark_rows(batch_job, batch_job.columns)


def test_a_batch_is_parsed_once(spark, data_root, scratch_dir):
    raw = read_export(spark, f"{data_root}/odd", "raw_orders").withColumn("input_file", F.lit("all")).coalesce(1)
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            parsed.add(rows.num_rows)
            yield rows

    versions = order_feed.version_rows(raw)
    order_feed.current_orders_writer(scratch_dir)(versions.mapInArrow(counted, versions.schema), 0)
    assert parsed.value == versions.count()
