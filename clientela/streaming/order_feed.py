"""Streaming jobs over the order feed landing folder.

* :func:`start_clean_order_feed` - stateless clean rows appended to a Parquet
  table by the file sink, which is exactly once through its own log.
* :func:`start_current_orders` - keeps the current version of every order and,
  from it, the per-customer metrics and the monthly revenue, all updated
  together per micro-batch (see :mod:`clientela.streaming.tables`).

A batch rewrites only the buckets of orders that it touches.  The reports are kept as
partial sums for each bucket, which are worked out again for the same buckets and added up
when a report is read.  So a replaced version or a changed customer is never counted, sums
don't drift, and neither updates nor reports read all orders.

Late rows and later versions are merged whenever they arrive; no row is
dropped for lateness, so results after all rows have landed equal the batch
jobs over the whole feed.  Progress is kept in the streaming checkpoint; the
current-orders state lives under ``<checkpoint>/state``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import month_start
from ..operators.versions import merge_latest
from ..plans import orders as order_jobs
from ..sources import schemas
from . import tables

CURRENT_TABLE = "current_orders"
METRICS_TABLE = "customer_order_metrics"
MONTHLY_TABLE = "monthly_revenue"

_STATE_ORDER = ["updated_at", "received_at"]
_STATE_PAYLOAD = ["customer_id", "status", "order_date", "channel", "order_amount"]


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The landing folder as a stream under the raw order schema, oldest files first."""
    reader = spark.readStream.schema(schemas.RAW_ORDERS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(landing)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True) if available_now else writer


def start_clean_order_feed(spark: SparkSession, landing: str, output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           processing_time: str | None = None):
    """Append clean order rows (with ``received_at``) to ``output``; returns the running query."""
    raw = feed_stream(spark, landing, max_files_per_trigger)
    v = order_jobs.order_versions(raw)
    clean = v.where(F.col("customer_id").isNotNull()).select(*order_jobs.CLEAN_COLUMNS, "received_at")
    w = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, available_now, processing_time).start(output)


def reduce_batch(versions: DataFrame) -> DataFrame:
    """One row per order id of a batch: its latest version and the batch's row count."""
    cur = order_jobs.latest_per_key(
        versions, "order_id", _STATE_ORDER, [*_STATE_PAYLOAD, *_STATE_ORDER], count_as="version_count"
    )
    return cur


def merge_reduced(state: DataFrame | None, reduced: DataFrame) -> DataFrame:
    """Merge a batch with one row per order into the current orders."""
    if state is None:
        return reduced.select(*order_jobs.CURRENT_COLUMNS)
    merged = merge_latest(state, reduced, "order_id", _STATE_ORDER, _STATE_PAYLOAD, count_col="version_count")
    return merged.select(*order_jobs.CURRENT_COLUMNS)


def merge_current(state: DataFrame | None, batch_versions: DataFrame) -> DataFrame:
    """Merge a batch of raw versions into the current-orders state."""
    return merge_reduced(state, reduce_batch(batch_versions))


def customer_parts(stored: DataFrame) -> DataFrame:
    """Order count, amounts and latest order date of each bucket and customer."""
    return order_jobs.real_orders(stored).groupBy(tables.BUCKET, "customer_id").agg(
        F.count("order_id").alias("orders"), F.sum("order_amount").alias("spent"),
        F.count("order_amount").alias("amounts"), F.max("order_date").alias("latest"),
    )


def monthly_parts(stored: DataFrame) -> DataFrame:
    """Order count and revenue of each bucket and month."""
    dated = order_jobs.real_orders(stored).where(F.col("order_date").isNotNull())
    return dated.groupBy(tables.BUCKET, month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("revenue")
    )


def current_orders_writer(output_root: str, with_reports: bool = True, buckets: int = tables.BUCKETS):
    """The micro-batch function that merges a batch of order versions into the tables under ``output_root``.

    Takes ``(batch, epoch_id)``; the rows name their ``input_file``.  Files that the tables
    already hold are skipped, so a replayed batch or a new stream changes nothing.
    ``buckets`` counts for new tables only.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        update = tables.Update(batch.sparkSession, output_root, buckets)
        batch = update.not_yet_held(batch).persist()  # reading a batch again would parse it again
        try:
            if batch.isEmpty():
                return
            touched = update.merge(CURRENT_TABLE, reduce_batch(batch), "order_id", merge_reduced)
            if with_reports:
                stored = update.read(CURRENT_TABLE, touched)
                update.replace(METRICS_TABLE, customer_parts(stored), touched)
                update.replace(MONTHLY_TABLE, monthly_parts(stored), touched)
            update.hold_files(batch)
            update.commit()
        finally:
            batch.unpersist()

    return apply


def version_rows(raw: DataFrame) -> DataFrame:
    """The order-version fields the current-orders state keeps, from raw feed rows with their ``input_file``."""
    return order_jobs.order_versions(raw, ("input_file",)).select("order_id", *_STATE_PAYLOAD, *_STATE_ORDER, "input_file")


def start_current_orders(spark: SparkSession, landing: str, output_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str | None = None, with_reports: bool = True):
    """Maintain current orders (and metrics and monthly revenue) under ``output_root``; returns the query.

    Read the results with :func:`read_current_orders`, :func:`read_customer_metrics`
    and :func:`read_monthly_revenue`.
    """
    raw = feed_stream(spark, landing, max_files_per_trigger)
    versions = version_rows(raw.withColumn("input_file", F.col("_metadata.file_path")))
    w = versions.writeStream.foreachBatch(current_orders_writer(output_root, with_reports)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(w, available_now, processing_time).start()


def read_current_orders(spark: SparkSession, output_root: str) -> DataFrame | None:
    return tables.read_table(spark, output_root, CURRENT_TABLE)


def read_customer_metrics(spark: SparkSession, output_root: str) -> DataFrame | None:
    """The metrics of every customer, as the batch job gives them."""
    parts = tables.read_table(spark, output_root, METRICS_TABLE)
    return parts and parts.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"), F.coalesce(F.sum("spent"), F.lit(0.0)).alias("total_spent"),
        F.try_divide(F.sum("spent"), F.sum("amounts")).alias("avg_order_value"), F.max("latest").alias("last_order_date"),
    )


def read_monthly_revenue(spark: SparkSession, output_root: str) -> DataFrame | None:
    """The gap-free monthly revenue, as the batch job gives it."""
    parts = tables.read_table(spark, output_root, MONTHLY_TABLE)
    return parts and order_jobs.fill_month_gaps(
        parts.groupBy("month").agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")),
        "month", {"orders": 0, "revenue": 0.0},
    )
