"""Streaming ingest of landed order documents.

Each micro-batch parses its bodies under the order schema, writes the
malformed ones to the quarantine (one folder per table version, rewritten if
its batch is replayed before the commit) and merges the well-formed ones into the per-id document
state: the latest ``updatedAt`` wins, then the earliest landing, and the
delivery count adds up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.versions import merge_latest
from ..plans import documents as docs
from ..sources import schemas
from . import tables

DOCS_TABLE = "order_documents"
_ORDER = ["_updated", "_earliness"]
_PAYLOAD = ["received_at", "source_file", "doc"]


def document_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ORDER_DOCS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing)


def _reduced(parsed: DataFrame) -> DataFrame:
    good = parsed.where(F.col("well_formed")).select(
        F.col("doc.id").alias("order_id"),
        docs.parse_iso_instant(F.col("doc.updatedAt")).alias("_updated"),
        F.timestamp_diff("MICROSECOND", F.col("received_at"), F.lit(docs.FAR_FUTURE).cast("timestamp_ntz")).alias("_earliness"),
        "received_at", "source_file", "doc",
    )
    return docs.latest_per_key(good, "order_id", _ORDER, [*_ORDER, *_PAYLOAD], count_as="deliveries")


def _merged(stored: DataFrame | None, reduced: DataFrame) -> DataFrame:
    new = reduced if stored is None else merge_latest(stored, reduced, "order_id", _ORDER, _PAYLOAD, count_col="deliveries")
    return new.select("order_id", *_ORDER, *_PAYLOAD, "deliveries")


def start_order_documents(spark: SparkSession, landing: str, output_root: str, quarantine_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Run the document ingest stream; returns the query."""
    stream = document_stream(spark, landing, max_files_per_trigger).withColumn("input_file", F.col("_metadata.file_path"))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        update = tables.Update(batch.sparkSession, output_root)
        batch = update.not_yet_held(batch)
        if batch.isEmpty():
            return
        parsed = docs.parse_documents(batch).persist()
        try:
            docs.quarantine(parsed).write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/epoch={update.version:012d}")
            update.merge(DOCS_TABLE, _reduced(parsed), "order_id", _merged)
            update.hold_files(parsed)
            update.commit()
        finally:
            parsed.unpersist()

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_documents(spark: SparkSession, output_root: str) -> DataFrame | None:
    """The ingested documents in the flat form of the batch ingest."""
    chosen = tables.read_table(spark, output_root, DOCS_TABLE)
    return None if chosen is None else docs.document_table(chosen)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(schemas.ORDER_DOCS).parquet(quarantine_path).select("received_at", "source_file", "body")
