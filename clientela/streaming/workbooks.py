"""Streaming ingest of the enrichment workbooks as they land.

Each landed file is parsed once and its rows are appended by the file sink,
whose log makes every file count exactly once, also after a stop.  Files that
can't be opened are appended to a list beside the table, in the same step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources import schemas
from ..sources.workbooks import parse_workbooks

_ROWS, _UNREADABLE = "rows", "unreadable"
_FILE = [f for f in schemas.CUSTOMER_SHEET_FILES if f.name != "content"]
_STORED = T.StructType([
    *_FILE, *schemas.CUSTOMER_SHEET, T.StructField("problem", T.StringType()), T.StructField("part", T.StringType()),
])


def start_enrichment_workbooks(spark: SparkSession, landing: str, output: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append the rows of newly landed workbooks to the table in ``output``; returns the running query.

    ``landing`` holds Parquet files with the columns source_file, received_at and content (one
    workbook).  Read the results with :func:`read_enrichment` and :func:`read_unreadable_workbooks`.
    """
    reader = spark.readStream.schema(schemas.CUSTOMER_SHEET_FILES).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = parse_workbooks(reader.load(landing), schemas.CUSTOMER_SHEET)
    parts = rows.withColumn("part", F.when(F.col("problem").isNull(), _ROWS).otherwise(_UNREADABLE))
    writer = parts.writeStream.format("parquet").partitionBy("part").option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start(output)


def read_enrichment(spark: SparkSession, output: str) -> DataFrame:
    """The enrichment table: one row per sheet row, with the file it came from."""
    rows = spark.read.schema(_STORED).parquet(output).where(F.col("part") == _ROWS)
    return rows.withColumnRenamed("id", "customer_id").drop("problem", "part")


def read_unreadable_workbooks(spark: SparkSession, output: str) -> DataFrame:
    """The landed files that could not be read as workbooks, with the problem."""
    found = spark.read.schema(_STORED).parquet(output).where(F.col("part") == _UNREADABLE)
    return found.select(*[f.name for f in _FILE], "problem")
