"""Helpers shared by the text operators: staging, row keys, bounded broadcasts, small text blocks."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ..session import checkpoint_dir

#: Rows of two or three numbers each that may be sent to every executor (about 64 MB in memory).
BROADCAST_ROWS = 1_000_000
#: Size of a table of longer rows that may be sent to every executor.
BROADCAST_BYTES = 64 << 20


def new_folder(spark, name: str) -> str:
    """A path of its own inside the shared checkpoint folder; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str = "stage", compression: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Used where a result is read more than once: later reads need neither the
    earlier work nor the executors that did it, and read only the columns they use.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark, path: str) -> None:
    """Delete a folder that ``new_folder`` named and this run wrote, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table for broadcasting if it has at most ``limit`` rows; else Spark shuffles the join."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def is_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of a staged table, written as text, take at most ``limit`` bytes."""
    return (df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= limit


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add two 64-bit hashes of doc_id and text, equal only for rows equal in both, and never NULL.

    Also returns the column's name, which is none of the table's own.
    """
    name = "_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, row_key()), name


def row_key() -> Column:
    return F.struct(
        F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit("second"), "text", "doc_id").alias("b")
    )


def drop_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in the staged table ``keys`` (column ``_key``); columns unchanged."""
    keyed, name = with_row_key(docs)
    return keyed.join(bounded_broadcast(keys.withColumnRenamed("_key", name)), name, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts take about ``limit`` bytes, so memory stays bounded.

    A text is never cut: one longer than ``limit`` makes a run of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        run = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; NULL counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def ddl(df: DataFrame, *columns: str) -> str:
    """The schema text of some columns of ``df``."""
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
