"""Keyed tables updated by micro-batches, each of which rewrites only the parts it touches.

The rows of a table are spread over a fixed number of buckets by a hash of their key.
An update merges a batch into the buckets that hold its keys and writes these to
``<root>/<table>/stored_version=<version>/stored_bucket=<bucket>``; the other buckets stay where
they are.  A commit log (``<root>/_commits``) then records in one step where every bucket
of every table is, so readers see all changes of an update or none.  An update that failed before its commit is
written again in place.

Streams also store which input files their tables already hold.  Rows of those
files are left out of later batches, so every file counts once, even when a
batch is replayed or a stream starts again with a new checkpoint.

Replaced buckets are never removed by the jobs; retention is an operational task.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import reliable_checkpoint

#: Buckets of a new table.  One task rewrites a bucket, so large tables need more.
BUCKETS = 32
BUCKET, VERSION = "stored_bucket", "stored_version"
INPUT_FILES = "input_files"
_COMMITS = "_commits"
_LOG_SCHEMA = "version bigint, buckets int, parts array<struct<table: string, bucket: int, version: bigint>>"


def _listed(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def _last_commit(spark: SparkSession, root: str):
    log = f"{root.rstrip('/')}/{_COMMITS}"
    return spark.read.schema(_LOG_SCHEMA).json(log).orderBy(F.desc("version")).first() if _listed(spark, log) else None


def last_committed(spark: SparkSession, root: str) -> int | None:
    """The latest committed version under ``root``, or None before the first commit."""
    last = _last_commit(spark, root)
    return last and last["version"]


class Update:
    """One change of the tables under ``root``, seen by readers once it is committed."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        last = _last_commit(spark, root)
        self.spark, self.root = spark, root.rstrip("/")
        self.version = last["version"] + 1 if last else 0
        self.buckets = last["buckets"] if last else buckets
        self.parts = {(p["table"], p["bucket"]): p["version"] for p in last["parts"]} if last else {}

    def read(self, table: str, buckets: Collection[int] | None = None) -> DataFrame | None:
        """The rows of ``table`` with their bucket, from some buckets or all; None if they have no rows."""
        places = sorted((v, b) for (t, b), v in self.parts.items() if t == table and (buckets is None or b in buckets))
        if not places:
            return None
        folder = f"{self.root}/{table}"
        rows = self.spark.read.option("basePath", folder).parquet(*[f"{folder}/{VERSION}={v}/{BUCKET}={b}" for v, b in places])
        return rows.drop(VERSION)

    def merge(self, table: str, batch: DataFrame, key: str, merged: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets that hold keys of ``batch`` by ``merged(their rows, batch)``; returns these buckets.

        ``merged`` gets None for rows if there are none yet.
        """
        bucket = F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")
        batch = reliable_checkpoint(batch)
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # at most one row for each bucket
        stored = self.read(table, touched)
        self.replace(table, merged(None if stored is None else stored.drop(BUCKET), batch).withColumn(BUCKET, bucket), touched)
        return touched

    def replace(self, table: str, rows: DataFrame, buckets: Collection[int]) -> None:
        """Write ``rows`` (with their bucket) in place of all rows of ``buckets``."""
        if not buckets:
            return
        path = f"{self.root}/{table}/{VERSION}={self.version}"
        rows.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        written = {int(name.partition("=")[2]) for name in _listed(self.spark, path) if name.startswith(f"{BUCKET}=")}
        self.parts = {place: v for place, v in self.parts.items() if place[0] != table or place[1] not in buckets}
        self.parts |= {(table, b): self.version for b in written}

    def not_yet_held(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` whose ``input_file`` the tables don't hold."""
        held = self.read(INPUT_FILES)
        return batch if held is None else batch.join(held.drop(BUCKET), "input_file", "left_anti")

    def hold_files(self, batch: DataFrame) -> None:
        """Record the input files of ``batch`` as held."""
        self.merge(
            INPUT_FILES, batch.select("input_file").distinct(), "input_file",
            lambda held, new: new if held is None else held.unionByName(new).distinct(),
        )

    def commit(self) -> None:
        """Show the update to readers."""
        parts = [(table, bucket, version) for (table, bucket), version in sorted(self.parts.items())]
        log = self.spark.createDataFrame([(self.version, self.buckets, parts)], _LOG_SCHEMA)
        log.coalesce(1).write.mode("append").json(f"{self.root}/{_COMMITS}")


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The committed rows of ``table``, or None if it has none."""
    rows = Update(spark, root).read(table)
    return None if rows is None else rows.drop(BUCKET)
