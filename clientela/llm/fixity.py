"""WARC archives and the comparison of their replicas.

Every record of a file is hashed; offsets are those in the unpacked file.  Records whose offsets lie in the same 64 KiB are hashed
together in order, those nodes by 4 MiB, and these into a root for each file.  Replicas are
compared from the roots down; only branches that differ are followed to the records.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import staged

END_OF_RECORD = "\r\n\r\n"
#: Offsets are shifted right by so many bits to give the node at each level above the records.
LEVELS = (16, 22, 62)
#: First bytes of a member packed with gzip.
GZIP = b"\x1f\x8b"
RECORD_ID = re.compile(rb"(?i)\r\nWARC-Record-ID:[ \t]*([^\r\n]*)")
LENGTH = re.compile(rb"(?i)\r\nContent-Length:[ \t]*(\d+)")
#: A file name that Spark gives: number, an id of the write, and number within the task.
WRITTEN = r"(^|/)part-(\d+)-[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(-c\d+)?\.[^/]*$"


def warc_records(pages: DataFrame) -> DataFrame:
    """One WARC resource record (``value``) for each page of page_id, url and html; NULLs count as empty."""
    body, url = F.coalesce("html", F.lit("")), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "")
    lines = [
        F.lit("WARC/1.1"), F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url), F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    return pages.select(F.concat(F.concat_ws("\r\n", *lines), F.lit(END_OF_RECORD), body).alias("value"))


def write_archive(pages: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write ``pages`` as gzipped WARC files.  Equal layouts of ``pages`` give files that correspond one to one."""
    warc_records(pages).write.option("lineSep", END_OF_RECORD).option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(path)


def split_records(data: bytes) -> Iterator[tuple[int, int, str | None]]:
    """(offset, length, record id) of the records of a WARC file, which together cover all of it.

    Where a header is damaged, the record is taken to end before the next one that begins after an
    empty line.
    """
    at, end = 0, len(data)
    while at < end:
        head = data.find(b"\r\n\r\n", at)
        size = LENGTH.search(data, at, head) if head >= 0 and data.startswith(b"WARC/", at) else None
        after = head + 4 + int(size[1]) + 4 if size else -1
        if not size or after > end or (after < end and not data.startswith(b"WARC/", after)):
            following = data.find(b"\r\n\r\nWARC/", at)
            after = following + 4 if following >= 0 else end
        name = RECORD_ID.search(data, at, head if head >= 0 else end)
        yield at, after - at, name[1].decode("utf-8", "replace") if name else None
        at = after


def unpacked(data: bytes, step: int = 1 << 12) -> bytes:
    """What can be read of a file that is packed with gzip, in one or more members, or not packed at all.

    A damaged or cut-off member is read up to the last ``step`` packed bytes before the damage, and nothing behind it.
    """
    parts, at = [], 0
    while data.startswith(GZIP, at):
        member = zlib.decompressobj(31)
        while at < len(data) and not member.eof:
            try:
                parts.append(member.decompress(data[at : at + step]))
            except zlib.error:
                return b"".join(parts)
            at = min(at + step, len(data)) - len(member.unused_data)
    return b"".join(parts) if parts else data


def _hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, data in zip(batch.column("path"), batch.column("content")):
            data = unpacked(data.as_py())
            rows = [(o, n, r, hashlib.sha256(data[o : o + n]).hexdigest()) for o, n, r in split_records(data)]
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([path.as_py()] * len(rows), pa.string()), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["file", "node", "length", "record_id", "hash"],
            )


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """``content`` of every file below ``path``, its ``file`` (path inside the folder) and ``part``.

    ``part`` is ``file`` too, but for names that Spark gives when it writes: there it is the folder and the
    numbers only, as the rest differs with each write.  Names that begin with ``_`` or ``.`` mark
    files that are not data, such as ``_SUCCESS``.  A folder without any other file is an error.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString().rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    if files.select("path").isEmpty():
        raise ValueError(f"no archive in {path}")
    inside = F.when(F.startswith("path", F.lit(root)), F.substring("path", F.lit(len(root) + 2), F.length("path"))).otherwise(F.col("path"))
    named = files.select(inside.alias("file"), "content")
    return named.select("file", F.regexp_replace("file", WRITTEN, "$1part-$2$3").alias("part"), "content")


def hash_tree(files: DataFrame) -> list[DataFrame]:
    """The staged levels of the trees of all ``files`` (path, content), records first, roots last.

    Each level has ``file``, ``node`` (offset, or number of the range), ``up`` (the node above) and ``hash``.
    """
    records = files.mapInArrow(_hash_records, "file string, node bigint, length bigint, record_id string, hash string")
    levels, below = [staged(records.withColumn("up", F.shiftright("node", LEVELS[0])), "records")], 0
    for shift, above in zip(LEVELS, (*LEVELS[1:], 63)):
        ordered = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("node", "hash"))), lambda c: c["hash"]), "")
        nodes = levels[-1].groupBy("file", "up").agg(F.sha2(ordered, 256).alias("hash")).withColumnRenamed("up", "node")
        levels.append(staged(nodes.withColumn("up", F.shiftright("node", above - shift)), "nodes"))
    return levels


def _differing(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Nodes that differ or are on one side only, with the columns ``more`` of whichever side has them."""
    a, b = left.alias("a"), right.alias("b")

    def either(c: str) -> Column:
        return F.coalesce(f"a.{c}", f"b.{c}").alias(c)

    joined = a.join(b, (F.col("a.file") == F.col("b.file")) & (F.col("a.node") == F.col("b.node")), "full")
    status = F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "extra").otherwise("differs")
    return joined.where(~F.col("a.hash").eqNullSafe(F.col("b.hash"))).select(either("file"), either("node"), *map(either, more), status.alias("status"))


def audit_replicas(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """The records in which ``replica`` departs from ``original``: file, ``offset``, length, record_id and ``status``.

    ``status`` is ``differs``, ``missing`` (only in the original) or ``extra``.  Equal archives give no rows.
    Files are matched by their path inside the folder, and those that Spark wrote by their number.  Where
    several writes in one folder repeat a number, the whole names are used.

    Damage inside packed files doesn't stop the audit: records that can't be unpacked are ``missing``.
    Repeated records each count by their place; files without any record have no tree.
    """
    sides = [archive_files(spark, path) for path in (original, replica)]
    repeated = any(not side.groupBy("part").count().where("count > 1").isEmpty() for side in sides)
    left, right = (hash_tree(side.select(F.col("file" if repeated else "part").alias("path"), "content")) for side in sides)
    found = _differing(left[-1], right[-1])
    for level in reversed(range(len(LEVELS))):
        branch = found.select("file", F.col("node").alias("up"))
        more = ("length", "record_id") if level == 0 else ()
        found = _differing(*(side[level].join(branch, ["file", "up"], "left_semi") for side in (left, right)), *more)
    return found.withColumnRenamed("node", "offset")
