"""Cutting large text files into records, so that several tasks read one file.

Spark reads a file in byte ranges and cuts them at an end mark: a line break in
CSV, a closing brace in JSON.  A mark inside quotes ends no record, and whether a range
starts inside quotes depends on all ranges before it.  So the quotes of every range are counted
first, and whether their number is odd is carried forward from range to range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import reliable_checkpoint

RANGE = ["file", "start", "length"]
_NAMES = ["file", "start", "head", "opened", "unfinished", "record"]
_KINDS = [pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.bool_(), pa.string()]
_PIECES = "file string, start bigint, head string, opened boolean, unfinished boolean, record string"


def _join_pieces(batches: Iterator[pa.RecordBatch], end: str) -> Iterator[pa.RecordBatch]:
    """Join the pieces of each range up to those that end a record; the header of a file is left out.

    ``opened`` marks a record that began in an earlier range, ``unfinished`` one that goes on in a later one.
    """
    at: tuple | None = None
    held: list[str] = []
    head, headed, opened, inside = None, False, False, False

    def rest() -> Iterator[pa.RecordBatch]:
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip((*at, head, opened, True, end.join(held)), _KINDS)], _NAMES)

    for batch in batches:
        if not batch.num_rows:
            continue
        files, starts = (batch.column(c) for c in ("file", "start"))
        places = starts.to_numpy()
        # A new range, or a new file that starts at the same place.
        same = files.dictionary_encode().indices.to_numpy()
        cuts = [0, *(np.flatnonzero((np.diff(places) != 0) | (np.diff(same) != 0)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if at != (key := (files[a].as_py(), int(places[a]))):
                yield from rest()
                at, held, inside, head = key, [], batch.column("inside")[a].as_py(), batch.column("head")[a].as_py()
                opened, headed = inside, head is not None and key[1] == 0
            texts = batch.column("value").slice(a, b - a).to_pylist()
            for i in range(len(texts) if headed else 0):
                # Up to the header there are only empty lines.  Some files end their lines without a line feed.
                if texts[i].strip("\r"):
                    headed, texts[i] = False, texts[i].lstrip("\r").partition("\r")[2]
                    break
                texts[i] = ""
            odd = (np.cumsum(batch.column("quotes").slice(a, b - a).to_numpy()) + inside) % 2
            records, opens, first = [], [], 0
            for last in np.flatnonzero(odd == 0).tolist():
                records.append(end.join([*held, *texts[first : last + 1]]) if held or last > first else texts[last])
                opens.append(opened)
                held, opened, first = [], False, last + 1
            held, inside = held + texts[first:], bool(odd[-1])
            if records:
                n = len(records)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(files[a], n), pa.repeat(starts[a], n), pa.array([head] * n, pa.string()), pa.array(opens), pa.repeat(False, n), pa.array(records)], _NAMES,
                )
    yield from rest()


def cut_records(
    spark: SparkSession, path: str, end: str, quotes: Callable[[Column], Column], header: bool = False
) -> DataFrame:
    """``file``, ``head`` and ``record`` for every part of the text files in ``path`` up to an ``end`` outside quotes.

    ``quotes`` counts the quotes of a text that open or close quoted text.  The end marks themselves are left out.
    With ``header``, the first line of a file that isn't empty is no record, but stands beside each as ``head``.

    The table of ranges has a row for each range that one task reads and is sent to every executor.
    The ranges must be the same in all passes; if they are not, because the session's parallelism
    changed meanwhile, the job fails (``spark.sql.files.minPartitionNum`` keeps them in place).
    """
    meta = F.col("_metadata")
    pieces = spark.read.option("lineSep", end).text(path).select(
        meta["file_path"].alias("file"), meta["file_block_start"].alias("start"), meta["file_block_length"].alias("length"),
        "value", quotes(F.col("value")).cast("bigint").alias("quotes"),
    )
    # One task reads a range in order, so its first piece comes first.
    line = F.substring_index(F.regexp_replace("value", r"\A\r+", ""), "\r", 1)
    head = F.first(F.when((F.col("start") == 0) & (line != ""), line), ignorenulls=True) if header else F.lit(None).cast("string")
    counted = pieces.groupBy(*RANGE).agg(F.sum("quotes").alias("n"), head.alias("head"))
    file = Window.partitionBy("file").orderBy("start")
    odd = F.coalesce(F.sum("n").over(file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 1
    ranges = reliable_checkpoint(counted.select(*RANGE, odd.alias("inside"), F.first("head").over(file).alias("head")))
    known = F.coalesce("inside", F.raise_error(F.lit("the byte ranges changed; set spark.sql.files.minPartitionNum")).cast("boolean"))
    joined = pieces.join(F.broadcast(ranges), RANGE, "left").select("file", "start", known.alias("inside"), "head", "value", "quotes")
    records = joined.mapInArrow(partial(_join_pieces, end=end), _PIECES)
    whole = records.where("not opened and not unfinished").select("file", "head", "record")
    if not ranges.where("inside").limit(1).count():
        return whole
    # At most two parts of a range belong to records of several ranges.  The first part of such a record is not opened.
    parts = records.where("opened or unfinished")
    number = F.sum(F.when(F.col("opened"), 0).otherwise(1)).over(Window.partitionBy("file").orderBy("start", F.col("opened").desc()))
    rejoined = parts.withColumn("number", number).groupBy("file", "head", "number").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "record"))), lambda p: p["record"]), end).alias("record")
    )
    return whole.unionByName(rejoined.select("file", "head", "record"))
