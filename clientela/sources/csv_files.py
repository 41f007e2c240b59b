"""Reading CSV exports file by file, each by its own separator and header.

Exports of one table can differ in separator, header spelling and column order, so
every file is read by its own header.  Files in a folder are read in byte ranges, so several
tasks share a large one.  Texts that are already in a table are parsed one by one in memory.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from .records import cut_records

#: Records passed on at a time.
BATCH_ROWS = 10_000
#: Fields can hold long notes.
FIELD_CHARACTERS = 1 << 30


def separator(text: str) -> str:
    """';' if the first line of ``text`` holds one, else ','."""
    return ";" if ";" in text.partition("\n")[0] else ","


def header_places(header: list[str]) -> dict[str, int]:
    """The place of each header name, trimmed and in lower case."""
    return {name.strip().lower(): i for i, name in enumerate(header)}


def csv_rows(content: str | None, columns: list[str]) -> Iterator[tuple[str | None, ...]]:
    """The records of a CSV text as tuples in the order of ``columns``; missing columns and empty fields give None.

    The separator is ';' if the first line holds one, else ','.  Header names match
    after trimming and ignoring case.
    """
    text = (content or "").removeprefix("\ufeff")
    csv.field_size_limit(FIELD_CHARACTERS)
    records = csv.reader(io.StringIO(text, newline=""), delimiter=separator(text))
    header = header_places(next(records, []))
    places = [header.get(c.strip().lower(), FIELD_CHARACTERS) for c in columns]
    for record in records:
        if record:
            yield tuple([record[i] or None if i < len(record) else None for i in places])


def parse_csv_files(files: DataFrame, schema: T.StructType, content: str = "content") -> DataFrame:
    """One row per record of every file in ``files``, with the other columns of ``files`` before those of ``schema``.

    Texts stay as written.  Values that don't fit a column's type give NULL.
    """
    kept = [f for f in files.schema.fields if f.name != content]
    names = [f.name for f in schema.fields]
    parsed = T.StructType(kept + [T.StructField(f"csv_{n}", T.StringType()) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = csv_rows(batch.column(content)[i].as_py(), names)
                while block := list(islice(rows, BATCH_ROWS)):
                    own = [pa.repeat(batch.column(f.name)[i], len(block)) for f in kept]
                    texts = [pa.array(values, pa.string()) for values in zip(*block)]
                    yield pa.RecordBatch.from_arrays(own + texts, parsed.names)

    rows = files.select(*[f.name for f in kept], content).mapInArrow(parse, parsed)
    typed = [F.col(f"csv_{f.name}").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    return rows.select(*[f.name for f in kept], *typed)


def _fields(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The fields of records that stand beside the first line of their file."""
    names = [f"csv_{c}" for c in columns]
    for batch in batches:
        heads, records = batch.column("head").to_pylist(), batch.column("record").to_pylist()
        rows: list[tuple] = []
        for head, group in groupby(zip(heads, records), key=itemgetter(0)):
            # The header is repeated, so that the records read like a file of their own.
            rows += csv_rows("\n".join([head, *(record for _, record in group)]), columns)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()) for values in zip(*rows)], names)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of CSV files under ``schema``, whatever their separators, header spellings and column orders.

    Values are as ``parse_csv_files`` gives them.  Fields that hold quotes must be quoted, as exports write
    them, and header names have no line breaks.  Packed files and those without line feeds are read by one task each.
    """
    columns = [f.name for f in schema.fields]
    records = cut_records(spark, path, "\n", lambda text: F.regexp_count(text, F.lit('"')), header=True)
    rows = records.mapInArrow(partial(_fields, columns=columns), ", ".join(f"`csv_{c}` string" for c in columns))
    return rows.select(*[F.col(f"csv_{f.name}").try_cast(f.dataType).alias(f.name) for f in schema.fields])
