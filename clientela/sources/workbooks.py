"""Reading spreadsheet workbooks (.xlsx) from a column of file contents.

Every workbook is parsed row by row in the task that holds it, so a sheet is
never in memory as a whole.  The functions take batch tables and streams alike.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: What goes wrong in files that are cut off, damaged, locked or no workbooks.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, NotImplementedError, OSError, RuntimeError, ValueError,
)
#: Sheet rows handed on at once.
ROWS = 10_000


def _name(tag: str) -> str:
    """An element's or attribute's name without its namespace."""
    return tag.rpartition("}")[2]


def _text(element: ElementTree.Element) -> str:
    """The text of a string item: plain, or in runs of different formats; reading aids are left out."""
    runs = [element, *(e for e in element if _name(e.tag) == "r")]
    return "".join(t.text or "" for run in runs for t in run if _name(t.tag) == "t")


def _first_sheet(book: zipfile.ZipFile) -> str:
    """Path of the worksheet whose tab comes first."""
    sheets = (e for e in ElementTree.fromstring(book.read("xl/workbook.xml")).iter() if _name(e.tag) == "sheet")
    wanted = next((v for sheet in sheets for k, v in sheet.attrib.items() if _name(k) == "id"), None)
    for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")):
        if link.get("Id") == wanted:
            return posixpath.normpath(posixpath.join("/xl", link.get("Target", ""))).lstrip("/")
    raise KeyError("the workbook names no sheet")


def _column(reference: str) -> int:
    """Number of the column in a cell reference such as AB12, from 1."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = 26 * number + ord(letter) - 64
    return number


def sheet_rows(content: bytes, empty_text: bool = False) -> Iterator[dict[int, tuple[str, str]]]:
    """Type and text of every cell of the first sheet that has a value, by column number; one dictionary a row.

    Empty text counts as a value only with ``empty_text``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = [_text(e) for e in ElementTree.fromstring(book.read("xl/sharedStrings.xml")) if _name(e.tag) == "si"]
        with book.open(_first_sheet(book)) as sheet:
            table = None
            for event, element in ElementTree.iterparse(sheet, ("start", "end")):
                if event == "start":
                    table = element if _name(element.tag) == "sheetData" else table
                elif _name(element.tag) == "row":
                    cells, at = {}, 0
                    for cell in element:
                        at = _column(cell.get("r", "")) or at + 1
                        kind, parts = cell.get("t", "n"), {_name(e.tag): e for e in cell}
                        value = _text(parts["is"]) if "is" in parts else parts["v"].text if "v" in parts else None
                        if value and kind == "s":
                            value = strings[int(value)]
                        if value or empty_text and value is not None:
                            cells[at] = ("text" if kind in ("s", "str", "inlineStr") else kind, value)
                    yield cells
                    table.clear()


def _as_text(kind: str, value: str) -> str | None:
    return {"1": "TRUE", "0": "FALSE"}.get(value, value) if kind == "b" else None if kind == "e" else value


def _as_number(kind: str, value: str) -> float | None:
    return float(value) if kind == "n" else None


def _as_whole(kind: str, value: str) -> int | None:
    if kind != "n":
        return None
    if value.lstrip("-").isdigit():
        return int(value)
    return int(float(value)) if float(value).is_integer() else None


def _as_truth(kind: str, value: str) -> bool | None:
    return value in ("1", "true") if kind == "b" else None


READERS: dict[type, Callable] = {T.StringType: _as_text, T.DoubleType: _as_number, T.LongType: _as_whole, T.BooleanType: _as_truth}


def _records(content: bytes, schema: T.StructType, empty_text: bool) -> Iterator[list]:
    """The values of ``schema`` in every row below the header that has any value."""
    rows = sheet_rows(content, empty_text)
    places: dict[str, int] = {}
    wanted = {f.name.strip().lower() for f in schema}
    for at, (_, header) in next(rows, {}).items():
        name = header.strip().lower()
        if name in wanted and places.setdefault(name, at) != at:
            raise ValueError(f"two columns are named {name}")
    readers = [(places.get(f.name.strip().lower()), READERS[type(f.dataType)]) for f in schema]
    for cells in rows:
        if cells:
            yield [read(*cells[at]) if at in cells else None for at, read in readers]


def _parse(batches: Iterator[pa.RecordBatch], schema: T.StructType, arrow: pa.Schema, empty_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            content, problem = batch.column("content")[i].as_py() or b"", None
            kept = [c[i] for c, name in zip(batch.columns, batch.schema.names) if name != "content"]
            try:
                for _ in _records(content, schema, empty_text):  # to the end, so that a damaged file gives no rows at all
                    pass
                records = _records(content, schema, empty_text)
            except UNREADABLE as error:
                problem, records = f"{type(error).__name__}: {error}", iter([[None] * len(schema)])
            while rows := list(islice(records, ROWS)):
                columns = [pa.repeat(k, len(rows)) for k in kept] + [list(c) for c in zip(*rows)] + [[problem] * len(rows)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)


def parse_workbooks(files: DataFrame, schema: T.StructType, empty_text: bool = False) -> DataFrame:
    """Rows of the first sheet of every workbook in the binary column ``content``, beside the other columns of ``files``.

    The sheet's first row is the header.  Its names match those of ``schema`` after trimming and ignoring
    case, in any order; unknown columns are left out and missing ones NULL.  Text is kept as stored; blank
    cells are NULL, as are cells of another type than the column's, and empty text unless ``empty_text`` keeps it.  Rows without any
    value are skipped, repeated ones kept.

    The last column, ``problem``, is NULL for these rows.  A file that can't be read as a workbook, or
    that has two columns of a wanted name, gives a single row, which states the problem.
    """
    kept = [f for f in files.schema if f.name != "content"]
    result = T.StructType([*kept, *schema, T.StructField("problem", T.StringType())])
    return files.mapInArrow(partial(_parse, schema=schema, arrow=to_arrow_schema(result), empty_text=empty_text), result)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """Rows of every workbook in ``folder`` and the folders inside it, as ``parse_workbooks`` reads them.

    Empty text is kept, and unreadable files give no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(folder)
    return parse_workbooks(files.select("content"), schema, empty_text=True).where(F.col("problem").isNull()).drop("problem")
