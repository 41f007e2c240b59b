"""Workbook landing: tables written as .xlsx files read back exactly."""

from __future__ import annotations

import os
import zipfile
from xml.sax.saxutils import escape

from clientela.plans import customers
from clientela.sources import parse_workbooks, read_workbooks, schemas

from .helpers import spark_rows

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, header: list[str], rows: list[tuple], sheet_name: str = "Plan1") -> None:
    """A minimal workbook: shared strings for text, numbers and booleans inline."""
    strings, index = [], {}

    def sid(text):
        if text not in index:
            index[text] = len(strings)
            strings.append(text)
        return index[text]

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, bool):
            return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="s"><v>{sid(v)}</v></c>'

    xml_rows = []
    for r, values in enumerate([tuple(header)] + list(rows), start=1):
        cells = "".join(cell(f"{col_letter(c)}{r}", v) for c, v in enumerate(values))
        xml_rows.append(f'<row r="{r}">{cells}</row>')
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sst = "".join(f'<si><t xml:space="preserve">{escape(t)}</t></si>' for t in strings)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{sst}</sst>')


def test_sheet_round_trip(spark, data_root, scratch_dir):
    src = spark.read.parquet(f"{data_root}/odd/customer_sheet.parquet")
    rows = [tuple(r) for r in src.collect()]
    header = [" ID", "Neighborhood", "channel ", "favorite_item", "loyalty_points", "opt_in", "notes"]
    os.makedirs(f"{scratch_dir}/landing/sub", exist_ok=True)
    half = len(rows) // 2
    write_xlsx(f"{scratch_dir}/landing/part1.xlsx", header, rows[:half])
    write_xlsx(f"{scratch_dir}/landing/sub/part2.xlsx", header, rows[half:])
    with open(f"{scratch_dir}/landing/not_a_workbook.xlsx", "wb") as f:
        f.write(b"made-up broken file for the test")
    got = read_workbooks(spark, f"{scratch_dir}/landing", schemas.CUSTOMER_SHEET)
    assert spark_rows(got, src.columns) == spark_rows(src, src.columns)
    sheet = customers.load_enrichment_sheet(got)
    assert sheet.columns[0] == "customer_id" and sheet.count() == len(rows)


def test_untidy_and_broken_workbooks(spark, scratch_dir):
    # Made-up workbooks: a column of their own, two of the same name, one of a wanted name twice, and files cut off.
    rows = [("c1", "note", 7, True, "x"), (None, None, None, None, None), (" c1 ", "", "7", "TRUE", None)]
    headers = {
        "own": ["ID ", "Notes", "loyalty_points", "OPT_IN", "mine"], "unknown": ["id", "notes", "loyalty_points", "mine", "Mine "],
        "twice": ["id", "notes", "Notes ", "opt_in", "x"],
    }
    files = []
    for name, header in headers.items():
        write_xlsx(f"{scratch_dir}/{name}.xlsx", header, rows)
        with open(f"{scratch_dir}/{name}.xlsx", "rb") as f:
            files.append((name, f.read()))
    files += [("cut", files[0][1][:-30]), ("empty", b""), ("missing", None), ("zip", files[0][1][:200] + b"\0" * 9 + files[0][1][209:])]
    table = spark.createDataFrame(files, "name string, content binary")
    found = parse_workbooks(table, schemas.CUSTOMER_SHEET).collect()
    good = {(r.name, r.id, r.notes, r.loyalty_points, r.opt_in) for r in found if r.problem is None}
    assert good == {
        ("own", "c1", "note", 7, True), ("own", " c1 ", None, None, None), ("unknown", "c1", "note", 7, None), ("unknown", " c1 ", None, None, None),
    }
    assert {r.name for r in found if r.problem} == {"twice", "cut", "empty", "missing", "zip"}
    assert len(found) == 9
