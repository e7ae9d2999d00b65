"""Workbook decoding on small workbooks written by the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

from demandkit.functions import xlsx
from demandkit.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(rows_xml: str, shared: list[str]) -> bytes:
    """A minimal .xlsx made up for the test: one sheet, shared and inline strings."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="Lines" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def sample() -> bytes:
    shared = HEADER + ["United Kingdom", "10002A"]
    head = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEFGH"))
    row2 = ('<c r="A2"><v>536365</v></c><c r="B2"><v>10001</v></c>'
            '<c r="C2" t="inlineStr"><is><t>CAFÉ MUG</t></is></c><c r="D2"><v>6</v></c>'
            '<c r="E2"><v>45266.5</v></c><c r="F2"><v>2.5499999</v></c><c r="G2"><v>17850</v></c>'
            '<c r="H2" t="s"><v>8</v></c>')
    row3 = '<c r="A3"><v>536366</v></c><c r="B3" t="s"><v>9</v></c><c r="H3" t="s"><v>8</v></c>'
    return make_workbook(f'<row r="1">{head}</row><row r="2">{row2}</row><row r="4">{row3}</row>', shared)


def test_decode_cells():
    recs = xlsx.decode(sample())
    assert [r["row_number"] for r in recs] == [2, 4]
    a, b = recs
    assert a["invoice_no"] == "536365" and a["stock_code"] == "10001" and a["description"] == "CAFÉ MUG"
    assert a["quantity"] == 6 and a["customer_id"] == 17850 and a["unit_price"] == Decimal("2.550")
    assert a["invoice_ts"] == dt.datetime(2023, 12, 6, 12, 0)
    assert b["stock_code"] == "10002A" and b["description"] is None and b["quantity"] is None


def test_unreadable_file_is_quarantined(spark):
    # deliberately truncated bytes, made up for the test
    bad = sample()[:200]
    files = spark.createDataFrame([("good.xlsx", bytearray(sample())), ("bad.xlsx", bytearray(bad))],
                                  "path string, content binary")
    rows, quarantine = workbooks.split_decoded(workbooks.decode_workbooks(files, partitions=2))
    assert rows.count() == 2
    assert [r["path"] for r in quarantine.collect()] == ["bad.xlsx"]
