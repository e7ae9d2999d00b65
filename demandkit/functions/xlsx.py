"""Decode the first sheet of one .xlsx workbook into invoice-line records.

Only what an order export needs: shared and inline strings, numbers, and
the header row naming the columns.  Used inside executors, one file at a time.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree as ET

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Header names in the sheet and the output columns they fill.
HEADER_COLUMNS = {
    "InvoiceNo": "invoice_no", "StockCode": "stock_code", "Description": "description",
    "Quantity": "quantity", "InvoiceDate": "invoice_ts", "UnitPrice": "unit_price",
    "CustomerID": "customer_id", "Country": "country",
}
TEXT_COLUMNS = {"invoice_no", "stock_code", "description", "country"}
DAY_SERIAL_ORIGIN = dt.datetime(1899, 12, 30)

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class WorkbookError(Exception):
    """The file is not a readable workbook."""


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    if sheet is None:
        raise WorkbookError("workbook has no sheets")
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise WorkbookError("first sheet has no relationship")


def _number_text(raw: str) -> str:
    x = float(raw)
    if x.is_integer() and abs(x) < 1e21:
        return str(int(x))
    return repr(x)


def _convert(column: str, kind: str, value: str):
    if value is None or value == "":
        return None
    if column in TEXT_COLUMNS:
        return value if kind == "text" else _number_text(value)
    try:
        x = float(value)
    except ValueError:
        return None
    if column in ("quantity", "customer_id"):
        return int(round(x))
    if column == "unit_price":
        return Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    if column == "invoice_ts":
        return DAY_SERIAL_ORIGIN + dt.timedelta(seconds=round(x * 86400))
    return None


def decode(content: bytes) -> list[dict]:
    """Records of the first sheet's data rows, each with its sheet ``row_number``.

    Whatever is wrong with a file ends in a ``WorkbookError``.
    """
    try:
        return _decode(content)
    except WorkbookError:
        raise
    except Exception as exc:
        raise WorkbookError(f"{type(exc).__name__}: {exc}") from exc


def _decode(content: bytes) -> list[dict]:
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    header: dict[int, str] = {}
    records, rnum = [], 0
    for row in sheet.iterfind("m:sheetData/m:row", NS):
        rnum = int(row.get("r", rnum + 1))
        cells = {}
        column = -1
        for c in row.findall("m:c", NS):
            # A cell without a reference follows the one before it.
            ref = _CELL_REF.match(c.get("r", ""))
            column = _col_index(ref.group(1)) if ref else column + 1
            t = c.get("t")
            v = c.find("m:v", NS)
            if t == "s":
                kind, value = "text", shared[int(v.text)] if v is not None and v.text else None
            elif t == "inlineStr":
                is_node = c.find("m:is", NS)
                kind, value = "text", _text(is_node) if is_node is not None else None
            elif t in ("str", "e"):
                kind, value = "text", v.text if v is not None else None
            else:
                kind, value = "number", v.text if v is not None else None
            cells[column] = (kind, value)
        if not header:
            header = {i: HEADER_COLUMNS[val] for i, (_k, val) in cells.items() if val in HEADER_COLUMNS}
            if not header:
                raise WorkbookError("header row not found")
            continue
        rec = {col: None for col in HEADER_COLUMNS.values()}
        for i, (kind, value) in cells.items():
            if i in header:
                rec[header[i]] = _convert(header[i], kind, value)
        rec["row_number"] = rnum
        records.append(rec)
    return records
