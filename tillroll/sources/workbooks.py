"""Uploaded spreadsheet workbooks (.xlsx).

Workbooks are read as binary files, one row per file, and decoded inside the
tasks: the first sheet's rows become lines in the same shape as CSV uploads
(``file_name``, ``uploaded_at``, ``line_no``, ``line``), with cells joined by
commas and quoted where needed, so header synonyms, required columns,
defaults and version replacement apply exactly as for CSV uploads.
Workbooks that cannot be decoded (including legacy binary .xls) are listed
with the reason instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.uploads import scan_uploads

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates or times.
_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[ymdhs]", code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMATS or custom.get(fid, False):
            out.add(i)
    return out


def _serial_to_text(value: str) -> str:
    t = _EPOCH + dt.timedelta(days=float(value))
    t = t.replace(microsecond=0) if t.microsecond < 500 else (t + dt.timedelta(seconds=1)).replace(microsecond=0)
    return t.strftime("%Y-%m-%d") if t.time() == dt.time(0) else t.strftime("%Y-%m-%d %H:%M:%S")


def _quote(cell: str) -> str:
    if any(ch in cell for ch in ',"\n\r'):
        return '"' + cell.replace('"', '""') + '"'
    return cell


def first_sheet_rows(content: bytes) -> list[list[str]]:
    """Cell texts of the first sheet, row by row; empty cells are ''."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        dates = _date_styles(z)
        rows = []
        for row in ET.fromstring(z.read(path)).findall("m:sheetData/m:row", _NS):
            cells = {}
            for c in row.findall("m:c", _NS):
                kind, style = c.get("t", "n"), int(c.get("s", "0"))
                v = c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    text = shared[int(v.text)]
                elif kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                elif v is None:
                    text = ""
                elif kind == "b":
                    text = "TRUE" if v.text == "1" else "FALSE"
                elif kind == "n" and style in dates:
                    text = _serial_to_text(v.text)
                else:
                    text = v.text or ""
                cells[_col_index(c.get("r"))] = text
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i, "") for i in range(width)])
        return rows


def workbook_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every workbook under ``path`` in the CSV-upload shape, plus a
    ``decode_error`` column (NULL when the workbook decoded)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xls*").load(path)

    def decode(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for name, modified, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                base = name.rsplit("/", 1)[-1]
                at = pd.Timestamp(modified).tz_localize(None) if pd.Timestamp(modified).tzinfo else pd.Timestamp(modified)
                try:
                    rows = first_sheet_rows(bytes(content))
                except Exception as exc:
                    out.append((base, at, None, None, f"{type(exc).__name__}: {exc}"))
                    continue
                for i, cells in enumerate(rows):
                    out.append((base, at, i, ",".join(_quote(c) for c in cells), None))
            yield pd.DataFrame(out, columns=["file_name", "uploaded_at", "line_no", "line", "decode_error"]).astype(
                {"line_no": "Int32"}
            )

    schema = "file_name string, uploaded_at timestamp_ntz, line_no int, line string, decode_error string"
    return files.select("path", "modificationTime", "content").mapInPandas(decode, schema)


def scan_excel_uploads(lines: DataFrame) -> DataFrame:
    """Conformed sale rows of decoded workbooks, as ``scan_uploads`` gives for
    CSV uploads."""
    return scan_uploads(lines.where(F.col("decode_error").isNull()).drop("decode_error"))
