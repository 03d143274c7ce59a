"""Reading uploaded `.xlsx` workbooks into the upload tables.

A folder of workbooks is read with Spark's `binaryFile` source; each task
decodes whole files (a workbook cannot be split, so parallelism comes from
the number of files) with the standard library's `zipfile` and XML parser,
and emits one record per file and one per data row. The result is the
`upload_files` and `upload_rows` tables the cleaners read: the first sheet's
first row as the header, data rows below it with cells in header order as
text, and a read error for files that cannot be decoded.

Handled: shared and inline strings, rich-text runs, sparse cells, booleans,
and numbers in date formats (written as ISO dates, or ISO timestamps when
they carry a time of day).
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.session import cut_lineage, ship_package
from bizlens.sources import tables as TB

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = _dt.datetime(1899, 12, 30)

PARSED_SCHEMA = (
    "file_id long, file_name string, uploaded_at timestamp, sheet_name string, header array<string>, "
    "read_error string, row_no int, cells array<string>"
)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indices of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for nf in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", nf.get("formatCode", "")).lower()
        # A format with day or year parts, or months without hours and seconds.
        custom[int(nf.get("numFmtId"))] = "d" in code or "y" in code or ("m" in code and "h" not in code and "s" not in code)
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _number_text(v: str, is_date: bool) -> str:
    x = float(v)
    if is_date:
        t = _EPOCH + _dt.timedelta(days=x)
        return t.date().isoformat() if t.time() == _dt.time(0) else t.isoformat(sep=" ", timespec="seconds")
    return str(int(x)) if x.is_integer() and abs(x) < 1e15 else repr(x)


def decode_workbook(content: bytes) -> tuple[str, list[list[str | None]]]:
    """(first sheet name, rows of cell texts) of an .xlsx file."""
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    name, rid = sheet.get("name"), sheet.get(_REL)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
    dates = _date_styles(z)
    rows: list[tuple[int, dict[int, str]]] = []
    for row in ET.fromstring(z.read(path)).iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str] = {}
        for i, c in enumerate(row.iterfind("m:c", _NS)):
            idx = _col_index(c.get("r")) if c.get("r") else i
            t = c.get("t", "n")
            v = c.find("m:v", _NS)
            if t == "inlineStr":
                is_ = c.find("m:is", _NS)
                val = _text(is_) if is_ is not None else None
            elif v is None or v.text is None:
                val = None
            elif t == "s":
                val = shared[int(v.text)]
            elif t == "b":
                val = "TRUE" if v.text.strip() == "1" else "FALSE"
            elif t in ("str", "e"):
                val = v.text
            else:
                val = _number_text(v.text, int(c.get("s", "0")) in dates)
            if val is not None:
                cells[idx] = val
        rows.append((int(row.get("r", len(rows) + 1)), cells))
    if not rows:
        return name, []
    width = max((max(c) + 1 for _, c in rows if c), default=0)
    return name, [[c.get(j) for j in range(width)] for _, c in rows]


def _decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_id", "file_name", "uploaded_at", "sheet_name", "header", "read_error", "row_no", "cells"]
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            base = {"file_id": r.file_id, "file_name": r.file_name, "uploaded_at": r.uploaded_at}
            try:
                sheet, grid = decode_workbook(bytes(r.content))
            except Exception as exc:  # an unreadable file becomes an error record
                out.append({**base, "sheet_name": None, "header": None, "read_error": f"{type(exc).__name__}: {exc}",
                            "row_no": None, "cells": None})
                continue
            header = grid[0] if grid else []
            while header and header[-1] is None:
                header = header[:-1]
            out.append({**base, "sheet_name": sheet, "header": header, "read_error": None, "row_no": None, "cells": None})
            width = len(header)
            for i, cells in enumerate(grid[1:], start=1):
                row = (cells + [None] * width)[:width]
                if any(v is not None for v in row):
                    out.append({**base, "sheet_name": None, "header": None, "read_error": None, "row_no": i, "cells": row})
        yield pd.DataFrame(out, columns=cols)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> tuple[DataFrame, DataFrame]:
    """(upload_files, upload_rows) for every workbook under `folder`. The
    file id is a 64-bit hash of the file's path; the upload time is the
    file's modification time."""
    raw = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
        .select(
            F.xxhash64("path").alias("file_id"),
            F.element_at(F.split("path", "/"), -1).alias("file_name"),
            F.col("modificationTime").alias("uploaded_at"),
            "content",
        )
    )
    ship_package(spark)
    parsed = cut_lineage(raw.mapInPandas(_decode_partition, PARSED_SCHEMA))
    files = parsed.where(F.col("row_no").isNull()).select(*[f.name for f in TB.SCHEMAS[TB.UPLOAD_FILES].fields])
    rows = parsed.where(F.col("row_no").isNotNull()).select("file_id", "row_no", "cells")
    return files, rows
