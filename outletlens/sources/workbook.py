"""Read a folder of ``.xlsx`` report workbooks into a raw feed table.

Spark has no spreadsheet source, so the files are listed with the ``binaryFile`` source and
each workbook is unpacked inside a Python task (``mapInPandas``): an ``.xlsx`` file is a zip
archive of XML parts, read here with the standard library.  The workbooks are spread over
the cluster's tasks; one workbook must fit in one task's memory.

Only the first sheet is read.  Every cell becomes text: shared and inline strings as
written, numbers as stored (whole numbers without ``.0``), booleans as ``TRUE``/``FALSE``
and date-formatted numbers as ``yyyy-MM-dd HH:mm:ss``.  Output rows carry ``source_file``,
``sheet_row`` (counting from 1) and ``file_modified``, with the cells bound by position to
the given column names.  The banner and preamble rows are kept; the loads pick them out.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    out = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def _number_text(v: str, is_date: bool) -> str:
    if is_date:
        when = _EXCEL_EPOCH + dt.timedelta(days=float(v))
        return (when + dt.timedelta(microseconds=500_000)).replace(microsecond=0) \
            .strftime("%Y-%m-%d %H:%M:%S")
    f = float(v)
    return str(int(f)) if f.is_integer() and "e" not in v.lower() else v


def workbook_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(sheet row, cells) of the first sheet of one ``.xlsx`` workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.iterfind("m:si", _NS)]
    date_styles = _date_styles(z)
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iterfind("m:c", _NS)):
            idx = _col_index(c.get("r")) if c.get("r") else pos
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                cells[idx] = _text(c)
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                cells[idx] = shared[int(v.text)]
            elif kind == "b":
                cells[idx] = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "e"):
                cells[idx] = v.text
            else:
                cells[idx] = _number_text(v.text, int(c.get("s", "0")) in date_styles)
        width = max(cells) + 1 if cells else 0
        rows.append((int(row.get("r")), [cells.get(i) for i in range(width)]))
    return rows


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"source_file": [], "sheet_row": [], "cells": [], "file_modified": []}
        for path, content, mtime in zip(batch["path"], batch["content"],
                                        batch["modificationTime"]):
            for sheet_row, cells in workbook_rows(content):
                out["source_file"].append(path)
                out["sheet_row"].append(sheet_row)
                out["cells"].append(cells)
                out["file_modified"].append(mtime)
        yield pd.DataFrame(out)


def read_workbook_folder(spark: SparkSession, folder: str, columns: Sequence[str],
                         glob: str = "*.xlsx") -> DataFrame:
    """Raw feed table of the first sheet of every ``glob`` workbook directly in ``folder``.

    Cells bind by position to ``columns``; missing trailing cells are null.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
             .select("path", "content", "modificationTime"))
    rows = files.mapInPandas(
        _expand, "source_file string, sheet_row int, cells array<string>, file_modified timestamp")
    cells = [F.get(F.col("cells"), i).alias(c) for i, c in enumerate(columns)]
    return rows.select(*cells, F.col("source_file"), "sheet_row",
                       F.col("file_modified").cast("timestamp_ntz").alias("file_modified"))
