"""Loading every sheet of many Excel workbooks (.xlsx) into one table.

Workbooks are read with the binary-file source, one file per row, and
decoded inside the tasks with the standard library (an .xlsx file is a zip of
XML parts), so the driver never sees their content and workbooks are spread
over the cluster.  Each output row is one worksheet row: the file, the sheet,
the 1-based row number and the cells keyed by the sheet's header row.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"([A-Z]+)(\d+)")

WORKBOOK_ROWS_SCHEMA = "path string, sheet string, row_no int, cells map<string,string>"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def read_xlsx(content: bytes) -> dict[str, list[list[str | None]]]:
    """Sheets of one workbook as lists of rows of cell text (None for empty cells)."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.findall("m:si", _NS)]
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheets = {}
    for sh in wb.findall("m:sheets/m:sheet", _NS):
        target = targets[sh.get(f"{{{_NS['r']}}}id")].lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        root = ElementTree.fromstring(zf.read(part))
        rows: list[list[str | None]] = []
        for row in root.findall("m:sheetData/m:row", _NS):
            r_no = int(row.get("r")) - 1
            while len(rows) < r_no:
                rows.append([])
            cells: list[str | None] = []
            for c in row.findall("m:c", _NS):
                col = _col_index(_REF.match(c.get("r")).group(1))
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "s":
                    val = shared[int(v.text)] if v is not None else None
                elif kind == "inlineStr":
                    is_node = c.find("m:is", _NS)
                    val = _text(is_node) if is_node is not None else None
                elif kind == "b":
                    val = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
                else:
                    val = v.text if v is not None else None
                while len(cells) < col:
                    cells.append(None)
                cells.append(val)
            rows.append(cells)
        sheets[sh.get("name")] = rows
    return sheets


# Worksheet rows that a task hands over at a time.
OUTPUT_ROWS = 5000


def _explode_workbooks(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            yield from _workbook_rows(path, bytes(content))


def _workbook_rows(path: str, content: bytes) -> Iterator[pd.DataFrame]:
    """The rows of one workbook in frames of ``OUTPUT_ROWS``, so that a task never holds several workbooks decoded."""
    for sheet, rows in read_xlsx(content).items():
        if not rows:
            continue
        header = [h if h is not None else f"column_{i}" for i, h in enumerate(rows[0])]
        for start in range(1, len(rows), OUTPUT_ROWS):
            out = []
            for i, row in enumerate(rows[start : start + OUTPUT_ROWS], start=start + 1):
                cells = {h: (row[j] if j < len(row) else None) for j, h in enumerate(header)}
                out.append((path, sheet, i, cells))
            yield pd.DataFrame(out, columns=["path", "sheet", "row_no", "cells"])


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Every sheet of every workbook under ``path`` (a folder or glob): path, sheet, row_no, cells."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInPandas(_explode_workbooks, WORKBOOK_ROWS_SCHEMA)
