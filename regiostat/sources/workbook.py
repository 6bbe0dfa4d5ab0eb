"""Workbooks (``.xlsx``) read as ordered cell grids.

Spark has no spreadsheet source, so each workbook is loaded as one binary row
and decoded on an executor inside ``mapInPandas``: the archive's shared strings
and first sheet are parsed incrementally with the standard library, and only
cell values are kept (shared strings, inline strings, numbers, booleans).
A workbook is a compressed archive that cannot be split, so one file is the
unit of parallelism; a sheet holds at most 1,048,576 rows, which bounds each
task, and rows leave the decoder in chunks.

The grid has one row per sheet row present in the file, with the sheet's own
row number, so gaps in the numbering are kept and row order is data.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from math import isfinite
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_CHUNK_ROWS = 10_000

# Matches .xlsx in any letter case; Spark's glob filter is case-sensitive.
WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _number_text(raw: str) -> str:
    """A stored number in its shortest decimal form, whole numbers without a decimal part."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and abs(value) < 1e15:
        return str(int(value))
    return format(Decimal(repr(value)), "f") if isfinite(value) else raw


def _text_of(element) -> str:
    """Concatenated text of a string item, leaving out phonetic runs."""
    parts = []
    for child in element:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            parts.extend(t.text or "" for t in child.iter(f"{_MAIN}t"))
    return "".join(parts)


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    with archive.open("xl/sharedStrings.xml") as handle:
        for _, element in ElementTree.iterparse(handle):
            if element.tag == f"{_MAIN}si":
                out.append(_text_of(element))
                element.clear()
    return out


def _first_sheet(archive: zipfile.ZipFile) -> str:
    names = set(archive.namelist())
    try:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
        rel_id = sheet.get(f"{_DOC_REL}id")
        rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                if path in names:
                    return path
    except (KeyError, AttributeError, ElementTree.ParseError):
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    if not sheets:
        raise ValueError("workbook has no worksheet")
    return sheets[0]


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return _text_of(inline) if inline is not None else None
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    raw = value.text
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "True" if raw == "1" else "False"
    if kind in ("str", "e"):
        return raw
    return _number_text(raw)


def decode_workbook(content: bytes, n_cols: int) -> Iterator[tuple[int, list[str | None]]]:
    """Yields ``(row_no, [c0 .. c(n_cols-1)])`` for each row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _shared_strings(archive)
        with archive.open(_first_sheet(archive)) as handle:
            next_row = 1
            for _, element in ElementTree.iterparse(handle):
                if element.tag != f"{_MAIN}row":
                    continue
                row_no = int(element.get("r", next_row))
                next_row = row_no + 1
                cells: list[str | None] = [None] * n_cols
                position = 0
                for cell in element.iter(f"{_MAIN}c"):
                    match = _CELL_REF.match(cell.get("r", ""))
                    index = _column_index(match.group(1)) if match else position
                    position = index + 1
                    if index < n_cols:
                        cells[index] = _cell_value(cell, shared)
                yield row_no, cells
                element.clear()


def _decode_batches(batches: Iterator[pd.DataFrame], n_cols: int) -> Iterator[pd.DataFrame]:
    columns = ["file", "row_no"] + [f"c{i}" for i in range(n_cols)]
    for batch in batches:
        for file, content in zip(batch["file"], batch["content"]):
            chunk = []
            for row_no, cells in decode_workbook(bytes(content), n_cols):
                chunk.append([file, row_no, *cells])
                if len(chunk) >= _CHUNK_ROWS:
                    yield pd.DataFrame(chunk, columns=columns)
                    chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=columns)


def workbook_scan(spark: SparkSession, path: str, n_cols: int = 5, glob: str = WORKBOOK_GLOB) -> DataFrame:
    """The first sheet of every workbook under ``path`` as ``(file, row_no, c0 .. c{n-1})``, all text."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return decode_workbooks(files.select(F.col("path").alias("file"), "content"), n_cols)


def decode_workbooks(files: DataFrame, n_cols: int = 5) -> DataFrame:
    """The first sheet of every workbook in rows of ``file`` and ``content``, as in ``workbook_scan``."""
    schema = "file string, row_no bigint, " + ", ".join(f"c{i} string" for i in range(n_cols))
    return files.select("file", "content").mapInPandas(lambda batches: _decode_batches(batches, n_cols), schema)
