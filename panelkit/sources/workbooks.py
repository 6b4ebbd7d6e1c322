"""Spreadsheet workbooks (.xlsx): one sheet, by position, from a folder of workbooks.

Each workbook is a zip of XML parts and cannot be split, so one workbook is one
task: a ``binaryFile`` scan hands the bytes to a small Arrow-batched Python
helper that unzips it and emits one row per cell (workbook, sheet row, column,
text).  Header lookup and typing are Spark joins and pivots.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The unzip helpers below run in Python workers and need only the standard
# library and pandas; shipping them by value lets the reader run on executors
# where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
CELL_SCHEMA = "workbook string, sheet_row int, sheet_col int, text string"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _sheet_part(zf: zipfile.ZipFile, position: int) -> str | None:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    if position < 1 or position > len(sheets):
        return None
    rid = sheets[position - 1].get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def workbook_cells(name: str, content: bytes, position: int) -> list[tuple[str, int, int, str]]:
    """Cells of sheet ``position`` (1-based) as (workbook, row, column, text)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        part = _sheet_part(zf, position)
        if part is None:
            return []
        strings = _shared_strings(zf)
        out = []
        for _, el in ET.iterparse(io.BytesIO(zf.read(part))):
            if el.tag != f"{{{_NS['m']}}}c":
                continue
            ref, kind = el.get("r"), el.get("t")
            v = el.find("m:v", _NS)
            if kind == "s" and v is not None:
                text = strings[int(v.text)]
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))
            else:
                text = v.text if v is not None else None
            row = int(re.sub(r"[A-Z]+", "", ref))
            out.append((name, row, _column_index(ref), text))
            el.clear()
        return out


def read_sheet_cells(spark: SparkSession, folder: str, position: int) -> DataFrame:
    """One row per non-empty cell of sheet ``position`` of every workbook in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder).select("path", "content")

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [c for p, b in zip(batch["path"], batch["content"]) for c in workbook_cells(p, bytes(b), position)]
            yield pd.DataFrame(rows, columns=["workbook", "sheet_row", "sheet_col", "text"])

    return files.mapInPandas(unzip, CELL_SCHEMA)


def read_workbook_sheet(spark: SparkSession, folder: str, schema: StructType, position: int = 4) -> DataFrame:
    """Sheet ``position`` of every workbook as one table; row 1 holds the column names.

    Columns are matched to ``schema`` by header name and cast to its types
    (text that does not cast becomes NULL).  Adds the workbook path and the
    sheet row of each record.
    """
    cells = read_sheet_cells(spark, folder, position)
    header = cells.filter(F.col("sheet_row") == 1).select("workbook", "sheet_col", F.trim("text").alias("name"))
    body = cells.filter(F.col("sheet_row") > 1).join(header, ["workbook", "sheet_col"], "inner")
    names = [f.name for f in schema.fields]
    wide = body.groupBy("workbook", "sheet_row").pivot("name", names).agg(F.first("text"))
    return wide.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], "workbook", "sheet_row"
    )
