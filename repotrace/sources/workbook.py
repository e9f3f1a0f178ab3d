"""Spreadsheet workbooks (.xlsx) read as a table: the first sheet of each file.

The files are listed and read by Spark (``binaryFile``); each task decodes its workbooks
with the standard library (an .xlsx file is a zip of XML parts), so a folder of workbooks is
ingested in parallel, one file per task. Header names are mapped to declared column names
and values cast to declared types; unknown headers are ignored.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repotrace.sources.schemas import EXTRACTS, WORKBOOK_HEADERS

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL = re.compile(r"([A-Z]+)(\d+)")
# characters that XML cannot hold are written by their code
_CODED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _column_index(ref: str) -> int:
    letters = _CELL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    text = "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))
    return _CODED.sub(lambda code: chr(int(code[1], 16)), text)


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """The cell texts of the first sheet, row by row (missing cells as None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", NS)
        rel_id = first.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", NS)
                      if r.get("Id") == rel_id)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", NS)]
        sheet = ET.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for cell in row.findall("m:c", NS):
            kind = cell.get("t")
            v = cell.find("m:v", NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(cell)
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            values[_column_index(cell.get("r"))] = value
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _number_text(value: str | None) -> str | None:
    """Whole numbers stored as '101000001.0' or '1.01000001E8' become '101000001'."""
    if value is None or value == "":
        return None
    try:
        return str(int(value))
    except ValueError:
        pass
    try:
        f = float(value)
    except ValueError:
        return value
    return str(int(f)) if f.is_integer() else value


def read_workbooks(spark: SparkSession, folder: str,
                   headers: list[tuple[str, str]] = WORKBOOK_HEADERS,
                   schema: T.StructType = EXTRACTS["grants"],
                   glob: str = "*.xlsx") -> DataFrame:
    """One table from the first sheet of every workbook in the folder."""
    names = [name for _, name in headers]
    by_header = dict(headers)
    numeric = {f.name for f in schema.fields
               if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType))}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = rows[0]
                positions = {by_header[h]: i for i, h in enumerate(header) if h in by_header}
                out = {n: [] for n in names}
                for r in rows[1:]:
                    if not any(v not in (None, "") for v in r):
                        continue
                    for n in names:
                        i = positions.get(n)
                        v = r[i] if i is not None and i < len(r) else None
                        out[n].append(_number_text(v) if n in numeric else v)
                yield pd.DataFrame(out, columns=names, dtype=object)

    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
             .select("content"))
    text = files.mapInPandas(decode, text_schema)
    types = {f.name: f.dataType for f in schema.fields}
    return text.select(*[F.col(n).cast(types[n]).alias(n) if n in types else F.col(n)
                         for n in names])
