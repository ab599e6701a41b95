"""Ingestion of enrolment workbooks (.xlsx) from a folder, in parallel.

Spark has no spreadsheet source, so the files are read with the
``binaryFile`` source (one row per file: path, modification time, bytes) and
each file's sheet is decoded in ``mapInPandas``, a batch of files per task.
A workbook is a zip of XML parts; only the parts needed for cell values are
read: the workbook (sheet names), its relationships (sheet part paths), the
shared strings and the sheet itself.  Cells come out as text; the declared
schema then types them in Spark, so a value that does not fit fails the job.

Each output row carries the file name as ``source_file`` and the file's
modification time as ``extracted_at``; the first sheet row is the header.
A workbook cannot be split, so the parallelism is one file per task slot.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadledger.schemas import ENROLMENT_LINES

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
#: Sheet rows that a task decodes at once.
BLOCK_ROWS = 10_000
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    """All text of a rich or plain string item, runs concatenated."""
    return "".join(t.text or "" for t in node.iter(f"{{{MAIN_NS}}}t"))


def _sheet_part(archive: zipfile.ZipFile, sheet: str) -> str:
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rel_id = None
    for s in book.iter(f"{{{MAIN_NS}}}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{{{REL_NS}}}id")
    if rel_id is None:
        raise ValueError(f"no sheet named {sheet!r}")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if r.get("Id") == rel_id:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"sheet {sheet!r} has no part")


def _elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[ElementTree.Element]:
    """The elements of one name in a part, each forgotten once it has been used."""
    with archive.open(part) as file:
        for _, element in ElementTree.iterparse(file):
            if element.tag == f"{{{MAIN_NS}}}{name}":
                yield element
                element.clear()


def _cell_value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind, v = cell.get("t"), cell.find(f"{{{MAIN_NS}}}v")
    if kind == "inlineStr":
        node = cell.find(f"{{{MAIN_NS}}}is")
        return _text(node) if node is not None else None
    if v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text or ("" if kind == "str" else None)


def sheet_rows(content: bytes, sheet: str) -> Iterator[list[str | None]]:
    """The cell values of one sheet as text, row by row (gaps are None); only the shared strings are held."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        strings = "xl/sharedStrings.xml"
        shared = [_text(si) for si in _elements(archive, strings, "si")] if strings in archive.namelist() else []
        for row in _elements(archive, _sheet_part(archive, sheet), "row"):
            values: dict[int, str | None] = {}
            for position, cell in enumerate(row.iter(f"{{{MAIN_NS}}}c")):
                ref = cell.get("r")
                values[_column_index(_CELL_REF.match(ref).group(1)) if ref else position] = _cell_value(cell, shared)
            yield [values.get(i) for i in range(max(values, default=-1) + 1)]


def column_places(header: list[str | None], columns: list[str], header_map: dict[str, str]) -> dict[str, int]:
    """Where each column lies in the sheet.

    Headers match exactly.  A header that the map doesn't name stands for the
    column of its own name, unless the map gives that column another header.
    """
    mapped = set(header_map.values())
    names = [header_map.get(h, None if h in mapped else h) for h in header]
    absent, repeated = ([c for c in columns if test(names.count(c))] for test in (lambda n: n == 0, lambda n: n > 1))
    if absent or repeated:
        raise ValueError(f"the sheet lacks the columns {absent} and repeats {repeated}; its headers are {header}")
    return {c: names.index(c) for c in columns}


def _decode(sheet: str, columns: list[str], header_map: dict[str, str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, modified, content in zip(files["path"], files["modificationTime"], files["content"]):
                rows = sheet_rows(bytes(content), sheet)
                if (header := next(rows, None)) is None:
                    continue
                places = column_places(header, columns, header_map).values()
                while block := list(itertools.islice(rows, BLOCK_ROWS)):
                    cells = [[row[i] if i < len(row) else None for i in places] for row in block]
                    yield pd.DataFrame(cells, columns=columns, dtype=object).assign(source_file=posixpath.basename(path), _modified=modified)

    return run


def _typed(col: str, data_type: T.DataType) -> F.Column:
    """A cell's text as its column's type; the job fails if the type can't hold exactly that value."""
    text = F.col(col)
    if not isinstance(data_type, (T.LongType, T.IntegerType, T.DecimalType)):
        return text.cast(data_type)
    # Whole numbers may be written with a fractional zero ("12.0"), amounts with fewer places.
    exact = text.cast("decimal(38,18)")
    value = exact.cast(data_type)
    broken = F.raise_error(F.concat(F.lit(f"{col} can't hold "), text)).cast(data_type)
    return F.when(exact != value.cast("decimal(38,18)"), broken).otherwise(value)


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheet: str = "Sheet1",
    schema: T.StructType = ENROLMENT_LINES,
    header_map: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``sheet`` of every .xlsx file under ``path``, typed by ``schema``.

    ``header_map`` gives the schema column of a raw header (exact, with case,
    white space and line breaks); headers of no column are ignored.  A sheet
    without one of the columns fails the read, and so does a value that its
    column's type can't hold exactly: nothing is cut or rounded to fit.
    """
    header_map = header_map or {}
    sheet_columns = [f.name for f in schema.fields if f.name not in ("source_file", "extracted_at")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    decoded = files.select("path", "modificationTime", "content").mapInPandas(
        _decode(sheet, sheet_columns, header_map),
        T.StructType(
            [T.StructField(c, T.StringType()) for c in sheet_columns]
            + [T.StructField("source_file", T.StringType()), T.StructField("_modified", T.TimestampType())]
        ),
    )
    typed = []
    for f in schema.fields:
        if f.name == "source_file":
            typed.append(F.col("source_file"))
        elif f.name == "extracted_at":
            typed.append(F.col("_modified").alias("extracted_at"))
        else:
            typed.append(_typed(f.name, f.dataType).alias(f.name))
    return decoded.select(typed)
