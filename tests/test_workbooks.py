"""Workbook ingestion: sheet cells decoded per file and typed by the schema."""

from __future__ import annotations

import os
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from loadledger.plans import jobs
from loadledger.schemas import RATE_CARD
from loadledger.sources.workbooks import read_workbooks, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(ord("A") + r) + name
    return name


def write_xlsx(path: str, sheet: str, rows: list[list], inline_columns: set[int] = frozenset()) -> None:
    """A minimal workbook: shared strings for text, inline strings where asked, numbers as numbers."""
    shared: list[str] = []
    xml_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{_col(c)}{r}"
            if value is None:
                continue
            if isinstance(value, str) and c in inline_columns:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>')
            elif isinstance(value, str):
                shared.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet_xml = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    strings = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            f'<sheet name="Notes" sheetId="2" r:id="rId2"/><sheet name="{sheet}" sheetId="1" r:id="rId1"/>'
            "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", sheet_xml)
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')


HEADER = [
    "line_ref", "provider_code", "course_id", "course_type_broad", "unit_id", "funding_group", "unit_level_code",
    "unit_level_name", "unit_foe_detailed", "unit_foe_narrow", "foe_code", "unit_foe_broad", "eftsl",
    "e312_code", "e392_code",
]


def test_sheet_cells_decode(scratch):
    path = os.path.join(scratch, "a.xlsx")
    write_xlsx(path, "Sheet1", [["x", "y", "z"], ["a", None, 1.5], ["b", "c"]], inline_columns={1})
    assert list(sheet_rows(open(path, "rb").read(), "Sheet1")) == [["x", "y", "z"], ["a", None, "1.5"], ["b", "c"]]


def test_workbooks_land_with_declared_types(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # Made-up enrolment lines; the last row is a grand total with only the load.
    rows_a = [
        HEADER,
        [1, "PRV000001", 1000, "Undergraduate", 50001, "Domestic - C'wealth Supported", 1, " Level 1\t",
         "Field, with comma", "Field N", 10101, "Field B", 0.1666666667, "27", None],
        [2, "PRV000001", 1001.0, "Master", 50002, "Other", 2, "Level 2", "F", "N", 10102, "B", 3.25, None, "8"],
        [None, None, None, None, None, None, None, None, None, None, None, None, 3.4166666667, None, None],
    ]
    rows_b = [HEADER[::-1], [r for r in reversed(rows_a[2])]]
    write_xlsx(os.path.join(folder, "enrol_a.xlsx"), "Sheet1", rows_a)
    write_xlsx(os.path.join(folder, "enrol_b.xlsx"), "Sheet1", rows_b)
    got = read_workbooks(spark, folder).collect()
    assert len(got) == 4
    by_file = sorted(((r.source_file, r.line_ref) for r in got), key=repr)
    assert by_file == sorted(
        [("enrol_a.xlsx", 1), ("enrol_a.xlsx", 2), ("enrol_a.xlsx", None), ("enrol_b.xlsx", 2)], key=repr
    )
    first = next(r for r in got if r.line_ref == 1)
    assert (first.course_id, first.eftsl, first.unit_level_name, first.e312_code) == (1000.0, 0.1666666667, " Level 1\t", "27")
    assert first.unit_foe_detailed == "Field, with comma" and first.extracted_at is not None
    total = next(r for r in got if r.line_ref is None)
    assert total.eftsl == 3.4166666667 and total.provider_code is None
    b = next(r for r in got if r.source_file == "enrol_b.xlsx")
    a2 = next(r for r in got if r.source_file == "enrol_a.xlsx" and r.line_ref == 2)
    assert b.asDict() | {"source_file": None, "extracted_at": None} == a2.asDict() | {"source_file": None, "extracted_at": None}


def test_value_that_does_not_fit_fails(spark, scratch):
    folder = os.path.join(scratch, "bad")
    os.makedirs(folder)
    write_xlsx(os.path.join(folder, "enrol_bad.xlsx"), "Sheet1", [HEADER, ["not a number"] + [None] * 14])
    with pytest.raises(PySparkException):
        read_workbooks(spark, folder).collect()


RATE_HEADERS = {"Funding\nCluster ": "funding_cluster", "Field code": "foe_code", "Student (max)": "max_student_contrib"}
RATE_COLUMNS = T.StructType([f for f in RATE_CARD.fields if f.name in RATE_HEADERS.values()])


def land_rates(spark, folder: str, header: list[str], *rows: list):
    """A made-up rate card with raw headers, landed as a table."""
    os.makedirs(folder, exist_ok=True)
    write_xlsx(os.path.join(folder, "rates.xlsx"), "Rates", [header, *rows])
    return jobs.land_workbooks(spark, folder, os.path.join(folder, "table"), "Rates", RATE_COLUMNS, RATE_HEADERS)


def test_raw_headers_map_to_columns_in_any_order(spark, scratch):
    header = ["Student (max)", "funding_cluster", "Funding\nCluster ", "Field code"]
    rows = [[12.5, "left out", " Cluster 1\n", 10101], [None, "x", "", 10102.0], [12.5, "left out", " Cluster 1\n", 10101]]
    for _ in range(2):
        got = land_rates(spark, os.path.join(scratch, "rates"), header, *rows)
        assert sorted(tuple(r) for r in got.collect()) == [
            ("", 10102, None), (" Cluster 1\n", 10101, Decimal("12.50")), (" Cluster 1\n", 10101, Decimal("12.50"))]


@pytest.mark.parametrize("row", [["c", 12.7, 1], ["c", 12, 12.345], ["c", 12, 99999999999], ["c", "n/a", 1]])
def test_a_value_that_its_type_can_t_hold_exactly_fails(spark, scratch, row):
    with pytest.raises(PySparkException):
        land_rates(spark, os.path.join(scratch, "misfit"), list(RATE_HEADERS), row)


@pytest.mark.parametrize("header", [["Funding Cluster ", "Field code", "Student (max)"], [*RATE_HEADERS, "Field code"]])
def test_a_missing_or_repeated_header_fails(spark, scratch, header):
    with pytest.raises(PySparkException):
        land_rates(spark, os.path.join(scratch, "header"), header, ["c", 1, 1, 1][: len(header)])
