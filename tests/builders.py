"""Small hand-built tables in the landed schemas, for edge-case tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from loadledger.schemas import ENROLMENT_LINES, FUNDING_STATEMENT, RATE_CARD

EXTRACTED = datetime.datetime(2024, 4, 3, 3, 28, 11)


def line(**over) -> dict:
    row = {
        "source_file": "enrol_000001_S1_000.xlsx",
        "line_ref": 1,
        "provider_code": "PRV000001",
        "course_id": 1000.0,
        "course_type_broad": "Undergraduate",
        "unit_id": 50001.0,
        "funding_group": "Domestic - C'wealth Supported",
        "unit_level_code": 1.0,
        "unit_level_name": "Level 1",
        "unit_foe_detailed": "Field A",
        "unit_foe_narrow": "Field N",
        "foe_code": 10101.0,
        "unit_foe_broad": "Field B",
        "eftsl": 0.125,
        "e312_code": None,
        "e392_code": None,
        "extracted_at": EXTRACTED,
    }
    row.update(over)
    return row


def rate(**over) -> dict:
    row = {
        "funding_cluster": "Funding Cluster 1",
        "foe_code": 10101,
        "max_student_contrib": Decimal("4001.00"),
        "commonwealth_contrib": Decimal("8001.00"),
        "max_student_contrib_gf": Decimal("3501.00"),
        "commonwealth_contrib_gf": Decimal("7501.00"),
        "is_funding_cluster_variable": "No",
        "special_course_code": "Any",
        "max_contrib_indicator": None,
        "foe_detailed_title": "Field A (010101)",
        "foe_detailed": "010101 - Field A",
        "foe_narrow": "0101 - Field N",
        "foe_broad": "01 - Field B",
    }
    row.update(over)
    return row


def statement_line(**over) -> dict:
    row = {
        "statement_id": 1,
        "provider_code": "PRV000001",
        "funding_cluster": "Funding Cluster 1",
        "foe_code": "010101",
        "statement_amount": Decimal("100.00"),
        "issued_at": datetime.datetime(2025, 2, 1),
    }
    row.update(over)
    return row


def frame(spark, rows: list[dict], schema):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def lines_df(spark, rows):
    return frame(spark, rows, ENROLMENT_LINES)


def rates_df(spark, rows):
    return frame(spark, rows, RATE_CARD)


def statement_df(spark, rows):
    return frame(spark, rows, FUNDING_STATEMENT)
