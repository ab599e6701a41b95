"""Declared schemas of the landed tables.

Reading with a declared schema (instead of inferring one) makes a file whose
columns do not fit fail the job, which is what the landing zone wants.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENROLMENT_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_ref", T.LongType()),
        T.StructField("provider_code", T.StringType()),
        T.StructField("course_id", T.DoubleType()),
        T.StructField("course_type_broad", T.StringType()),
        T.StructField("unit_id", T.DoubleType()),
        T.StructField("funding_group", T.StringType()),
        T.StructField("unit_level_code", T.DoubleType()),
        T.StructField("unit_level_name", T.StringType()),
        T.StructField("unit_foe_detailed", T.StringType()),
        T.StructField("unit_foe_narrow", T.StringType()),
        T.StructField("foe_code", T.DoubleType()),
        T.StructField("unit_foe_broad", T.StringType()),
        T.StructField("eftsl", T.DoubleType()),
        T.StructField("e312_code", T.StringType()),
        T.StructField("e392_code", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

RATE_CARD = T.StructType(
    [
        T.StructField("funding_cluster", T.StringType()),
        T.StructField("foe_code", T.LongType()),
        T.StructField("max_student_contrib", T.DecimalType(12, 2)),
        T.StructField("commonwealth_contrib", T.DecimalType(12, 2)),
        T.StructField("max_student_contrib_gf", T.DecimalType(12, 2)),
        T.StructField("commonwealth_contrib_gf", T.DecimalType(12, 2)),
        T.StructField("is_funding_cluster_variable", T.StringType()),
        T.StructField("special_course_code", T.StringType()),
        T.StructField("max_contrib_indicator", T.StringType()),
        T.StructField("foe_detailed_title", T.StringType()),
        T.StructField("foe_detailed", T.StringType()),
        T.StructField("foe_narrow", T.StringType()),
        T.StructField("foe_broad", T.StringType()),
    ]
)

FUNDING_STATEMENT = T.StructType(
    [
        T.StructField("statement_id", T.LongType()),
        T.StructField("provider_code", T.StringType()),
        T.StructField("funding_cluster", T.StringType()),
        T.StructField("foe_code", T.StringType()),
        T.StructField("statement_amount", T.DecimalType(14, 2)),
        T.StructField("issued_at", T.TimestampType()),
    ]
)

REVIEW_OUTCOMES = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("line_ref", T.LongType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("discrepancy", T.IntegerType()),
        T.StructField("review_note", T.StringType()),
    ]
)

TABLES = {
    "enrolment_lines": ENROLMENT_LINES,
    "rate_card": RATE_CARD,
    "funding_statement": FUNDING_STATEMENT,
    "review_outcomes": REVIEW_OUTCOMES,
}

# Text columns of the raw enrolment lines, in table order.
ENROLMENT_TEXT_COLUMNS = [f.name for f in ENROLMENT_LINES.fields if isinstance(f.dataType, T.StringType)]
