"""Column expressions: white space, separators, numbers, money and flags."""

from __future__ import annotations

import sys
from decimal import Decimal

from pyspark.sql import functions as F

from loadledger.functions import codes, money, text


def test_whitespace_set_matches_python_isspace():
    expected = "".join(chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace())
    assert text.UNICODE_WHITESPACE == expected


def test_strip_keeps_inner_spaces_and_case(spark):
    df = spark.createDataFrame([("\t\n Domestic  Fee ",), ("　x ",), (None,), ("",)], "s string")
    out = [r[0] for r in df.select(text.strip_ws("s")).collect()]
    assert out == ["Domestic  Fee", "x", None, ""]


def test_split_parts(spark):
    df = spark.createDataFrame([("A - B - C",), ("A",), ("A-B",), (None,)], "s string")
    rows = df.select(text.part_or_null("s", 0), text.part_or_null("s", 1)).collect()
    assert [tuple(r) for r in rows] == [("A", "B"), ("A", None), ("A-B", None), (None, None)]


def test_after_first_separator(spark):
    df = spark.createDataFrame([("01 - X - Y",), ("X",)], "s string")
    assert [r[0] for r in df.select(text.after_first("s")).collect()] == ["X - Y", None]


def test_reads_as_number(spark):
    df = spark.createDataFrame([("27",), ("27.0",), ("Any",), (None,), (" 27 ",)], "s string")
    assert [r[0] for r in df.select(text.reads_as_number("s", 27)).collect()] == [True, True, False, False, True]


def test_padded_codes(spark):
    df = spark.createDataFrame([(10101,), (990000,)], "c long")
    rows = df.select(codes.padded_code("c"), codes.broad_code("c"), codes.narrow_code("c")).collect()
    assert [tuple(r) for r in rows] == [("010101", "01", "0101"), ("990000", "99", "9900")]


def test_code_from_text(spark):
    df = spark.createDataFrame([("010101",), ("10101",), (" 010101 ",)], "c string")
    assert {r[0] for r in df.select(codes.code_from_text("c")).collect()} == {10101}


def test_round_half_up_at_storage(spark):
    df = spark.createDataFrame([(Decimal("500.125"), Decimal("0.16666666670000"))], "a decimal(31,12), l decimal(18,10)")
    row = df.select(money.stored_money("a"), money.stored_load("l")).first()
    assert row[0] == Decimal("500.13") and row[1] == Decimal("0.1667")


def test_pct_gap_and_flags(spark):
    rows = [(110.0, 100.0), (90.0, 100.0), (109.96, 100.0), (50.0, 0.0)]
    df = spark.createDataFrame(rows, "i double, e double").withColumn("d", F.col("i") - F.col("e"))
    out = df.select(money.pct_gap("d", "e").alias("p")).select("p", money.flag_at("p", 10)).collect()
    assert [r[1] for r in out] == [True, True, False, False]
    assert out[3][0] == 0.0
    blank = df.select(money.flag_at(money.pct_gap("d", "e"), "")).collect()
    assert all(r[0] for r in blank)


def test_overload_is_strictly_above_three(spark):
    df = spark.createDataFrame([(3.0,), (3.0001,), (None,)], "x double")
    assert [r[0] for r in df.select(money.overload_flag("x")).collect()] == [0, 1, 0]
