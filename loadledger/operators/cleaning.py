"""Cleaning of raw enrolment lines and of the raw rate card.

The order of the steps matters and follows the landing rules: incomplete rows
go first, then exact repeats (compared before any trimming, so two rows that
differ only in padding both survive), then text is stripped, the funding group
split and the float ids made integers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadledger.functions.money import LOAD_TYPE
from loadledger.functions.text import after_first, part_or_null, reads_as_number, strip_ws

# Columns a line may leave empty: the two course attributes are optional.
OPTIONAL_LINE_COLUMNS = ("e312_code", "e392_code")
# Float ids of the enrolment extract that become integers.
LINE_ID_COLUMNS = ("course_id", "unit_id", "unit_level_code", "foe_code")
# Rate-card names written as "<code> - <name>".
CODE_PREFIXED_COLUMNS = ("foe_detailed", "foe_narrow", "foe_broad")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def drop_incomplete(df: DataFrame, optional: Iterable[str] = ()) -> DataFrame:
    """Remove rows with a null (or NaN) in any column outside ``optional``."""
    optional = set(optional)
    required = [c for c in df.columns if c not in optional]
    return df.na.drop(how="any", subset=required)


def drop_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Enrolment lines without missing values; grand-total rows go too."""
    return drop_incomplete(lines, OPTIONAL_LINE_COLUMNS)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of rows equal in every column; nulls compare equal.

    Rows are dealt out by their columns before they are compared, so repeated
    rows meet in one task however skewed any single column is.  Comparing them
    where they are read would hold the distinct rows of a whole file split in
    memory, though few rows repeat within one.
    """
    # Floating-point columns can't deal rows out for a dedup: it compares 0.0 and -0.0 as equal.
    exact = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.FloatType | T.DoubleType)]
    return (df.repartition(*exact) if exact else df).dropDuplicates()


def strip_text_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip Unicode white space from both ends of every text cell."""
    cols = set(string_columns(df) if columns is None else columns)
    return df.select([strip_ws(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def split_funding_group(df: DataFrame, col: str = "funding_group", keep: bool = False) -> DataFrame:
    """Split ``<nation> - <type>[ - ...]`` into funding_nation and funding_type.

    The text before the first separator is the nation, the text between the
    first and second the type; later parts are lost and a value without a
    separator has a null type.
    """
    out = df.withColumn("funding_nation", part_or_null(col, 0)).withColumn("funding_type", part_or_null(col, 1))
    return out if keep else out.drop(col)


def truncate_to_long(col: str) -> Column:
    """Float to bigint by truncation toward zero; a null fails the job."""
    c = F.col(col)
    return F.when(c.isNull(), F.raise_error(F.lit(f"null value in id column {col}"))).otherwise(c.cast("bigint"))


def cast_ids(df: DataFrame, columns: Iterable[str] = LINE_ID_COLUMNS) -> DataFrame:
    cols = set(columns)
    return df.select([truncate_to_long(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def finish_clean_lines(distinct: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Row-wise steps after the dedup: strip text, split the group, type the ids."""
    stripped = strip_text_columns(distinct.select(raw_columns))
    split = split_funding_group(stripped)
    typed = cast_ids(split).withColumn("eftsl", F.col("eftsl").cast(LOAD_TYPE))
    order = [c for c in raw_columns if c != "funding_group"] + ["funding_nation", "funding_type"]
    return typed.select(order)


def clean_enrolment_lines(raw: DataFrame) -> DataFrame:
    """Raw enrolment lines to clean lines (see the module docstring for the order)."""
    complete = drop_incomplete_lines(raw)
    distinct = drop_duplicate_rows(complete)
    return finish_clean_lines(distinct, raw.columns)


def counted_clean_lines(raw: DataFrame) -> DataFrame:
    """The distinct clean lines, each with ``_n``, the number of clean lines equal to it.

    Raw lines that differ only in what cleaning removes become equal.  They are
    dealt out by columns that are equal in them as well, so the raw and the
    clean lines are compared in the same tasks.
    """
    complete = drop_incomplete_lines(raw)
    text = [strip_ws(c) for c in string_columns(raw) if c != "funding_group"]
    exact = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.LongType | T.TimestampType)]
    distinct = complete.withColumn("_deal", F.hash(*text, *exact)).repartition("_deal").dropDuplicates()
    clean = finish_clean_lines(distinct, [*raw.columns, "_deal"])
    return clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("_n")).drop("_deal")


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's values, independent of the session time zone.

    Two rows have the same digest exactly when they are equal in every
    column (nulls equal), so the digest can stand for the row in a dedup.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        fields.append(c.alias(f.name))
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def strip_code_prefix(df: DataFrame, columns: Iterable[str] = CODE_PREFIXED_COLUMNS) -> DataFrame:
    """Keep the text after the first ``' - '``; null where there is none."""
    cols = set(columns)
    return df.select([strip_ws(after_first(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def recode_indicators(df: DataFrame) -> DataFrame:
    """E312 = 27 and E392 = 8 indicators to 'Yes' / 'No' (null and text give 'No')."""
    def yes_no(cond: Column) -> Column:
        return F.when(cond, F.lit("Yes")).otherwise(F.lit("No"))

    return df.withColumn("special_course_code", yes_no(reads_as_number("special_course_code", 27))).withColumn(
        "max_contrib_indicator", yes_no(reads_as_number("max_contrib_indicator", 8))
    )


def clean_rate_card(raw: DataFrame) -> DataFrame:
    """Dedup, strip text, strip code prefixes and recode the two indicators."""
    distinct = drop_duplicate_rows(raw)
    stripped = strip_text_columns(distinct)
    named = strip_code_prefix(stripped)
    return recode_indicators(named).select(raw.columns)
