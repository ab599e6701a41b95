"""Pricing of merged rows and the fill of missing values.

Only domestic Commonwealth supported places are paid: the student pays up
to the maximum student contribution and the government the Commonwealth
contribution, each per full-time load.  Amounts stay exact (DECIMAL(31,12))
until they are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadledger.functions.money import overload_flag

# The funding group parts that make a line a paid supported place; case and
# the straight apostrophe must match exactly.
PAID_NATION = "Domestic"
PAID_TYPE = "C'wealth Supported"
# Current rates; the grandfathered (pre-2021) pair can be passed instead.
CURRENT_RATES = ("max_student_contrib", "commonwealth_contrib")
GRANDFATHERED_RATES = ("max_student_contrib_gf", "commonwealth_contrib_gf")
AMOUNT_TYPE = "decimal(31,12)"


def is_paid_place(nation: str = "funding_nation", ftype: str = "funding_type") -> Column:
    return (F.col(nation) == F.lit(PAID_NATION)) & (F.col(ftype) == F.lit(PAID_TYPE))


def contribution(rate: str, load: str = "eftsl") -> Column:
    """Rate x load of a paid place, exact; 0 for every other row."""
    amount = (F.col(rate) * F.col(load)).cast(AMOUNT_TYPE)
    return F.when(is_paid_place(), amount).otherwise(F.lit(0).cast(AMOUNT_TYPE))


def add_contributions(
    merged: DataFrame, rate_cols: tuple[str, str] = CURRENT_RATES, load: str = "eftsl"
) -> DataFrame:
    """csp_student_contribution and csp_commonwealth_contribution, exact.

    Paid places get rate x load; every other row gets 0.  A paid place whose
    rate is missing keeps a null amount until the fill.
    """
    student_rate, commonwealth_rate = rate_cols
    return merged.withColumn("csp_student_contribution", contribution(student_rate, load)).withColumn(
        "csp_commonwealth_contribution", contribution(commonwealth_rate, load)
    )


def price_rows(merged: DataFrame, rate_cols: tuple[str, str] = CURRENT_RATES) -> DataFrame:
    """Contributions, their total and the overload flag, before any fill."""
    priced = add_contributions(merged, rate_cols)
    return priced.withColumn(
        "total_funding", F.col("csp_student_contribution") + F.col("csp_commonwealth_contribution")
    ).withColumn("overload", overload_flag("eftsl"))


def _fill_expr(field: T.StructField) -> Column:
    c = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, T.StringType):
        return F.coalesce(c, F.lit("0")).alias(field.name)
    if isinstance(dt, T.NumericType):
        return F.coalesce(c, F.lit(0).cast(dt)).alias(field.name)
    return c


def fill_missing(df: DataFrame) -> DataFrame:
    """Every null number becomes 0 and every null text '0'; other types stay.

    Afterwards missing and zero can no longer be told apart, which is why
    the checks that need the difference run before the fill.
    """
    return df.select([_fill_expr(f) for f in df.schema.fields])
