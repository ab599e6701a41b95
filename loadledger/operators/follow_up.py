"""What follows from the reconciliation: income by course, gaps over time, and what reviews say about the rest.

All four jobs group before they compare, so a provider, cluster or course
that holds most of the lines meets other rows as sums only.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.codes import padded_code
from loadledger.functions.money import flag_at, pct_gap, stored_money
from loadledger.operators.reconcile import DEFAULT_THRESHOLD, RECON_KEY, keyed_statement_lines
from loadledger.operators.star import fact_rows

PATTERN_COLUMNS = [
    "provider_code",
    "course_type_broad",
    "unit_level_code",
    "funding_nation",
    "funding_type",
    "funding_cluster",
    "overload",
]
#: The most values that a pattern names.
PATTERN_SIZE = 3
MIN_SHARE = 0.01


def allocate_stated_funding(fact: DataFrame, statement_now: DataFrame) -> DataFrame:
    """Each stated amount shared among its courses by calculated funding, to the cent.

    Shares are cut to whole cents downwards; the cents left over go to the
    courses that lost the largest parts, ties to the smaller id.  All sums are
    whole cents, so the shares add up to the stated amount exactly.  A
    statement line without a funded course keeps its amount on a row without a
    course.
    """
    course = fact.groupBy(
        "provider_code", "funding_cluster", F.col("foe_code").cast("bigint").alias("foe_code"), "course_id"
    ).agg(F.sum("csp_commonwealth_contribution").cast("decimal(22,2)").alias("calculated"))
    rows = statement_now.select(*RECON_KEY, "statement_amount").join(course.where("calculated > 0"), RECON_KEY, "left")
    # A key has one row for each course by now.
    key = Window.partitionBy(*RECON_KEY)
    rows = (
        rows.withColumn("_amount", (F.col("statement_amount") * 100).cast("decimal(14,0)"))
        .withColumn("_weight", (F.col("calculated") * 100).cast("decimal(22,0)"))
        .withColumn("_all", F.sum("_weight").over(key).cast("decimal(23,0)"))
        .withColumn("_product", F.col("_amount") * F.col("_weight"))
        .withColumn("_lost", F.expr("pmod(_product, _all)"))
        .withColumn("_cents", F.expr("(_product - _lost) div _all"))
    )
    left = F.col("_amount") - F.sum("_cents").over(key)
    place = F.row_number().over(key.orderBy(F.col("_lost").desc(), "course_id"))
    cents = F.col("_cents") + F.when(place <= left, 1).otherwise(0)
    return rows.select(
        "provider_code",
        "funding_cluster",
        padded_code("foe_code").alias("foe_code"),
        "course_id",
        F.coalesce("calculated", F.lit(0)).cast("decimal(22,2)").alias("calculated"),
        F.coalesce((cents.cast("decimal(14,0)") / 100).cast("decimal(14,2)"), "statement_amount").cast("decimal(14,2)").alias("allocated"),
    )


def utc_month(time: Column | str) -> Column:
    """First day of a time's calendar month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(time) / 86400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def track_funding_gaps(priced: DataFrame, statement: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each provider's reconciliation as it stood at the end of each month in which something arrived.

    Per key, a month's state is its calculated funding so far and its latest
    statement line so far.  Only the changes from one state to the next are
    summed per provider, so a month costs as much as what arrived in it.
    """
    code = F.col("foe_code").cast("bigint").alias("foe_code")
    lines = fact_rows(priced).groupBy("provider_code", "funding_cluster", code, utc_month("extracted_at").alias("month")).agg(
        F.sum(stored_money("csp_commonwealth_contribution")).cast("decimal(22,2)").alias("added")
    )
    stated = keyed_statement_lines(statement).groupBy(*RECON_KEY, utc_month("issued_at").alias("month")).agg(
        F.max(F.struct("issued_at", "statement_id", "statement_amount")).alias("latest")
    )
    order = Window.partitionBy(*RECON_KEY).orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (
        lines.join(stated, [*RECON_KEY, "month"], "full")
        .withColumn("internal", F.coalesce(F.sum("added").over(so_far), F.lit(0)).cast("decimal(22,2)"))
        .withColumn("external", F.coalesce(F.max("latest").over(so_far)["statement_amount"], F.lit(0)).cast("decimal(22,2)"))
        .withColumn("flagged", flag_at(pct_gap(F.col("internal") - F.col("external"), "external"), threshold).cast("bigint"))
    )
    measures = ["internal", "external", "flagged"]
    changes = states.select(
        "provider_code", "month", *[(F.col(c) - F.coalesce(F.lag(c).over(order), F.lit(0))).alias(c) for c in measures]
    )
    months = changes.groupBy("provider_code", "month").agg(*[F.sum(c).alias(c) for c in measures])
    provider = Window.partitionBy("provider_code").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = months.select(
        "provider_code",
        "month",
        F.sum("internal").over(provider).cast("decimal(32,2)").alias("internal"),
        F.sum("external").over(provider).cast("decimal(32,2)").alias("external"),
        F.sum("flagged").over(provider).alias("flagged_rows"),
    )
    gap = (F.col("internal") - F.col("external")).cast("decimal(33,2)")
    return totals.withColumn("gap", gap).select(
        "provider_code", "month", "internal", "external", "gap", pct_gap("gap", "external").alias("gap_pct"), "flagged_rows"
    )


def estimate_discrepancy_exposure(priced: DataFrame, labels: DataFrame) -> DataFrame:
    """Government funding that rests on lines with discrepancies, per provider and cluster.

    A ratio estimate: the share of the reviewed money that reviewers found
    wrong, applied to all of the money.  Its standard error falls to 0 as the
    reviews come to cover every line.
    """
    lines = (
        priced.groupBy("provider_code", "funding_cluster", "line_ref")
        .agg(F.sum("csp_commonwealth_contribution").alias("x"))
        .where("x > 0")
        .join(labels.select("line_ref", "label"), "line_ref", "left")
    )
    wrong, square = F.col("label") == 1, F.pow(F.col("x").cast("double"), F.lit(2.0))
    sums = lines.groupBy("provider_code", "funding_cluster").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("label").alias("n_reviewed"),
        F.sum("x").alias("all_x"),
        F.sum(F.when(F.col("label").isNotNull(), F.col("x"))).cast("double").alias("reviewed_x"),
        F.coalesce(F.sum(F.when(wrong, F.col("x"))), F.lit(0)).cast("double").alias("wrong_x"),
        F.coalesce(F.sum(F.when(wrong, square)), F.lit(0.0)).alias("wrong_squares"),
        F.coalesce(F.sum(F.when(~wrong, square)), F.lit(0.0)).alias("right_squares"),
    )
    n, total = F.col("n_reviewed").cast("double"), F.col("n_lines").cast("double")
    # The squared distance from the ratio's line, apart for lines with and without a discrepancy.
    spread = F.pow(1 - F.col("rate"), F.lit(2.0)) * F.col("wrong_squares") + F.pow("rate", F.lit(2.0)) * F.col("right_squares")
    error = total * F.sqrt((1 - n / total) / n * spread / (n - 1))
    return sums.withColumn("rate", F.when(n > 0, F.col("wrong_x") / F.col("reviewed_x"))).select(
        "provider_code",
        "funding_cluster",
        "n_lines",
        "n_reviewed",
        F.round("all_x", 2).cast("decimal(24,2)").alias("amount"),
        "rate",
        (F.col("rate") * F.col("all_x").cast("double")).alias("exposure"),
        F.when(n > 1, error).alias("standard_error"),
    )


def find_discrepancy_patterns(priced: DataFrame, labels: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """How often reviewers found discrepancies among the lines that share up to three attribute values.

    A pattern is listed if it holds for at least ``min_share`` of the reviewed
    lines.  Lines are counted per full combination of values first, so only
    those counts are spread over the patterns.
    """
    lines = priced.where("line_ref <> 0").select("line_ref", *PATTERN_COLUMNS).join(labels.select("line_ref", "label"), "line_ref").distinct()
    counts = lines.groupBy(*PATTERN_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("found"))
    chosen = [[F.col(c) for c in names] for size in range(PATTERN_SIZE + 1) for names in combinations(PATTERN_COLUMNS, size)]
    patterns = counts.groupingSets(chosen, *[F.col(c) for c in PATTERN_COLUMNS]).agg(
        F.sum("n").alias("n_lines"), F.sum("found").alias("n_discrepancies"), F.grouping_id().alias("unnamed")
    )
    nothing_named = F.col("unnamed") == (1 << len(PATTERN_COLUMNS)) - 1
    everything = counts.agg(F.sum("n").alias("n"), F.sum("found").alias("found"))
    n, found = everything.select("n").scalar(), everything.select("found").scalar()
    rate = F.col("n_discrepancies") / F.col("n_lines")
    # Decimals, so that exactly the least share is enough.
    return patterns.where(~nothing_named & (F.col("n_lines") >= F.lit(Decimal(str(min_share))) * n)).select(
        *PATTERN_COLUMNS,
        "n_lines",
        "n_discrepancies",
        rate.alias("rate"),
        F.when(found > 0, rate / (found / n)).alias("lift"),
    )
