"""Reconciliation of calculated funding with the government's statement.

Both sides are aggregated to one row per (provider, cluster, field) before
they meet, and both are grouped by the same three key expressions, so the
full outer join reuses the aggregates' hash partitioning instead of
shuffling again.  Statement revisions are resolved with a max over
(issued_at, statement_id), an aggregate that combines map-side, so a key
with many revisions never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.codes import code_from_text, padded_code
from loadledger.functions.money import flag_at, pct_gap
from loadledger.functions.text import strip_ws

RECON_KEY = ["provider_code", "funding_cluster", "foe_code"]
DEFAULT_THRESHOLD = 10.0


def keyed_statement_lines(statement: DataFrame) -> DataFrame:
    """Statement lines with their normalised key (trimmed cluster, integer code)."""
    return statement.select(
        F.col("provider_code"),
        strip_ws("funding_cluster").alias("funding_cluster"),
        code_from_text("foe_code").alias("foe_code"),
        "statement_id",
        "statement_amount",
        "issued_at",
    )


def latest_per_key(keyed: DataFrame) -> DataFrame:
    """One row per key: the line with the largest (issued_at, statement_id).

    A max is commutative and idempotent, so merging lines in any order, in
    any batch split or twice gives the same result; it combines map-side.
    """
    v = F.struct("issued_at", "statement_id", "statement_amount")
    latest = keyed.groupBy(*RECON_KEY).agg(F.max(v).alias("_v"))
    return latest.select(
        *RECON_KEY,
        F.col("_v.statement_id").alias("statement_id"),
        F.col("_v.statement_amount").alias("statement_amount"),
        F.col("_v.issued_at").alias("issued_at"),
    )


def current_statement(statement: DataFrame) -> DataFrame:
    """The latest line per (provider, trimmed cluster, integer code)."""
    return latest_per_key(keyed_statement_lines(statement))


def internal_funding(fact: DataFrame) -> DataFrame:
    """Stored fact values summed per (provider, cluster text, integer code)."""
    return fact.groupBy(
        F.col("provider_code"), F.col("funding_cluster"), F.col("foe_code").cast("bigint").alias("foe_code")
    ).agg(
        F.sum("eftsl").alias("eftsl"),
        F.sum("csp_commonwealth_contribution").alias("internal"),
    )


def add_variance(df: DataFrame, threshold: float | str | None = DEFAULT_THRESHOLD) -> DataFrame:
    """delta, pct and flagged; rows are marked, never removed."""
    return (
        df.withColumn("delta", F.col("internal") - F.col("external"))
        .withColumn("pct", pct_gap("delta", "external"))
        .withColumn("flagged", flag_at("pct", threshold))
    )


def field_names(fields: DataFrame) -> DataFrame:
    """One name per field code; of several, the first in alphabetical order."""
    return fields.groupBy(F.col("foe_code").cast("bigint").alias("foe_code")).agg(F.min("foe_name").alias("foe_name"))


def reconcile(fact: DataFrame, statement_now: DataFrame, fields: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """One row per key on either side; a missing side counts as zero."""
    internal = internal_funding(fact)
    external = statement_now.select(*RECON_KEY, F.col("statement_amount").alias("external"))
    both = internal.join(external, RECON_KEY, "full")
    rows = both.join(field_names(fields), "foe_code", "left").select(
        "provider_code",
        "funding_cluster",
        padded_code("foe_code").alias("foe_code"),
        "foe_name",
        F.coalesce(F.col("eftsl"), F.lit(0)).cast("decimal(20,4)").alias("eftsl"),
        F.coalesce(F.col("internal"), F.lit(0)).cast("decimal(22,2)").alias("internal"),
        F.coalesce(F.col("external"), F.lit(0)).cast("decimal(22,2)").alias("external"),
    )
    flagged = add_variance(rows, threshold)
    return flagged.withColumn("external_zero", F.col("external") == 0).select(
        "provider_code",
        "funding_cluster",
        "foe_code",
        "foe_name",
        "eftsl",
        "internal",
        "external",
        F.col("delta").cast("decimal(23,2)").alias("delta"),
        "pct",
        "flagged",
        "external_zero",
    )


def variance_flags(recon: DataFrame, threshold: float | str | None = DEFAULT_THRESHOLD) -> DataFrame:
    out = add_variance(recon.select(*RECON_KEY, "internal", "external"), threshold)
    return out.select(*RECON_KEY, F.col("delta").cast("decimal(23,2)").alias("delta"), "pct", "flagged")


def filter_reconciliation(recon: DataFrame, cluster: str | None = None, code_part: str | None = None) -> DataFrame:
    """Optional exact cluster and optional literal substring of the padded code."""
    out = recon
    if cluster:
        out = out.where(F.col("funding_cluster") == F.lit(cluster))
    part = (code_part or "").strip()
    if part:
        out = out.where(F.col("foe_code").contains(F.lit(part)))
    return out


def reconciliation_kpis(rows: DataFrame) -> DataFrame:
    """Totals as a ratio of sums; no rows gives zeros everywhere."""
    totals = rows.agg(
        F.coalesce(F.sum("eftsl"), F.lit(0)).cast("decimal(30,4)").alias("total_eftsl"),
        F.coalesce(F.sum("internal"), F.lit(0)).cast("decimal(32,2)").alias("total_internal"),
        F.coalesce(F.sum("external"), F.lit(0)).cast("decimal(32,2)").alias("total_external"),
    )
    gap = (F.col("total_internal") - F.col("total_external")).cast("decimal(33,2)")
    return totals.withColumn("gap", gap).withColumn("gap_pct", pct_gap("gap", "total_external"))


def reconciliation_clusters(recon: DataFrame) -> DataFrame:
    """Sorted distinct clusters (a handful of rows) with their 1-based position."""
    distinct = recon.select("funding_cluster").distinct()
    pos = F.row_number().over(Window.orderBy(F.col("funding_cluster").cast("binary")))
    return distinct.select(pos.cast("int").alias("position"), "funding_cluster")


def format_report(recon: DataFrame) -> DataFrame:
    """Display text: whole dollars, load to 2 places, percent to 1 place."""

    def dollars(col: str) -> F.Column:
        whole = F.round(F.col(col), 0)
        sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
        return F.concat(sign, F.lit("$"), F.format_number(F.abs(whole), 0))

    pct = F.round(F.col("pct"), 1) + F.lit(0.0)
    return recon.select(
        *RECON_KEY,
        F.call_function("format_number", F.round(F.col("eftsl"), 2), F.lit("#,##0.##")).alias("eftsl_text"),
        dollars("internal").alias("internal_text"),
        dollars("external").alias("external_text"),
        dollars("delta").alias("delta_text"),
        F.concat(F.format_string("%.1f", pct), F.lit("%")).alias("pct_text"),
        F.when(F.col("delta") >= 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"),
        F.when(F.col("flagged"), F.lit("Flag")).otherwise(F.lit("")).alias("flag_text"),
    )


def provider_gap_ranking(recon: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` providers by absolute gap (a top-k report)."""
    per = recon.groupBy("provider_code").agg(
        F.sum("internal").cast("decimal(32,2)").alias("internal"),
        F.sum("external").cast("decimal(32,2)").alias("external"),
        F.count_if(F.col("flagged")).alias("flagged_rows"),
    )
    per = per.withColumn("gap", (F.col("internal") - F.col("external")).cast("decimal(33,2)")).withColumn(
        "gap_pct", pct_gap("gap", "external")
    )
    top_rows = per.orderBy(F.abs(F.col("gap")).desc(), F.col("provider_code").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.abs(F.col("gap")).desc(), F.col("provider_code").asc()))
    return top_rows.select(
        rank.cast("int").alias("rank"),
        "provider_code",
        "internal",
        "external",
        "gap",
        "gap_pct",
        F.col("flagged_rows").cast("bigint"),
    )


def cluster_field_gaps(recon: DataFrame) -> DataFrame:
    per = recon.groupBy("funding_cluster", "foe_code").agg(
        F.sum("eftsl").cast("decimal(30,4)").alias("eftsl"),
        F.sum("internal").cast("decimal(32,2)").alias("internal"),
        F.sum("external").cast("decimal(32,2)").alias("external"),
        F.count(F.lit(1)).alias("providers"),
        F.count_if(F.col("flagged")).alias("flagged_providers"),
    )
    gap = (F.col("internal") - F.col("external")).cast("decimal(33,2)")
    return per.withColumn("gap", gap).select(
        "funding_cluster",
        "foe_code",
        "eftsl",
        "internal",
        "external",
        "gap",
        pct_gap("gap", "external").alias("gap_pct"),
        F.col("providers").cast("bigint"),
        F.col("flagged_providers").cast("bigint"),
    )


def statement_coverage(fact: DataFrame, statement_now: DataFrame) -> DataFrame:
    """Per provider: keys with calculated funding but no statement line, and the reverse.

    A statement line of 0 and a missing statement line look the same in the
    reconciliation (external 0); this report tells them apart, so missing
    statement lines can be chased.  Both sides are aggregated by key first.
    """
    internal = internal_funding(fact).select(*RECON_KEY, F.col("internal"), F.lit(True).alias("_calc"))
    stated = statement_now.select(*RECON_KEY, F.col("statement_amount").alias("external"), F.lit(True).alias("_stated"))
    both = internal.join(stated, RECON_KEY, "full")
    calc_only = F.col("_calc") & F.col("_stated").isNull()
    stated_only = F.col("_stated") & F.col("_calc").isNull()
    return both.groupBy("provider_code").agg(
        F.count_if(F.col("_calc") & F.col("_stated")).alias("keys_matched"),
        F.count_if(calc_only).alias("keys_without_statement"),
        F.count_if(stated_only).alias("keys_without_calculation"),
        F.coalesce(F.sum(F.when(calc_only, F.col("internal"))), F.lit(0)).cast("decimal(22,2)").alias("unstated_internal"),
        F.coalesce(F.sum(F.when(stated_only, F.col("external"))), F.lit(0)).cast("decimal(22,2)").alias("uncalculated_external"),
    )


def statement_revisions(statement: DataFrame) -> DataFrame:
    """Every statement line with its number among the revisions of its key and the change from the one before.

    Revisions are read in issue order, ties by statement_id; the last one is
    current.  The window streams over sorted rows, which spill to disk, so a
    key with very many revisions needs no more memory than others.
    """
    order = Window.partitionBy(*RECON_KEY).orderBy("issued_at", "statement_id")
    revisions = keyed_statement_lines(statement).select(
        "*",
        F.row_number().over(order).alias("revision"),
        F.lag("statement_amount").over(order).alias("previous_amount"),
        F.lead("statement_id").over(order).isNull().alias("is_current"),
    )
    return revisions.select(
        "statement_id",
        *RECON_KEY,
        "revision",
        "issued_at",
        "statement_amount",
        "previous_amount",
        (F.col("statement_amount") - F.col("previous_amount")).cast("decimal(15,2)").alias("change"),
        "is_current",
    )


def explained_gaps(recon: DataFrame, repeated_fact: DataFrame, variable_lines: DataFrame) -> DataFrame:
    """Each gap of the reconciliation, less what two known causes account for.

    ``repeated_fact`` holds the fact rows of lines that were counted again,
    ``variable_lines`` the priced lines of variable codes, which the
    reconciliation leaves out.  A key that only the latter have gets a row too.
    """
    zero = F.lit(0).cast("decimal(22,2)")
    code = padded_code("foe_code").alias("foe_code")
    gaps = recon.select(*RECON_KEY, "delta", zero.alias("repeated"), zero.alias("variable"))
    repeated = internal_funding(repeated_fact).select(
        "provider_code", "funding_cluster", code, zero.alias("delta"), F.col("internal").alias("repeated"), zero.alias("variable"))
    amount = F.round("csp_commonwealth_contribution", 2).cast("decimal(22,2)")
    variable = variable_lines.select(
        "provider_code", "funding_cluster", code, zero.alias("delta"), zero.alias("repeated"), amount.alias("variable"))
    sums = gaps.unionByName(repeated).unionByName(variable).groupBy(*RECON_KEY).agg(
        F.coalesce(F.sum("delta"), zero).cast("decimal(23,2)").alias("delta"),
        F.coalesce(F.sum("repeated"), zero).cast("decimal(22,2)").alias("repeated_amount"),
        F.coalesce(F.sum("variable"), zero).cast("decimal(22,2)").alias("variable_amount"),
    )
    remaining = F.col("delta") - F.col("repeated_amount") + F.col("variable_amount")
    return sums.withColumn("remaining_delta", remaining.cast("decimal(24,2)"))
