"""Named jobs of the funding pipeline, each a function of (spark, tables_dir).

``tables_dir`` is the folder holding the landed Parquet tables
(``enrolment_lines``, ``rate_card``, ``funding_statement``,
``review_outcomes``).  Jobs that publish a table write it under the shared
folder (see :mod:`loadledger.session`) and return what was written, read
back; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadledger.operators import accounting, checks, cleaning, follow_up, matching, pricing, profiling, reconcile, reports
from loadledger.functions.text import strip_ws
from loadledger.ml import prepare
from loadledger.plans.pipeline import FundingPipeline
from loadledger.schemas import ENROLMENT_LINES
from loadledger.session import job_dir
from loadledger.sources.tables import read_table, require_declared_columns
from loadledger.sources.workbooks import read_workbooks
from loadledger.streaming.statement import upsert_statement


def _write_parquet(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a job's result to a folder of this run and read it back; other runs keep theirs."""
    path = job_dir(spark, job, fresh=True)
    df.write.parquet(path)
    return spark.read.parquet(path)


# -- landing and cleaning ----------------------------------------------------
def ingest_enrolment_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw enrolment lines with their declared schema, replacing earlier loads."""
    require_declared_columns(spark, tables_dir, "enrolment_lines")
    raw = read_table(spark, tables_dir, "enrolment_lines")
    return _write_parquet(spark, raw, "raw_enrolment_lines")


def land_workbooks(
    spark: SparkSession, workbook_dir: str, table_path: str, sheet: str = "Sheet1",
    schema: T.StructType = ENROLMENT_LINES, header_map: dict[str, str] | None = None,
) -> DataFrame:
    """Land every .xlsx workbook under ``workbook_dir`` as the raw enrolment table.

    The workbooks are decoded in parallel, one file per task slot, and typed
    by the declared schema; the landed table replaces the earlier one.
    ``header_map`` gives the column name of each sheet header that differs from
    it; with ``schema=RATE_CARD`` a rate card lands the same way.
    """
    raw = read_workbooks(spark, workbook_dir, sheet, schema, header_map)
    raw.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def drop_incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines without a missing value outside the two optional course attributes; grand-total rows go."""
    return cleaning.drop_incomplete_lines(FundingPipeline(spark, tables_dir).raw_lines)


def drop_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of raw lines equal in every column, compared before any trimming."""
    return cleaning.drop_duplicate_rows(FundingPipeline(spark, tables_dir).raw_lines)


def strip_text_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with Unicode white space stripped from both ends of every text cell."""
    raw = FundingPipeline(spark, tables_dir).raw_lines
    text = cleaning.string_columns(raw)
    return cleaning.strip_text_columns(raw).select("source_file", "line_ref", *[c for c in text if c != "source_file"])


def split_funding_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's funding group split into nation and funding type at the first separators."""
    raw = FundingPipeline(spark, tables_dir).raw_lines.where(F.col("line_ref").isNotNull())
    stripped = raw.select("line_ref", strip_ws("funding_group").alias("funding_group"))
    return cleaning.split_funding_group(stripped, keep=True)


def cast_line_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four float ids of complete lines as integers, truncated toward zero."""
    complete = cleaning.drop_incomplete_lines(FundingPipeline(spark, tables_dir).raw_lines)
    return cleaning.cast_ids(complete).select("line_ref", *cleaning.LINE_ID_COLUMNS)


def clean_enrolment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines, written as the clean enrolment table."""
    return _write_parquet(spark, FundingPipeline(spark, tables_dir).clean_lines, "clean_enrolment_lines")


def clean_rate_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rate card, written as the clean rate table."""
    return _write_parquet(spark, FundingPipeline(spark, tables_dir).clean_rates, "clean_rate_card")


def strip_code_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-card field names without their leading code and separator."""
    raw = FundingPipeline(spark, tables_dir).raw_rates
    return cleaning.strip_code_prefix(raw).select("foe_code", *cleaning.CODE_PREFIXED_COLUMNS)


def recode_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate card's E312 and E392 indicators recoded to Yes or No."""
    raw = FundingPipeline(spark, tables_dir).raw_rates
    return cleaning.recode_indicators(raw).select("foe_code", "funding_cluster", *profiling.INDICATOR_COLUMNS)


def preview_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five clean lines in a stated order, for a quick look."""
    lines = FundingPipeline(spark, tables_dir).clean_lines
    top = profiling.preview(lines, ["line_ref", "source_file", "unit_level_name", "extracted_at"])
    return top.select(
        "line_ref", "source_file", "provider_code", "course_id", "unit_id", "foe_code", "unit_level_name", "eftsl", "extracted_at"
    )


def probe_code_pattern(spark: SparkSession, tables_dir: str, pattern: str = "130101|990000") -> DataFrame:
    """Clean lines whose field code, written as an integer, matches a regular expression."""
    lines = FundingPipeline(spark, tables_dir).clean_lines
    hit = F.coalesce(F.col("foe_code").cast("string").rlike(pattern), F.lit(False))
    return lines.where(hit).select("line_ref", "provider_code", "foe_code", "eftsl")


# -- key audit and matching ----------------------------------------------------
def orphan_field_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line field codes with no rate row, with their clean line counts."""
    p = FundingPipeline(spark, tables_dir)
    return matching.orphan_codes(p.clean_lines, p.clean_rates)


def variable_field_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-card codes whose cluster varies with E312 or E392, with their row counts."""
    return matching.variable_codes(FundingPipeline(spark, tables_dir).clean_rates)


def keys_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every line field code has a rate, and how many codes do not."""
    p = FundingPipeline(spark, tables_dir)
    return matching.keys_covered(p.complete_lines, p.clean_rates)


def merge_enrolments_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged lines and rates, written as the merged table.

    A rate code with two remaining rows doubles its lines.  Such codes are
    written as a table of their own, which :func:`repeated_rate_codes` gives.
    """
    pipeline = FundingPipeline(spark, tables_dir)
    _write_parquet(spark, matching.repeated_rate_codes(pipeline.rate_index), "repeated_rate_codes")
    return _write_parquet(spark, pipeline.merged, "merged")


def repeated_rate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate codes whose lines the merge multiplies, because several rate rows remain for them."""
    return matching.repeated_rate_codes(FundingPipeline(spark, tables_dir).rate_index)


def resolve_variable_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of variable codes priced at the rate row their course attributes select."""
    p = FundingPipeline(spark, tables_dir)
    return matching.resolve_variable_rates(p.clean_lines, p.clean_rates)


# -- pricing -------------------------------------------------------------------
PRICED_COLUMNS = [
    "provider_code",
    "line_ref",
    "course_id",
    "course_type_broad",
    "unit_id",
    "foe_code",
    "funding_nation",
    "funding_type",
    "funding_cluster",
    "eftsl",
    "foe_detailed",
    "is_funding_cluster_variable",
    "foe_error",
    "special_code",
    "csp_student_contribution",
    "csp_commonwealth_contribution",
    "total_funding",
    "overload",
]


def price_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced and filled merged rows; the full table is written, key columns returned."""
    written = _write_parquet(spark, FundingPipeline(spark, tables_dir).priced, "priced")
    return written.select(PRICED_COLUMNS)


def fill_missing_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows with contributions, every missing number 0 and text '0'."""
    p = FundingPipeline(spark, tables_dir)
    filled = pricing.fill_missing(pricing.add_contributions(p.merged))
    return filled.select(
        "line_ref", "course_id", "foe_code", "funding_cluster", "funding_type", "foe_error", "special_code", "eftsl"
    )


def list_flagged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stub rows that set aside orphan and variable field codes."""
    priced = FundingPipeline(spark, tables_dir).priced
    flagged = priced.where((F.col("foe_error") == 1) | (F.col("special_code") == 1))
    kind = F.when(F.col("foe_error") == 1, F.lit("orphan")).otherwise(F.lit("variable"))
    return flagged.select("foe_code", kind.alias("kind"), "foe_error", "special_code")


def missing_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the priced rows ranked by missing values before the fill."""
    return profiling.missing_ranking(FundingPipeline(spark, tables_dir).priced_unfilled)


def price_grandfathered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commonwealth funding at current and grandfathered rates per provider and field."""
    return reports.price_grandfathered(FundingPipeline(spark, tables_dir).priced)


# -- star schema and checks ----------------------------------------------------
def dim_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field dimension: code and detailed name, placeholder '0' for codes without a rate."""
    return FundingPipeline(spark, tables_dir).dim_field


def dim_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster dimension numbered in first-seen order, placeholder included."""
    return FundingPipeline(spark, tables_dir).dim_cluster


def dim_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course dimension: course id and degree level of real courses."""
    return FundingPipeline(spark, tables_dir).dim_course


def fact_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding fact: one row per rated supported place with stored load and contributions."""
    return FundingPipeline(spark, tables_dir).fact


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or null keys of the three dimensions."""
    return checks.check_primary_keys(FundingPipeline(spark, tables_dir).wide_star_tables())


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required warehouse columns that hold nulls."""
    return checks.check_not_null(FundingPipeline(spark, tables_dir).wide_star_tables())


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys missing from their dimension."""
    tables = FundingPipeline(spark, tables_dir).wide_star_tables()
    return checks.check_foreign_keys(tables["fact_funding"], tables)


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse values outside declared integer ranges, text lengths or decimal precision."""
    return checks.conform_types(FundingPipeline(spark, tables_dir).wide_star_tables())


# -- reconciliation -------------------------------------------------------------
def current_funding_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest statement line per key, written as a new current statement table."""
    statement = FundingPipeline(spark, tables_dir).raw_statement
    return upsert_statement(spark, statement, job_dir(spark, "current_statement", fresh=True), replace=True)


def reconcile_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calculated against stated funding per provider, cluster and field, flagged at 10%."""
    return FundingPipeline(spark, tables_dir).reconciliation()


def variance_flags(spark: SparkSession, tables_dir: str, threshold: float | str | None = 10) -> DataFrame:
    """Delta, percent gap and flag of each reconciliation row at a chosen threshold."""
    return reconcile.variance_flags(FundingPipeline(spark, tables_dir).reconciliation(), threshold)


def filter_reconciliation(
    spark: SparkSession, tables_dir: str, cluster: str = "Funding Cluster 2", code_part: str = " 01 "
) -> DataFrame:
    """Reconciliation rows of one cluster whose padded code contains a given part."""
    return reconcile.filter_reconciliation(FundingPipeline(spark, tables_dir).reconciliation(), cluster, code_part)


def reconciliation_kpis(
    spark: SparkSession, tables_dir: str, cluster: str = "Funding Cluster 2", code_part: str = " 01 "
) -> DataFrame:
    """Headline totals of the filtered reconciliation, gap percent as a ratio of sums."""
    return reconcile.reconciliation_kpis(filter_reconciliation(spark, tables_dir, cluster, code_part))


def reconciliation_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted clusters of the reconciliation, for a filter list."""
    return reconcile.reconciliation_clusters(FundingPipeline(spark, tables_dir).reconciliation())


def format_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display text of each reconciliation row."""
    return reconcile.format_report(FundingPipeline(spark, tables_dir).reconciliation())


def provider_gap_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten providers with the largest absolute funding gap."""
    return reconcile.provider_gap_ranking(FundingPipeline(spark, tables_dir).reconciliation())


def cluster_field_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding, gap and share of flagged providers per cluster and field."""
    return reconcile.cluster_field_gaps(FundingPipeline(spark, tables_dir).reconciliation())


def provider_statement_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider, keys and amounts present on only one side of the reconciliation."""
    p = FundingPipeline(spark, tables_dir)
    return reconcile.statement_coverage(p.fact_with_cluster, p.statement_now)


def statement_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement revision in issue order with its change in amount, to audit late revisions."""
    return reconcile.statement_revisions(FundingPipeline(spark, tables_dir).raw_statement)


def explain_funding_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each funding gap split into lines counted twice, unpriced variable codes and what neither explains."""
    p = FundingPipeline(spark, tables_dir)
    varies = F.broadcast(p.variable_codes.withColumn("_varies", F.lit(True)))
    lines = cleaning.counted_clean_lines(p.raw_lines).join(varies, "foe_code", "left").where("_n > 1 or _varies").drop("_varies")
    lines = _write_parquet(spark, lines, "lines_behind_gaps")
    again = accounting.expand_copies(lines.where("_n > 1").withColumn("_n", F.col("_n") - 1), "_n")
    repeated = FundingPipeline(spark, tables_dir, clean_lines=again)
    variable = matching.resolve_variable_rates(lines.drop("_n"), p.clean_rates)
    return reconcile.explained_gaps(p.reconciliation(), repeated.fact_with_cluster, variable)


# -- accounts of the workbooks ---------------------------------------------------
def check_workbook_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workbook against its own grand-total row, to find lines or loads that are missing."""
    return accounting.workbook_totals(FundingPipeline(spark, tables_dir).raw_lines)


def account_enrolment_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and load of each workbook by what became of them; rows that weren't priced are written for follow-up."""
    p = FundingPipeline(spark, tables_dir)
    outcomes = accounting.row_outcomes(p.raw_lines, p.rate_index)
    left_out = _write_parquet(spark, accounting.expand_copies(outcomes.where("outcome <> 'priced'"), "n_rows"), "left_out_lines")
    return accounting.load_by_outcome(accounting.with_priced_rest(p.raw_lines, left_out))


# -- overviews and profiles ---------------------------------------------------------
def eftsl_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load by nation, degree level and fee type with every subtotal."""
    return reports.eftsl_overview(FundingPipeline(spark, tables_dir).priced)


def csp_payment_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supported-place payment by course, unit, field and cluster, and in total."""
    return reports.csp_payment_overview(FundingPipeline(spark, tables_dir).priced)


def field_load_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load by broad, narrow and detailed field with rollup subtotals."""
    return reports.field_load_by_level(FundingPipeline(spark, tables_dir).clean_lines)


def overload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and load above 3 EFTSL per provider and degree level."""
    return reports.overload_report(FundingPipeline(spark, tables_dir).clean_lines)


def approx_load_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate load quartiles and 90th percentile per funding type."""
    return reports.approx_load_quantiles(FundingPipeline(spark, tables_dir).clean_lines)


def approx_distinct_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct units and courses per field code."""
    return reports.approx_distinct_units(FundingPipeline(spark, tables_dir).clean_lines)


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, type, position and non-null count of each raw line column."""
    return profiling.profile_shape(FundingPipeline(spark, tables_dir).raw_lines)


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the numeric line columns."""
    return profiling.profile_numeric(FundingPipeline(spark, tables_dir).raw_lines)


def profile_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw lines and the raw rate card."""
    p = FundingPipeline(spark, tables_dir)
    return profiling.missing_counts(p.raw_lines, "enrolment_lines").unionByName(
        profiling.missing_counts(p.raw_rates, "rate_card")
    )


def funding_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each raw funding group value, most frequent first."""
    counts = profiling.value_counts(FundingPipeline(spark, tables_dir).raw_lines, "funding_group")
    return counts.orderBy(F.col("n").desc(), F.col("funding_group"))


def indicator_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of the two rate-card indicators before and after recoding."""
    return profiling.indicator_value_counts(FundingPipeline(spark, tables_dir).raw_rates)


# -- after the reconciliation ---------------------------------------------------
def allocate_stated_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stated amount shared among the courses that earned it, to the cent."""
    p = FundingPipeline(spark, tables_dir)
    return follow_up.allocate_stated_funding(p.fact_with_cluster, p.statement_now)


def track_funding_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's gap between calculated and stated funding at the end of each month."""
    p = FundingPipeline(spark, tables_dir)
    return follow_up.track_funding_gaps(p.priced, p.raw_statement)


def estimate_discrepancy_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding that rests on lines with discrepancies, estimated from the reviewed lines."""
    p = FundingPipeline(spark, tables_dir)
    return follow_up.estimate_discrepancy_exposure(p.priced, prepare.latest_review_labels(p.raw_reviews))


def find_discrepancy_patterns(spark: SparkSession, tables_dir: str, min_share: float = follow_up.MIN_SHARE) -> DataFrame:
    """Rates of discrepancy under each common combination of line attributes."""
    p = FundingPipeline(spark, tables_dir)
    return follow_up.find_discrepancy_patterns(p.priced, prepare.latest_review_labels(p.raw_reviews), min_share)
