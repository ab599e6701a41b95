"""The funding pipeline over one delivery folder, as lazy DataFrames.

``FundingPipeline`` names each stage of the pipeline (clean lines, clean
rates, merged, priced, dimensions, fact, current statement, reconciliation)
as a lazily built DataFrame over the landed tables.  Nothing runs until a
job writes or collects a result, so each job is one Catalyst plan: filters
and column pruning reach the Parquet scans and repeated sub-plans share
their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.operators import cleaning, matching, pricing, reconcile, star
from loadledger.sources.tables import read_table


class FundingPipeline:
    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        rate_cols: tuple[str, str] = pricing.CURRENT_RATES,
        clean_lines: DataFrame | None = None,
        statement: DataFrame | None = None,
        raw_lines: DataFrame | None = None,
    ):
        """``raw_lines``, ``clean_lines`` and ``statement`` replace the landed
        inputs when given (for jobs that keep those tables themselves).
        A field code with two remaining rate rows doubles its lines (rows
        join as a bag)."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.rate_cols = rate_cols
        self._clean_lines = clean_lines
        self._statement = statement
        self._raw_lines = raw_lines

    # -- landed tables -------------------------------------------------
    @cached_property
    def raw_lines(self) -> DataFrame:
        if self._raw_lines is not None:
            return self._raw_lines
        return read_table(self.spark, self.tables_dir, "enrolment_lines")

    @cached_property
    def raw_rates(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "rate_card")

    @cached_property
    def raw_statement(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "funding_statement")

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "review_outcomes")

    # -- cleaning and matching -----------------------------------------
    @cached_property
    def complete_lines(self) -> DataFrame:
        """Lines without missing values, cleaned row by row but not deduplicated.

        Good for anything that only needs distinct values (codes, courses):
        those are the same with or without repeated rows, and this plan has
        no shuffle.
        """
        if self._clean_lines is not None:
            return self._clean_lines
        raw = self.raw_lines
        return cleaning.finish_clean_lines(cleaning.drop_incomplete_lines(raw), raw.columns)

    @cached_property
    def clean_lines(self) -> DataFrame:
        if self._clean_lines is not None:
            return self._clean_lines
        return cleaning.clean_enrolment_lines(self.raw_lines)

    @cached_property
    def clean_rates(self) -> DataFrame:
        return self.rate_index.select(self.raw_rates.columns)

    @cached_property
    def rate_index(self) -> DataFrame:
        """Clean rate rows with per-code facts, as a local table of this pipeline.

        The rate card is reference data of fixed size (a few hundred rows) that
        a job reads several times.  Each pipeline reads it anew, so a replaced
        card is never mixed up with the one before.
        """
        rows = matching.rate_index(cleaning.clean_rate_card(self.raw_rates))
        return self.spark.createDataFrame(rows.collect(), rows.schema)

    @cached_property
    def line_code_set(self) -> DataFrame:
        """Distinct field codes of the lines (a map-side combined aggregate)."""
        return self.complete_lines.select("foe_code").where(F.col("foe_code").isNotNull()).distinct()

    @cached_property
    def variable_codes(self) -> DataFrame:
        idx = self.rate_index
        return idx.where(F.col("_variable") & F.col("_first")).select("foe_code")

    @cached_property
    def remaining_rates(self) -> DataFrame:
        idx = self.rate_index
        return idx.where(~F.col("_variable")).select(self.raw_rates.columns)

    @cached_property
    def rate_code_set(self) -> DataFrame:
        return self.rate_index.where(F.col("_first")).select("foe_code")

    @cached_property
    def orphan_codes(self) -> DataFrame:
        return self.line_code_set.join(self.rate_code_set, "foe_code", "left_anti")

    @cached_property
    def merged(self) -> DataFrame:
        return matching.merge_enrolments_rates(
            self.clean_lines,
            self.clean_rates,
            codes=self.line_code_set,
            index=self.rate_index,
        )

    @cached_property
    def priced_unfilled(self) -> DataFrame:
        return pricing.price_rows(self.merged, self.rate_cols)

    @cached_property
    def priced(self) -> DataFrame:
        return pricing.fill_missing(self.priced_unfilled)

    # -- star schema ---------------------------------------------------
    # The dimensions need only the rate card and small code sets, never the
    # deduplicated lines, so a job that also builds the fact shuffles the
    # lines once.
    @cached_property
    def dim_field(self) -> DataFrame:
        return star.dim_field_from_parts(self.remaining_rates, self.variable_codes, self.orphan_codes)

    @cached_property
    def dim_cluster(self) -> DataFrame:
        return star.dim_cluster_from_parts(
            self.remaining_rates, self.variable_codes, self.orphan_codes, self.line_code_set
        )

    @cached_property
    def kept_lines(self) -> DataFrame:
        """Complete lines whose code has a rate (the lines that reach the merge).

        The rated codes are a broadcast of fixed size; orphan codes would be
        derived from the lines, and joining them shuffles all lines by code.
        """
        return self.complete_lines.join(F.broadcast(self.rate_code_set), "foe_code", "left_semi")

    @cached_property
    def dim_course(self) -> DataFrame:
        return star.dim_course(self.kept_lines)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_funding(self.priced, self.dim_cluster)

    @cached_property
    def fact_with_cluster(self) -> DataFrame:
        return star.fact_funding(self.priced, self.dim_cluster, keep_cluster_text=True)

    def star_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_field": self.dim_field,
            "dim_cluster": self.dim_cluster,
            "dim_course": self.dim_course,
            "fact_funding": self.fact,
        }

    def wide_star_tables(self) -> dict[str, DataFrame]:
        """The star before its storage casts: bigint keys, unrounded measures."""
        fact = star.fact_rows(self.priced).join(self.dim_cluster, "funding_cluster", "left")
        named = self.remaining_rates.select(
            "foe_code", F.coalesce(F.col("foe_detailed"), F.lit(star.PLACEHOLDER)).alias("foe_name")
        )
        marked = self.variable_codes.unionByName(self.orphan_codes.select("foe_code")).select(
            "foe_code", F.lit(star.PLACEHOLDER).alias("foe_name")
        )
        return {
            "dim_field": named.unionByName(marked).distinct(),
            "dim_cluster": self.dim_cluster,
            "dim_course": self.kept_lines.where(F.col("course_id") != 0)
            .select("course_id", F.col("course_type_broad").alias("course_type"))
            .distinct(),
            "fact_funding": fact.select(
                "provider_code",
                "foe_code",
                "cluster_code",
                "course_id",
                "eftsl",
                "csp_student_contribution",
                "csp_commonwealth_contribution",
            ),
        }

    # -- reconciliation ------------------------------------------------
    @cached_property
    def statement_now(self) -> DataFrame:
        if self._statement is not None:
            return self._statement
        return reconcile.current_statement(self.raw_statement)

    def reconciliation(self, threshold=reconcile.DEFAULT_THRESHOLD) -> DataFrame:
        return reconcile.reconcile(self.fact_with_cluster, self.statement_now, self.dim_field, threshold)
