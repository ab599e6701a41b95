"""Matching enrolment lines to the rate card by field code.

The rate card is small and of fixed size (one or two rows per field code),
while enrolment lines grow with the data.  Every join here therefore keeps
the lines where they are and brings the rate side to them: Spark's planner
broadcasts the rate-side relations when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks
the runtime size of aggregated key sets), falling back to a shuffled join
otherwise.  The full outer join of lines and rates is planned as a left
join of the lines plus the rate rows that no line uses, so no shuffle of the
line side is needed and a hot field code cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from loadledger.functions.money import LOAD_TYPE
from loadledger.functions.text import reads_as_number

RATE_VALUE_COLUMNS = (
    "funding_cluster",
    "max_student_contrib",
    "commonwealth_contrib",
    "max_student_contrib_gf",
    "commonwealth_contrib_gf",
    "is_funding_cluster_variable",
    "special_course_code",
    "max_contrib_indicator",
    "foe_detailed_title",
    "foe_detailed",
    "foe_narrow",
    "foe_broad",
)


def line_codes(lines: DataFrame) -> DataFrame:
    """Distinct non-null field codes of the lines with their line counts (small)."""
    return lines.where(F.col("foe_code").isNotNull()).groupBy("foe_code").agg(F.count(F.lit(1)).alias("n_lines"))


def rate_codes(rates: DataFrame) -> DataFrame:
    return rates.select("foe_code").where(F.col("foe_code").isNotNull()).distinct()


def variable_codes(rates: DataFrame) -> DataFrame:
    """Codes with any rate row whose cluster varies with E312 or E392.

    Returns one row per code with ``n_rate_rows``, the code's number of rows.
    """
    is_var = (F.col("is_funding_cluster_variable") == F.lit("Yes")).cast("int")
    return (
        rates.groupBy("foe_code")
        .agg(F.max(is_var).alias("_var"), F.count(F.lit(1)).alias("n_rate_rows"))
        .where(F.col("_var") == 1)
        .select("foe_code", "n_rate_rows")
    )


def rate_index(rates: DataFrame) -> DataFrame:
    """Clean rate rows with per-code facts from one window over the code.

    ``_variable``: some row of the code varies with E312 / E392;
    ``_rows``: the code's number of rows; ``_first``: one row per code.
    The rate card is small and of fixed size, so one pass gives everything
    the matching needs, and callers may cache the result.
    """
    by_code = Window.partitionBy("foe_code")
    is_var = (F.col("is_funding_cluster_variable") == F.lit("Yes")).cast("int")
    order = Window.partitionBy("foe_code").orderBy(*[F.col(c).asc_nulls_first() for c in rates.columns])
    return rates.select(
        "*",
        (F.coalesce(F.max(is_var).over(by_code), F.lit(0)) == 1).alias("_variable"),
        F.count(F.lit(1)).over(by_code).alias("_rows"),
        (F.row_number().over(order) == 1).alias("_first"),
    )


def orphan_codes(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct line codes without any rate row, with their line counts."""
    return line_codes(lines).join(rate_codes(rates), "foe_code", "left_anti")


def keys_covered(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """One row: does every line code occur in the rate card, and how many do not."""
    missing = orphan_codes(lines, rates).agg(F.count(F.lit(1)).alias("n_missing"))
    return missing.select((F.col("n_missing") == 0).alias("covered"), F.col("n_missing").cast("bigint"))


def assert_unique(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Pass ``df`` through, failing the job if a key repeats.

    Meant for small relations (rate card, dimensions): the check runs inside
    the plan, so nothing is collected to the driver.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    key_text = F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    checked = df.withColumn(
        "_n", F.when(n > 1, F.raise_error(F.concat(F.lit(f"repeated key in {what}: "), key_text))).otherwise(n)
    )
    # Filtering on the checked count keeps the check in the plan (an unused
    # column would be pruned away).
    return checked.where(F.col("_n") > 0).drop("_n")


def used_codes(lines: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    return (codes if codes is not None else line_codes(lines)).select("foe_code")


def repeated_rate_codes(index: DataFrame) -> DataFrame:
    """Codes with more than one remaining rate row, and how many they have: their lines are multiplied."""
    repeated = index.where(~F.col("_variable") & F.col("_first") & (F.col("_rows") > 1))
    return repeated.select("foe_code", F.col("_rows").cast("long").alias("n_rates"))


def merge_enrolments_rates(
    lines: DataFrame,
    rates: DataFrame,
    codes: DataFrame | None = None,
    index: DataFrame | None = None,
    flag_rows: bool = False,
) -> DataFrame:
    """Clean lines joined to clean rates, with orphan and variable codes set aside.

    Output is the union of
    (a) lines whose code has a rate row, left-joined to the rate rows of
        non-variable codes (lines of variable codes keep null rate columns),
        plus rate rows that no line uses, all with ``foe_error = 0`` and
        ``special_code = 0``;
    (b) one key-only stub per orphan code with ``foe_error = 1``;
    (c) one key-only stub per variable code with ``special_code = 1``.
    Lines of orphan codes are dropped.  Lines with a null code stay, unmatched.
    A code with two remaining rate rows doubles its lines; see :func:`repeated_rate_codes`.

    ``codes`` may give the distinct line codes from an earlier, cheaper plan
    (for example the complete lines before their dedup, which have the same
    codes), so the code set does not need the deduplicated lines.  ``index``
    may give :func:`rate_index` of ``rates`` (for example cached).

    ``flag_rows=True`` keeps the real lines instead: lines of orphan codes
    stay with ``foe_error = 1``, lines of variable codes get
    ``special_code = 1``, and no stubs are added, so the merged rows keep
    all the load of the lines.
    """
    idx = index if index is not None else rate_index(rates)
    var_codes = idx.where(F.col("_variable") & F.col("_first")).select("foe_code")
    remaining = idx.where(~F.col("_variable"))
    remaining = remaining.select(rates.columns)
    all_codes = idx.where(F.col("_first")).select("foe_code")

    # Rate side of the line join: remaining rate rows, plus one marker row per
    # variable code so that its lines survive with null rate columns.
    lookup = remaining.select("foe_code", *RATE_VALUE_COLUMNS).withColumn("_rated", F.lit(True)).unionByName(
        var_codes.withColumn("_rated", F.lit(True)), allowMissingColumns=True
    )
    joined_lines = lines.join(lookup, "foe_code", "left")
    if flag_rows:
        var_flag = var_codes.select("foe_code", F.lit(1).alias("_var_line"))
        flagged = joined_lines.join(var_flag, "foe_code", "left").select(
            "*",
            F.when(F.col("_rated").isNull() & F.col("foe_code").isNotNull(), 1).otherwise(0).alias("foe_error"),
            F.coalesce(F.col("_var_line"), F.lit(0)).alias("special_code"),
        )
        unused = remaining.join(used_codes(lines, codes), "foe_code", "left_anti")
        out = flagged.drop("_rated", "_var_line").unionByName(
            unused.withColumn("foe_error", F.lit(0)).withColumn("special_code", F.lit(0)), allowMissingColumns=True
        )
        return out.select([c for c in lines.columns] + list(RATE_VALUE_COLUMNS) + ["foe_error", "special_code"])
    matched = joined_lines.where(F.col("_rated").isNotNull() | F.col("foe_code").isNull())

    used = used_codes(lines, codes)
    unused_rates = remaining.join(used, "foe_code", "left_anti")

    joined = (
        matched.drop("_rated")
        .unionByName(unused_rates, allowMissingColumns=True)
        .withColumn("foe_error", F.lit(0))
        .withColumn("special_code", F.lit(0))
    )
    orphans = used.join(all_codes, "foe_code", "left_anti")
    orphan_stubs = orphans.select("foe_code", F.lit(1).alias("foe_error"))
    variable_stubs = var_codes.select("foe_code", F.lit(1).alias("special_code"))
    merged = joined.unionByName(orphan_stubs, allowMissingColumns=True).unionByName(
        variable_stubs, allowMissingColumns=True
    )
    order = [c for c in lines.columns] + list(RATE_VALUE_COLUMNS) + ["foe_error", "special_code"]
    return merged.select(order)


def remaining_rates(rates: DataFrame) -> DataFrame:
    """Rate rows of codes whose cluster does not vary."""
    return rates.join(variable_codes(rates).select("foe_code"), "foe_code", "left_anti")


def resolve_variable_rates(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Price lines of variable codes by the E312 / E392 rule.

    For a code with a rate row marked for E312 = 27, that row applies when the
    line's e312_code reads as 27; for a code with a row marked for E392 = 8,
    that row applies when e392_code reads as 8; otherwise the code's default
    row (neither marker) applies.  E312 takes precedence over E392.
    """
    var_codes = variable_codes(rates).select("foe_code")
    rate_struct = F.struct(
        F.col("funding_cluster"), F.col("max_student_contrib"), F.col("commonwealth_contrib")
    )
    special = F.col("special_course_code") == "Yes"
    indicator = F.col("max_contrib_indicator") == "Yes"
    options = (
        rates.join(var_codes, "foe_code", "left_semi")
        .groupBy("foe_code")
        .agg(
            F.min(F.when(special, rate_struct)).alias("e312_rate"),
            F.min(F.when(indicator & ~special, rate_struct)).alias("e392_rate"),
            F.min(F.when(~special & ~indicator, rate_struct)).alias("default_rate"),
        )
    )
    chosen = F.coalesce(
        F.when(reads_as_number("e312_code", 27), F.col("e312_rate")),
        F.when(reads_as_number("e392_code", 8), F.col("e392_rate")),
        F.col("default_rate"),
    )
    eligible = (F.col("funding_nation") == "Domestic") & (F.col("funding_type") == "C'wealth Supported")
    zero = F.lit(0).cast("decimal(31,12)")
    priced = lines.join(options, "foe_code", "inner").withColumn("_rate", chosen)
    return priced.select(
        "line_ref",
        "provider_code",
        "foe_code",
        F.col("_rate.funding_cluster").alias("funding_cluster"),
        F.col("eftsl").cast(LOAD_TYPE).alias("eftsl"),
        F.when(eligible, F.col("_rate.max_student_contrib") * F.col("eftsl")).otherwise(zero).alias(
            "csp_student_contribution"
        ),
        F.when(eligible, F.col("_rate.commonwealth_contrib") * F.col("eftsl")).otherwise(zero).alias(
            "csp_commonwealth_contribution"
        ),
    )
