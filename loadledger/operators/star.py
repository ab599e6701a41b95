"""The star schema: field, cluster and course dimensions and the funding fact.

Dimensions are distinct projections of the priced (filled) rows, so each is
a map-side combined aggregate whose output is bounded by its key domain.
The fact keeps one row per rated supported-place row; it is never
aggregated, so repeated lines stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.money import stored_load, stored_money
from loadledger.operators.matching import assert_unique
from loadledger.operators.pricing import PAID_TYPE

# The text the fill writes into missing text cells; it marks rows without a
# rate (and stubs) in the dimensions.
PLACEHOLDER = "0"


def segment() -> F.Column:
    """0 for joined rows, 1 for orphan stubs, 2 for variable stubs."""
    return (
        F.when(F.col("foe_error") == 1, F.lit(1)).when(F.col("special_code") == 1, F.lit(2)).otherwise(F.lit(0))
    )


def dim_field(priced: DataFrame) -> DataFrame:
    """Distinct (foe_code, foe_name); unused codes stay, problem codes are named '0'."""
    return priced.select(F.col("foe_code").cast("int").alias("foe_code"), F.col("foe_detailed").alias("foe_name")).distinct()


def dim_cluster(priced: DataFrame, drop_placeholder: bool = False) -> DataFrame:
    """Distinct clusters numbered 1, 2, ... in first-seen order.

    First seen means the smallest (segment, foe_code) pair among the cluster's
    rows, then the cluster text.  The aggregate leaves one row per cluster,
    so the numbering window runs over a handful of rows.
    """
    firsts = priced.groupBy("funding_cluster").agg(F.min(F.struct(segment().alias("s"), F.col("foe_code"))).alias("_first"))
    if drop_placeholder:
        firsts = firsts.where(F.col("funding_cluster") != F.lit(PLACEHOLDER))
    numbered = firsts.withColumn("cluster_code", F.row_number().over(Window.orderBy("_first", "funding_cluster")))
    return numbered.select(F.col("cluster_code").cast("int"), "funding_cluster")


def dim_field_from_parts(remaining: DataFrame, var_codes: DataFrame, orphans: DataFrame) -> DataFrame:
    """The field dimension without touching line rows.

    Every remaining rate row reaches the priced rows (matched to its lines or
    on its own), carrying its name; variable and orphan codes carry the
    placeholder.  So the distinct (code, name) pairs of the priced rows are
    exactly these, and only the small code sets are needed.
    """
    named = remaining.select("foe_code", F.coalesce(F.col("foe_detailed"), F.lit(PLACEHOLDER)).alias("foe_name"))
    marked = var_codes.select("foe_code").unionByName(orphans.select("foe_code")).select(
        "foe_code", F.lit(PLACEHOLDER).alias("foe_name")
    )
    return named.unionByName(marked).select(F.col("foe_code").cast("int").alias("foe_code"), "foe_name").distinct()


def dim_cluster_from_parts(
    remaining: DataFrame, var_codes: DataFrame, orphans: DataFrame, used_codes: DataFrame, drop_placeholder: bool = False
) -> DataFrame:
    """The cluster dimension from the rate card and the small code sets.

    Joined rows (segment 0) are every remaining rate row with its cluster and
    the lines of variable codes in the placeholder cluster; orphan stubs are
    segment 1 and variable stubs segment 2, both in the placeholder cluster.
    """
    def seg(n: int) -> F.Column:
        return F.lit(n).alias("s")

    cluster = F.coalesce(F.col("funding_cluster"), F.lit(PLACEHOLDER)).alias("funding_cluster")
    parts = (
        remaining.select(cluster, seg(0), "foe_code")
        .unionByName(
            var_codes.join(used_codes, "foe_code", "left_semi").select(
                F.lit(PLACEHOLDER).alias("funding_cluster"), seg(0), "foe_code"
            )
        )
        .unionByName(orphans.select(F.lit(PLACEHOLDER).alias("funding_cluster"), seg(1), "foe_code"))
        .unionByName(var_codes.select(F.lit(PLACEHOLDER).alias("funding_cluster"), seg(2), "foe_code"))
    )
    firsts = parts.groupBy("funding_cluster").agg(F.min(F.struct("s", "foe_code")).alias("_first"))
    if drop_placeholder:
        firsts = firsts.where(F.col("funding_cluster") != F.lit(PLACEHOLDER))
    numbered = firsts.withColumn("cluster_code", F.row_number().over(Window.orderBy("_first", "funding_cluster")))
    return numbered.select(F.col("cluster_code").cast("int"), "funding_cluster")


def dim_course(priced: DataFrame) -> DataFrame:
    """Distinct (course_id, course_type) pairs of real courses (course_id != 0)."""
    return (
        priced.where(F.col("course_id") != 0)
        .select(F.col("course_id").cast("int").alias("course_id"), F.col("course_type_broad").alias("course_type"))
        .distinct()
    )


def fact_rows(priced: DataFrame) -> DataFrame:
    """Rated supported-place rows, unrounded, with the cluster text kept."""
    return priced.where(
        (F.col("is_funding_cluster_variable") != F.lit(PLACEHOLDER)) & (F.col("funding_type") == F.lit(PAID_TYPE))
    )


def fact_funding(priced: DataFrame, clusters: DataFrame, keep_cluster_text: bool = False) -> DataFrame:
    """One row per rated supported-place row, keys and stored measures.

    Load is rounded half up to 4 places and each contribution half up to
    cents from its unrounded product.  The cluster key comes from the
    (tiny) cluster dimension.
    """
    # A repeated cluster text would multiply fact rows; fail instead.
    # It has a row per cluster of the rate card, so it is broadcast: a shuffle
    # would send every fact row to one of a handful of keys.
    keys = F.broadcast(assert_unique(clusters, ["funding_cluster"], "cluster dimension"))
    rows = fact_rows(priced).join(keys, "funding_cluster", "left")
    cols = [
        "provider_code",
        F.col("foe_code").cast("int").alias("foe_code"),
        "cluster_code",
        F.col("course_id").cast("int").alias("course_id"),
        stored_load("eftsl").alias("eftsl"),
        stored_money("csp_student_contribution").alias("csp_student_contribution"),
        stored_money("csp_commonwealth_contribution").alias("csp_commonwealth_contribution"),
    ]
    if keep_cluster_text:
        cols.append("funding_cluster")
    return rows.select(cols)
