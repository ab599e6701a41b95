"""Overviews of load and payment: cubes, grouping sets, rollups and top lists.

All of them are single aggregates over line-level rows.  Spark combines each
grouping set map-side before the shuffle, so a hot provider or field code
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.codes import broad_code, narrow_code
from loadledger.functions.money import overload_flag, stored_load, stored_money
from loadledger.operators.pricing import GRANDFATHERED_RATES, PAID_TYPE, contribution
from loadledger.operators.star import fact_rows


def eftsl_overview(priced: DataFrame) -> DataFrame:
    """Total load by nation, degree level and fee type with every subtotal (a cube)."""
    lines = priced.where(F.col("line_ref") != 0)
    dims = ["funding_nation", "course_type_broad", "funding_type"]
    return (
        lines.cube(*dims)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("eftsl").cast("decimal(28,10)").alias("total_eftsl"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .select(*dims, "grouping_level", "total_eftsl", "n_lines")
    )


def csp_payment_overview(priced: DataFrame) -> DataFrame:
    """Payment for supported places by course, unit, field and cluster, plus a total."""
    paid = priced.where(F.col("funding_type") == F.lit(PAID_TYPE)).select(
        "course_id",
        "unit_id",
        "foe_code",
        "funding_cluster",
        "eftsl",
        stored_money("csp_commonwealth_contribution").alias("_payment"),
    )
    cols = ["course_id", "unit_id", "foe_code", "funding_cluster"]
    sets = paid.groupingSets([[c] for c in cols] + [[]], *cols).agg(
        F.grouping_id().alias("_g"), F.sum("eftsl").alias("eftsl"), F.sum("_payment").alias("payment")
    )
    dimension = (
        F.when(F.col("_g") == 7, "course")
        .when(F.col("_g") == 11, "unit")
        .when(F.col("_g") == 13, "field")
        .when(F.col("_g") == 14, "cluster")
        .otherwise("total")
    )
    return sets.select(
        dimension.alias("dimension"),
        "course_id",
        "unit_id",
        "foe_code",
        "funding_cluster",
        F.col("eftsl").cast("decimal(28,10)").alias("eftsl"),
        F.col("payment").cast("decimal(24,2)").alias("payment"),
    )


def field_load_by_level(lines: DataFrame) -> DataFrame:
    """Load by broad, narrow and detailed field with rollup subtotals."""
    coded = lines.select(
        broad_code("foe_code").alias("broad_code"), narrow_code("foe_code").alias("narrow_code"), "foe_code", "eftsl"
    )
    rolled = coded.rollup("broad_code", "narrow_code", "foe_code").agg(
        F.grouping_id().alias("_g"),
        F.sum("eftsl").cast("decimal(28,10)").alias("eftsl"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    level = (
        F.when(F.col("_g") == 0, "detailed").when(F.col("_g") == 1, "narrow").when(F.col("_g") == 3, "broad").otherwise("total")
    )
    return rolled.select(level.alias("level"), "broad_code", "narrow_code", "foe_code", "eftsl", "n_lines")


def overload_report(lines: DataFrame) -> DataFrame:
    """Lines, overloaded lines and their load per provider and degree level."""
    over = overload_flag("eftsl") == 1
    return lines.groupBy("provider_code", "course_type_broad").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(over).alias("overloaded"),
        F.coalesce(F.sum(F.when(over, F.col("eftsl"))), F.lit(0)).cast("decimal(28,10)").alias("overloaded_eftsl"),
    )


def price_grandfathered(priced: DataFrame) -> DataFrame:
    """Per (provider, field): current and grandfathered Commonwealth amounts.

    ``priced`` holds filled rows priced at the current rates.  They carry both
    rates, so each row is priced a second time in place, and one aggregate
    sums the stored amounts side by side.
    """
    old = contribution(GRANDFATHERED_RATES[1])
    per = fact_rows(priced).groupBy("provider_code", F.col("foe_code").cast("int").alias("foe_code")).agg(
        F.sum(stored_load("eftsl")).cast("decimal(20,4)").alias("eftsl"),
        F.sum(stored_money("csp_commonwealth_contribution")).cast("decimal(22,2)").alias("current_commonwealth"),
        F.sum(stored_money(old)).cast("decimal(22,2)").alias("grandfathered_commonwealth"),
    )
    return per.withColumn(
        "difference", (F.col("current_commonwealth") - F.col("grandfathered_commonwealth")).cast("decimal(23,2)")
    )


def approx_load_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of load per funding type, rank error <= 1/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group, so a funding type
    holding most lines never needs its values in one place.
    """
    q = F.percentile_approx(F.col("eftsl").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    return lines.groupBy("funding_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "funding_type",
        "n",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        F.col("_q")[3].alias("q90"),
    )


def approx_distinct_units(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct units and courses per field code (HyperLogLog++)."""
    return lines.groupBy("foe_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("unit_id", rsd).cast("bigint").alias("units"),
        F.approx_count_distinct("course_id", rsd).cast("bigint").alias("courses"),
    )
