"""Helpers shared by the corpus operators: written tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadledger.session import job_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20


def bound_text_batches(spark: SparkSession) -> None:
    """Let texts go to Python in batches of about 4 MB, unless the session sets a size itself.

    Spark's own 64 MB exist several times over in each running task: as rows,
    as Arrow data on both sides, and as what is computed from them.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, str(TEXT_BATCH_BYTES))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared folder and read it back.

    This cuts the lineage, survives lost executors, fixes generated ids and
    gives the planner the true size, so that later joins broadcast the table
    only if it is small.
    """
    path = job_dir(df.sparkSession, f"llm-{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, column: str = "row_id") -> DataFrame:
    """``df`` with a unique long per row, fixed by writing the table."""
    return written(df.withColumn(column, F.monotonically_increasing_id()), name)


def table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _least(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a``, itself included, as a written table.

    A node may have a third of all edges: the minimum combines before its
    shuffle, and the join against a written table can be split or broadcast.
    """
    return written(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")


def _settled(edges: DataFrame) -> bool:
    """Whether every node is either a centre or has one edge, to a centre."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up + down > 1 and up > 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a long, b long): node, component.

    Alternates the large-star and small-star steps until the edges form stars
    around each component's smallest node.  Nodes without edges to another
    node are not listed.  The rounds grow with the logarithm of the longest
    path; every round is a written table.
    """
    edges = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _settled(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = written(large.where("a <> b").distinct(), "edges")
        least = _least(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
        edges = written(small.where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
