"""Tables whose rows stay where they lie while small facts about them come to them.

Some jobs need one small fact about each row, such as whether it repeats an
earlier one, and get it from a shuffle of digests.  Joining such facts by a row
id would then shuffle the rows themselves.  A resting table is written in
buckets of the task that wrote each row, so a join on that place moves the
facts only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from loadledger.session import job_dir

#: The task that wrote a row; buckets are dealt by it.  It is the upper part of the row's id.
PLACE, ID, LOWER_BITS = "resting_place", "row_id", 33
MAX_BUCKETS = 100_000


def rest(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a resting table under the shared folder, with a unique ``row_id`` for each row.

    The rows are written by the tasks that read them; nothing is shuffled.
    """
    spark = df.sparkSession
    buckets = min(MAX_BUCKETS, max(1, 2 * df.rdd.getNumPartitions()))
    rows = df.withColumn(ID, F.monotonically_increasing_id()).withColumn(PLACE, _place())
    table = f"resting_{uuid.uuid4().hex}"
    rows.write.option("path", job_dir(spark, f"resting-{name}", fresh=True)).bucketBy(buckets, PLACE).saveAsTable(table)
    return spark.table(table)


def _place() -> Column:
    return F.shiftright(ID, LOWER_BITS).cast("int")


def _number() -> Column:
    """The row's number among those of its place."""
    return F.col(ID).bitwiseAND(F.lit((1 << LOWER_BITS) - 1)).cast("int")


def with_facts(rows: DataFrame, facts: DataFrame, fact: str) -> DataFrame:
    """``rows`` of a resting table with the column ``fact`` of ``facts``, or null where they have none.

    ``facts`` has ``row_id``, each once, and ``fact``.  The facts of one place
    become one array indexed by the row's number, so a row finds its own at
    once; an array has at most one entry for each row of its place.
    """
    kind = facts.schema[fact].dataType
    listed = facts.select(_place().alias(PLACE), F.struct(_number().alias("number"), F.col(fact).alias("fact")).alias("item")).groupBy(
        PLACE).agg(F.sort_array(F.collect_list("item")).alias("listed"))

    def after_gap(item: Column, i: Column) -> Column:
        before = F.when(i > 0, F.col("listed")[i - 1]["number"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(None).cast(kind), item["number"] - before - 1), F.array(item["fact"]))

    arrays = listed.select(PLACE, F.flatten(F.transform("listed", after_gap)).alias("facts"))
    joined = rows.join(arrays.hint("shuffle_hash"), PLACE, "left")
    # A generator is evaluated where it stands; a plain expression may move up the plan and drag every row's array along.
    return joined.select(*rows.columns, F.explode(F.array(F.get("facts", _number()))).alias(fact))
