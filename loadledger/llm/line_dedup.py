"""Removal of passages that repeat an earlier passage line by line.

Each document is a sequence of line ids.  Prefix doubling ranks the suffixes
of all sequences by their first 1, 2, 4, ... lines; suffixes that share a
prefix form an interval of the suffix order.  Only intervals deep enough to
hold ``min_words`` words matter, so the doubling stops there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from loadledger.llm.common import written
from loadledger.sources.resting import rest, with_facts

SEQUENCE = ("row_id long, doc struct<none: boolean, id: long, row_id: long>, lines array<long>, reach array<int>, "
            "starts array<int>, lengths array<int>")


def shortest_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of at least ``min_words`` that end or begin as soon as they can.

    Any longer run is covered by the ones inside it, so these are enough to
    find all of its lines.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    start = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + min_words)
    ahead = np.stack([start, end])[:, end <= len(words)]
    stop = np.arange(1, len(words) + 1)
    begin = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    behind = np.stack([begin, stop])[:, begin >= 0]
    runs = np.unique(np.concatenate([ahead, behind], axis=1), axis=1)
    return runs[0], runs[1] - runs[0]


def _sequences(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, reaches, starts, lengths = [], [], [], []
            for text in batch.column("text"):
                lines = [line.strip() for line in (text.as_py() or "").split("\n")]
                start, length = shortest_runs(np.array([len(line.split()) for line in lines]), min_words)
                reach = np.zeros(len(lines), np.int32)
                for i in np.argsort(length, kind="stable") if len(length) and length.max() > 1 else ():
                    reach[start[i] : start[i] + length[i]] = length[i]
                if len(length) and length.max() == 1:
                    reach[start] = 1
                digests = b"".join(hashlib.blake2b(line.encode("utf-8", "replace"), digest_size=8).digest() for line in lines)
                ids.append(np.frombuffer(digests, np.int64))
                reaches.append(reach), starts.append(start.astype(np.int32)), lengths.append(length.astype(np.int32))
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("doc"), pa.array(ids, pa.list_(pa.int64())),
                 pa.array(reaches, ints), pa.array(starts, ints), pa.array(lengths, ints)],
                names=["row_id", "doc", "lines", "reach", "starts", "lengths"])

    return run


def _double(ranks: DataFrame, step: int) -> DataFrame:
    """Ranks of prefixes of ``2 * step`` lines from those of ``step`` lines.

    A prefix that occurs once repeats nothing and drops out.  The pairs are
    counted before they are sorted, so a very common line is one row of the
    sort; a row's place in the sorted table is its rank.
    """
    ahead = Window.partitionBy("row_id").orderBy("line").rangeBetween(step, step)
    pairs = written(ranks.where(F.col("reach") >= 2 * step).withColumn("after", F.max("rank").over(ahead)).where(
        "after is not null"), "line-pairs")
    repeated = pairs.groupBy("rank", "after").count().where("count > 1").drop("count")
    order = written(repeated.repartitionByRange("rank", "after").sortWithinPartitions("rank", "after").withColumn(
        "place", F.monotonically_increasing_id()), "line-order")
    return written(pairs.join(order, ["rank", "after"]).select(
        "row_id", "line", "reach", F.col("place").alias("rank")), "line-ranks")


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines that repeat earlier ones: row_id, start, end (exclusive).

    ``docs`` has row_id, id and text.
    """
    source = docs.select("row_id", F.struct(F.col("id").isNull().alias("none"), "id", "row_id").alias("doc"), "text")
    sequences = written(source.mapInArrow(_sequences(min_words), SEQUENCE), "line-sequences")
    lines = sequences.select("row_id", F.posexplode(F.arrays_zip("lines", "reach")).alias("line", "at")).select(
        "row_id", "line", F.col("at.reach").alias("reach"), F.col("at.lines").alias("rank")).where("reach > 0")
    repeated = written(lines.groupBy("rank").count().where("count > 1").drop("count"), "line-order")
    ranks = written(lines.join(repeated, "rank").select("row_id", "line", "reach", "rank"), "line-ranks")
    runs = sequences.select("row_id", "doc", F.explode(F.arrays_zip("starts", "lengths")).alias("run")).select(
        "row_id", "doc", F.col("run.starts").alias("start"), F.col("run.lengths").alias("length"))

    step, found = 1, None
    while True:
        # A run of up to 2 * step lines is the prefix at its start and the one that ends where it ends.
        level = runs.where(F.col("length").between(step, 2 * step - 1)).withColumn("tail", F.col("start") + F.col("length") - step)
        level = level.join(ranks.select("row_id", F.col("line").alias("start"), F.col("rank").alias("head_rank")), ["row_id", "start"])
        if step > 1:
            level = level.join(ranks.select("row_id", F.col("line").alias("tail"), F.col("rank").alias("tail_rank")), ["row_id", "tail"])
        else:
            level = level.withColumn("tail_rank", F.col("head_rank"))
        level = level.select("row_id", "doc", "start", "length", "head_rank", "tail_rank")
        found = level if found is None else found.union(level)
        if ranks.where(F.col("reach") >= 2 * step).isEmpty():
            break
        ranks, step = _double(ranks, step), 2 * step
    found = written(found, "line-runs")

    interval = ["length", "head_rank", "tail_rank"]
    firsts = written(found.groupBy(*interval).agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).where(
        "n > 1").drop("n"), "line-firsts")
    later = found.join(firsts, interval).where(F.struct("doc", "start") > F.col("first"))
    end, first_end = F.col("start") + F.col("length"), F.col("first.start") + F.col("length")
    begin = F.when(F.col("first.doc.row_id") == F.col("row_id"), F.greatest("start", first_end)).otherwise(F.col("start"))
    return later.select("row_id", begin.alias("start"), end.alias("end"))


@F.udf(StructType([StructField("text", StringType()), StructField("removed", IntegerType())]), useArrow=True)
def _without(text: str, runs: list):
    if text is None or not runs:
        return {"text": text, "removed": 0}
    lines = text.split("\n")
    gone = np.zeros(len(lines), bool)
    for run in runs:
        gone[run["start"] : run["end"]] = True
    return {"text": "\n".join(line for line, out in zip(lines, gone, strict=True) if not out), "removed": int(gone.sum())}


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without the runs of lines that repeat an earlier run of ``min_words`` words or more.

    All columns stay; the text loses the repeated lines and ``removed_lines``
    says how many.  (An input column of that name is replaced.)  Lines are
    compared without the white space around them.  Of equal runs the one in
    the document with the smallest id stays; ids that are null come last, and
    rows with equal ids count as separate documents in a fixed order.  Where a
    run overlaps its own first occurrence, that occurrence stays whole.
    Shorter repeats, null texts and empty texts stay as they are.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    kept = rest(docs.select(F.struct(*columns).alias("doc")), "line-documents")
    source = kept.select("row_id", F.col("doc")[id_col].cast("long").alias("id"), F.col("doc")[text_col].alias("text"))
    runs = written(repeated_runs(source, min_words).groupBy("row_id").agg(
        F.collect_set(F.struct("start", "end")).alias("runs")), "line-removals")
    # The removals go to the texts; only texts that lose lines pass through Python.
    rows = with_facts(kept, runs, "runs")
    rows = rows.withColumn("new", _without(F.when(F.col("runs").isNotNull(), F.col("doc")[text_col]), "runs"))
    text = F.when(F.col("runs").isNull(), F.col("doc")[text_col]).otherwise(F.col("new.text"))
    return rows.select(*[text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in columns],
                       F.coalesce("new.removed", F.lit(0)).alias("removed_lines"))
