"""Near-duplicate documents by weighted MinHash signatures drawn with hashed darts.

A document is the multiset of its five-word shingles.  Similarity is weighted
Jaccard: shared shingles over all shingles, each with its count.  A shingle
that occurs c times counts as c cells, so the weighted similarity of two
documents is the plain Jaccard similarity of their cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loadledger.llm.common import components, written
from loadledger.llm.hashing import GOLDEN, Words, mix
from loadledger.sources.resting import rest, with_facts

#: Rows of a block on the asking side, and on the side that they are compared with.
BLOCK_ASKING, BLOCK_OTHERS = 500, 2000
#: The chance that at most 0, 1, 2, ... darts fall on a cell in a unit of time (Poisson with mean 1).
DARTS = np.cumsum([np.exp(-1) / factorial(n) for n in range(16)])


def cells(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each occurrence of a shingle; a text under ``width`` words is one shingle."""
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    shingles = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        shingles = mix(shingles ^ words[i : i + n])
    shingles.sort()
    first = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
    copy = np.arange(n) - np.repeat(first, np.diff(first, append=n))
    return mix(shingles + copy.astype(np.uint64))


def signature(cell: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates.

    Each cell is hit by one dart per unit of time on average: its hash and the
    unit's number say how many darts fall there, when, and on which
    coordinate.  Two documents agree on a coordinate with a probability equal
    to their similarity.  Darts are thrown up to a time at which all
    coordinates are expected to be hit, and twice as long if one is not.
    """
    until = size * (np.log(size) + 2) / len(cell)
    while True:
        units = np.arange(np.ceil(until), dtype=np.uint64)
        region = mix(cell[:, None] ^ mix(units)).ravel()
        count = np.searchsorted(DARTS, (region >> np.uint64(11)) * 2.0**-53)
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        dart = mix(np.repeat(region, count) + number.astype(np.uint64))
        time = np.repeat(np.tile(units.astype(float), len(cell)), count) + (dart >> np.uint64(11)) * 2.0**-53
        dart, time = dart[time < until], time[time < until]
        dart = mix(dart[np.argsort(-time)])
        slot = (dart % np.uint64(size)).astype(np.int64)
        out, hit = np.zeros(size, np.uint64), np.zeros(size, bool)
        out[slot], hit[slot] = dart, True  # of repeated slots the last, so the earliest dart, stays
        if hit.all():
            return out
        until *= 2


def _sketches(bands: int, rows: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                digests, keys, sets = [], [], []
                for text in part.column("text"):
                    cell = cells(words((text.as_py() or "").lower()), width)
                    if not len(cell):
                        digests.append(None), keys.append(None), sets.append(None)
                        continue
                    key = np.zeros(bands, np.uint64) + np.arange(bands, dtype=np.uint64)
                    for column in signature(cell, bands * rows).reshape(bands, rows).T:
                        key = mix(key ^ column)
                    small = np.sort((cell >> np.uint64(32)).astype(np.uint32))
                    digests.append(np.array([cell.sum(), mix(cell).sum()]).tobytes())
                    keys.append(key.view(np.int64))
                    sets.append(small.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_id"), part.column("id"), pa.array(digests, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                    names=["row_id", "id", "digest", "bands", "cells"])

    return run


def _similar(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                low, high = sorted((len(x), len(y)))
                if low < threshold * high:
                    keep.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= threshold * (low + high - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _block_links(threshold: float):
    """Links between the ``asks`` rows and the other rows of a block, one for each component they lead to."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asking, others = rows[rows["asks"]], rows[~rows["asks"]]
        found = []
        if len(asking) and len(others):
            sets = [np.frombuffer(c, np.uint32) for c in others["cells"]]
            sizes = np.array([len(c) for c in sets])
            every, start = np.concatenate(sets), np.cumsum(sizes) - sizes
            own, row_id = others["own"].to_numpy(), others["row_id"].to_numpy()
            for a, a_own, cell in zip(asking["row_id"], asking["own"], asking["cells"], strict=True):
                cell = np.frombuffer(cell, np.uint32)
                place = np.minimum(np.searchsorted(cell, every), len(cell) - 1)
                shared = np.add.reduceat((cell[place] == every).astype(np.int64), start)
                near = np.flatnonzero((shared >= threshold * (len(cell) + sizes - shared)) & (own != a_own))
                found += [(a, row_id[i]) for i in near[np.unique(own[near], return_index=True)[1]]]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return run


def _rest_links(placed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links of the members outside their bucket's main component with all other members of the bucket.

    Both sides are dealt into blocks of bounded size, and a task compares one
    block with another, so neither pairs nor a whole bucket ever meet in one place.
    """
    outside = placed.where("own <> main").select("bucket", "row_id", "own")
    sizes = written(outside.groupBy("bucket").agg(F.count("*").alias("outside")), "outside")
    members = written(placed.join(sizes, "bucket").select(
        "bucket", "row_id", "own", (F.col("own") != F.col("main")).alias("strays"),
        F.ceil(F.col("outside") / BLOCK_ASKING).alias("x"), F.ceil(F.col("n") / BLOCK_OTHERS).alias("y")).join(
        sets.select("row_id", "cells"), "row_id"), "blocks")

    def dealt(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        blocks = F.sequence(F.lit(0).cast("long"), F.col(other) - 1)
        return rows.select("bucket", F.lit(asks).alias("asks"), "row_id", "own", "cells",
                           F.pmod(F.xxhash64("row_id"), F.col(own)).alias(own), F.explode(blocks).alias(other))

    blocks = dealt(members.where("strays"), True, "x", "y").unionByName(dealt(members, False, "y", "x"))
    return written(blocks.groupBy("bucket", "x", "y").applyInPandas(_block_links(threshold), "a long, b long"), "links")


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose documents reach the similarity, compared cell by cell."""
    rows = pairs.join(sets.select(F.col("row_id").alias("a"), F.col("cells").alias("x")), "a").join(
        sets.select(F.col("row_id").alias("b"), F.col("cells").alias("y")), "b")
    return written(rows.select("a", "b", "x", "y").mapInArrow(_similar(threshold), "a long, b long"), "links")


def _classes(source: DataFrame, threshold: float = 0.8, width: int = 5, bands: int = 32, rows: int = 7) -> DataFrame:
    """The classes of ``source`` (row_id, id, text): row_id, id, class_id, class_size, kept."""
    sketches = written(
        source.mapInArrow(_sketches(bands, rows, width),
                          "row_id long, id long, digest binary, bands array<long>, cells binary"), "sketches")

    copies = written(sketches.where("digest is not null").groupBy("digest").agg(F.min("row_id").alias("first"),
                     F.count("*").alias("n")).where("n > 1").drop("n"), "copies")
    firsts = sketches.select("row_id", "digest").join(copies, "digest", "left").select(
        "row_id", F.coalesce("first", "row_id").alias("first"))
    later = written(firsts.where("first <> row_id"), "later")
    texts = sketches.where("digest is not null").join(later.select("row_id"), "row_id", "left_anti")

    members = texts.select("row_id", F.explode("bands").alias("bucket"))
    shared = written(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = written(members.join(shared, "bucket"), "members")
    shares = written(members.groupBy("row_id").agg(F.sum("n").alias("shares")), "shares")
    ranked = members.join(shares, "row_id").groupBy("bucket").agg(
        F.max(F.struct("shares", (-F.col("row_id")).alias("row"))).alias("top"))
    leaders = written(ranked.select("bucket", (-F.col("top.row")).alias("leader")), "leaders")

    pairs = members.join(leaders, "bucket").where("row_id <> leader").select(
        F.col("row_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = _links(pairs, sketches, threshold)
    linked = written(components(links), "groups")

    def group(node: str) -> DataFrame:
        return linked.select(F.col("node").alias(node), F.col("component").alias(f"{node}_group"))

    placed = written(members.join(leaders, "bucket").join(group("row_id"), "row_id", "left").join(
        group("leader"), "leader", "left").select(
        "bucket", "row_id", "n", F.coalesce("row_id_group", "row_id").alias("own"),
        F.coalesce("leader_group", "leader").alias("main")), "placed")
    more = _rest_links(placed, sketches, threshold)

    groups = written(components(links.union(more).union(later.select("row_id", "first"))), "classes")
    rows_in = sketches.select("row_id", "id").join(
        groups.withColumnRenamed("node", "row_id"), "row_id", "left").select(
        "row_id", "id", F.coalesce("component", "row_id").alias("component"))
    order = F.struct(F.col("id").isNull().alias("none"), "id", "row_id")
    classes = written(rows_in.groupBy("component").agg(F.min(order).alias("top"), F.count("*").alias("class_size")).where(
        "class_size > 1"), "sizes")
    return rows_in.join(classes, "component", "left").select(
        "row_id", "id", F.when(F.col("top").isNull(), F.col("id")).otherwise(F.col("top.id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce(F.col("row_id") == F.col("top.row_id"), F.lit(True)).alias("kept"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    threshold: float = 0.8, width: int = 5, bands: int = 32, rows: int = 7,
) -> DataFrame:
    """Classes of documents joined by chains of near copies: id, class_id, class_size, kept.

    Returns one row per input row.  ``class_id`` is the smallest id of the
    class, ``class_size`` its number of rows, and ``kept`` is true for exactly
    one row of each class.  A pair at the threshold shares a band with a
    probability of 0.9995 at the default 32 bands of 7 rows, closer pairs with
    more; every link is confirmed on the whole texts.

    Words are what white space separates, compared in lower case.
    Texts with equal cells are one candidate.  In each bucket of a band all
    members are compared with its most shared member.  Only members that end
    up outside that one's component are then compared with the rest of the
    bucket, block by block, so no link is lost and a large group of copies
    needs few pairs.

    Null, empty and blank texts are near copies of nothing.  Repeated rows and
    repeated or null ids are separate documents; a null id sorts last.
    Other columns are ignored.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).cast("long").alias("id"),
                         F.col(text_col).cast("string").alias("text"))
    return _classes(source, threshold, width, bands, rows).drop("row_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each class of near copies; all columns stay.

    The row with the smallest id stays, however the rows are spread over files.
    """
    rows = rest(docs.select(F.struct(*docs.columns).alias("doc")), "near-documents")
    source = rows.select("row_id", F.col("doc")[id_col].cast("long").alias("id"), F.col("doc")[text_col].cast("string").alias("text"))
    gone = written(_classes(source, **options).where(~F.col("kept")).select("row_id", F.lit(True).alias("gone")), "near-removals")
    return with_facts(rows, gone, "gone").where("gone is null").select("doc.*")
