"""Exact top-k search by inner product with block-at-a-time pruning.

The terms of a vector are its components, quantised to integers.  Vectors lie
in blocks of consecutive ids; a block keeps its forward index (the matrix of
its vectors) and the largest and smallest weight of each term.  A query sums
the best that each term could give, visits blocks from the highest bound down,
and stops once the bounds fall below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from loadledger.llm.common import written

BLOCK_ROWS = 1024
#: Blocks that one task searches for one group of queries, and queries in a group.
SHARD_BLOCKS = 16
QUERY_ROWS = 2048


def quantised(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null where the vector or a component is null or not finite."""
    valid = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(valid, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int):
    """The k best candidates of each query over some blocks of (ids, vectors): query row, id, score.

    Products are sums of integers; doubles hold them exactly below 2**53.
    """
    high = np.stack([vectors.max(axis=0) for _, vectors in blocks])
    low = np.stack([vectors.min(axis=0) for _, vectors in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_score = np.full((len(queries), k), -np.inf)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(blocks)):
        active = active[bounds[active, order[active, step]] >= best_score[active, -1]]
        for block in np.unique(order[active, step]):
            rows = active[order[active, step] == block]
            ids, vectors = blocks[block]
            scores = queries[rows] @ vectors.T
            scores[query_ids[rows, None] == ids[None, :]] = -np.inf
            kth = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rows), -np.inf)
            row, column = np.nonzero((scores >= np.maximum(kth, best_score[rows, -1])[:, None]) & (scores > -np.inf))
            held, place = np.nonzero(best_score[rows] > -np.inf)
            row = np.concatenate([row, held])
            score = np.concatenate([scores[row[: len(column)], column], best_score[rows][held, place]])
            found = np.concatenate([ids[column], best_id[rows][held, place]])
            best = np.lexsort((found, -score, row))
            row, score, found = row[best], score[best], found[best]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, score, found, rank = (x[rank < k] for x in (row, score, found, rank))
            best_score[rows[row], rank], best_id[rows[row], rank] = score, found
    row, rank = np.nonzero(best_score > -np.inf)
    return row, best_id[row, rank], best_score[row, rank]


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of up to BLOCK_ROWS consecutive rows of one partition."""
    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch])
        while len(held) >= BLOCK_ROWS:
            yield _block(held[:BLOCK_ROWS])
            held = held[BLOCK_ROWS:]
    if len(held):
        yield _block(held)


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"].to_numpy())
    return pd.DataFrame({"ids": [rows["id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.astype(np.int64).tobytes()]})


def _unpacked(rows: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for ids, vectors in zip(rows["ids"], rows["vectors"], strict=True):
        ids = np.frombuffer(ids, np.int64)
        out.append((ids, np.frombuffer(vectors, np.int64).reshape(len(ids), -1).astype(np.float64)))
    return out


def _search(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        blocks, queries = _unpacked(rows[~rows["asks"]]), _unpacked(rows[rows["asks"]])
        out = []
        for ids, vectors in queries if blocks else ():
            row, found, score = search_blocks(vectors, ids, blocks, k)
            out.append(pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": score.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest inner products: query_id, rank, vec_id, score.

    Both inputs have ``id`` (long) and ``vector`` (array of whole numbers, all
    of one length).  Ties go to the smaller id.  A query's own id is no
    candidate.  Rows with a null id or vector take no part; repeated candidate
    rows count each, repeated queries once; a query with fewer than ``k``
    candidates gets them all.  Groups of queries meet groups of blocks in one
    task each, so a task's memory is fixed and only ``k`` rows per query leave
    it.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.where("id is not null and vector is not null and size(vector) > 0").select("id", "vector")
        packed = rows.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(_packed, "ids binary, vectors binary")
        return written(packed.withColumn("part", F.monotonically_increasing_id()), name)

    index, asked = blocks(vectors, "search-index"), blocks(queries.dropDuplicates(["id"]), "search-queries")

    def shards(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        n = -(-rows.count() // size)
        return rows.withColumn("shard", F.pmod(F.xxhash64("part"), F.lit(max(1, n)))), max(1, n)

    (index, n), (asked, m) = shards(index, SHARD_BLOCKS), shards(asked, -(-QUERY_ROWS // BLOCK_ROWS))
    index = index.select(F.lit(False).alias("asks"), "ids", "vectors", F.col("shard").alias("s"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias("q"))
    asked = asked.select(F.lit(True).alias("asks"), "ids", "vectors",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("s"), F.col("shard").alias("q"))
    found = index.unionByName(asked).groupBy("s", "q").applyInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
