"""Mixing the sources of a corpus to target weights.

The words of each source form one stream, cut into blocks of a fixed length.
The mix is a row of slots in shards: each shard draws how many of its slots a
source gets, each slot is the source's next, and a pseudorandom permutation of
the source's block numbers says which block that slot takes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from loadledger.llm.common import written
from loadledger.llm.hashing import mix
from loadledger.sources.resting import rest, with_facts

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 64
#: Blocks for mixes of documents, so long that most documents lie inside one and are taken or left whole.
DOCUMENT_BLOCK_WORDS = 2048
#: Blocks are longer than ``BLOCK_WORDS`` only as far as the corpus has this many, so that small ones meet their targets too.
LEAST_BLOCKS = 1000
SHARD_SLOTS = 4096
#: Slots that one task draws; within them the shards' draws add up to the sources' shares exactly.
REGION_SLOTS = 1 << 18


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3) -> list[float]:
    """Shares of the total by weight; none above ``most`` times its size, the excess shared by weight again."""
    total, out, free = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        rest = total - sum(out[i] for i in range(len(sizes)) if i not in free)
        unit = rest / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            out[i] = most * float(sizes[i]) if full else unit * weights[i]
        free = free - full if full else set()
    return out


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Each index below ``n`` under a pseudorandom permutation: a Feistel cipher, applied until it falls below ``n``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(4, dtype=np.uint64) + np.uint64(key % (1 << 64)))
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def draw_region(region: int, regions: int, quotas: np.ndarray, blocks: np.ndarray, seed: int) -> Iterator[pd.DataFrame]:
    """The slots of one region, shard by shard: shard, slot, source_no, use, block.

    Shards draw without replacement from the region's share of each source.
    These are multinomial draws under the condition that they add up to it.
    """
    done = quotas * region // regions
    left = quotas * (region + 1) // regions - done
    rng = np.random.default_rng([seed, region])
    shard = 0
    while left.sum():
        n = min(SHARD_SLOTS, int(left.sum()))
        counts = rng.multivariate_hypergeometric(left, n, method="marginals")
        source = np.repeat(np.arange(len(quotas)), counts)
        number = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts) + done[source]
        use, block = number // blocks[source], number % blocks[source]
        for s in np.flatnonzero(counts):
            for u in np.unique(use[source == s]):
                own = (source == s) & (use == u)
                block[own] = permuted(block[own], int(blocks[s]), hash((seed, int(s), int(u))))
        order = rng.permutation(n)
        yield pd.DataFrame({"shard": (region << 20) + shard, "slot": np.arange(n), "source_no": source[order].astype(np.int32),
                            "use": use[order].astype(np.int32), "block": block[order]})
        done, left, shard = done + counts, left - counts, shard + 1


@dataclass(frozen=True)
class Mixture:
    """A drawn mix.

    ``rows``: row_id, id, source_no, size.  ``sources``: source_no, source,
    source_size, target.  ``pieces``: the words of each row that lie in each
    block (row_id, source_no, block, start, length).  ``slots``: shard, slot,
    source_no, use, block, in the order of the mix.
    """

    rows: DataFrame
    sources: DataFrame
    pieces: DataFrame
    slots: DataFrame


def draw_mixture(docs: DataFrame, most: float = 3, weights: Sequence[float] = WEIGHTS, seed: int = 17,
                 block_words: int = BLOCK_WORDS) -> Mixture:
    """Draw a mix as large as ``docs`` (row_id, id, source, text).

    Sources are sorted by code point with null last and weigh ``weights``,
    repeated.  The list of sources is what somebody weighs, so it is small
    enough for the driver; documents are never collected.
    """
    spark = docs.sparkSession
    sizes = written(docs.select(
        "row_id", "id", "source", F.xxhash64("id", "text").alias("place"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    share = targets([row["size"] for row in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    block_words = max(min(block_words, BLOCK_WORDS), min(block_words, sum(row["size"] for row in totals) // LEAST_BLOCKS))
    blocks = np.array([-(-row["size"] // block_words) for row in totals], np.int64)
    quotas = np.array([round(t * b / row["size"]) if b else 0 for t, b, row in zip(share, blocks, totals, strict=True)], np.int64)
    quotas = np.minimum(quotas, int(most) * blocks)
    if block_words > BLOCK_WORDS:  # a small source may be less than half a long block, and stays in the mix
        quotas = np.maximum(quotas, (blocks > 0) & (np.array(share) > 0))
    sources = spark.createDataFrame(
        [(i, row["source"], row["size"], t) for i, (row, t) in enumerate(zip(totals, share, strict=True))],
        "source_no int, source string, source_size long, target double")

    # A running sum in two steps: inside buckets, and over the buckets' sums.  Both take about the root of the rows.
    buckets = int(sum(row["n"] for row in totals) ** 0.5) + 1
    rows = sizes.join(F.broadcast(sources.select("source_no", F.col("source").alias("name"))),
                      F.col("source").eqNullSafe(F.col("name"))).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    sums = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = written(sums.select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base")), "mix-offsets")
    inside = Window.partitionBy("source_no", "bucket").orderBy("place", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.where("size > 0").withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        sums, ["source_no", "bucket"]).withColumn("first", F.col("base") + F.col("ahead"))
    first, last = F.floor(F.col("first") / block_words), F.floor((F.col("first") + F.col("size") - 1) / block_words)
    pieces = placed.select("row_id", "source_no", "first", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest(F.lit(0), F.col("block") * block_words - F.col("first"))
    end = F.least("size", (F.col("block") + 1) * block_words - F.col("first"))
    pieces = pieces.select("row_id", "source_no", "block", begin.cast("int").alias("start"), (end - begin).cast("int").alias("length"))

    regions = max(1, -(-int(quotas.sum()) // REGION_SLOTS))

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for region in batch["id"]:
                yield from draw_region(int(region), regions, quotas, blocks, seed)

    # Written, because the planner would take slots drawn from a few region numbers for a few rows and broadcast them.
    slots = written(spark.range(0, regions, 1, regions).mapInPandas(
        drawn, "shard long, slot long, source_no int, use int, block long"), "mix-slots")
    return Mixture(rows.select("row_id", "id", "source_no", "size"), sources, pieces, slots)


def words_taken(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options) -> DataFrame:
    """What a mix takes of each document: id, size, source_size, target, taken.

    One row per input row.  A null or blank text has no words and gives none;
    null is a source like others; repeated rows and ids count each.
    """
    mixture = draw_mixture(docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_col).cast("long").alias("id"),
        F.col(source_col).alias("source"), F.col(text_col).alias("text")), **options)
    uses = mixture.slots.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    taken = mixture.pieces.join(uses, ["source_no", "block"]).groupBy("row_id").agg(
        F.sum(F.col("length") * F.col("uses")).alias("taken"))
    return mixture.rows.join(F.broadcast(mixture.sources), "source_no").join(taken, "row_id", "left").select(
        "id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_blocks(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The mix itself, a row per slot: shard, slot, source_no, block, text (its words joined by spaces)."""
    words = docs.select("row_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    parts = mixture.pieces.join(words, "row_id").select(
        "source_no", "block", F.struct("row_id", F.slice("words", F.col("start") + 1, F.col("length")).alias("words")).alias("part"))
    texts = parts.groupBy("source_no", "block").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        "source_no", "block", F.array_join(F.flatten("parts.words"), " ").alias("text"))
    return mixture.slots.join(texts, ["source_no", "block"]).select("shard", "slot", "source_no", "block", "text")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words outside their row's parts."""
    import re

    word = re.compile(r"[^ \t-\r]+")
    for batch in batches:
        texts = []
        for text, size, parts in zip(*(batch.column(c) for c in ("text", "size", "parts")), strict=True):
            text, spans = text.as_py(), sorted((p["start"], p["start"] + p["length"]) for p in parts.as_py())
            if sum(end - start for start, end in spans) < size.as_py():
                at = [m.span() for m in word.finditer(text)]
                joined: list[list[int]] = []
                for start, end in spans:
                    if joined and joined[-1][1] == start:
                        joined[-1][1] = end
                    else:
                        joined.append([start, end])
                text = "\n".join(text[at[start][0] : at[end - 1][1]] for start, end in joined)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], names=["doc", "text"])


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    block_words: int = DOCUMENT_BLOCK_WORDS, **options) -> DataFrame:
    """``docs`` as the mix takes them: the same columns, a row for each use of a document.

    A use holds the words that the mix takes from the document in one pass
    over its source, which is the whole text except in the last pass.  There
    a document that crosses the edge of a block may lose the words on one side.
    Documents that the mix doesn't take are left out, as are those without
    words.
    """
    kept = rest(docs.select(F.struct(*docs.columns).alias("doc")), "mix-documents")
    source = kept.select("row_id", F.col("doc")[id_col].cast("long").alias("id"), F.col("doc")[source_col].alias("source"),
                         F.col("doc")[text_col].alias("text"))
    mixture = draw_mixture(source, block_words=block_words, **options)
    parts = mixture.pieces.join(mixture.slots.select("source_no", "block", "use"), ["source_no", "block"]).groupBy(
        "row_id", "use").agg(F.collect_list(F.struct("start", "length")).alias("parts"))
    # A document has few uses, as no source is taken more than a few times.
    uses = parts.join(mixture.rows.select("row_id", "size"), "row_id").groupBy("row_id").agg(
        F.collect_list(F.struct("size", "parts")).alias("uses"))
    rows = with_facts(kept, uses, "uses").select("doc", F.explode("uses").alias("taken")).select("doc", "taken.size", "taken.parts")
    doc_type = kept.schema["doc"].dataType.simpleString()
    cut = rows.select("doc", F.col("doc")[text_col].alias("text"), "size", "parts").mapInArrow(_cut, f"doc {doc_type}, text string")
    return cut.select(*[F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
