"""Fixed-length training sequences of token ids, packed by best fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loadledger.llm.bpe import codec, encode, read_ranks

PACKED = ("doc_ids array<long>, offsets array<long>, cu_seqlens array<int>, "
          "n_tokens int, input_ids binary, position_ids binary")
#: Tokens that a task holds before it packs them.
WINDOW = 4_000_000


class Capacities:
    """A segment tree over free capacities that finds the tightest open sequence."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, capacity: int, n: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, sequence: int, capacity: int) -> None:
        self.open[capacity].append(sequence)
        self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """A sequence with the least capacity of at least ``length``, which leaves the tree."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:  # a right child: what lies beyond is to the right of an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the end of its level
                return None
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.open[capacity].pop(), capacity


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Indices of the segments of each sequence; longest segments first, each where it fits best."""
    tree, rows = Capacities(size), []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        row, capacity = tree.take(lengths[i]) or (len(rows), size)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        tree.put(row, capacity - lengths[i])
    return rows


def _pack(segments: list[tuple[int | None, int, np.ndarray]], size: int, pad: int, kind: type) -> pa.RecordBatch:
    rows = best_fit([len(ids) for _, _, ids in segments], size)
    docs, offsets, bounds, counts, matrix, positions = [], [], [], [], [], []
    for row in rows:
        parts = [segments[i] for i in row]
        ends = np.cumsum([0, *(len(ids) for _, _, ids in parts)])
        ids, position = np.full(size, pad, kind), np.zeros(size, np.int32)
        ids[: ends[-1]] = np.concatenate([ids for _, _, ids in parts])
        position[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
        docs.append([doc for doc, _, _ in parts]), offsets.append([offset for _, offset, _ in parts])
        bounds.append(ends), counts.append(int(ends[-1])), matrix.append(ids.tobytes()), positions.append(position.tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, pa.list_(pa.int64())), pa.array(offsets, pa.list_(pa.int64())), pa.array(bounds, pa.list_(pa.int32())),
         pa.array(counts, pa.int32()), pa.array(matrix, pa.binary()), pa.array(positions, pa.binary())],
        names=["doc_ids", "offsets", "cu_seqlens", "n_tokens", "input_ids", "position_ids"])


def _packed(ranks: bytes, size: int, pad: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, segments, held = codec(ranks), [], 0
        kind = np.dtype("<u2") if max(coder.max_token_value, pad) < 1 << 16 else np.dtype("<u4")
        for batch in batches:
            for doc, text in zip(batch.column("id"), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "", coder).astype(kind)
                for start in range(0, max(1, len(ids)), size):
                    segments.append((doc.as_py(), start, ids[start : start + size]))
                held += len(ids)
                if held >= window:
                    yield _pack(segments, size, pad, kind)
                    segments, held = [], 0
        if segments:
            yield _pack(segments, size, pad, kind)

    return run


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, pad: int = 50256,
    rank_file: str | None = None, window: int = WINDOW,
) -> DataFrame:
    """Encode every text and pack the ids into rows of ``size`` tokens.

    Each row of the result is one training sequence:

    * ``sequence_id``: its number, unique in the result;
    * ``input_ids``: ``size`` ids as little-endian unsigned integers of two
      bytes (four for larger vocabularies), filled up with ``pad``;
    * ``cu_seqlens``: where each segment begins, and the end of the last;
    * ``position_ids``: four-byte positions that restart with each segment;
    * ``doc_ids``, ``offsets``: each segment's document and its first token's
      place in that document; ``n_tokens``: the tokens without the filling.

    A document longer than ``size`` is split into segments, and nothing is
    dropped: a null or empty text is a segment of length 0, and a null id
    stays null.  Each task packs its own documents, ``window`` tokens at a
    time, so nothing is shuffled and memory is bounded.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    packed = rows.mapInArrow(_packed(read_ranks(rank_file), size, pad, window), PACKED)
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def unpack(packed: DataFrame) -> DataFrame:
    """The segments of packed sequences, for training code that wants documents again: id, offset, ids (binary)."""
    width = F.length("input_ids") / (F.length("position_ids") / 4)
    segments = packed.select("cu_seqlens", "input_ids", width.cast("int").alias("width"),
                             F.posexplode(F.arrays_zip("doc_ids", "offsets")).alias("i", "part"))
    start, end = F.col("cu_seqlens")[F.col("i")], F.col("cu_seqlens")[F.col("i") + 1]
    return segments.select(F.col("part.doc_ids").alias("id"), F.col("part.offsets").alias("offset"),
                           F.substring("input_ids", start * F.col("width") + 1, (end - start) * F.col("width")).alias("ids"))
