"""Byte-level BPE encoding and decoding of whole texts with a rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: A match of the pattern never goes on from a sign to white space after it.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
PIECE = 1 << 16
#: A long run of the pattern's white space.  Its own matcher fails on a million of them.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PIECE)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; by default the 50k file in ``TOKENIZER_DIR``.

    The driver reads it and ships it with the tasks, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file, built once per worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """The text in pieces of about ``size``, cut only where the split pattern also cuts."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encoded_pieces(text: str, coder: tiktoken.Encoding) -> Iterator[list[int]]:
    """Token ids of a whole text, piece by piece; strings of special tokens are ordinary text.

    The pattern takes a run of white space as one match, but leaves the last
    character to what follows.  Long runs are cut out by that rule.
    """
    start = 0
    for run in LONG_SPACE.finditer(text) if len(text) > PIECE else ():
        yield from map(coder.encode_ordinary, pieces(text[start : run.start()]))
        start = run.end() - (run.end() < len(text))
        yield coder._encode_single_piece(text[run.start() : start])
    yield from map(coder.encode_ordinary, pieces(text[start:]))


def encode(text: str, coder: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a whole text as one array."""
    return np.concatenate([np.array(ids, np.uint32) for ids in encoded_pieces(text, coder)])


def _digests(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = [i for piece in encoded_pieces(text.as_py() or "", coder) for i in piece]
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(coder.decode_bytes(ids)).hexdigest()))
            counts, coded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def encoding_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """Encode and decode every text: id, n_tokens, ids_sha256, decoded_sha256.

    ``ids_sha256`` is the digest of the decimal ids joined by a space,
    ``decoded_sha256`` that of the bytes decoded from them, which are the
    text's own.  A null text counts as empty.  Rows keep their number and
    order; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_digests(read_ranks(rank_file)), "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encoded(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks)
        for batch in batches:
            ids = pa.array([encode(text.as_py() or "", coder).astype(np.int32) for text in batch.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], names=["id", "ids"])

    return run


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """The token ids of every text: id, ids.  A null text has no ids."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_encoded(read_ranks(rank_file)), "id long, ids array<int>")


def _decoded(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks)
        for batch in batches:
            data = pa.array([coder.decode_bytes(ids.as_py() or []) for ids in batch.column("ids")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), data], names=["id", "data"])

    return run


def decode_ids(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The raw bytes of each row's ids: id, data.  Ids may end inside a character."""
    return encoded.select("id", "ids").mapInArrow(_decoded(read_ranks(rank_file)), "id long, data binary")
