"""Byte-level BPE against the library's own encoding, white space of any length included."""

from __future__ import annotations

import hashlib

import pytest

from loadledger.llm import bpe, packing

SPACES = [" ", "\n", "\t", " \n", " ", "  "]


@pytest.mark.parametrize("space", SPACES)
def test_long_white_space_follows_the_split_pattern(monkeypatch, space):
    coder = bpe.codec(bpe.read_ranks())
    texts = [pattern.replace("_", space * 40) for pattern in ("_", "a_", "_a", "a_b c", "a_'s", "x_\x1c_y_", "1_2_ !_")]
    want = [coder.encode_ordinary(text) for text in texts]
    monkeypatch.setattr(bpe, "LONG_SPACE", bpe.re.compile(bpe.LONG_SPACE.pattern.replace(str(bpe.PIECE), "20")))
    monkeypatch.setattr(bpe, "PIECE", 20)
    assert [bpe.encode(text, coder).tolist() for text in texts] == want


def digest(ids: list[int]) -> str:
    return hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_a_million_white_space_characters(spark):
    parts = [(before, space * 1_000_000, after) for space in SPACES[:3] for before, after in (("", ""), ("word", "word"), ("", "'s"))]
    docs = spark.createDataFrame([(i, "".join(p)) for i, p in enumerate(parts)], "doc_id long, text string")
    coder = bpe.codec(bpe.read_ranks())
    total = 0
    for row in bpe.encoding_digests(docs).collect():
        before, run, after = parts[row.id]
        # The last white space belongs to what follows; the rest is one match.
        cut = len(run) - bool(after)
        ids = coder.encode_ordinary(before) + coder._encode_single_piece(run[:cut]) + coder.encode_ordinary(run[cut:] + after)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(ids))
        assert row.decoded_sha256 == hashlib.sha256("".join(parts[row.id]).encode()).hexdigest()
        total += len(ids)
    assert packing.pack_documents(docs).agg({"n_tokens": "sum"}).first()[0] == total


def test_digests_are_those_of_the_library_s_ids(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    coder = bpe.codec(bpe.read_ranks())
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    for row in bpe.encoding_digests(docs).collect():
        ids = coder.encode_ordinary(texts[row.id] or "")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(ids))
