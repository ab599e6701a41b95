"""Removal of repeated passages against a count of all windows."""

from __future__ import annotations

import random
from collections import Counter

from loadledger.llm.passage_dedup import drop_repeated_passages


def brute_force(texts: list[str | None], window: int) -> list[tuple[str, int, int]]:
    words = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(window)}
        out.append((b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Random words with shared passages, edited copies, periodic text and odd rows; all invented for the test."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["été", "x y"]
    shared = [[rng.choice(words) for _ in range(rng.choice([12, 30, 90]))] for _ in range(6)]
    texts: list[str | None] = [None, "", " \n\t", "a " * 200, "a " * 15, "b a " * 60, "one two"]
    for _ in range(60):
        text: list[str] = []
        for _ in range(rng.randint(0, 5)):
            text += [rng.choice(words) for _ in range(rng.randint(0, 40))]
            part = list(rng.choice(shared))
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = "edited"
            text += part[rng.randint(0, 4) :]
        texts.append(rng.choice([" ", "\n", " \t "]).join(text))
    return texts + texts[20:24]


def test_repeated_passages_equal_a_count_of_all_windows(spark, monkeypatch):
    monkeypatch.setattr("loadledger.llm.passage_dedup.SHARD_BYTES", 6000)
    for window in (12, 35):
        texts = made_up_texts(window)
        docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, shard string, n int")
        found = {r.id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(docs, window=window).collect()}
        assert [found[i] for i in range(len(texts))] == brute_force(texts, window)
        assert sum(removed for _, _, removed in found.values()) > 500


def test_repeated_passages_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(docs).collect() == []
