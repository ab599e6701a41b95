"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from loadledger.llm.spelling import spelling_variants, words_in


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words: list[str | None], min_length: int, dominance: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= min_length and n > 1}
    links = {w: [v for v in counts if near(v, w)] for w in counts}
    forms = {}
    for word, others in links.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= dominance * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, counts[word], len(links[word]), counts.get(forms[word])))
    return out


def edited(rng: random.Random, word: str) -> str:
    i, letter = rng.randrange(len(word)), rng.choice("abcdeéÿ")
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])


@pytest.mark.parametrize("subtree", [50_000, 20])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, subtree):
    monkeypatch.setattr("loadledger.llm.spelling.SUBTREE_WORDS", subtree)
    rng = random.Random(5)
    words: list[str | None] = [None, "", None, "short", "short", "x" * 300, "x" * 300, "x" * 301, "x" * 301, "𝒜bcdefg", "𝒜bcdefg", "𝒜bcdefgh", "𝒜bcdefgh"]
    for _ in range(40):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randint(6, 10)))
        words += [word] * 250
        for _ in range(5):
            word = edited(rng, word)
            words += [word] * rng.choice([1, 2, 3, 25])
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    found = {tuple(r) for r in spelling_variants(rows, dominance=8).collect()}
    assert found == brute_force(words, 7, 8)
    assert any(form and root != form for _, form, root, *_ in found)


def test_words_are_maximal_runs_of_latin_letters(spark):
    rows = spark.createDataFrame([("Straße-übergrößen 123abcdefgh9 court",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(words_in("text")).collect()] == [["übergrößen", "abcdefgh"], None, []]


def test_variants_of_an_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
