"""Spelling variants of a vocabulary, found in a trie of letter counts.

Letters fall into groups.  A word's frequency vector counts the letters of each
group; one edit raises one count by one, lowers one by one, or both.  The trie
holds words by successive counts, and a depth-first search may spend a surplus
of one and a deficit of one on its way down.  Words at the leaves it reaches
are compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from loadledger.llm.common import written
from loadledger.llm.hashing import mix

GROUPS = 16
#: Letters are dealt to groups by code point modulo 16; groups of common letters (e, a, i, t, o, n, ...) come first.
ORDER = (5, 1, 9, 4, 15, 14, 3, 2, 12, 13, 8, 0, 7, 6, 10, 11)
#: Words of a subtree that one task holds, and states that a search expands at once.
SUBTREE_WORDS, BLOCK = 50_000, 1 << 18
#: Part of a subtree's key for a word's length and for each count; sums of them are as good as unique.
LENGTH_KEY, *COUNT_KEYS = (int(x) for x in mix(np.arange(GROUPS + 1, dtype=np.uint64)).view(np.int64))


def words_in(text: Column, min_length: int = 7) -> Column:
    """The maximal runs of at least ``min_length`` Latin letters in a text, as written."""
    return F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_length},}}"), F.lit(0))


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and each word's length."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32), np.fromiter(map(len, words), np.int64, len(words))


def letter_counts(words: list[str]) -> np.ndarray:
    """The frequency vector of each word."""
    codes, lengths = letter_codes(words)
    place = np.argsort(ORDER)[codes % GROUPS]
    cell = np.repeat(np.arange(len(words)), lengths) * GROUPS + place
    return np.bincount(cell, minlength=len(words) * GROUPS).reshape(len(words), GROUPS)


class CountTrie:
    """Words by successive letter counts; a level lists its nodes as parent and count."""

    def __init__(self, counts: np.ndarray) -> None:
        node, self.levels = np.zeros(len(counts), np.int64), []
        for column in counts.T:
            level, node = np.unique(node << 32 | column, return_inverse=True)
            self.levels.append(level)
        self.words = np.argsort(node, kind="stable")
        self.starts = np.searchsorted(node[self.words], np.arange(len(self.levels[-1]) + 1))

    def search(self, counts: np.ndarray, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a word that has at most one letter more and ``deficit`` fewer, group by group."""
        n = len(counts)
        stack = [(0, np.arange(n), np.zeros(n, np.int64), np.ones(n, np.int8), np.full(n, deficit, np.int8))]
        while stack:
            depth, query, node, more, fewer = stack.pop()
            if len(query) > BLOCK:
                half = len(query) // 2
                stack += [(depth, *(x[part] for x in (query, node, more, fewer))) for part in (slice(half), slice(half, None))]
            elif depth == len(self.levels):
                size = self.starts[node + 1] - self.starts[node]
                offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield np.repeat(query, size), self.words[np.repeat(self.starts[node], size) + offset]
            elif len(query):
                level, found = self.levels[depth], []
                for change, able in ((0, slice(None)), (1, more > 0), (-1, fewer > 0)):
                    child = node[able] << 32 | counts[query[able], depth]
                    at = np.minimum(np.searchsorted(level, child + change), len(level) - 1)
                    hit = level[at] == child + change
                    found.append((query[able][hit], at[hit], more[able][hit] - (change > 0), fewer[able][hit] - (change < 0)))
                stack.append((depth + 1, *map(np.concatenate, zip(*found, strict=True))))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter or, where ``long`` has one more, by that letter."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    width = short.shape[1]
    same = np.concatenate([short == long[:, :-1], np.zeros((len(short), 1), bool)], axis=1)
    return ((short == long[:, 1:]) | (np.arange(width) < same.argmin(axis=1)[:, None])).all(axis=1)


def _routes(levels: int):
    """Sends each word to its own subtree and to those that hold its neighbours.

    Of two subtrees only one sends words to the other: the one of shorter
    words, or of equal lengths the one that lacks a letter of an earlier group.
    """
    keys = COUNT_KEYS[:levels]
    steps = [0, LENGTH_KEY, *(LENGTH_KEY + k for k in keys), *keys, *(a - b for i, a in enumerate(keys) for b in keys[i + 1 :])]
    steps = np.array([s & (1 << 64) - 1 for s in steps], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            parts = np.column_stack([np.fromiter(map(len, words), np.int64, len(words)), letter_counts(words)[:, :levels]])
            own = (parts * np.array([LENGTH_KEY, *keys], np.int64)).sum(axis=1).view(np.uint64)
            row = pa.array(np.repeat(np.arange(len(words)), len(steps)))
            yield pa.RecordBatch.from_arrays(
                [pa.array((own[:, None] + steps).ravel().view(np.int64)), pa.array(np.tile(steps == 0, len(words))),
                 batch.column("word").take(row), batch.column("n").take(row)], names=["subtree", "home", "word", "n"])

    return run


def _neighbours(rows: pa.Table) -> pa.Table:
    """How many near words each word of a task has, and the most frequent of them."""
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    held, home = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("held", "home"))
    counts, (codes, lengths) = letter_counts(words), letter_codes(words)
    begins = np.cumsum(lengths) - lengths
    # The first of two near words to choose from is the more frequent one, or the smaller one.
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
    rank = np.argsort(order)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    targets = np.flatnonzero(held)
    trie = CountTrie(counts[targets]) if len(targets) else None
    for length in np.unique(lengths[~held]) if trie else ():
        queries, long = np.flatnonzero(~held & (lengths == length)), int(lengths[targets[0]])
        for query, word in trie.search(counts[queries], deficit=int(length == long)):
            step = max(1, (1 << 22) // long)
            for part in range(0, len(query), step):
                q, w = queries[query[part : part + step]], targets[word[part : part + step]]
                edit = one_edit(codes[begins[q, None] + np.arange(length)], codes[begins[w, None] + np.arange(long)])
                q, w = q[edit], w[edit]
                np.add.at(near, q, 1)
                np.minimum.at(best, q, rank[w])
                # Words of one subtree find each other; a visitor also counts for the word it finds.
                q, w = q[~home[q]], w[~home[q]]
                np.add.at(near, w, 1)
                np.minimum.at(best, w, rank[q])
    some = np.flatnonzero(near)
    form = order[best[some]]
    return pa.table({"word": rows.column("word").take(pa.array(some)), "n_near": near[some],
                     "form": rows.column("word").take(pa.array(form)), "form_n": n[form]})


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to: word, root.  Each round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(roots.join(ahead, "root", "left").select("word", "root", "further"), "spelling-roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10) -> DataFrame:
    """Near words and the usual form of each word: word, form, root, n, n_near, form_n.

    ``words`` has one row per occurrence (column ``word``).  The vocabulary is
    every word of at least ``min_length`` code points that occurs at least
    ``min_count`` times; nulls take no part.  Two words are near if one
    inserted, deleted or replaced code point turns one into the other.  A word's
    form is its most frequent near word (of equals the first in code-point
    order), if that occurs at least ``dominance`` times (2 or more) as often as
    the word; ``root`` follows forms to the last.  Words without a form are
    their own root.

    The trie's first levels deal the words to tasks; their number follows the
    size of the vocabulary.  A subtree that is still large is held in parts,
    and its queries visit every part.
    """
    vocabulary = written(words.select(F.col("word").cast("string").alias("word")).where(F.length("word") >= min_length).groupBy(
        "word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "spelling-words")
    levels = min(GROUPS, 1 + math.ceil(math.log(max(1.0, vocabulary.count() / (4 * SUBTREE_WORDS)), 4)))
    routed = vocabulary.mapInArrow(_routes(levels), "subtree long, home boolean, word string, n long")
    sizes = written(routed.groupBy("subtree").agg(
        F.ceil(F.sum(F.col("home").cast("int")) / SUBTREE_WORDS).cast("int").alias("parts"),
        F.ceil(F.count("*") / (4 * SUBTREE_WORDS)).cast("int").alias("groups")).where("parts > 0"), "spelling-subtrees")
    routed = routed.join(sizes, "subtree")

    def dealt(rows: DataFrame, held: bool, own: str, others: str) -> DataFrame:
        return rows.select("subtree", F.lit(held).alias("held"), "home", "word", "n", F.pmod(F.xxhash64("word"), own).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others))

    tasks = dealt(routed.where("home"), True, "parts", "groups").unionByName(dealt(routed, False, "groups", "parts"))
    found = tasks.groupBy("subtree", "parts", "groups").applyInArrow(_neighbours, "word string, n_near long, form string, form_n long")
    first = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
    usual = -F.col("first.less") >= dominance * F.col("n")
    result = written(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("first.form")).alias("form"),
        F.when(usual, -F.col("first.less")).alias("form_n")), "spelling-forms")
    return result.join(_roots(result.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
