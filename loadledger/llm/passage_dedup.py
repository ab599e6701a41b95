"""Removal of passages that occur more than once, located by automata of repeated phrases.

A passage is a window of consecutive words.  Each window has an anchor: the
phrase in it whose hash is the smallest.  Equal windows have equal anchors, so
only anchors that occur twice can hold repeated passages:

1. list the anchors of all documents, each with a digest of its surroundings;
2. confirm the passages around anchors that occur more than once;
3. compile, for each shard of documents, an Aho-Corasick automaton of the
   phrases in its confirmed passages, and stream the shard's texts through it.

A word is spelled as one of 64 letters, so a phrase of ten words is a string of
ten letters and fits a long.  Words that share a letter cost a needless match;
the digests of whole passages decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loadledger.llm.common import written
from loadledger.llm.hashing import Words, mix

WINDOW = 35
#: Words of a phrase, and bits of a word's letter.
PHRASE, LETTER = 10, 6
#: Text bytes of a shard of documents; one task holds a shard.
SHARD_BYTES = 4 << 20


class Text:
    """A text as word hashes, with digests of any run of its words in constant time."""

    def __init__(self, hasher: Words, text: bytes | None) -> None:
        self.words = hasher(text or b"")
        self.n, self.down = len(self.words), hasher.down
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(self.words * hasher.up[: self.n], out=self.sums[1:])

    def digests(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start]).view(np.int64)

    def letters(self) -> np.ndarray:
        return (self.words >> np.uint64(64 - LETTER)).astype(np.uint8)

    def phrases(self) -> np.ndarray:
        """The phrase that starts at each word, as its letters."""
        letters = self.letters().astype(np.int64)
        packed = np.zeros(max(0, self.n - PHRASE + 1), np.int64)
        for i in range(PHRASE):
            packed = packed << LETTER | letters[i : i + len(packed)]
        return packed

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The phrases, and for each window the place of the first one with the smallest hash."""
        phrases = self.phrases()
        if self.n < window:
            return phrases, np.empty(0, np.int64)
        width, span = window - PHRASE + 1, 1
        least, place = mix(phrases.view(np.uint64)), np.arange(len(phrases))
        while span < width:
            step = min(span, width - span)
            later = least[step:] < least[:-step]
            least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
            span += step
        return phrases, place


def phrase_text(phrases: np.ndarray) -> list[str]:
    """The letters of packed phrases as strings, as the automaton reads them."""
    shifts = np.arange(PHRASE - 1, -1, -1) * LETTER
    raw = ((phrases[:, None] >> shifts) & ((1 << LETTER) - 1)).astype(np.uint8).tobytes().decode("latin-1")
    return [raw[i : i + PHRASE] for i in range(0, len(raw), PHRASE)]


def _counted(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of int64 columns and how often each occurs."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(new)
    return [c[starts] for c in columns], np.diff(np.append(starts, len(order)))


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Words()
        for batch in batches:
            rows = [np.empty((5, 0), np.int64)]
            for shard, raw in zip(batch.column("shard"), batch.column("text"), strict=True):
                text = Text(hasher, raw.as_py())
                phrases, place = text.anchors(window)
                if len(place):
                    # Neighbouring windows with one anchor make up its surroundings.
                    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
                    length = np.append(first[1:], len(place)) - first + window - 1
                    anchor = place[first]
                    rows.append(np.stack([np.full(len(first), shard.as_py()), phrases[anchor], anchor - first, length,
                                          text.digests(first, length)]))
            columns, count = _counted(list(np.concatenate(rows, axis=1)))
            shard, phrase, before, length, digest = columns
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int32)), pa.array(phrase), pa.array(before.astype(np.int32)),
                 pa.array(length.astype(np.int32)), pa.array(digest), pa.array(count)],
                names=["shard", "phrase", "before", "length", "digest", "n"])

    return run


def _window_rows(window: int):
    """Digests of the windows whose anchor is one of the shard's given phrases."""
    def run(key: tuple, docs: pa.Table, phrases: pa.Table) -> pa.Table:
        wanted, hasher, rows = np.sort(phrases.column("phrase").to_numpy()), Words(), [np.empty((2, 0), np.int64)]
        for raw in docs.column("text") if len(wanted) else ():
            text = Text(hasher, raw.as_py())
            found, place = text.anchors(window)
            start = np.flatnonzero(_contains(wanted, found[place]))
            rows.append(np.stack([found[place[start]], text.digests(start, window)]))
        (phrase, digest), count = _counted(list(np.concatenate(rows, axis=1)))
        return pa.table({"shard": pa.array(np.full(len(phrase), key[0].as_py(), np.int32)), "phrase": phrase, "digest": digest, "n": count})

    return run


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values occur in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class PassageFinder:
    """Finds given passages in texts by an automaton of the phrases that they hold.

    A passage is given by its phrase and digest and, unless it is a window,
    by its length and the number of words before the phrase.
    """

    def __init__(self, window: int, phrase: np.ndarray, before: np.ndarray, length: np.ndarray, digest: np.ndarray) -> None:
        phrases, index = np.unique(phrase, return_inverse=True)
        whole, self.window = length > 0, window
        self.before, self.length, self.digest = (np.zeros(len(phrases), np.int64) for _ in range(3))
        for column, values in ((self.before, before), (self.length, length), (self.digest, digest)):
            column[index[whole]] = values[whole]
        self.in_windows = np.zeros(len(phrases), bool)
        self.in_windows[index[~whole]] = True
        self.windows = np.unique(digest[~whole])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, letters in enumerate(phrase_text(phrases)):
            self.automaton.add_word(letters, i)
        self.automaton.make_automaton()

    def covered(self, text: Text) -> np.ndarray:
        """Which words of the text lie in one of the passages."""
        edges = np.zeros(text.n + 1, np.int64)
        if len(self.automaton) and text.n >= self.window:
            letters = text.letters().tobytes().decode("latin-1")
            match = np.fromiter(self.automaton.iter(letters), [("end", np.int64), ("phrase", np.int64)])
            at, phrase = match["end"] - PHRASE + 1, match["phrase"]

            start, length = at - self.before[phrase], self.length[phrase]
            fits = (length > 0) & (start >= 0) & (start + length <= text.n)
            start, length, phrase_digest = start[fits], length[fits], self.digest[phrase[fits]]
            same = text.digests(start, length) == phrase_digest
            np.add.at(edges, start[same], 1)
            np.add.at(edges, (start + length)[same], -1)

            near = np.zeros(text.n + 1, np.int64)
            at = at[self.in_windows[phrase]]
            np.add.at(near, np.maximum(at - (self.window - PHRASE), 0), 1)
            np.add.at(near, at + 1, -1)
            start = np.flatnonzero(np.cumsum(near)[: text.n - self.window + 1])
            start = start[_contains(self.windows, text.digests(start, self.window))]
            edges[start] += 1
            edges[start + self.window] -= 1
        return np.cumsum(edges[:-1]) > 0


def _without_passages(window: int):
    def run(docs: pa.Table, passages: pa.Table) -> pa.Table:
        finder = PassageFinder(window, *(passages.column(c).to_numpy() for c in ("phrase", "before", "length", "digest")))
        hasher, texts, counts, removed = Words(), [], [], []
        for raw in docs.column("text"):
            raw = raw.as_py() or b""
            gone = finder.covered(Text(hasher, raw))
            texts.append(b" ".join(word for word, out in zip(raw.split(), gone.tolist(), strict=True) if not out))
            counts.append(len(gone)), removed.append(int(gone.sum()))
        return pa.table({"id": docs.column("id"), "text": pa.array(texts, pa.binary()),
                         "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    return run


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every text without the words of windows that occur more than once: id, text, n_words, n_removed.

    Words are separated by ASCII white space and compared as written.  All
    words of a window of ``window`` words (at least ten) go if the same words
    also start anywhere else, in the same text or another, so no copy stays.
    The text left over has its words joined by one space.  ``n_words`` counts
    the words before the removal.  Null and empty texts have no words; texts
    shorter than a window stay whole.  One row per input row; repeated rows
    repeat each other.  Other columns are ignored.

    Documents are dealt to shards by id and text.  A shard meets only the
    passages that occur in it, so each text is streamed through one automaton
    and no table of passages is held whole anywhere.
    """
    if window < PHRASE:
        raise ValueError(f"a window has at least {PHRASE} words")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(size // SHARD_BYTES + 1)).cast("int"))

    anchors = written(rows.select("shard", "text").mapInArrow(
        _anchor_rows(window), "shard int, phrase long, before int, length int, digest long, n long"), "passage-anchors")
    # With the same surroundings everywhere, an anchor's passage is confirmed; otherwise its windows are compared.
    repeated = anchors.groupBy("phrase").agg(
        F.sum("n").alias("n"), F.min("before").alias("before"), F.min("length").alias("length"), F.min("digest").alias("digest"),
        (F.min(F.struct("before", "length", "digest")) < F.max(F.struct("before", "length", "digest"))).alias("mixed")).where("n > 1")
    present = written(anchors.select("shard", "phrase").distinct().join(repeated, "phrase"), "passage-phrases")

    windows = written(rows.select("shard", "text").groupBy("shard").cogroup(
        present.where("mixed").select("shard", "phrase").groupBy("shard")).applyInArrow(
        _window_rows(window), "shard int, phrase long, digest long, n long"), "passage-windows")
    confirmed = windows.groupBy("phrase", "digest").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    passages = present.where("not mixed").select("shard", "phrase", "before", "length", "digest").unionByName(
        windows.join(confirmed, ["phrase", "digest"]).select(
            "shard", "phrase", F.lit(0).alias("before"), F.lit(0).alias("length"), "digest"))
    kept = rows.groupBy("shard").cogroup(passages.groupBy("shard")).applyInArrow(
        _without_passages(window), f"id {rows.schema['id'].dataType.simpleString()}, text binary, n_words long, n_removed long")
    return kept.withColumn("text", F.col("text").cast("string"))
