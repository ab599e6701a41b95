"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts and kept as a trie.  It holds words
and stems; a stem ends in ``*`` and stands for every word that begins with it.
A word is
matched against all terms at once by a Levenshtein automaton run along the
trie: a state holds the trie nodes that the word may have reached and the
edits spent on the way.  Each match is weighed by the words around it, since a
quoted term says less about a text than one thrown at somebody.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

from loadledger.llm.labelled import bounded_sample, fit_scale, probability

MAX_ROWS = 20_000
MAX_TERMS = 5_000
WORD = re.compile(r"[^\W\d_]+")
#: Words joined by single digits or signs, as in "id1ot" or "and/or".
JOINED = re.compile(r"[^\W\d_]+(?:(?:[^\w\s]|[\d_])[^\W\d_]+)*")
#: Words on each side of a match that count as its context.
WINDOW = 5
QUOTES = frozenset("\"'“”„«»‘’`")
#: Words that report what somebody else said, and words that address a reader.
REPORTS = frozenset("said says wrote called quote quoted word term example alleged dit dijo sagte".split())
ADDRESSES = frozenset("you your yours you're u ur du dein tu ton toi tus vous usted".split())


#: How a word may match: as a term, by a stem, or as a term with a misspelling.
EXACT, STEM, MISSPELLED = range(3)
#: Letters of the stems that are tried.
STEMS = (4, 5)


def edits_allowed(term: str) -> int:
    """One misspelling in words of five letters or more; shorter ones resemble too many other words."""
    return int(len(term) >= 5 and not term.endswith("*"))


class Automaton:
    """Levenshtein automata of all terms, joined along their trie and made deterministic as words need it."""

    #: States kept; a larger table starts again, which costs time only.
    STATES = 200_000

    def __init__(self, terms: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.term: list[int | None] = [None]
        self.stem: dict[int, int] = {}
        self.depth_left: list[int] = [0]
        for number, term in enumerate(terms):
            node = 0
            self.depth_left[0] = max(self.depth_left[0], edits_allowed(term))
            for sign in term.removesuffix("*"):
                if sign not in self.next[node]:
                    self.next[node][sign] = len(self.next)
                    self.next.append({}), self.term.append(None), self.depth_left.append(0)
                node = self.next[node][sign]
                self.depth_left[node] = max(self.depth_left[node], edits_allowed(term))
            if term.endswith("*"):
                self.stem[node] = number
            else:
                self.term[node] = number
        self.terms = terms
        self._restart()

    def _restart(self) -> None:
        start = self._closed({0: 0})
        self.states, self.numbers = [start], {start: 0}
        self.steps: list[dict[str, int]] = [{}]
        self.matches: list[tuple[int, int] | None] = [self._match(start)]

    def _closed(self, reached: dict[int, int]) -> frozenset[tuple[int, int]]:
        """Adds the nodes reached by leaving out letters of a term, and stems, which stay reached.

        A stem's entry is the negative of its number, less one.
        """
        for node in [node for node, edits in reached.items() if not edits and node in self.stem]:
            reached[-1 - self.stem[node]] = 0
        todo = [(node, edits) for node, edits in reached.items() if node >= 0]
        while todo:
            node, edits = todo.pop()
            if edits < self.depth_left[node]:
                for child in self.next[node].values():
                    if reached.get(child, 99) > edits + 1:
                        reached[child] = edits + 1
                        todo.append((child, edits + 1))
        return frozenset(reached.items())

    def _match(self, state: frozenset[tuple[int, int]]) -> tuple[int, int] | None:
        """The best match of a word that ends here: how it matches, and the term's number."""
        stems = [(STEM, -1 - node) for node, _ in state if node < 0]
        words = [(MISSPELLED if edits else EXACT, self.term[node]) for node, edits in state
                 if node >= 0 and self.term[node] is not None and edits <= edits_allowed(self.terms[self.term[node]])]
        return min(stems + words, default=None)

    def _step(self, state: int, sign: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state]:
            if node < 0:
                reached[node] = edits
                continue
            moves = [(node, edits + 1), *((child, edits + (letter != sign)) for letter, child in self.next[node].items())]
            for to, spent in moves:
                if spent <= self.depth_left[to] and reached.get(to, 99) > spent:
                    reached[to] = spent
        closed = self._closed(reached)
        if closed not in self.numbers:
            self.numbers[closed] = len(self.states) if closed else -1
            if closed:
                self.states.append(closed), self.steps.append({}), self.matches.append(self._match(closed))
        self.steps[state][sign] = self.numbers[closed]
        return self.numbers[closed]

    def match(self, word: str) -> tuple[int, int] | None:
        """The term that ``word`` matches best, as (how, number)."""
        if len(self.states) > self.STATES:
            self._restart()
        state, steps = 0, self.steps
        for sign in word:
            to = steps[state].get(sign)
            state = self._step(state, sign) if to is None else to
            if state < 0:
                return None
        return self.matches[state]


def context(text: str, start: int, end: int) -> int:
    """How a match stands in its window: 0 quoted or reported, 1 plain, 2 addressed to somebody."""
    before, after = text[max(0, start - 80) : start], text[end : end + 80]
    near = {w.lower() for w in [*WORD.findall(before)[-WINDOW:], *WORD.findall(after)[:WINDOW]]}
    quoted = bool(QUOTES & set(before[-2:])) and bool(QUOTES & set(after[:3]))
    return 0 if quoted or near & REPORTS else 2 if near & ADDRESSES else 1


#: What a match in each context weighs against a plain one.
CONTEXT_WEIGHTS = (0.3, 1.0, 1.5)


def matches(joined: str, automaton: Automaton) -> list[tuple[tuple[int, int], int, int]]:
    """The matches in words joined by signs, with start and end.

    Two neighbours that match nothing are also tried as one word with the
    digit or sign between them, which may stand for a letter of a term.
    """
    spans = [(0, len(joined))] if joined.isalpha() else [word.span() for word in WORD.finditer(joined)]
    single = [automaton.match(joined[start:end]) for start, end in spans]
    found = [(match, *span) for match, span in zip(single, spans, strict=True) if match]
    for i in range(1, len(spans)):
        if not single[i - 1] and not single[i]:
            start, end = spans[i - 1][0], spans[i][1]
            if match := automaton.match(joined[start:end]):
                found.append((match, start, end))
    return found


def evidence(text: str, automaton: Automaton) -> dict[tuple[int, int], float]:
    """The weight of the strongest context of each match (term, how) in a text."""
    hits = {}
    for joined in set(JOINED.findall(lowered := text.lower())):
        if matched := matches(joined, automaton):
            hits[joined] = matched
    found: dict[tuple[int, int], float] = defaultdict(float)
    if hits:
        for place in JOINED.finditer(lowered):
            for match, start, end in hits.get(place[0], ()):
                key = match[1], match[0]
                found[key] = max(found[key], CONTEXT_WEIGHTS[context(lowered, place.start() + start, place.start() + end)])
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, the weight of each match (term, how), and the scale that makes margins probabilities."""

    terms: list[str]
    weights: dict[tuple[int, int], float]
    scale: tuple[float, float]

    def weight(self, term: int, how: int) -> float:
        """A spelling that the labelled texts lack weighs half its term; a stem without matches there, its least ratio."""
        unseen = {EXACT: 0.0, STEM: float(np.log(10)), MISSPELLED: 0.5 * self.weights.get((term, EXACT), 0.0)}
        return self.weights.get((term, how), unseen[how])

    def margin(self, found: dict[tuple[int, int], float]) -> float:
        """Evidence adds up with less and less effect, so a long text isn't toxic by its length."""
        total = sum(self.weight(*key) * strength for key, strength in found.items())
        return float(np.sign(total) * np.log1p(abs(total)))


def _learn_terms(sample: DataFrame, max_terms: int, min_texts: int) -> list[str]:
    """Words and stems that mark texts with label 1: in enough distinct ones, and ten times as frequent as in others.

    Texts with the same set of words count once.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    sample = sample.select("label", F.array_sort(words).alias("words")).distinct()
    stems = [F.transform(F.filter(F.col("words"), lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*"))) for n in STEMS]
    words = sample.select(
        "label", F.explode(F.concat("words", *[F.array_distinct(s) for s in stems])).alias("word"))
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return []
    shares = [(F.sum((F.col("label") == label).cast("long")) + 0.5) / (sizes[label] + 1) for label in (0, 1)]
    counted = words.groupBy("word").agg(F.sum("label").alias("texts"), F.log(shares[1] / shares[0]).alias("ratio"))
    best = counted.where((F.col("texts") >= min_texts) & (F.col("ratio") >= float(np.log(10))))
    return [row["word"] for row in best.orderBy(F.desc(F.col("ratio") * F.log("texts")), "word").limit(max_terms).collect()]


def fit_toxicity(labelled: DataFrame, max_rows: int = MAX_ROWS, max_terms: int = MAX_TERMS,
                 min_texts: int = 3) -> ToxicityModel:
    """Learn lexicon and weights from ``labelled`` (text, label 0 or 1).

    At most about ``max_rows`` rows, chosen by a hash of their texts, and
    ``max_terms`` terms are used.  A term must occur in ``min_texts`` distinct
    texts with label 1, so copies of one text bring in no words.  Half of
    the rows give the terms and the other half their weights, so terms that
    were there by chance weigh nothing.  Rows with a null label are left out.
    """
    sample = bounded_sample(labelled.where("label is not null").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")), max_rows)
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    terms = _learn_terms(sample.where(half == 0), max_terms, min_texts)

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Automaton(terms)
        for batch in batches:
            found = [evidence(text, automaton) for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "terms": [[k[0] for k in f] for f in found],
                                "edits": [[k[1] for k in f] for f in found], "strength": [list(f.values()) for f in found]})

    rows = sample.where(half == 1).mapInPandas(matched, "label int, terms array<int>, edits array<int>, strength array<double>").toPandas()
    labels = rows["label"].to_numpy(int)
    found = [dict(zip(zip(map(int, t), map(int, e), strict=True), s, strict=True)) for t, e, s in zip(rows["terms"], rows["edits"], rows["strength"], strict=True)]
    shares = (np.array([(labels <= 0).sum(), (labels > 0).sum()]) + 1) / (len(labels) + 2)
    counts: dict[tuple[int, int], np.ndarray] = defaultdict(lambda: shares.copy())
    for label, keys in zip(labels, found, strict=True):
        for key in keys:
            counts[key][int(label > 0)] += 1
    weights = {key: float(np.log(n[1] / shares[1]) - np.log(n[0] / shares[0])) for key, n in counts.items()}
    model = ToxicityModel(terms, weights, (1.0, 0.0))
    return ToxicityModel(terms, weights, fit_scale(np.array([model.margin(f) for f in found]), labels))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The probability that each whole text has label 1.

    A null text counts as empty; texts without matches share one low score.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        automaton = Automaton(fitted.terms)
        for texts in batches:
            yield pd.Series([probability(fitted.margin(evidence(text or "", automaton)), fitted.scale) for text in texts], dtype="float64")

    return score(text.cast("string"))
