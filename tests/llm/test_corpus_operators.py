"""The corpus operators against brute force and round trips, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from loadledger.llm import bpe, line_dedup, mixing, near_dedup, packing, quality, topk_search, toxicity, vector_dedup, warc
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_id string, score string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, repeated rows, null and empty texts, a null id; all made up."""
    rng = random.Random(5)
    base = [_words(rng, 60) for _ in range(8)]
    passage = "\n".join(_words(rng, 20) for _ in range(3))
    rows = [(i, text) for i, text in enumerate(base)]
    rows += [(10, base[0]), (11, base[0].replace(base[0][150:154], "zzzz")), (12, base[1] + " zzzz"), (12, base[1] + " zzzz")]
    rows += [(20 + i, f"{_words(rng, 15)}\n{passage}\n{_words(rng, 15)}") for i in range(4)]
    rows += [(30, None), (31, ""), (32, ""), (33, " \n "), (None, base[2]), (34, "a"), (35, "a"), (36, "\n".join(["x y z"] * 60))]
    return rows + [(40, " ".join(base) * 30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", f"s{n % 3}" if n % 7 else None, len(t or ""), "x", "y") for n, (i, t) in enumerate(texts)], DOCS)


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text: str | None) -> list:
        words = (text or "").split()
        return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []

    sets = [{(s, all_[:i].count(s)) for i, s in enumerate(all_)} for all_ in (shingles(t)[:2000] for _, t in texts[:-1])]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(texts)
    assert sorted(r.class_size for r in got) == sorted([*(group.count(g) for g in group), 1])
    assert sum(r.kept for r in got) == len(set(group)) + 1
    assert {r.id: r.class_id for r in got}[11] == 0
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group)) + 1


def test_near_duplicates_ignore_case(spark):
    # Made-up texts: a copy in capitals, one with capitals at the start of words, and another text.
    rng = random.Random(7)
    text, other = _words(rng, 60), _words(rng, 60)
    rows = spark.createDataFrame([(1, text), (2, text.upper()), (3, text.title() + " zzzz"), (4, other)], "doc_id long, text string")
    assert {r.id: r.class_id for r in near_dedup.near_duplicates(rows).collect()} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_the_copy_that_stays_doesn_t_depend_on_the_files(spark, docs, texts):
    other = near_dedup.drop_near_duplicates(docs.orderBy(F.col("doc_id").desc()).coalesce(1))
    assert sorted(map(str, other.collect())) == sorted(map(str, near_dedup.drop_near_duplicates(docs.repartition(5)).collect()))


def test_repeated_lines_go_and_first_copies_stay(docs, texts):
    got = line_dedup.drop_repeated_lines(docs)
    rows = {r.doc_id: r for r in got.collect()}
    assert got.columns == [*docs.columns, "removed_lines"] and got.count() == len(texts)
    assert [rows[i].removed_lines for i in (20, 21, 22, 23)] == [0, 3, 3, 3]
    assert rows[21].text.count("\n") == 1
    assert rows[10].text == "" and rows[0].removed_lines == 0 and rows[None].text == ""
    assert rows[30].text is None and rows[34].text == rows[35].text == "a"
    assert rows[36].removed_lines == 43  # the first 17 lines hold 51 words


def test_encoding_and_packing_lose_nothing(docs, texts):
    ids = bpe.encode_texts(docs)
    decoded = {r.id: bytes(r.data).decode() for r in bpe.decode_ids(ids).collect()}
    digests = {r.id: r for r in bpe.encoding_digests(docs).collect()}
    packed = packing.pack_documents(docs.where("doc_id <> 12"), size=128)
    parts: dict = {}
    for r in packing.unpack(packed).collect():
        parts.setdefault(r.id, {})[r.offset] = np.frombuffer(r.ids, "<u2").tolist()
    for doc_id, text in texts:
        assert decoded[doc_id] == (text or "")
        assert digests[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    for r in ids.where("id <> 12").collect():
        assert sum((parts[r.id][k] for k in sorted(parts[r.id])), []) == r.ids
    assert packed.where("length(input_ids) <> 256 or length(position_ids) <> 512").isEmpty()


def test_cuts_don_t_change_the_ids():
    coder = bpe.codec(bpe.read_ranks())
    text = "Don't  stop \n\n it's 12 3!? é  " * 50 + "a" * 300
    assert len(list(bpe.pieces(text, 40))) > 10
    assert [i for p in bpe.pieces(text, 40) for i in coder.encode_ordinary(p)] == coder.encode_ordinary(text)


def test_vector_search_and_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[0] + rng.normal(size=(60, 16)) * 0.18
    x[200:210] = x[5]
    rows = [(i, [float(np.float32(v)) for v in row]) for i, row in enumerate(x)]
    odd = [(900, None), (901, [None] + [0.1] * 15), (902, [float("nan")] * 16), (903, [0.0] * 16), (904, [float("inf")] + [0.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    x = np.array([v for _, v in rows])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    got = {r.id: r for r in vector_dedup.near_vectors(table).collect()}
    assert [got[i].n_links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    reach = np.linalg.matrix_power(near.astype(float), 16) > 0
    assert [got[i].component_id for i in range(300)] == reach.argmax(axis=1).tolist()

    vectors = table.select(F.col("vec_id").alias("id"), topk_search.quantised(F.col("embedding")).alias("vector"))
    found = topk_search.top_k(vectors, vectors.where("id % 20 = 0"), 20).collect()
    whole = np.floor(64 * np.vstack([x, np.zeros(16)]))
    ids = np.array([*range(300), 903])
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [(ids[i], scores[i]) for i in best]


def test_archives_round_trip(spark):
    long = "é" * 600
    rows = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder, manifest = warc.write_archives(pages, roll_bytes=500)
    got = {r.page_id: r for r in warc.read_archives(folder, manifest).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    assert all(got[i].payload_digest == hashlib.sha1((h or "").encode()).hexdigest() for i, _, h in rows)
    assert bytes(got[2].payload).decode() == long and got[1].payload_bytes == 1200


def test_archives_are_the_same_files_each_time(spark):
    """Made-up pages with far-apart, repeated and null ids, and payloads of very different sizes."""
    rng = random.Random(8)
    ids = [None, None, -(2**63), 2**63 - 1, *range(400), 7, 7]
    pages = spark.createDataFrame([(i, f"http://example.org/{n}", _words(rng, rng.choice([0, 5, 3000]))) for n, i in enumerate(ids)],
                                  "page_id long, url string, html string")
    runs = []
    for rows in (pages.repartition(7), pages.orderBy(F.rand(3)).coalesce(2)):
        folder, manifest = warc.write_archives(rows, roll_bytes=200_000)
        system, path = warc.opened(folder)
        runs.append({row.file: hashlib.sha1(system.open_input_stream(f"{path}/{row.file}", compression=None).read()).hexdigest() for row in manifest.collect()})
        assert warc.read_archives(folder, manifest).count() == len(ids)
    assert runs[0] == runs[1] and len({name[:11] for name in runs[0]}) > 1


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets([100, 100], [5, 2]) == pytest.approx([200 * 5 / 7, 200 * 2 / 7])
    assert mixing.targets([10, 100, 0], [5, 2, 1]) == pytest.approx([30, 80, 0])
    assert mixing.targets([], []) == []


def test_mixture_meets_its_targets(docs, texts):
    rows = mixing.words_taken(docs, block_words=8).collect()
    assert len(rows) == len(texts)
    assert all(r["size"] == len((t or "").split()) for r, (_, t) in zip(sorted(rows, key=lambda r: (r.id is None, r.id or 0, r["size"])), sorted(texts, key=lambda x: (x[0] is None, x[0] or 0)), strict=True))
    assert all(r.taken <= 3 * r["size"] for r in rows)
    taken: dict = {}
    for r in rows:
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(total == pytest.approx(target, rel=0.05, abs=16) for target, total in taken.items())
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.words_taken(docs, block_words=8).collect()), key=str)


def test_mixed_documents_stay_whole(spark):
    # Made-up documents of 40 words; the third source is smaller than half a block.
    rows = [(i, "c" if i == 0 else "ab"[i % 2], " ".join(f"w{i}x{j}" for j in range(40))) for i in range(15_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mixed_documents(docs).select("source", F.size(F.split("text", r"\s+")).alias("size")).collect()
    assert sum(r["size"] == 40 for r in mixed) > 0.9 * len(mixed)
    assert {r.source for r in mixed} == {"a", "b", "c"}


def test_permutation_visits_every_block_once():
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 3)) == list(range(n))


def test_automaton_equals_edit_distance():
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(2)
    for _ in range(40):
        terms = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(2, 7))) + rng.choice(["", "", "*"]) for _ in range(6)})
        automaton = toxicity.Automaton(terms)
        for _ in range(40):
            word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 8)))
            want = [(toxicity.STEM, n) for n, t in enumerate(terms) if t.endswith("*") and word.startswith(t[:-1])]
            want += [(toxicity.MISSPELLED if word != t else toxicity.EXACT, n) for n, t in enumerate(terms)
                     if not t.endswith("*") and distance(word, t) <= toxicity.edits_allowed(t)]
            assert automaton.match(word) == min(want, default=None)


def test_classifiers_learn_a_planted_signal(spark):
    # Made-up texts: symbols mark bad ones, an invented insult marks toxic ones.
    rng = random.Random(3)
    rows = [(_words(rng, 40) + (" ### $$$" if i % 3 == 0 else ""), int(i % 3 != 0)) for i in range(240)]
    model = quality.fit_quality(spark.createDataFrame([*rows, (None, None)], "text string, label int"))
    tests = spark.createDataFrame([(_words(rng, 40) + " ### $$$",), (_words(rng, 40),), ("",), (None,)], "text string")
    bad, good, empty, null = [r[0] for r in tests.select(quality.quality_score(spark, model, F.col("text"))).collect()]
    assert bad < 0.3 < good and empty == null

    rows = [(_words(rng, 40) + (" grumblewit" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    lexicon = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    tests = spark.createDataFrame([("you grumbelwit grumblewitt",), (_words(rng, 40),), (None,), ('he said "grumblewit" here',), ("a grumblewit here",)], "text string")
    slur, clean, null, quoted, plain = [r[0] for r in tests.select(toxicity.toxicity_score(spark, lexicon, F.col("text"))).collect()]
    assert slur > clean and null < 0.5 and quoted < plain and plain >= 0.5


def test_signs_inside_a_word_are_misspellings():
    # Made-up spellings of an invented insult.
    automaton = toxicity.Automaton(["grumblewit"])
    for text in ("a gr0mblewit", "a grumb-lewit", "you,grumbl3wit,there", "GRUMBLEW!T"):
        assert list(toxicity.evidence(text, automaton)) == [(0, toxicity.MISSPELLED)], text
    for text in ("you/grumblewit", "grumblewit's", "well-grumblewit-like"):
        assert list(toxicity.evidence(text, automaton)) == [(0, toxicity.EXACT)], text
    assert not toxicity.evidence("grumb lewit, gr00mblewit, gr4mbl3wit", automaton)


def test_rare_terms_are_learned_and_copied_texts_count_once(spark):
    # Made-up texts: 150 invented insults in 8 toxic texts each, and three toxic texts with 40 copies each.
    rng = random.Random(4)
    insults = ["".join(rng.choice("mnopqrst") for _ in range(8)) for _ in range(150)]
    rows = [(f"{_words(rng, 10)} {insult}", 1) for insult in insults for _ in range(8)] + [(_words(rng, 10), 0) for _ in range(2400)]
    rows += [(f"{word} {_words(rng, 5)}", 1) for word in ("zubbledorf", "vixxlewump", "yakkenfizz")] * 40
    terms = set(toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int")).terms)
    assert len(terms & set(insults)) > 100
    assert not terms & {"zubbledorf", "vixxlewump", "yakkenfizz"}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    quantised = vectors.select(F.col("vec_id").alias("id"), topk_search.quantised(F.col("embedding")).alias("vector"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [near_dedup.near_duplicates(none), line_dedup.drop_repeated_lines(none), bpe.encoding_digests(none), packing.pack_documents(none),
               vector_dedup.near_vectors(vectors), topk_search.top_k(quantised, quantised), warc.read_archives(*warc.write_archives(pages)),
               mixing.words_taken(none), mixing.mixed_documents(none)]
    labelled = spark.createDataFrame([], "text string, label int")
    results.append(docs.select(quality.quality_score(spark, quality.fit_quality(labelled), F.col("text"))).limit(0))
    results.append(docs.select(toxicity.toxicity_score(spark, toxicity.fit_toxicity(labelled), F.col("text"))).limit(0))
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_pass_documents_on(spark, docs, small_tables):
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs_in, docs = docs, stage(spark, docs, small_tables)
        assert docs.columns == (["doc_id", "ids"] if name == "encode" else docs_in.columns)
    assert docs.count() > 10


def test_texts_of_good_quality_stay_and_others_go(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, tables)
    assert kept.columns == docs.columns
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect() if r.quality is not None}
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    share = [sum(i in ids for i, q in labels.items() if q == good) / max(1, sum(q == good for q in labels.values())) for good in (0, 1)]
    assert share[0] < 0.2
    assert share[1] > 0.95


def test_hinge_weights_reach_the_optimum():
    """No small change of the scaled model's weights lowers the objective."""
    rng = np.random.default_rng(3)
    rows = [np.unique(rng.integers(0, 40, 12)).astype(np.uint32) for _ in range(80)]
    labels = np.array([int(f[0] < 2) for f in rows])
    ratios = quality.log_count_ratios(rows, labels)
    counts = [sum((3 in f) for f, label in zip(rows, labels, strict=True) if label == good) + 1.0 for good in (0, 1)]
    totals = [sum(len(f) for f, label in zip(rows, labels, strict=True) if label == good) + quality.FEATURES for good in (0, 1)]
    assert np.isclose(ratios[3], np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0]))
    x = np.zeros((len(rows), 40))
    for i, f in enumerate(rows):
        x[i, f] = ratios[f] / np.sqrt(len(f))
    sign, share = np.where(labels > 0, 1, -1), np.where(labels > 0, labels.mean(), 1 - labels.mean())

    def objective(w: np.ndarray) -> float:
        return w @ w / 2 + (np.maximum(0, 1 - sign * (x @ w)) / (2 * share)).sum()

    w = quality.fit_hinge(rows, labels, ratios, passes=2000)[:40] / np.where(ratios[:40] == 0, 1, ratios[:40])
    best = objective(w)
    assert all(objective(w + step) > best - 1e-4 for step in rng.normal(0, 0.05, (500, 40)))
    assert best < objective(np.zeros(40))


def test_repeated_lines_equal_brute_force(spark):
    """Each run of lines with ten words or more goes if an earlier one equals it; made-up lines."""
    rng = random.Random(2)
    lines = [_words(rng, rng.randint(0, 6)) for _ in range(12)] + [_words(rng, 12)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14))) for _ in range(40)]
    want, seen = {}, {}
    split = [text.split("\n") for text in texts]
    for doc, rows in enumerate(split):
        for i in range(len(rows)):
            for j in range(i + 1, len(rows) + 1):
                if sum(len(row.split()) for row in rows[i:j]) >= 10:
                    seen.setdefault(tuple(rows[i:j]), (doc, i))
    for doc, rows in enumerate(split):
        gone = set()
        for i in range(len(rows)):
            for j in range(i + 1, len(rows) + 1):
                first = seen.get(tuple(rows[i:j]), (doc, i))
                if first < (doc, i):
                    # The first copy stays whole where both overlap.
                    gone |= set(range(max(i, first[1] + j - i) if first[0] == doc else i, j))
        want[doc] = "\n".join(row for i, row in enumerate(rows) if i not in gone)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, min_words=10).collect()}
    assert got == want
    assert sum(got[i] != text for i, text in enumerate(texts)) > 20
