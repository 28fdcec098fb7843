"""Merkle manifests, exact vector search and collocations against brute force."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import collocations, manifest, vector_search


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = (None if v is None else str(v) for v in row)
    return joined(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root, and per leaf the siblings (left, right) of every level."""
    proofs = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append(("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [joined(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


SCHEMA = "n_chars bigint, doc_id bigint, source string, lang string, text string, digest string, tree int"


def made_up_documents():
    """Invented rows: sources of several sizes, odd names, NULLs and a repeated row."""
    sizes = {"one": 1, "b": 2, None: 3, "": 4, "é": 10, "a": 28, "=": 5}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 7
            rows.append((number, source, None if number % 3 else "en", None if number % 5 else number,
                         None if number % 11 == 0 else "line\n" * (number % 4)))
    rows += [(None, "b", "en", 1, "no id"), (7, "a", None, None, "again"), (7, "a", None, None, "again")]
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = made_up_documents()
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    names = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree([leaf for *_, leaf in sorted(by_source[name])]) for name in names}
    root, tops = plain_tree([trees[name][0] for name in names])
    want = Counter()
    for name, top in zip(names, tops):
        subroot, proofs = trees[name]
        for (known, doc_id, leaf), proof in zip(sorted(by_source[name]), proofs):
            steps = tuple(proof + top)
            want[name, doc_id if known else None, leaf, subroot, root, steps] += 1
    docs = spark.createDataFrame([(r[3], r[0], r[1], r[2], r[4], "x", 1) for r in rows], SCHEMA)
    got = manifest.manifest(docs).withColumns({"proof": manifest.proof_digest(), "folded": manifest.folded("leaf")})
    found = Counter()
    for r in got.collect():
        steps = tuple((bytes(s.left).hex(), bytes(s.right).hex()) for s in r.witness)
        assert r.folded == root and r.proof == joined(*(a + b for a, b in steps))
        found[r.source, r.doc_id, r.leaf, r.subroot, r.root, steps] += 1
    assert found == want


def test_manifest_of_nothing(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def best_by_hand(rows, every, k):
    rows = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    out = []
    for at, (query, v) in enumerate(rows):
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for j, (i, w) in enumerate(rows) if j != at)
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 10, 16 << 20])
def test_top_matches(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(vector_search, "STEP", 16)
    rng = random.Random(9)
    rows = [(i, [rng.randrange(-9, 9) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, [100 + i % 3] * 6) for i in range(30)]  # long ones, with ties
    rows += [(None, [1] * 6), (2000, None), (2001, [1, None]), (2010, []), (2020, [5, 5]), (10, [3] * 6), (10, [3] * 6)]
    df = spark.createDataFrame([(v, i, 0) for i, v in rows], "vector array<bigint>, vec_id bigint, score int")
    got = vector_search.top_matches(df.repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == best_by_hand(rows, 10, 5)


def test_top_matches_of_few(spark):
    df = spark.createDataFrame([(1, [1]), (2, [2])], "vec_id bigint, vector array<bigint>")
    assert [tuple(r) for r in vector_search.top_matches(df, F.col("vec_id") == 2).collect()] == [(2, 1, 1, 2)]
    assert vector_search.top_matches(df.where("vec_id > 5"), F.lit(True)).count() == 0
    assert vector_search.top_matches(df, F.lit(False)).count() == 0


def test_pivots_bound_every_score():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-50, 50, (300, 8)).astype(float)
    radius = float(np.sqrt((vectors ** 2).sum(axis=1).max()))
    pivots = vector_search.choose_pivots(np.arange(300), vectors, radius, 12)
    assert len(set(pivots.rows.tolist())) == 12
    nearest = np.abs(pivots.distances(vectors[:20], queries=True)[:, None] - pivots.distances(vectors)[None]).max(axis=2)
    highest = ((vectors[:20] ** 2).sum(axis=1)[:, None] + radius ** 2 - nearest ** 2) / 2
    assert (vectors[:20] @ vectors.T <= highest + 1e-6).all()


def plain_collocations(docs, min_count, first):
    """Every phrase of every length, counted one by one."""
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for end in ".,;:!?\n\v\f\r":
            text = text.replace(end, "\n")
        for piece in text.split("\n"):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        rows = []
        for p, a in often.items():
            longer = [q for q in often if len(q) > len(p) and often[q] >= a
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not longer:
                score, _, left, right = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:first], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up_phrases():
    """Invented texts in which some phrases repeat, with odd blanks, marks and languages."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(30)] + ["É", "ß x", "New", "NEW", " "]
    fixed = ["new york city", "a b a b a b", "one two three four five six", "x\ty  z"]
    docs = []
    for i in range(300):
        parts = [rng.choice(fixed) if rng.random() < .3 else rng.choice(words) for _ in range(rng.randrange(40))]
        docs.append((rng.choice(["en", "en", "de", None]), "".join(p + rng.choice("  \t.,\n!") for p in parts)))
    return docs + [("en", None), ("fr", ""), ("fr", " \n"), (None, "one two " * 500), docs[0], docs[0]]


@pytest.mark.parametrize("small", [False, True])
def test_collocations(spark, monkeypatch, made_up_phrases, small):
    if small:  # containers burst and tries are handed on many times
        for name, size in {"BURST": 4, "ENTRIES": 50, "WORDS": 40, "TOGETHER": 1, "ADDED": 20, "LONGEST": 30}.items():
            monkeypatch.setattr(collocations, name, size)
    df = spark.createDataFrame([(t, lang, 1, 1) for lang, t in made_up_phrases], "text string, lang string, n int, a int")
    got = collocations.collocations(df.repartition(3), min_count=8, first=25)
    assert sorted(map(tuple, got.collect())) == plain_collocations(made_up_phrases, 8, 25)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_rare_phrases_of_frequent_pairs_stay_in_their_tasks(spark, monkeypatch):
    handed_on = []
    merged = collocations._merged
    monkeypatch.setattr(collocations, "_merged", lambda runs: handed_on.append(runs) or merged(runs))
    rng = random.Random(3)
    words = [f"w{rng.randrange(20)}" for _ in range(20_000)]  # a pair occurs about 50 times, three words 2 or 3 times
    texts = spark.createDataFrame([("en", " ".join(words))], "lang string, text string")
    single = spark.createDataFrame([("en", w, n) for w, n in Counter(words).items()], collocations.RUN)
    found = collocations.frequent_phrases(texts, single, 5, 20)
    often = {" ".join(pair): n for pair, n in Counter(zip(words, words[1:])).items() if n >= 20}
    assert {r.phrase: r.n for r in found.collect()} == often | dict(Counter(words))
    assert {r.phrase for runs in handed_on for r in runs.collect()} == set(often)


def test_frequent_phrases_are_handed_on_once_a_core(spark, monkeypatch):
    handed_on = []
    merged = collocations._merged
    monkeypatch.setattr(collocations, "_merged", lambda runs: handed_on.append(runs) or merged(runs))
    cores = spark.sparkContext.defaultParallelism
    texts = spark.createDataFrame([("en", "one two")] * (12 * cores), "lang string, text string").repartition(4 * cores)
    single = spark.createDataFrame([("en", "one", 12 * cores), ("en", "two", 12 * cores)], collocations.RUN)
    found = collocations.frequent_phrases(texts, single, 5, 10)
    assert {r.phrase: r.n for r in found.collect()} == dict.fromkeys(["one", "two", "one two"], 12 * cores)
    assert sum(runs.count() for runs in handed_on) <= cores


def test_phrases_beyond_a_full_cell(spark):
    texts = ["one two three four"] * 400 + ["five six seven"] * 399
    df = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    got = collocations.collocations(df, min_count=400)
    assert [(r.phrase, r.a) for r in got.collect()] == [("one two three four", 400)]


def test_short_texts_are_numbered_together(monkeypatch):
    numbered = []
    of_text = collocations._Words.of_text
    monkeypatch.setattr(collocations._Words, "of_text", lambda self, text: numbered.append(text) or of_text(self, text))
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 50, "text": ["one two", "eins zwei drei"] * 50})
    every = np.full((1 << collocations.FILTER_BITS) // 8, 255, dtype=np.uint8)
    runs = [run.to_pylist() for run in collocations._count_phrases([2, 3], every, 2)(iter([batch]))]
    assert len(numbered) == 2
    assert {(r["lang"], r["phrase"]): r["n"] for run in runs for r in run} == {
        ("en", "one two"): 50, ("de", "eins zwei"): 50, ("de", "zwei drei"): 50, ("de", "eins zwei drei"): 50}


def test_trie_counts_and_spills(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 3)
    rng = random.Random(1)
    phrases = [tuple(rng.randrange(6) for _ in range(4)) for _ in range(2000)]
    trie = collocations.PhraseTrie()
    trie.count(phrases)
    assert trie.entries == len(set(phrases))
    part = trie.spill(trie.entries // 2)
    assert 0 < trie.entries <= len(set(phrases)) // 2
    found = Counter()
    for phrase, n in part + trie.spill():
        found[phrase] += n
    assert found == Counter(phrases) and trie.entries == 0
