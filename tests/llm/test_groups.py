"""Components, SimHash groups and embedding groups against brute force."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tidemark.llm import embeddings, simhash
from tidemark.llm.components import connected_components


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components(spark, shape):
    rng = random.Random(3)
    links = {"chain": [(i, i + 1) for i in range(60)], "star": [(99, i) for i in range(50)],
             "random": [(rng.randrange(80), rng.randrange(80)) for _ in range(50)]}[shape]
    links += [links[0], links[0][::-1]]
    want = smallest_reachable({x for link in links for x in link}, links)
    alone = {a for a, b in links if a == b} - {x for a, b in links if a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(links, "u bigint, v bigint")).collect()
    assert {r.node: r.component_id for r in got} == {n: c for n, c in want.items() if n not in alone}
    assert len(got) == len({r.node for r in got})


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([(1, None)], "u bigint, v bigint")).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles] if words else [0]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts():
    """Invented words: copies, near copies of one long text, short and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(400)]
    texts = [" ".join(base)] * 3
    for _ in range(25):
        changed = list(base)
        changed[rng.randrange(400)] = "other"
        texts.append("\n".join(changed))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 30))) for _ in range(20)]
    return [*texts, None, "", " \t\n", "one", "one", "One two", "a b c", "a  b\tc", "x " * 20_000]


@pytest.mark.parametrize("block", [simhash.BLOCK, 4])
def test_simhash_groups(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, bit string")
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = smallest_reachable(range(len(texts)), links)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}
    kept = simhash.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_one_row_of_each_group_stays(spark):
    """Also where ids repeat or are NULL."""
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "blue", "green"))
    rows = [(7, one), (7, one), (None, one), (7, two), (3, two), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    clashing = docs.selectExpr("*", "1 AS id", "2 AS row", "3 AS times")
    assert simhash.keep_first_of_each_group(clashing).count() == 3
    got = simhash.keep_first_of_each_group(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(7, one), (3, two), (None, three)], key=str)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_every_distance_finds_all_links(spark, distance):
    rng = random.Random(distance)
    base = rng.getrandbits(64)
    prints = {base}
    for _ in range(60):
        near = rng.choice(sorted(prints))
        for bit in rng.sample(range(64), rng.randrange(1, 7)):
            near ^= 1 << bit
        prints.add(near)
    prints = sorted(prints)
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint bigint")
    links = simhash.close_fingerprints(table, distance).collect()
    got = sorted(tuple(sorted(p % (1 << 64) for p in link)) for link in links)
    assert got == [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if (a ^ b).bit_count() <= distance]


@pytest.mark.parametrize("job", [simhash.keep_first_of_each_group, simhash.near_duplicates])
def test_variants_of_fingerprints_are_never_broadcast(spark, monkeypatch, job):
    plans = []

    def components(links):
        plans.append(links._jdf.queryExecution().sparkPlan().toString())
        return connected_components(links)

    monkeypatch.setattr(simhash, "connected_components", components)
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "x y z")], "doc_id bigint, text string")
    assert job(docs).count() == (2 if job is simhash.keep_first_of_each_group else 3)
    joins = [line for line in plans[0].splitlines() if "Join" in line and "Inner" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_tables_of_all_documents_are_never_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "x y z")], "doc_id bigint, text string")
    found = simhash.near_duplicates(docs)
    joins = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}


def test_fingerprint_without_ids_still_links_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(simhash, "text_fingerprint", lambda text, words: int(text, 2))
    docs = spark.createDataFrame([(5, "0"), (None, "111"), (3, "111111")], "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == {5: 3, None: 3, 3: 3}


@pytest.mark.parametrize("bucket, block", [(embeddings.BUCKET, embeddings.BLOCK), (16, 8)])
def test_embedding_groups(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(embeddings, "BUCKET", bucket)
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    rows = [(centres[i % 12] + 0.25 * rng.standard_normal(16)).tolist() for i in range(200)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[0]]]
    rows = [(i, v, i % 12 % 3) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    units = {i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float))
             for i, v, _ in rows if i < 1000}
    links = [(a, b) for a in units for b in units
             if a < b and rows[a][2] == rows[b][2] and units[a] @ units[b] >= 0.93]
    component = smallest_reachable([r[0] for r in rows], links)
    degree = {r[0]: sum(r[0] in link for link in links) for r in rows}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(vectors).collect()}
    assert links and got == {i: (degree[i], c, i == c) for i, c in component.items()}


@pytest.mark.parametrize("largest", [0, 59, 218, 256, 257, 100_000])
def test_hyperplanes_at_every_size(largest):
    tables, signs = embeddings.hash_sizes(largest, 0.93, 0.9999)
    agree = (1 - np.arccos(0.93) / np.pi) ** signs
    assert tables > 1 and signs >= 4 and (1 - agree) ** tables <= 1e-4 * 1.001


def test_linked_vectors_with_repeated_and_missing_ids(spark):
    """Two groups of vectors; id 7 is in both, which does not join them."""
    rows = [(7, [1.0, 0.0]), (None, [1.0, 0.1]), (7, [0.0, 1.0]), (3, [0.1, 1.0]), (9, [-1.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<double>, label int")
    got = sorted((tuple(r.asDict().values()) for r in embeddings.near_duplicate_vectors(vectors).collect()), key=str)
    assert got == sorted([(7, 1, 7, True), (None, 1, 7, None), (7, 1, 3, False), (3, 1, 3, True), (9, 0, 9, True)], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert embeddings.near_duplicate_vectors(vectors).count() == 0
