"""Quality rules, line dedup, token counts and packing on small made-up texts."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import line_dedup, packing, quality, token_counts

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def docs_of(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, 0) for i, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) + rng.choice("xyz,.") + str(rng.randrange(99))
                    for _ in range(n))


def test_measures():
    assert quality.measure_text(None) == quality.measure_text("") == (0,) * 7
    text = "A b c d\na b c\n \nA b c d\n#é|"
    words, chars, symbols, lines, repeated, marks, capitals = quality.measure_text(text)
    assert (words, chars, symbols, lines, repeated, marks, capitals) == (12, 14, 2, 1, 8, 2, 2)


def test_quality_limits_follow_the_group(spark):
    """Made-up sources: in one, symbols are usual; in the other they are a fault."""
    rng = random.Random(1)
    rows = [(i, prose(rng, 80) + " #" * (30 if i % 2 else 0), "en", "ab"[i % 2], 0) for i in range(600)]
    odd = [(1000, prose(rng, 80) + " #" * 60, "en", "a", 0), (1001, None, None, None, None), (1002, "", "en", "a", 0),
           (1003, "same word " * 100, "en", "b", 0), (1004, prose(rng, 80), None, None, 0), (1004, "short", "en", "a", 0)]
    got = quality.judged(spark.createDataFrame(rows + odd, DOCS)).collect()
    assert len(got) == len(rows) + len(odd)
    kept = Counter((r.doc_id if r.doc_id >= 1000 else "usual", r.base_failed, r.kept) for r in got)
    assert kept == {("usual", False, True): 600, (1000, False, False): 1, (1001, True, False): 1,
                    (1002, True, False): 1, (1003, True, False): 1, (1004, False, True): 1, (1004, True, False): 1}
    assert quality.judged(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("size", [60, 199, 200])
def test_small_sources_have_their_own_limits(spark, size):
    """A made-up small source in which symbols are usual, beside a large one without any."""
    rng = random.Random(9)
    rows = [(i, prose(rng, 80) + " #" * (30 if i < size else 0), "en", "small" if i < size else "large", 0)
            for i in range(size + 1000)]
    rows += [(-1, prose(rng, 80) + " #" * 70, "en", "small", 0), (-2, prose(rng, 80) + " #" * 30, "en", "large", 0)]
    got = quality.judged(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id for r in got.where("NOT kept").collect()} == {-1, -2}


def test_boilerplate_lines(spark):
    texts = [f"own {i}\nmenu\n\nlast {i}" if i < 8 else f"own {i}" for i in range(40)]
    texts += ["copy\nof a page"] * 30 + [None, "", "menu"]
    docs = docs_of(spark, texts).union(docs_of(spark, ["menu\nx"] * 3, "tiny")).union(docs_of(spark, ["menu\ny"], None))
    docs = docs.withColumnRenamed("n_chars", "lines")
    got = line_dedup.drop_boilerplate_lines(docs)
    assert got.columns == docs.columns
    want = [t if t is None else "\n".join(x for x in t.split("\n") if x != "menu") for t in texts]
    assert Counter(r.text for r in got.collect()) == Counter(want + ["menu\nx"] * 3 + ["menu\ny"])
    assert line_dedup.drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_line_on_some_pages_of_a_site(spark):
    """A line on 8.5 percent of the pages is cut, one on 4 percent is not."""
    texts = [f"page {i} of the site\n{i} ends here" + "\nmenu" * (i < 17) + "\nrare" * (i >= 192) for i in range(200)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(docs_of(spark, texts)).collect()}
    assert [got[i] for i in range(200)] == [t.replace("\nmenu", "") for t in texts]


def test_near_copies_keep_their_lines(spark):
    """A sixth of the pages are one document with another line added to each."""
    rng = random.Random(8)
    shared = "\n".join(prose(rng, 12) for _ in range(12))
    texts = [f"{shared}\nread by {i}" if i < 50 else "\n".join(prose(rng, 12) for _ in range(4)) + "\nmenu" * (i < 90)
             for i in range(300)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(docs_of(spark, texts)).collect()}
    assert [got[i] for i in range(300)] == [t.replace("\nmenu", "") for t in texts]


@pytest.mark.parametrize("pages", [10, 60, 200])
def test_sites_that_are_mostly_template(spark, pages):
    """Eight of ten lines are the same on every page of a made-up site; a sixth of another's pages are near copies."""
    rng = random.Random(pages)
    template = [prose(rng, 12) for _ in range(8)]
    own = ["\n".join(prose(rng, 12) for _ in range(2)) for _ in range(pages)]
    shared = "\n".join(prose(rng, 12) for _ in range(6))
    copies = [f"{shared}\nread by {i}" if i < pages // 6 else "\n".join(prose(rng, 12) for _ in range(3))
              for i in range(pages)]
    docs = docs_of(spark, ["\n".join([*template[:4], text, *template[4:]]) for text in own])
    docs = docs.union(docs_of(spark, ["\n".join([*template, text]) for text in copies], "copies"))
    got = {(r.source, r.doc_id): r.text for r in line_dedup.drop_boilerplate_lines(docs).collect()}
    assert got == {(site, i): text for site, texts in (("s", own), ("copies", copies)) for i, text in enumerate(texts)}


def test_verdicts_go_by_text_and_are_the_same_again(spark):
    """Good and bad made-up texts that share an id or have none."""
    rng = random.Random(3)
    good = [prose(rng, 80) for _ in range(300)]
    rows = [(i % 50 if i % 7 else None, text, "en", "s", 0) for i, text in enumerate([*good, *["short"] * 60])]
    docs = spark.createDataFrame(rows, DOCS)
    assert Counter(r.text for r in quality.keep_good(docs).collect()) == Counter(good)
    texts = quality.measured(docs).where("n_words >= 50")
    limits = [sorted(map(tuple, quality.adaptive_limits(texts.repartition(n)).collect())) for n in (1, 7)]
    assert limits[0] == limits[1]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


ODD_TEXTS = ["", " ", "It's ÉTÉ,\tΣΑΣ İstanbul", "a\x1cb\u00a0c\u2003d", "e\u0301 \u0301x", "<|endoftext|> x<|startoftext|>",
             "don't!!! #x# 12ab3 中文 字 ß Œuvre naïve", "A" * 3000 + " b", "word,*** __x__ \\ `q`", "\r\n a\n\nb \u3000"]


def test_word_ids_equal_the_tokenizers(spark, data_dir, tokenizer):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    for text in ODD_TEXTS + [d.text for d in docs if d.text]:
        ids = np.frombuffer(words.of_text(text), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


def test_packing(spark, tokenizer):
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(1, 700)) for _ in range(60)] + ["w " * 5000, None, *ODD_TEXTS, "w", "w"]
    got = packing.packed_documents(docs_of(spark, texts), size=512).collect()
    pieces, used = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, {})[r.piece] = r
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        want = [(at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes())) for at in range(0, len(ids), 512)]
        assert [(p.start, p.length, p.ids_crc32) for _, p in sorted(pieces[i].items())] == want
    for parts in used.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 512
    assert len(used) <= -(-sum(r.length for r in got) // 512) + 1
    assert packing.packed_documents(docs_of(spark, texts).limit(0)).count() == 0


def test_sequences_follow_the_mix(spark):
    """Long documents stand last in the mix, so their sequences come last."""
    texts = ["w " * n for n in range(300, 500, 5)]
    docs = docs_of(spark, texts).selectExpr("*", "doc_id div 4 AS mix_slot", "doc_id AS mix_place")
    got = packing.packed_documents(docs, size=512, mixed=True).collect()
    firsts = [r.doc_id for r in sorted(got, key=lambda r: r.sequence_id) if r.offset == 0]
    assert firsts == list(range(len(texts)))
    assert {r.sequence_id for r in got} == set(range(len(texts)))
    assert packing.packed_documents(docs.limit(0), mixed=True).count() == 0


def test_best_fit_is_best_fit():
    """The same number of sequences as placing pieces one by one."""
    rng = random.Random(4)
    for _ in range(30):
        counts = Counter(rng.randrange(1, 101) for _ in range(rng.randrange(1, 300)))
        gaps = []
        for length in sorted(counts.elements(), reverse=True):
            fitting = [g for g in gaps if g >= length]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else 100) - length)
        placed = packing.best_fit(counts, 100)
        assert len({s + i for _, _, n, s, _ in placed for i in range(n)}) == len(gaps)
        assert sum(n for _, _, n, _, _ in placed) == sum(counts.values())


def test_new_words_are_looked_up_only_as_far_as_the_trie_knows_them():
    class Children(dict):
        asked = 0

        def get(self, key, default=None):
            self.asked += 1
            return super().get(key, default)

    trie = token_counts.PieceTrie({token_counts.SPACE: -1.0, "a": -1.0, "b": -1.0, "ab": -1.5})
    trie.children = Children()
    assert trie["ababab"] == 3 and trie.children.asked == 1
    assert trie["abba"] == 3 and trie.children.asked == 4


def test_token_counts_equal_plain_unigram(spark):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram
    rng = random.Random(6)
    pieces = {token_counts.SPACE + a + b for a in "abcd" for b in ("", "a", "bc")} | {*"abcd", "ab", "bcd", "dd", "cab"}
    scores = {p: -rng.uniform(1, 12) for p in sorted(pieces | {token_counts.SPACE})}
    plain = Tokenizer(Unigram([("<unk>", 0.0), *scores.items()], unk_id=0))
    words = ["".join(rng.choice("abcd") for _ in range(rng.randrange(1, 90))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(20)) for _ in range(30)]
    want = [sum(len(plain.encode(token_counts.SPACE + w).ids) for w in t.split()) for t in texts]
    docs = docs_of(spark, [*texts, None, "", " \n"])
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, scores).collect()}
    assert [got[i] for i in range(len(got))] == [*want, 0, 0, 3]
    assert token_counts.PieceTrie({token_counts.SPACE: -1.0, "a": -1.0}).count_text("aé a") == 6


def test_white_space_counts_as_in_the_vocabulary():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    trie = token_counts.PieceTrie(token_counts.piece_scores(path))
    for text in ["a\n\n\nb", "\n\n", "a  b", "if a:\n        b\n", "\ta\t b ", " a", "a \n b", "a" + " " * 40 + "b"]:
        assert trie.count_text(text) == len(model.encode(text)), repr(text)


def test_trie_starts_anew_when_full(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_NODES", 3)
    trie = token_counts.PieceTrie({token_counts.SPACE: -1.0, "a": -1.0})
    assert [trie.count_text("a aa aaa") for _ in range(3)] == [9, 9, 9]
