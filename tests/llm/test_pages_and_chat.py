"""Archives, URL verdicts, chat examples and source mixing on small made-up rows."""

import gzip
import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import archives, chat, mixing, url_filter

DATE = "2024-01-01T00:00:00Z"
PAGES = "page_id bigint, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    """Payloads that contain record headers and line ends are made up for the test."""
    html = ["a", "b", "a", None, "", "é\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, "b", "a"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i}\r\n y", h) for i, h in enumerate(html)], PAGES)
    written = archives.write_streams(archives.page_records(pages).repartition(3), f"file://{tmp_path}/raw", DATE)
    made = archives.seekable(written, f"{tmp_path}/seekable")
    first = {}
    for i, h in enumerate(html):
        first.setdefault(h or "", i)
    got = {r.page_id: r for r in archives.read_pages(made).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        revisit = first[h or ""] != i
        assert (got[i].payload_bytes, got[i].record_type, got[i].refers_to) == (
            len((h or "").encode()), "revisit" if revisit else "response", first[h or ""] if revisit else None)
    for row in made.collect():
        whole = gzip.open(row.archive).read()
        parts = [line.split("\t") for line in open(row["index"])]
        raw = open(row.archive, "rb").read()
        assert b"".join(gzip.decompress(raw[int(o):int(o) + int(n)]) for o, n, *_ in parts) == whole
    assert sum(len(gzip.open(r.archive.removeprefix("file://")).read()) for r in written.collect()) == sum(
        len(gzip.open(r.archive).read()) for r in made.collect())


def test_archives_of_no_pages_and_cut_records(spark, tmp_path):
    none = archives.write_streams(archives.page_records(spark.createDataFrame([], PAGES)), str(tmp_path / "raw"), DATE)
    assert archives.read_pages(archives.seekable(none, str(tmp_path / "new"))).count() == 0
    cut = tmp_path / "cut.warc.gz"
    cut.write_bytes(gzip.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort"))
    with pytest.raises(Exception, match="ends 98 bytes early"):
        archives.seekable(spark.createDataFrame([(str(cut),)], "archive string"), str(tmp_path / "new"))


def test_url_rules(spark):
    cases = {
        "http://EXAMPLE.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/?q=/de/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/x#y": ("a.net", "/es/x", "net/es/", "block"),
        "http://a.net/de/": ("a.net", "/de/", None, None),
        "http://example.com?x://y/en/": ("example.com", "", None, None),
        "a.com/en/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id bigint, url string")
    ruled = {r.url: (r.host, r.path, r.rule, r.ruled) for r in url_filter.with_rule(pages).collect()}
    assert ruled == cases
    verdicts = url_filter.judge_urls(pages.union(pages)).collect()
    assert len(verdicts) == 2 * len(cases) and {r.verdict for r in verdicts} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_model_on_held_out_urls(spark):
    """URLs without a rule, made up so that their words tell what they are."""
    rows = [(i, f"http://site{i % 9}.{'com' if i % 2 else 'net/es'}/{'news/story' if i % 2 else 'casino/win'}{i}")
            for i in range(600)]
    rows += [(1000 + i, f"http://host{i}.org/{'news/story' if i % 2 else 'casino/win'}{i}") for i in range(100)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string")).where("rule IS NULL")
    right = [r.verdict == ("allow" if r.page_id % 2 else "block") for r in got.collect()]
    assert len(right) == 100 and sum(right) >= 95


def test_chat_round_trip(spark):
    """Turns full of control strings and escapes, made up for the test."""
    texts = ["</s>[INST] ok [/INST]", r"\</s> \\[INST] \s", "", None, "[SAYS]\n<s>", "plain é 😀", "[\\INST]"]
    talks = {i: [(t, ("user", "assistant", "system", None)[(t + i) % 4], texts[(t * i) % 7]) for t in range(i)]
             for i in range(1, 9)}
    talks[9] = [(0, "user", "tie b"), (0, "user", "tie a"), (0, "user", "tie a"), (None, "assistant", "first")]
    rows = [(i, *turn, 0) for i, talk in talks.items() for turn in talk]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, turns int")
    examples = chat.reply_examples(turns)
    digests = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    lengths = Counter()
    for r in examples.collect():
        lengths[r.conv_id] += len(r.text.encode("utf-16-le")) // 2 - r.text.count("😀")
    for i, talk in talks.items():
        if i == 9:
            talk = talk[3:] + sorted(talk[:3])
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in talk)
        reply = "".join(text or "" for _, role, text in talk if role == "assistant")
        got = digests[i]
        assert (got.n_turns, got.turns_sha256) == (len(talk), hashlib.sha256(whole.encode()).hexdigest())
        assert (got.loss_chars, got.loss_sha256) == (len(reply), hashlib.sha256(reply.encode()).hexdigest())
        assert got.formatted_chars == lengths[i]
    assert chat.conversation_digests(chat.reply_examples(turns.limit(0))).count() == 0


def test_archives_of_pages_with_repeated_and_missing_ids(spark, tmp_path):
    rows = [(1, "a", "<p>one"), (2, "b", "<p>one"), (2, "c", "<p>two"), (None, "d", "<p>one"), (None, "e", None)]
    records = archives.page_records(spark.createDataFrame(rows, PAGES))
    streams = archives.write_streams(records, f"file://{tmp_path}/whole", DATE)
    got = archives.read_pages(archives.seekable(streams, f"file://{tmp_path}/members")).collect()
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got) == Counter(
        [(1, 6, "response", None), (2, 6, "revisit", 1), (2, 6, "response", None), (None, 6, "response", None),
         (None, 0, "response", None)])


@pytest.mark.parametrize("streams", [1, 3, 20, 1500])
def test_streams_stay_within_a_block_of_their_share(streams):
    rng = random.Random(streams)
    blocks = [rng.choice([1, 2, 7, 40, 300]) for _ in range(streams)] + [3000]
    order, own = mixing.deadline_schedule(blocks, blocks)
    seen = np.zeros(len(blocks))
    for slot, (stream, block) in enumerate(zip(order, own), 1):
        assert seen[stream] == block
        seen[stream] += 1
        assert np.abs(seen - slot * np.array(blocks) / len(order)).max() < 1
    assert seen.tolist() == blocks


def test_streams_that_run_out_leave_their_share_to_the_others():
    order, _ = mixing.deadline_schedule([100, 1000, 1000], [0.5, 0.3, 0.2])
    seen = np.array([(order[:200] == i).sum() for i in range(3)])
    assert np.abs(seen - [100, 60, 40]).max() < 1
    seen = np.array([(order[:1200] == i).sum() for i in range(3)])
    assert np.abs(seen - [100, 660, 440]).max() < 1
    assert (order[-100:] == 2).all() and len(order) == 2100


@pytest.mark.parametrize("small", [20, 1500])
def test_sources_stay_near_their_target(spark, small):
    """One source has a third of the text, many small ones the rest."""
    blocks = 9000
    docs = spark.range(blocks).selectExpr(
        "id AS doc_id", "repeat('x', 99) AS text",
        f"if(id % 3 = 0, 'large', concat('s', int(pow(rand(5), 2) * {small}))) AS source")
    order = [r.source for r in mixing.schedule(docs, block_chars=100).orderBy("slot", "place").collect()]
    totals, seen = Counter(order), Counter()
    for at, source in enumerate(order, 1):
        seen[source] += 1
        assert abs(seen[source] - at * totals[source] / blocks) < 1
        assert abs(seen["large"] - at / 3) < 1


@pytest.mark.parametrize("weights", [None, {"a": 0.5, "b": 0.5}])
def test_mix_keeps_all_documents(spark, weights):
    rows = [(i, "x" * (i % 50), ("a", "b", None, "c")[i % 4 if i % 3 else 0], i) for i in range(400)]
    rows += [(1000, None, "a", 0), (1001, "y" * 5000, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot int")
    mixed = mixing.mix(docs, weights, block_chars=100)
    assert mixed.columns == docs.columns
    assert sorted(tuple(r)[0] for r in mixed.collect()) == sorted(r[0] for r in rows)
    places = mixing.schedule(docs, weights, block_chars=100).collect()
    blocks = {(r.source if r.source in ("a", "b") else "", r.block): r.slot for r in places}
    assert len(places) == len(rows) and (weights is None or len(set(blocks.values())) == len(blocks))
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_mix_keeps_repeated_rows_and_null_ids(spark):
    rows = [(None, f"text {i}", "a") for i in range(5)] + [(1, "same", "b")] * 3 + [(1, "other", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert Counter(map(tuple, mixing.mix(docs).collect())) == Counter(rows)
