"""Collocations: phrases that occur far more often than their parts would by chance."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.workspace import stored
from tidemark.sources.raw import read_table

# Pieces of a text end at these bytes; tabs separate words as blanks do.
PIECE_ENDS = b".,;:!?\n\v\f\r"
SEPARATED = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")

# Entries of a hash container before it becomes a node of the trie, and of a
# whole trie, and distinct words, before a task hands them on.
BURST = 4096
ENTRIES = 800_000
WORDS = 500_000

# Hashes of pairs that a task counts at once.
PAIRS = 4_000_000

# Bytes of text that a task numbers and hashes at once, and at most, if there
# are blanks to cut a longer text at.
TOGETHER = 30_000
LONGEST = 1_000_000

# Bits of a phrase's hash, and of the filter that tells which phrases may be
# frequent, as a power of 2.
HASH_BITS = 40
FILTER_BITS = 26
MIX = np.uint64(0x9E3779B97F4A7C15)

# A number for each byte, of which the hashes of words are made.
BYTES = np.arange(1, 257, dtype=np.uint64) * MIX
BYTES = (BYTES ^ BYTES >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
BYTES ^= BYTES >> np.uint64(32)

# Phrases that a task adds to its count table or trie at once, cells of the
# table that are handed on as one row, and the count at which a cell stays.
ADDED = 500_000
BLOCK = 1 << 16
FULL = 255

# Words that decide which partition merges a phrase.
PREFIX = 3


class PhraseTrie:
    """Counts of phrases (tuples of word ids) in a burstable trie.

    Its leaves are hash containers of the words that are left. A container
    with more than BURST entries becomes a node that leads by the next word to
    smaller containers, so only the busy beginnings of phrases grow a path.
    No phrase may be the beginning of another, so phrases of different lengths
    need a last word that marks their end.
    """

    class Node(dict):
        """Subtrees by their next word."""

    def __init__(self):
        self.top = {}
        self.entries = 0

    def count(self, phrases: Iterable[tuple[int, ...]], times: Iterable[int] | None = None) -> None:
        """Adds `phrases`, each once or as often as `times` says."""
        node_type = self.Node
        for phrase, n in zip(phrases, times or repeat(1)):
            parent, at, found = None, 0, self.top
            while type(found) is node_type:
                parent, word = found, phrase[at]
                at += 1
                found = parent.get(word)
                if found is None:
                    found = parent[word] = {}
            rest = phrase[at:]
            if rest in found:
                found[rest] += n
                continue
            found[rest] = n
            self.entries += 1
            if len(found) > BURST and len(rest) > 1:
                burst = node_type()
                for (word, *left), count in found.items():
                    burst.setdefault(word, {})[tuple(left)] = count
                if parent is None:
                    self.top = burst
                else:
                    parent[phrase[at - 1]] = burst

    def _phrases(self, found: dict, path: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], int]]:
        if type(found) is self.Node:
            for word, below in found.items():
                yield from self._phrases(below, (*path, word))
        else:
            for rest, n in found.items():
                yield path + rest, n

    def spill(self, keep: int = 0) -> list[tuple[tuple[int, ...], int]]:
        """Removes whole subtrees, the largest first, until at most `keep` entries are left."""
        if type(self.top) is not self.Node:
            gone, self.top = list(self._phrases(self.top, ())), {}
        else:
            gone = []
            for word in sorted(self.top, key=lambda word: -len(self.top[word])):
                if self.entries - len(gone) <= keep:
                    break
                gone.extend(self._phrases(self.top.pop(word), (word,)))
        self.entries -= len(gone)
        return gone


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `size` powers of MIX and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(MIX), -1, 1 << 64))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base)]) for base in (MIX, inverse))


def _hashes_of(text: bytes) -> np.ndarray:
    """The hash of every word of `text`, lower-cased and SEPARATED, with 0 for the end of a piece.

    The hash of a word is a polynomial of its bytes, so one running sum over
    the text gives those of all its words.
    """
    powers, inverses = _powers(1 << len(text).bit_length())
    codes = np.frombuffer(text, dtype=np.uint8)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(BYTES[codes] * powers[:len(codes)], out=sums[1:])
    ends = np.r_[np.flatnonzero((codes == 32) | (codes == 10)), len(codes)]
    starts = np.r_[0, ends[:-1] + 1]
    found = np.zeros((len(ends), 2), dtype=np.uint64)  # a word, or nothing between two blanks, and what ends it
    found[:, 0] = (sums[ends] - sums[starts]) * inverses[starts] | np.uint64(1)
    kept = np.empty(found.shape, dtype=bool)
    kept[:, 0] = ends > starts
    kept[:-1, 1] = codes[ends[:-1]] == 10
    kept[-1, 1] = False
    return found[kept]


def _word_hashes(lang: str, text: bytes) -> np.ndarray:
    """Hashes of the words of a `text` in `lang`, with 0 between its pieces."""
    text = text.lower().translate(SEPARATED)
    parts, start = [], 0
    while start < len(text):
        end = text.find(b" ", start + LONGEST)
        end = len(text) if end < 0 else end
        parts.append(_hashes_of(text[start:end]))
        start = end + 1
    found = np.concatenate(parts or [np.empty(0, np.uint64)])
    return np.where(found, found ^ _hashes_of(lang.encode().hex().encode() + b"-")[0] ^ np.uint64(1), found)


def _phrase_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    """HASH_BITS bits for every phrase whose first, second, ... words have these hashes."""
    mixed = np.zeros(len(hashes[0]), dtype=np.uint64)
    for word in hashes:
        mixed = (mixed ^ word) * MIX
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A filter of 2 ** FILTER_BITS bits that lets all phrases with these `hashes` through.

    It has the same size for any number of phrases. The fuller it is, the more
    others it lets through; that costs time but changes no count.
    """
    place = F.shiftright("hash", HASH_BITS - FILTER_BITS) + 1  # Spark numbers places and buckets from 1
    bitmaps = (hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))).toArrow()
    return _joined_bits(bitmaps)


def _joined_bits(bitmaps: pa.Table) -> np.ndarray:
    """One filter from the `bits` of equally long buckets, which are numbered from 1."""
    found = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for bucket, bits in zip(bitmaps.column("bucket").to_pylist(), bitmaps.column("bits").to_pylist()):
        start = (bucket - 1) * len(bits)
        found[start:start + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return found


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every phrase (lang, phrase); all have equally many words."""
    for batch in filter(len, batches):
        by_lang: dict[str, list[str]] = {}
        for lang, phrase in zip(*(batch.column(c).to_pylist() for c in ("lang", "phrase"))):
            by_lang.setdefault(lang, []).append(phrase)
        for lang, phrases in by_lang.items():
            hashes = _word_hashes(lang, " ".join(phrases).encode()).reshape(len(phrases), -1)
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_hashes(list(hashes.T)))], ["hash"])


class _Words(dict):
    """Number of every word of a language, in the order in which a task meets them.

    0 is the end of a piece and 1 stands for nothing (between two blanks).
    """

    def __init__(self):
        super().__init__({b"\n": 0, b"": 1})
        self.names = [b"\n", b""]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.names)
        self.names.append(word)
        return number

    def of_text(self, text: bytes) -> np.ndarray:
        """Numbers of the words of `text`, with 0 between its pieces."""
        tokens = text.lower().translate(SEPARATED).replace(b"\n", b" \n ").split(b" ")
        ids = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        return ids[ids != 1]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            yield lang, text.as_py()


def _joined_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language as pieces of longer ones, since every array costs time however short it is."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        sizes = Counter()
        for lang, text in _texts([batch]):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] += len(text)
            if sizes[lang] >= TOGETHER:
                yield lang, b"\n".join(waiting.pop(lang))
                del sizes[lang]
        for lang, texts in waiting.items():
            yield lang, b"\n".join(texts)


def _run(lang: str, counts: list[tuple[bytes, int]]) -> pa.RecordBatch:
    """A sorted run of phrases and how often they occur."""
    counts.sort()
    phrases, n = zip(*counts) if counts else ((), ())
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(phrases, pa.binary())
                                       .cast(pa.string()), pa.array(n, pa.int64())], ["lang", "phrase", "n"])


RUN = "lang string, phrase string, n bigint"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    for lang, text in _texts(batches):
        counts.setdefault(lang, Counter()).update(text.lower().translate(SEPARATED).replace(b"\n", b" ").split())
        if sum(map(len, counts.values())) > WORDS:
            yield from (_run(lang, list(words.items())) for lang, words in counts.items())
            counts.clear()
    yield from (_run(lang, list(words.items())) for lang, words in counts.items())


def _possible(hashes: np.ndarray, frequent: np.ndarray, part: int) -> np.ndarray:
    """For every place in a text, by its word hashes, whether the `part` words from there may be a frequent phrase."""
    count = max(0, len(hashes) - part + 1)
    places = _phrase_hashes([hashes[i:count + i] for i in range(part)]) >> (HASH_BITS - FILTER_BITS)
    good = (frequent[places >> 3] >> (places & 7) & 1).astype(bool)
    for i in range(part):
        good &= hashes[i:count + i] > 0
    return good


def _hash_pairs(frequent: np.ndarray):
    """Counts pairs of words that may both be frequent, by their hashes alone."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def run() -> pa.RecordBatch:
            found = np.unique(np.concatenate(waiting or [np.empty(0, np.int64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["hash", "n"])

        for lang, text in _joined_texts(batches):
            hashes = _word_hashes(lang, text)
            good = _possible(hashes, frequent, 1)
            pairs = _phrase_hashes([hashes[:-1], hashes[1:]])[good[:-1] & good[1:]]
            waiting.append(pairs)
            size += len(pairs)
            if size > PAIRS:
                yield run()
                waiting, size = [], 0
        yield run()

    return counted


TABLE = "bucket int, places binary, counts binary"
TABLE_SCHEMA = pa.schema({"bucket": pa.int32(), "places": pa.binary(), "counts": pa.binary()})


def _tabulate_triples(frequent: np.ndarray):
    """Counts three words in a row, of which both pairs may be frequent, in a table with a cell for every filter bit.

    A task hands on the cells in use and no words, so triples that turn out to
    be rare cost it a few bytes each.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FILTER_BITS, dtype=np.uint8)
        waiting, size = [], 0

        def add() -> None:
            places, n = np.unique(np.concatenate(waiting or [np.empty(0, np.int64)]), return_counts=True)
            table[places] = np.minimum(table[places] + n, FULL)

        for lang, text in _joined_texts(batches):
            hashes = _word_hashes(lang, text)
            good = _possible(hashes, frequent, 2)
            at = np.flatnonzero(good[:-1] & good[1:])
            waiting.append(_phrase_hashes([hashes[at + i] for i in range(3)]) >> (HASH_BITS - FILTER_BITS))
            size += len(at)
            if size > ADDED:
                add()
                waiting, size = [], 0
        add()
        rows = []
        for bucket, cells in enumerate(table.reshape(-1, BLOCK), 1):
            if len(places := np.flatnonzero(cells)):
                rows.append({"bucket": bucket, "places": places.astype(np.uint16).tobytes(),
                             "counts": cells[places].tobytes()})
            if len(rows) == 64:
                yield pa.RecordBatch.from_pylist(rows, TABLE_SCHEMA)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, TABLE_SCHEMA)

    return counted


def _add_tables(min_count: int):
    """The bits of all cells that reach `min_count` in the sum of all tables.

    A full cell may stand for any higher count, so it always passes.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for bucket, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                cells = sums.setdefault(bucket, np.zeros(BLOCK, dtype=np.uint8))
                at = np.frombuffer(places, dtype=np.uint16)
                cells[at] = np.minimum(cells[at].astype(np.uint16) + np.frombuffer(counts, dtype=np.uint8), FULL)
        bits = [np.packbits(cells >= min(min_count, FULL), bitorder="little").tobytes() for cells in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(bits, pa.binary())], ["bucket", "bits"])

    return added


def _different(columns: np.ndarray) -> tuple[Iterator[tuple[int, ...]], list[int]]:
    """The different phrases among many, given by a row for their first, second, ... words, and how often each occurs."""
    codes = columns[0]
    for column in columns[1:]:
        codes = np.unique(codes << 32 | column, return_inverse=True)[1]
    times = np.bincount(codes)
    places = np.empty(len(times), dtype=np.int64)
    places[codes] = np.arange(len(codes))
    return zip(*columns[:, places].tolist(), repeat(0)), times.tolist()


def _without_rare_words(words: _Words, trie: PhraseTrie) -> tuple[_Words, PhraseTrie]:
    """The same phrases with numbers for their own words only."""
    fewer, same = _Words(), PhraseTrie()
    for phrase, n in trie.spill():
        same.count([tuple([fewer[words.names[i]] for i in phrase])], [n])
    return fewer, same


def _count_phrases(sizes: Sequence[int], frequent: np.ndarray, part: int):
    """Counts phrases of `sizes` words of which every `part` consecutive ones (or all, if fewer) may be frequent."""

    def windows(ids: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        tested = {width: _possible(hashes, frequent, width) for width in {min(part, size) for size in sizes}}
        for size in sizes:
            count, width = len(ids) - size + 1, min(part, size)
            if count > 0:
                good = tested[width]
                at = np.flatnonzero(np.logical_and.reduce([good[i:count + i] for i in range(size - width + 1)]))
                if len(at):
                    yield size, np.stack([ids[at + i] for i in range(size)])

    def run(lang: str, words: _Words, phrases: list[tuple[tuple[int, ...], int]]) -> pa.RecordBatch:
        return _run(lang, [(b" ".join([words.names[i] for i in phrase[:-1]]), n) for phrase, n in phrases])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, tuple[_Words, PhraseTrie]] = {}
        waiting: dict[tuple[str, int], list[np.ndarray]] = {}
        held = 0

        def add() -> None:
            for (lang, _), found in waiting.items():
                langs[lang][1].count(*_different(np.concatenate(found, axis=1)))
            waiting.clear()

        for lang, text in _joined_texts(batches):
            words, _ = langs.get(lang) or langs.setdefault(lang, (_Words(), PhraseTrie()))
            for size, found in windows(words.of_text(text), _word_hashes(lang, text)):
                waiting.setdefault((lang, size), []).append(found)
                held += found.shape[1]
            crowded = sum(len(words) for words, _ in langs.values()) > WORDS
            if held > ADDED or crowded:
                add()
                held = 0
            if sum(trie.entries for _, trie in langs.values()) > ENTRIES:
                largest = max(langs, key=lambda lang: langs[lang][1].entries)
                words, trie = langs[largest]
                yield run(largest, words, trie.spill(trie.entries // 2))
            if crowded:
                langs = {lang: _without_rare_words(*found) for lang, found in langs.items()}
                if sum(len(words) for words, _ in langs.values()) > WORDS // 2:
                    yield from (run(lang, words, trie.spill()) for lang, (words, trie) in langs.items())
                    langs.clear()
        add()
        yield from (run(lang, words, trie.spill()) for lang, (words, trie) in langs.items())

    return counted


def _merged(runs: DataFrame) -> DataFrame:
    """The sum of all runs, merged per language and beginning of the phrase."""
    prefix = F.substring_index("phrase", " ", PREFIX)
    return runs.groupBy("lang", prefix.alias("prefix"), "phrase").agg(F.sum("n").alias("n")).drop("prefix")


def frequent_phrases(texts: DataFrame, words: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """lang, phrase and n of all phrases of up to `max_words` words that occur `min_count` times in `texts`.

    `words` are the counts of all single words. A phrase is at most as
    frequent as its parts. So pairs of frequent words are first counted by
    hash, then three words in a row whose pairs are frequent, in tables of
    fixed size. Only phrases whose parts pass both are counted as text, by
    tasks that hold tries of bounded size and hand on whole subtrees as sorted
    runs. Rare phrases, which are most of the different ones, are seldom
    handed on. Every task hands on its own count of a frequent phrase, so this
    last pass has one task for each core (`spark.default.parallelism`),
    however many parts `texts` has.
    """
    frequent = F.col("n") >= min_count
    found = words.where(frequent)
    pairs = texts.mapInArrow(_hash_pairs(_filter_of(found.mapInArrow(_hashed, "hash bigint"))), "hash bigint, n bigint")
    known = _filter_of(pairs.groupBy("hash").agg(F.sum("n").alias("n")).where(frequent))
    if max_words > 2:
        tables = texts.mapInArrow(_tabulate_triples(known), TABLE).repartition("bucket")
        known = known | _joined_bits(tables.mapInArrow(_add_tables(min_count), "bucket int, bits binary").toArrow())
    runs = (texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(_count_phrases(range(2, max_words + 1), known, 3), RUN))
    return found.union(_merged(runs).where(frequent))


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, containing_percent: int = 100,
                 first: int = 2000) -> DataFrame:
    """The `first` collocations of every language in `docs` (lang, text).

    A-Z are lower-cased. A phrase has 2 to `max_words` words of one piece of
    text and occurs at least `min_count` times. With a, l and r for how often
    the phrase and the two parts of a cut occur, and n for all words of the
    language, the score is floor(1000 * a * n / (l * r)) at the cut with the
    lowest one, the first of them on ties. A phrase inside a longer one that
    occurs at least `containing_percent` percent as often is left out.

    Returns lang, rank, phrase, a, l, r, n and score, ordered by score, a
    (both descending) and phrase. NULL is the language `und`; NULL and empty
    texts have no words; repeated rows count as often as they occur. An empty
    table gives an empty result.

    A language of any size is counted in many tasks. Only its candidates are
    sorted in one, after every task has left out all but its `first` ones.
    """
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(_merged(texts.mapInArrow(_count_words, RUN)))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = stored(frequent_phrases(texts, words, max_words, min_count))

    parts = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), parts.alias("words")).where("size(words) > 1")
    cuts = phrases.select("lang", "phrase", "a", F.expr(
        "inline(transform(sequence(1, size(words) - 1), k -> named_struct('k', k, "
        "'left', array_join(slice(words, 1, k), ' '), "
        "'right', array_join(slice(words, k + 1, size(words)), ' '))))"))
    for part, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div "
                   "(cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = (cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inside = phrases.where("size(words) > 2").select("lang", F.col("a").alias("longer"), F.expr(
        "explode(flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), "
        "i -> array_join(slice(words, i, k), ' '))))) AS phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = (scored.join(inside, ["lang", "phrase"], "left")
           .where(F.expr(f"longer IS NULL OR 100 * longer < {containing_percent} * a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The collocations of every language in all documents."""
    return collocations(read_table(spark, source_dir, "documents"))
