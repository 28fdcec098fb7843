"""Best-fit packing of tokenized documents into training sequences."""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import ordered_index
from tidemark.llm.workspace import stored
from tidemark.sources.raw import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE = 2048

# Distinct words whose ids a task remembers.
REMEMBERED = 700_000

# Pieces of one length that are numbered together.
CHUNK = 50_000


# The vocabulary writes bytes as characters: printable ones as themselves, the
# others, in order, as those from 256 on.
BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate((*range(33), *range(127, 161), 173))}


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as unsigned little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Packed token ids of words between blanks.

    The tokenizer never merges over white space, so the ids of a text are
    those of its words in order, and each distinct word is tokenized once.
    Words of plain letters, perhaps with punctuation behind them, go straight
    to the merges; everything else takes the tokenizer's full way.
    """

    PLAIN = re.compile(r"([A-Za-zß-öø-ÿÀ-ÖØ-Þ]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merged = {"": b""}

    def _merge(self, run: str) -> bytes:
        """Ids of a run of lower-case letters or of punctuation."""
        if run not in self.merged:
            symbols = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            ids = [token.id for token in self.tokenizer.model.tokenize(symbols)]
            self.merged[run] = pack_ids(ids)
        return self.merged[run]

    def __missing__(self, word: str) -> bytes:
        if plain := self.PLAIN.fullmatch(word):
            found = self._merge(plain[1].lower()) + self._merge(plain[2])
        else:
            found = pack_ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = found
        return found

    def of_text(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
            self.merged = {"": b""}
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = 0,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Documents as runs of at most `size` token ids, each document ended by `end_id`.

    Returns doc_id, piece (from 0), start, length and ids_crc32 per piece, and
    the bigint columns `keep` of its document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer), pack_ids([end_id])
        for batch in filter(len, batches):
            rows = []
            kept = [batch.column(name).to_pylist() for name in keep]
            for doc_id, text, *others in zip(batch.column("doc_id").to_pylist(), batch.column("text"), *kept):
                ids = words.of_text(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *others))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.int64()] * len(keep))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", *keep])

    return docs.select(F.col("doc_id").cast("bigint"), "text", *keep).mapInArrow(
        cut, ", ".join(["doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint",
                        *(f"{name} bigint" for name in keep)]))


def best_fit(counts: Mapping[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Where to put `counts[length]` pieces of every length.

    Pieces of one length are interchangeable, and so are sequences with equal
    gaps. Both are therefore kept as runs in order of size, of which there are
    never many more than `size`, however many pieces there are. Lengths come
    from the longest down. In each step a run of pieces finds its successor,
    the smallest gap that holds it; pieces get these gaps by rank, the gaps
    shrink, and pieces without one wait for the next step. Only where no gap
    is large enough do new sequences begin.

    Returns (length, first rank, pieces, first sequence, offset): the pieces
    with these ranks go to consecutive sequences, all at the same offset.
    """
    placed, gaps, sequences = [], [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                gap, first, room = gaps.pop(at)
            else:
                gap, first, room = size, sequences, -(-left // (size // length))
                sequences += room
            taken = min(left, room)
            placed.append((length, rank, taken, first, size - gap))
            if gap > length:
                insort(gaps, (gap - length, first, taken))
            if room > taken:
                insort(gaps, (gap, first + taken, room - taken))
            rank, left = rank + taken, left - taken
    return placed


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Adds sequence_id and offset to `pieces` (doc_id, piece, length, ...).

    Pieces are ranked within their length over chunks, so that no task holds
    all pieces of a frequent length. What to do with each range of ranks comes
    from best_fit, which sees only how many pieces have each length.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = np.array(sorted(best_fit(counts, size)), dtype=np.int64).reshape(-1, 5)
    chunks = max(1, max(counts.values(), default=0) // CHUNK)
    ranked = ordered_index(pieces, ["length"], ["doc_id", "piece"], F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    names, shift = pieces.columns, 1 << 48  # above any rank

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] * shift + places[:, 1]
        for batch in batches:
            rank = batch.column("idx").to_numpy() - 1
            found = places[np.searchsorted(keys, batch.column("length").to_numpy() * shift + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(found[:, 3] + rank - found[:, 1]),
                 pa.array(found[:, 4])], [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")


def number_by_mix(packed: DataFrame) -> DataFrame:
    """Numbers the sequences in the order in which their longest pieces stand in the mix.

    `packed` is the result of pack() for pieces with mix_slot and mix_place. Best fit
    puts the longest piece of a sequence first. Sequences are numbered over
    stretches of slots, so that no task orders all of them.
    """
    packed = stored(packed)
    firsts = packed.where("offset = 0").select(F.col("sequence_id").alias("filled"), "mix_slot", "mix_place", "piece")
    count, last = firsts.agg(F.count("*"), F.max("mix_slot")).first()
    stretch = F.floor(F.col("mix_slot") / ((last or 0) + 1) * max(1, count // CHUNK))
    numbers = ordered_index(firsts, [], ["mix_slot", "mix_place", "piece"], stretch).select(
        "filled", (F.col("idx") - 1).alias("number"))
    return (packed.join(numbers, F.col("sequence_id") == F.col("filled"))
            .withColumn("sequence_id", F.col("number")).drop("filled", "number", "mix_slot", "mix_place"))


def packed_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE,
                     mixed: bool = False) -> DataFrame:
    """Packs `docs` (doc_id, text) into as few sequences of `size` ids as best fit finds.

    `tokenizer` is the path of a tokenizer file; by default word_bpe_49k.json
    in the folder that the environment variable TOKENIZER_DIR names. Only
    documents longer than a sequence are cut. Returns one row per piece:
    doc_id, piece, start, length, ids_crc32, sequence_id and offset; pieces of
    a sequence follow each other without gaps. With `mixed`, `docs` also has
    the mix_slot and mix_place of mixing.mix(), and the sequences are numbered
    in that order; else their numbers follow falling length. A NULL or empty text is a piece
    of its end id alone. Repeated rows are packed as often as they occur. An
    empty table gives an empty result.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    if mixed:
        return number_by_mix(pack(stored(tokenized_pieces(docs, path, size, keep=("mix_slot", "mix_place"))), size))
    return pack(stored(tokenized_pieces(docs, path, size)), size)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, packed."""
    return packed_documents(read_table(spark, source_dir, "documents"))
