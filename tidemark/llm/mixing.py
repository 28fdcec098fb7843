"""Interleaving sources so that every stretch of the data has the target mix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import ordered_index
from tidemark.llm.workspace import stored
from tidemark.sources.raw import read_table

# Characters of a block. More text than BLOCKS such blocks has larger blocks,
# so that a schedule has a fixed size however much text there is.
BLOCK_CHARS = 100_000
BLOCKS = 500_000

# Documents that are numbered together.
CHUNK = 5_000

# The stream of all sources that fill less than a block. Others are named "=" and their source.
SMALL = "small"


def deadline_schedule(blocks: Sequence[int], weights: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """The stream and the block of every slot, for streams of so many `blocks` and with target `weights`.

    If blocks could be split, every slot would be shared by all streams that
    have blocks left, by their weights. The slot in which a block would begin
    that way is its release time, the one in which it would end its deadline.
    Of the blocks released so far, each slot takes the one with the earliest
    deadline. So all meet theirs, and no stream is ever a whole block ahead of
    its target or behind it.
    """
    blocks, weights = np.asarray(blocks, dtype=np.int64), np.asarray(weights, dtype=np.float64)
    if not blocks.sum():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Slots used until each stream ends: all blocks of those that ended before, and the shares of the others.
    ends = blocks / weights
    order = np.argsort(ends)
    others = weights.sum() - np.cumsum(weights[order])
    moments = np.append(0, ends[order])
    used = np.append(0, np.cumsum(blocks[order]) + others * ends[order])

    stream = np.repeat(np.arange(len(blocks)), blocks)
    block = np.arange(len(stream)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    rounding = 1e-6
    release = np.floor(np.interp(block / weights[stream], moments, used) + rounding)
    due = np.ceil(np.interp((block + 1) / weights[stream], moments, used) - rounding).tolist()

    waiting, taken, next_one = [], [], 0
    released = np.argsort(release, kind="stable").tolist()
    release = release.tolist()
    for slot in range(len(stream)):
        while next_one < len(released) and (release[released[next_one]] <= slot or not waiting):
            heappush(waiting, (due[released[next_one]], released[next_one]))
            next_one += 1
        taken.append(heappop(waiting)[1])
    return stream[taken], block[taken]


def _key() -> list:
    """What a document's place depends on: site (its source, never NULL) and shuffled (a hash of its id and text)."""
    return [F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("site"),
            F.xxhash64("doc_id", "text").alias("shuffled")]


def _places(docs: DataFrame, weights: Mapping[str, float] | None, block_chars: int) -> DataFrame:
    """block, slot and place for every site and shuffled of `docs`; copies of a row share a place."""
    chars = F.coalesce(F.length("text"), F.lit(0)) + 1
    texts = stored(docs.select(*_key(), chars.alias("chars")).groupBy("site", "shuffled")
                   .agg(F.sum("chars").alias("chars")))
    rows, total = texts.agg(F.count("*"), F.coalesce(F.sum("chars"), F.lit(0))).first()
    size = max(block_chars, total / BLOCKS)
    own = {f"={source}": weight for source, weight in (weights or {}).items()}
    large = (texts.groupBy("site").agg(F.sum("chars").alias("total"))
             .where((F.col("total") > size) | F.col("site").isin(list(own))).toArrow())
    lengths = dict(zip(*(large.column(name).to_pylist() for name in ("site", "total"))))
    if rest := total - sum(lengths.values()):
        lengths[SMALL] = rest
    names, counts = list(lengths), [int(-(-chars // size)) for chars in lengths.values()]
    shares = [own.get(name, chars / total) for name, chars in lengths.items()]
    least = max(shares, default=1) * 1e-9  # a weight of 0 comes last
    stream, block = deadline_schedule(counts, [max(share, least) for share in shares])

    spark = docs.sparkSession
    streams = stored(spark.createDataFrame(
        [(name, chars / count) for (name, chars), count in zip(lengths.items(), counts)],
        "stream string, size double"))
    slots = stored(spark.createDataFrame(pa.table({
        "stream": pa.array(names, pa.string()).take(pa.array(stream)), "block": pa.array(block),
        "slot": pa.array(np.arange(len(block)))})))
    known = streams.select(F.col("stream").alias("site"), F.col("stream").alias("own"))
    texts = texts.join(known, "site", "left").withColumn("stream", F.coalesce("own", F.lit(SMALL))).drop("own")
    chunk = F.pmod("shuffled", F.lit(max(1, rows // CHUNK)))
    running = ordered_index(texts, ["stream"], ["shuffled", "site"], chunk, {"seen": F.col("chars")})
    block = F.floor((F.col("seen") - F.col("chars")) / F.col("size"))
    return stored(running.join(streams, "stream").withColumn("block", block).join(slots, ["stream", "block"])
                  .select("site", "shuffled", "block", "slot", F.col("idx").alias("place")))


def schedule(docs: DataFrame, weights: Mapping[str, float] | None = None,
             block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where every document stands in the mix: doc_id, source, block, slot and place.

    Sorting by slot and place gives the mix. A source's documents are shuffled
    by a hash and cut into equal blocks of at most `block_chars` characters, or
    a BLOCKS-th of all text where that is more; a document belongs to the block
    in which it begins. `weights` are the target shares of sources; by default,
    and for sources that `weights` does not name, a source's share of all text,
    with which all sources last to the end. With other weights a source can run
    out; the others then go on in their own proportions. Nothing is dropped or
    repeated.

    At every slot, each source is less than one block away from its target,
    however many sources there are. Sources of less than a block share their
    blocks. NULL is a source like any other. Only doc_id, text and source are
    read. NULL texts count as empty; repeated rows share a place. An empty
    table gives an empty result.
    """
    places = _places(docs, weights, block_chars)
    return docs.select("doc_id", "source", *_key()).join(places, ["site", "shuffled"]).select(
        "doc_id", "source", "block", "slot", "place")


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS,
        keep_places: bool = False) -> DataFrame:
    """All rows of `docs`, sorted into the mix that schedule() describes.

    With `keep_places`, rows stay where they are and get mix_slot and
    mix_place, by which later steps can follow the order without sorting the
    texts. Repeated rows and NULL ids stay as often as they occur.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), *_key()).join(
        _places(docs, weights, block_chars), ["site", "shuffled"])
    if keep_places:
        return rows.select("row.*", F.col("slot").alias("mix_slot"), F.col("place").alias("mix_place"))
    return rows.orderBy("slot", "place").select("row.*")


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document in the mix of all sources."""
    return schedule(read_table(spark, source_dir, "documents"))
