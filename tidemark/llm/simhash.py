"""Near-duplicate documents by SimHash fingerprints within a bit distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, spanning_stars
from tidemark.llm.workspace import stored
from tidemark.sources.raw import read_table

BITS = 64
SHINGLE_SEED = 42

# Fingerprints of one bucket that are joined pair by pair; larger buckets are
# compared in blocks of this many, which pass on only what connects them.
BLOCK = 512


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text.

    A-Z are lower-cased and words end at ASCII white space. Every shingle
    (repeats included) votes with its XXH64; a bit is set if more than half
    of them have it. A text with fewer words than a shingle is one shingle; a
    text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1:] if len(words) > shingle_words else ends[-1:]
    hashes = np.array([xxh64_intdigest(joined[i:j], SHINGLE_SEED)
                       for i, j in zip(starts.tolist(), last.tolist())], dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[part:part + 8192].view(np.uint8)).reshape(-1, BITS)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """`docs` with the fingerprint (bigint) of its column text in place of the text."""
    kept = [name for name in docs.columns if name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(prints, pa.int64())],
                                             [*kept, "fingerprint"])

    kinds = "".join(f"{name} {kind}, " for name, kind in docs.dtypes if name != "text")
    return docs.mapInArrow(measure, f"{kinds}fingerprint bigint")


def _segments(max_distance: int) -> list[tuple[int, int, int]]:
    """(first bit, end, mask as a signed number) of the segments of a fingerprint.

    They are so few that two fingerprints within `max_distance` differ in at
    most one bit of one of them, and agree there once that bit is deleted.
    """
    count = max(2, max_distance // 2 + 1)
    cuts = [BITS * i // count for i in range(count + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [(low, high, mask - (mask >> (BITS - 1) << BITS)) for low, high, mask in zip(cuts, cuts[1:], masks)]


def _deletion_variants(max_distance: int) -> Column:
    """For every bit, one number made of its place and the rest of its segment of `fingerprint`.

    Segments have up to 32 bits, so the place of the bit fits above them.
    """
    return F.expr("flatten(array(" + ", ".join(
        f"transform(sequence({low}, {high - 1}), bit -> shiftleft(bigint(bit), 32) | "
        f"shiftrightunsigned(fingerprint & {mask}L & ~shiftleft(1L, bit), {low}))"
        for low, high, mask in _segments(max_distance)) + "))")


def _in_first_shared_bucket(max_distance: int) -> Column:
    """Whether `variant` is the first one that the pair has in common.

    Two equal segments share the variants of all their bits; two that differ
    in one bit share the variant without it.
    """
    apart, bit = "(fingerprint ^ fingerprint_b)", "int(shiftright(variant, 32))"
    cases, earlier = [], ""
    for low, high, mask in _segments(max_distance):
        part = f"({apart} & {mask}L)"
        cases.append(f"({bit} >= {low} AND {bit} < {high} AND (({part} = 0 AND {bit} = {low}) "
                     f"OR {part} = shiftleft(1L, {bit})){earlier})")
        earlier += f" AND bit_count({part}) > 1"
    return F.expr(" OR ".join(cases))


def _compare_block(max_distance: int):
    """Links between the fingerprints of one or two blocks of a large bucket."""

    def compare(rows: pa.Table) -> pa.Table:
        prints = rows.column("fingerprint").to_numpy()
        linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_distance
        np.fill_diagonal(linked, False)
        stars = [(prints[i], prints[j]) for i, j in spanning_stars(linked) if i != j]
        a, b = zip(*stars) if stars else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `max_distance` bits.

    `prints` has distinct fingerprints. They meet where one of their deletion
    variants is equal, and every meeting is verified by the bit distance.
    Buckets of up to BLOCK fingerprints join pair by pair, each pair in its
    first common bucket only. A larger bucket is cut into blocks; every two
    blocks are compared in a task of their own, which returns a spanning
    forest of the links that it found.
    """
    keyed = prints.select("fingerprint", F.explode(_deletion_variants(max_distance)).alias("variant"))
    large = stored(keyed.groupBy("variant").count().where(F.col("count") > BLOCK)
                   .withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"))
    small = keyed.join(large, "variant", "left_anti")
    # Spark takes the variants for as few rows as the fingerprints, and would broadcast them.
    other = small.select("variant", F.col("fingerprint").alias("fingerprint_b")).hint("merge")
    pairs = (small.join(other, "variant")
             .where(f"fingerprint < fingerprint_b AND bit_count(fingerprint ^ fingerprint_b) <= {max_distance}")
             .where(_in_first_shared_bucket(max_distance))
             .select(F.col("fingerprint").alias("a"), F.col("fingerprint_b").alias("b")))
    if large.isEmpty():
        return pairs
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    blocks = (keyed.join(large, "variant").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("variant", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "fingerprint"))
    return pairs.union(blocks.groupBy("variant", "low", "high")
                       .applyInArrow(_compare_block(max_distance), "a bigint, b bigint"))


def _grouped(classes: DataFrame, max_distance: int) -> DataFrame:
    """`classes`, one row per fingerprint, with the `group` to which links join each of them."""
    groups = connected_components(close_fingerprints(classes.select("fingerprint"), max_distance))
    return classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "group", F.coalesce("component_id", "fingerprint")).drop("component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked within `max_distance` bits.

    Reads doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, fingerprint (16 lowercase hex digits) and
    component_id, the smallest doc_id reachable over links, itself included;
    NULL where a group has no doc_id. Fingerprints are the nodes of the search,
    so copies are never paired. Texts that are NULL or have no words share
    fingerprint 0, which links like any other. An empty table gives an empty
    result.
    """
    prints = stored(fingerprints(docs.select(F.col("doc_id").cast("bigint"), "text"), shingle_words))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    grouped = stored(_grouped(classes, max_distance))
    # Both sides grow with the documents, so neither may pass through the driver as a broadcast.
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id")).hint("merge")
    found = grouped.join(smallest, "group").select("fingerprint", "component_id").hint("merge")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of `docs` for each group of near-duplicates: that with the smallest doc_id.

    Ids may repeat or be NULL; NULL comes last. Rows with the same id are told
    apart by a hash of their columns, and of equal rows one stays. Only ids and
    hashes are compared, so the texts are read but not stored again.
    """
    row = F.xxhash64(*[name for name, kind in docs.dtypes if "map<" not in kind])  # maps have no hash
    prints = stored(fingerprints(docs.select(F.col("doc_id").alias("id"), row.alias("row"), "text"), shingle_words))
    first = F.min(F.struct(F.isnull("id"), "id", "row", "times")).alias("first")
    classes = stored(prints.groupBy("fingerprint", "id", "row").agg(F.count("*").alias("times"))
                     .groupBy("fingerprint").agg(first))
    chosen = stored(_grouped(classes, max_distance).groupBy("group").agg(F.min("first").alias("first"))
                    .select("first.id", "first.row", "first.times"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("copy_of"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("copy_of") == F.col("row"))
    kept = rows.join(chosen.where("times = 1"), same, "left_semi").select("doc.*")
    repeated = chosen.where("times > 1")
    if repeated.isEmpty():
        return kept
    copies = rows.join(repeated, same).groupBy("id", "row").agg(F.any_value("doc").alias("doc"))
    return kept.union(copies.select("doc.*"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
