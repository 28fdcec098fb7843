"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.frames import ordered_index
from tidemark.llm.workspace import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Consecutive nodes that become one, and the levels that one task builds.
ARITY = 3
LEVELS = 7

STEP = "array<struct<left: binary, right: binary>>"


class GrowingTree:
    """A hash tree to which leaves are appended, with a witness for each of them.

    A complete subtree waits until its run has ARITY of them. Its step of the
    witness starts with the siblings to its left; every sibling that completes
    later extends the step on the right. All leaves below share the step.
    """

    def __init__(self):
        self.open = [[]]  # by level: digest, step, first leaf and end of every waiting subtree
        self.steps = []  # by leaf: its [left, right] of every level so far

    def append(self, digest: bytes) -> None:
        self.steps.append([])
        self._complete(0, digest, len(self.steps) - 1, len(self.steps))

    def _complete(self, level: int, digest: bytes, first: int, end: int) -> None:
        if level == len(self.open):
            self.open.append([])
        run = self.open[level]
        step = [b"".join(sibling[0] for sibling in run), b""]
        for _, earlier, _, _ in run:
            earlier[1] += digest
        for leaf in range(first, end):
            self.steps[leaf].append(step)
        run.append((digest, step, first, end))
        if len(run) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        whole = sha256(b"".join(digest.hex().encode() for digest, *_ in run)).digest()
        self._complete(level + 1, whole, run[0][2], run[-1][3])

    def root(self, levels: int = 0) -> bytes:
        """Closes all runs until one node is left, on level `levels` at least."""
        level = 0
        while level < levels or len(self.open[level]) != 1 or any(self.open[level + 1:]):
            if self.open[level]:
                self._close(level)
            level += 1
        # The root has no siblings, so its own step says nothing.
        for steps in self.steps:
            steps.pop()
        return self.open[level][0][0]


def _append_block(rows: pa.Table) -> pa.Table:
    """Adds `witness` up to the root of this block, and on its first row `top`, that root.

    Only a tree's first block can be its last; all others reach the full height.
    """
    rows = rows.sort_by("place")
    tree = GrowingTree()
    for digest in rows.column("digest").to_pylist():
        tree.append(digest)
    top = tree.root(LEVELS if rows.column("block")[0].as_py() else 0)
    ends = [0]
    for steps in tree.steps:
        ends.append(ends[-1] + len(steps))
    sides = [pa.array([step[side] for steps in tree.steps for step in steps], pa.binary()) for side in (0, 1)]
    witness = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))
    tops = pa.array([top] + [None] * (rows.num_rows - 1), pa.binary())
    return rows.append_column("witness", witness).append_column("top", tops)


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds `place`, from 0 and without gaps, in `order` within every `tree`."""
    ranges = stored(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    return (ordered_index(ranges, ["tree"], list(order), F.col("part"))
            .withColumn("place", F.col("idx") - 1).drop("idx", "part"))


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every pass, with their witnesses inside their blocks.

    Each task appends the nodes of one aligned block. The roots of the blocks
    are the nodes of the next pass, until every tree has one root.
    """
    passes = []
    while not passes or not nodes.where("place > 0").isEmpty():
        cut = nodes.withColumn("block", F.floor(F.col("place") / ARITY ** LEVELS))
        kinds = ", ".join(f"{name} {kind}" for name, kind in cut.dtypes)
        passes.append(stored(cut.groupBy("tree", "block").applyInArrow(
            _append_block, f"{kinds}, witness {STEP}, top binary")))
        nodes = passes[-1].where("top IS NOT NULL").select(
            "tree", F.col("block").alias("place"), F.col("top").alias("digest"))
    return passes


def _extended(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The nodes of the first pass; witnesses of all later ones and of `roots` follow theirs.

    `roots` has tree, witness and what else every node of the tree gets.
    """
    above = roots.withColumn("block", F.lit(0).cast("bigint"))
    added = [name for name in roots.columns if name not in ("tree", "witness")]
    for nodes in reversed(passes):
        more = above.withColumnRenamed("witness", "more")
        nodes = (nodes.drop("top").join(more, ["tree", "block"])
                 .withColumn("witness", F.concat("witness", "more")).drop("block", "more"))
        above = nodes.select("tree", F.col("place").alias("block"), "witness", *added)
    return nodes


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """SHA-256 (lowercase hex) of a row: every field as its length in bytes, a colon and the value; NULL as a dash."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def folded(leaf: str, witness: str = "witness") -> Column:
    """The root that follows from the digest in column `leaf` and the siblings in `witness`."""
    return F.expr(f"aggregate({witness}, {leaf}, (node, step) -> "
                  "sha2(concat(lower(hex(step.left)), node, lower(hex(step.right))), 256))")


def proof_digest(witness: str = "witness") -> Column:
    """SHA-256 of all siblings in `witness`, from the leaf to the root and from left to right."""
    return F.expr(f"sha2(array_join(transform({witness}, step -> lower(hex(concat(step.left, step.right)))), ''), 256)")


def manifest(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Digests and proofs of all rows of `docs` (doc_id, source, lang, n_chars, text).

    The rows of a source, by doc_id, are the leaves of a tree in which every
    ARITY consecutive nodes become one, the last of a level perhaps fewer. The
    roots of the sources, in byte order of their names, form one more tree in
    the same way. Returns per row: source, doc_id, `keep` (columns of `docs`
    to carry along), leaf, witness (the siblings on every level, from the leaf
    up), subroot (of the source) and root (of the dataset).

    NULL is a source like any other and comes first, as does a NULL doc_id.
    Rows with equal doc_id follow each other by their digests; repeated rows
    are leaves of their own. NULL and empty fields give different leaves.
    Other columns do not count. An empty table gives an empty result.
    """
    site = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = stored(docs.select(site.alias("tree"), "source", "doc_id", *keep, F.unhex(leaf_digest()).alias("digest")))
    passes = _grown(_placed(leaves, ["doc_id", "digest"]))
    subroots = passes[-1].where("top IS NOT NULL").select(
        F.lit("").alias("tree"), F.col("tree").alias("site"), F.col("top").alias("digest"))
    top = _grown(_placed(subroots, ["site"]))
    root = top[-1].where("top IS NOT NULL").select(
        "tree", F.array().cast(STEP).alias("witness"), F.col("top").alias("root"))
    of_source = stored(_extended(top, root).select(
        F.col("site").alias("tree"), "witness", F.col("digest").alias("subroot"), "root"))
    digests = [F.lower(F.hex(name)).alias(name) for name in ("subroot", "root")]
    return _extended(passes, of_source).select(
        "source", "doc_id", *keep, F.lower(F.hex("digest")).alias("leaf"), "witness", *digests)
