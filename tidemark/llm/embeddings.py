"""Near-duplicate vectors: random hyperplanes, exact cosines, components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, spanning_stars
from tidemark.llm.workspace import stored
from tidemark.sources.raw import read_table

# Distinct vectors of one label that share a bucket on average.
BUCKET = 256

# Signs per table at least.
LEAST_SIGNS = 4

# Vectors of one bucket that are compared at once; larger buckets are cut.
BLOCK = 1024


def hash_sizes(largest_label: int, threshold: float, recall: float) -> tuple[int, int]:
    """(tables, signs per table) for `largest_label` distinct vectors.

    More vectors take longer signatures, which keeps buckets small; a pair
    right at the threshold then agrees on one less often, which takes more
    tables to find it with probability `recall`.
    """
    signs = max(LEAST_SIGNS, math.ceil(math.log2(max(largest_label, 1) / BUCKET)))
    agree = min((1 - math.acos(threshold) / math.pi) ** signs, 0.99)
    return math.ceil(math.log(1 - recall) / math.log(1 - agree)), signs


def _sign_hashes(tables: int, signs: int, seed: int):
    """Adds `signatures`: per table, on which sides of its hyperplanes a vector lies."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        weights = 1 << np.arange(signs, dtype=np.int64)
        for batch in batches:
            found = []
            for vector in batch.column("embedding"):
                v = np.array(vector.values, dtype=np.float64)
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng(seed).standard_normal((tables * signs, len(v)))
                found.append((planes[len(v)] @ v > 0).reshape(tables, signs) @ weights)
            yield batch.append_column("signatures", pa.array(found, pa.list_(pa.int64())))

    return hashed


def _compare_block(threshold: float):
    """Per vector with links in this block: a root that it reaches, and its new links.

    A pair that meets in several tables counts in the first one only.
    """

    def compare(rows: pa.Table) -> pa.Table:
        def matrix(name: str, kind: type) -> np.ndarray:
            values = rows.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return values.astype(kind).reshape(rows.num_rows, -1)

        vectors, signatures = matrix("embedding", np.float64), matrix("signatures", np.int64)
        nodes, copies, own = (rows.column(c).to_numpy() for c in ("node", "copies", "own"))
        table, low, high = (rows.column(c)[0].as_py() for c in ("table", "low", "high"))
        # Scaled first: squares of very large or small components would leave the range.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        linked = vectors @ vectors.T >= threshold
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= own[:, None] != own[None, :]
        x, y = np.nonzero(linked)
        new = np.ones(len(x), dtype=bool)
        for earlier in signatures[:, :table].T:
            new &= earlier[x] != earlier[y]
        links = np.bincount(x[new], weights=copies[y[new]], minlength=rows.num_rows).astype(np.int64)
        stars = np.array(spanning_stars(linked), dtype=np.int64).reshape(-1, 2)
        return pa.table({"node": nodes[stars[:, 1]], "root": nodes[stars[:, 0]], "links": links[stars[:, 1]]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999999,
                           seed: int = 20_011) -> DataFrame:
    """Links of vectors with equal labels and a cosine of at least `threshold`.

    Reads vec_id, embedding and label; other columns are ignored. Returns one
    row per input row: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable over links, itself included) and
    kept (vec_id = component_id). No link is reported whose exact cosine is
    below the threshold; a pair right at it is found with probability
    `recall`, closer pairs more often.

    A row links with nothing if its label is NULL or its vector is NULL,
    empty, zero or has a NULL or non-finite component. Vectors of different
    lengths never link. Equal vectors are compared once and counted as often
    as they occur; rows may share a vec_id or have none. Buckets larger than BLOCK are cut, and every two parts are
    compared in a task of their own. An empty table gives an empty result.
    """
    usable = F.expr("label IS NOT NULL AND exists(embedding, x -> x <> 0) AND "
                    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    rows = vectors.select("vec_id", "label", "embedding")
    classes = stored(rows.where(usable).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                     .withColumn("node", F.monotonically_increasing_id()))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, signs = hash_sizes(largest, threshold, recall)
    kinds = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    hashed = stored(classes.mapInArrow(_sign_hashes(tables, signs, seed), f"{kinds}, signatures array<bigint>"))

    key = ["label", "length", "table", "signature"]
    members = hashed.select("*", F.size("embedding").alias("length"),
                            F.posexplode("signatures").alias("table", "signature"))
    sizes = members.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("n"))
    blocks = (members.join(stored(sizes.where("n > 1").drop("n")), key)
              .withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
              .drop("parts", "other"))
    found = stored(blocks.groupBy(*key, "low", "high")
                   .applyInArrow(_compare_block(threshold), "node bigint, root bigint, links bigint"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = stored(connected_components(found.select("node", "root")).join(classes.select("node", "first"), "node"))
    groups = groups.join(groups.groupBy("component_id").agg(F.min("first").alias("component")), "component_id")
    of_class = (classes.join(links, "node", "left").join(groups.select("node", "component"), "node", "left")
                .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                        F.coalesce("component", "first").alias("component")))
    return rows.join(of_class, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
