"""Exact search for the vectors with the highest inner products, with a table of pivots."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.frames import ordered_index
from tidemark.llm.workspace import stored
from tidemark.sources.raw import read_table

# Pivots, and the vectors from which they are chosen.
PIVOTS = 32
SAMPLE = 1000

# Bytes of queries that a task gets at once, and candidates that it scores at once.
BLOCK_BYTES = 16 << 20
STEP = 512


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of `width`, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(column), width), dtype=values.dtype)
    filled[np.arange(width) < lengths[:, None]] = values
    return filled


@dataclass
class Pivots:
    """Vectors to which the distance of all others is known.

    Distances are those of vectors with one more component that gives all
    candidates the length `radius`; queries have 0 there. The nearer a
    candidate then lies to a query, the higher is their inner product.
    """

    rows: np.ndarray
    vectors: np.ndarray
    radius: float

    def _last(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.radius ** 2 - (vectors * vectors).sum(axis=1), 0))

    def distances(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Distance of every row of `vectors` to every pivot."""
        last = np.zeros(len(vectors)) if queries else self._last(vectors)
        own = (vectors * vectors).sum(axis=1) + last ** 2
        inner = vectors @ self.vectors.T + np.outer(last, self._last(self.vectors))
        return np.sqrt(np.maximum(own[:, None] + self.radius ** 2 - 2 * inner, 0))


def choose_pivots(rows: np.ndarray, vectors: np.ndarray, radius: float, count: int = PIVOTS) -> Pivots:
    """`count` of the `vectors` that lie far apart: each next one has the greatest distance to those before."""
    chosen = [int((vectors * vectors).sum(axis=1).argmax())] if len(vectors) else []
    nearest = np.full(len(vectors), np.inf)
    while chosen and len(chosen) < min(count, len(vectors)):
        last = Pivots(rows[chosen[-1:]], vectors[chosen[-1:]], radius)
        nearest = np.minimum(nearest, last.distances(vectors)[:, 0])
        nearest[chosen] = -1
        chosen.append(int(nearest.argmax()))
    return Pivots(rows[chosen], vectors[chosen], radius)


def _best_matches(queries: pa.Table, pivots: Pivots, width: int, k: int):
    """Per query, the best `k` candidates of a task.

    The distances to the pivots bound the distance between query and
    candidate from below, and so their inner product from above. Candidates
    are scored in the order of these bounds, until the next bound lies below
    the k-th best score so far.
    """
    rows = queries.column("row").to_numpy()
    exact = _matrix(queries.column("vector"), width)
    vectors = exact.astype(np.float64)
    to_pivots = pivots.distances(vectors, queries=True)
    lengths = (vectors * vectors).sum(axis=1) + pivots.radius ** 2
    slack = 1e-6 * pivots.radius ** 2  # above any rounding of the bounds
    # Pivots are candidates too, so their scores tell what a candidate has to reach.
    scores = np.where(rows[:, None] == pivots.rows, -np.inf, vectors @ pivots.vectors.T)
    start = np.sort(scores, axis=1)[:, -k] if len(pivots.rows) >= k else np.full(len(rows), -np.inf)
    # Doubles hold all sums of products exactly up to 2 ** 53.
    kind = np.float64 if pivots.radius ** 2 < 1 << 52 else np.int64

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = start - slack
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in rows]
        for batch in filter(len, batches):
            ids, own = batch.column("vec_id").to_numpy(), batch.column("row").to_numpy()
            candidates = _matrix(batch.column("vector"), width).astype(kind)
            table = np.ascontiguousarray(_matrix(batch.column("distances"), len(pivots.rows)).T)
            for i, row in enumerate(rows):
                nearest = np.abs(table - to_pivots[i][:, None]).max(axis=0)
                bounds = (lengths[i] - nearest * nearest) / 2 + slack
                order = np.flatnonzero((bounds >= least[i]) & (own != row))
                order = order[np.argsort(-bounds[order])]
                for part in (order[at:at + STEP] for at in range(0, len(order), STEP)):
                    if bounds[part[0]] < least[i]:
                        break
                    score = np.concatenate((found[i][0], (candidates[part] @ exact[i].astype(kind)).astype(np.int64)))
                    near = np.concatenate((found[i][1], ids[part]))
                    best = np.lexsort((near, -score))[:k]
                    found[i] = score[best], near[best]
                    if len(best) == k:
                        least[i] = max(least[i], score[best[-1]] - slack)
        counts = [len(ids) for _, ids in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(rows, counts)), pa.array(np.repeat(queries.column("vec_id").to_numpy(), counts)),
             *(pa.array(np.concatenate([f[part] for f in found])) for part in (1, 0))],
            ["row", "query_id", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The `k` vectors with the highest inner products with each query, exactly.

    `vectors` has vec_id (bigint) and vector (array of bigint); `is_query`
    tells which rows are queries. Every row but the query's own is a
    candidate. Returns query_id, rank (from 1), vec_id and score, with fewer
    ranks where there are fewer candidates. Of equal scores, the smaller vec_id
    comes first. Scores have to fit 64 bits.

    Rows without vec_id or vector, or with a NULL component, take no part. A
    shorter vector counts as filled up with zeros. Repeated ids are rows of
    their own, as queries and as candidates. An empty table gives an empty
    result.

    Queries are searched in blocks of BLOCK_BYTES, each against all rows where
    they are stored, so neither queries nor candidates have to fit one machine.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    rows = stored(vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"), "vector", is_query.alias("asks")))
    length = F.expr("aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)")
    width, square = rows.agg(F.max(F.size("vector")), F.max(length)).first()
    width, radius = width or 0, (square or 0.0) ** 0.5
    sample = rows.select("row", "vector").orderBy(F.xxhash64("vector"), "row").limit(SAMPLE).toArrow()
    pivots = choose_pivots(sample.column("row").to_numpy(), _matrix(sample.column("vector"), width).astype(np.float64),
                           radius)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pivots.distances(_matrix(batch.column("vector"), width).astype(np.float64))
            yield batch.append_column("distances", pa.array(list(found), pa.list_(pa.float64())))

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    table = stored(rows.mapInArrow(measured, f"{kinds}, distances array<double>"))
    queries = stored(ordered_index(table.where("asks").select("row", "vec_id", "vector"), [], ["row"],
                                   F.shiftright("row", 33)))
    size = max(1, BLOCK_BYTES // (8 * (width + PIVOTS)))
    found = []
    for first in range(0, queries.count(), size):
        block = queries.where(F.col("idx").between(first + 1, first + size)).drop("idx").toArrow()
        found.append(stored(table.drop("asks").mapInArrow(
            _best_matches(block, pivots, width, k), "row bigint, query_id bigint, vec_id bigint, score bigint")))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_numbers(embedding: str, scale: int = 256) -> Column:
    """The components of `embedding` times `scale`, rounded down; NULL for a vector with a non-finite one."""
    return F.expr(f"IF(forall({embedding}, x -> abs(x) < double('Infinity')), "
                  f"transform({embedding}, x -> floor({scale} * double(x))), NULL)")


def similar_embeddings(spark: SparkSession, source_dir: str, every: int = 50) -> DataFrame:
    """The five best matches of every embedding whose id `every` divides, among all embeddings."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    return top_matches(vectors, F.col("vec_id") % every == 0)
