"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has a link.

    `links` has two columns of node ids, in any direction and with repeats;
    links of a node to itself and links with a NULL end say nothing. Returns
    node and component_id; a node without a link to another has no row.

    Every round lets each node choose the neighbour (or itself) that comes
    first in an order that changes with the round, and replaces the ends of
    all links by what they chose. Links inside a merged group vanish, so the
    graph shrinks by a constant factor on average, long chains included. The
    choices of all rounds are then followed from the first to the last.
    """
    a, b = links.columns
    left = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    choices = []
    while not choices or not left.isEmpty():
        own, other = (F.struct(F.xxhash64(end, F.lit(len(choices))).alias("order"), F.col(end).alias("node"))
                      for end in ("a", "b"))
        ends = left.union(left.select("b", "a"))
        chosen = stored(ends.groupBy("a").agg(F.min(other).alias("first"))
                        .select(F.col("a").alias("node"), F.least(own, "first")["node"].alias("root")))
        choices.append(chosen)
        by_a = chosen.select(F.col("node").alias("a"), F.col("root").alias("x"))
        by_b = chosen.select(F.col("node").alias("b"), F.col("root").alias("y"))
        left = stored(left.join(by_a, "a").join(by_b, "b").where("x <> y")
                      .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    found = choices[0]
    for chosen in choices[1:]:
        step = chosen.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    least = found.groupBy("root").agg(F.min("node").alias("component_id"))
    return found.join(least, "root").select("node", "component_id")


def spanning_stars(linked) -> list[tuple[int, int]]:
    """(root, member) for every member of a connected group, roots included.

    `linked` is a square symmetric boolean matrix. Each row is visited once,
    so dense groups cost no more than reading the matrix.
    """
    import numpy as np

    waiting = linked.any(axis=1)
    stars = []
    for root in np.flatnonzero(waiting):
        if not waiting[root]:
            continue
        waiting[root] = False
        stars.append((int(root), int(root)))
        edge = np.array([root])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & waiting)
            waiting[edge] = False
            stars.extend((int(root), int(x)) for x in edge)
    return stars
