"""DataFrame-level helpers: lookups, grouping sets, top-k, ordered indexes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest table that lookup() ships whole to every task.
LOOKUP_ROWS = 1_000_000
LOOKUP_BYTES = 128 << 20


def is_small(df: DataFrame, max_rows: int = LOOKUP_ROWS, max_bytes: int = LOOKUP_BYTES) -> bool:
    """True when `df` has at most `max_rows` rows and `max_bytes` bytes, written as text.

    Reads at most max_rows + 1 rows, so the check stays cheap on a big table.
    """
    size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0)).alias("bytes")).first()
    return size["rows"] <= max_rows and size["bytes"] <= max_bytes


def lookup(table: DataFrame) -> DataFrame:
    """A lookup table as stored, marked for broadcast if its measured size allows it.

    A larger one is left to Spark, which then joins by shuffling and splits
    skewed keys at run time. The result is the same.
    """
    return F.broadcast(table) if is_small(table) else table


def full_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on `keys`, NULL matching NULL, with coalesced key columns.

    Non-key columns of `left` and `right` must not collide; the result has
    the keys first, then the remaining columns of both sides.
    """
    lk = left.select(*[F.col(k).alias(f"__l_{k}") for k in keys],
                     *[c for c in left.columns if c not in keys])
    rk = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                      *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"__l_{k}").eqNullSafe(F.col(f"__r_{k}")) for k in keys])
    joined = lk.join(rk, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")).alias(k) for k in keys],
        *[c for c in left.columns if c not in keys],
        *[c for c in right.columns if c not in keys])


def labeled_grouping_sets(df: DataFrame, levels: dict[str, list[str]], all_cols: list[str],
                          aggs: list[Column], label: str = "aggregation_level") -> DataFrame:
    """One aggregation pass over several grains, labeled by grain name.

    `levels` maps a label to the grouping columns of that grain; columns of
    `all_cols` outside a grain are NULL on its rows. Spark expands each input
    row once per grain and aggregates all grains in one shuffle.
    """
    sets = [[F.col(c) for c in cols] for cols in levels.values()]
    grouped = df.groupingSets(sets, *[F.col(c) for c in all_cols]).agg(
        *aggs, F.grouping_id(*[F.col(c) for c in all_cols]).alias("__gid"))
    width = len(all_cols)
    label_expr = None
    for name, cols in levels.items():
        gid = sum(1 << (width - 1 - i) for i, c in enumerate(all_cols) if c not in cols)
        cond = F.col("__gid") == gid
        label_expr = F.when(cond, F.lit(name)) if label_expr is None else label_expr.when(cond, F.lit(name))
    return grouped.withColumn(label, label_expr).drop("__gid")


def top_k(df: DataFrame, order: list[Column], k: int = 1) -> DataFrame:
    """The first `k` rows under a total order (a distributed take-ordered)."""
    return df.orderBy(*order).limit(k)


def ordered_index(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
                  counters: dict[str, Column] | None = None) -> DataFrame:
    """Position of each row within its key, in `order`, without one task per key.

    Rows are numbered inside (keys, chunk) groups, where `chunk` is a coarse
    value that is monotone in `order` (a year, a month). Per-chunk row counts
    are summed over earlier chunks in a small per-key window, then added back.
    A key with a very long history is thus spread over many tasks.

    Adds `idx` (1-based position within the key) and, for each name in
    `counters` (a 0/1 column), the running count up to and including the row.
    """
    counters = counters or {}
    base = df.withColumn("__chunk", chunk)
    for name, flag in counters.items():
        base = base.withColumn(f"__f_{name}", flag.cast("long"))
    w_local = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    running = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("__pos", F.row_number().over(w_local))
    for name in counters:
        local = local.withColumn(f"__c_{name}", F.sum(f"__f_{name}").over(running))
    sizes = base.groupBy(*keys, "__chunk").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(f"__f_{name}").alias(f"__t_{name}") for name in counters])
    w_chunks = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, "__chunk",
        F.coalesce(F.sum("__n").over(w_chunks), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__t_{name}").over(w_chunks), F.lit(0)).alias(f"__off_{name}")
          for name in counters])
    out = local.join(offsets, [*keys, "__chunk"], "inner")
    out = out.withColumn("idx", F.col("__off_n") + F.col("__pos"))
    for name in counters:
        out = out.withColumn(name, F.col(f"__off_{name}") + F.col(f"__c_{name}"))
    helper = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helper)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
