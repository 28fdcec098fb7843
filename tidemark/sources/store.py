"""Durable storage for job outputs: partitioned Parquet tables under one root.

Jobs here are incremental: a daily or yearly step reads the previous
period's stored partition and replaces exactly one partition of its own.
The store keeps that promise with dynamic partition overwrite, so a rerun
of a period rewrites only that period and is idempotent.

The root comes from the caller, else from the session's shared checkpoint
folder (``spark.checkpoint.dir``). Tables of different input datasets live
apart, under a tag derived from the input path, so two datasets never mix
their state.
"""

from __future__ import annotations

import hashlib
import os
import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all machines share.

    Raises ValueError where none is set: a folder of one machine would lose
    the stored tables with that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def dataset_tag(source_dir: str) -> str:
    """Readable, collision-free name for an input dataset folder."""
    full = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    base = re.sub(r"[^a-z0-9]+", "_", os.path.basename(full.rstrip("/")).lower()).strip("_")
    digest = hashlib.md5(full.encode("utf-8")).hexdigest()[:10]
    return f"{base or 'data'}_{digest}"


class TableStore:
    """A folder of Parquet tables written by the jobs of one dataset."""

    def __init__(self, spark: SparkSession, root: str, tag: str = "default"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tag = tag

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, root: str | None = None) -> "TableStore":
        tag = dataset_tag(source_dir)
        base = root or f"{shared_root(spark)}/tidemark_store"
        return cls(spark, f"{base}/{tag}", tag)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The stored table; an empty frame of `schema` when it does not exist."""
        try:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            df = reader.parquet(self.path(name))
            if schema is not None:
                df = df.select(*schema.fieldNames())
            return df
        except AnalysisException as error:
            if schema is None or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def read_partition(self, name: str, column: str, value, schema: StructType) -> DataFrame:
        """Rows of one partition (pruned at listing time); empty if absent."""
        from pyspark.sql import functions as F
        return self.read(name, schema).where(F.col(column) == F.lit(value))

    def overwrite_partitions(self, df: DataFrame, name: str, partition_cols: list[str]) -> None:
        """Replace only the partitions present in `df`, leaving others in place.

        Rows are rebalanced on the partition columns first: adaptive
        execution gives each write task one partition value, merges small
        ones and splits a hot one, so files stay few and sized evenly.
        """
        (df.hint("rebalance", *partition_cols).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_cols)
           .parquet(self.path(name)))

    def overwrite_partition(self, df: DataFrame, name: str, column: str, value) -> None:
        """Replace the partition column=value by `df`, also when `df` has no rows."""
        (df.drop(column).hint("rebalance").write.mode("overwrite")
           .parquet(f"{self.path(name)}/{column}={value}"))

    def upsert(self, updates: DataFrame, name: str, keys: list[str], partition_cols: list[str],
               schema: StructType) -> None:
        """Insert or replace rows by key: an incoming row wins, other rows stay.

        Keys must determine the partition columns. Only the partitions the
        updates touch are read and rewritten: their stored rows without an
        incoming key (an anti-join) plus the incoming rows.
        """
        incoming = updates.select(*schema.fieldNames())
        touched = incoming.select(*partition_cols).distinct()
        stored = self.read(name, schema).join(touched, partition_cols, "left_semi")
        kept = stored.join(incoming.select(*keys), keys, "left_anti")
        self.overwrite_partitions(kept.unionByName(incoming), name, partition_cols)

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Store `df` as a new edition of table `name` and return it as stored.

        Every edition has a folder of its own, so frames of earlier ones stay
        readable; the last in name order is the current one.
        """
        path = f"{self.path(name)}/edition={time.time_ns()}"
        df.hint("rebalance").write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def overwrite(self, df: DataFrame, name: str) -> None:
        df.hint("rebalance").write.mode("overwrite").parquet(self.path(name))

    def catalog_name(self, name: str) -> str:
        """Catalog table name for tables that need catalog metadata (buckets)."""
        return f"tidemark_{self.tag}_{name}"
