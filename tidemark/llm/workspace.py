"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the session's ``spark.checkpoint.dir``.

    Raises ValueError where the setting is missing: a folder of one machine
    would lose its files with that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/tidemark_llm/{uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to the shared folder and return it as read back.

    This cuts the lineage, so that later steps neither repeat the work nor
    depend on an executor that computed it, and tells Spark the true size of
    the table, by which it decides whether a join may broadcast it.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
