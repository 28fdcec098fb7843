"""Table I/O: CSV, typed empty tables, partition replacement, file statistics, key checks."""

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidemark.operators.quality import CheckFailed, require_unique_keys


def test_partition_overwrite_replaces_only_given_partitions(spark, store):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "p int, v string")
    store.overwrite_partitions(a, "t", ["p"])
    store.overwrite_partitions(spark.createDataFrame([(2, "z")], "p int, v string"), "t", ["p"])
    got = sorted(tuple(r) for r in spark.read.parquet(store.path("t")).select("p", "v").collect())
    assert got == [(1, "x"), (2, "z")]


def test_missing_table_reads_empty(spark, store):
    schema = StructType([StructField("k", IntegerType())])
    assert store.read("nothing", schema).count() == 0 and not store.exists("nothing")


def test_key_check_raises(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    with pytest.raises(CheckFailed):
        require_unique_keys(df, ["k"], "t")
    require_unique_keys(spark.createDataFrame([(1,), (2,)], "k int"), ["k"], "t")


def test_upsert_incoming_row_wins(spark, store):
    schema = StructType([StructField("p", IntegerType()), StructField("k", StringType()),
                         StructField("v", StringType())])
    store.overwrite_partitions(spark.createDataFrame([(1, "a", "old"), (1, "b", "keep"), (2, "c", "other")],
                                                     schema), "u", ["p"])
    updates = spark.createDataFrame([(1, "a", "new"), (1, "d", "added")], schema)
    store.upsert(updates, "u", ["p", "k"], ["p"], schema)
    store.upsert(updates, "u", ["p", "k"], ["p"], schema)
    got = sorted(tuple(r) for r in store.read("u", schema).collect())
    assert got == [(1, "a", "new"), (1, "b", "keep"), (1, "d", "added"), (2, "c", "other")]
