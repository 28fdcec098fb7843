"""Which input files a stored table already holds, so that a job reads only what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.store import TableStore

FILE = "path string, length bigint, modified timestamp"


class InputLog:
    """The loads of table `name` and the files of `sources`, folders or files, that each of them read.

    A load is numbered before it runs and recorded after its result is stored.
    A job that stopped in between runs again under the same number, so it
    replaces what it left behind. `new` lists the files to read. Where a file
    read earlier has changed or gone, all files count as new and `first`, the
    number from which loads are valid, is that of the new load.
    """

    def __init__(self, store: TableStore, name: str, *sources: str):
        self.store, self.table = store, f"{name}_inputs"
        self.files = (store.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                      .option("pathGlobFilter", "*.parquet").load(list(sources))
                      .select("path", "length", F.col("modificationTime").alias("modified")))
        log = store.read(self.table, store.spark.createDataFrame([], f"{FILE}, first int, load int").schema)
        last = log.agg(F.max("load").alias("load"), F.max("first").alias("first")).first()
        self.load, self.first = (last["load"] or 0) + 1, last["first"] or 1
        known = log.where(F.col("load") >= self.first).drop("first", "load")
        if not known.exceptAll(self.files).isEmpty():
            self.first, known = self.load, known.limit(0)
        self.new = [row["path"] for row in self.files.exceptAll(known).collect()]

    def read(self, columns: list[str]) -> DataFrame:
        """The rows of the new files."""
        return self.store.spark.read.parquet(*self.new).select(*columns)

    def record(self) -> None:
        """Notes that the table now holds the new files."""
        if self.new:
            read = self.files.where(F.col("path").isin(self.new)).withColumn("first", F.lit(self.first))
            self.store.overwrite_partition(read, self.table, "load", self.load)
