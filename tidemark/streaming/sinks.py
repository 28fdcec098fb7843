"""Delivery of streamed sessions to an external relational table over JDBC."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

URL_ENV = "TIDEMARK_JDBC_URL"
USER_ENV = "TIDEMARK_JDBC_USER"
PASSWORD_ENV = "TIDEMARK_JDBC_PASSWORD"


def jdbc_writer(table: str, url_env: str = URL_ENV, user_env: str = USER_ENV,
                password_env: str = PASSWORD_ENV,
                options: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer appending to `table`; URL and credentials come from the environment.

    Delivery is at-least-once: a batch replayed after a failure arrives again
    under the same batch_id, so readers have to drop equal rows of a batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        props = {"user": os.environ[user_env], "password": os.environ[password_env], **(options or {})}
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").jdbc(os.environ[url_env], table, properties=props))
    return write


def deliver(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
            available_now: bool = True) -> StreamingQuery:
    """Run `writer` on every micro-batch of `stream`, checkpointed."""
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
