"""Access to the raw warehouse tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "web_events", "devices", "ip_ranges", "purchases", "actor_films", "games",
    "game_details", "matches", "match_details", "medals_matches_players", "maps", "medals",
    "late_web_events", "report_loads",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table `name` from `source_dir`; columns are pruned by the caller."""
    return spark.read.parquet(table_path(source_dir, name))


def read_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw web events."""
    return read_table(spark, source_dir, "web_events")


def stream_glob(source_dir: str, name: str) -> str:
    """Path pattern for reading a raw table as a file stream.

    A file stream needs a directory or a pattern; the pattern also picks up
    files later added next to the first one.
    """
    return f"{source_dir.rstrip('/')}/{name}*.parquet"
