"""Match telemetry jobs: lookups, the bucketed match pipeline, leaders, layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import union_all
from tidemark.operators import matches as mt
from tidemark.sources.files import file_stats, session_settings, write_bucketed
from tidemark.sources.raw import read_table, table_path
from tidemark.sources.store import TableStore

BUCKETS = 16
TASK_BYTES = 256 << 20  # of raw data that one task writes
KILLING_SPREE = "Killing Spree"

# Sort layouts compared by match_layout_sizes: name -> sort columns; each is
# hash-partitioned on its first column.
LAYOUTS = {
    "by_match": ["match_id", "playlist_id"],
    "by_map": ["mapid", "match_id"],
    "by_playlist": ["playlist_id", "match_id"],
}


def _t(spark, source_dir, name):
    return read_table(spark, source_dir, name)


def _store(spark, source_dir, store):
    return store or TableStore.for_source(spark, source_dir)


def _enriched(spark, source_dir):
    return mt.matches_with_maps(_t(spark, source_dir, "matches"), _t(spark, source_dir, "maps"))


def _named(spark, source_dir):
    return mt.medals_with_names(_t(spark, source_dir, "medals_matches_players"), _t(spark, source_dir, "medals"))


def matches_with_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches with their map name from the map lookup."""
    return _enriched(spark, source_dir)


def medals_with_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medal awards with medal name and class from the medal lookup."""
    return _named(spark, source_dir)


def _joined(spark, source_dir):
    return mt.match_player_medals(_enriched(spark, source_dir), _t(spark, source_dir, "match_details"),
                                  _named(spark, source_dir))


def match_bucketed_join(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                        buckets: int = BUCKETS, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The match job: broadcast lookups, three bucketed tables, shuffle-free joins.

    Automatic broadcast is off for the job so only the proven-small lookups
    are broadcast. The enriched matches, the player details and the named
    medals are written bucketed and sorted by match_id; joining them (the
    second join also on the gamertag) then needs no exchange. The result is
    stored as a table and returned read back. A bucket is written by one task
    for every `task_bytes` of its raw table.
    """
    def files(table: str) -> int:
        size = file_stats(spark, table_path(source_dir, table)).first()["bytes"]
        return 1 + size // (buckets * task_bytes)

    store = _store(spark, source_dir, store)
    names = {t: store.catalog_name(t) for t in ("matches_bucketed", "match_details_bucketed",
                                                  "medals_bucketed", "match_player_medals")}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.sources.bucketing.enabled": "true",
                "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    with session_settings(spark, settings):
        write_bucketed(_enriched(spark, source_dir), names["matches_bucketed"], "match_id", buckets,
                       store.path("matches_bucketed"), files("matches"))
        write_bucketed(_t(spark, source_dir, "match_details"), names["match_details_bucketed"], "match_id",
                       buckets, store.path("match_details_bucketed"), files("match_details"))
        write_bucketed(_named(spark, source_dir), names["medals_bucketed"], "match_id", buckets,
                       store.path("medals_bucketed"), files("medals_matches_players"))
        joined = bucketed_join_plan(spark, store)
        joined.write.mode("overwrite").option("path", store.path("match_player_medals")).saveAsTable(
            names["match_player_medals"])
    return spark.read.parquet(store.path("match_player_medals")).select(*mt.JOINED_COLUMNS)


def bucketed_join_plan(spark: SparkSession, store: TableStore) -> DataFrame:
    """The join of the three bucketed tables (plan only; run under the job's settings)."""
    return mt.match_player_medals(spark.table(store.catalog_name("matches_bucketed")),
                                  spark.table(store.catalog_name("match_details_bucketed")),
                                  spark.table(store.catalog_name("medals_bucketed")))


def _summary(spark, source_dir):
    return mt.player_match_summary(_enriched(spark, source_dir), _t(spark, source_dir, "match_details"),
                                   _t(spark, source_dir, "medals_matches_players"))


def player_match_summary(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """One row per match and player with kills, deaths and total medals, stored as a table."""
    store = _store(spark, source_dir, store)
    return store.publish(_summary(spark, source_dir), "player_match_summary")


def top_avg_kills_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player with the highest average kills per match."""
    return mt.top_avg_kills(_summary(spark, source_dir))


def top_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Playlist played in the most matches."""
    return mt.most_played(_summary(spark, source_dir), ["playlist_id"])


def top_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map played in the most matches."""
    return mt.most_played(_summary(spark, source_dir), ["mapid", "map_name"]).select(
        "mapid", "map_name", "matches_played")


def player_medal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medals per match, player and medal name."""
    return mt.player_medal_summary(_joined(spark, source_dir))


def top_map_for_killing_spree(spark: SparkSession, source_dir: str, medal: str = KILLING_SPREE) -> DataFrame:
    """Map on which players earned the most of one medal (Killing Spree by default)."""
    return mt.top_map_for_medal(mt.player_medal_summary(_joined(spark, source_dir)), medal)


def medal_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every medal name, the player who earned it most often."""
    return mt.medal_leaders(_named(spark, source_dir))


def match_layout_sizes(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                       partitions: int = BUCKETS) -> DataFrame:
    """Write the match summary under each sort layout; report files and bytes.

    Sorting similar values together lets Parquet's dictionary and run-length
    encodings work, so the same rows can take noticeably different space.
    Tasks hold ranges of all sort columns, so that a popular playlist or map
    is spread over several of them.
    """
    store = _store(spark, source_dir, store)
    summary = player_match_summary(spark, source_dir, store)
    reports = []
    for name, cols in LAYOUTS.items():
        path = store.path(f"match_layouts/{name}")
        (summary.repartitionByRange(partitions, *cols).sortWithinPartitions(*cols)
         .write.mode("overwrite").parquet(path))
        reports.append(file_stats(spark, path).select(
            F.lit(name).alias("layout"), F.lit(cols[0]).alias("partitioned_by"),
            F.lit(", ".join(cols)).alias("sort_columns"), "files", "bytes"))
    return union_all(reports)


# Reference SQL (DuckDB, raw tables as views).

_M_SQL = """
mm AS (SELECT m.match_id, m.mapid, p.name AS map_name, m.playlist_id, m.is_team_game, m.completion_date
       FROM matches m LEFT JOIN maps p ON p.mapid = m.mapid),
mn AS (SELECT a.match_id, a.player_gamertag, a.medal_id, a.count AS medal_count, d.name AS medal_name,
              d.classification
       FROM medals_matches_players a LEFT JOIN medals d ON d.medal_id = a.medal_id),
jn AS (SELECT mm.match_id, mm.mapid, mm.map_name, mm.playlist_id, mm.completion_date, md.player_gamertag,
              md.player_total_kills, md.player_total_deaths, mn.medal_id, mn.medal_name, mn.medal_count
       FROM mm JOIN match_details md ON md.match_id = mm.match_id
       LEFT JOIN mn ON mn.match_id = md.match_id AND mn.player_gamertag = md.player_gamertag),
pms AS (SELECT s.match_id, s.player_gamertag, mm.mapid, mm.map_name, mm.playlist_id, s.kills, s.deaths,
               coalesce((SELECT sum(a.count) FROM medals_matches_players a WHERE a.match_id = s.match_id
                           AND a.player_gamertag = s.player_gamertag), 0)::BIGINT AS total_medals
        FROM (SELECT match_id, player_gamertag, sum(player_total_kills)::BIGINT AS kills,
                     sum(player_total_deaths)::BIGINT AS deaths
              FROM match_details GROUP BY match_id, player_gamertag) s
        JOIN mm ON mm.match_id = s.match_id),
pmd AS (SELECT match_id, player_gamertag, mapid, map_name, medal_name, sum(medal_count)::BIGINT AS medal_count
        FROM jn WHERE medal_name IS NOT NULL GROUP BY ALL)"""

MATCHES_WITH_MAPS_SQL = f"WITH {_M_SQL} SELECT * FROM mm"
MEDALS_WITH_NAMES_SQL = f"WITH {_M_SQL} SELECT * FROM mn"
MATCH_BUCKETED_JOIN_SQL = f"WITH {_M_SQL} SELECT * FROM jn"
PLAYER_MATCH_SUMMARY_SQL = f"WITH {_M_SQL} SELECT * FROM pms"
PLAYER_MEDAL_SUMMARY_SQL = f"WITH {_M_SQL} SELECT * FROM pmd"

TOP_AVG_KILLS_PLAYER_SQL = f"""WITH {_M_SQL}
SELECT player_gamertag, count(kills)::BIGINT AS matches_played, avg(kills) AS avg_kills FROM pms
GROUP BY player_gamertag ORDER BY avg_kills DESC NULLS LAST, player_gamertag LIMIT 1"""

TOP_PLAYLIST_SQL = f"""WITH {_M_SQL}
SELECT playlist_id, count(DISTINCT match_id)::BIGINT AS matches_played FROM pms
GROUP BY playlist_id ORDER BY matches_played DESC, playlist_id LIMIT 1"""

TOP_MAP_SQL = f"""WITH {_M_SQL}
SELECT mapid, map_name, count(DISTINCT match_id)::BIGINT AS matches_played FROM pms
GROUP BY mapid, map_name ORDER BY matches_played DESC, mapid NULLS LAST LIMIT 1"""

TOP_MAP_FOR_KILLING_SPREE_SQL = f"""WITH {_M_SQL}
SELECT mapid, map_name, sum(medal_count)::BIGINT AS total_medals FROM pmd WHERE medal_name = '{KILLING_SPREE}'
GROUP BY mapid, map_name ORDER BY total_medals DESC, mapid NULLS LAST LIMIT 1"""

MEDAL_LEADERS_SQL = f"""WITH {_M_SQL},
pp AS (SELECT medal_name, player_gamertag, sum(medal_count)::BIGINT AS total FROM mn
       WHERE medal_name IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY medal_name ORDER BY total DESC, player_gamertag) AS r,
              count(*) OVER (PARTITION BY medal_name) AS players FROM pp)
SELECT medal_name, player_gamertag, total, players::BIGINT AS players FROM rk WHERE r = 1"""
