"""Match telemetry: lookups, the match-player-medal join, summaries and leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.frames import lookup, top_k

JOINED_COLUMNS = ["match_id", "mapid", "map_name", "playlist_id", "completion_date", "player_gamertag",
                  "player_total_kills", "player_total_deaths", "medal_id", "medal_name", "medal_count"]


def matches_with_maps(matches: DataFrame, maps: DataFrame) -> DataFrame:
    """Matches with their map name; unknown or NULL maps keep the match with a NULL name."""
    names = lookup(maps.select("mapid", F.col("name").alias("map_name")))
    return matches.join(names, "mapid", "left").select(
        "match_id", "mapid", "map_name", "playlist_id", "is_team_game", "completion_date")


def medals_with_names(awards: DataFrame, medals: DataFrame) -> DataFrame:
    """Medal award rows with the medal's name and class; unknown medals keep NULLs."""
    names = lookup(medals.select("medal_id", F.col("name").alias("medal_name"), "classification"))
    return awards.join(names, "medal_id", "left").select(
        "match_id", "player_gamertag", "medal_id", F.col("count").alias("medal_count"),
        "medal_name", "classification")


def match_player_medals(enriched_matches: DataFrame, details: DataFrame, named_medals: DataFrame) -> DataFrame:
    """Matches joined to players, then left-joined to their medals (match-player-medal grain)."""
    players = details.select("match_id", "player_gamertag", "player_total_kills", "player_total_deaths")
    medals = named_medals.select("match_id", "player_gamertag", "medal_id", "medal_name", "medal_count")
    joined = enriched_matches.join(players, "match_id", "inner").join(
        medals, ["match_id", "player_gamertag"], "left")
    return joined.select(*JOINED_COLUMNS)


def player_match_summary(enriched_matches: DataFrame, details: DataFrame, awards: DataFrame) -> DataFrame:
    """One row per match and player: kills, deaths and total medals.

    Details and medals are each summed to the (match, player) grain before
    joining, so medal rows never multiply kills.
    """
    stats = details.groupBy("match_id", "player_gamertag").agg(
        F.sum("player_total_kills").cast("bigint").alias("kills"),
        F.sum("player_total_deaths").cast("bigint").alias("deaths"))
    medals = awards.groupBy("match_id", "player_gamertag").agg(
        F.sum("count").cast("bigint").alias("__medals"))
    per_player = stats.join(medals, ["match_id", "player_gamertag"], "left")
    m = enriched_matches.select("match_id", "mapid", "map_name", "playlist_id")
    return per_player.join(m, "match_id", "inner").select(
        "match_id", "player_gamertag", "mapid", "map_name", "playlist_id", "kills", "deaths",
        F.coalesce("__medals", F.lit(0)).cast("bigint").alias("total_medals"))


def top_avg_kills(summary: DataFrame) -> DataFrame:
    """Player with the highest mean kills over matches with known kills."""
    per_player = summary.groupBy("player_gamertag").agg(
        F.count("kills").alias("matches_played"), F.avg("kills").alias("avg_kills"))
    return top_k(per_player, [F.col("avg_kills").desc_nulls_last(), F.col("player_gamertag").asc()])


def most_played(summary: DataFrame, keys: list[str], unit: str = "matches") -> DataFrame:
    """Group with the most distinct matches; ties to the smallest first key, NULL last.

    unit="rows" counts player-match rows instead, an older formulation.
    """
    measure = F.count(F.lit(1)) if unit == "rows" else F.count_distinct("match_id")
    counts = summary.groupBy(*keys).agg(measure.alias("matches_played"))
    return top_k(counts, [F.col("matches_played").desc(), F.col(keys[0]).asc_nulls_last()])


def player_medal_summary(joined: DataFrame) -> DataFrame:
    """Medals per match, player and medal name (medals sharing a name are added)."""
    rows = joined.where(F.col("medal_name").isNotNull())
    return rows.groupBy("match_id", "player_gamertag", "mapid", "map_name", "medal_name").agg(
        F.sum("medal_count").cast("bigint").alias("medal_count"))


def top_map_for_medal(medal_summary: DataFrame, medal: str, unit: str = "medals") -> DataFrame:
    """Map with the most awards of one medal name; empty if never earned.

    unit="rows" counts summary rows instead of summing medal counts, an
    older formulation.
    """
    rows = medal_summary.where(F.col("medal_name") == medal)
    measure = F.count(F.lit(1)) if unit == "rows" else F.sum("medal_count")
    per_map = rows.groupBy("mapid", "map_name").agg(measure.cast("bigint").alias("total_medals"))
    return top_k(per_map, [F.col("total_medals").desc(), F.col("mapid").asc_nulls_last()])


def medal_leaders(named_medals: DataFrame) -> DataFrame:
    """Per medal name, the player who earned it most, with that total and the player count.

    The leader is picked by an aggregate (min_by over (-total, gamertag)),
    which combines map-side, instead of a window over all players of a medal.
    """
    per_player = named_medals.where(F.col("medal_name").isNotNull()).groupBy(
        "medal_name", "player_gamertag").agg(F.sum("medal_count").cast("bigint").alias("total"))
    return per_player.groupBy("medal_name").agg(
        F.min_by("player_gamertag", F.struct((-F.col("total")).alias("t"), F.col("player_gamertag")))
         .alias("player_gamertag"),
        F.max("total").alias("total"),
        F.count(F.lit(1)).alias("players"))
