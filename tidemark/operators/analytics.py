"""Analytical patterns over box scores: dedup, grouping sets, streaks, states."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType)

from tidemark.functions.frames import labeled_grouping_sets, ordered_index, top_k

PLAYER_STATE = StructType([
    StructField("player_id", LongType()),
    StructField("current_season", IntegerType()),
    StructField("first_active_season", IntegerType()),
    StructField("last_active_season", IntegerType()),
    StructField("is_active", BooleanType()),
    StructField("years_since_last_season", IntegerType()),
    StructField("season_active_status", StringType()),
    StructField("seasons_active", ArrayType(IntegerType())),
])

# Lifecycle labels, by (active last season, active this season).
NEW = "New"
RETIRED = "Retired"
CONTINUED = "Continued Playing"
RETURNED = "Returned from Retirement"
STAYED_RETIRED = "Stayed Retired"


def deduplicate(df: DataFrame, keys: list[str], first_by: list[str]) -> DataFrame:
    """One row per key: the first under `first_by`, then every other column in
    table order, all ascending with NULLs last. No helper column is kept.

    `row_number() == 1` lets Spark insert a per-partition group limit before
    the shuffle, so a key with many copies ships one row per input partition.
    """
    rest = [c for c in df.columns if c not in first_by]
    order = [F.col(c).asc_nulls_last() for c in [*first_by, *rest]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def enrich_box_scores(details: DataFrame, games: DataFrame) -> DataFrame:
    """Box scores with game date, season and winner; NULL name and points defaulted."""
    g = games.select("game_id", F.col("game_date_est").alias("game_date"), "season",
                     "home_team_id", "visitor_team_id", "home_team_wins")
    j = details.join(g, "game_id", "inner")
    winner = (F.when(F.col("home_team_wins") == 1, F.col("home_team_id"))
               .when(F.col("home_team_wins") == 0, F.col("visitor_team_id")))
    return j.select("game_id", "game_date", "season", "team_id", "team_abbreviation", "player_id",
                    F.coalesce("player_name", F.lit("unknown")).alias("player_name"),
                    F.coalesce("pts", F.lit(0)).alias("pts"),
                    winner.alias("game_winner"))


def team_game_outcomes(details: DataFrame, games: DataFrame) -> DataFrame:
    """One row per team and game: summed points and 'won' / 'lost' / NULL.

    Box scores are summed per (game, team) before the join, so the join sees
    two rows per game instead of every player.
    """
    per_team = details.groupBy("game_id", "team_id").agg(
        F.sum(F.coalesce("pts", F.lit(0))).cast("bigint").alias("team_pts"),
        F.min("team_abbreviation").alias("team_abbreviation"))
    g = games.select("game_id", "season", F.col("game_date_est").alias("game_date"),
                     "home_team_id", "visitor_team_id", "home_team_wins")
    j = per_team.join(g, "game_id", "inner")
    home = F.col("team_id") == F.col("home_team_id")
    away = F.col("team_id") == F.col("visitor_team_id")
    hw = F.col("home_team_wins")
    outcome = (F.when(hw.isNull(), F.lit(None).cast("string"))
                .when(home & (hw == 1), "won").when(home & (hw == 0), "lost")
                .when(away & (hw == 0), "won").when(away & (hw == 1), "lost"))
    return j.select("game_id", "team_id", "team_abbreviation", "season", "game_date", "team_pts",
                    outcome.alias("outcome"))


PLAYER_LEVELS = {
    "season_player_team": ["season", "player_id", "team_id"],
    "player_team": ["player_id", "team_id"],
    "season_player": ["season", "player_id"],
    "team": ["team_id"],
}

TEAM_LEVELS = {
    "season_team": ["season", "team_id"],
    "season": ["season"],
    "team": ["team_id"],
}


def player_grouping_sets(enriched: DataFrame, levels: Iterable[str] = PLAYER_LEVELS) -> DataFrame:
    """Distinct games and total points at the labeled grains `levels` in one pass."""
    out = labeled_grouping_sets(
        enriched, {level: PLAYER_LEVELS[level] for level in levels}, ["season", "player_id", "team_id"],
        [F.count_distinct("game_id").alias("num_games"),
         F.sum("pts").cast("bigint").alias("total_pts"),
         F.min("player_name").alias("__name"), F.min("team_abbreviation").alias("__abbr")])
    return out.select(
        "aggregation_level", "season", "player_id",
        F.when(F.col("player_id").isNotNull(), F.col("__name")).alias("player_name"),
        "team_id",
        F.when(F.col("team_id").isNotNull(), F.col("__abbr")).alias("team_abbreviation"),
        "num_games", "total_pts")


def team_grouping_sets(outcomes: DataFrame, levels: Iterable[str] = TEAM_LEVELS) -> DataFrame:
    """Games played, won, lost and points at the labeled grains `levels` in one pass."""
    out = labeled_grouping_sets(
        outcomes, {level: TEAM_LEVELS[level] for level in levels}, ["season", "team_id"],
        [F.count(F.lit(1)).alias("games_played"),
         F.count_if(F.col("outcome") == "won").alias("games_won"),
         F.count_if(F.col("outcome") == "lost").alias("games_lost"),
         F.sum("team_pts").cast("bigint").alias("total_pts"),
         F.min("team_abbreviation").alias("__abbr")])
    return out.select(
        "aggregation_level", "season", "team_id",
        F.when(F.col("team_id").isNotNull(), F.col("__abbr")).alias("team_abbreviation"),
        "games_played", "games_won", "games_lost", "total_pts")


def best_rolling_window(outcomes: DataFrame, n: int = 90, min_rows: int | None = None) -> DataFrame:
    """Stretch of `n` consecutive team games with the most wins.

    Each team's games get a position and a running win count (computed in
    yearly chunks, see `ordered_index`); the stretch ending at position k
    starts at k - n + 1, so one equi-join on (team, position) gives every
    stretch's wins without a per-team sliding window.
    Ties: smallest team_id, then earliest last game. `min_rows` (default n)
    is the first position a stretch may end at; n + 1 skips the first
    complete stretch, as an older formulation did.
    """
    indexed = ordered_index(outcomes, ["team_id"], ["game_date", "game_id"],
                            F.year("game_date"), {"wins": F.col("outcome") == "won"})
    ends = indexed.where(F.col("idx") >= (min_rows or n)).select(
        "team_id", "team_abbreviation", F.col("idx").alias("end_idx"),
        F.col("game_date").alias("last_game_date"), F.col("wins").alias("end_wins"),
        (F.col("idx") - (n - 1)).alias("start_idx"))
    starts = indexed.select(
        "team_id", F.col("idx").alias("start_idx"), F.col("game_date").alias("first_game_date"),
        (F.col("wins") - (F.col("outcome") == "won").cast("long")).alias("before_wins"))
    stretches = ends.join(starts, ["team_id", "start_idx"], "inner").withColumn(
        "wins", (F.col("end_wins") - F.col("before_wins")).cast("bigint"))
    best = top_k(stretches, [F.col("wins").desc(), F.col("team_id").asc(), F.col("end_idx").asc()])
    return best.select("team_id", "team_abbreviation", "wins", "first_game_date", "last_game_date")


def longest_streak(enriched: DataFrame, threshold: int = 10, only_true: bool = True) -> DataFrame:
    """Longest run of consecutive games with pts above `threshold`, per player.

    Rows are ordered by (game_date, game_id, team_id). A qualifying row's
    position minus the number of qualifying rows so far is constant along a
    run, so runs are plain groups. Players without a qualifying game get 0.
    With only_true=False, runs of non-qualifying games count too (the
    longest run of equal outcomes), an older formulation.
    """
    hit = F.col("pts") > threshold
    indexed = ordered_index(enriched, ["player_id"], ["game_date", "game_id", "team_id"],
                            F.year("game_date"), {"hits": hit, "misses": ~hit})
    same = F.when(hit, F.col("hits")).otherwise(F.col("misses"))
    rows = indexed.where(hit) if only_true else indexed
    runs = (rows
            .groupBy("player_id", hit.alias("__hit"), (F.col("idx") - same).alias("run"))
            .agg(F.count(F.lit(1)).alias("length"))
            .groupBy("player_id").agg(F.max("length").alias("longest")))
    names = enriched.groupBy("player_id").agg(
        F.coalesce(F.min(F.when(F.col("player_name") != "unknown", F.col("player_name"))),
                   F.lit("unknown")).alias("player_name"))
    return names.join(runs, "player_id", "left").select(
        "player_id", "player_name", F.coalesce("longest", F.lit(0)).cast("int").alias("longest_streak"))


def season_activity(details: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct (player_id, season) pairs with any box score in a game of the season."""
    return details.select("game_id", "player_id").join(
        games.select("game_id", "season"), "game_id", "inner").select("player_id", "season").distinct()


LABELS = {"new": NEW, "retired": RETIRED, "continued": CONTINUED, "returned": RETURNED,
          "stayed_retired": STAYED_RETIRED}


def _status(prev_active: Column, active: Column, first: Column, labels: dict[str, str] | None = None) -> Column:
    lab = {**LABELS, **(labels or {})}
    return (F.when(first, lab["new"])
             .when(prev_active & ~active, lab["retired"])
             .when(prev_active & active, lab["continued"])
             .when(~prev_active & active, lab["returned"])
             .otherwise(lab["stayed_retired"]))


def state_changes_backfill(activity: DataFrame, last_season: int,
                           labels: dict[str, str] | None = None) -> DataFrame:
    """Lifecycle state of every player for every season through `last_season`.

    A per-player spine from the first active season is joined to activity;
    running aggregates over the player's seasons (one row per season, never
    raw box scores) give the state.
    """
    act = activity.where(F.col("season") <= last_season)
    spine = (act.groupBy("player_id").agg(F.min("season").alias("first"))
             .select("player_id", "first",
                     F.explode(F.sequence("first", F.lit(last_season))).alias("current_season")))
    rows = spine.join(act.select("player_id", F.col("season").alias("current_season"),
                                 F.lit(True).alias("active")),
                      ["player_id", "current_season"], "left")
    w = Window.partitionBy("player_id").orderBy("current_season")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.coalesce(F.col("active"), F.lit(False))
    rows = rows.withColumn("is_active", active)
    last_active = F.max(F.when(F.col("is_active"), F.col("current_season"))).over(running)
    prev = F.lag("is_active").over(w)
    return rows.select(
        "player_id",
        F.col("current_season").cast("int"),
        F.col("first").cast("int").alias("first_active_season"),
        last_active.cast("int").alias("last_active_season"),
        "is_active",
        (F.col("current_season") - last_active).cast("int").alias("years_since_last_season"),
        _status(prev, F.col("is_active"), prev.isNull(), labels).alias("season_active_status"),
        F.collect_list(F.when(F.col("is_active"), F.col("current_season").cast("int")))
         .over(running).alias("seasons_active"))


def state_snapshot(activity: DataFrame, season: int, labels: dict[str, str] | None = None) -> DataFrame:
    """Lifecycle rows of one season straight from activity, in one aggregation.

    Equal to the `season` rows of `state_changes_backfill`; used to seed a
    seasonal run without computing every earlier season.
    """
    per_player = activity.where(F.col("season") <= season).groupBy("player_id").agg(
        F.sort_array(F.collect_set(F.col("season").cast("int"))).alias("seasons_active"))
    seasons = F.col("seasons_active")
    first = F.element_at(seasons, 1)
    last = F.array_max(seasons)
    active = F.array_contains(seasons, season)
    before = F.array_contains(seasons, season - 1)
    return per_player.select(
        "player_id", F.lit(season).cast("int").alias("current_season"),
        first.alias("first_active_season"), last.alias("last_active_season"),
        active.alias("is_active"), (F.lit(season) - last).cast("int").alias("years_since_last_season"),
        _status(before, active, first == season, labels).alias("season_active_status"), "seasons_active")


def state_changes(prev: DataFrame, activity: DataFrame, season: int,
                  labels: dict[str, str] | None = None) -> DataFrame:
    """This season's lifecycle rows from last season's state and this season's activity."""
    today = activity.where(F.col("season") == season).select("player_id", F.lit(True).alias("active"))
    p = prev.select("player_id",
                    F.col("first_active_season").alias("p_first"),
                    F.col("last_active_season").alias("p_last"),
                    F.col("is_active").alias("p_active"),
                    F.col("seasons_active").alias("p_seasons"))
    j = p.join(today, "player_id", "full")
    active = F.coalesce(F.col("active"), F.lit(False))
    known = F.col("p_first").isNotNull()
    last = F.when(active, F.lit(season)).otherwise(F.col("p_last"))
    seasons = F.when(active, F.concat(F.coalesce("p_seasons", F.array().cast("array<int>")),
                                      F.array(F.lit(season).cast("int"))))\
               .otherwise(F.col("p_seasons"))
    return j.select(
        "player_id",
        F.lit(season).cast("int").alias("current_season"),
        F.when(known, F.col("p_first")).otherwise(F.lit(season)).cast("int").alias("first_active_season"),
        last.cast("int").alias("last_active_season"),
        active.alias("is_active"),
        (F.lit(season) - last).cast("int").alias("years_since_last_season"),
        _status(F.col("p_active"), active, ~known, labels).alias("season_active_status"),
        seasons.cast("array<int>").alias("seasons_active"))


def teammate_pairs(details: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per team and pair of players: games played together, wins, losses and their points.

    `details` has one row per player, team and game; a comment gives the
    reason why the player did not play. `outcomes` has one row per team and
    game. Pairs are formed within one team's roster of one game only.
    """
    played = details.where(F.col("comment").isNull()).select(
        "game_id", "team_id", "player_id", F.coalesce("pts", F.lit(0)).alias("pts"))
    a = played.withColumnsRenamed({"player_id": "player_a", "pts": "pts_a"})
    b = played.withColumnsRenamed({"player_id": "player_b", "pts": "pts_b"})
    together = (a.join(b, ["game_id", "team_id"]).where("player_a < player_b")
                .join(outcomes.select("game_id", "team_id", "outcome"), ["game_id", "team_id"]))
    pairs = together.groupBy("team_id", "player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("outcome") == "won").alias("wins"),
        F.count_if(F.col("outcome") == "lost").alias("losses"),
        F.sum(F.col("pts_a") + F.col("pts_b")).cast("bigint").alias("points"))
    decided = F.col("wins") + F.col("losses")
    return pairs.select("team_id", "player_a", "player_b", "games", "wins", "losses",
                        F.when(decided > 0, F.col("wins") / decided).alias("win_share"), "points")


def career_survival(activity: DataFrame, last_season: int) -> DataFrame:
    """Share of players whose career lasts longer than 1, 2, ... seasons.

    `activity` has one row per player_id and season. A player still active in
    `last_season` counts among those who have lasted so long, but not as
    ended: how long such a career will last is not known yet.
    """
    careers = activity.groupBy("player_id").agg(
        (F.max("season") - F.min("season") + 1).alias("seasons"), (F.max("season") < last_season).alias("over"))
    lengths = careers.groupBy("seasons").agg(F.count("*").alias("careers"), F.count_if("over").alias("ended"))
    # One row per possible length, so one task orders them all.
    every = lengths.agg(F.max("seasons").alias("longest")).select(F.explode(F.expr("sequence(1, longest)")).alias("seasons"))
    by_length = Window.orderBy("seasons")
    table = every.join(lengths, "seasons", "left").select(
        "seasons", F.coalesce("ended", F.lit(0)).alias("ended"),
        F.sum("careers").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("at_risk"))
    return table.select(F.col("seasons").cast("int"), "at_risk", "ended", F.product(
        1 - F.col("ended") / F.col("at_risk")).over(by_length).alias("survival"))


def fitted_strengths(first: np.ndarray, second: np.ndarray, games: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Most likely strengths of teams that met in pairs: team first[i] met second[i] in games[i] games.

    `wins` are the wins of every team. Team a beats team b with chance
    a / (a + b). Each team also has a win and a loss against a team of
    strength 1, so that unbeaten teams stay finite. Newton's method on the
    logarithms; a step that makes the results less likely is halved.
    """
    teams = len(wins)

    def likelihood(level: np.ndarray) -> float:
        lost = np.logaddexp(level[first], level[second])
        return (wins + 1) @ level - games @ lost - 2 * np.logaddexp(level, 0).sum()

    level, step = np.zeros(teams), np.ones(teams)
    while np.abs(step).max(initial=0) > 1e-9:
        ahead = 1 / (1 + np.exp(level[second] - level[first]))
        even = 1 / (1 + np.exp(-level))
        expected = 2 * even + np.bincount(first, games * ahead, teams) + np.bincount(second, games * (1 - ahead), teams)
        spread = np.zeros((teams, teams))
        np.add.at(spread, (first, second), games * ahead * (1 - ahead))
        spread += spread.T
        step = np.linalg.solve(np.diag(spread.sum(axis=1) + 2 * even * (1 - even)) - spread, wins + 1 - expected)
        known = likelihood(level)
        while likelihood(level + step) < known - 1e-9 * abs(known):
            step /= 2
        level = level + step
    return np.exp(level)


def team_strength(games: DataFrame) -> DataFrame:
    """Games, wins and strength of every team and season, by whom it beat.

    Games are first counted by season and pair of teams. A season's pairs are
    fitted together, in one task per season.
    """
    played = games.where("home_team_wins IN (0, 1) AND home_team_id <> visitor_team_id")
    home_first = F.col("home_team_id") < F.col("visitor_team_id")
    first_won = home_first == (F.col("home_team_wins") == 1)
    pairs = played.groupBy("season", F.least("home_team_id", "visitor_team_id").alias("first"),
                           F.greatest("home_team_id", "visitor_team_id").alias("second")).agg(
        F.count("*").alias("games"), F.count_if(first_won).alias("first_wins"))

    def fit(rows: pa.Table) -> pa.Table:
        first, second, played, won = (rows.column(c).to_numpy() for c in ("first", "second", "games", "first_wins"))
        teams, place = np.unique(np.concatenate((first, second)), return_inverse=True)
        a, b = place[:len(first)], place[len(first):]
        total = np.bincount(a, played, len(teams)) + np.bincount(b, played, len(teams))
        wins = np.bincount(a, won, len(teams)) + np.bincount(b, played - won, len(teams))
        return pa.table({"season": pa.array([rows.column("season")[0].as_py()] * len(teams), pa.int32()),
                         "team_id": teams, "games": total.astype(np.int64), "wins": wins.astype(np.int64),
                         "strength": fitted_strengths(a, b, played, wins)})

    return pairs.groupBy("season").applyInArrow(
        fit, "season int, team_id bigint, games bigint, wins bigint, strength double")
