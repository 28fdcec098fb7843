"""Basketball jobs: cleaned box scores, grouping-set reports, streaks, lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import top_k
from tidemark.operators import analytics as an
from tidemark.operators.quality import require_unique_keys
from tidemark.sources.raw import read_table
from tidemark.sources.store import TableStore

BOX_KEY = ["game_id", "team_id", "player_id"]
TRACKED_SEASON = 2022
STRETCH_GAMES = 90


def _store(spark, source_dir, store):
    return store or TableStore.for_source(spark, source_dir)


def _dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    details = read_table(spark, source_dir, "game_details")
    return an.deduplicate(details, BOX_KEY, ["player_name"])


def _games(spark, source_dir):
    return read_table(spark, source_dir, "games")


def game_details_dedup(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store one box score per (game, team, player) and return the stored table."""
    store = _store(spark, source_dir, store)
    details = read_table(spark, source_dir, "game_details")
    stored = store.publish(_dedup(spark, source_dir), "game_details_dedup").select(details.columns)
    require_unique_keys(stored, BOX_KEY, "game_details_dedup")
    return stored


def game_details_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated box scores with game date, season and winner."""
    return an.enrich_box_scores(_dedup(spark, source_dir), _games(spark, source_dir))


def player_grouping_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games and points at season-player-team, player-team, season-player and team grain."""
    return an.player_grouping_sets(game_details_enriched(spark, source_dir))


def top_scorer_for_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most points by one player for one team over all seasons."""
    return top_k(an.player_grouping_sets(game_details_enriched(spark, source_dir), ["player_team"]),
                 [F.col("total_pts").desc(), F.col("player_id").asc(), F.col("team_id").asc()]).select(
        "player_id", "player_name", "team_id", "team_abbreviation", "total_pts")


def top_scorer_in_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most points by one player in one season."""
    return top_k(an.player_grouping_sets(game_details_enriched(spark, source_dir), ["season_player"]),
                 [F.col("total_pts").desc(), F.col("season").asc(), F.col("player_id").asc()]).select(
        "season", "player_id", "player_name", "total_pts")


def team_game_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per team and game with points and outcome."""
    return an.team_game_outcomes(_dedup(spark, source_dir), _games(spark, source_dir))


def team_grouping_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games played, won, lost and points at season-team, season and team grain."""
    return an.team_grouping_sets(team_game_outcomes(spark, source_dir))


def top_winning_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team with the most wins over all seasons."""
    return top_k(an.team_grouping_sets(team_game_outcomes(spark, source_dir), ["team"]),
                 [F.col("games_won").desc(), F.col("team_id").asc()]).select(
        "team_id", "team_abbreviation", "games_won")


def best_90_game_stretch(spark: SparkSession, source_dir: str, n: int = STRETCH_GAMES) -> DataFrame:
    """Most wins by any team over `n` consecutive games."""
    return an.best_rolling_window(team_game_outcomes(spark, source_dir), n)


def longest_scoring_streak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per player, the longest run of consecutive games above 10 points."""
    return an.longest_streak(game_details_enriched(spark, source_dir), 10)


def _activity(spark, source_dir):
    return an.season_activity(read_table(spark, source_dir, "game_details"), _games(spark, source_dir))


def _last_season(spark, source_dir) -> int:
    return _games(spark, source_dir).agg(F.max("season")).first()[0]


def player_state_backfill(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every player's lifecycle state per season, stored by season."""
    store = _store(spark, source_dir, store)
    last = _last_season(spark, source_dir)
    states = an.state_changes_backfill(_activity(spark, source_dir), last)
    store.overwrite_partitions(states, "player_state", ["current_season"])
    stored = store.read("player_state", an.PLAYER_STATE).where(F.col("current_season") <= last)
    require_unique_keys(stored, ["player_id", "current_season"], "player_state")
    return stored


def career_length_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated share of players who last longer than each number of seasons."""
    return an.career_survival(_activity(spark, source_dir), _last_season(spark, source_dir) or 0)


def team_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams of every season rated by whom they beat."""
    return an.team_strength(_games(spark, source_dir))


def player_state_tracking(spark: SparkSession, source_dir: str, season: int = TRACKED_SEASON,
                          store: TableStore | None = None, seed: bool = True) -> DataFrame:
    """Season step: last season's stored state plus this season's activity.

    Where no state of last season is stored, `seed` builds it from the box
    scores first; stored states stay as they are.
    """
    store = _store(spark, source_dir, store)
    activity = _activity(spark, source_dir)
    if seed and store.read_partition("player_state", "current_season", season - 1, an.PLAYER_STATE).isEmpty():
        store.overwrite_partition(an.state_snapshot(activity, season - 1), "player_state", "current_season", season - 1)
    prev = store.read_partition("player_state", "current_season", season - 1, an.PLAYER_STATE)
    step = an.state_changes(prev, activity, season)
    store.overwrite_partition(step, "player_state", "current_season", season)
    return store.read_partition("player_state", "current_season", season, an.PLAYER_STATE)


def teammate_pair_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every two teammates, their games together, how often the team won and their points."""
    details = _dedup(spark, source_dir)
    return an.teammate_pairs(details, an.team_game_outcomes(details, _games(spark, source_dir)))


# Reference SQL (DuckDB, raw tables as views).

_STAT_COLS = ("team_abbreviation", "team_city", "start_position", "comment", '"min"', "fgm", "fga",
              "fg3m", "ftm", "fta", "reb", "ast", "stl", "blk", "tov", "pf", "pts", "plus_minus")

_DEDUP_SQL = f"""
dd AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id
                                      ORDER BY player_name ASC NULLS LAST,
                                               {", ".join(c + " ASC NULLS LAST" for c in _STAT_COLS)}) AS rn
         FROM game_details) WHERE rn = 1)"""

GAME_DETAILS_DEDUP_SQL = f"WITH {_DEDUP_SQL} SELECT * FROM dd"

_ENRICHED_SQL = _DEDUP_SQL + """,
en AS (SELECT dd.game_id, g.game_date_est AS game_date, g.season, dd.team_id, dd.team_abbreviation,
              dd.player_id, coalesce(dd.player_name, 'unknown') AS player_name,
              coalesce(dd.pts, 0) AS pts,
              CASE g.home_team_wins WHEN 1 THEN g.home_team_id WHEN 0 THEN g.visitor_team_id END AS game_winner
       FROM dd JOIN games g ON g.game_id = dd.game_id)"""

GAME_DETAILS_ENRICHED_SQL = f"WITH {_ENRICHED_SQL} SELECT * FROM en"

_PLAYER_SETS_SQL = _ENRICHED_SQL + """,
ps AS (
  SELECT 'season_player_team' AS aggregation_level, season, player_id, min(player_name) AS player_name,
         team_id, min(team_abbreviation) AS team_abbreviation,
         count(DISTINCT game_id)::BIGINT AS num_games, sum(pts)::BIGINT AS total_pts
  FROM en GROUP BY season, player_id, team_id
  UNION ALL
  SELECT 'player_team', NULL, player_id, min(player_name), team_id, min(team_abbreviation),
         count(DISTINCT game_id), sum(pts) FROM en GROUP BY player_id, team_id
  UNION ALL
  SELECT 'season_player', season, player_id, min(player_name), NULL, NULL,
         count(DISTINCT game_id), sum(pts) FROM en GROUP BY season, player_id
  UNION ALL
  SELECT 'team', NULL, NULL, NULL, team_id, min(team_abbreviation),
         count(DISTINCT game_id), sum(pts) FROM en GROUP BY team_id)"""

PLAYER_GROUPING_SETS_SQL = f"WITH {_PLAYER_SETS_SQL} SELECT * FROM ps"

TOP_SCORER_FOR_TEAM_SQL = f"""WITH {_PLAYER_SETS_SQL}
SELECT player_id, player_name, team_id, team_abbreviation, total_pts FROM ps
WHERE aggregation_level = 'player_team' ORDER BY total_pts DESC, player_id, team_id LIMIT 1"""

TOP_SCORER_IN_SEASON_SQL = f"""WITH {_PLAYER_SETS_SQL}
SELECT season, player_id, player_name, total_pts FROM ps
WHERE aggregation_level = 'season_player' ORDER BY total_pts DESC, season, player_id LIMIT 1"""

_OUTCOMES_SQL = _DEDUP_SQL + """,
tg AS (SELECT dd.game_id, dd.team_id, min(dd.team_abbreviation) AS team_abbreviation,
              any_value(g.season) AS season, any_value(g.game_date_est) AS game_date,
              sum(coalesce(dd.pts, 0))::BIGINT AS team_pts,
              CASE WHEN any_value(g.home_team_wins) IS NULL THEN NULL
                   WHEN dd.team_id = any_value(g.home_team_id)
                        THEN CASE any_value(g.home_team_wins) WHEN 1 THEN 'won' WHEN 0 THEN 'lost' END
                   WHEN dd.team_id = any_value(g.visitor_team_id)
                        THEN CASE any_value(g.home_team_wins) WHEN 0 THEN 'won' WHEN 1 THEN 'lost' END
              END AS outcome
       FROM dd JOIN games g ON g.game_id = dd.game_id GROUP BY dd.game_id, dd.team_id)"""

TEAM_GAME_OUTCOMES_SQL = f"WITH {_OUTCOMES_SQL} SELECT * FROM tg"

_TEAM_SETS_SQL = _OUTCOMES_SQL + """,
ts AS (
  SELECT 'season_team' AS aggregation_level, season, team_id, min(team_abbreviation) AS team_abbreviation,
         count(*)::BIGINT AS games_played, count(*) FILTER (WHERE outcome = 'won')::BIGINT AS games_won,
         count(*) FILTER (WHERE outcome = 'lost')::BIGINT AS games_lost, sum(team_pts)::BIGINT AS total_pts
  FROM tg GROUP BY season, team_id
  UNION ALL
  SELECT 'season', season, NULL, NULL, count(*), count(*) FILTER (WHERE outcome = 'won'),
         count(*) FILTER (WHERE outcome = 'lost'), sum(team_pts) FROM tg GROUP BY season
  UNION ALL
  SELECT 'team', NULL, team_id, min(team_abbreviation), count(*), count(*) FILTER (WHERE outcome = 'won'),
         count(*) FILTER (WHERE outcome = 'lost'), sum(team_pts) FROM tg GROUP BY team_id)"""

TEAM_GROUPING_SETS_SQL = f"WITH {_TEAM_SETS_SQL} SELECT * FROM ts"

TOP_WINNING_TEAM_SQL = f"""WITH {_TEAM_SETS_SQL}
SELECT team_id, team_abbreviation, games_won FROM ts WHERE aggregation_level = 'team'
ORDER BY games_won DESC, team_id LIMIT 1"""

BEST_90_GAME_STRETCH_SQL = f"""WITH {_OUTCOMES_SQL},
w AS (SELECT team_id, team_abbreviation, game_date,
             row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS k,
             sum(CASE WHEN outcome = 'won' THEN 1 ELSE 0 END)
               OVER (PARTITION BY team_id ORDER BY game_date, game_id
                     ROWS BETWEEN {STRETCH_GAMES - 1} PRECEDING AND CURRENT ROW) AS wins,
             first_value(game_date) OVER (PARTITION BY team_id ORDER BY game_date, game_id
                     ROWS BETWEEN {STRETCH_GAMES - 1} PRECEDING AND CURRENT ROW) AS first_game_date
      FROM tg)
SELECT team_id, team_abbreviation, wins::BIGINT AS wins, first_game_date, game_date AS last_game_date
FROM w WHERE k >= {STRETCH_GAMES} ORDER BY wins DESC, team_id, k LIMIT 1"""

LONGEST_SCORING_STREAK_SQL = f"""WITH {_ENRICHED_SQL},
o AS (SELECT player_id, pts,
             row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id)
           - row_number() OVER (PARTITION BY player_id, pts > 10 ORDER BY game_date, game_id, team_id) AS grp
      FROM en),
r AS (SELECT player_id, count(*) AS len FROM o WHERE pts > 10 GROUP BY player_id, grp)
SELECT p.player_id, coalesce(min(en.player_name) FILTER (WHERE en.player_name <> 'unknown'), 'unknown')
       AS player_name, coalesce(max(r.len), 0)::INTEGER AS longest_streak
FROM (SELECT DISTINCT player_id FROM en) p JOIN en ON en.player_id = p.player_id
LEFT JOIN r ON r.player_id = p.player_id GROUP BY p.player_id"""

_STATE_SQL = """
act AS (SELECT DISTINCT d.player_id, g.season FROM game_details d JOIN games g ON g.game_id = d.game_id),
sp AS (SELECT player_id, min(season) AS first_season,
              unnest(generate_series(min(season), (SELECT max(season) FROM games))) AS current_season
       FROM act GROUP BY player_id),
st AS (SELECT sp.player_id, sp.current_season::INTEGER AS current_season,
              sp.first_season::INTEGER AS first_active_season,
              (SELECT max(a.season) FROM act a WHERE a.player_id = sp.player_id
                 AND a.season <= sp.current_season)::INTEGER AS last_active_season,
              EXISTS (SELECT 1 FROM act a WHERE a.player_id = sp.player_id
                 AND a.season = sp.current_season) AS is_active,
              (SELECT list(a.season::INTEGER ORDER BY a.season) FROM act a WHERE a.player_id = sp.player_id
                 AND a.season <= sp.current_season) AS seasons_active
       FROM sp),
lab AS (SELECT *, (current_season - last_active_season)::INTEGER AS years_since_last_season,
               CASE WHEN current_season = first_active_season THEN 'New'
                    WHEN lag(is_active) OVER w AND NOT is_active THEN 'Retired'
                    WHEN lag(is_active) OVER w AND is_active THEN 'Continued Playing'
                    WHEN NOT lag(is_active) OVER w AND is_active THEN 'Returned from Retirement'
                    ELSE 'Stayed Retired' END AS season_active_status
        FROM st WINDOW w AS (PARTITION BY player_id ORDER BY current_season))"""

PLAYER_STATE_BACKFILL_SQL = f"""WITH {_STATE_SQL}
SELECT player_id, current_season, first_active_season, last_active_season, is_active,
       years_since_last_season, season_active_status, seasons_active FROM lab"""

PLAYER_STATE_TRACKING_SQL = PLAYER_STATE_BACKFILL_SQL + f" WHERE current_season = {TRACKED_SEASON}"

TEAMMATE_PAIR_RESULTS_SQL = f"""WITH {_OUTCOMES_SQL},
pl AS (SELECT game_id, team_id, player_id, coalesce(pts, 0) AS pts FROM dd WHERE comment IS NULL)
SELECT team_id, a.player_id AS player_a, b.player_id AS player_b, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE outcome = 'won')::BIGINT AS wins, count(*) FILTER (WHERE outcome = 'lost')::BIGINT AS losses,
       CASE WHEN count(*) FILTER (WHERE outcome IN ('won', 'lost')) > 0
            THEN count(*) FILTER (WHERE outcome = 'won')::DOUBLE / count(*) FILTER (WHERE outcome IN ('won', 'lost'))
       END AS win_share, sum(a.pts + b.pts)::BIGINT AS points
FROM pl a JOIN pl b USING (game_id, team_id) JOIN tg USING (game_id, team_id)
WHERE a.player_id < b.player_id GROUP BY team_id, a.player_id, b.player_id"""

CAREER_LENGTH_SURVIVAL_SQL = """
WITH c AS (SELECT player_id, max(season) - min(season) + 1 AS seasons, max(season) < (SELECT max(season) FROM games) AS over
           FROM game_details JOIN games USING (game_id) GROUP BY player_id),
s AS (SELECT unnest(generate_series(1, max(seasons)))::INTEGER AS seasons FROM c),
r AS (SELECT s.seasons, count(*)::BIGINT AS at_risk, count(*) FILTER (c.seasons = s.seasons AND over)::BIGINT AS ended
      FROM s JOIN c ON c.seasons >= s.seasons GROUP BY s.seasons)
SELECT *, product(1 - ended / at_risk) OVER (ORDER BY seasons) AS survival FROM r"""
