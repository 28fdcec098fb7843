"""Box-score patterns: stretches, streaks, lifecycle states."""

import datetime as dt

from pyspark.sql import functions as F

from tests import support
from tidemark.operators import analytics as an


def test_first_complete_window_counts(spark):
    rows = [(i, 1, "T", 2020, dt.date(2020, 1, i), 100, o) for i, o in
            enumerate(["won", "won", "won", "lost"], start=1)]
    outcomes = spark.createDataFrame(rows, "game_id bigint, team_id bigint, team_abbreviation string, "
                                           "season int, game_date date, team_pts bigint, outcome string")
    best = an.best_rolling_window(outcomes, 3).first()
    assert best["wins"] == 3 and best["first_game_date"] == dt.date(2020, 1, 1)


def test_stretch_across_years_uses_chunk_offsets(spark):
    rows = []
    for i in range(12):
        d = dt.date(2019, 12, 25) + dt.timedelta(days=i)
        rows.append((i, 7, "T", 2019, d, 1, "won" if i % 3 else "lost"))
    outcomes = spark.createDataFrame(rows, "game_id bigint, team_id bigint, team_abbreviation string, "
                                           "season int, game_date date, team_pts bigint, outcome string")
    best = an.best_rolling_window(outcomes, 5).first()
    flags = [i % 3 != 0 for i in range(12)]
    want = max(sum(flags[k - 4:k + 1]) for k in range(4, 12))
    assert best["wins"] == want


def test_streak_counts_only_scoring_runs(spark):
    pts = [11, 12, 10, None, 4]
    rows = [(i, dt.date(2020, 1, 1 + i), 2020, 1, "T", 9, "P", p if p is not None else 0, None)
            for i, p in enumerate(pts)]
    enriched = spark.createDataFrame(rows, "game_id bigint, game_date date, season int, team_id bigint, "
                                           "team_abbreviation string, player_id bigint, player_name string, "
                                           "pts int, game_winner bigint")
    assert an.longest_streak(enriched, 10).first()["longest_streak"] == 2
    none = enriched.withColumn("pts", F.lit(3))
    assert an.longest_streak(none, 10).first()["longest_streak"] == 0


def test_lifecycle_labels(spark):
    activity = spark.createDataFrame([(1, s) for s in (2000, 2001, 2004)], "player_id bigint, season int")
    out = an.state_changes_backfill(activity, 2004).orderBy("current_season").collect()
    assert [r["season_active_status"] for r in out] == [
        "New", "Continued Playing", "Retired", "Stayed Retired", "Returned from Retirement"]
    assert out[3]["years_since_last_season"] == 2 and out[4]["seasons_active"] == [2000, 2001, 2004]


def test_state_fold_equals_backfill(spark):
    activity = spark.createDataFrame([(1, 2000), (1, 2002), (2, 2001), (2, 2002), (3, 2003)],
                                     "player_id bigint, season int")
    back = an.state_changes_backfill(activity, 2003)
    state = spark.createDataFrame([], an.PLAYER_STATE)
    for season in range(2000, 2004):
        step = an.state_changes(state, activity, season).select(*an.PLAYER_STATE.fieldNames())
        state = spark.createDataFrame(step.collect(), an.PLAYER_STATE)
        want = support.rows_of_spark(back.where(F.col("current_season") == season))
        assert sorted(support.rows_of_spark(state), key=str) == sorted(want, key=str)
        snap = an.state_snapshot(activity, season).select(*an.PLAYER_STATE.fieldNames())
        assert sorted(support.rows_of_spark(snap), key=str) == sorted(want, key=str)


def test_dedup_prefers_name_then_columns_nulls_last(spark):
    df = spark.createDataFrame([(1, 1, 1, None, 5), (1, 1, 1, "b", 3), (1, 1, 1, "a", None), (1, 1, 1, "a", 2)],
                               "game_id bigint, team_id bigint, player_id bigint, player_name string, pts int")
    r = an.deduplicate(df, ["game_id", "team_id", "player_id"], ["player_name"]).collect()
    assert [tuple(x) for x in r] == [(1, 1, 1, "a", 2)]


def test_older_formulations_are_available(spark):
    rows = [(i, 1, "T", 2020, dt.date(2020, 1, i), 100, o) for i, o in
            enumerate(["won", "won", "won", "lost"], start=1)]
    outcomes = spark.createDataFrame(rows, "game_id bigint, team_id bigint, team_abbreviation string, "
                                           "season int, game_date date, team_pts bigint, outcome string")
    assert an.best_rolling_window(outcomes, 3, min_rows=4).first()["wins"] == 2
    pts = [11, 12, 10, 0, 4]
    enriched = spark.createDataFrame(
        [(i, dt.date(2020, 1, 1 + i), 2020, 1, "T", 9, "P", p, None) for i, p in enumerate(pts)],
        "game_id bigint, game_date date, season int, team_id bigint, team_abbreviation string, "
        "player_id bigint, player_name string, pts int, game_winner bigint")
    assert an.longest_streak(enriched, 10, only_true=False).first()["longest_streak"] == 3
    activity = spark.createDataFrame([(1, 2000)], "player_id bigint, season int")
    out = an.state_changes_backfill(activity, 2002, labels={"stayed_retired": "Stay Retired"})
    assert [r["season_active_status"] for r in out.orderBy("current_season").collect()] == [
        "New", "Retired", "Stay Retired"]
