"""Reports on small made-up tables, with the expected rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import support
from tidemark.functions.frames import is_small, lookup
from tidemark.operators import facts, matches as mt, quality, web
from tidemark.plans import basketball

DAY = dt.date(2021, 1, 1)


def rows(df, *columns):
    return sorted(support.rows_of_spark(df.select(*columns) if columns else df), key=str)


def expected(*wanted):
    return sorted(wanted, key=str)


@pytest.fixture(scope="module")
def season_dir(spark, tmp_path_factory):
    """Three games of teams 1 and 2: won by 1, won by 2, and one without a result."""
    folder = str(tmp_path_factory.mktemp("season"))
    games = [(10, DAY, 2020, 1, 2, 1), (11, DAY + dt.timedelta(1), 2020, 2, 1, 1),
             (12, DAY + dt.timedelta(400), 2021, 1, 2, None)]
    details = [
        (10, 1, "AAA", 100, "Ann", 20), (10, 1, "AAA", 100, None, 20),  # the copy without a name goes
        (10, 1, "AAA", 101, None, None), (10, 2, "BBB", 200, "Bob", 15),
        (11, 1, "AAA", 100, "Ann", 5), (11, 2, "BBB", 200, "Bob", 10),
        (12, 1, "AAA", 100, "Ann", 1), (12, 2, "BBB", 200, "Bob", 1),
        (99, 1, "AAA", 100, "Ann", 50),  # a game that is not listed
    ]
    spark.createDataFrame(games, "game_id bigint, game_date_est date, season int, home_team_id bigint, "
                          "visitor_team_id bigint, home_team_wins int").write.parquet(f"{folder}/games.parquet")
    spark.createDataFrame(details, "game_id bigint, team_id bigint, team_abbreviation string, player_id bigint, "
                          "player_name string, pts int").write.parquet(f"{folder}/game_details.parquet")
    return folder


def test_box_scores_with_game(spark, season_dir):
    got = basketball.game_details_enriched(spark, season_dir)
    assert rows(got, "game_id", "player_id", "player_name", "pts", "game_winner") == expected(
        (10, 100, "Ann", 20, 1), (10, 101, "unknown", 0, 1), (10, 200, "Bob", 15, 1),
        (11, 100, "Ann", 5, 2), (11, 200, "Bob", 10, 2), (12, 100, "Ann", 1, None), (12, 200, "Bob", 1, None))


def test_player_levels(spark, season_dir):
    got = basketball.player_grouping_sets(spark, season_dir)
    assert rows(got) == expected(
        ("season_player_team", 2020, 100, "Ann", 1, "AAA", 2, 25),
        ("season_player_team", 2021, 100, "Ann", 1, "AAA", 1, 1),
        ("season_player_team", 2020, 101, "unknown", 1, "AAA", 1, 0),
        ("season_player_team", 2020, 200, "Bob", 2, "BBB", 2, 25),
        ("season_player_team", 2021, 200, "Bob", 2, "BBB", 1, 1),
        ("player_team", None, 100, "Ann", 1, "AAA", 3, 26), ("player_team", None, 101, "unknown", 1, "AAA", 1, 0),
        ("player_team", None, 200, "Bob", 2, "BBB", 3, 26),
        ("season_player", 2020, 100, "Ann", None, None, 2, 25), ("season_player", 2021, 100, "Ann", None, None, 1, 1),
        ("season_player", 2020, 101, "unknown", None, None, 1, 0),
        ("season_player", 2020, 200, "Bob", None, None, 2, 25), ("season_player", 2021, 200, "Bob", None, None, 1, 1),
        ("team", None, None, None, 1, "AAA", 3, 26), ("team", None, None, None, 2, "BBB", 3, 26))


def test_team_outcomes_and_levels(spark, season_dir):
    got = basketball.team_game_outcomes(spark, season_dir)
    assert rows(got, "game_id", "team_id", "team_pts", "outcome") == expected(
        (10, 1, 20, "won"), (10, 2, 15, "lost"), (11, 1, 5, "lost"), (11, 2, 10, "won"),
        (12, 1, 1, None), (12, 2, 1, None))
    assert rows(basketball.team_grouping_sets(spark, season_dir)) == expected(
        ("season_team", 2020, 1, "AAA", 2, 1, 1, 25), ("season_team", 2020, 2, "BBB", 2, 1, 1, 25),
        ("season_team", 2021, 1, "AAA", 1, 0, 0, 1), ("season_team", 2021, 2, "BBB", 1, 0, 0, 1),
        ("season", 2020, None, None, 4, 2, 2, 50), ("season", 2021, None, None, 2, 0, 0, 2),
        ("team", None, 1, "AAA", 3, 1, 1, 26), ("team", None, 2, "BBB", 3, 1, 1, 26))


def test_ties_at_the_top_go_to_the_smaller_id(spark, season_dir):
    assert rows(basketball.top_scorer_for_team(spark, season_dir)) == [(100, "Ann", 1, "AAA", 26)]
    assert rows(basketball.top_scorer_in_season(spark, season_dir)) == [(2020, 100, "Ann", 25)]
    assert rows(basketball.top_winning_team(spark, season_dir)) == [(1, "AAA", 1)]


def test_medals(spark):
    awards = spark.createDataFrame(
        [("m1", "g", 1, 2), ("m1", "g", 2, 1), ("m1", "h", 1, 3), ("m2", "h", 9, 5), ("m2", "g", None, 1)],
        "match_id string, player_gamertag string, medal_id bigint, count int")
    medals = spark.createDataFrame([(1, "Spree", "a"), (2, "Spree", None)],
                                   "medal_id bigint, name string, classification string")
    named = mt.medals_with_names(awards, medals)
    assert rows(named) == expected(
        ("m1", "g", 1, 2, "Spree", "a"), ("m1", "g", 2, 1, "Spree", None), ("m1", "h", 1, 3, "Spree", "a"),
        ("m2", "h", 9, 5, None, None), ("m2", "g", None, 1, None, None))
    assert rows(mt.medal_leaders(named)) == [("Spree", "g", 3, 2)]

    games = spark.createDataFrame([("m1", None, None, "p", True, None), ("m2", "x", "X", "p", True, None)],
                                  "match_id string, mapid string, map_name string, playlist_id string, "
                                  "is_team_game boolean, completion_date timestamp")
    players = spark.createDataFrame([("m1", "g", 1, 1), ("m1", "h", 1, 1), ("m2", "h", 1, 1)],
                                    "match_id string, player_gamertag string, player_total_kills int, "
                                    "player_total_deaths int")
    summary = mt.player_medal_summary(mt.match_player_medals(games, players, named))
    assert rows(summary) == expected(("m1", "g", None, None, "Spree", 3), ("m1", "h", None, None, "Spree", 3))
    assert rows(mt.top_map_for_medal(summary, "Spree")) == [(None, None, 6)]
    assert rows(mt.top_map_for_medal(summary, "never earned")) == []


def test_date_lists_by_browser(spark):
    lists = [("1", "B", [DAY], DAY), ("1", "A", [DAY], DAY), ("1", None, [DAY], DAY), ("2", None, [DAY], DAY)]
    snapshot = spark.createDataFrame(lists,
                                     "user_id string, browser_type string, device_activity_datelist array<date>, "
                                     "date date")
    assert rows(facts.datelist_map(snapshot)) == [("1", (("A", (DAY,)), ("B", (DAY,))), DAY)]


def test_monthly_rollup_takes_the_first_peak(spark):
    reduced = spark.createDataFrame([("h", DAY, [0, 4, 1, 4], [0, 2, 1, 0])],
                                    "host string, month date, hits_array array<bigint>, "
                                    "unique_visitors_array array<bigint>")
    assert rows(facts.monthly_rollup(reduced)) == [("h", DAY, 9, 3, 3, 2)]


def test_crawler_share(spark):
    devices = spark.createDataFrame([(1, "Googlebot"), (1, "Googlebot"), (2, "Firefox"), (3, None)],
                                    "device_id bigint, browser_type string")
    events = spark.createDataFrame([("h", d, "2021-01-01 10:00:00.000000") for d in (1, 2, 3, None)],
                                   "host string, device_id bigint, event_time string")
    assert rows(facts.crawler_share(events, devices)) == [("h", DAY, 4, 1, 0.25)]


def test_unexpected_values(spark):
    df = spark.createDataFrame([("ok", "USD"), ("OK", "USD"), ("OK", None), (None, "USD")],
                               "status string, currency string")
    got = quality.unexpected_values(df, "t", {"status": ["ok"], "currency": ["USD"]})
    assert rows(got) == expected(("t", "status", "OK", 2), ("t", "status", None, 1), ("t", "currency", None, 1))


def test_key_report(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d")], "k int, v string")
    assert rows(quality.key_report(df, "t", ["k"])) == [("t", "k", 6, 2, 1, 2, 2)]


def test_orphans(spark):
    child = spark.createDataFrame([(1,), (7,), (7,), (8,), (None,)], "ref int")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    assert rows(quality.orphan_report(child, "c", "ref", parent, "p", "id")) == [("c", "p", 5, 1, 3, 2)]


def test_session_funnel(spark):
    at = dt.datetime(2021, 1, 1, 10)
    visits = [("a", 0, "/product/1?x=1"), ("a", 60, "/cart"), ("a", 4000, "/"), ("b", 0, "/")]
    events = spark.createDataFrame([(ip, "h", at + dt.timedelta(seconds=s), url) for ip, s, url in visits],
                                   "ip string, host string, event_time timestamp, url string")
    got = web.session_funnel(events).first().asDict()
    assert (got["sessions"], got["cart_sessions"], got["order_sessions"], got["order_rate"]) == (3, 1, 0, 0.0)


def test_only_small_tables_are_broadcast(spark):
    table = spark.range(100).withColumn("name", F.repeat(F.lit("x"), 1000))
    assert is_small(table) and not is_small(table, max_rows=99) and not is_small(table, max_bytes=50_000)
    assert is_small(table.limit(0))
    assert "broadcast" in lookup(table)._jdf.queryExecution().logical().toString().lower()
