"""Match pipeline: fan-out, distinct matches, shuffle-free bucketed joins, layouts."""

import os

from tidemark.operators import matches as mt
from tidemark.plans import matches as plan


def test_medal_fan_out_does_not_inflate_kills(spark):
    m = spark.createDataFrame([("m1", "x", "X", "p", True, None), ("m2", "x", "X", "p", True, None)],
                              "match_id string, mapid string, map_name string, playlist_id string, "
                              "is_team_game boolean, completion_date timestamp")
    d = spark.createDataFrame([("m1", "g", 10, 1), ("m2", "g", 0, 1)],
                              "match_id string, player_gamertag string, player_total_kills int, "
                              "player_total_deaths int")
    a = spark.createDataFrame([("m1", "g", i, 1) for i in range(3)],
                              "match_id string, player_gamertag string, medal_id bigint, count int")
    summary = mt.player_match_summary(m, d, a)
    assert mt.top_avg_kills(summary).first()["avg_kills"] == 5.0


def test_most_played_counts_matches_not_players(spark):
    rows = [("m1", f"g{i}", "X", "x", "p", 1, 1, 0) for i in range(8)]
    rows += [(m, f"g{i}", "Y", "y", "p", 1, 1, 0) for m in ("m2", "m3") for i in range(2)]
    summary = spark.createDataFrame(rows, "match_id string, player_gamertag string, mapid string, "
                                          "map_name string, playlist_id string, kills bigint, deaths bigint, "
                                          "total_medals bigint")
    assert mt.most_played(summary, ["mapid", "map_name"]).first()["mapid"] == "Y"


def test_lookups_are_broadcast(spark, data_dir):
    df = plan.matches_with_maps(spark, os.path.join(data_dir, "sf0.001"))
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_layout_report(spark, store, data_dir):
    out = plan.match_layout_sizes(spark, os.path.join(data_dir, "sf0.001"), store).collect()
    assert {r["layout"] for r in out} == set(plan.LAYOUTS)
    assert all(r["files"] > 0 and r["bytes"] > 0 for r in out)
    src = plan.player_match_summary(spark, os.path.join(data_dir, "sf0.001"), store)
    back = spark.read.parquet(store.path("match_layouts/by_playlist"))
    assert back.count() == src.count()


def test_counting_rows_reproduces_older_answer(spark):
    rows = [("m1", f"g{i}", "X", "x", "p", 1, 1, 0) for i in range(8)]
    rows += [(m, f"g{i}", "Y", "y", "p", 1, 1, 0) for m in ("m2", "m3") for i in range(2)]
    summary = spark.createDataFrame(rows, "match_id string, player_gamertag string, mapid string, "
                                          "map_name string, playlist_id string, kills bigint, deaths bigint, "
                                          "total_medals bigint")
    assert mt.most_played(summary, ["mapid", "map_name"], unit="rows").first()["mapid"] == "X"
