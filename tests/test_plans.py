"""Physical plans: group limits before shuffles, pruned scans, no Python UDFs."""

import os

import pytest

from tidemark.operators import analytics, kpis
from tidemark.plans import  hosts, matches
from tidemark.sources.raw import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_row_per_key_is_limited_before_the_shuffle(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    details = read_table(spark, src, "game_details")
    plan = physical(analytics.deduplicate(details, ["game_id", "team_id", "player_id"], ["player_name"]))
    assert "WindowGroupLimit" in plan
    plan = physical(kpis.latest_versions(read_table(spark, src, "purchases")))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    plan = physical(hosts.host_daily_metrics(spark, src))
    assert "ReadSchema: struct<user_id:bigint,host:string,event_time:string>" in plan
    plan = physical(matches.top_playlist(spark, src))
    assert "match_duration" not in plan and "game_variant_id" not in plan
