"""Property tests: chunked and bucketed operators against plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import support
from tests.test_web import brute_sessions
from tidemark.operators import analytics as an
from tidemark.operators import web

T0 = dt.datetime(2023, 1, 1, 23, 0, 0)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Gaps in seconds around the five-minute threshold and the hour buckets.
gaps = st.sampled_from([0, 1, 60, 299, 300, 301, 1800, 3599, 3600, 7200])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.lists(gaps, min_size=1, max_size=40)),
                min_size=1, max_size=4))
def test_sessionize_matches_brute_force(spark, keys):
    rows = []
    for ip, steps in keys:
        t = T0
        for g in steps:
            t += dt.timedelta(seconds=g)
            rows.append((ip, "h", t))
    df = spark.createDataFrame(rows, "ip string, host string, event_time timestamp")
    got = support.rows_of_spark(web.web_sessions(df, "5 minutes"))
    want = [tuple(support.norm(x) for x in r) for r in brute_sessions(rows, 300)]
    assert not support.diff(got, want)


def brute_longest(points):
    best = run = 0
    for p in points:
        run = run + 1 if p > 10 else 0
        best = max(best, run)
    return best


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=20), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=20))
def test_chunked_streak_matches_brute_force(spark, points, days_apart):
    # Games spread over several years, so runs cross the yearly chunks.
    rows = [(i, dt.date(2018, 12, 1) + dt.timedelta(days=i * days_apart), 2018, 1, "T", 5, "P", p, None)
            for i, p in enumerate(points)]
    enriched = spark.createDataFrame(rows, "game_id bigint, game_date date, season int, team_id bigint, "
                                           "team_abbreviation string, player_id bigint, player_name string, "
                                           "pts int, game_winner bigint")
    assert an.longest_streak(enriched, 10).first()["longest_streak"] == brute_longest(points)
