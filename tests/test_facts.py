"""Date lists, bitmasks and reduced facts: golden rows, edge cases, fold laws."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests import support
from tidemark.operators import facts

D = dt.date
EVENT_COLS = "user_id bigint, device_id bigint, host string, event_time string"


def test_user_activity_golden_case(spark):
    prev = spark.createDataFrame([
        ("1178", "BLEXBot", [D(2023, 1, 3), D(2023, 1, 1)]),
        ("1591", "PetalBot", [D(2023, 1, 2)]),
        ("3588", "Chrome Mobile", [D(2023, 1, 3)]),
        ("4250", "bingbot", [D(2023, 1, 4), D(2023, 1, 1)]),
        ("7367", "Googlebot", [D(2023, 1, 3), D(2023, 1, 2), D(2023, 1, 1)]),
        ("9446", "Chrome", [D(2023, 1, 3), D(2023, 1, 1)]),
    ], "user_id string, browser_type string, device_activity_datelist array<date>").withColumn(
        "date", F.lit(D(2023, 1, 4)))
    devices = spark.createDataFrame([(1234, "Firefox"), (5678, "bingbot"), (2345, "Googlebot"),
                                     (5234, "Chrome")], "device_id bigint, browser_type string")
    # Made-up events of Jan 5; a user's repeats are exact duplicates.
    ev = ([(1409, 1234)] + [(4250, 5678)] * 2 + [(7367, 2345)] * 3 + [(9446, 5234)] * 4)
    events = spark.createDataFrame([(u, d, "h", "2023-01-05 11:55:28.032000") for u, d in ev], EVENT_COLS)
    out = facts.cumulate_datelist(prev, facts.daily_activity(events, devices), "2023-01-05")
    got = sorted((r["user_id"], r["browser_type"], [x.day for x in r["device_activity_datelist"]], r["date"])
                 for r in out.collect())
    j5 = D(2023, 1, 5)
    assert got == sorted([
        ("1178", "BLEXBot", [3, 1], j5), ("1409", "Firefox", [5], j5), ("1591", "PetalBot", [2], j5),
        ("3588", "Chrome Mobile", [3], j5), ("4250", "bingbot", [5, 4, 1], j5),
        ("7367", "Googlebot", [5, 3, 2, 1], j5), ("9446", "Chrome", [5, 3, 1], j5),
    ])


def activity(spark):
    rows = []
    for u, b in [("1", "Chrome"), ("2", None), ("3", "Safari")]:
        for day in range(1, 8):
            if (int(u) * 7 + day) % 3:
                rows.append((u, b, D(2023, 1, day)))
    return spark.createDataFrame(rows, "user_id string, browser_type string, day date")


def test_null_browser_is_one_pair(spark):
    out = facts.datelist_snapshot(activity(spark), "2023-01-01", "2023-01-07").where(
        F.col("browser_type").isNull()).collect()
    assert len(out) == 1 and len(out[0]["device_activity_datelist"]) > 1


def test_datelist_fold_equals_backfill(spark):
    act = activity(spark)
    back = facts.cumulate_datelist_backfill(act, "2023-01-01", "2023-01-07")
    prev = spark.createDataFrame([], facts.USER_DEVICES)
    for day in range(1, 8):
        d = D(2023, 1, day)
        prev = spark.createDataFrame(facts.cumulate_datelist(prev, act, d).collect(), facts.USER_DEVICES)
        want = support.rows_of_spark(back.where(F.col("date") == d))
        assert sorted(support.rows_of_spark(prev), key=str) == sorted(want, key=str)
        snap = facts.datelist_snapshot(act, "2023-01-01", d).select(*facts.USER_DEVICES.fieldNames())
        assert sorted(support.rows_of_spark(snap), key=str) == sorted(want, key=str)


def test_datelist_int_includes_snapshot_day(spark):
    snap = spark.createDataFrame([("u", "b", [D(2023, 1, 14), D(2023, 1, 13), D(2023, 1, 1), D(2022, 12, 1)],
                                   D(2023, 1, 14))], facts.USER_DEVICES)
    r = facts.datelist_int(snap, "2023-01-14").first()
    assert r["datelist_int"] == 2**31 + 2**30 + 2**18 == 3221487616
    assert r["datelist_bits"] == format(3221487616, "032b")
    w = facts.activity_windows(facts.datelist_int(snap, "2023-01-14")).first()
    assert (w["days_active_l7"], w["days_active_l28"], w["is_daily_active"]) == (2, 3, True)


def _daily(spark):
    # Made-up host metrics across a month boundary; host "late" starts on Jan 3.
    rows = [("a", D(2023, 1, d), d, 1) for d in (1, 2, 4)] + [("late", D(2023, 1, 3), 5, 2)]
    rows += [("a", D(2023, 2, 1), 7, 3), ("late", D(2023, 2, 2), 1, 1)]
    return spark.createDataFrame(rows, "host string, day date, hits bigint, unique_visitors bigint")


def test_late_host_is_zero_filled(spark):
    r = facts.reduced_fact_backfill(_daily(spark), "2023-01-01", "2023-01-03").where("host = 'late'").first()
    assert r["hits_array"] == [0, 0, 5] and r["month"] == D(2023, 1, 1)


def test_reduced_fact_days_in_any_order_and_replayed(spark):
    daily = _daily(spark)
    days = [D(2023, 1, d) for d in range(1, 32)] + [D(2023, 2, 1), D(2023, 2, 2)]
    random.Random(7).shuffle(days)
    days += days[:3]
    state = spark.createDataFrame([], facts.HOST_REDUCED)
    through = {}
    for d in days:
        through[d.month] = max(through.get(d.month, 0), d.day)
        month = facts.reduced_fact_step(state, daily, d, through[d.month])
        others = state.where(F.col("month") != F.lit(d.replace(day=1)))
        state = spark.createDataFrame(others.unionByName(month).collect(), facts.HOST_REDUCED)
    want = facts.reduced_fact_backfill(daily, "2023-01-01", "2023-02-02")
    assert sorted(support.rows_of_spark(state), key=str) == sorted(support.rows_of_spark(want), key=str)


def test_monthly_datelist_days_in_any_order_and_replayed(spark):
    days_df = _daily(spark).select("host", "day")
    days = [D(2023, 1, d) for d in range(1, 32)] + [D(2023, 2, 1), D(2023, 2, 2)]
    random.Random(3).shuffle(days)
    days += days[:4]
    state = spark.createDataFrame([], facts.HOSTS_CUMULATED)
    for d in days:
        month = facts.monthly_datelist_step(state, days_df, d)
        others = state.where(F.col("month_start") != F.lit(d.replace(day=1)))
        state = spark.createDataFrame(others.unionByName(month).collect(), facts.HOSTS_CUMULATED)
    want = facts.monthly_datelist_snapshot(days_df, "2023-01-01", "2023-02-02")
    assert sorted(support.rows_of_spark(state), key=str) == sorted(support.rows_of_spark(want), key=str)


def test_approximate_visitors_within_five_percent(spark, data_dir):
    import os
    from tidemark.sources.raw import read_table
    ev = read_table(spark, os.path.join(data_dir, "sf0.01"), "web_events")
    exact = {(r["host"], r["day"]): r["unique_visitors"] for r in facts.daily_metrics(ev).collect()}
    for r in facts.approx_daily_visitors(ev).collect():
        e = exact[(r["host"], r["day"])]
        assert abs(r["approx_visitors"] - e) <= 0.05 * e


def test_days_do_not_depend_on_session_time_zone(spark, data_dir):
    import os
    from tidemark.plans import business, hosts
    src = os.path.join(data_dir, "sf0.001")
    jobs = (hosts.host_daily_metrics, business.daily_user_growth, business.monthly_growth_report)
    utc = [sorted(support.rows_of_spark(job(spark, src)), key=str) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = [sorted(support.rows_of_spark(job(spark, src)), key=str) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_datelist_int_older_convention_skips_snapshot_day(spark):
    snap = spark.createDataFrame([("u", "b", [D(2023, 1, 14), D(2023, 1, 13), D(2023, 1, 1)], D(2023, 1, 14))],
                                 facts.USER_DEVICES)
    r = facts.datelist_int(snap, "2023-01-14", include_as_of=False).first()
    assert r["datelist_int"] == 2**31 + 2**19 == 2148007936


def test_approximate_visitors_of_small_and_large_groups(spark):
    """Made-up visits: thousands of hosts with 10 to 19 users, and one with 100,000."""
    small = spark.range(3000).selectExpr("concat('h', id) AS host", "10 + id % 10 AS users")
    events = small.union(spark.sql("SELECT 'big', 100000L")).selectExpr(
        "host", "explode(sequence(1L, users)) AS user_id", "'2023-01-05 10:00:00' AS event_time", "users")
    got = facts.approx_daily_visitors(events).join(small.union(spark.sql("SELECT 'big', 100000L")), "host")
    assert got.count() == 3001 and got.where("abs(approx_visitors - users) > 0.05 * users").count() == 0
