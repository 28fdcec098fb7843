"""Sessions against a brute-force reference, streaming restarts, lookups, lateness."""

import datetime as dt
import math
import os
import random

import pandas as pd
import pyarrow.parquet as pq

from tests import support
from tidemark.operators import web

T0 = dt.datetime(2023, 1, 1, 0, 0, 0)


def brute_sessions(rows, gap_s):
    """Sessions by sorting each key's events and splitting on gaps over gap_s."""
    out = []
    by_key = {}
    for ip, host, t in rows:
        by_key.setdefault((ip, host), []).append(t)
    for (ip, host), ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if (t - prev).total_seconds() > gap_s:
                out.append((start, prev + dt.timedelta(seconds=gap_s), ip, host, n if ip else 0))
                start, n = t, 0
            prev = t
            n += 1
        out.append((start, prev + dt.timedelta(seconds=gap_s), ip, host, n if ip else 0))
    return out


def made_up_events():
    rng = random.Random(11)
    rows = []
    # A hot key with back-to-back events across several hour buckets,
    # events exactly one gap apart, repeated deliveries and a NULL ip.
    t = T0
    for _ in range(400):
        t += dt.timedelta(seconds=rng.choice([30, 120, 299, 300, 301, 900]))
        rows.append(("1.1.1.1", "hot.example", t))
    rows.append(rows[10])
    for k in range(20):
        t = T0 + dt.timedelta(seconds=rng.randint(0, 20000))
        for _ in range(rng.randint(1, 6)):
            t += dt.timedelta(seconds=rng.randint(1, 700))
            rows.append((f"2.2.2.{k}" if k else None, "cold.example", t))
    rows.append(("3.3.3.3", "edge.example", dt.datetime(2023, 1, 1, 0, 58)))
    rows.append(("3.3.3.3", "edge.example", dt.datetime(2023, 1, 1, 1, 3)))
    return rows


def test_sessionize_equals_brute_force(spark):
    rows = made_up_events()
    df = spark.createDataFrame(rows, "ip string, host string, event_time timestamp")
    got = support.rows_of_spark(web.web_sessions(df, "5 minutes"))
    want = [tuple(support.norm(x) for x in r) for r in brute_sessions(rows, 300)]
    assert not support.diff(got, want), support.diff(got, want)


def test_gap_of_exactly_five_minutes_stays_in_session(spark):
    rows = [("a", "h", T0), ("a", "h", T0 + dt.timedelta(minutes=5)), ("a", "h", T0 + dt.timedelta(minutes=11))]
    out = web.web_sessions(spark.createDataFrame(rows, "ip string, host string, event_time timestamp"))
    got = sorted((r["start_session"], r["end_session"], r["web_events"]) for r in out.collect())
    assert got == [(T0, T0 + dt.timedelta(minutes=10), 2),
                   (T0 + dt.timedelta(minutes=11), T0 + dt.timedelta(minutes=16), 1)]


def test_session_averages_round_half_away(spark):
    sessions = spark.createDataFrame([(T0, T0, "a", "h", 2), (T0, T0, "b", "h", 3), (T0, T0, None, "h", 0)],
                                     "start_session timestamp, end_session timestamp, ip string, host string, "
                                     "web_events bigint")
    r = web.session_events_by_host(sessions).first()
    assert (r["sessions"], r["avg_web_events"], r["mean_exact"]) == (2, 3, 2.5)
    none = web.session_events_for_host(sessions, "nobody").first()
    assert (none["sessions"], none["avg_web_events"]) == (0, None)


def _raw_events(rows):
    return pd.DataFrame({"user_id": pd.array([7] * len(rows), dtype="Int64"),
                         "device_id": pd.array([1] * len(rows), dtype="Int64"),
                         "ip": [r[0] for r in rows], "host": [r[1] for r in rows],
                         "url": ["/"] * len(rows), "referrer": pd.array([None] * len(rows), dtype="string"),
                         "event_time": [r[2].strftime("%Y-%m-%d %H:%M:%S.%f") for r in rows]})


def test_geo_lookup_by_block(spark):
    ranges = spark.createDataFrame([(16777216, 16777471, "AU", "Australia", None, None, 0.0, 0.0),
                                    (3232235520, 3232301055, "US", "United States", "CA", "X", 0.0, 0.0)],
                                   "ip_from bigint, ip_to bigint, country_code string, country string, "
                                   "region string, city string, latitude double, longitude double")
    # Made-up addresses: in range, spanning blocks, malformed, IPv6 and out of range.
    ev = spark.createDataFrame([("1.0.0.5",), ("192.168.255.1",), ("1.0.1.0",), ("300.1.1.1",), ("::1",),
                                (None,), ("01.0.0.5",)], "ip string")
    got = {r["ip"]: r["country_code"] for r in web.geo_enrich(ev, ranges).collect()}
    assert got == {"1.0.0.5": "AU", "192.168.255.1": "US", "1.0.1.0": None, "300.1.1.1": None,
                   "::1": None, None: None, "01.0.0.5": "AU"}


def test_late_arrivals_match_file_order_scan(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "web_events.parquet")
    times = pd.to_datetime(pq.read_table(path).column("event_time").to_pandas())
    prior = times.cummax().shift(1)
    late = (prior - times).dt.total_seconds().clip(lower=0).fillna(0)
    want = late.groupby(times.dt.date).agg(["count", lambda s: (s > 0).sum(), "max"])
    got = web.late_arrivals(spark.read.parquet(path)).toPandas().set_index("day")
    for day, row in want.iterrows():
        assert got.loc[day, "events"] == row.iloc[0]
        assert got.loc[day, "late_events"] == row.iloc[1]
        assert abs(got.loc[day, "max_lateness_seconds"] - row.iloc[2]) < 1e-6


def test_layout_rules(spark):
    # Made-up rows breaking each rule once.
    rows = [(1, 1, "1.2.3.4", "h", "/a", None, "2023-01-01 00:00:00"),
            (None, None, "1.2.3", " ", "a", "ftp://x", "2023-13-01 00:00:00"),
            (None, None, "fe80::1", "h", None, "", "2023-01-01 00:00:00.1234567")]
    raw = spark.createDataFrame(rows, web.RAW_EVENT_SCHEMA)
    got = {r["column_name"]: r["bad_rows"] for r in web.layout_violations(raw).collect()}
    assert got == {"user_id": 0, "device_id": 0, "ip": 1, "host": 1, "url": 2, "referrer": 1, "event_time": 2}


def test_overlapping_ranges_give_one_row_per_event(spark):
    # Made-up overlapping ranges: B nested in A, C overlapping A's end.
    ranges = spark.createDataFrame([(100, 200, "AA", "A", None, None, 0.0, 0.0),
                                    (120, 130, "BB", "B", None, None, 0.0, 0.0),
                                    (190, 250, "CC", "C", None, None, 0.0, 0.0)],
                                   "ip_from bigint, ip_to bigint, country_code string, country string, "
                                   "region string, city string, latitude double, longitude double")
    ips = [(f"0.0.0.{n}",) for n in (99, 100, 119, 120, 130, 131, 189, 190, 200, 201, 250, 251)]
    got = sorted((r["ip"], r["country_code"]) for r in web.geo_enrich(
        spark.createDataFrame(ips, "ip string"), ranges).collect())
    want = {99: None, 100: "AA", 119: "AA", 120: "BB", 130: "BB", 131: "AA", 189: "AA", 190: "CC",
            200: "CC", 201: "CC", 250: "CC", 251: None}
    assert got == sorted((f"0.0.0.{n}", c) for n, c in want.items())
