"""Stored host facts: ranges of days, skipped days, input that grew, and sessions open at once."""

import datetime as dt
import random
from collections import Counter

import pandas as pd
import pytest

from tidemark.operators import facts, web
from tidemark.plans import hosts

T0 = dt.datetime(2023, 1, 30, tzinfo=dt.timezone.utc)


def made_up_requests(seed, days, count):
    """Invented requests on `days` (offsets from T0): (day, host, user, url)."""
    rng = random.Random(seed)
    users = [None, 0, -5, 7, 8, 1 << 40, (1 << 40) + 99_999]
    return [(rng.choice(days), rng.choice("abc"), rng.choice(users), f"/p{int(rng.paretovariate(.7)) % 400}?q={i}")
            for i in range(count)]


def deliver(folder, name, requests):
    times = [(T0 + dt.timedelta(days=day, seconds=i % 80_000)).strftime("%Y-%m-%d %H:%M:%S")
             for i, (day, *_) in enumerate(requests)]
    frame = pd.DataFrame({"user_id": pd.array([r[2] for r in requests], dtype="Int64"),
                          "host": [r[1] for r in requests], "url": [r[3] for r in requests], "event_time": times})
    (folder / "web_events.parquet").mkdir(exist_ok=True)
    frame.to_parquet(folder / "web_events.parquet" / f"{name}.parquet", index=False)


def day_text(day):
    return (T0 + dt.timedelta(days=day)).date().isoformat()


def test_visitors_and_pages_of_any_range(spark, store, tmp_path):
    first, more = made_up_requests(1, range(6), 3000), made_up_requests(2, [3, 6, 7], 900)
    requests = []
    for name, part in (("a", first), ("b", more)):
        deliver(tmp_path, name, part)
        requests += part
        for low, high in ((0, 7), (2, 2), (3, 5), (6, 7)):
            inside = [r for r in requests if low <= r[0] <= high]
            span = dict(first_day=day_text(low), last_day=day_text(high), store=store)
            got = hosts.host_visitors_in_range(spark, str(tmp_path), **span).collect()
            assert {r.host: (r.hits, r.visitors) for r in got} == {
                h: (sum(r[1] == h for r in inside), len({r[2] for r in inside if r[1] == h} - {None}))
                for h in {r[1] for r in inside}}
            for host, pages in _by_host(hosts.top_pages_by_host(spark, str(tmp_path), **span)).items():
                exact = Counter(r[3].split("?")[0] for r in inside if r[1] == host)
                error = sum(exact.values()) / 1000
                listed = {page: n for _, page, n in pages}
                assert len(listed) == len(pages) == min(10, len(exact))
                assert all(exact[page] - error <= n <= exact[page] for page, n in listed.items())
                least = min(exact[page] for page in listed)
                assert all(n <= least + 2 * error for page, n in exact.items() if page not in listed)
    days = spark.read.parquet(store.path("host_visitors")).select("day").distinct().count()
    assert days == len({r[0] for r in requests})


def _by_host(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.host, []).append((r.position, r.page, r.requests))
    return found


def test_ranges_of_small_hosts_are_exact_and_in_order(spark, store, tmp_path):
    deliver(tmp_path, "a", [(0, "h", 1, url) for url in ["/b", "/b?x", "/a#y", "/a", "/c"]])
    pages = _by_host(hosts.top_pages_by_host(spark, str(tmp_path), store=store))
    assert sorted(pages["h"]) == [(1, "/a", 2), (2, "/b", 2), (3, "/c", 1)]


@pytest.mark.parametrize("job, column", [(hosts.hosts_cumulated_load, "host_activity_datelist"),
                                         (hosts.host_activity_reduced_load, "hits_array")])
def test_skipped_days_are_filled_in(spark, store, tmp_path, job, column):
    requests = [r for r in made_up_requests(3, range(12), 60)]
    deliver(tmp_path, "a", requests)
    options = dict(start=day_text(0), store=store)
    for day in (2, 9, 5, 11):
        got = job(spark, str(tmp_path), as_of=day_text(day), **options)
    found = {(r[0], r[1]): list(r[column]) for r in got.collect()}
    want = {}
    for day, host, *_ in requests:
        date = (T0 + dt.timedelta(days=day)).date()
        if column == "hits_array":
            length = 31 if date.month == 1 else (T0 + dt.timedelta(days=11)).day
            want.setdefault((host, date.replace(day=1)), [0] * length)[date.day - 1] += 1
        else:
            want[host, date.replace(day=1)] = sorted({*want.get((host, date.replace(day=1)), []), date})
    assert found == want


def brute_peaks(sessions):
    out = {}
    for host in {s[3] for s in sessions}:
        own = [(a, b) for a, b, _, h, _ in sessions if h == host]
        days = {a.date() + dt.timedelta(days=i) for a, b in own
                for i in range((b - dt.timedelta(microseconds=1)).toordinal() - a.toordinal() + 1)}
        for day in days:
            midnight = dt.datetime.combine(day, dt.time())
            moments = {midnight} | {a for a, _ in own if a.date() == day}
            counts = {m: sum(a <= m < b for a, b in own) for m in moments}
            peak = max(counts.values())
            opened = sum(a < midnight + dt.timedelta(days=1) and b > midnight for a, b in own)
            out[host, day] = (opened, peak, min(m for m, n in counts.items() if n == peak))
    return out


def test_peak_sessions(spark):
    rng = random.Random(6)
    start = dt.datetime(2023, 1, 1, 20)
    sessions = []
    for _ in range(300):
        a = start + dt.timedelta(minutes=rng.randrange(0, 2000, 5))
        sessions.append((a, a + dt.timedelta(minutes=rng.choice([5, 10, 15, 95, 3000])), "ip", rng.choice("hhhk"), 1))
    df = spark.createDataFrame(sessions, "start_session timestamp, end_session timestamp, ip string, host string, n int")
    got = {(r.host, r.day): (r.open_sessions, r.peak_sessions, r.peak_at) for r in web.peak_sessions(df).collect()}
    assert got == brute_peaks(sessions)


def test_datelists_and_bitmaps_of_nothing(spark):
    visits = spark.createDataFrame([], "day date, host string, user_id bigint, hits bigint")
    bitmaps = facts.visitor_bitmaps(visits, facts.visitor_numbers(visits, 1))
    assert facts.visitors_in_bitmaps(bitmaps).count() == 0
