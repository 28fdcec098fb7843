"""Jobs without reference SQL, run on the copy with NULLs and repeated rows."""

import os

from tidemark.operators import facts
from tidemark.plans import checks, hosts, matches
from tidemark.sources.raw import read_table


def test_approximate_visitors_on_odd_rows(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    ev = read_table(spark, src, "web_events")
    exact = {(r["host"], r["day"]): (r["hits"], r["unique_visitors"]) for r in facts.daily_metrics(ev).collect()}
    got = hosts.approx_host_daily_visitors(spark, src).collect()
    assert len(got) == len(exact)
    for r in got:
        hits, visitors = exact[(r["host"], r["day"])]
        assert r["hits"] == hits and abs(r["approx_visitors"] - visitors) <= 0.05 * visitors


def test_sla_and_layouts_on_odd_rows(spark, store, data_dir):
    src = os.path.join(data_dir, "odd")
    sla = checks.sla_breaches(spark, src).collect()
    assert {r["report"] for r in sla} <= {"profit", "growth", "engagement"}
    assert all(r["deadline"] is not None for r in sla)
    layouts = matches.match_layout_sizes(spark, src, store).collect()
    assert len(layouts) == len(matches.LAYOUTS) and all(r["bytes"] > 0 for r in layouts)
