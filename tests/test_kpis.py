"""Order state, growth accounting, experiments and load deadlines."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tests import support
from tidemark.plans import business
from tidemark.operators import experiments as ex
from tidemark.operators import kpis, quality
from tidemark.sources.raw import read_table


def test_merge_any_split_and_replay(spark, store, data_dir):
    source = os.path.join(data_dir, "odd")
    feed = read_table(spark, source, "purchases")
    rows = feed.collect()
    random.Random(5).shuffle(rows)
    parts = [rows[i::3] for i in range(3)]
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        state = business.order_versions_upsert(spark, source, store, spark.createDataFrame(part, feed.schema))
    want = kpis.latest_versions(feed)
    assert sorted(support.rows_of_spark(state), key=str) == sorted(support.rows_of_spark(want), key=str)


def test_small_order_batch_rewrites_little(spark, store, monkeypatch, data_dir):
    monkeypatch.setattr(business, "ORDERS_PER_RANGE", 10)
    source = os.path.join(data_dir, "sf0.001")
    before = set(business.order_versions_upsert(spark, source, store).inputFiles())
    newest = read_table(spark, source, "purchases").orderBy(F.desc("order_id")).limit(1)
    again = set(business.order_versions_upsert(spark, source, store, newest).inputFiles())
    assert again == before
    later = newest.withColumn("updated_at", F.expr("updated_at + INTERVAL 1 DAY"))
    after = set(business.order_versions_upsert(spark, source, store, later).inputFiles())
    assert len(before) > 5 and len(before - after) == 1


def test_growth_accounting_law(spark):
    D = dt.date
    active = spark.createDataFrame([(1, D(2023, 1, 1)), (1, D(2023, 1, 2)), (1, D(2023, 1, 4)),
                                    (2, D(2023, 1, 2)), (3, D(2023, 1, 4))], "user_id bigint, day date")
    out = {r["day"]: r for r in kpis.daily_growth(active, active.select("day")).collect()}
    assert (out[D(2023, 1, 2)]["retained_users"], out[D(2023, 1, 2)]["new_users"]) == (1, 1)
    assert out[D(2023, 1, 3)]["churned_users"] == 2 and out[D(2023, 1, 3)]["active_users"] == 0
    assert (out[D(2023, 1, 4)]["resurrected_users"], out[D(2023, 1, 4)]["new_users"]) == (1, 1)
    for r in out.values():
        assert r["active_users"] == r["new_users"] + r["retained_users"] + r["resurrected_users"]


def test_assignment_is_stable_and_balanced(spark):
    users = spark.range(4000).withColumnRenamed("id", "user_id")
    a = ex.assign_cells(users, ["e1", "e2"])
    b = ex.assign_cells(users.orderBy(F.rand(1)), ["e1", "e2"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("experiment = 'e1'").agg(F.avg((F.col("cell") == "treatment").cast("int"))).first()[0]
    assert 0.45 < share < 0.55


def test_welch_statistic_by_hand(spark):
    rows = [("treatment", v) for v in (3, 4, 5, 6)] + [("control", v) for v in (1, 2, 3)]
    out = {r["cell"]: r for r in ex.welch_by_cell(
        spark.createDataFrame(rows, "cell string, visits long").withColumn("items", F.lit(1)),
        "visits", ["items"]).collect()}
    mt, vt, mc, vc = 4.5, 5 / 3, 2.0, 1.0
    z = (mt - mc) / ((vt / 4 + vc / 3) ** 0.5)
    assert abs(out["treatment"]["z_stat"] - z) < 1e-9 and out["control"]["significant"] is True


def test_two_proportion_by_hand(spark):
    rows = [("treatment", i < 30, 1) for i in range(100)] + [("control", i < 20, 2) for i in range(100)]
    out = {r["cell"]: r for r in ex.two_proportion_by_cell(
        spark.createDataFrame(rows, "cell string, converted boolean, packages long"), "converted",
        "packages").collect()}
    p = 0.25
    z = (0.3 - 0.2) / (p * (1 - p) * (2 / 100)) ** 0.5
    assert abs(out["control"]["z_stat"] - z) < 1e-9 and abs(out["treatment"]["lift"] - 0.5) < 1e-9
    assert out["control"]["packages"] == 200


def test_sla_breaches(spark):
    """A made-up load log: late, on time, reloaded, absent, never finished and unknown reports."""
    T, D = dt.datetime, dt.date
    loads = spark.createDataFrame([
        ("profit", D(2023, 1, 1), T(2023, 2, 7, 7, 0)),
        ("engagement", D(2023, 1, 9), T(2023, 2, 2, 7, 30)), ("engagement", D(2023, 1, 1), T(2023, 2, 9)),
        ("profit", D(2023, 2, 1), None), ("engagement", D(2023, 3, 1), T(2023, 4, 3)), ("other", D(2020, 1, 1), None),
        ("profit", D(2023, 3, 1), None),
    ], "report string, month date, loaded_at timestamp")
    got = {(r["report"], r["month"].month): (r["deadline"], r["loaded_at"], r["hours_late"])
           for r in quality.sla_breaches(loads, {"profit": 5, "engagement": 2}).collect()}
    assert got == {("engagement", 1): (T(2023, 2, 2, 7), T(2023, 2, 2, 7, 30), 0.5),
                   ("engagement", 2): (T(2023, 3, 2, 7), None, None), ("profit", 2): (T(2023, 3, 7, 7), None, None)}
    shifted = quality.sla_breaches(loads, {"profit": 5}, holidays=["2023-03-01"]).where("month = '2023-02-01'")
    assert shifted.count() == 0
    assert quality.sla_breaches(loads.limit(0), {"profit": 5}).count() == 0


def test_unit_profit_counts_missing_costs(spark):
    # Made-up order versions: an older version, a cancelled order, a guest.
    rows = [(1, 10, "delivered", "5.00", None, 1), (1, 10, "placed", "4.00", "1.00", 0),
            (2, 10, "shipped", "3.00", "1.00", 1), (3, 10, "cancelled", "9.00", "1.00", 1),
            (4, None, "shipped", "2.00", "1.00", 1)]
    df = spark.createDataFrame(
        [(o, u, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1, v), s, "US", "USD", 1, ["x"], t, c, 1)
         for o, u, s, t, c, v in rows],
        "order_id bigint, user_id bigint, ordered_at timestamp, updated_at timestamp, status string, "
        "ship_country string, currency string, item_count int, categories array<string>, "
        "order_total string, order_cost string, packages int")
    df = df.withColumn("order_total", F.col("order_total").cast("decimal(12,2)")).withColumn(
        "order_cost", F.col("order_cost").cast("decimal(12,2)"))
    r = kpis.unit_profit(kpis.booked_orders(df)).first()
    assert (r["user_id"], r["orders"], float(r["revenue"]), float(r["cost"]), r["missing_cost"]) == \
        (10, 2, 8.0, 1.0, 1)


def test_weekly_retention_brute_force(spark):
    D = dt.date
    # Made-up activity: Jan 2 2023 is a Monday.
    days = {1: [D(2023, 1, 2), D(2023, 1, 10), D(2023, 1, 24)], 2: [D(2023, 1, 8), D(2023, 1, 9)],
            3: [D(2023, 1, 11)], 4: [D(2023, 1, 3), D(2023, 1, 4)]}
    active = spark.createDataFrame([(u, d) for u, ds in days.items() for d in ds], "user_id bigint, day date")
    got = {(r["cohort_week"], r["week_offset"]): (r["cohort_users"], r["active_users"])
           for r in kpis.weekly_retention(active).collect()}

    def monday(d):
        return d - dt.timedelta(days=d.weekday())

    want = {}
    cohorts = {u: min(monday(d) for d in ds) for u, ds in days.items()}
    for u, ds in days.items():
        for w in {monday(d) for d in ds}:
            key = (cohorts[u], (w - cohorts[u]).days // 7)
            want[key] = want.get(key, 0) + 1
    sizes = {}
    for c in cohorts.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {k: (sizes[k[0]], v) for k, v in want.items()}


ORDERS = ("order_id bigint, user_id bigint, ordered_at timestamp, updated_at timestamp, status string, "
          "ship_country string, currency string, item_count int, categories array<string>, "
          "order_total decimal(12,2), order_cost decimal(12,2), packages int")


def test_profit_months_are_held_back_and_withdrawn(spark, store, tmp_path):
    """Made-up orders: one of January gets an unknown status later, then all have one."""
    from decimal import Decimal

    def months(folder, *statuses):
        rows = [(i, 1, dt.datetime(2023, i, 5), dt.datetime(2023, i, 6), s, "US", "usd ", 1, ["x"],
                 Decimal("5.00"), None, 1) for i, s in enumerate(statuses, 1)]
        spark.createDataFrame(rows, ORDERS).write.parquet(f"{tmp_path}/{folder}/purchases.parquet")
        return business.monthly_profit_report(spark, f"{tmp_path}/{folder}", store)

    first = months("a", "placed", "shipped")
    second = months("b", "lost", "shipped")
    assert months("c", "lost", "lost").count() == 0
    assert sorted(r["month"].month for r in first.collect()) == [1, 2]
    assert [r["month"].month for r in second.collect()] == [2]


def test_blank_hosts_and_bad_times_in_user_reports(spark, store, tmp_path):
    """Made-up events: a blank host counts, an invalid time holds its month back."""
    rows = [(1, None, "1.1.1.1", "", "/", None, "2023-01-05 10:00:00.000000"),
            (2, None, "1.1.1.1", "h", "/", None, "2023-01-05 11:00:00.000000"),
            (2, None, "1.1.1.1", "h", "/", None, "2023-02-05 11:00:00.000000"),
            (3, None, "1.1.1.1", "h", "/", None, "2023-02-31 11:00:00.000000")]
    events = ("user_id bigint, device_id bigint, ip string, host string, url string, referrer string, "
              "event_time string")
    spark.createDataFrame(rows, events).write.parquet(f"{tmp_path}/web_events.parquet")
    report = business.monthly_engagement_report(spark, str(tmp_path), store).collect()
    assert [(r["month"].month, r["mau"], r["events"]) for r in report] == [(1, 2, 2)]

    def months_with(user_id, event_time):
        more = [*rows, (user_id, None, "1.1.1.1", "h", "/", None, event_time)]
        spark.createDataFrame(more, events).write.parquet(f"{tmp_path}/{user_id}/web_events.parquet")
        return business.monthly_engagement_report(spark, f"{tmp_path}/{user_id}", store).count()

    # A time that names no month may belong to each of them, but only if its user counts.
    assert months_with(None, "05.01.2023 10:00") == 1
    assert months_with(4, "05.01.2023 10:00") == 0
    growth = {r["day"]: r for r in business.daily_user_growth(spark, str(tmp_path)).collect()}
    assert growth[dt.date(2023, 1, 5)]["new_users"] == 2
