"""Order attribution, restated profit and late events on small rows made up for the tests."""

import datetime as dt
import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F
from tidemark.operators import kpis
from tidemark.sources.raw import read_table


def at(day, hour=0, month=1):
    return dt.datetime(2023, month, day, hour, tzinfo=dt.timezone.utc)


def test_orders_get_the_latest_outside_touch(spark):
    events = spark.createDataFrame([
        (1, at(2, 9), "https://b.example/x", "shop.example"),
        (1, at(2, 9), "https://a.example", "shop.example"),
        (1, at(2, 9), "https://a.example", "shop.example"),
        (1, at(5, 12), "https://c.example?q", "shop.example"),
        (1, at(5, 13), "https://SHOP.example/cart", "shop.example"),
        (1, at(5, 13), "://", "shop.example"),
        (1, at(5, 13), None, "shop.example"),
        (None, at(1), "https://a.example", "shop.example"),
    ], "user_id bigint, event_time timestamp, referrer string, host string")
    orders = spark.createDataFrame([
        (1, 1, at(2, 8), Decimal(5)), (2, 1, at(2, 9), Decimal(5)), (3, 1, at(5, 11), Decimal(5)),
        (4, 1, at(5, 23), Decimal(5)), (5, None, at(5, 23), Decimal(5)), (6, 2, at(5, 23), Decimal(5)),
    ], "order_id bigint, user_id bigint, ordered_at timestamp, order_total decimal(12,2)")
    got = kpis.attribute_orders(orders, kpis.outside_touches(events)).collect()
    assert {r["order_id"]: r["referrer"] for r in got} == {
        1: None, 2: "https://a.example", 3: "https://a.example", 4: "https://c.example?q", 5: None, 6: None}
    assert len(got) == 6


def test_profit_moves_with_later_versions(spark):
    versions = spark.createDataFrame([
        (1, at(3), at(3), "placed", Decimal(10), None),
        (1, at(3), at(3), "placed", Decimal(10), None),
        (1, at(3), at(9, month=2), "returned", Decimal(10), None),
        (2, at(4), at(4), "placed", Decimal(20), Decimal(5)),
        (3, at(31), at(31), "placed", Decimal(7), Decimal(1)),
        (3, at(1, month=2), at(8, month=2), "placed", Decimal(8), Decimal(1)),
    ], "order_id bigint, ordered_at timestamp, updated_at timestamp, status string, "
       "order_total decimal(12,2), order_cost decimal(12,2)")
    loads = spark.createDataFrame([(dt.date(2023, 1, 1), at(7, month=2))], "month date, first_loaded_at timestamp")
    got = {r["month"].month: r for r in kpis.profit_restatements(versions, loads).collect()}
    assert (got[1]["reported_orders"], got[1]["reported_profit"]) == (3, Decimal(31))
    assert (got[1]["orders"], got[1]["profit"], got[1]["profit_change"]) == (1, Decimal(15), Decimal(-16))
    assert (got[2]["orders"], got[2]["reported_orders"], got[2]["profit_change"]) == (1, None, None)
