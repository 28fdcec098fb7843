"""Chances to order, judged by the orders that followed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.operators import kpis
from tidemark.plans import business
from tidemark.sources.raw import read_table


def test_chances_fit_what_happened(spark, store, data_dir):
    source = os.path.join(data_dir, "sf0.1")
    chances = business.order_propensity(spark, source, store=store)
    orders = read_table(spark, source, "purchases").select("user_id", utc_date("ordered_at").alias("day"))
    later = orders.where("user_id IS NOT NULL AND day BETWEEN '2023-02-15' AND '2023-02-28'").select("user_id").distinct()
    quality = kpis.chance_quality(chances, later).first()
    assert quality["buyers"] >= 200 and quality["ranked"] > 0.8
    assert abs(quality["expected"] / quality["buyers"] - 1) < 0.25
    earlier = spark.read.parquet(store.path("order_propensity_quality")).first()
    assert earlier["as_of"] == dt.date(2023, 1, 31) and earlier["ranked"] > 0.7


def test_later_rows_play_no_part(spark):
    day = dt.date(2023, 2, 1)
    visits = spark.createDataFrame([(u, day - dt.timedelta(days=d)) for u in range(9) for d in range(-20, 30, 1 + u)],
                                   "user_id bigint, day date")
    orders = [(u, 10 * u + d, day - dt.timedelta(days=d), day - dt.timedelta(days=d - u % 3))
              for u in range(3, 12) for d in range(-10, 40, u)]
    orders = spark.createDataFrame(orders, "user_id bigint, order_id bigint, day date, known date")
    known = [visits.where(F.col("day") <= F.lit(day)), orders.where(F.col("known") <= F.lit(day))]
    got, want = (sorted(map(tuple, kpis.order_chances(*rows, day).collect())) for rows in ((visits, orders), known))
    assert got == want and len(got) == 12 and all(0 <= chance <= 1 for _, chance in got)


def test_quality_counts_pairs(spark):
    chances = spark.createDataFrame([(1, 0.9), (2, 0.5), (3, 0.5), (4, 0.1)], "user_id bigint, chance double")
    buyers = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    assert tuple(kpis.chance_quality(chances, buyers).first()) == (4, 2, 2.0, 0.875)
