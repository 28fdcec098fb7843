"""Business KPIs: current order state, profit, growth, user growth and engagement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date, utc_month

MONEY = "decimal(22,2)"


def latest_versions(feed: DataFrame, key: str = "order_id", version: str = "updated_at") -> DataFrame:
    """Newest version of each key; rows equal in (key, version) are copies.

    `row_number() == 1` is planned as a per-partition group limit before the
    shuffle, so a key with many versions ships one row per input partition.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return feed.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def booked_orders(purchases: DataFrame, excluded=("cancelled", "returned")) -> DataFrame:
    """Latest version of each order, without excluded statuses."""
    return latest_versions(purchases).where(~F.col("status").isin(*excluded))


def unit_profit(orders: DataFrame) -> DataFrame:
    """Revenue, cost and profit per signed-in user, in exact decimals.

    Cost sums the known costs (0 when none is known); missing_cost counts
    orders whose cost is unknown.
    """
    per_user = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("order_cost"), F.lit(0)).cast(MONEY).alias("cost"),
        F.count_if(F.col("order_cost").isNull()).alias("missing_cost"))
    return per_user.withColumn("profit", (F.col("revenue") - F.col("cost")).cast(MONEY))


def usd_orders(orders: DataFrame) -> DataFrame:
    """Orders in US dollars, the currency compared without case or blanks."""
    return orders.where(F.upper(F.trim("currency")) == "USD")


def monthly_profit(orders: DataFrame) -> DataFrame:
    """Orders, revenue, cost, profit and margin per UTC calendar month of ordering."""
    per_month = orders.groupBy(utc_month("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("order_cost"), F.lit(0)).cast(MONEY).alias("cost"))
    profit = (F.col("revenue") - F.col("cost")).cast(MONEY)
    return per_month.select(
        "month", "orders", "revenue", "cost", profit.alias("profit"),
        F.when(F.col("revenue") != 0, profit.cast("double") / F.col("revenue").cast("double")).alias("margin"))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Previous calendar month's revenue and orders, and the growth of each.

    The previous month is found by an equi-join on month - 1, not by a
    window over all months.
    """
    prev = monthly.select(F.add_months("month", 1).alias("month"),
                          F.col("revenue").alias("prev_revenue"), F.col("orders").alias("prev_orders"))
    j = monthly.select("month", "revenue", "orders").join(prev, "month", "left")

    def growth(cur: str, before: str) -> Column:
        return F.when(F.col(before) != 0, F.col(cur).cast("double") / F.col(before).cast("double") - 1)

    return j.select("month", "revenue", "orders", "prev_revenue", "prev_orders",
                    growth("revenue", "prev_revenue").alias("revenue_growth"),
                    growth("orders", "prev_orders").alias("orders_growth"))


def user_days(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Distinct (user_id, day) of signed-in activity, day in UTC."""
    return (events.where(F.col("user_id").isNotNull() & F.col(time_col).isNotNull())
            .select("user_id", utc_date(time_col).alias("day")).distinct())


def daily_growth(active: DataFrame, all_days: DataFrame) -> DataFrame:
    """Growth accounting per day: new, retained, resurrected and churned users.

    `active` holds distinct (user_id, day); `all_days` every event day. Each
    user-day is full-joined to the same user's previous day (an equi-join on
    day - 1), and a per-user first day marks the new users.
    """
    today = active.withColumn("t", F.lit(True))
    yesterday = active.select("user_id", F.date_add("day", 1).alias("day"), F.lit(True).alias("y"))
    first = active.groupBy("user_id").agg(F.min("day").alias("first_day"))
    j = today.join(yesterday, ["user_id", "day"], "full").join(first, "user_id", "left")
    t = F.coalesce("t", F.lit(False))
    y = F.coalesce("y", F.lit(False))
    counts = j.groupBy("day").agg(
        F.count_if(t).alias("active_users"),
        F.count_if(t & (F.col("day") == F.col("first_day"))).alias("new_users"),
        F.count_if(t & y).alias("retained_users"),
        F.count_if(t & ~y & (F.col("day") > F.col("first_day"))).alias("resurrected_users"),
        F.count_if(~t & y).alias("churned_users"))
    span = all_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = spine.join(counts, "day", "left")
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                               ("active_users", "new_users", "retained_users", "resurrected_users",
                                "churned_users")])


def monthly_engagement(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """MAU, mean daily actives over days with events, events and events per user.

    Events are first counted per (day, user) in one aggregation; daily and
    monthly figures both derive from that, so the events are scanned once.
    """
    per_user_day = (events.where(F.col("user_id").isNotNull() & F.col(time_col).isNotNull())
                    .groupBy(utc_date(time_col).alias("day"), "user_id")
                    .agg(F.count(F.lit(1)).alias("events"))
                    .withColumn("month", F.trunc("day", "month")))
    daily = per_user_day.groupBy("month", "day").agg(F.count(F.lit(1)).alias("dau"))
    per_month = daily.groupBy("month").agg(F.avg("dau").alias("avg_dau"))
    # Summing the per-day counts keeps this branch on the shared
    # pre-aggregation (a bare distinct count would be rewritten to rescan).
    per_user_month = per_user_day.groupBy("month", "user_id").agg(F.sum("events").alias("events"))
    monthly = per_user_month.groupBy("month").agg(F.count(F.lit(1)).alias("mau"),
                                                  F.sum("events").cast("bigint").alias("events"))
    j = monthly.join(per_month, "month", "inner")
    return j.select("month", "mau", "avg_dau", "events",
                    (F.col("events") / F.col("mau")).alias("events_per_user"))


def weekly_retention(active: DataFrame) -> DataFrame:
    """Weekly cohorts of new users and the share active in each later week.

    `active` holds distinct (user_id, day). A user's cohort is the ISO week
    (Monday start) of the first active day. Each user contributes one row
    per active week, so every step is a plain aggregation or equi-join.
    """
    weeks = active.select("user_id", F.date_trunc("week", "day").cast("date").alias("week")).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    offsets = weeks.join(cohort, "user_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
    counts = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def profit_restatements(versions: DataFrame, first_loads: DataFrame,
                        excluded=("cancelled", "returned")) -> DataFrame:
    """Each month's profit as first reported and as it stands now.

    `first_loads` has month and first_loaded_at. A version of an order holds
    from its updated_at until the next version, so the version that a report
    saw is found per row, without a copy of the orders for every report. The
    last of several equal rows is the one that counts.
    """
    w = Window.partitionBy("order_id").orderBy("updated_at")
    spans = (versions.withColumn("replaced_at", F.lead("updated_at").over(w))
             .withColumn("month", utc_month("ordered_at")).where(F.col("month").isNotNull())
             .join(first_loads, "month", "left"))
    booked, replaced, loaded = ~F.col("status").isin(*excluded), F.col("replaced_at"), F.col("first_loaded_at")
    current = booked & replaced.isNull()
    reported = booked & (F.col("updated_at") <= loaded) & (replaced.isNull() | (replaced > loaded))

    def figures(prefix: str, counts: Column) -> list[Column]:
        def total(value: Column) -> Column:
            return F.coalesce(F.sum(F.when(counts, value)), F.lit(0)).cast(MONEY)
        profit = total(F.col("order_total")) - total(F.col("order_cost"))
        return [F.count_if(counts).alias(f"{prefix}orders"), total(F.col("order_total")).alias(f"{prefix}revenue"),
                profit.cast(MONEY).alias(f"{prefix}profit")]

    months = spans.groupBy("month", "first_loaded_at").agg(*figures("reported_", reported), *figures("", current))
    seen = [F.when(loaded.isNotNull(), F.col(c)).alias(c)
            for c in ("reported_orders", "reported_revenue", "reported_profit")]
    change = F.when(loaded.isNotNull(), F.col("profit") - F.col("reported_profit")).cast(MONEY)
    return months.select("month", "first_loaded_at", *seen, "orders", "revenue", "profit", change.alias("profit_change"))


def outside_touches(events: DataFrame) -> DataFrame:
    """user_id, touch_time and referrer of signed-in events that another site led to.

    Of several at the same time the smallest referrer stands for all.
    """
    site = F.regexp_extract("referrer", "(?s)^.*?://([^/?#]*)", 1)
    outside = (site != "") & ~F.lower(site).eqNullSafe(F.lower("host"))
    return (events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & outside)
            .groupBy("user_id", F.col("event_time").alias("touch_time")).agg(F.min("referrer").alias("referrer")))


def attribute_orders(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Every order with its buyer's latest touch at or before the time of ordering.

    Orders and touches are put in order per buyer and day. Where the day has
    no earlier touch, the last one of the days before is carried over, from
    one row per buyer and day. A buyer with very many events is thus spread
    over many tasks, and so are guests, who have no touches.
    """
    touch = F.struct("touch_time", "referrer")
    asked = orders.select("user_id", F.col("ordered_at").alias("at"),
                          F.struct("order_id", "user_id", "ordered_at", "order_total").alias("order"),
                          F.when(F.col("user_id").isNull(), F.col("order_id")).alias("guest"))
    both = (asked.unionByName(touches.select("user_id", F.col("touch_time").alias("at"), touch.alias("touch")),
                              allowMissingColumns=True).withColumn("day", utc_date("at")))
    same_day = F.max("touch").over(Window.partitionBy("user_id", "day", "guest").orderBy("at"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.where(F.col("user_id").isNotNull()).groupBy("user_id", "day").agg(F.max("touch").alias("last"))
               .select("user_id", "day", F.max("last").over(before).alias("carried")))
    found = F.coalesce("latest", "carried")
    return (both.withColumn("latest", same_day).where(F.col("order").isNotNull())
            .join(carried, ["user_id", "day"], "left")
            .select("order.*", found["referrer"].alias("referrer"), found["touch_time"].alias("touch_time")))


def _recent_levels(visits: DataFrame, orders: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """Every user known by the end of `as_of`, with levels for how often they came and ordered in the last `days`.

    A level stands for twice as many days or orders as the one below.
    """
    recent = F.col("day") > F.lit(as_of - dt.timedelta(days=days))
    came = visits.where(F.col("day") <= F.lit(as_of)).groupBy("user_id").agg(
        F.count_distinct(F.when(recent, F.col("day"))).alias("came"), F.lit(0).alias("ordered"))
    ordered = orders.where(F.col("known") <= F.lit(as_of)).groupBy("user_id").agg(
        F.lit(0).alias("came"), F.count_distinct(F.when(recent, F.col("order_id"))).alias("ordered"))
    level = [F.least(F.floor(F.log2(1 + F.sum(c))), F.lit(4)).alias(c) for c in ("came", "ordered")]
    return came.union(ordered).groupBy("user_id").agg(*level)


def buyers_between(orders: DataFrame, after: dt.date, through: dt.date) -> DataFrame:
    """Users with an order after the day `after`, up to the day `through` and known by then."""
    inside = (F.col("day") > F.lit(after)) & (F.col("day") <= F.lit(through)) & (F.col("known") <= F.lit(through))
    return orders.where(inside).select("user_id").distinct()


def order_chances(visits: DataFrame, orders: DataFrame, as_of: dt.date, ahead: int = 14) -> DataFrame:
    """user_id and the chance that the user orders in the `ahead` days after `as_of`.

    `visits` has user_id and day; `orders` has user_id, order_id, day and
    known, the day on which that version of the order became known. Later rows
    play no part. A chance is the share of buyers, in the last `ahead` days,
    among users who had come and ordered as often before as this one has now.
    Small groups lean towards the share among all users.
    """
    before = as_of - dt.timedelta(days=ahead)
    bought = buyers_between(orders, before, as_of).withColumn("bought", F.lit(1))
    groups = (_recent_levels(visits, orders, before).join(bought, "user_id", "left")
              .groupBy("came", "ordered").agg(F.count("*").alias("users"), F.count("bought").alias("buyers")))
    buyers, users = groups.agg(F.sum("buyers"), F.sum("users")).first()
    overall = (buyers or 0) / (users or 1)
    # At most one row for each of the 25 pairs of levels.
    chances = groups.select("came", "ordered", ((F.col("buyers") + overall) / (F.col("users") + 1)).alias("chance"))
    return _recent_levels(visits, orders, as_of).join(F.broadcast(chances), ["came", "ordered"], "left").select(
        "user_id", F.coalesce("chance", F.lit(overall)).alias("chance"))


def chance_quality(chances: DataFrame, buyers: DataFrame) -> DataFrame:
    """How well `chances` fit the `buyers` seen later, in one row.

    Returns users, buyers, expected (the sum of all chances) and ranked, the
    share of pairs of a buyer and another user in which the buyer had the
    higher chance; equal chances count half.
    """
    seen = chances.join(buyers.withColumn("bought", F.lit(1)), "user_id", "left").groupBy("chance").agg(
        F.count("bought").alias("buyers"), F.count("*").alias("users"))
    others = F.col("users") - F.col("buyers")
    below = F.sum(others).over(Window.orderBy("chance")) - others / 2  # one row per distinct chance
    return seen.withColumns({"others": others, "pairs": F.col("buyers") * below}).agg(
        F.sum("users").alias("users"), F.sum("buyers").alias("buyers"),
        F.sum(F.col("chance") * F.col("users")).alias("expected"),
        (F.sum("pairs") / F.nullif(F.sum("buyers") * F.sum("others"), F.lit(0))).alias("ranked"))
