"""Fact compaction: daily activity, date lists, bitmasks and reduced monthly facts.

Each cumulative fact has a one-period step (previous stored state plus one
day) and a one-pass backfill that equals folding the step over a range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DateType, LongType, StringType, StructField, StructType

from tidemark.functions.columns import parse_utc_text, typed_empty_array, utc_date
from tidemark.functions.frames import full_join_null_safe, ordered_index

USER_DEVICES = StructType([
    StructField("user_id", StringType()),
    StructField("browser_type", StringType()),
    StructField("device_activity_datelist", ArrayType(DateType())),
    StructField("date", DateType()),
])

HOSTS_CUMULATED = StructType([
    StructField("host", StringType()),
    StructField("month_start", DateType()),
    StructField("host_activity_datelist", ArrayType(DateType())),
])

HOST_REDUCED = StructType([
    StructField("host", StringType()),
    StructField("month", DateType()),
    StructField("hits_array", ArrayType(LongType())),
    StructField("unique_visitors_array", ArrayType(LongType())),
])

HOST_VISITORS = StructType([
    StructField("day", DateType()),
    StructField("host", StringType()),
    StructField("bucket", LongType()),
    StructField("hits", LongType()),
    StructField("visitors", BinaryType()),
])

HOST_PAGES = StructType([
    StructField("day", DateType()),
    StructField("host", StringType()),
    StructField("page", StringType()),
    StructField("requests", LongType()),
])

PAIR = ["user_id", "browser_type"]


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def events_between(events: DataFrame, start, end, time_col: str = "event_time") -> DataFrame:
    """Events whose UTC text time falls on days start..end (inclusive).

    The time is fixed-format text, so text order is time order and the range
    is a plain comparison on the column that Parquet can push into the scan
    (skipping row groups outside the days). Rows with invalid text that fall
    in the range are still dropped later by the parser.
    """
    lo = f"{as_date(start).isoformat()} 00:00:00"
    hi = f"{(as_date(end) + dt.timedelta(days=1)).isoformat()} 00:00:00"
    return events.where((F.col(time_col) >= lo) & (F.col(time_col) < hi))


def with_event_day(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add `day`, the UTC date of the event; rows whose time text is invalid are dropped."""
    return (events.withColumn("__ts", parse_utc_text(time_col))
            .where(F.col("__ts").isNotNull())
            .withColumn("day", utc_date("__ts")).drop("__ts"))


def daily_activity(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct (user_id text, browser_type, day) of signed-in events on known devices.

    Every browser type listed for a device counts, a NULL type as its own
    value. The single distinct after the join is combined map-side.
    """
    dev = devices.select("device_id", "browser_type").distinct()
    ev = with_event_day(events.select("user_id", "device_id", "event_time")
                        .where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull()))
    joined = ev.join(dev, "device_id", "inner")
    return joined.select(F.col("user_id").cast("string").alias("user_id"), "browser_type", "day").distinct()


def datelist_snapshot(activity: DataFrame, start, as_of) -> DataFrame:
    """Cumulative date list per (user, browser) as of a day, straight from activity."""
    start, as_of = as_date(start), as_date(as_of)
    act = activity.where(F.col("day").between(F.lit(start), F.lit(as_of)))
    return act.groupBy(*PAIR).agg(
        F.sort_array(F.collect_set("day"), asc=False).alias("device_activity_datelist")
    ).withColumn("date", F.lit(as_of))


def cumulate_datelist(prev: DataFrame, activity: DataFrame, as_of) -> DataFrame:
    """One-day step: prepend `as_of` for pairs active that day, carry the rest.

    The join matches NULL browser types as values.
    """
    as_of = as_date(as_of)
    today = activity.where(F.col("day") == F.lit(as_of)).select(*PAIR).distinct()\
        .withColumn("active", F.lit(True))
    before = prev.select(*PAIR, F.col("device_activity_datelist").alias("prev_list"))
    j = full_join_null_safe(before, today, PAIR)
    new_list = F.when(F.col("active"), F.concat(F.array(F.lit(as_of)),
                                                F.coalesce("prev_list", typed_empty_array("date"))))\
        .otherwise(F.col("prev_list"))
    return j.select(*PAIR, new_list.alias("device_activity_datelist"), F.lit(as_of).alias("date"))


def cumulate_datelist_backfill(activity: DataFrame, start, end) -> DataFrame:
    """Every daily snapshot from `start` to `end` in one pass.

    Per pair, the set of active days in the range (at most the range's
    length) is exploded over the days from the pair's first activity, and
    each day keeps the dates up to itself.
    """
    start, end = as_date(start), as_date(end)
    act = activity.where(F.col("day").between(F.lit(start), F.lit(end)))
    per_pair = act.groupBy(*PAIR).agg(F.sort_array(F.collect_set("day"), asc=False).alias("days"))
    spread = per_pair.select(*PAIR, "days",
                             F.explode(F.sequence(F.array_min("days"), F.lit(end))).alias("date"))
    return spread.select(*PAIR, F.filter("days", lambda d: d <= F.col("date")).alias("device_activity_datelist"),
                         "date")


def datelist_int(snapshot: DataFrame, as_of, width: int = 32, include_as_of: bool = True) -> DataFrame:
    """Bitmask of the last `width` days: bit (width - 1 - age) set when active.

    The snapshot day is the leftmost bit; older dates are ignored. Also the
    zero-padded binary text, most significant bit first. With
    include_as_of=False the mask covers ages 1 to `width` instead (the day
    before the snapshot is the leftmost bit), the older convention.
    """
    as_of = as_date(as_of)
    shift = 0 if include_as_of else 1

    def add(acc: Column, d: Column) -> Column:
        age = F.datediff(F.lit(as_of), d) - shift
        bit = F.when((age >= 0) & (age < width), F.pow(F.lit(2), F.lit(width - 1) - age).cast("long"))
        return acc.bitwiseOR(F.coalesce(bit, F.lit(0).cast("long")))

    mask = F.aggregate("device_activity_datelist", F.lit(0).cast("long"), add)
    return snapshot.select(*PAIR, "date", mask.alias("datelist_int")).withColumn(
        "datelist_bits", F.lpad(F.bin("datelist_int"), width, "0"))


def activity_windows(masks: DataFrame) -> DataFrame:
    """Daily, weekly (7-day) and monthly (28-day) activity from a 32-day mask."""
    m = F.col("datelist_int")
    l7 = F.bit_count(F.shiftright(m, 25)).cast("int")
    l28 = F.bit_count(F.shiftright(m, 4)).cast("int")
    return masks.select(*PAIR, l7.alias("days_active_l7"), l28.alias("days_active_l28"),
                        (F.shiftright(m, 31) == 1).alias("is_daily_active"),
                        (l7 > 0).alias("is_weekly_active"), (l28 > 0).alias("is_monthly_active"))


def datelist_map(snapshot: DataFrame) -> DataFrame:
    """One row per user: map of browser type to its date list (NULL types left out)."""
    rows = snapshot.where(F.col("browser_type").isNotNull())
    return rows.groupBy("user_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(
            F.struct("browser_type", "device_activity_datelist")))).alias("browser_datelists"),
        F.max("date").alias("date"))


def host_days(events: DataFrame) -> DataFrame:
    """Distinct (host, day) with at least one event."""
    return with_event_day(events.select("host", "event_time")).select("host", "day").distinct()


def monthly_datelist_snapshot(days: DataFrame, start, as_of) -> DataFrame:
    """Per host and month, active dates up to `as_of`, oldest first."""
    start, as_of = as_date(start), as_date(as_of)
    d = days.where(F.col("day").between(F.lit(start), F.lit(as_of)))
    return d.groupBy("host", F.trunc("day", "month").alias("month_start")).agg(
        F.sort_array(F.collect_set("day")).alias("host_activity_datelist"))


def monthly_datelist_step(prev_month: DataFrame, days: DataFrame, day) -> DataFrame:
    """Rows of the month of `day` after adding that day: a set union, so replay is harmless."""
    day = as_date(day)
    month = day.replace(day=1)
    today = days.where(F.col("day") == F.lit(day)).select("host").distinct().withColumn("active", F.lit(True))
    before = prev_month.where(F.col("month_start") == F.lit(month)).select(
        "host", F.col("host_activity_datelist").alias("prev"))
    j = before.join(today, "host", "full")
    merged = F.when(F.col("active"), F.sort_array(F.array_union(
        F.coalesce("prev", typed_empty_array("date")), F.array(F.lit(day))))).otherwise(F.col("prev"))
    return j.select("host", F.lit(month).alias("month_start"), merged.alias("host_activity_datelist"))


def monthly_datelist_fill(months: DataFrame, days: DataFrame) -> DataFrame:
    """`months` (rows of the monthly date lists) with any number of `days` (host, day) added."""
    every = months.select("host", "month_start", "host_activity_datelist").unionByName(days.select(
        "host", F.trunc("day", "month").alias("month_start"), F.array("day").alias("host_activity_datelist")))
    return every.groupBy("host", "month_start").agg(F.sort_array(F.array_distinct(F.flatten(
        F.collect_list("host_activity_datelist")))).alias("host_activity_datelist"))


def daily_metrics(events: DataFrame) -> DataFrame:
    """Hits (every row) and distinct signed-in visitors per host and day."""
    ev = with_event_day(events.select("host", "user_id", "event_time"))
    return ev.groupBy("host", "day").agg(F.count(F.lit(1)).alias("hits"),
                                         F.count_distinct("user_id").alias("unique_visitors"))


def reduced_fact_step(prev_month: DataFrame, daily: DataFrame, day, through: int = 0) -> DataFrame:
    """Rows of the month of `day` with that day's slot written.

    Slot i holds day i of the month; idle days stay 0. Arrays reach the
    latest day of the month applied so far (`through`, kept by the caller,
    or `day` itself) and never shrink, so days may be applied in any order
    and re-applied without change.
    """
    day = as_date(day)
    month = day.replace(day=1)
    dom = day.day
    today = daily.where(F.col("day") == F.lit(day)).select(
        "host", F.col("hits").cast("long").alias("t_hits"), F.col("unique_visitors").cast("long").alias("t_uv"))
    before = prev_month.where(F.col("month") == F.lit(month)).select(
        "host", F.col("hits_array").alias("p_hits"), F.col("unique_visitors_array").alias("p_uv"))
    j = before.join(today, "host", "full")
    length = F.greatest(F.coalesce(F.size("p_hits"), F.lit(0)), F.lit(max(dom, through)))

    def slots(prev: str, cur: str) -> Column:
        return F.transform(F.sequence(F.lit(1), length), lambda i: F.when(
            i == dom, F.coalesce(F.col(cur), F.lit(0).cast("long"))).otherwise(
            F.coalesce(F.get(F.col(prev), i - 1), F.lit(0).cast("long"))))

    return j.select("host", F.lit(month).alias("month"),
                    slots("p_hits", "t_hits").alias("hits_array"),
                    slots("p_uv", "t_uv").alias("unique_visitors_array"))


def reduced_fact_fill(months: DataFrame, daily: DataFrame, applied: DataFrame) -> DataFrame:
    """`months` (rows of the reduced fact) with the values of any number of days written.

    `applied` lists every day applied so far, those of `daily` included; the
    arrays of a month reach the latest of them. Slots of other days stay.
    """
    lengths = applied.groupBy(F.trunc("day", "month").alias("month")).agg(F.max(F.dayofmonth("day")).alias("length"))
    value = F.struct(F.dayofmonth("day").alias("slot"), F.col("hits").cast("long").alias("hits"),
                     F.col("unique_visitors").cast("long").alias("visitors"))
    new = daily.groupBy("host", F.trunc("day", "month").alias("month")).agg(F.collect_list(value).alias("new"))
    both = months.join(new, ["host", "month"], "full").join(F.broadcast(lengths), "month")

    def slots(stored: str, field: str) -> Column:
        values = F.map_from_entries(F.transform("new", lambda day: F.struct(day["slot"], day[field])))
        return F.transform(F.sequence(F.lit(1), F.greatest("length", F.coalesce(F.size(stored), F.lit(0)))),
                           lambda i: F.coalesce(F.try_element_at(values, i), F.get(F.col(stored), i - 1),
                                                F.lit(0).cast("long")))

    return both.select("host", "month", slots("hits_array", "hits").alias("hits_array"),
                       slots("unique_visitors_array", "visitors").alias("unique_visitors_array"))


def reduced_fact_backfill(daily: DataFrame, start, through) -> DataFrame:
    """The reduced monthly fact as of `through`, in one aggregation.

    Per host and month, the day values become a small map (at most 31
    entries) that is read slot by slot; months ending after `through` stop
    at its day of month.
    """
    start, through = as_date(start), as_date(through)
    d = daily.where(F.col("day").between(F.lit(start), F.lit(through)))
    per_month = d.groupBy("host", F.trunc("day", "month").alias("month")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("day"), F.col("hits").cast("long"))))
         .alias("h"),
        F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("day"),
                                                   F.col("unique_visitors").cast("long")))).alias("v"))
    length = F.when(F.col("month") == F.lit(through.replace(day=1)), F.lit(through.day))\
        .otherwise(F.dayofmonth(F.last_day("month")))

    def slots(m: str) -> Column:
        return F.transform(F.sequence(F.lit(1), length),
                           lambda i: F.coalesce(F.try_element_at(F.col(m), i), F.lit(0).cast("long")))

    return per_month.select("host", "month", slots("h").alias("hits_array"),
                            slots("v").alias("unique_visitors_array"))


def monthly_rollup(reduced: DataFrame) -> DataFrame:
    """Monthly totals, active days and peak day read back from the reduced arrays."""
    zero = F.lit(0).cast("long")
    return reduced.select(
        "host", "month",
        F.aggregate("hits_array", zero, lambda a, x: a + x).alias("total_hits"),
        F.aggregate("unique_visitors_array", zero, lambda a, x: a + x).alias("visitor_days"),
        F.size(F.filter("hits_array", lambda x: x > 0)).cast("int").alias("active_days"),
        F.array_position("hits_array", F.array_max("hits_array")).cast("int").alias("peak_day"))


def approx_daily_visitors(events: DataFrame, log_entries: int = 14) -> DataFrame:
    """Exact hits and approximate distinct visitors per host and day.

    Theta sketches merge map-side, so a hot host never moves its user ids.
    Up to 2 ** log_entries visitors are counted exactly; beyond that, the
    default has a relative standard error below 1%.
    """
    ev = with_event_day(events.select("host", "user_id", "event_time"))
    return ev.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries)).alias("approx_visitors"))


def crawler_share(events: DataFrame, devices: DataFrame, suffix: str = "bot") -> DataFrame:
    """Per host and day, hits and the share from devices whose browser ends in `suffix`."""
    crawlers = (devices.where(F.lower("browser_type").endswith(suffix))
                .select("device_id").distinct().withColumn("is_bot", F.lit(True)))
    ev = with_event_day(events.select("host", "device_id", "event_time"))
    j = ev.join(crawlers, "device_id", "left")
    out = j.groupBy("host", "day").agg(F.count(F.lit(1)).alias("hits"),
                                       F.count_if(F.col("is_bot")).alias("bot_hits"))
    return out.withColumn("bot_share", F.col("bot_hits") / F.col("hits"))


def visitor_numbers(visitors: DataFrame, first: int) -> DataFrame:
    """Consecutive numbers from `first` for the distinct values of `user_id`."""
    users = visitors.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    numbered = ordered_index(users, [], ["user_id"], F.pmod(F.xxhash64("user_id"), F.lit(256)))
    return numbered.select("user_id", (F.col("idx") + (first - 1)).alias("number"))


def visitor_bitmaps(visits: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per host and day, its rows and one bit for each visitor.

    `visits` has host, day, user_id and hits. A bitmap holds a range of visitor
    numbers, so a host with many visitors has several of them (`bucket`). Rows
    without a user are in a bucket of their own, NULL.
    """
    numbered = visits.join(numbers, "user_id", "left")
    return numbered.groupBy("day", "host", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.sum("hits").alias("hits"), F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors"))


def visitors_in_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Rows and exact distinct visitors per host over all days in `bitmaps`."""
    merged = bitmaps.groupBy("host", "bucket").agg(F.sum("hits").alias("hits"), F.bitmap_or_agg("visitors").alias("v"))
    return merged.groupBy("host").agg(
        F.sum("hits").cast("bigint").alias("hits"),
        F.coalesce(F.sum(F.when(F.col("bucket").isNotNull(), F.bitmap_count("v"))), F.lit(0)).cast("bigint").alias("visitors"))


def frequent_pages(requests: DataFrame, error: float = 0.001) -> DataFrame:
    """Per host and day, the pages with more than the share `error` of its requests.

    `requests` has day, host, page and requests. There are fewer than 1 / error
    such pages, however many a host has.
    """
    totals = requests.groupBy("day", "host").agg(F.sum("requests").alias("total"))
    return requests.join(totals, ["day", "host"]).where(F.col("requests") > error * F.col("total")).drop("total")


def top_pages(pages: DataFrame, first: int = 10) -> DataFrame:
    """The `first` pages of every host by requests, ties by page, over all days in `pages`."""
    total = pages.groupBy("host", "page").agg(F.sum("requests").cast("bigint").alias("requests"))
    order = Window.partitionBy("host").orderBy(F.desc("requests"), "page")
    return total.withColumn("position", F.row_number().over(order)).where(F.col("position") <= first).select(
        "host", "position", "page", "requests")
