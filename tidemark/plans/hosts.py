"""Host activity jobs: monthly date lists, daily metrics, reduced monthly facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tidemark.operators import facts, shifts
from tidemark.sources.inputs import InputLog
from tidemark.sources.raw import read_events, read_table, table_path
from tidemark.sources.store import TableStore

START = "2023-01-01"
AS_OF = "2023-02-28"

# Days applied to a stored table, by month.
DAYS = StructType([StructField("month", DateType()), StructField("day", DateType())])
VISITOR_NUMBERS = StructType([StructField("user_id", LongType()), StructField("number", LongType())])


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_events(spark, source_dir)


def _store(spark, source_dir, store):
    return store or TableStore.for_source(spark, source_dir)


def _months(store, name, column, schema, start, as_of) -> DataFrame:
    """Stored rows of the months from `start` through `as_of`."""
    return store.read(name, schema).where(F.col(column).between(
        F.lit(facts.as_date(start).replace(day=1)), F.lit(facts.as_date(as_of).replace(day=1))))


def _missing_days(store, table, start, before) -> list[dt.date]:
    """Days from `start` through `before` that have not been applied to `table`."""
    applied = {row["day"] for row in store.read(f"{table}_days", DAYS).select("day").distinct().collect()}
    days = (start + dt.timedelta(days=i) for i in range((before - start).days + 1))
    return [day for day in days if day not in applied]


def _record_days(spark, store, table, days) -> None:
    """Notes that `days` have been applied to `table`; earlier notes stay."""
    new = spark.createDataFrame([(day.replace(day=1), day) for day in days], DAYS)
    months = sorted({day.replace(day=1) for day in days})
    known = store.read(f"{table}_days", DAYS).where(F.col("month").isin(months))
    store.overwrite_partitions(known.union(new).distinct(), f"{table}_days", ["month"])


def hosts_cumulated_load(spark: SparkSession, source_dir: str, as_of: str = AS_OF, start: str = START,
                         store: TableStore | None = None, seed: bool = True) -> DataFrame:
    """Daily upsert of per-host, per-month active dates; returns the months through as_of.

    The step reads only the events of `as_of` (a range filter pushed into the
    scan) and rewrites only that month's partition. Days since `start` that no
    run has applied yet, because it is the first one or some were skipped, are
    added before, unless `seed` is off.
    """
    store = _store(spark, source_dir, store)
    table, day = "hosts_cumulated", facts.as_date(as_of)
    events = _events(spark, source_dir)
    missing = _missing_days(store, table, facts.as_date(start), day - dt.timedelta(days=1)) if seed else []
    if missing:
        days = facts.host_days(facts.events_between(events, missing[0], missing[-1])).where(F.col("day").isin(missing))
        months = _months(store, table, "month_start", facts.HOSTS_CUMULATED, missing[0], missing[-1])
        store.overwrite_partitions(facts.monthly_datelist_fill(months, days), table, ["month_start"])
    month = store.read_partition(table, "month_start", day.replace(day=1), facts.HOSTS_CUMULATED)
    today = facts.host_days(facts.events_between(events, day, day))
    store.overwrite_partitions(facts.monthly_datelist_step(month, today, day), table, ["month_start"])
    _record_days(spark, store, table, [*missing, day])
    stored = _months(store, table, "month_start", facts.HOSTS_CUMULATED, start, day)
    until = F.filter("host_activity_datelist", lambda d: d <= F.lit(day))
    return stored.withColumn("host_activity_datelist", until).where(F.size("host_activity_datelist") > 0)


def host_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits and distinct signed-in visitors per host and day."""
    return facts.daily_metrics(_events(spark, source_dir)).select(
        "host", "day", "hits", "unique_visitors")


def host_activity_reduced_load(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                               start: str = START, store: TableStore | None = None,
                               seed: bool = True) -> DataFrame:
    """Daily upsert of the reduced monthly fact; returns the months through as_of.

    A small table records which days have been applied, so days can arrive in
    any order and arrays still cover every applied day. Days since `start` that
    no run has applied yet, because it is the first one or some were skipped,
    are filled in before, unless `seed` is off.
    """
    store = _store(spark, source_dir, store)
    table, day = "host_activity_reduced", facts.as_date(as_of)
    month_start = day.replace(day=1)
    events = _events(spark, source_dir)
    missing = _missing_days(store, table, facts.as_date(start), day - dt.timedelta(days=1)) if seed else []
    if missing:
        daily = facts.daily_metrics(facts.events_between(events, missing[0], missing[-1])).where(F.col("day").isin(missing))
        months = _months(store, table, "month", facts.HOST_REDUCED, missing[0], missing[-1])
        applied = store.read(f"{table}_days", DAYS).select("day").union(
            spark.createDataFrame([(d,) for d in missing], "day date"))
        store.overwrite_partitions(facts.reduced_fact_fill(months, daily, applied), table, ["month"])
        _record_days(spark, store, table, missing)
    daily = facts.daily_metrics(facts.events_between(events, day, day))
    latest = store.read_partition(f"{table}_days", "month", month_start, DAYS).agg(F.max("day")).first()[0] or day
    month = store.read_partition(table, "month", month_start, facts.HOST_REDUCED)
    step = facts.reduced_fact_step(month, daily, day, max(latest, day).day)
    store.overwrite_partitions(step, table, ["month"])
    _record_days(spark, store, table, [day])
    stored = _months(store, table, "month", facts.HOST_REDUCED, start, day)
    length = F.when(F.col("month") == F.lit(month_start), day.day).otherwise(31)
    until = stored.withColumns({c: F.slice(c, F.lit(1), length) for c in ("hits_array", "unique_visitors_array")})
    return until.where(F.exists("hits_array", lambda hits: hits > 0))


def host_activity_reduced_backfill(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                                   start: str = START, store: TableStore | None = None) -> DataFrame:
    """The reduced monthly fact for every month through as_of, in one pass, stored by month."""
    store = _store(spark, source_dir, store)
    events = facts.events_between(_events(spark, source_dir), start, as_of)
    reduced = facts.reduced_fact_backfill(facts.daily_metrics(events), start, as_of)
    store.overwrite_partitions(reduced, "host_activity_reduced", ["month"])
    first, last = facts.as_date(start), facts.as_date(as_of)
    _record_days(spark, store, "host_activity_reduced",
                 [first + dt.timedelta(days=i) for i in range((last - first).days + 1)])
    return _months(store, "host_activity_reduced", "month", facts.HOST_REDUCED, start, as_of)


def host_monthly_rollup(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                        start: str = START) -> DataFrame:
    """Monthly totals, active days and peak day per host from the reduced fact."""
    events = facts.events_between(_events(spark, source_dir), start, as_of)
    reduced = facts.reduced_fact_backfill(facts.daily_metrics(events), start, as_of)
    return facts.monthly_rollup(reduced)


def approx_host_daily_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits and approximate distinct signed-in visitors per host and day."""
    return facts.approx_daily_visitors(_events(spark, source_dir))


def _refresh_days(spark, source_dir, store, table, columns, stored_day) -> None:
    """Stores every day that new event files touch; stored_day(events) returns its rows.

    Such a day is built from all its events and replaces what was stored of it.
    """
    log = InputLog(store, table, table_path(source_dir, "web_events"))
    if log.new:
        touched = facts.with_event_day(log.read(["event_time"])).select("day").distinct()
        days = sorted(row["day"] for row in touched.collect())
        if days:
            events = facts.events_between(_events(spark, source_dir).select(*columns), days[0], days[-1])
            rows = stored_day(facts.with_event_day(events).where(F.col("day").isin(days)))
            store.overwrite_partitions(rows, table, ["day"])
        log.record()


def _stored_days(store, table, schema, first_day, last_day) -> DataFrame:
    """Rows of `table` from `first_day` through `last_day`; None leaves an end open."""
    rows = store.read(table, schema)
    if first_day:
        rows = rows.where(F.col("day") >= F.lit(facts.as_date(first_day)))
    return rows.where(F.col("day") <= F.lit(facts.as_date(last_day))) if last_day else rows


def host_visitors_in_range(spark: SparkSession, source_dir: str, first_day: str | None = None,
                           last_day: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Rows and exact distinct signed-in visitors per host over any range of days.

    Daily visitor counts cannot be added up, since people come back. So each
    day is stored once with one bit per visitor, and a range is answered by
    merging the bits of its days, without the events. Visitors get consecutive
    numbers when first seen, which keeps the bitmaps dense. New event files are
    stored first; by default the range is that of all days with events.
    """
    store = _store(spark, source_dir, store)

    def bitmaps(events: DataFrame) -> DataFrame:
        visits = store.publish(events.groupBy("day", "host", "user_id").agg(F.count("*").alias("hits")),
                               "host_visits")
        known = store.read("visitor_numbers", VISITOR_NUMBERS)
        first = (known.agg(F.max("number")).first()[0] or 0) + 1
        new = facts.visitor_numbers(visits.join(known, "user_id", "left_anti"), first)
        store.overwrite_partition(new, "visitor_numbers", "first", first)
        return facts.visitor_bitmaps(visits, store.read("visitor_numbers", VISITOR_NUMBERS))

    _refresh_days(spark, source_dir, store, "host_visitors", ["host", "user_id", "event_time"], bitmaps)
    return facts.visitors_in_bitmaps(_stored_days(store, "host_visitors", facts.HOST_VISITORS, first_day, last_day))


def top_pages_by_host(spark: SparkSession, source_dir: str, first_day: str | None = None,
                      last_day: str | None = None, store: TableStore | None = None) -> DataFrame:
    """The ten most requested pages of every host over any range of days.

    Per host and day, only pages with more than 0.1% of its requests are
    stored, so a count is at most 0.1% of the host's requests too low, and
    exact for hosts with fewer than 1,000. A range is answered from these
    days, without the events. New event files are stored first.
    """
    store = _store(spark, source_dir, store)

    def pages(events: DataFrame) -> DataFrame:
        page = F.regexp_extract("url", r"^[^?#]*", 0).alias("page")
        return facts.frequent_pages(events.groupBy("day", "host", page).agg(F.count("*").alias("requests")))

    _refresh_days(spark, source_dir, store, "host_pages", ["host", "url", "event_time"], pages)
    return facts.top_pages(_stored_days(store, "host_pages", facts.HOST_PAGES, first_day, last_day))


def host_traffic_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a host's daily hits moved to a new level, a sign of broken tracking or a changed feed."""
    daily = facts.with_event_day(_events(spark, source_dir).select("host", "event_time")).groupBy("host", "day").agg(
        F.count("*").alias("hits"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    return shifts.level_shifts(daily, first or facts.as_date(START), last or facts.as_date(START))


def bot_traffic_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each host's daily hits from crawler browsers."""
    return facts.crawler_share(_events(spark, source_dir), read_table(spark, source_dir, "devices"))


# Reference SQL (DuckDB, raw tables as views).

_DAYS_SQL = """
ev AS (SELECT host, user_id, device_id, CAST(CAST(event_time AS TIMESTAMP) AS DATE) AS day FROM web_events),
dm AS (SELECT host, day, count(*)::BIGINT AS hits, count(DISTINCT user_id)::BIGINT AS uv
       FROM ev GROUP BY host, day)"""

HOSTS_CUMULATED_SQL = f"""WITH {_DAYS_SQL}
SELECT host, date_trunc('month', day)::DATE AS month_start, list(day ORDER BY day) AS host_activity_datelist
FROM dm WHERE day BETWEEN DATE '{START}' AND DATE '{AS_OF}' GROUP BY host, month_start"""

HOST_DAILY_METRICS_SQL = f"WITH {_DAYS_SQL} SELECT host, day, hits, uv AS unique_visitors FROM dm"

_REDUCED_SQL = _DAYS_SQL + f""",
hm AS (SELECT DISTINCT host, date_trunc('month', day)::DATE AS month FROM dm
       WHERE day BETWEEN DATE '{START}' AND DATE '{AS_OF}'),
sp AS (SELECT host, month,
              CAST(unnest(generate_series(month, least(last_day(month), DATE '{AS_OF}'), INTERVAL 1 DAY))
                   AS DATE) AS d FROM hm),
red AS (SELECT sp.host, sp.month, list(coalesce(dm.hits, 0)::BIGINT ORDER BY sp.d) AS hits_array,
               list(coalesce(dm.uv, 0)::BIGINT ORDER BY sp.d) AS unique_visitors_array
        FROM sp LEFT JOIN dm ON dm.host = sp.host AND dm.day = sp.d GROUP BY sp.host, sp.month)"""

HOST_ACTIVITY_REDUCED_SQL = f"WITH {_REDUCED_SQL} SELECT * FROM red"

HOST_MONTHLY_ROLLUP_SQL = f"""WITH {_DAYS_SQL},
hm AS (SELECT host, date_trunc('month', day)::DATE AS month, day, hits, uv FROM dm
       WHERE day BETWEEN DATE '{START}' AND DATE '{AS_OF}')
SELECT host, month, sum(hits)::BIGINT AS total_hits, sum(uv)::BIGINT AS visitor_days,
       count(*) FILTER (WHERE hits > 0)::INTEGER AS active_days,
       day(arg_max(day, hits * 100 - day(day)))::INTEGER AS peak_day
FROM hm GROUP BY host, month"""

HOST_VISITORS_IN_RANGE_SQL = f"""WITH {_DAYS_SQL}
SELECT host, count(*)::BIGINT AS hits, count(DISTINCT user_id)::BIGINT AS visitors FROM ev GROUP BY host"""

# Exact counts: equal to the job's where no host has 1,000 requests.
TOP_PAGES_BY_HOST_SQL = """
WITH p AS (SELECT host, regexp_extract(url, '^[^?#]*') AS page, count(*)::BIGINT AS requests
           FROM web_events GROUP BY ALL)
SELECT host, row_number() OVER (PARTITION BY host ORDER BY requests DESC, page)::INTEGER AS position, page, requests
FROM p QUALIFY position <= 10"""

APPROX_HOST_DAILY_VISITORS_SQL = f"WITH {_DAYS_SQL} SELECT host, day, hits, uv AS approx_visitors FROM dm"

BOT_TRAFFIC_SHARE_SQL = """
WITH bots AS (SELECT DISTINCT device_id FROM devices WHERE lower(browser_type) LIKE '%bot'),
ev AS (SELECT host, CAST(CAST(event_time AS TIMESTAMP) AS DATE) AS day,
              device_id IN (SELECT device_id FROM bots) AS is_bot FROM web_events)
SELECT host, day, count(*)::BIGINT AS hits, count(*) FILTER (WHERE is_bot)::BIGINT AS bot_hits,
       (count(*) FILTER (WHERE is_bot))::DOUBLE / count(*) AS bot_share
FROM ev GROUP BY host, day"""
