"""User-device activity jobs: daily activity, cumulative date lists, bitmasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import facts
from tidemark.operators.quality import CheckFailed, require_unique_keys
from tidemark.sources.raw import read_events, read_table
from tidemark.sources.store import TableStore

START = "2023-01-01"
AS_OF = "2023-01-31"


def _activity(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """Daily activity, of the days start..end only where they are given."""
    events = read_events(spark, source_dir)
    if start:
        events = facts.events_between(events, start, end)
    return facts.daily_activity(events, read_table(spark, source_dir, "devices"))


def _store(spark, source_dir, store):
    return store or TableStore.for_source(spark, source_dir)


def user_devices_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct user, browser and day combinations of signed-in events on known devices."""
    return _activity(spark, source_dir)


def user_devices_cumulated_load(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                                start: str = START, store: TableStore | None = None,
                                seed: bool = True) -> DataFrame:
    """Daily job: yesterday's stored date lists plus today's activity, stored by date.

    The step reads only the events of `as_of` (a range filter pushed into the
    scan). Where no snapshot of yesterday is stored, `seed` builds it from the
    events before `as_of`; stored snapshots stay as they are.
    """
    store = _store(spark, source_dir, store)
    day = facts.as_date(as_of)
    yesterday = day - dt.timedelta(days=1)
    events = read_events(spark, source_dir)
    devices_df = read_table(spark, source_dir, "devices")
    if seed and store.read_partition("user_devices_cumulated", "date", yesterday, facts.USER_DEVICES).isEmpty():
        history = facts.daily_activity(facts.events_between(events, start, yesterday), devices_df)
        store.overwrite_partition(facts.datelist_snapshot(history, start, yesterday),
                                  "user_devices_cumulated", "date", yesterday)
    prev = store.read_partition("user_devices_cumulated", "date", yesterday, facts.USER_DEVICES)
    today = facts.daily_activity(facts.events_between(events, day, day), devices_df)
    step = facts.cumulate_datelist(prev, today, day)
    store.overwrite_partition(step, "user_devices_cumulated", "date", day)
    stored = store.read_partition("user_devices_cumulated", "date", day, facts.USER_DEVICES)
    if stored.where(F.col("user_id").isNull()).limit(1).count():
        raise CheckFailed("user_devices_cumulated: NULL user_id")
    require_unique_keys(stored.fillna("\u0000", ["browser_type"]),
                        ["user_id", "browser_type", "date"], "user_devices_cumulated")
    return stored


def user_devices_cumulated_backfill(spark: SparkSession, source_dir: str, start: str = START,
                                    end: str = AS_OF, store: TableStore | None = None) -> DataFrame:
    """Every daily date-list snapshot of a range, stored by date."""
    store = _store(spark, source_dir, store)
    snaps = facts.cumulate_datelist_backfill(_activity(spark, source_dir, start, end), start, end)
    store.overwrite_partitions(snaps, "user_devices_cumulated", ["date"])
    return store.read("user_devices_cumulated", facts.USER_DEVICES).where(
        F.col("date").between(F.lit(facts.as_date(start)), F.lit(facts.as_date(end))))


def _snapshot(spark, source_dir, as_of, start=START):
    return facts.datelist_snapshot(_activity(spark, source_dir, start, as_of), start, as_of)


def user_devices_datelist_int(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """32-day activity bitmask and bit string per user and browser."""
    return facts.datelist_int(_snapshot(spark, source_dir, as_of), as_of)


def user_activity_l7_l28(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily, weekly and monthly activity flags and counts from the bitmask."""
    return facts.activity_windows(facts.datelist_int(_snapshot(spark, source_dir, as_of), as_of))


def user_devices_datelist_map(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """One row per user with a map from browser type to its date list."""
    return facts.datelist_map(_snapshot(spark, source_dir, as_of))


# Reference SQL (DuckDB, raw tables as views).

_ACT_SQL = """
dev AS (SELECT DISTINCT device_id, browser_type FROM devices),
act AS (SELECT DISTINCT CAST(e.user_id AS VARCHAR) AS user_id, dev.browser_type,
               CAST(CAST(e.event_time AS TIMESTAMP) AS DATE) AS day
        FROM web_events e JOIN dev ON dev.device_id = e.device_id WHERE e.user_id IS NOT NULL)"""

USER_DEVICES_DAILY_ACTIVITY_SQL = f"WITH {_ACT_SQL} SELECT * FROM act"

_SNAP_SQL = _ACT_SQL + f""",
snap AS (SELECT user_id, browser_type, list(day ORDER BY day DESC) AS device_activity_datelist,
                DATE '{AS_OF}' AS date
         FROM act WHERE day BETWEEN DATE '{START}' AND DATE '{AS_OF}' GROUP BY user_id, browser_type)"""

USER_DEVICES_CUMULATED_LOAD_SQL = f"WITH {_SNAP_SQL} SELECT * FROM snap"

USER_DEVICES_CUMULATED_BACKFILL_SQL = f"""WITH {_ACT_SQL},
r AS (SELECT * FROM act WHERE day BETWEEN DATE '{START}' AND DATE '{AS_OF}'),
p AS (SELECT user_id, browser_type, min(day) AS first FROM r GROUP BY user_id, browser_type),
d AS (SELECT user_id, browser_type,
             CAST(unnest(generate_series(first, DATE '{AS_OF}', INTERVAL 1 DAY)) AS DATE) AS date FROM p)
SELECT d.user_id, d.browser_type,
       (SELECT list(r.day ORDER BY r.day DESC) FROM r WHERE r.user_id = d.user_id
          AND r.browser_type IS NOT DISTINCT FROM d.browser_type AND r.day <= d.date)
         AS device_activity_datelist,
       d.date
FROM d"""

_INT_SQL = _ACT_SQL + f""",
ages AS (SELECT user_id, browser_type, DATE '{AS_OF}' - day AS age
         FROM act WHERE day BETWEEN DATE '{START}' AND DATE '{AS_OF}'),
mask AS (SELECT user_id, browser_type,
                sum(CASE WHEN age BETWEEN 0 AND 31 THEN (1::BIGINT << (31 - age)) ELSE 0 END)::BIGINT AS m,
                count(*) FILTER (WHERE age BETWEEN 0 AND 6)::INTEGER AS l7,
                count(*) FILTER (WHERE age BETWEEN 0 AND 27)::INTEGER AS l28,
                bool_or(age = 0) AS daily
         FROM ages GROUP BY user_id, browser_type)"""

USER_DEVICES_DATELIST_INT_SQL = f"""WITH {_INT_SQL}
SELECT user_id, browser_type, DATE '{AS_OF}' AS date, m AS datelist_int, lpad(bin(m), 32, '0') AS datelist_bits
FROM mask"""

USER_ACTIVITY_L7_L28_SQL = f"""WITH {_INT_SQL}
SELECT user_id, browser_type, l7 AS days_active_l7, l28 AS days_active_l28, daily AS is_daily_active,
       l7 > 0 AS is_weekly_active, l28 > 0 AS is_monthly_active
FROM mask"""

USER_DEVICES_DATELIST_MAP_SQL = f"""WITH {_SNAP_SQL}
SELECT user_id, map_from_entries(list((browser_type, device_activity_datelist) ORDER BY browser_type))
         AS browser_datelists, DATE '{AS_OF}' AS date
FROM snap WHERE browser_type IS NOT NULL GROUP BY user_id"""
