"""Business jobs: order state, profit and growth reports, user growth, experiments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.columns import parse_utc_text, utc_date, utc_month
from tidemark.operators import experiments as ex
from tidemark.operators import kpis, web
from tidemark.operators.facts import as_date
from tidemark.operators.quality import require_unique_keys
from tidemark.plans.web import IPV4_NUMBER_SQL
from tidemark.sources.raw import read_events, read_table
from tidemark.sources.store import TableStore

EXPERIMENTS = ["shipping_text", "sheet_mask_menu", "points_no_expiry"]

# Known values of the order dimensions (exact text).
ORDER_STATUSES = ["placed", "shipped", "delivered", "cancelled", "returned"]
SHIP_COUNTRIES = ["US", "CA", "GB", "DE", "FR", "BR", "IN", "JP", "KR", "AU", "MX", "SG", "TW", "NG"]
CURRENCIES = ["USD"]

SHEET_MASK_PAGE = "/category/sheet-masks"
SHEET_MASK_ITEM = "sheet_mask"
VISIT_GAP = "30 minutes"
CHEAP_ORDER = 49.00
ORDERS_PER_RANGE = 1_000_000


def _t(spark, source_dir, name):
    return read_table(spark, source_dir, name)


def _timed(events: DataFrame) -> DataFrame:
    """Events with a valid time, as a timestamp."""
    return events.withColumn("event_time", parse_utc_text("event_time")).where(F.col("event_time").isNotNull())


def _store(spark, source_dir, store):
    return store or TableStore.for_source(spark, source_dir)


def unit_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and profit per user from the latest booked order versions."""
    return kpis.unit_profit(kpis.booked_orders(_t(spark, source_dir, "purchases")))


def _report_orders(spark, source_dir):
    return kpis.usd_orders(kpis.booked_orders(_t(spark, source_dir, "purchases")))


def monthly_profit_report(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Monthly profit report, published per month only when its checks pass.

    A month is held back when any latest order version of the month has a
    status or ship country outside the known sets, or a currency other than
    US dollars (compared without case or blanks). The report must also have
    one row per month. A new edition of the report replaces the old one, also
    where a month no longer passes; the job returns the new edition.
    """
    store = _store(spark, source_dir, store)
    latest = kpis.latest_versions(_t(spark, source_dir, "purchases"))
    bad = (~F.col("status").isin(*ORDER_STATUSES) | ~F.col("ship_country").isin(*SHIP_COUNTRIES)
           | ~F.upper(F.trim("currency")).isin(*CURRENCIES))
    checks = latest.groupBy(utc_month("ordered_at").alias("month")).agg(
        F.count_if(F.coalesce(bad, F.lit(True))).alias("bad_rows"))
    report = kpis.monthly_profit(_report_orders(spark, source_dir))
    require_unique_keys(report, ["month"], "monthly_profit_report")
    passing = report.join(checks.where(F.col("bad_rows") == 0).select("month"), "month", "left_semi")
    return store.publish(passing, "monthly_profit_report").select(
        "month", "orders", "revenue", "cost", "profit", "margin")


def monthly_growth_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change in revenue and order count."""
    return kpis.month_over_month(kpis.monthly_profit(_report_orders(spark, source_dir)))


def daily_user_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, retained, resurrected and churned signed-in users per day."""
    events = _timed(read_events(spark, source_dir))
    # One aggregation feeds both the signed-in user-days and the day range.
    days = events.groupBy(utc_date("event_time").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    active = days.where(F.col("user_id").isNotNull()).select("user_id", "day")
    return kpis.daily_growth(active, days.select("day"))


def weekly_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each week's new signed-in users active again in each later week."""
    events = web.processed_events(read_events(spark, source_dir))
    return kpis.weekly_retention(kpis.user_days(events))


def monthly_engagement_report(spark: SparkSession, source_dir: str,
                              store: TableStore | None = None) -> DataFrame:
    """Monthly engagement, published per month only when the layout check passes.

    Only requests of signed-in users count. A month is held back while the
    time of one of them starts with the month but does not fit the expected
    layout, and all months while a time names no month at all: such a request
    may belong to any of them. Returns the published report.
    """
    store = _store(spark, source_dir, store)
    signed_in = read_events(spark, source_dir).where("user_id IS NOT NULL")
    held_back = signed_in.where(parse_utc_text("event_time").isNull()).select(
        F.concat(F.substring("event_time", 1, 7), F.lit("-01")).try_cast("date").alias("unclear")).distinct()
    report = kpis.monthly_engagement(_timed(signed_in)).join(
        held_back, F.expr("unclear IS NULL OR unclear = month"), "left_anti")
    return store.publish(report, "monthly_engagement_report").select(
        "month", "mau", "avg_dau", "events", "events_per_user")


def order_versions_upsert(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                          feed: DataFrame | None = None) -> DataFrame:
    """Merge the order change feed into the stored current-state table.

    The table is partitioned by ranges of order_id. Changes mostly concern
    recent orders, whose ids lie together, so a merge rewrites few ranges, and
    none where the batch brings no newer version. Replaying a batch, or
    splitting the feed differently, gives the same table.
    """
    store = _store(spark, source_dir, store)
    purchases = _t(spark, source_dir, "purchases")
    batch = kpis.latest_versions(feed if feed is not None else purchases).withColumn(
        "order_range", F.expr(f"order_id div {ORDERS_PER_RANGE}"))
    schema = StructType([*purchases.schema.fields, StructField("order_range", LongType())])
    known = store.read("orders_current", schema).select("order_range", "order_id", F.col("updated_at").alias("known"))
    newer = batch.join(known, ["order_range", "order_id"], "left").where("known IS NULL OR updated_at > known")
    store.upsert(newer.drop("known"), "orders_current", ["order_id"], ["order_range"], schema)
    return store.read("orders_current", schema).select(*purchases.columns)


def order_propensity(spark: SparkSession, source_dir: str, as_of: str = "2023-02-14",
                     store: TableStore | None = None) -> DataFrame:
    """Chance of every known user to order in the two weeks after `as_of`, to decide who gets a discount.

    The same estimate as of two weeks earlier is compared with the orders since
    then; how well it did is stored as order_propensity_quality.
    """
    day = as_date(as_of)
    before = day - dt.timedelta(days=14)
    visits = _timed(read_events(spark, source_dir)).where("user_id IS NOT NULL").select(
        "user_id", utc_date("event_time").alias("day"))
    orders = _t(spark, source_dir, "purchases").where("user_id IS NOT NULL").select(
        "user_id", "order_id", utc_date("ordered_at").alias("day"), utc_date("updated_at").alias("known"))
    quality = kpis.chance_quality(kpis.order_chances(visits, orders, before), kpis.buyers_between(orders, before, day))
    _store(spark, source_dir, store).publish(quality.withColumn("as_of", F.lit(before)), "order_propensity_quality")
    return kpis.order_chances(visits, orders, day)


def experiment_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable 50/50 cells of every signed-in user for each experiment."""
    users = read_events(spark, source_dir).where(F.col("user_id").isNotNull()).select("user_id")
    return ex.assign_cells(users, EXPERIMENTS)


def _live_orders(spark, source_dir):
    return kpis.latest_versions(_t(spark, source_dir, "purchases")).where(
        (F.col("status") != "cancelled") & F.col("user_id").isNotNull())


def shipping_text_experiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """US visitors converting to orders under $49, and US packages, per cell."""
    events = web.processed_events(read_events(spark, source_dir))
    # Many events share a user and an address; each pair is located once.
    visitors = events.where(F.col("user_id").isNotNull()).select("user_id", "ip").distinct()
    geo = web.geo_enrich(visitors, _t(spark, source_dir, "ip_ranges"))
    units = geo.where(F.col("country_code") == "US").select("user_id")
    cells = ex.assign_cells(units, ["shipping_text"])
    us = F.col("ship_country") == "US"
    per_user = _live_orders(spark, source_dir).groupBy("user_id").agg(
        F.max(us & (F.col("order_total") < F.lit(CHEAP_ORDER).cast("decimal(12,2)"))).alias("converted"),
        F.sum(F.when(us, F.col("packages"))).alias("packages"))
    rows = cells.join(per_user, "user_id", "left").select(
        "cell", F.coalesce("converted", F.lit(False)).alias("converted"),
        F.coalesce("packages", F.lit(0)).alias("packages"))
    return ex.two_proportion_by_cell(rows, "converted", "packages")


def sheet_mask_menu_experiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sheet-mask page visits and sheet-mask items bought per user, per cell."""
    raw = read_events(spark, source_dir)
    cells = ex.assign_cells(raw.where(F.col("user_id").isNotNull()).select("user_id"), ["sheet_mask_menu"])
    path = F.split(F.col("url"), r"\?", 2)[0]
    visits = (raw.where(F.col("user_id").isNotNull() & (path == SHEET_MASK_PAGE)).distinct()
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("page_visits")))
    items = _live_orders(spark, source_dir).groupBy("user_id").agg(F.sum(F.size(F.filter(
        "categories", lambda c: c == SHEET_MASK_ITEM))).alias("items"))
    rows = cells.join(visits, "user_id", "left").join(items, "user_id", "left").select(
        "cell", F.coalesce("page_visits", F.lit(0)).alias("page_visits"),
        F.coalesce("items", F.lit(0)).alias("items"))
    return ex.welch_by_cell(rows, "page_visits", ["items"])


def points_expiry_experiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site visits (30-minute sessions) and items ordered per user, per cell."""
    signed_in = read_events(spark, source_dir).where(F.col("user_id").isNotNull())
    events = web.processed_events(signed_in)
    cells = ex.assign_cells(signed_in.select("user_id"), ["points_no_expiry"])
    visits = web.sessionize(events, ["user_id"], "event_time", VISIT_GAP, "user_id").groupBy(
        "user_id").agg(F.count(F.lit(1)).alias("site_visits"))
    items = _live_orders(spark, source_dir).groupBy("user_id").agg(F.sum("item_count").alias("items"))
    rows = cells.join(visits, "user_id", "left").join(items, "user_id", "left").select(
        "cell", F.coalesce("site_visits", F.lit(0)).alias("site_visits"),
        F.coalesce("items", F.lit(0)).alias("items"))
    return ex.welch_by_cell(rows, "site_visits", ["items"])


def experiment_profit_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per user of treatment against control, for every experiment."""
    return ex.profit_by_cell(experiment_assignment(spark, source_dir), unit_profit(spark, source_dir))


def experiment_profit_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """The range in which each experiment's effect on profit per user plausibly lies."""
    return ex.profit_intervals(experiment_assignment(spark, source_dir), unit_profit(spark, source_dir))


def profit_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's profit has moved since its first report, as orders changed later."""
    loads = (_t(spark, source_dir, "report_loads").where("report = 'profit' AND loaded_at IS NOT NULL")
             .groupBy(F.trunc("month", "month").alias("month")).agg(F.min("loaded_at").alias("first_loaded_at")))
    return kpis.profit_restatements(_t(spark, source_dir, "purchases"), loads)


def order_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booked order with the outside site that last brought its buyer in."""
    touches = kpis.outside_touches(_timed(read_events(spark, source_dir)))
    return kpis.attribute_orders(kpis.booked_orders(_t(spark, source_dir, "purchases")), touches)


# Reference SQL (DuckDB, raw tables as views).

_ORDERS_SQL = """
lv AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
                                   FROM purchases) WHERE rn = 1),
bk AS (SELECT * FROM lv WHERE status NOT IN ('cancelled', 'returned'))"""

UNIT_PROFIT_SQL = f"""WITH {_ORDERS_SQL}
SELECT user_id, count(*)::BIGINT AS orders, sum(order_total)::DECIMAL(22,2) AS revenue,
       coalesce(sum(order_cost), 0)::DECIMAL(22,2) AS cost,
       count(*) FILTER (WHERE order_cost IS NULL)::BIGINT AS missing_cost,
       (sum(order_total) - coalesce(sum(order_cost), 0))::DECIMAL(22,2) AS profit
FROM bk WHERE user_id IS NOT NULL GROUP BY user_id"""

_MONTHLY_SQL = _ORDERS_SQL + """,
mp AS (SELECT date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS month, count(*)::BIGINT AS orders,
              sum(order_total)::DECIMAL(22,2) AS revenue, coalesce(sum(order_cost), 0)::DECIMAL(22,2) AS cost
       FROM bk WHERE upper(trim(currency)) = 'USD' GROUP BY 1)"""

MONTHLY_PROFIT_REPORT_SQL = f"""WITH {_MONTHLY_SQL}
SELECT month, orders, revenue, cost, (revenue - cost)::DECIMAL(22,2) AS profit,
       CASE WHEN revenue <> 0 THEN (revenue - cost)::DOUBLE / revenue::DOUBLE END AS margin
FROM mp"""

MONTHLY_GROWTH_REPORT_SQL = f"""WITH {_MONTHLY_SQL}
SELECT c.month, c.revenue, c.orders, p.revenue AS prev_revenue, p.orders AS prev_orders,
       CASE WHEN p.revenue <> 0 THEN c.revenue::DOUBLE / p.revenue::DOUBLE - 1 END AS revenue_growth,
       CASE WHEN p.orders <> 0 THEN c.orders::DOUBLE / p.orders::DOUBLE - 1 END AS orders_growth
FROM mp c LEFT JOIN mp p ON p.month = c.month - INTERVAL 1 MONTH"""

_EVENTS_SQL = """
ev AS (SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS t, url FROM web_events
       WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL AND trim(host) <> '')"""

DAILY_USER_GROWTH_SQL = f"""WITH {_EVENTS_SQL},
ud AS (SELECT DISTINCT user_id, t::DATE AS day FROM ev WHERE user_id IS NOT NULL),
fd AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY user_id),
days AS (SELECT unnest(generate_series(min(t)::DATE, max(t)::DATE, INTERVAL 1 DAY))::DATE AS day FROM ev)
SELECT d.day,
  (SELECT count(*) FROM ud WHERE ud.day = d.day)::BIGINT AS active_users,
  (SELECT count(*) FROM fd WHERE fd.first_day = d.day)::BIGINT AS new_users,
  (SELECT count(*) FROM ud a JOIN ud b ON a.user_id = b.user_id AND b.day = a.day - 1
    WHERE a.day = d.day)::BIGINT AS retained_users,
  (SELECT count(*) FROM ud a JOIN fd ON fd.user_id = a.user_id WHERE a.day = d.day AND fd.first_day < d.day
     AND NOT EXISTS (SELECT 1 FROM ud b WHERE b.user_id = a.user_id AND b.day = a.day - 1))::BIGINT
    AS resurrected_users,
  (SELECT count(*) FROM ud b WHERE b.day = d.day - 1
     AND NOT EXISTS (SELECT 1 FROM ud a WHERE a.user_id = b.user_id AND a.day = d.day))::BIGINT AS churned_users
FROM days d"""

MONTHLY_ENGAGEMENT_REPORT_SQL = f"""WITH {_EVENTS_SQL},
s AS (SELECT user_id, t::DATE AS day FROM ev WHERE user_id IS NOT NULL),
dd AS (SELECT date_trunc('month', day)::DATE AS month, day, count(DISTINCT user_id) AS dau FROM s GROUP BY 1, 2)
SELECT m.month, m.mau, (SELECT avg(dau) FROM dd WHERE dd.month = m.month) AS avg_dau, m.events,
       m.events / m.mau AS events_per_user
FROM (SELECT date_trunc('month', day)::DATE AS month, count(DISTINCT user_id)::BIGINT AS mau,
             count(*)::BIGINT AS events FROM s GROUP BY 1) m"""

ORDER_VERSIONS_UPSERT_SQL = f"WITH {_ORDERS_SQL} SELECT * FROM lv"

WEEKLY_RETENTION_COHORTS_SQL = f"""WITH {_EVENTS_SQL},
uw AS (SELECT DISTINCT user_id, date_trunc('week', t)::DATE AS week FROM ev WHERE user_id IS NOT NULL),
co AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS n FROM co GROUP BY cohort_week)
SELECT co.cohort_week, ((uw.week - co.cohort_week) // 7)::INTEGER AS week_offset, any_value(sz.n)::BIGINT AS cohort_users,
       count(*)::BIGINT AS active_users, count(*) / any_value(sz.n) AS retention
FROM uw JOIN co USING (user_id) JOIN sz USING (cohort_week) GROUP BY co.cohort_week, week_offset"""

_CELLS_SQL = """
cell_of AS (SELECT experiment, user_id,
                   CASE WHEN strpos('13579bdf', substr(md5(experiment || ':' || user_id::VARCHAR), 8, 1)) > 0
                        THEN 'treatment' ELSE 'control' END AS cell
            FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL) u,
                 (SELECT unnest(['shipping_text', 'sheet_mask_menu', 'points_no_expiry']) AS experiment) e)"""

EXPERIMENT_ASSIGNMENT_SQL = f"WITH {_CELLS_SQL} SELECT * FROM cell_of"

_LIVE_SQL = _ORDERS_SQL + """,
live AS (SELECT * FROM lv WHERE status <> 'cancelled' AND user_id IS NOT NULL)"""

_WELCH_SQL = """
agg AS (SELECT cell, count(*)::BIGINT AS units, sum({m})::BIGINT AS {m}, avg({m}) AS mean_{m},
               sum({x})::BIGINT AS {x}, avg({x}) AS mean_{x}, var_samp({m}) AS v FROM pu GROUP BY cell),
z AS (SELECT (t.mean_{m} - c.mean_{m}) / sqrt(t.v / t.units + c.v / c.units) AS z_stat
      FROM agg t, agg c WHERE t.cell = 'treatment' AND c.cell = 'control')
SELECT agg.cell, units, {m}, mean_{m}, {x}, mean_{x}, z.z_stat, coalesce(abs(z.z_stat) > 1.96, false) AS significant
FROM agg, z"""

SHEET_MASK_MENU_EXPERIMENT_SQL = f"""WITH {_CELLS_SQL}, {_LIVE_SQL},
pv AS (SELECT user_id, count(*) AS page_visits FROM (SELECT DISTINCT * FROM web_events
        WHERE user_id IS NOT NULL AND split_part(url, '?', 1) = '{SHEET_MASK_PAGE}') GROUP BY user_id),
it AS (SELECT user_id, sum(len(list_filter(categories, lambda c: c = '{SHEET_MASK_ITEM}'))) AS items
       FROM live GROUP BY user_id),
pu AS (SELECT c.cell, coalesce(pv.page_visits, 0) AS page_visits, coalesce(it.items, 0) AS items
       FROM cell_of c LEFT JOIN pv ON pv.user_id = c.user_id LEFT JOIN it ON it.user_id = c.user_id
       WHERE c.experiment = 'sheet_mask_menu'),
{_WELCH_SQL.format(m="page_visits", x="items")}"""

POINTS_EXPIRY_EXPERIMENT_SQL = f"""WITH {_CELLS_SQL}, {_LIVE_SQL}, {_EVENTS_SQL},
o AS (SELECT user_id, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END
                        AS is_new
      FROM ev WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t)),
sv AS (SELECT user_id, sum(is_new) AS site_visits FROM o GROUP BY user_id),
it AS (SELECT user_id, sum(item_count) AS items FROM live GROUP BY user_id),
pu AS (SELECT c.cell, coalesce(sv.site_visits, 0) AS site_visits, coalesce(it.items, 0) AS items
       FROM cell_of c LEFT JOIN sv ON sv.user_id = c.user_id LEFT JOIN it ON it.user_id = c.user_id
       WHERE c.experiment = 'points_no_expiry'),
{_WELCH_SQL.format(m="site_visits", x="items")}"""

SHIPPING_TEXT_EXPERIMENT_SQL = f"""WITH {_CELLS_SQL}, {_LIVE_SQL},
evi AS (SELECT user_id, ip FROM web_events
        WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL AND trim(host) <> '' AND user_id IS NOT NULL),
n AS (SELECT user_id, {IPV4_NUMBER_SQL} AS num FROM evi),
us AS (SELECT DISTINCT n.user_id FROM n JOIN ip_ranges r ON n.num BETWEEN r.ip_from AND r.ip_to
       WHERE r.country_code = 'US'),
pu AS (SELECT c.cell, coalesce(bool_or(l.ship_country = 'US' AND l.order_total < {CHEAP_ORDER}), false) AS converted,
              coalesce(sum(l.packages) FILTER (WHERE l.ship_country = 'US'), 0) AS packages
       FROM cell_of c JOIN us ON us.user_id = c.user_id LEFT JOIN live l ON l.user_id = c.user_id
       WHERE c.experiment = 'shipping_text' GROUP BY c.user_id, c.cell),
agg AS (SELECT cell, count(*)::BIGINT AS units, count(*) FILTER (WHERE converted)::BIGINT AS converters,
               sum(packages)::BIGINT AS packages FROM pu GROUP BY cell),
st AS (SELECT t.converters::DOUBLE / t.units AS pt, c.converters::DOUBLE / c.units AS pc,
              (t.converters + c.converters)::DOUBLE / (t.units + c.units) AS p, t.units AS nt, c.units AS nc
       FROM agg t, agg c WHERE t.cell = 'treatment' AND c.cell = 'control'),
zz AS (SELECT *, (pt - pc) / sqrt(p * (1 - p) * (1.0 / nt + 1.0 / nc)) AS z_stat FROM st)
SELECT agg.cell, agg.units, agg.converters, agg.converters::DOUBLE / agg.units AS conversion_rate, agg.packages,
       pt / pc - 1 AS lift, z_stat, coalesce(abs(z_stat) > 1.96, false) AS significant
FROM agg, zz"""

EXPERIMENT_PROFIT_IMPACT_SQL = f"""WITH up AS ({UNIT_PROFIT_SQL}), cells AS ({EXPERIMENT_ASSIGNMENT_SQL}),
agg AS (SELECT experiment, cell, count(*)::BIGINT AS units, count(profit)::BIGINT AS buyers,
               coalesce(sum(profit), 0)::DECIMAL(22,2) AS profit, var_samp(coalesce(profit, 0)::DOUBLE) AS v
        FROM cells LEFT JOIN up USING (user_id) GROUP BY experiment, cell),
z AS (SELECT t.experiment, (t.profit::DOUBLE / t.units - c.profit::DOUBLE / c.units)
                           / nullif(sqrt(t.v / t.units + c.v / c.units), 0) AS z_stat
      FROM agg t JOIN agg c USING (experiment) WHERE t.cell = 'treatment' AND c.cell = 'control')
SELECT experiment, cell, units, buyers, profit, profit::DOUBLE / units AS mean_profit, z_stat,
       coalesce(abs(z_stat) > 1.96, false) AS significant
FROM agg LEFT JOIN z USING (experiment)"""

PROFIT_RESTATEMENTS_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS month FROM purchases
           WHERE ordered_at IS NOT NULL),
l AS (SELECT date_trunc('month', month)::DATE AS month, min(loaded_at) AS first_loaded_at
      FROM report_loads WHERE report = 'profit' GROUP BY 1),
p AS (SELECT m.month, first_loaded_at FROM m LEFT JOIN l USING (month)),
v AS (SELECT p.month, 'then' AS state, q.*,
             row_number() OVER (PARTITION BY p.month, order_id ORDER BY updated_at DESC) AS rn
      FROM p JOIN purchases q ON q.updated_at <= p.first_loaded_at
      UNION ALL
      SELECT p.month, 'now', q.*, row_number() OVER (PARTITION BY p.month, order_id ORDER BY updated_at DESC)
      FROM p, purchases q),
f AS (SELECT month, state, count(*)::BIGINT AS orders, sum(order_total) AS revenue,
             sum(order_total) - coalesce(sum(order_cost), 0) AS profit
      FROM v WHERE rn = 1 AND status NOT IN ('cancelled', 'returned')
               AND date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE = month GROUP BY month, state)
SELECT p.month, first_loaded_at,
       CASE WHEN first_loaded_at IS NOT NULL THEN coalesce(r.orders, 0) END AS reported_orders,
       CASE WHEN first_loaded_at IS NOT NULL THEN coalesce(r.revenue, 0) END AS reported_revenue,
       CASE WHEN first_loaded_at IS NOT NULL THEN coalesce(r.profit, 0) END AS reported_profit,
       coalesce(c.orders, 0) AS orders, coalesce(c.revenue, 0) AS revenue, coalesce(c.profit, 0) AS profit,
       CASE WHEN first_loaded_at IS NOT NULL THEN coalesce(c.profit, 0) - coalesce(r.profit, 0) END AS profit_change
FROM p LEFT JOIN f r ON r.month = p.month AND r.state = 'then' LEFT JOIN f c ON c.month = p.month AND c.state = 'now'"""

ORDER_ATTRIBUTION_SQL = f"""WITH {_ORDERS_SQL},
e AS (SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS t, referrer, host,
             regexp_extract(substr(referrer, strpos(referrer, '://') + 3), '^[^/?#]*') AS site
      FROM web_events WHERE user_id IS NOT NULL AND contains(referrer, '://')),
tc AS (SELECT user_id, t, min(referrer) AS referrer FROM e
       WHERE t IS NOT NULL AND site <> '' AND lower(site) IS DISTINCT FROM lower(host) GROUP BY user_id, t)
SELECT order_id, bk.user_id, ordered_at, order_total, tc.referrer, tc.t AS touch_time
FROM bk ASOF LEFT JOIN tc ON bk.user_id = tc.user_id AND bk.ordered_at AT TIME ZONE 'UTC' >= tc.t"""
