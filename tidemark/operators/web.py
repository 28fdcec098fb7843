"""Web-event rules and batch jobs: validation, layout checks, sessions, lateness, geo lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.functions.columns import ipv4_number, parse_utc_text, utc_date
from tidemark.functions.frames import is_small

# Declared schema of the raw web events (never inferred from files).
RAW_EVENT_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("device_id", LongType()),
    StructField("ip", StringType()),
    StructField("host", StringType()),
    StructField("url", StringType()),
    StructField("referrer", StringType()),
    StructField("event_time", StringType()),
])

PROCESSED_COLUMNS = ["ip", "event_time", "referrer", "host", "url", "user_id", "device_id"]
SESSION_COLUMNS = ["start_session", "end_session", "ip", "host", "web_events"]
GEO_COLUMNS = ["country_code", "country", "region", "city"]

# Referrer prefixes accepted by the file-layout check.
REFERRER_PREFIXES = ("http://", "https://", "android-app://")


def rejection_reason(ts: Column, host: Column) -> Column:
    """Why a raw event is invalid, or NULL when it is valid."""
    return (F.when(ts.isNull(), F.lit("invalid event_time"))
             .when(host.isNull() | (F.trim(host) == ""), F.lit("empty host")))


def validate_events(raw: DataFrame) -> DataFrame:
    """Typed event time plus `reject_reason` (NULL for valid rows)."""
    ts = parse_utc_text("event_time")
    out = raw.withColumn("__ts", ts)
    out = out.withColumn("reject_reason", rejection_reason(F.col("__ts"), F.col("host")))
    return out


def processed_events(raw: DataFrame) -> DataFrame:
    """Valid rows with a typed event time, in the processed-table column order."""
    v = validate_events(raw).where(F.col("reject_reason").isNull())
    return v.select("ip", F.col("__ts").alias("event_time"), "referrer", "host", "url", "user_id", "device_id")


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Invalid rows, unchanged, with the reason they were rejected."""
    v = validate_events(raw).where(F.col("reject_reason").isNotNull())
    return v.select(*RAW_EVENT_SCHEMA.fieldNames(), "reject_reason")


def layout_violations(raw: DataFrame) -> DataFrame:
    """Per column, rows that break the expected layout, counted in one scan."""
    ts = parse_utc_text("event_time")
    ip = F.col("ip")
    ip_ok = ip.isNull() | ip.contains(":") | ipv4_number(ip).isNotNull()
    ref = F.col("referrer")
    ref_ok = ref.isNull() | (ref == "")
    for p in REFERRER_PREFIXES:
        ref_ok = ref_ok | ref.startswith(p)
    rules = {
        "user_id": F.lit(False),
        "device_id": F.lit(False),
        "ip": ~ip_ok,
        "host": F.col("host").isNull() | (F.trim("host") == ""),
        "url": F.col("url").isNull() | ~F.col("url").startswith("/"),
        "referrer": ~ref_ok,
        "event_time": ts.isNull(),
    }
    counts = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                     *[F.count_if(rule).alias(name) for name, rule in rules.items()])
    stacked = counts.select("total_rows", F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("bad_rows")) for name in rules
    ])).alias("r"))
    return stacked.select("r.column_name", "total_rows", "r.bad_rows",
                          (F.col("r.bad_rows") / F.col("total_rows")).alias("bad_share"))


def sessionize(events: DataFrame, keys: list[str], time_col: str, gap: str, count_col: str,
               bucket_seconds: int = 3600, flags: dict[str, Column] | None = None) -> DataFrame:
    """Event-time sessions per key: a new session after a gap strictly over `gap`.

    Columns: keys, start_session (first event), end_session (last event
    plus the gap), n (rows with non-NULL `count_col`), and for each entry of
    `flags` whether any event of the session had it.

    Two levels so that a hot key is not sorted in one task: sessions are
    first built inside (key, hour) buckets; a session can only continue into
    a neighbour bucket when it starts within `gap` of its bucket's start or
    ends (last event plus gap) at or after its bucket's end. Only those edge
    sessions, at most two per key and bucket, are merged across buckets.
    """
    bucket_us = bucket_seconds * 1_000_000
    gap_expr = F.expr(f"INTERVAL {gap}")
    b = F.floor(F.unix_micros(F.col(time_col)) / bucket_us)
    # Session bounds come from aggregates (first and last event), not from
    # the session-window struct: a filter on the struct alone would be pushed
    # below the aggregation, before sessions are merged.
    flags = flags or {}
    local = (events.where(F.col(time_col).isNotNull())
             .groupBy(F.session_window(time_col, gap).alias("__sw"), *keys, b.alias("__b"))
             .agg(F.count(count_col).alias("n"), F.min(time_col).alias("start_session"),
                  F.max(time_col).alias("__last"),
                  *[F.bool_or(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()]))
    local = local.select(*keys, "__b", "start_session",
                         (F.col("__last") + gap_expr).alias("end_session"), "n", *flags)
    bucket_start = F.timestamp_micros(F.col("__b") * bucket_us)
    bucket_end = F.timestamp_micros((F.col("__b") + 1) * bucket_us)
    edge = (F.col("start_session") < bucket_start + gap_expr) | (F.col("end_session") >= bucket_end)
    # Interior sessions keep their bucket as window partition (each is its
    # own group); a key's edge sessions share partition -1 and are chained
    # in start order. One pass, no union of two copies of the sessions.
    part = F.when(edge, F.lit(-1).cast("long")).otherwise(F.col("__b"))
    local = local.withColumn("__part", part)
    w = Window.partitionBy(*keys, "__part").orderBy("start_session")
    starts_new = F.coalesce(F.col("start_session") > F.lag("end_session").over(w), F.lit(True))
    grouped = local.withColumn("__new", starts_new.cast("int")).withColumn(
        "__g", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy(*keys, "__part", "__g").agg(
        F.min("start_session").alias("start_session"), F.max("end_session").alias("end_session"),
        F.sum("n").alias("n"), *[F.bool_or(name).alias(name) for name in flags]).drop("__part", "__g")


def web_sessions(processed: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """IP-host sessions of processed events; web_events counts rows with an IP."""
    s = sessionize(processed, ["ip", "host"], "event_time", gap, "ip")
    return s.select("start_session", "end_session", "ip", "host", F.col("n").cast("bigint").alias("web_events"))


def url_path(url) -> Column:
    """The path part of a URL: everything before the first '?'."""
    return F.split(F.col(url) if isinstance(url, str) else url, r"\?", 2)[0]


# Funnel steps of a shop visit, by URL path.
FUNNEL_STEPS = {
    "product": lambda p: p.startswith("/product/"),
    "cart": lambda p: p == "/cart",
    "checkout": lambda p: p.startswith("/checkout"),
    "order": lambda p: p.startswith("/order"),
}


def session_funnel(processed: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Per host and day of session start: sessions, and sessions that reached
    a product page, the cart, the checkout and an order page.

    Step flags ride along the session aggregation (OR-ed inside local
    sessions and again when edge sessions merge), so no event is joined
    back to its session.
    """
    path = url_path("url")
    flags = {f"{name}_sessions": rule(path) for name, rule in FUNNEL_STEPS.items()}
    s = sessionize(processed, ["ip", "host"], "event_time", gap, "ip", flags=flags)
    per_day = s.groupBy("host", utc_date("start_session").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(F.col(name)).alias(name) for name in flags])
    return per_day.withColumn("order_rate", F.col("order_sessions") / F.col("sessions"))


def _rounded_mean(total: Column, count: Column) -> Column:
    """Mean of non-negative integers rounded half away from zero, exact; NULL for no rows."""
    return F.when(count > 0, F.floor((total * 2 + count) / (count * 2))).cast("bigint")


def session_events_by_host(sessions: DataFrame) -> DataFrame:
    """Sessions with an IP, and the rounded and exact mean events per session, per host."""
    per_host = sessions.groupBy("host").agg(
        F.count("ip").alias("sessions"), F.sum("web_events").cast("bigint").alias("__total"))
    return per_host.select(
        "host", "sessions", _rounded_mean(F.col("__total"), F.col("sessions")).alias("avg_web_events"),
        F.when(F.col("sessions") > 0, F.col("__total") / F.col("sessions")).alias("mean_exact"))


def session_events_for_host(sessions: DataFrame, host: str) -> DataFrame:
    """The same measure for one host; one row even when the host has no sessions."""
    one = sessions.where(F.col("host") == host).agg(
        F.count("ip").alias("sessions"), F.coalesce(F.sum("web_events"), F.lit(0)).alias("__total"))
    return one.select(F.lit(host).alias("host"), "sessions",
                      _rounded_mean(F.col("__total"), F.col("sessions")).alias("avg_web_events"))


def session_length_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of events and duration per session, per host.

    Quantile sketches merge map-side; rank error is at most 1/accuracy of
    the session count.
    """
    dur = (F.unix_micros("end_session") - F.unix_micros("start_session")) / 1e6
    qs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    per_host = sessions.groupBy("host").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("web_events", qs, accuracy).alias("__e"),
        F.percentile_approx(dur, qs, accuracy).alias("__d"))
    return per_host.select(
        "host", "sessions",
        *[F.col("__e")[i].cast("bigint").alias(f"events_p{p}") for i, p in enumerate((50, 90, 99))],
        *[F.col("__d")[i].cast("double").alias(f"duration_p{p}") for i, p in enumerate((50, 90, 99))])


def ip_range_blocks(ranges: DataFrame, block_bits: int = 16) -> DataFrame:
    """IP ranges keyed by every /16 block they cover, for an equi-join on the block.

    Non-overlapping ranges cover each block a bounded number of times, so the
    exploded lookup stays near (ranges + 65,536) rows.
    """
    return ranges.select(
        "ip_from", "ip_to", *GEO_COLUMNS,
        F.explode(F.sequence(F.shiftright("ip_from", block_bits), F.shiftright("ip_to", block_bits)))
         .alias("__block"))


def disjoint_ranges(ranges: DataFrame, block_bits: int = 16) -> DataFrame:
    """Split possibly overlapping IP ranges into disjoint pieces.

    The range ends cut the address space into elementary pieces; each piece
    covered by some range takes the geography of the covering range with
    the greatest ip_from (the most specific one). Non-overlapping input comes
    back unchanged in meaning. The lookup is small and fixed in size; the
    ordering of its cut points is a window over those points alone.
    """
    valid = ranges.where(F.col("ip_from") <= F.col("ip_to"))
    cuts = valid.select(F.col("ip_from").alias("lo")).union(
        valid.select((F.col("ip_to") + 1).alias("lo"))).distinct()
    pieces = cuts.select("lo", (F.lead("lo").over(Window.orderBy("lo")) - 1).alias("hi")).where(
        F.col("hi").isNotNull())
    blocks = ip_range_blocks(valid, block_bits).select(
        F.col("__block").alias("__rb"), F.col("ip_from").alias("__from"), F.col("ip_to").alias("__to"),
        F.struct(*GEO_COLUMNS).alias("__geo"))
    starts = pieces.withColumn("__sb", F.shiftright("lo", block_bits))
    cover = starts.join(blocks, (F.col("__sb") == F.col("__rb"))
                        & F.col("lo").between(F.col("__from"), F.col("__to")), "inner")
    owner = cover.groupBy("lo", "hi").agg(F.max_by("__geo", "__from").alias("g"))
    return owner.select(F.col("lo").alias("ip_from"), F.col("hi").alias("ip_to"),
                        *[F.col(f"g.{c}").alias(c) for c in GEO_COLUMNS])


def has_overlaps(ranges: DataFrame) -> bool:
    """True when some range starts before an earlier-starting range ends."""
    w = Window.orderBy("ip_from").rowsBetween(Window.unboundedPreceding, -1)
    starts_inside = F.col("ip_from") <= F.max("ip_to").over(w)
    return ranges.select(starts_inside.alias("o")).where("o").limit(1).count() > 0


def geo_enrich(events: DataFrame, ranges: DataFrame, block_bits: int = 16) -> DataFrame:
    """Add country, region and city of the IPv4 range holding each event's IP.

    An equi-join on the address block plus a range predicate replaces a
    nested-loop range join; IPv6, malformed or unmatched addresses get NULLs.
    When ranges overlap they are made disjoint first, so every event gets
    exactly one row. The blocks are broadcast if the table of ranges is small.
    Works on streaming and batch events alike (a stream-static join).
    """
    valid = ranges.where(F.col("ip_from") <= F.col("ip_to"))
    source = disjoint_ranges(valid, block_bits) if has_overlaps(valid) else valid
    blocks = ip_range_blocks(source, block_bits)
    if is_small(valid):
        blocks = F.broadcast(blocks)
    num = ipv4_number("ip")
    ev = events.withColumn("__num", num).withColumn("__block", F.shiftright("__num", block_bits))
    cond = ((ev["__block"] == blocks["__block"])
            & ev["__num"].between(blocks["ip_from"], blocks["ip_to"]))
    j = ev.join(blocks, cond, "left")
    return j.select(*[ev[c] for c in events.columns], *[blocks[c] for c in GEO_COLUMNS])


def late_arrivals(raw: DataFrame, chunk_rows: int = 1_000_000, allowed_lateness_hours: int = 12) -> DataFrame:
    """How late events arrive relative to everything delivered before them, per UTC day.

    Arrival order is file order: (file modification time, file, row index).
    An event is late by (latest event time delivered before it) - (its own
    event time) when that is positive. The running maximum is computed in
    chunks of rows: inside a chunk with a window, across chunks with a small
    window over per-chunk maxima, so no single task sees the whole table.
    """
    ev = raw.select(parse_utc_text("event_time").alias("ts"),
                    F.col("_metadata.file_path").alias("__file"),
                    F.col("_metadata.file_modification_time").alias("__mtime"),
                    F.col("_metadata.row_index").alias("__row"))
    ev = ev.withColumn("__chunk", F.floor(F.col("__row") / chunk_rows))
    w_in = (Window.partitionBy("__file", "__chunk").orderBy("__row")
            .rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("__local_prev", F.max("ts").over(w_in))
    chunks = ev.groupBy("__mtime", "__file", "__chunk").agg(F.max("ts").alias("__chunk_max"))
    w_chunks = Window.orderBy("__mtime", "__file", "__chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("__file", "__chunk", F.max("__chunk_max").over(w_chunks).alias("__before"))
    j = ev.join(chunks, ["__file", "__chunk"], "left")
    prior = F.greatest("__local_prev", "__before")
    late_s = (F.unix_micros(prior) - F.unix_micros("ts")) / 1e6
    j = j.where(F.col("ts").isNotNull()).withColumn(
        "lateness", F.when(late_s > 0, late_s).otherwise(F.lit(0.0)))
    late = F.col("lateness") > 0
    per_day = j.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.max("lateness").alias("max_lateness_seconds"),
        F.percentile_approx(F.when(late, F.col("lateness")), F.array(F.lit(0.5), F.lit(0.99)), 10000)
         .alias("__q"),
        F.count_if(F.col("lateness") > allowed_lateness_hours * 3600).alias("beyond_allowed_lateness"))
    return per_day.select(
        "day", "events", "late_events", (F.col("late_events") / F.col("events")).alias("late_share"),
        F.col("__q")[0].alias("p50_lateness_seconds"), F.col("__q")[1].alias("p99_lateness_seconds"),
        "max_lateness_seconds", "beyond_allowed_lateness")


def late_event_impact(events: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Per day of session start, what dropping the events marked `too_late` would change.

    Sessions are built with and without these events. Sessions of one address
    and host lie more than `gap` apart, so their number is bounded by time,
    and each part that would remain is matched to its session in order.
    """
    keys = ["ip", "host"]
    marked = events.withColumn("dropped", F.when(F.col("too_late"), 1))
    whole = sessionize(marked, keys, "event_time", gap, "dropped")
    parts = sessionize(marked.where(~F.col("too_late")), keys, "event_time", gap, "dropped")
    both = (whole.select(*keys, "start_session", F.col("start_session").alias("session"), "n")
            .unionByName(parts.select(*keys, "start_session"), allowMissingColumns=True))
    # A session comes before a part that starts with it.
    order = Window.partitionBy(*keys).orderBy("start_session", F.col("session").isNull())
    owned = both.withColumn("owner", F.last("session", ignorenulls=True).over(order))
    sessions = owned.groupBy(*keys, "owner").agg(
        F.max("n").alias("dropped"), F.count_if(F.col("session").isNull()).alias("parts"))
    changed = F.col("dropped") > 0
    return (sessions.groupBy(utc_date("owner").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(changed).alias("changed_sessions"),
                 F.count_if(F.col("parts") == 0).alias("lost_sessions"),
                 F.count_if(F.col("parts") > 1).alias("split_sessions"),
                 F.sum("dropped").cast("bigint").alias("dropped_events"))
            .withColumn("changed_share", F.col("changed_sessions") / F.col("sessions")))


def merge_sessions(sessions: DataFrame, within: str) -> DataFrame:
    """`sessions` of an address and host joined where they touch, those with different `within` kept apart.

    end_session includes the allowed gap, so two sessions are one if the later
    starts no later than the earlier ends. The result depends neither on the
    order nor on the grouping of merges.
    """
    w = Window.partitionBy("ip", "host", within).orderBy("start_session", "end_session")
    end_before = F.max("end_session").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("start_session") > end_before, F.lit(True)).cast("int")
    numbered = sessions.withColumn("starts", starts).withColumn(
        "number", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("ip", "host", within, "number").agg(
        F.min("start_session").alias("start_session"), F.max("end_session").alias("end_session"),
        F.sum("web_events").cast("bigint").alias("web_events")).select(*SESSION_COLUMNS, within)


def sessions_by_day(events: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Sessions of each UTC day's events alone, with their day; merge_days() joins them over midnight."""
    days = sessionize(events.withColumn("day", utc_date("event_time")), ["ip", "host", "day"], "event_time", gap, "ip")
    return days.withColumn("web_events", F.col("n").cast("bigint")).select(*SESSION_COLUMNS, "day")


def merge_days(sessions: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Whole sessions from those of sessions_by_day().

    Only sessions that reach the first or last minutes of their day can go on
    in another one, so all others stay as they are.
    """
    midnight = F.timestamp_micros(F.unix_date("day") * F.lit(86_400_000_000))
    edge = ((F.col("start_session") <= midnight + F.expr(f"INTERVAL {gap}"))
            | (F.col("end_session") >= midnight + F.expr("INTERVAL 1 DAY")))
    return merge_sessions(sessions.withColumn("part", F.when(~edge, F.col("day"))), "part").drop("part")


def peak_sessions(sessions: DataFrame, minutes: int = 15) -> DataFrame:
    """Per host and UTC day: open sessions, the most of them at one moment, and the earliest such moment.

    A session is open from its start up to, but not at, its end. Sessions are
    cut at every quarter of an hour (`minutes`, which has to divide a day); the
    starts and ends inside such a stretch are swept in order, so that no task
    sweeps all sessions of a host.
    """
    stretch, day_us = minutes * 60_000_000, 86_400_000_000
    start, end = F.unix_micros("start_session"), F.unix_micros("end_session")
    pieces = sessions.select("host", start.alias("start"), end.alias("end")).where("end > start").withColumn(
        "stretch", F.explode(F.sequence(F.floor(F.col("start") / stretch), F.floor((F.col("end") - 1) / stretch))))
    begin = F.col("stretch") * stretch
    # A session counts for a day in its first piece of that day.
    first = (F.col("start") >= begin) | (begin % day_us == 0)
    moves = pieces.select("host", "stretch", F.inline(F.array(
        F.struct(F.greatest("start", begin).alias("at"), F.lit(1).alias("change"), first.cast("int").alias("opened")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("opened")))))
    moves = (moves.where(F.col("at") < begin + stretch).groupBy("host", "stretch", "at")
             .agg(F.sum("change").alias("change"), F.sum("opened").alias("opened")))
    sweep = Window.partitionBy("host", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = moves.withColumn("open", F.sum("change").over(sweep))
    most = F.max(F.struct("open", (-F.col("at")).alias("before")))
    return (swept.groupBy("host", utc_date(F.timestamp_micros("at")).alias("day"))
            .agg(F.sum("opened").alias("open_sessions"), most.alias("most"))
            .select("host", "day", "open_sessions", F.col("most.open").alias("peak_sessions"),
                    F.timestamp_micros(-F.col("most.before")).alias("peak_at")))
