"""Column expressions built only from Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of an event time: date, time, optional fraction of up to 6 digits.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# IPv4 dotted text: four decimal parts, range-checked separately.
IPV4_PATTERN = r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_text(c) -> Column:
    """Timestamp from UTC text 'yyyy-MM-dd HH:mm:ss[.ffffff]'; NULL if invalid.

    The text is read as a UTC instant whatever the session time zone is, and
    impossible calendar values (Feb 30, hour 25) give NULL instead of failing.
    """
    c = as_col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def utc_wall(ts) -> Column:
    """Shift a timestamp so its session-zone rendering shows the UTC wall clock."""
    return F.to_utc_timestamp(as_col(ts), F.current_timezone())


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall(ts))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def ipv4_number(c) -> Column:
    """IPv4 dotted text as an unsigned 32-bit number in a bigint; NULL otherwise."""
    c = as_col(c)
    pieces = F.split(c, r"\.")
    parts = [F.get(pieces, i).try_cast("bigint") for i in range(4)]
    valid = c.rlike(IPV4_PATTERN)
    for p in parts:
        valid = valid & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, number)


def typed_empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")


def rating_band(total: Column, count: Column) -> Column:
    """Quality band of a mean rating given as an exact (sum, count) pair.

    Comparing the sum with threshold times count keeps the band exact: a
    mean of exactly 7.0 is 'average', never 'good' through rounding.
    Bands: above 8 star, above 7 good, above 6 average, else bad; NULL when
    no rating is known.
    """
    return (F.when(count == 0, F.lit(None).cast("string"))
             .when(total > count * 8, "star")
             .when(total > count * 7, "good")
             .when(total > count * 6, "average")
             .otherwise("bad"))
