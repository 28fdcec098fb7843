"""Data-quality checks: keys, dimension domains, file layout, references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """A data-quality check found rows that must not be published."""


def key_problems(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows with a NULL key part and distinct keys held twice or more.

    One aggregation by key (map-side combined), then a global sum.
    """
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("__n"))), F.lit(0)).alias("null_keys"),
        F.count_if(~any_null & (F.col("__n") > 1)).alias("duplicate_keys"))


def require_unique_keys(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise CheckFailed when `df` has a NULL or repeated key (one small job)."""
    row = key_problems(df, keys).first()
    if row["null_keys"] or row["duplicate_keys"]:
        raise CheckFailed(f"{what}: {row['null_keys']} rows with NULL key parts, "
                          f"{row['duplicate_keys']} repeated keys on {keys}")


def unexpected_values(df: DataFrame, table_name: str, allowed: dict[str, list[str]]) -> DataFrame:
    """Values outside the known set of each column, with their row counts.

    Exact comparison (case and blanks count); NULLs are reported as one
    row with a NULL value. One scan per table: the checked columns are
    stacked, then counted map-side by (column, value).
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in allowed
    ])).alias("s")).select("s.*")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    outside = None
    for c, values in allowed.items():
        term = (F.col("column_name") == c) & ~F.col("value").isin(*values)
        outside = term if outside is None else outside | term
    bad = counts.where(F.col("value").isNull() | outside)
    return bad.select(F.lit(table_name).alias("table_name"), "column_name", "value", "rows")


def key_report(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """One row: rows, NULL keys, repeated keys, excess rows and exact repeats.

    Rows are counted by key. Equal rows have equal keys, so whole rows are
    only compared where a key is held more than once.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null |= F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count("*").alias("n"))
    counts = per_key.agg(
        F.sum("n").alias("rows"), F.sum(F.when(any_null, F.col("n"))).alias("null_keys"),
        F.count_if(~any_null & (F.col("n") > 1)).alias("duplicate_keys"),
        F.count_if(~any_null).alias("keys"), F.lit(0).alias("exact_repeats"))
    repeated = per_key.where("n > 1").select([F.col(k).alias(f"__{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"__{k}"))
    copies = (df.join(repeated, same, "left_semi").groupBy(*df.columns).agg(F.count("*").alias("__n"))
              .agg(F.sum(F.col("__n") - 1).alias("exact_repeats")))
    totals = counts.unionByName(copies, allowMissingColumns=True).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts.columns])
    return totals.select(
        F.lit(table_name).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"), "rows", "null_keys",
        "duplicate_keys", (F.col("rows") - F.col("null_keys") - F.col("keys")).alias("excess_rows"), "exact_repeats")


def orphan_report(child: DataFrame, child_name: str, ref: str, parent: DataFrame, parent_name: str,
                  parent_key: str) -> DataFrame:
    """One row: child rows, NULL references, and references to no parent row.

    Child references are counted per value before the join, so the join
    sees each value once.
    """
    refs = child.groupBy(F.col(ref).alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
    keys = (parent.select(F.col(parent_key).alias("__ref")).where(F.col("__ref").isNotNull())
            .distinct().withColumn("__found", F.lit(True)))
    j = refs.join(keys, "__ref", "left")
    orphan = F.col("__ref").isNotNull() & F.col("__found").isNull()
    totals = j.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__ref").isNull(), F.col("__n"))), F.lit(0)).cast("bigint")
         .alias("null_refs"),
        F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("bigint").alias("orphans"),
        F.count_if(orphan).cast("bigint").alias("orphan_values"))
    return totals.select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"), "*")


def nth_business_day_deadline(month: Column, n: Column, hour: int = 7, holidays: list[str] = ()) -> Column:
    """hour:00 UTC on the nth weekday (Mon-Fri, not a holiday) of the month after `month`."""
    first = F.add_months(F.trunc(month, "month"), 1)
    days = F.sequence(first, F.date_add(first, 27))
    hol = F.array(*[F.lit(h).cast("date") for h in holidays]) if holidays else F.array().cast("array<date>")
    business = F.filter(days, lambda d: (F.weekday(d) < 5) & ~F.array_contains(hol, d))
    day = F.element_at(business, n)
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def sla_breaches(loads: DataFrame, business_days: dict[str, int], hour: int = 7,
                 holidays: list[str] = ()) -> DataFrame:
    """Monthly report loads that are missing or came after their deadline.

    `loads` is a load log (report, month, loaded_at). `business_days` maps each
    report to the business day of the next month on which it is due, at
    hour:00 UTC. Every report is expected for every month between the first
    and the last in the log; its load time is the earliest one logged. A load
    that never came counts once its deadline lies before the latest load in
    the log; loaded_at and hours_late are NULL then.
    """
    known = loads.where(F.col("report").isin(list(business_days))).select(
        "report", F.trunc("month", "month").alias("month"), "loaded_at")
    first = known.groupBy("report", "month").agg(F.min("loaded_at").alias("loaded_at"))
    due = F.explode(F.create_map(*[F.lit(x) for pair in business_days.items() for x in pair]))
    expected = (known.agg(F.min("month").alias("low"), F.max("month").alias("high"), F.max("loaded_at").alias("latest"))
                .where("low IS NOT NULL")
                .select("latest", F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month"))
                .select("latest", "month", due.alias("report", "day"))
                .withColumn("deadline", nth_business_day_deadline(F.col("month"), F.col("day"), hour, holidays)))
    late = F.when(F.col("loaded_at").isNull(), F.col("deadline") < F.col("latest")).otherwise(
        F.col("loaded_at") > F.col("deadline"))
    hours = (F.unix_micros("loaded_at") - F.unix_micros("deadline")) / 3.6e9
    return expected.join(first, ["report", "month"], "left").where(late).select(
        "report", "month", "deadline", "loaded_at", hours.alias("hours_late"))
