"""Cumulative dimensions and type-2 slowly changing dimensions.

A cumulative snapshot holds, per entity and period, everything known so far:
an array of all items, the latest class, and whether the entity was active
in the period. A type-2 table collapses consecutive periods with equal
tracked values into one row with inclusive start and end periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, FloatType, IntegerType, StringType,
                               StructField, StructType)

from tidemark.functions.columns import rating_band, typed_empty_array

FILM = StructType([
    StructField("year", IntegerType()),
    StructField("film", StringType()),
    StructField("votes", IntegerType()),
    StructField("rating", FloatType()),
    StructField("filmid", StringType()),
])

SNAPSHOT = StructType([
    StructField("actorid", StringType()),
    StructField("actor", StringType()),
    StructField("current_year", IntegerType()),
    StructField("films", ArrayType(FILM)),
    StructField("quality_class", StringType()),
    StructField("is_active", BooleanType()),
])

SCD = StructType([
    StructField("actorid", StringType()),
    StructField("actor", StringType()),
    StructField("quality_class", StringType()),
    StructField("is_active", BooleanType()),
    StructField("start_year", IntegerType()),
    StructField("end_year", IntegerType()),
    StructField("current_year", IntegerType()),
])

FILM_TYPE = "struct<year:int,film:string,votes:int,rating:float,filmid:string>"
FILMS_TYPE = f"array<{FILM_TYPE}>"


def _film_struct() -> Column:
    return F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FILM.fields])


def actor_years(credits: DataFrame) -> DataFrame:
    """One row per (actorid, year) with films: the yearly grain of every job.

    Identical credit rows count once: each (actorid, year) collects the set
    of its distinct rows (combined map-side) and every measure is read from
    that set. Ratings are read as their one-decimal values and kept as an
    exact (sum, count) pair so bands never round.
    Columns: actorid, year, film_count, rating_sum, rating_count, films
    (distinct film structs, newest-first order within the year), name
    (smallest actor name of the year), band.
    """
    row = F.struct("actor", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FILM.fields])
    sets = credits.groupBy("actorid", "year").agg(F.collect_set(row).alias("__rows"))
    rated = F.filter("__rows", lambda r: r["rating"].isNotNull())
    zero = F.lit(0).cast("decimal(20,1)")
    yearly = sets.select(
        "actorid", "year",
        F.size(F.array_distinct(F.transform("__rows", lambda r: r["filmid"]))).cast("bigint").alias("film_count"),
        F.when(F.size(rated) > 0, F.aggregate(
            rated, zero, lambda acc, r: (acc + r["rating"].cast("decimal(3,1)")).cast("decimal(20,1)")))
         .alias("rating_sum"),
        F.size(rated).cast("bigint").alias("rating_count"),
        F.sort_array(F.array_distinct(F.transform(
            "__rows", lambda r: F.struct(*[r[f.name].alias(f.name) for f in FILM.fields]))), asc=False)
         .alias("films"),
        F.array_min(F.transform("__rows", lambda r: r["actor"])).alias("name"))
    return yearly.withColumn("band", rating_band(F.col("rating_sum"), F.col("rating_count")))


def quality_class(credits: DataFrame) -> DataFrame:
    """Mean rating and quality band per actor and year with films."""
    yearly = actor_years(credits)
    return yearly.select(
        "actorid", "year", "film_count",
        F.when(F.col("rating_count") > 0, F.col("rating_sum").cast("double") / F.col("rating_count"))
         .alias("avg_rating"),
        F.col("band").alias("quality_class"))


def actor_snapshot(credits: DataFrame, as_of: int) -> DataFrame:
    """The cumulative snapshot of year `as_of`, computed straight from history.

    Equal to folding `cumulate_dimension` from the first year; used to seed
    an incremental load and as its check.
    """
    yearly = actor_years(credits.where(F.col("year") <= as_of))
    per_actor = yearly.groupBy("actorid").agg(
        F.sort_array(F.flatten(F.collect_list("films")), asc=False).alias("films"),
        F.max_by(F.struct("year", "band", "name"), "year").alias("latest"))
    return per_actor.select(
        "actorid",
        F.col("latest.name").alias("actor"),
        F.lit(as_of).cast("int").alias("current_year"),
        F.col("films").cast(FILMS_TYPE),
        F.col("latest.band").alias("quality_class"),
        (F.col("latest.year") == as_of).alias("is_active"))


def cumulate_dimension(prev: DataFrame, credits: DataFrame, as_of: int) -> DataFrame:
    """Next yearly snapshot: last year's snapshot extended with this year's films.

    This year's films go in front (they are the newest), an idle actor keeps
    films, class and name and turns inactive, a new actor starts a snapshot.
    """
    today = actor_years(credits.where(F.col("year") == as_of)).select(
        "actorid", F.col("films").alias("new_films"), "band", "name",
        F.lit(True).alias("seen"))
    before = prev.select("actorid", F.col("actor").alias("prev_actor"),
                         F.col("films").alias("prev_films"),
                         F.col("quality_class").alias("prev_class"))
    joined = before.join(today, "actorid", "full")
    seen = F.coalesce(F.col("seen"), F.lit(False))
    return joined.select(
        "actorid",
        F.when(seen, F.col("name")).otherwise(F.col("prev_actor")).alias("actor"),
        F.lit(as_of).cast("int").alias("current_year"),
        F.concat(F.coalesce("new_films", typed_empty_array(FILM_TYPE)),
                 F.coalesce("prev_films", typed_empty_array(FILM_TYPE))).cast(FILMS_TYPE)
         .alias("films"),
        F.when(seen, F.col("band")).otherwise(F.col("prev_class")).alias("quality_class"),
        seen.alias("is_active"))


def cumulate_dimension_backfill(credits: DataFrame, as_of: int) -> DataFrame:
    """Every yearly snapshot from each actor's first year through `as_of`.

    A per-actor spine of years (gap years included) is joined to the yearly
    grain, then running aggregates over the actor's years build each
    snapshot. The window holds one row per actor-year, never raw credits.
    """
    yearly = actor_years(credits.where(F.col("year") <= as_of))
    spine = (yearly.groupBy("actorid").agg(F.min("year").alias("first_year"))
             .select("actorid", F.explode(F.sequence("first_year", F.lit(as_of))).alias("current_year")))
    rows = spine.join(yearly.withColumnRenamed("year", "current_year"), ["actorid", "current_year"], "left")
    running = (Window.partitionBy("actorid").orderBy("current_year")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    active = F.col("films").isNotNull()
    latest = F.last(F.when(active, F.struct(F.col("band").alias("band"), F.col("name").alias("name"))),
                    ignorenulls=True).over(running)
    return rows.select(
        "actorid",
        latest["name"].alias("actor"),
        F.col("current_year").cast("int"),
        # Yearly lists arrive oldest year first, each sorted newest first:
        # reversing the list of years and flattening keeps the total order.
        F.flatten(F.reverse(F.collect_list("films").over(running))).cast(FILMS_TYPE).alias("films"),
        latest["band"].alias("quality_class"),
        active.alias("is_active"))


def change_streaks(snapshots: DataFrame, keys: list[str], period: str, tracked: list[str]) -> DataFrame:
    """Previous values, a change flag and a streak number per entity and period.

    Values are compared NULL-safely, so NULL to a value is a change and NULL
    to NULL is not. The first period of an entity is never a change.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    out = snapshots
    for c in tracked:
        out = out.withColumn(f"previous_{c}", F.lag(c).over(w))
    changed = None
    for c in tracked:
        term = ~F.col(c).eqNullSafe(F.col(f"previous_{c}"))
        changed = term if changed is None else changed | term
    first = F.lag(period).over(w).isNull()
    out = out.withColumn("change_indicator", F.when(first, 0).when(changed, 1).otherwise(0))
    return out.withColumn(
        "streak_identifier",
        F.sum("change_indicator").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def scd2_backfill(snapshots: DataFrame, as_of: int) -> DataFrame:
    """Type-2 history of (quality_class, is_active) per actor as of a year.

    Each maximal run of equal values becomes one row with inclusive start and
    end years; `actor` is the name in the run's last year.
    """
    streaks = change_streaks(snapshots.where(F.col("current_year") <= as_of),
                             ["actorid"], "current_year", ["quality_class", "is_active"])
    runs = streaks.groupBy("actorid", "streak_identifier").agg(
        F.min("current_year").alias("start_year"),
        F.max("current_year").alias("end_year"),
        F.max_by(F.struct("actor", "quality_class", "is_active"), "current_year").alias("last"))
    return runs.select(
        "actorid", F.col("last.actor").alias("actor"),
        F.col("last.quality_class").alias("quality_class"),
        F.col("last.is_active").alias("is_active"),
        F.col("start_year").cast("int"), F.col("end_year").cast("int"),
        F.lit(as_of).cast("int").alias("current_year"))


def scd2_incremental(history: DataFrame, snapshot: DataFrame, as_of: int) -> DataFrame:
    """Advance a type-2 history by one year from that year's snapshot.

    Closed rows stay; an open row whose values equal the snapshot (NULL-safe)
    is extended to `as_of`; a changed actor keeps its old row and opens a
    one-year row; a new actor opens a row; an actor missing from the
    snapshot keeps its row. One full join, then each side emits one or two
    rows through `inline`.
    """
    closed = history.where(F.col("end_year") < as_of - 1)
    open_rows = history.where(F.col("end_year") >= as_of - 1).select(
        "actorid", F.struct("actor", "quality_class", "is_active", "start_year", "end_year").alias("old"))
    snap = snapshot.select(
        "actorid", F.struct("actor", "quality_class", "is_active").alias("new"))
    joined = open_rows.join(snap, "actorid", "full")
    row_type = "struct<actor:string,quality_class:string,is_active:boolean,start_year:int,end_year:int>"

    def row(src: str, start: Column, end: Column) -> Column:
        return F.struct(F.col(f"{src}.actor").alias("actor"),
                        F.col(f"{src}.quality_class").alias("quality_class"),
                        F.col(f"{src}.is_active").alias("is_active"),
                        start.cast("int").alias("start_year"),
                        end.cast("int").alias("end_year")).cast(row_type)

    old = row("old", F.col("old.start_year"), F.col("old.end_year"))
    fresh = row("new", F.lit(as_of), F.lit(as_of))
    extended = row("new", F.col("old.start_year"), F.lit(as_of))
    same = (F.col("old.quality_class").eqNullSafe(F.col("new.quality_class"))
            & F.col("old.is_active").eqNullSafe(F.col("new.is_active")))
    emitted = (F.when(F.col("old").isNull(), F.array(fresh))
                .when(F.col("new").isNull(), F.array(old))
                .when(same, F.array(extended))
                .otherwise(F.array(old, fresh)))
    advanced = joined.select("actorid", F.inline(emitted))
    kept = closed.select("actorid", "actor", "quality_class", "is_active", "start_year", "end_year")
    return advanced.unionByName(kept).withColumn("current_year", F.lit(as_of).cast("int")).select(
        *SCD.fieldNames())


def scd2_as_of(history: DataFrame, year: int) -> DataFrame:
    """Rows of a type-2 history valid in `year` (start_year <= year <= end_year).

    One row per actor known by that year: the point-in-time view used to
    join facts of a year to the dimension values that held then.
    """
    return history.where((F.col("start_year") <= year) & (F.col("end_year") >= year)).withColumn(
        "valid_year", F.lit(year).cast("int"))


def credit_key_conflicts(credits: DataFrame, keys: list[str]) -> DataFrame:
    """Natural keys held by more than one row, and whether those rows differ.

    Exact comparison: NULL equals NULL, case and blanks matter. Rows are
    first collapsed to distinct rows with their multiplicity (map-side
    combined), so a hot key never ships its raw rows to one task.
    """
    counted = credits.groupBy(*credits.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = counted.groupBy(*keys).agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1).withColumn("conflicting", F.col("distinct_rows") > 1)
