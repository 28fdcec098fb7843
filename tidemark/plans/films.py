"""Film-credit jobs: actor quality classes, cumulative snapshots, type-2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dimensions as dim
from tidemark.operators.quality import require_unique_keys
from tidemark.sources.raw import read_table
from tidemark.sources.store import TableStore

AS_OF_YEAR = 2021


def _credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "actor_films")


def _store(spark, source_dir, store):
    return store or TableStore.for_source(spark, source_dir)


def actor_quality_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean film rating and quality band for every actor and year with films."""
    return dim.quality_class(_credits(spark, source_dir))


def actors_history_backfill(spark: SparkSession, source_dir: str, as_of: int = AS_OF_YEAR,
                            store: TableStore | None = None) -> DataFrame:
    """Build and store every yearly actor snapshot through `as_of` in one run."""
    store = _store(spark, source_dir, store)
    snaps = dim.cumulate_dimension_backfill(_credits(spark, source_dir), as_of)
    store.overwrite_partitions(snaps, "actors", ["current_year"])
    return store.read("actors", dim.SNAPSHOT).where(F.col("current_year") <= as_of)


def actors_cumulative_load(spark: SparkSession, source_dir: str, as_of: int = AS_OF_YEAR,
                           store: TableStore | None = None, seed: bool = True) -> DataFrame:
    """Yearly load: extend last year's stored snapshot with this year's films.

    Where no snapshot of last year is stored, `seed` builds it from the
    credit history first; stored snapshots stay as they are.
    """
    store = _store(spark, source_dir, store)
    credits = _credits(spark, source_dir)
    if seed and store.read_partition("actors", "current_year", as_of - 1, dim.SNAPSHOT).isEmpty():
        store.overwrite_partition(dim.actor_snapshot(credits, as_of - 1), "actors", "current_year", as_of - 1)
    prev = store.read_partition("actors", "current_year", as_of - 1, dim.SNAPSHOT)
    step = dim.cumulate_dimension(prev, credits, as_of)
    store.overwrite_partition(step, "actors", "current_year", as_of)
    return store.read_partition("actors", "current_year", as_of, dim.SNAPSHOT)


def actor_change_streaks(spark: SparkSession, source_dir: str, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Change flags and run numbers over every actor-year snapshot."""
    snaps = dim.cumulate_dimension_backfill(_credits(spark, source_dir), as_of)
    out = dim.change_streaks(snaps, ["actorid"], "current_year", ["quality_class", "is_active"])
    return out.select("actorid", "current_year", "quality_class", "is_active",
                      "previous_quality_class", "previous_is_active",
                      F.col("change_indicator").cast("int"),
                      F.col("streak_identifier").cast("bigint"))


def actors_scd_backfill(spark: SparkSession, source_dir: str, as_of: int = AS_OF_YEAR,
                        store: TableStore | None = None) -> DataFrame:
    """Type-2 history of actor class and activity as of `as_of`, stored by as-of year."""
    store = _store(spark, source_dir, store)
    snaps = dim.cumulate_dimension_backfill(_credits(spark, source_dir), as_of)
    scd = dim.scd2_backfill(snaps, as_of)
    store.overwrite_partitions(scd, "actors_scd", ["current_year"])
    stored = store.read_partition("actors_scd", "current_year", as_of, dim.SCD)
    require_unique_keys(stored, ["actorid", "start_year"], "actors_scd")
    return stored


def actors_scd_incremental(spark: SparkSession, source_dir: str, as_of: int = AS_OF_YEAR,
                           store: TableStore | None = None, seed: bool = True) -> DataFrame:
    """Advance the stored type-2 history from as_of - 1 to as_of.

    Where no history as of as_of - 1 is stored, `seed` builds it from the
    credits first; stored histories stay as they are.
    """
    store = _store(spark, source_dir, store)
    credits = _credits(spark, source_dir)
    if seed and store.read_partition("actors_scd", "current_year", as_of - 1, dim.SCD).isEmpty():
        snaps = dim.cumulate_dimension_backfill(credits, as_of - 1)
        store.overwrite_partition(dim.scd2_backfill(snaps, as_of - 1), "actors_scd", "current_year", as_of - 1)
    history = store.read_partition("actors_scd", "current_year", as_of - 1, dim.SCD)
    snapshot = dim.actor_snapshot(credits, as_of)
    step = dim.scd2_incremental(history, snapshot, as_of)
    store.overwrite_partition(step, "actors_scd", "current_year", as_of)
    return store.read_partition("actors_scd", "current_year", as_of, dim.SCD)


def actors_as_of_year(spark: SparkSession, source_dir: str, year: int = 2000,
                      as_of: int = AS_OF_YEAR) -> DataFrame:
    """Each actor's type-2 row valid in `year`, from the history as of `as_of`."""
    snaps = dim.cumulate_dimension_backfill(_credits(spark, source_dir), as_of)
    return dim.scd2_as_of(dim.scd2_backfill(snaps, as_of), year).select(
        "actorid", "actor", "quality_class", "is_active", "start_year", "end_year", "valid_year")


def actor_films_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits repeated or conflicting on (actorid, filmid)."""
    out = dim.credit_key_conflicts(_credits(spark, source_dir), ["actorid", "filmid"])
    return out.select("actorid", "filmid", F.col("rows").cast("bigint"),
                      F.col("distinct_rows").cast("bigint"), "conflicting")


# Reference SQL (DuckDB, raw tables as views) for the jobs above.

_YEARLY_SQL = """
d AS (SELECT DISTINCT actor, actorid, film, year, votes, rating, filmid FROM actor_films),
y AS (SELECT actorid, year, min(actor) AS name, count(DISTINCT filmid) AS film_count,
             sum(CAST(rating AS DECIMAL(3,1))) AS s, count(rating) AS n
      FROM d GROUP BY actorid, year),
yb AS (SELECT *, CASE WHEN n = 0 THEN NULL WHEN s > 8 * n THEN 'star' WHEN s > 7 * n THEN 'good'
                      WHEN s > 6 * n THEN 'average' ELSE 'bad' END AS band FROM y)"""

ACTOR_QUALITY_CLASS_SQL = f"""
WITH {_YEARLY_SQL}
SELECT actorid, year, film_count::BIGINT AS film_count, CAST(s AS DOUBLE) / n AS avg_rating,
       band AS quality_class
FROM yb"""

_SNAPSHOT_STREAKS_SQL = """
spine AS (SELECT actorid, unnest(generate_series(min(year), {as_of})) AS current_year
          FROM yb WHERE year <= {as_of} GROUP BY actorid),
snap AS (SELECT s.actorid, s.current_year::INTEGER AS current_year, yb.name, yb.band AS quality_class,
                yb.year = s.current_year AS is_active
         FROM spine s ASOF LEFT JOIN yb ON s.actorid = yb.actorid AND s.current_year >= yb.year),
ch AS (SELECT *, lag(quality_class) OVER w AS previous_quality_class,
              lag(is_active) OVER w AS previous_is_active,
              CASE WHEN lag(current_year) OVER w IS NULL THEN 0
                   WHEN quality_class IS DISTINCT FROM lag(quality_class) OVER w
                     OR is_active IS DISTINCT FROM lag(is_active) OVER w THEN 1 ELSE 0 END AS change_indicator
       FROM snap WINDOW w AS (PARTITION BY actorid ORDER BY current_year)),
st AS (SELECT *, sum(change_indicator) OVER (PARTITION BY actorid ORDER BY current_year) AS streak_identifier
       FROM ch)"""

ACTOR_CHANGE_STREAKS_SQL = f"""
WITH {_YEARLY_SQL}, {_SNAPSHOT_STREAKS_SQL.format(as_of=AS_OF_YEAR)}
SELECT actorid, current_year, quality_class, is_active, previous_quality_class, previous_is_active,
       change_indicator::INTEGER AS change_indicator, streak_identifier::BIGINT AS streak_identifier
FROM st"""

ACTORS_SCD_SQL = f"""
WITH {_YEARLY_SQL}, {_SNAPSHOT_STREAKS_SQL.format(as_of=AS_OF_YEAR)}
SELECT actorid, arg_max(name, current_year) AS actor, any_value(quality_class) AS quality_class,
       any_value(is_active) AS is_active, min(current_year)::INTEGER AS start_year,
       max(current_year)::INTEGER AS end_year, {AS_OF_YEAR}::INTEGER AS current_year
FROM st GROUP BY actorid, streak_identifier"""

ACTORS_AS_OF_YEAR_SQL = f"""
WITH {_YEARLY_SQL}, {_SNAPSHOT_STREAKS_SQL.format(as_of=AS_OF_YEAR)},
runs AS (SELECT actorid, arg_max(name, current_year) AS actor, any_value(quality_class) AS quality_class,
                any_value(is_active) AS is_active, min(current_year)::INTEGER AS start_year,
                max(current_year)::INTEGER AS end_year
         FROM st GROUP BY actorid, streak_identifier)
SELECT *, 2000 AS valid_year FROM runs WHERE start_year <= 2000 AND end_year >= 2000"""

ACTOR_FILMS_KEY_CHECK_SQL = """
WITH c AS (SELECT actor, actorid, film, year, votes, rating, filmid, count(*) AS n
           FROM actor_films GROUP BY ALL)
SELECT actorid, filmid, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       count(*) > 1 AS conflicting
FROM c GROUP BY actorid, filmid HAVING sum(n) > 1"""

_FILM_LISTS_SQL = """
f AS (SELECT DISTINCT actorid, year, film, votes, rating, filmid FROM d WHERE year <= {as_of}),
fl AS (SELECT actorid, array_agg({{'year': year, 'film': film, 'votes': votes, 'rating': rating,
                                   'filmid': filmid}}
                                  ORDER BY year DESC, film DESC NULLS LAST, votes DESC NULLS LAST,
                                           rating DESC NULLS LAST, filmid DESC NULLS LAST) AS films
       FROM f GROUP BY actorid)"""

ACTORS_CUMULATIVE_SQL = f"""
WITH {_YEARLY_SQL}, {_FILM_LISTS_SQL.format(as_of=AS_OF_YEAR)},
lt AS (SELECT actorid, max(year) AS ly FROM yb WHERE year <= {AS_OF_YEAR} GROUP BY actorid)
SELECT lt.actorid, yb.name AS actor, {AS_OF_YEAR}::INTEGER AS current_year, fl.films,
       yb.band AS quality_class, lt.ly = {AS_OF_YEAR} AS is_active
FROM lt JOIN yb ON yb.actorid = lt.actorid AND yb.year = lt.ly JOIN fl ON fl.actorid = lt.actorid"""

ACTORS_HISTORY_SQL = f"""
WITH {_YEARLY_SQL}, {_FILM_LISTS_SQL.format(as_of=AS_OF_YEAR)},
spine AS (SELECT actorid, unnest(generate_series(min(year), {AS_OF_YEAR})) AS current_year
          FROM yb WHERE year <= {AS_OF_YEAR} GROUP BY actorid),
snap AS (SELECT s.actorid, s.current_year, yb.name, yb.band, yb.year = s.current_year AS is_active
         FROM spine s ASOF LEFT JOIN yb ON s.actorid = yb.actorid AND s.current_year >= yb.year)
SELECT snap.actorid, snap.name AS actor, snap.current_year::INTEGER AS current_year,
       list_filter(fl.films, lambda x: x.year <= snap.current_year) AS films,
       snap.band AS quality_class, snap.is_active
FROM snap JOIN fl ON fl.actorid = snap.actorid"""
