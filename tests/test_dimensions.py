"""Cumulative snapshots and type-2 history: golden rows, edge cases, fold laws."""

from pyspark.sql import functions as F

from tests import support
from tidemark.operators import dimensions as dim

CREDIT_COLS = "actor string, actorid string, film string, year int, votes int, rating float, filmid string"


def credits(spark):
    # Made-up credits: gap years, a NULL rating, two ids sharing a name,
    # a repeated row and ratings exactly on band edges.
    rows = [
        ("Ann", "a1", "F1", 2000, 10, 8.0, "f1"),
        ("Ann", "a1", "F2", 2000, 20, 8.0, "f2"),
        ("Ann", "a1", "F2", 2000, 20, 8.0, "f2"),
        ("Ann", "a1", "F3", 2001, 5, 7.0, "f3"),
        ("Ann", "a1", "F4", 2003, 7, 9.5, "f4"),
        ("Bob", "b1", "G1", 2001, 1, None, "g1"),
        ("Bob", "b1", "G2", 2002, 2, 6.1, "g2"),
        ("Bob", "b2", "H1", 2002, 3, 5.0, "h1"),
        ("Bob", "b2", "H2", 2004, 3, 7.1, "h2"),
    ]
    return spark.createDataFrame(rows, CREDIT_COLS)


def snapshot_rows(df):
    return sorted(support.rows_of_spark(df.select(*dim.SNAPSHOT.fieldNames())), key=str)


def test_quality_bands_are_exact(spark):
    rows = [("x", f"a{i}", f"f{i}", 2000, 1, r, f"f{i}") for i, r in
            enumerate([8.1, 8.0, 7.0, 6.0, None])]
    out = {r["actorid"]: r["quality_class"] for r in dim.quality_class(
        spark.createDataFrame(rows, CREDIT_COLS)).collect()}
    assert out == {"a0": "star", "a1": "good", "a2": "average", "a3": "bad", "a4": None}


def test_new_films_are_not_multiplied(spark):
    # One earlier film and two films this year give three films, not four.
    rows = [("A", "a", "old", 2000, 1, 5.0, "o"), ("A", "a", "n1", 2001, 1, 5.0, "n1"),
            ("A", "a", "n2", 2001, 1, 5.0, "n2")]
    c = spark.createDataFrame(rows, CREDIT_COLS)
    step = dim.cumulate_dimension(dim.actor_snapshot(c, 2000), c, 2001)
    assert len(step.first()["films"]) == 3


def test_step_fold_equals_backfill_and_snapshot(spark):
    c = credits(spark)
    back = dim.cumulate_dimension_backfill(c, 2004)
    prev = spark.createDataFrame([], dim.SNAPSHOT)
    for year in range(2000, 2005):
        prev = dim.cumulate_dimension(prev, c, year).select(*dim.SNAPSHOT.fieldNames())
        prev = spark.createDataFrame(prev.collect(), dim.SNAPSHOT)
        want = snapshot_rows(back.where(F.col("current_year") == year))
        assert snapshot_rows(prev) == want
        assert snapshot_rows(dim.actor_snapshot(c, year)) == want


def test_scd_golden_case(spark):
    snaps = spark.createDataFrame([
        ("Meat Loaf", "10", 1974, "Good", True), ("Meat Loaf", "10", 1975, "Good", True),
        ("Meat Loaf", "10", 1976, "Bad", True), ("Meat Loaf", "10", 1977, "Bad", True),
        ("Skid Markel", "15", 1976, "Bad", True), ("Skid Markel", "15", 1977, "Bad", True),
    ], "actor string, actorid string, current_year int, quality_class string, is_active boolean")
    got = sorted(tuple(r) for r in dim.scd2_backfill(snaps, 1977).collect())
    assert got == sorted([
        ("10", "Meat Loaf", "Good", True, 1974, 1975, 1977),
        ("10", "Meat Loaf", "Bad", True, 1976, 1977, 1977),
        ("15", "Skid Markel", "Bad", True, 1976, 1977, 1977),
    ])


def test_scd_null_change_and_namesakes(spark):
    snaps = spark.createDataFrame([
        ("A", "1", 2000, "good", True), ("A", "1", 2001, None, True), ("A", "1", 2002, "good", True),
        ("A", "2", 2000, "good", True), ("A", "2", 2001, "good", True),
    ], "actor string, actorid string, current_year int, quality_class string, is_active boolean")
    got = sorted((r["actorid"], r["start_year"], r["end_year"]) for r in dim.scd2_backfill(snaps, 2002).collect())
    assert got == [("1", 2000, 2000), ("1", 2001, 2001), ("1", 2002, 2002), ("2", 2000, 2001)]


def test_change_streaks_first_row_is_not_a_change(spark):
    snaps = spark.createDataFrame([("1", 2000, "good", True), ("1", 2001, "good", False)],
                                  "actorid string, current_year int, quality_class string, is_active boolean")
    out = dim.change_streaks(snaps, ["actorid"], "current_year", ["quality_class", "is_active"])
    got = [(r["change_indicator"], r["streak_identifier"]) for r in out.orderBy("current_year").collect()]
    assert got == [(0, 0), (1, 1)]


def test_incremental_fold_equals_backfill(spark):
    c = credits(spark)
    history = spark.createDataFrame([], dim.SCD)
    for year in range(2000, 2005):
        step = dim.scd2_incremental(history, dim.actor_snapshot(c, year), year)
        history = spark.createDataFrame(step.collect(), dim.SCD)
    want = dim.scd2_backfill(dim.cumulate_dimension_backfill(c, 2004), 2004)
    assert sorted(support.rows_of_spark(history), key=str) == sorted(support.rows_of_spark(want), key=str)


def test_incremental_keeps_row_of_missing_actor(spark):
    history = spark.createDataFrame([("a", "A", "good", True, 2000, 2000, 2000)], dim.SCD)
    snapshot = spark.createDataFrame([], dim.SNAPSHOT)
    got = [tuple(r) for r in dim.scd2_incremental(history, snapshot, 2001).collect()]
    assert got == [("a", "A", "good", True, 2000, 2000, 2001)]


def test_key_conflicts(spark):
    rows = [("A", "a", "F", 2000, 1, 5.0, "f"), ("A", "a", "F", 2000, 1, 5.0, "f"),
            ("A", "b", "G", 2000, 1, 5.0, "g"), ("A", "b", "G", 2000, 2, 5.0, "g"),
            ("A", "c", "H", 2000, 1, None, "h")]
    out = {(r["actorid"]): (r["rows"], r["distinct_rows"], r["conflicting"]) for r in
           dim.credit_key_conflicts(spark.createDataFrame(rows, CREDIT_COLS), ["actorid", "filmid"]).collect()}
    assert out == {"a": (2, 1, False), "b": (2, 2, True)}


def test_point_in_time_rows_equal_that_years_snapshot(spark):
    c = credits(spark)
    history = dim.scd2_backfill(dim.cumulate_dimension_backfill(c, 2004), 2004)
    for year in range(2000, 2005):
        got = sorted((r["actorid"], r["quality_class"], r["is_active"])
                     for r in dim.scd2_as_of(history, year).collect())
        want = sorted((r["actorid"], r["quality_class"], r["is_active"])
                      for r in dim.actor_snapshot(c, year).collect())
        assert got == want
