"""Level shifts, team strength, careers and profit intervals on made-up numbers."""

import datetime as dt
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tidemark.operators import analytics, experiments, shifts

FIRST = dt.date(2023, 1, 1)


def best_cuts(series, min_days):
    """All cuts tried one by one; fewer and earlier ones first."""
    n = len(series)
    noise = sum((a - b) ** 2 for a, b in zip(series, series[1:])) / (2 * (n - 1))
    found = []
    for count in range(n // min_days):
        for cuts in combinations(range(1, n), count):
            ends = [0, *cuts, n]
            parts = [series[a:b] for a, b in zip(ends, ends[1:])]
            if min(map(len, parts)) >= min_days:
                cost = sum(len(p) * np.var(p) for p in parts) + 3 * noise * np.log(n) * count
                found.append((round(cost, 6), count, cuts))
    return list(min(found)[2])


def cuts_of(ends, row, days):
    cuts, at = [], int(ends[row, 0])
    while at < days:
        cuts.append(at)
        at = int(ends[row, at])
    return cuts


def test_cuts_equal_trying_all_of_them():
    rng = np.random.default_rng(4)
    series = rng.poisson(5, (60, 14)) + np.repeat(rng.integers(0, 3, (60, 7)) * 12, 2, axis=1)
    series[0] = 7
    series[1] = [0] * 7 + [9] * 7
    series[2] = [0, 0, 4, 4, 8, 8, 4, 4, 0, 0, 4, 4, 8, 8]
    for min_days in (2, 3, 7):
        ends = shifts.next_cuts(series.astype(float), min_days)
        for row, values in enumerate(series.tolist()):
            assert cuts_of(ends, row, 14) == best_cuts(values, min_days)
        assert (shifts.next_cuts(1000.0 * series, min_days) == ends).all()


def test_planted_shift_is_found(spark):
    rng = np.random.default_rng(2)
    rows = [("moved", day, int(rng.poisson(100 if day < 30 else 300))) for day in range(60)]
    rows += [("flat", day, int(rng.poisson(100))) for day in range(60)] + [("rare", 3, 1), ("gone", 0, 5)]
    rows += [("gone", day, 5) for day in range(1, 20)]
    daily = spark.createDataFrame([(h, FIRST + dt.timedelta(days=d), n) for h, d, n in rows], "host string, day date, hits bigint")
    found = {r["host"]: r for r in shifts.level_shifts(daily, FIRST, FIRST + dt.timedelta(days=59)).collect()}
    assert found.keys() == {"moved", "gone"}
    assert found["moved"]["day"] == FIRST + dt.timedelta(days=30)
    assert (found["gone"]["day"], found["gone"]["mean_before"], found["gone"]["mean_after"]) == (
        FIRST + dt.timedelta(days=20), 5.0, 0.0)
    assert shifts.level_shifts(daily.limit(0), FIRST, FIRST).count() == 0


def strengths_by_repetition(results):
    """The textbook iteration, repeated until nothing moves."""
    teams = sorted({t for pair in results for t in pair})
    strength = dict.fromkeys(teams, 1.0)
    for _ in range(20_000):
        strength = {t: (1 + sum(w == t for w, _ in results)) / (2 / (strength[t] + 1) + sum(
            1 / (strength[w] + strength[l]) for w, l in results if t in (w, l))) for t in teams}
    return strength


def test_team_strength(spark):
    rng = np.random.default_rng(3)
    results = [tuple(int(t) for t in rng.choice(6, 2, replace=False)) for _ in range(40)]
    results = [pair for pair in results if pair[1] != 0] + [(0, 1), (7, 8)]  # 0 is unbeaten
    rows = [(1, w, l, 1) if i % 2 else (1, l, w, 0) for i, (w, l) in enumerate(results)]
    rows += [(2, l, w, r) for _, w, l, r in rows] + [(1, 3, 3, 1), (1, 2, 3, None)]
    games = spark.createDataFrame(rows, "season int, home_team_id bigint, visitor_team_id bigint, home_team_wins int")
    got = {(r["season"], r["team_id"]): r for r in analytics.team_strength(games).collect()}
    for team, strength in strengths_by_repetition(results).items():
        row = got[1, team]
        assert row["strength"] == pytest.approx(strength, rel=1e-5)
        assert (row["games"], row["wins"]) == (sum(team in r for r in results), sum(w == team for w, _ in results))
        assert got[2, team]["strength"] == pytest.approx(1 / strength, rel=1e-5)


def test_careers_still_running_are_not_ended(spark):
    seasons = {1: [2001], 2: [2001, 2003], 3: [2003], 4: [2002, 2003], 5: [2000], 6: [1999, 2002]}
    activity = spark.createDataFrame([(p, s) for p, all_ in seasons.items() for s in all_], "player_id bigint, season int")
    got = [tuple(r) for r in analytics.career_survival(activity, 2003).orderBy("seasons").collect()]
    assert got == [(1, 6, 2, pytest.approx(2 / 3)), (2, 3, 0, pytest.approx(2 / 3)), (3, 2, 0, pytest.approx(2 / 3)),
                   (4, 1, 1, 0.0)]


def test_profit_interval_covers_chance(spark):
    rng = np.random.default_rng(1)
    values = {"control": rng.lognormal(1, 2, 400), "treatment": rng.lognormal(1, 2, 300)}
    values = {c: np.round(np.where(rng.random(len(v)) < 0.8, 0, v - 3), 2) for c, v in values.items()}
    units = [(f"{c}{i}", c, Decimal(str(x))) for c, v in values.items() for i, x in enumerate(v.tolist())]
    cells = spark.createDataFrame([("e", u, c) for u, c, _ in units] + [("one", "x", "control")],
                                  "experiment string, user_id string, cell string")
    profits = spark.createDataFrame([(u, x) for u, _, x in units if x], "user_id string, profit decimal(22,2)")
    got, = experiments.profit_intervals(cells, profits).collect()
    assert got["difference"] == pytest.approx(values["treatment"].mean() - values["control"].mean())
    draws = np.sort([rng.choice(values["treatment"], 300).mean() - rng.choice(values["control"], 400).mean()
                     for _ in range(20_000)])
    assert 0.015 < np.searchsorted(draws, got["low"]) / 20_000 < 0.035
    assert 0.965 < np.searchsorted(draws, got["high"]) / 20_000 < 0.985
    assert experiments.profit_intervals(cells.repartition(7), profits).collect() == [got]
