"""A/B experiments: stable cell assignment, per-unit metrics and significance tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = "control"
TREATMENT = "treatment"
CRITICAL_Z = 1.96

# Relative width of the classes into which profits are counted for an interval.
CLASS_WIDTH = 0.01


def assign_cells(units: DataFrame, experiments: list[str], key: str = "user_id") -> DataFrame:
    """Stable 50/50 split: treatment when the first 8 hex digits of
    md5(experiment ':' key) form an odd number."""
    per_exp = units.select(key).distinct().select(
        F.explode(F.array(*[F.lit(e) for e in experiments])).alias("experiment"), key)
    digest = F.md5(F.concat(F.col("experiment"), F.lit(":"), F.col(key).cast("string")))
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return per_exp.select("experiment", key,
                          F.when(number % 2 == 1, F.lit(TREATMENT)).otherwise(F.lit(CONTROL)).alias("cell"))


def _pick(value: Column, cell: str, *by: str) -> Column:
    """`value` of one cell on every row of its experiment (a handful of rows, one per cell)."""
    return F.max(F.when(F.col("cell") == cell, value)).over(Window.partitionBy(*by))


def _welch(mean: str, variance: str, *by: str) -> Column:
    """Welch's t of treatment minus control; NULL without a spread in either cell."""
    (mt, vt, nt), (mc, vc, nc) = ([_pick(F.col(c), cell, *by) for c in (mean, variance, "units")]
                                  for cell in (TREATMENT, CONTROL))
    se = F.sqrt(vt / nt + vc / nc)
    return F.when(se > 0, (mt - mc) / se)


def welch_by_cell(per_unit: DataFrame, metric: str, extra: list[str]) -> DataFrame:
    """Per cell: units and the total and mean of `metric` and `extra` metrics,
    plus Welch's t of treatment minus control on `metric` (sample variances)."""
    aggs = [F.count(F.lit(1)).alias("units"), F.var_samp(metric).alias("__var")]
    for m in [metric, *extra]:
        aggs += [F.sum(m).cast("bigint").alias(m), F.avg(m).alias(f"mean_{m}")]
    cells = per_unit.groupBy("cell").agg(*aggs)
    out = cells.withColumn("z_stat", _welch(f"mean_{metric}", "__var")).withColumn("significant", F.coalesce(F.abs("z_stat") > CRITICAL_Z,
                                                                           F.lit(False)))
    cols = ["cell", "units"]
    for m in [metric, *extra]:
        cols += [m, f"mean_{m}"]
    return out.select(*cols, "z_stat", "significant")


def two_proportion_by_cell(per_unit: DataFrame, flag: str, extra_sum: str) -> DataFrame:
    """Per cell: units, converters, rate and a summed measure; the pooled
    two-proportion z of treatment minus control and the lift, on every row."""
    cells = per_unit.groupBy("cell").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col(flag)).alias("converters"),
        F.coalesce(F.sum(extra_sum), F.lit(0)).cast("bigint").alias(extra_sum))
    cells = cells.withColumn("conversion_rate", F.col("converters") / F.col("units"))
    xt, xc = _pick(F.col("converters"), TREATMENT), _pick(F.col("converters"), CONTROL)
    nt, nc = _pick(F.col("units"), TREATMENT), _pick(F.col("units"), CONTROL)
    pt, pc = xt / nt, xc / nc
    pooled = (xt + xc) / (nt + nc)
    se = F.sqrt(pooled * (1 - pooled) * (1 / nt + 1 / nc))
    out = cells.select(
        "cell", "units", "converters", "conversion_rate", extra_sum,
        F.when(pc > 0, pt / pc - 1).alias("lift"),
        F.when(se > 0, (pt - pc) / se).alias("z_stat"))
    return out.withColumn("significant", F.coalesce(F.abs("z_stat") > CRITICAL_Z, F.lit(False)))


def _mean_draws(units: np.ndarray, means: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """Means of `draws` samples, as large as the cell, from a cell with so many `units` of each of the `means`."""
    rng, total, found = np.random.default_rng(seed), int(units.sum()), []
    for _ in range(0, draws, 1000):
        found.append(rng.multinomial(total, units / total, size=1000) @ means / total)
    return np.concatenate(found)


def profit_intervals(cells: DataFrame, profits: DataFrame, draws: int = 10_000) -> DataFrame:
    """Per experiment, treatment's mean profit minus control's, and the middle 95% of what chance would give.

    Chance is `draws` samples from each cell, with replacement and of its size.
    Units are first counted in classes of profits that differ by at most 1%,
    and samples are drawn from these counts. So the work after the one pass
    over all units is the same for any number of them, and the result does not
    depend on their order. Experiments without units in both cells are left out.
    """
    made = F.coalesce("profit", F.lit(0))
    size = 1 + F.floor(F.log(F.abs(made).cast("double") * 100) / CLASS_WIDTH)
    classes = (cells.join(profits.select("user_id", "profit"), "user_id", "left")
               .groupBy("experiment", "cell", F.when(made == 0, 0).otherwise(F.signum(made) * size).alias("class"))
               .agg(F.count("*").alias("units"), F.sum(made).alias("profit"))
               .orderBy("experiment", "cell", "class").collect())
    counted: dict[str, dict[str, list]] = {}
    for row in classes:
        counted.setdefault(row["experiment"], {}).setdefault(row["cell"], []).append((row["units"], row["profit"]))
    found = []
    for experiment, by_cell in counted.items():
        if len(by_cell) < 2:
            continue
        means, samples = {}, {}
        for seed, cell in enumerate((CONTROL, TREATMENT)):
            units = np.array([n for n, _ in by_cell[cell]])
            means[cell] = float(sum(profit for _, profit in by_cell[cell]) / int(units.sum()))
            samples[cell] = _mean_draws(units, np.array([float(profit / n) for n, profit in by_cell[cell]]), draws, seed)
        low, high = np.quantile(samples[TREATMENT] - samples[CONTROL], [0.025, 0.975])
        found.append((experiment, means[TREATMENT] - means[CONTROL], float(low), float(high)))
    return cells.sparkSession.createDataFrame(found, "experiment string, difference double, low double, high double")


def profit_by_cell(cells: DataFrame, profits: DataFrame) -> DataFrame:
    """Per experiment and cell: units, buyers, their profit and the test of its mean.

    `profits` has user_id and profit. Units without a row there made no profit.
    """
    per_unit = cells.join(profits.select("user_id", "profit"), "user_id", "left")
    made = F.coalesce("profit", F.lit(0))
    per_cell = per_unit.groupBy("experiment", "cell").agg(
        F.count(F.lit(1)).alias("units"), F.count("profit").alias("buyers"),
        F.sum(made).cast("decimal(22,2)").alias("profit"), F.var_samp(made).alias("variance"))
    tested = (per_cell.withColumn("mean_profit", F.col("profit").cast("double") / F.col("units"))
              .withColumn("z_stat", _welch("mean_profit", "variance", "experiment")))
    return tested.select("experiment", "cell", "units", "buyers", "profit", "mean_profit", "z_stat",
                         F.coalesce(F.abs("z_stat") > CRITICAL_Z, F.lit(False)).alias("significant"))
