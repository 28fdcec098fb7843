"""Days on which a daily series moves to a new level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers that are compared at once.
CELLS = 2_000_000


def next_cuts(series: np.ndarray, min_days: int = 7) -> np.ndarray:
    """For every day of every row of `series`, where the stretch that begins there ends in the best cut.

    The best cut has the least sum of squared distances from the means of its
    stretches, plus a penalty for every cut that grows with the row's own
    day-to-day noise. Stretches have at least `min_days` days. Of equally good
    cuts, fewer and then earlier ones win. Each day's best cut follows from
    those of later days.
    """
    rows, days = series.shape
    ends = np.full((rows, days + 1), days)
    if days < 2 * min_days:
        return ends
    level = series - np.rint(series.mean(axis=1, keepdims=True))
    penalty = 3 * (np.diff(level) ** 2).sum(axis=1, keepdims=True) / (2 * (days - 1)) * np.log(days)
    start = np.zeros((rows, 1))
    sums = np.hstack((start, np.cumsum(level, axis=1)))
    squares = np.hstack((start, np.cumsum(level ** 2, axis=1)))
    equal = 1e-9 * squares[:, -1:]  # above any rounding
    least, cuts = np.zeros((rows, days + 1)), np.zeros((rows, days + 1), dtype=np.int64)
    for day in [*range(days - min_days, min_days - 1, -1), 0]:
        end = np.append(np.arange(day + min_days, days - min_days + 1), days)
        more = (end < days).astype(np.int64)
        cost = (squares[:, end] - squares[:, [day]] - (sums[:, end] - sums[:, [day]]) ** 2 / (end - day)
                + least[:, end] + more * penalty)
        count = np.where(cost <= cost.min(axis=1, keepdims=True) + equal, cuts[:, end] + more, days)
        best = count.argmin(axis=1)[:, None]
        least[:, day] = np.take_along_axis(cost, best, 1)[:, 0]
        cuts[:, day] = np.take_along_axis(count, best, 1)[:, 0]
        ends[:, day] = end[best[:, 0]]
    return ends


def level_shifts(daily: DataFrame, first: dt.date, last: dt.date, min_days: int = 7) -> DataFrame:
    """Per host, the first day of every new level of its daily hits, and the mean hits before and after.

    `daily` has host, day and hits, one row per host and day; days from
    `first` through `last` without a row have no hits. A host is one short row
    of numbers, so many are searched at once in every task.
    """
    days = (last - first).days + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), max(1, CELLS // days)):
                part = batch.slice(at, max(1, CELLS // days))
                counted = part.column("counted")
                owner = np.repeat(np.arange(len(part)), np.diff(counted.offsets.to_numpy()))
                series = np.zeros((len(part), days))
                series[owner, counted.flatten().field("at").to_numpy()] = counted.flatten().field("hits").to_numpy()
                ends, found = next_cuts(series, min_days), []
                for row in np.flatnonzero(ends[:, 0] < days):
                    begin, cut = 0, int(ends[row, 0])
                    while cut < days:
                        end = int(ends[row, cut])
                        found.append((part.column("host")[row].as_py(), first + dt.timedelta(days=cut),
                                      float(series[row, begin:cut].mean()), float(series[row, cut:end].mean())))
                        begin, cut = cut, end
                columns = zip(*found) if found else [()] * 4
                kinds = (pa.string(), pa.date32(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["host", "day", "mean_before", "mean_after"])

    place = F.date_diff("day", F.lit(first)).alias("at")
    return (daily.groupBy("host").agg(F.collect_list(F.struct(place, "hits")).alias("counted"))
            .mapInArrow(search, "host string, day date, mean_before double, mean_after double"))
