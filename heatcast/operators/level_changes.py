"""Lasting changes of a daily level, found by cutting each series into runs around their own means."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGES = "meter_id long, change_date date, level_before double, level_after double, shift double"


def best_cuts(levels: np.ndarray, shortest: int, price: float) -> list[int]:
    """Where to cut so that the squared distances from the runs' means, plus a price per cut, are least.

    The price is a share of the squared distances without any cut.  Runs have
    at least ``shortest`` values.  Of equally good solutions, the one with fewer
    cuts is taken, then the one with earlier cuts.
    """
    n = len(levels)
    moved = levels - levels.mean() if n else levels
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (moved, moved * moved))
    total = squares[-1]
    same = 1e-11 * total

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    if n < 2 * shortest or total <= 0:
        return []
    rest = np.full(n + 1, np.inf)  # least cost of the values from each place on, without a further cut
    starts = np.arange(n - shortest + 1)
    rest[starts] = squares[-1] - squares[starts] - (sums[-1] - sums[starts]) ** 2 / (n - starts)
    best, cost, follows, chosen = [], rest[0], [], 0
    for cuts in range(1, n // shortest):
        more, after = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for start in range(n - (cuts + 1) * shortest + 1):
            ends = np.arange(start + shortest, n - cuts * shortest + 1)
            costs = spread(start, ends) + rest[ends]
            first = int(np.argmax(costs <= costs.min() + same))
            more[start], after[start] = costs[first], ends[first]
        follows.append(after)
        rest = more
        if rest[0] + cuts * price * total < cost - same:
            cost, chosen = rest[0] + cuts * price * total, cuts
    at = 0
    for cuts in range(chosen, 0, -1):
        at = int(follows[cuts - 1][at])
        best.append(at)
    return best


def level_changes(hours: DataFrame, day_col: str = "local_date", value_col: str = "heat_load", driver_col: str = "hdh",
                  shortest_days: int = 365, price: float = 0.05) -> DataFrame:
    """Days on which each meter's daily level changed for good, apart from what ``driver_col`` explains.

    A line through a meter's hours gives the load by the driver; a day's level
    is its mean load at the meter's usual driver.  Hours are counted into days
    by an ordinary aggregation, so a task gets no more than the days of a meter.
    """
    value, driver = F.col(value_col), F.col(driver_col)
    days = hours.where(driver.isNotNull() & value.isNotNull()).groupBy("meter_id", F.col(day_col).alias("day")).agg(
        F.count("*").cast("double").alias("n"), F.avg(value).alias("load"), F.avg(driver).alias("driver"),
        F.covar_pop(value, driver).alias("both"), F.var_pop(driver).alias("own"), F.min(driver).alias("low"), F.max(driver).alias("high"))

    def changes(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("day")
        n, load, driver, both, own = (rows[c].to_numpy() for c in ("n", "load", "driver", "both", "own"))
        usual, mean = np.average(driver, weights=n), np.average(load, weights=n)
        varies = rows["low"].to_numpy().min() < rows["high"].to_numpy().max()
        slope = (n @ (both + (load - mean) * (driver - usual))) / (n @ (own + (driver - usual) ** 2)) if varies else 0.0
        levels = load - slope * (driver - usual)
        cuts = best_cuts(levels, shortest_days, price)
        edges = [0, *cuts, len(levels)]
        means = np.array([levels[a:b].mean() for a, b in zip(edges, edges[1:])])
        day: list[dt.date] = [rows["day"][i].as_py() for i in cuts]
        return pa.table([pa.array([key[0].as_py()] * len(cuts), pa.int64()), pa.array(day, pa.date32()),
                         *(pa.array(v, pa.float64()) for v in (means[:-1], means[1:], np.diff(means)))],
                        names=["meter_id", "change_date", "level_before", "level_after", "shift"])

    return days.groupBy("meter_id").applyInArrow(changes, CHANGES)
