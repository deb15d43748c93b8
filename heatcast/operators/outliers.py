"""Readings that stand out from their neighbours in time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatcast.session import cut_lineage


SUSPICIOUS = "meter_id long, reading_time timestamp, load double, median_load double, deviation double"


def _medians(values: np.ndarray) -> np.ndarray:
    """Median of each row without its NaNs; of two middle values, their mean."""
    ordered, n, row = np.sort(values, axis=1), np.isfinite(values).sum(axis=1), np.arange(len(values))
    return (ordered[row, (n - 1) // 2] + ordered[row, n // 2]) / 2


def numbered_in_time(readings: DataFrame) -> DataFrame:
    """Readings with their number ``place`` (from 0) in their meter's series.

    They are numbered within days; the days' sizes say where each day begins.
    So a meter that sends a large share of all readings is spread over its days.
    """
    day = F.to_date(F.date_trunc("day", "reading_time"))
    rows = readings.withColumn("day", day)
    days = rows.groupBy("meter_id", "day").agg(F.count("*").alias("n"))
    before = Window.partitionBy("meter_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    begins = days.select("meter_id", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begins"))
    within = F.row_number().over(Window.partitionBy("meter_id", "day").orderBy("reading_time"))
    return (rows.withColumn("within", within).join(begins, ["meter_id", "day"])
            .withColumn("place", F.col("begins") + F.col("within") - 1).drop("day", "within", "begins"))


def suspicious_readings(clean: DataFrame, around: int = 12, deviations: float = 10.0, stretch: int = 20_000) -> DataFrame:
    """Readings more than ``deviations`` median deviations away from the median of their neighbourhood.

    The neighbourhood is the reading, the ``around`` before it and the
    ``around`` after it, of the same meter.  Each series is searched in
    stretches of bounded length that overlap by the neighbourhood.
    """
    rows = numbered_in_time(cut_lineage(clean.select("meter_id", "reading_time", "load")))
    part = lambda place: F.floor(place / stretch)
    shared = rows.withColumn("part", F.explode(F.sequence(
        F.greatest(part(F.col("place") - around), F.lit(0)), part(F.col("place") + around))))

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        edge = np.full(around, np.nan)
        load = rows["load"].to_numpy()
        near = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, load, edge]), 2 * around + 1)
        median = _medians(near)
        deviation = _medians(np.abs(near - median[:, None]))
        found = (np.abs(load - median) > deviations * deviation) & (rows["place"].to_numpy() // stretch == key[1].as_py())
        return (rows.select(["meter_id", "reading_time", "load"]).append_column("median_load", pa.array(median))
                .append_column("deviation", pa.array(deviation)).filter(pa.array(found)))

    return shared.groupBy("meter_id", "part").applyInArrow(search, SUSPICIOUS)
