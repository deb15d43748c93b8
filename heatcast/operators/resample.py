"""Hourly resampling of readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcast.functions.timeparse import utc_hour_start


def exact_mean(col: str) -> Column:
    """Mean of a double column that doesn't depend on the order of its rows.

    Readings are short decimals, so their sum is exact in DECIMAL; a mean that
    lies on a rounding tie then rounds as the decimal value says.  Groups with
    a number that DECIMAL can't hold exactly are averaged as doubles.
    """
    value = F.col(col)
    exact = value.try_cast("decimal(30,10)")
    fits = F.bool_and(F.coalesce(exact.cast("double") == value, value.isNull()))
    return F.when(fits, F.try_avg(exact).cast("double")).otherwise(F.avg(value))


def hourly_mean(clean: DataFrame, keys: list[str], time_col: str = "reading_time", value_col: str = "load",
                out_time: str = "hour_start", out_value: str = "heat_load") -> DataFrame:
    """Mean and count of readings per series and UTC hour; empty hours are absent.

    Partial aggregation runs before the shuffle, so the exchange carries at
    most one row per series, hour and input partition.
    """
    return (
        clean.select(*keys, utc_hour_start(F.col(time_col)).alias(out_time), F.col(value_col))
        .groupBy(*keys, out_time)
        .agg(exact_mean(value_col).alias(out_value), F.count(F.lit(1)).alias("n_readings"))
    )
