"""Meter readings to the hourly load feature table and its monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcast import LOCAL_TZ
from heatcast.functions.calendar import calendar_columns, date_label, month_day_label, year_month_label
from heatcast.functions.timeparse import local_wall_clock
from heatcast.operators.resample import exact_mean
from heatcast.operators.summaries import monthly_rollup
from heatcast.operators.windows import LOAD_LAGS, lag_columns, rolling_mean, rolling_std, series_window
from heatcast.functions.numeric import round_half_even
from heatcast.sources.readings import clean_readings_by_hour

KEYS = ["meter_id"]

HOURLY_LOAD_COLUMNS = [
    "meter_id", "hour_start", "heat_load", "year", "month", "hour", "dayofweek", "year_month",
    "heat_lag_1h", "heat_lag_2h", "heat_lag_24h", "heat_lag_48h", "heat_lag_168h",
    "heat_roll24h_mean", "heat_roll24h_std",
]


def hourly_load(raw_readings: DataFrame) -> DataFrame:
    """Clean readings averaged per meter and UTC hour: ``meter_id, hour_start, heat_load, n_readings``.

    Both the deduplication and the mean aggregate partially before their
    shuffles; the second shuffle carries one partial sum per meter, hour and
    input task, a small fraction of the readings.
    """
    clean = clean_readings_by_hour(raw_readings)
    return clean.groupBy("meter_id", "hour_start").agg(
        exact_mean("load").alias("heat_load"), F.count(F.lit(1)).alias("n_readings"))


def add_local_calendar(df: DataFrame, time_col: str = "hour_start", tz: str = LOCAL_TZ, labels: bool = True,
                       extra_labels: bool = False) -> DataFrame:
    """Local year, month, hour, Monday-based weekday and ``year_month`` of an instant column.

    The wall clock is a column of its own, so that it is worked out once a row
    and not once for every part.
    """
    local = F.col("_local")
    cols = calendar_columns(local)
    if labels:
        cols["year_month"] = year_month_label(local)
    if extra_labels:
        cols["month_day"] = month_day_label(local)
        cols["local_date"] = date_label(local)
    return df.withColumn("_local", local_wall_clock(F.col(time_col), tz)).withColumns(cols).drop("_local")


def build_hourly_load(hourly: DataFrame, tz: str = LOCAL_TZ, lags=LOAD_LAGS, roll: int = 24, keep: list[str] = ()) -> DataFrame:
    """Hourly load with local calendar parts, row lags and trailing 24-row statistics, then the columns ``keep`` of ``hourly``.

    Lags and rolling columns share one window specification, so the plan has
    one exchange by meter and one sort.
    """
    w = series_window(KEYS, "hour_start")
    feats = {
        **lag_columns("heat_load", lags, w, "heat_lag_{k}h"),
        "heat_roll24h_mean": round_half_even(rolling_mean("heat_load", roll, w), 2),
        "heat_roll24h_std": round_half_even(rolling_std("heat_load", roll, w), 2),
    }
    out = add_local_calendar(hourly.select("meter_id", "hour_start", "heat_load", *keep).withColumns(feats), tz=tz)
    return out.select(*HOURLY_LOAD_COLUMNS, *keep)


def monthly_load_summary(hourly: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    return monthly_rollup(add_local_calendar(hourly, tz=tz), KEYS)
