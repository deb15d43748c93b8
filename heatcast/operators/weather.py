"""Regional weather: station means, degree hours, calendar and cyclical terms,
rolling means, changes, lags and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatcast.functions.calendar import (
    calendar_columns,
    cyclical_columns,
    daylight_hours,
    demand_period_columns,
    heating_degree_hours,
    year_month_label,
)
from heatcast.functions.numeric import round_half_even
from heatcast.operators.windows import TEMPERATURE_LAGS, difference, lag_columns, rolling_mean, series_window
from heatcast.sources.weather import WEATHER_VARIABLES

REGION_KEYS = ["region_code"]

WEATHER_FEATURE_COLUMNS = [
    "region_code", "local_time", *WEATHER_VARIABLES, "hdh", "hour", "month", "year", "dayofweek", "is_weekend",
    "hour_sin", "hour_cos", "month_sin", "month_cos", "dow_sin", "dow_cos",
    "temp_roll24h", "temp_roll168h", "temp_change_1h", "temp_change_24h",
    "morning_ramp", "evening_peak", "daylight_hours",
    *[f"temp_lag_{k}h" for k in TEMPERATURE_LAGS],
]


def station_mean(stations: DataFrame, variables: list[str] = WEATHER_VARIABLES) -> DataFrame:
    """Unweighted mean of the stations' non-null values per region and local hour."""
    return stations.groupBy("region_code", "local_time").agg(
        *[F.avg(v).alias(v) for v in variables], F.count(F.lit(1)).alias("n_stations")
    )


def add_degree_hours(df: DataFrame, base: float = 17.0) -> DataFrame:
    return df.withColumn("hdh", heating_degree_hours(F.col("temperature_2m"), base))


def add_temperature_changes(df: DataFrame, periods=(1, 24)) -> DataFrame:
    w = series_window(REGION_KEYS, "local_time")
    return df.withColumns(
        {f"temp_change_{k}h": round_half_even(difference("temperature_2m", k, w), 2) for k in periods}
    )


def add_cyclical(df: DataFrame) -> DataFrame:
    cal = calendar_columns(F.col("local_time"))
    return df.withColumns(cyclical_columns(cal["hour"], cal["month"], cal["dayofweek"]))


def round_doubles(df: DataFrame, decimals: int = 4) -> DataFrame:
    """Round every double column half to even."""
    return df.withColumns(
        {f.name: round_half_even(F.col(f.name), decimals) for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    )


def weather_features(regional: DataFrame, lags=TEMPERATURE_LAGS) -> DataFrame:
    """The regional hourly weather feature table (one window per region, one sort)."""
    w = series_window(REGION_KEYS, "local_time")
    cal = calendar_columns(F.col("local_time"))
    cols = {
        "hdh": heating_degree_hours(F.col("temperature_2m")),
        **cal,
        **demand_period_columns(cal["dayofweek"], cal["hour"]),
        **cyclical_columns(cal["hour"], cal["month"], cal["dayofweek"]),
        "temp_roll24h": round_half_even(rolling_mean("temperature_2m", 24, w), 2),
        "temp_roll168h": round_half_even(rolling_mean("temperature_2m", 168, w), 2),
        "temp_change_1h": round_half_even(difference("temperature_2m", 1, w), 2),
        "temp_change_24h": round_half_even(difference("temperature_2m", 24, w), 2),
        "daylight_hours": daylight_hours(cal["month"]),
        **lag_columns("temperature_2m", lags, w, "temp_lag_{k}h"),
    }
    out = regional.withColumns(cols).select(*WEATHER_FEATURE_COLUMNS)
    return round_doubles(out, 4)


def weather_coverage(stations: DataFrame, variables: list[str] = WEATHER_VARIABLES) -> DataFrame:
    """Per station and local month: delivered hours and missing values per variable."""
    return (
        stations.withColumn("year_month", year_month_label(F.col("local_time")))
        .groupBy("station", "year_month", "region_code")
        .agg(F.count(F.lit(1)).alias("n_hours"),
             *[F.count_if(F.col(v).isNull()).alias(f"missing_{v}") for v in variables])
    )
