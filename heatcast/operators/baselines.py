"""Naive forecasts and their per-horizon backtest.

Persistence predicts the graded base (a zero residual).  Seasonal naive
predicts the value 24 rows before the origin for every horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcast.operators.targets import HORIZON, GradedBase, explode_horizons

SEASON = 24


def _test_origins(origins: DataFrame, split: str) -> DataFrame:
    return origins.where(F.col("complete") & (F.col("split") == F.lit(split)))


def persistence_forecast(origins: DataFrame, keys: list[str], base: GradedBase = GradedBase(),
                         split: str = "test") -> DataFrame:
    lags = [f"lag_{k}" for k in base.lags()]
    long = explode_horizons(_test_origins(origins, split), [*keys, "origin", *lags])
    return long.select(*keys, "origin", "h", "y", base.column(F.col("h")).alias("forecast"))


def seasonal_naive_forecast(origins: DataFrame, keys: list[str], season: int = SEASON,
                            split: str = "test") -> DataFrame:
    long = explode_horizons(_test_origins(origins, split), [*keys, "origin", f"lag_{season}"])
    return long.select(*keys, "origin", "h", "y", F.col(f"lag_{season}").alias("forecast"))


def naive_forecasts(origins: DataFrame, keys: list[str], base: GradedBase = GradedBase(), season: int = SEASON,
                    split: str = "test") -> DataFrame:
    """Both naive forecasts as rows of one long table, by ``model``, from one pass over the origins."""
    lags = [f"lag_{k}" for k in sorted({*base.lags(), season})]
    long = explode_horizons(_test_origins(origins, split), [*keys, "origin", *lags])
    both = F.array(F.struct(F.lit("persistence").alias("model"), base.column(F.col("h")).alias("forecast")),
                   F.struct(F.lit("seasonal_naive").alias("model"), F.col(f"lag_{season}").alias("forecast")))
    return long.select(*keys, "origin", "h", "y", F.inline(both))


def naive_error_sums(origins: DataFrame, keys: list[str], horizon: int = HORIZON, base: GradedBase = GradedBase(),
                     season: int = SEASON, split: str = "test") -> DataFrame:
    """Per series: origin count and, per horizon, the MAE of both naive forecasts.

    The 2 x ``horizon`` error sums are plain aggregate columns, so there is no
    24-fold explode before the aggregation and partial sums are combined
    map-side; the input is already partitioned by series after its window.
    """
    rows = _test_origins(origins, split)
    aggs = [F.count(F.lit(1)).alias("n_origins")]
    for h in range(1, horizon + 1):
        y = F.col("targets")[h - 1]
        aggs.append(F.avg(F.abs(y - base.for_horizon(h))).alias(f"p{h}"))
        aggs.append(F.avg(F.abs(y - F.col(f"lag_{season}"))).alias(f"s{h}"))
    grouped = rows.groupBy(*keys).agg(*aggs)
    return grouped.select(
        *keys,
        "n_origins",
        F.array(*[F.col(f"p{h}") for h in range(1, horizon + 1)]).alias("mae_persistence"),
        F.array(*[F.col(f"s{h}") for h in range(1, horizon + 1)]).alias("mae_seasonal"),
    )


def naive_backtest(origins: DataFrame, keys: list[str], horizon: int = HORIZON, **kw) -> DataFrame:
    """``(keys, h, n_origins, mae_persistence, mae_seasonal)`` over complete test origins."""
    return naive_backtest_rows(naive_error_sums(origins, keys, horizon, **kw), keys, horizon)


def naive_backtest_rows(sums: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """Per-series error arrays of :func:`naive_error_sums` as one row per series and horizon."""
    zipped = F.arrays_zip(F.sequence(F.lit(1), F.lit(horizon)).alias("h"), F.col("mae_persistence").alias("p"),
                          F.col("mae_seasonal").alias("s"))
    return sums.select(*keys, "n_origins", F.inline(zipped)).select(
        *keys, F.col("h").cast("int").alias("h"), F.col("n_origins").cast("bigint").alias("n_origins"),
        F.col("p").alias("mae_persistence"), F.col("s").alias("mae_seasonal"),
    )


def naive_backtest_report(sums: DataFrame, keys: list[str], base: GradedBase = GradedBase(),
                          season: int = SEASON) -> DataFrame:
    """One nested report row per series, ready to be written as JSON documents."""
    def mean_of(arr: str):
        return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)

    persistence = F.struct(
        F.lit("graded lag base").alias("description"),
        F.lit(base.label(1)).alias("base_h1"),
        F.lit(base.label(2)).alias("base_h2"),
        F.lit(base.label(3)).alias("base_h3plus"),
        F.col("mae_persistence").alias("mae_per_horizon"),
        mean_of("mae_persistence").alias("mae_mean"),
        F.col("mae_persistence")[0].alias("mae_h1"),
        F.col("mae_persistence")[1].alias("mae_h2"),
    )
    seasonal = F.struct(
        F.lit(f"lag {season} for all horizons").alias("description"),
        F.col("mae_seasonal").alias("mae_per_horizon"),
        mean_of("mae_seasonal").alias("mae_mean"),
        F.col("mae_seasonal")[0].alias("mae_h1"),
    )
    return sums.select(*keys, F.col("n_origins").cast("bigint").alias("n_test_windows"),
                       persistence.alias("persistence_from_base"), seasonal.alias("seasonal_naive_24h"))
