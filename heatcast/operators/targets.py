"""Supervised framing of an hourly series: horizon targets, complete origins,
period splits, graded bases and residual targets.

An *origin* is a row ``t`` at which a forecast is issued; horizon ``h`` is the
row ``t + h`` of the same series.  Bases are lags measured from the origin, so
the residual model predicts ``y(t+h) - base`` instead of the level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcast import LOCAL_TZ
from heatcast.functions.timeparse import local_wall_clock
from heatcast.operators.windows import series_window

HORIZON = 24


@dataclass(frozen=True)
class SplitYears:
    """Inclusive local-year bounds of the train, validation and test periods."""

    train: tuple[int, int] = (2016, 2022)
    val: tuple[int, int] = (2023, 2023)
    test: tuple[int, int] = (2024, 2024)


@dataclass(frozen=True)
class GradedBase:
    """Which origin lag anchors each horizon: lag 1 at h=1, lag 2 at h=2, else lag 24."""

    by_horizon: tuple[tuple[int, int], ...] = ((1, 1), (2, 2))
    default_lag: int = 24

    def lags(self) -> list[int]:
        return sorted({k for _, k in self.by_horizon} | {self.default_lag})

    def label(self, h: int) -> str:
        return f"lag_{dict(self.by_horizon).get(h, self.default_lag)}"

    def column(self, h: Column, lag_col: str = "lag_{k}") -> Column:
        expr = None
        for hh, k in self.by_horizon:
            cond = h == F.lit(hh)
            expr = F.when(cond, F.col(lag_col.format(k=k))) if expr is None else expr.when(cond, F.col(lag_col.format(k=k)))
        default = F.col(lag_col.format(k=self.default_lag))
        return default if expr is None else expr.otherwise(default)

    def for_horizon(self, h: int, lag_col: str = "lag_{k}") -> Column:
        return F.col(lag_col.format(k=dict(self.by_horizon).get(h, self.default_lag)))


def split_label(year: Column, years: SplitYears = SplitYears()) -> Column:
    """'train', 'val' or 'test' by year; NULL outside every period."""
    return (
        F.when(year.between(*years.train), F.lit("train"))
        .when(year.between(*years.val), F.lit("val"))
        .when(year.between(*years.test), F.lit("test"))
    )


def add_split(df: DataFrame, time_col: str, tz: str = LOCAL_TZ, years: SplitYears = SplitYears(),
              name: str = "split") -> DataFrame:
    """Label rows by the local year of ``time_col``."""
    return df.withColumn(name, split_label(F.year(local_wall_clock(F.col(time_col), tz)), years))


def build_origins(hourly: DataFrame, keys: list[str], time_col: str = "hour_start", value_col: str = "heat_load",
                  horizon: int = HORIZON, base: GradedBase = GradedBase(), tz: str = LOCAL_TZ,
                  years: SplitYears = SplitYears()) -> DataFrame:
    """Every row of every series as an origin.

    Adds ``lag_k`` for the base lags, ``targets`` (array of the next
    ``horizon`` values, NULL past the series end), ``complete`` (all targets
    and base lags present) and ``split``.  All leads and lags share one
    window, hence one sort per series partition.
    """
    w = series_window(keys, time_col)
    lags = {f"lag_{k}": F.lag(value_col, k).over(w) for k in base.lags()}
    targets = F.array(*[F.lead(value_col, h).over(w) for h in range(1, horizon + 1)])
    out = hourly.select(*keys, F.col(time_col).alias("origin"), F.col(value_col), *[c.alias(n) for n, c in lags.items()],
                        targets.alias("targets"))
    present = F.forall("targets", lambda x: x.isNotNull())
    for name in lags:
        present = present & F.col(name).isNotNull()
    return out.withColumn("complete", present).transform(lambda d: add_split(d, "origin", tz, years))


def explode_horizons(origins: DataFrame, keep: list[str]) -> DataFrame:
    """One row per origin and horizon with ``h`` (1-based) and target ``y``."""
    return origins.select(*keep, F.posexplode("targets").alias("pos", "y")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("h"), "y"
    )


def complete_origins(origins: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    return origins.where("complete").select(*keys, "origin", "split", F.lit(horizon).cast("int").alias("n_targets"))


def residual_targets(origins: DataFrame, keys: list[str], base: GradedBase = GradedBase()) -> DataFrame:
    """Complete origins exploded by horizon with the graded base and ``resid = y - base``."""
    long = explode_horizons(origins.where("complete"), [*keys, "origin", "split", *[f"lag_{k}" for k in base.lags()]])
    return long.select(*keys, "origin", "h", "split", "y", base.column(F.col("h")).alias("base")).withColumn(
        "resid", F.col("y") - F.col("base")
    )


def restore_level(forecasts_with_base: DataFrame, quantile_cols=("q10", "q50", "q90")) -> DataFrame:
    """Add the origin's graded ``base`` back to each residual quantile (no clipping or reordering).

    Rows without a base are dropped.
    """
    rows = forecasts_with_base.where(F.col("base").isNotNull())
    return rows.withColumns({f"level_{q}": F.col(q) + F.col("base") for q in quantile_cols})
